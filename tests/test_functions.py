"""Column functions against plain-Python versions of the same rules, on
random text that includes odd and malformed values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.functions.dates import parse_order_date, sliced_month
from kirana.functions.prices import parse_price

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_price(text):
    if text is None:
        return None
    stripped = text.replace('"', "").replace("₹", "").replace(",", "").strip(" ")
    if not NUMBER.fullmatch(stripped):
        return None
    return float(stripped)


def python_month(text):
    if text is None:
        return None
    return text[6:10] + "-" + text[0:2]


def python_date(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        m, d, y = (int(p) for p in text.split("/"))
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        y, m, d = (int(p) for p in text.split("-"))
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


price_text = st.one_of(
    st.none(),
    st.text(alphabet='0123456789.,eE+- "₹xnaif', max_size=12),
    st.builds(lambda n, q: (f'"₹{n:,.2f}"' if q else f"₹{n:,}"), st.integers(0, 10**7), st.booleans()),
)

date_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789/-", max_size=11),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030)),
    st.builds(lambda m, d, y: f"{y}-{m:02d}-{d:02d}", st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030)),
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(price_text, min_size=1, max_size=40))
def test_parse_price_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [python_price(v) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_dates_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    rows = df.select(sliced_month("d"), parse_order_date("d")).collect()
    assert [r[0] for r in rows] == [python_month(v) for v in values]
    assert [r[1] for r in rows] == [python_date(v) for v in values]
