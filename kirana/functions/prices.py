"""Catalog price text to numbers.

Scraped prices look like ``"₹1,499.00"`` (quote characters included),
``₹1,499``, ``₹ 1,499.00``, ``1499`` or words such as ``on request``. Cleaning
removes the quote, rupee and comma characters and then accepts only a plain
signed decimal number with an optional exponent. Spark's own ``try_cast``
would also accept ``12d``, ``0x1p3``, ``nan`` and ``inf``, and ``NaN > 1000``
is true in Spark, so the text is checked with a pattern before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from price text: double quote, rupee sign, comma.
PRICE_NOISE = '"₹,'

#: A signed decimal number with an optional exponent, nothing else.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_price_text(price: Column | str) -> Column:
    """Remove every quote, rupee sign and comma; nothing else changes."""
    c = F.col(price) if isinstance(price, str) else price
    return F.translate(c.cast("string"), PRICE_NOISE, "")


def to_number(text: Column | str) -> Column:
    """Text to double when, apart from leading and trailing spaces, it is a
    signed decimal number with optional exponent; otherwise NULL."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.cast("double"))


def parse_price(price: Column | str) -> Column:
    """Price text to double: strip the noise characters, then read the number."""
    return to_number(strip_price_text(price))


def is_unreadable_price(price: Column | str) -> Column:
    """True for price text that is present but does not parse."""
    c = F.col(price) if isinstance(price, str) else price
    return c.isNotNull() & parse_price(c).isNull()
