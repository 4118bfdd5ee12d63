"""Month keys from order dates held as text.

Order dates arrive as ``MM/DD/YYYY``, unpadded ``M/D/YYYY`` or ISO
``YYYY-MM-DD``. :func:`sliced_month` builds the key by slicing the text by
position, which is only a calendar month for padded US dates (the monthly
report's defined key); :func:`calendar_month` reads every style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sliced_month(date_text: Column | str) -> Column:
    """Characters 7-10, ``-``, characters 1-2 of the text (1-based).

    ``03/15/2016`` gives ``2016-03``; ``3/5/2016`` gives ``16-3/``. ``concat``
    keeps a NULL date NULL.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 1, 2))


def parse_order_date(date_text: Column | str) -> Column:
    """Date from ``M/D/YYYY`` (padding optional) or ISO ``YYYY-MM-DD`` text;
    NULL when the text is NULL or not a valid date in either style."""
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    us = F.when(d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(d, "M/d/yyyy"))
    iso = F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def calendar_month(date_text: Column | str) -> Column:
    """``yyyy-MM`` of an order date in any of the landed styles."""
    return F.date_format(parse_order_date(date_text), "yyyy-MM")
