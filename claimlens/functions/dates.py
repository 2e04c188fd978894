"""Date expressions over the text timestamps of the extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_prefix(c) -> Column:
    """The yyyy-MM-dd date in the first ten characters, NULL when not a valid date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def length_of_stay(in_date, out_date) -> Column:
    """Days from admission to discharge, read from the date part of each text.

    NULL when either is not a valid date; may be negative.
    """
    return F.datediff(parse_date_prefix(out_date), parse_date_prefix(in_date))


def _strict_timestamp(c) -> Column:
    c = _col(c)
    ts = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(c.rlike(TIMESTAMP_TEXT), ts)


def length_of_stay_strict(in_date, out_date) -> Column:
    """Calendar days between two full 'yyyy-MM-dd HH:mm:ss' timestamps, else -1.

    Times of day do not matter; date-only text, impossible dates and NULL give -1.
    """
    days = F.datediff(F.to_date(_strict_timestamp(out_date)), F.to_date(_strict_timestamp(in_date)))
    return F.coalesce(days, F.lit(-1))


def register_month(c="RegisterDate") -> Column:
    """Month number in characters 6-7 of a registration timestamp, NULL unless 1-12."""
    m = F.substring(_col(c), 6, 2).try_cast("int")
    return F.when(m.between(1, 12), m)


def format_date(c) -> Column:
    """A date rendered as yyyy-MM-dd text."""
    return F.date_format(_col(c), "yyyy-MM-dd")
