"""Numeric expressions: lenient casts, quantities, age bands and month lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,4)"
# A valid 18-character national ID; characters 7-10 are the birth year.
NATIONAL_ID = r"^[0-9]{17}[0-9Xx]$"

# Labels of the ten age bands, youngest first; band 9 is 90 and over.
AGE_BAND_LABELS = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80-89", "90以上"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to int, truncating toward zero ('12.7' gives 12); unparseable text gives NULL."""
    return _col(c).try_cast("decimal(38,8)").try_cast("int")


def lenient_cast(c, dtype: str) -> Column:
    """Cast text leniently: to int or bigint truncating toward zero, to other
    types directly; unparseable text gives NULL."""
    if dtype in ("int", "integer", "bigint", "long", "smallint"):
        return _col(c).try_cast("decimal(38,8)").try_cast(dtype)
    return _col(c).try_cast(dtype)


def repair_age(certificate, year, age) -> Column:
    """Age as the data year minus the birth year of a valid 18-character ID
    (characters 7-10), even when the recorded age is NULL; otherwise the
    recorded age read leniently."""
    cert = _col(certificate)
    year = _col(year)
    valid = cert.rlike(NATIONAL_ID) & year.isNotNull()
    return F.when(valid, year - F.substring(cert, 7, 4).cast("int")).otherwise(lenient_int(age))


def lenient_decimal(c, dtype: str = AMOUNT) -> Column:
    """Text to an exact decimal amount; unparseable text gives NULL."""
    return _col(c).try_cast(dtype)


def lenient_double(c) -> Column:
    return _col(c).try_cast("double")


def clamp_quantity(c) -> Column:
    """Negative or zero quantities (returns) count as 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c <= 0, F.lit(0)).otherwise(c)


def age_band(c="Age") -> Column:
    """Ten-year band 0..9 (90 and over is 9); negative or NULL ages have no band."""
    c = _col(c)
    return F.when(c >= 0, F.least(F.floor(c / 10), F.lit(9)).cast("int"))


def age_band_label(band) -> Column:
    """Label of a band number, such as '20-29' or '90以上'."""
    labels = F.array(*[F.lit(x) for x in AGE_BAND_LABELS])
    return F.element_at(labels, _col(band) + 1)


def month_series(amount, month, prefix: str = "m") -> list[Column]:
    """Twelve conditional sums of ``amount``, one per month 1..12 (0 when a month
    has no rows), as aggregate columns named <prefix>1 .. <prefix>12."""
    amount, month = _col(amount), _col(month)
    return [F.coalesce(F.sum(F.when(month == m, amount)), F.lit(0)).alias(f"{prefix}{m}") for m in range(1, 13)]


def json_int_array(c) -> Column:
    """A list of integers as the text {"data":[...]} with no spaces."""
    return F.to_json(F.struct(_col(c).alias("data")))


def parse_json_int_array(c) -> Column:
    """The integer list stored under $.data of a JSON text."""
    return F.from_json(F.get_json_object(_col(c), "$.data"), "array<int>")
