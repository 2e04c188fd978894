"""Text expressions: sex codes, item and disease names, codes and cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes that mean male or female; any other value passes through unchanged.
MALE_CODES = ["1", "男性"]
FEMALE_CODES = ["2", "女性"]
MALE = "男"
FEMALE = "女"

# Person type of the registered-poor cohort (cohort 0); every other type is cohort 1.
POOR_PERSON_TYPE = "17"

# Full-width forms U+FF01..U+FF5E map to ASCII 0x21..0x7E; the ideographic
# space U+3000 maps to an ordinary space.
_FULL_WIDTH = "　" + "".join(chr(0xFF01 + i) for i in range(94))
_HALF_WIDTH = " " + "".join(chr(0x21 + i) for i in range(94))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sex(c) -> Column:
    """Map '1' and '男性' to '男', '2' and '女性' to '女'; other values, NULL included, stay."""
    c = _col(c)
    return F.when(c.isin(MALE_CODES), F.lit(MALE)).when(c.isin(FEMALE_CODES), F.lit(FEMALE)).otherwise(c)


def normalize_name(c) -> Column:
    """Canonical drug or disease name.

    Full-width characters become half-width, everything from the first '(' to
    the last ')' is removed (greedy, across lines), then all spaces are removed.
    Case and other characters are kept; NULL stays NULL.
    """
    folded = F.translate(_col(c), _FULL_WIDTH, _HALF_WIDTH)
    no_notes = F.regexp_replace(folded, r"(?s)\(.*\)", "")
    return F.replace(no_notes, F.lit(" "), F.lit(""))


def truncate_disease_code(c) -> Column:
    """Keep the first five characters of a disease code ('10023.0' gives '10023')."""
    return F.substring(_col(c), 1, 5)


def strip_float_suffix(c) -> Column:
    """Remove one trailing '.0' that a spreadsheet export added to a code."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def canton_prefix(c) -> Column:
    """An area code without its last four digits, the key of its township."""
    return F.regexp_replace(_col(c), r"[0-9]{4}$", "")


def cohort(person_type="PersonalType") -> Column:
    """0 for the registered-poor person type, 1 for every other value, NULL included."""
    return F.when(_col(person_type) == F.lit(POOR_PERSON_TYPE), F.lit(0)).otherwise(F.lit(1))
