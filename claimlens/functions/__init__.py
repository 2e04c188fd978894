"""Column expressions used by the claims operators.

All are built from Spark's own functions, so they run inside whole-stage code
generation with no Python evaluation.
"""

from claimlens.functions.dates import (
    format_date,
    length_of_stay,
    length_of_stay_strict,
    parse_date_prefix,
    register_month,
)
from claimlens.functions.numbers import (
    AGE_BAND_LABELS,
    age_band,
    age_band_label,
    clamp_quantity,
    json_int_array,
    lenient_cast,
    lenient_decimal,
    lenient_double,
    lenient_int,
    month_series,
    parse_json_int_array,
    repair_age,
)
from claimlens.functions.text import (
    canton_prefix,
    cohort,
    normalize_name,
    normalize_sex,
    strip_float_suffix,
    truncate_disease_code,
)

__all__ = [
    "AGE_BAND_LABELS", "age_band", "age_band_label", "canton_prefix", "clamp_quantity", "cohort",
    "format_date", "json_int_array", "length_of_stay", "length_of_stay_strict", "lenient_cast", "lenient_decimal",
    "lenient_double", "lenient_int", "month_series", "normalize_name", "normalize_sex",
    "parse_date_prefix", "parse_json_int_array", "register_month", "repair_age", "strip_float_suffix",
    "truncate_disease_code",
]
