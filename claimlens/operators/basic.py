"""Small table operators: projection, slicing, cohorts, completeness rules,
fills, totals, sorting and previews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimlens.functions import cohort


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep some columns (in the given order), drop others, then rename."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_rows(df: DataFrame, **criteria) -> DataFrame:
    """Rows whose columns equal the given values; a list or set means any of them.

    ``filter_rows(lines, DT=2019, CompRatio_Type=['甲类', '乙类'])``. ``None``
    values are ignored, so optional slice parameters can be passed through.
    """
    for column, value in criteria.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.where(F.col(column).isin(list(value)))
        else:
            df = df.where(F.col(column) == F.lit(value))
    return df


def with_cohort(df: DataFrame, column: str = "cohort", person_type: str = "PersonalType") -> DataFrame:
    """Add the cohort: 0 for the registered-poor person type, 1 for all others."""
    return df.withColumn(column, cohort(person_type))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ("OutHosDate", "DiseaseCode")) -> DataFrame:
    """Rows with none of ``columns`` NULL."""
    return df.na.drop(subset=list(columns))


def drop_invalid_stays(df: DataFrame, column: str = "DaysInHos") -> DataFrame:
    """Rows with a known, non-negative length of stay."""
    return df.where(F.col(column) >= 0)


def exclude_values(df: DataFrame, column: str, values: Iterable, keep_null: bool = True) -> DataFrame:
    """Rows whose ``column`` is not one of ``values``; NULLs stay unless ``keep_null`` is off."""
    test = ~F.col(column).isin(list(values))
    return df.where(test | F.col(column).isNull()) if keep_null else df.where(test)


def fill_missing(df: DataFrame, text: str = "0", number: int = 0) -> DataFrame:
    """NULL text becomes ``text`` ('0') and NULL numbers become ``number``."""
    return df.fillna(text).fillna(number)


def grand_totals(df: DataFrame) -> DataFrame:
    """One row summing every numeric column of a report."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.agg(*[F.sum(c).alias(c) for c in numeric])


def sort_report(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort a whole report by (column, descending) pairs, NULLs last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table, for a look at its contents."""
    return df.limit(n)
