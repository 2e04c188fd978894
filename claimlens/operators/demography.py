"""Age, sex and region reports at admission grain.

Every report takes admission rows (one per admission). Ages are as cleaned, so
an unrepairable missing age is 0 and counts in the youngest band.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import AGE_BAND_LABELS, age_band, canton_prefix, cohort, json_int_array
from claimlens.functions.text import FEMALE, MALE
from claimlens.session import join_small

DEFAULT_YEARS = (2017, 2018, 2019)
AREA_LEVEL = "04"


def _is_male() -> F.Column:
    return F.col("Sex") == MALE


def _is_female() -> F.Column:
    return F.col("Sex") == FEMALE


def age_sex_counts(admissions: DataFrame, year: int | None = None) -> DataFrame:
    """Admissions by cohort, year and exact age, split into male and female counts."""
    df = admissions.where(F.col("Sex").isin(MALE, FEMALE))
    if year is not None:
        df = df.where(F.col("DT") == year)
    return df.groupBy(cohort().alias("personalType"), F.col("DT").alias("year"), F.col("Age").alias("age")).agg(
        F.count_if(_is_male()).alias("male"), F.count_if(_is_female()).alias("female")
    )


def band_counts(admissions: DataFrame) -> DataFrame:
    """Per cohort and year, male and female admission counts of the ten age bands
    as two 10-element arrays (band 0 first). Only groups with at least one
    male or female admission appear."""
    df = admissions.where(F.col("Sex").isin(MALE, FEMALE)).withColumn("band", age_band("Age"))
    aggs = []
    for sex, test in (("male", _is_male()), ("female", _is_female())):
        aggs += [F.count_if(test & (F.col("band") == b)).alias(f"{sex}{b}") for b in range(10)]
    grouped = df.groupBy(cohort().alias("personalType"), F.col("DT").alias("year")).agg(*aggs)
    return grouped.select(
        "personalType",
        "year",
        F.array(*[F.col(f"male{b}") for b in range(10)]).alias("male"),
        F.array(*[F.col(f"female{b}") for b in range(10)]).alias("female"),
    )


def age_pyramid(admissions: DataFrame) -> DataFrame:
    """Ten age bands per cohort and year, male counts negated, empty bands 0."""
    labels = F.array(*[F.lit(x) for x in AGE_BAND_LABELS])
    rows = F.arrays_zip(
        F.sequence(F.lit(0), F.lit(9)).alias("band"),
        labels.alias("label"),
        F.col("male").alias("male"),
        F.col("female").alias("female"),
    )
    return band_counts(admissions).select("personalType", "year", F.inline(rows)).select(
        "personalType", "year", "band", "label", (-F.col("male")).alias("male"), "female"
    )


def age_bands_by_sex(admissions: DataFrame, cohort_id: int = 0, year: int | None = None) -> DataFrame:
    """For one cohort, one row per (year, Sex value) with counts in bands A (90
    and over) to J (0-9). Every Sex value is kept as text."""
    df = admissions.where(cohort() == cohort_id)
    if year is not None:
        df = df.where(F.col("DT") == year)
    band = age_band("Age")
    letters = "ABCDEFGHIJ"
    return df.groupBy(F.col("DT").alias("year"), "Sex").agg(
        *[F.count_if(band == 9 - i).alias(letter) for i, letter in enumerate(letters)]
    )


def age_histogram_json(admissions: DataFrame) -> DataFrame:
    """Per cohort, year and sex ('男' or '女'), the band counts as {"data":[...]} text."""
    per_sex = F.array(
        F.struct(F.lit(MALE).alias("sex"), json_int_array(F.col("male")).alias("data")),
        F.struct(F.lit(FEMALE).alias("sex"), json_int_array(F.col("female")).alias("data")),
    )
    return band_counts(admissions).select("personalType", "year", F.inline(per_sex))


def area_names(canton: DataFrame, level: str = AREA_LEVEL) -> DataFrame:
    """One area name per code prefix among areas of one level: the lowest code,
    then the latest year, then the smallest name wins."""
    areas = canton.where(F.col("Level") == level).select(
        canton_prefix("CantonCode").alias("prefix"),
        F.struct(
            F.col("CantonCode"),
            (-F.col("DT").try_cast("int")).alias("neg_dt"),
            F.col("CantonName").isNull().alias("name_null"),
            F.col("CantonName"),
        ).alias("k"),
    )
    return areas.groupBy("prefix").agg(F.min("k").alias("k")).select("prefix", F.col("k.CantonName").alias("CantonName"))


def with_area(admissions: DataFrame, canton: DataFrame, relabel: Mapping[str, str] | None = None) -> DataFrame:
    """Add CantonName, the township-level area of each row's CantonCode; NULL where none matches."""
    df = admissions.withColumn("prefix", canton_prefix("CantonCode"))
    df = join_small(df, area_names(canton), "prefix", bound=canton)
    if relabel:
        mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
        df = df.withColumn("CantonName", F.coalesce(mapping[F.col("CantonName")], F.col("CantonName")))
    return df


def region_distribution(
    admissions: DataFrame,
    canton: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    relabel: Mapping[str, str] | None = None,
) -> DataFrame:
    """Registered-poor admissions per township-level area and year.

    Unmatched admissions form one group with a NULL name. Ordered by the last
    year's count descending, then name (NULL last).
    """
    df = admissions.where((cohort() == 0) & F.col("DT").isin(list(years)))
    df = with_area(df, canton, relabel)
    counts = df.groupBy("CantonName").agg(*[F.count_if(F.col("DT") == y).alias(f"c{y}") for y in years])
    return counts.orderBy(F.col(f"c{years[-1]}").desc(), F.col("CantonName").asc_nulls_last())


def region_report_totals(report: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Control totals of the region report: each yearly column summed over all areas."""
    return report.agg(*[F.coalesce(F.sum(f"c{y}"), F.lit(0)).cast("bigint").alias(f"c{y}") for y in years])


def approx_region_patients(
    admissions: DataFrame, canton: DataFrame, rsd: float = 0.01, relabel: Mapping[str, str] | None = None
) -> DataFrame:
    """Estimated distinct patients (ID numbers) per township-level area and year, all cohorts.

    Uses a HyperLogLog++ sketch per group, merged map-side, so a hot area never
    has to hold its full ID set.
    """
    df = with_area(admissions, canton, relabel)
    return df.groupBy("CantonName", "DT").agg(
        F.approx_count_distinct("CertificateCode", rsd).alias("patients")
    )
