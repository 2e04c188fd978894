"""Disease reports at admission grain: per-band rankings, growth, vocabulary, matrix.

Disease names count only when the raw name is neither NULL nor the '0' fill;
ranked reports then use the normalized name. A band's ranked list holds at
most one entry per distinct disease name, so its size is bounded by the
disease dictionary, not by the number of admissions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import age_band, age_band_label, cohort, normalize_name
from claimlens.functions.text import FEMALE, MALE

GROUP = ["DT", "Sex", "PersonalType"]
DEFAULT_YEARS = (2017, 2018, 2019)


def _named(admissions: DataFrame) -> Column:
    return F.col("DiseaseName").isNotNull() & (F.col("DiseaseName") != "0")


def _ranked_by_band(admissions: DataFrame, value: Column, list_name: str) -> DataFrame:
    base = admissions.where(F.col("Sex").isin(MALE, FEMALE)).select(
        "DT", "Sex", cohort().alias("PersonalType"), age_band("Age").alias("band"),
        F.when(_named(admissions), normalize_name("DiseaseName")).alias("name"),
        value.alias("v"),
    )
    per_disease = (
        base.where(F.col("name").isNotNull() & F.col("band").isNotNull())
        .groupBy(*GROUP, "band", "name")
        .agg(F.sum("v").cast("bigint").alias("value"))
    )
    lists = per_disease.groupBy(*GROUP, "band").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("value")).alias("neg"), "name", "value"))).alias("ranked")
    )
    grid = base.select(*GROUP).distinct().select(*GROUP, F.explode(F.sequence(F.lit(0), F.lit(9))).alias("band"))
    pairs = F.transform(F.col("ranked"), lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))
    empty = F.array().cast("array<struct<name:string,value:bigint>>")
    out = grid.join(lists, [*GROUP, "band"], "left").select(
        *GROUP, "band", F.coalesce(pairs, empty).alias(list_name)
    )
    return out.select(
        "DT", "Sex", "PersonalType", age_band_label(F.col("band")).alias("age"),
        F.transform(F.col(list_name), lambda x: x["name"]).alias("DiseaseList"),
        list_name,
    )


def disease_counts_by_age(admissions: DataFrame) -> DataFrame:
    """Per year, sex, cohort and age band, diseases with admission counts, most frequent first."""
    return _ranked_by_band(admissions, F.lit(1), "DiseaseNumList")


def disease_selfpay_by_age(admissions: DataFrame) -> DataFrame:
    """As disease_counts_by_age, valued by self-paid amount truncated to whole units per admission."""
    return _ranked_by_band(admissions, F.col("SelfPay").cast("bigint"), "DiseaseFeeList")


def top_diseases_per_band(report: DataFrame, k: int = 10, list_name: str = "DiseaseNumList") -> DataFrame:
    """The first ``k`` diseases of each band as parallel name and value lists."""
    top = F.slice(F.col(list_name), 1, k)
    return report.select(
        "DT", "Sex", "PersonalType", "age",
        F.transform(top, lambda x: x["name"]).alias("names"),
        F.transform(top, lambda x: x["value"]).alias("counts"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def disease_growth(
    admissions: DataFrame, years: Sequence[int] = DEFAULT_YEARS, exclude: Sequence[str] = ()
) -> DataFrame:
    """Admissions per normalized disease and cohort over three years, with growth rates.

    rate01 = b/a - 1 and rate02 = c/b - 1 (0 when undefined); averageRate is
    cbrt(c/a) - 1 (0 when undefined), replaced when 0 by sqrt(c/b) - 1 (NULL
    when undefined). This is the report's own average, not a compound rate.
    """
    a_year, b_year, c_year = years
    df = admissions.where(_named(admissions) & F.col("DT").isin(list(years))).select(
        cohort().alias("PersonalType"), normalize_name("DiseaseName").alias("DiseaseName"), "DT"
    )
    if exclude:
        df = df.where(~F.col("DiseaseName").isin(list(exclude)))
    counts = df.groupBy("PersonalType", "DiseaseName").agg(
        *[F.count_if(F.col("DT") == y).alias(f"c{y}") for y in years]
    )
    a, b, c = (F.col(f"c{y}") for y in (a_year, b_year, c_year))
    average = F.coalesce(F.cbrt(_rate(c, a)) - 1, F.lit(0.0))
    out = counts.select(
        "DiseaseName", f"c{a_year}", f"c{b_year}", f"c{c_year}",
        F.coalesce(_rate(b, a) - 1, F.lit(0.0)).alias("rate01"),
        F.coalesce(_rate(c, b) - 1, F.lit(0.0)).alias("rate02"),
        F.when(average == 0, F.sqrt(_rate(c, b)) - 1).otherwise(average).alias("averageRate"),
        "PersonalType",
    )
    return out.orderBy(F.col("averageRate").desc_nulls_last(), F.col("DiseaseName").asc(), F.col("PersonalType").asc())


def disease_vocabulary(admissions: DataFrame) -> DataFrame:
    """Distinct raw disease names carried by admissions."""
    return admissions.where(_named(admissions)).select("DiseaseName").distinct()


def disease_matrix(admissions: DataFrame) -> DataFrame:
    """Admission-by-disease indicator in long form: one (admission, raw name, 1) per named admission."""
    return admissions.where(_named(admissions)).select(
        "HosRegisterCode", "DiseaseName", F.lit(1).cast("bigint").alias("value")
    )


def disease_matrix_wide(matrix: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The long indicator matrix pivoted to one column per disease name, absent cells 0.

    ``vocabulary`` bounds the width and must be supplied by the caller.
    """
    return matrix.groupBy("HosRegisterCode").pivot("DiseaseName", vocabulary).agg(F.first("value")).fillna(0)


def length_of_stay_by_disease(admissions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Length of stay per cohort, data year and normalized disease.

    ``admissions`` and ``mean_days`` and ``max_days`` are exact; ``median_days``
    and ``p90_days`` come from mergeable quantile sketches (relative rank error
    about 1/``accuracy``), so a diagnosis carrying a large share of all
    admissions is summarized map-side instead of being sorted in one task.
    """
    df = admissions.where(_named(admissions)).select(
        cohort().alias("PersonalType"), "DT", normalize_name("DiseaseName").alias("DiseaseName"), "DaysInHos"
    )
    out = df.groupBy("PersonalType", "DT", "DiseaseName").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("DaysInHos").alias("mean_days"),
        F.percentile_approx("DaysInHos", [0.5, 0.9], accuracy).alias("q"),
        F.max("DaysInHos").alias("max_days"),
    )
    return out.select(
        "PersonalType", "DT", "DiseaseName", "admissions", "mean_days",
        F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"), "max_days",
    )
