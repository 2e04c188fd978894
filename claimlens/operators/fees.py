"""Spending reports: yearly and monthly amounts per cohort, year, class and item.

Line-grain reports sum line amounts (FeeSum, AllowedComp, UnallowedComp) over
every line, repeats included. Admission-grain reports (TotalFee, RealComp,
SelfPay) first reduce the lines to one row per admission, because those
amounts repeat on every line. Month and cohort splits are grouping columns of
one aggregation, not separate jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import cohort, month_series, normalize_name, register_month
from claimlens.operators.dedupe import keep_one_per_key
from claimlens.operators.warehouse import admission_fees

REPORT_AMOUNT = "decimal(18,2)"
# The three reimbursement classes of drugs and items (A, B and C lists).
DRUG_CLASSES = ["甲类", "乙类", "丙类"]
LINE_MEASURES = ["FeeSum", "AllowedComp", "UnallowedComp"]
ADMISSION_MEASURES = ["TotalFee", "RealComp"]
DEFAULT_YEARS = (2017, 2018, 2019)


def _months(df: DataFrame) -> DataFrame:
    return df.withColumn("month", register_month("RegisterDate"))


def _monthly_sums(measure: str, prefix: str) -> list:
    return month_series(measure, "month", prefix)


def yearly_reimbursement(lines: DataFrame) -> DataFrame:
    """Reimbursed amount per data year, each admission's RealComp counted once.

    Returns DT and Fee (decimal(18,2), rounded half up), newest year first.
    """
    per_admission = lines.select("HosRegisterCode", "DT", "RealComp").distinct()
    return (
        per_admission.groupBy("DT")
        .agg(F.sum("RealComp").cast(REPORT_AMOUNT).alias("Fee"))
        .orderBy(F.col("DT").desc())
    )


def yearly_allowed_comp(lines: DataFrame, cohort_id: int = 0) -> DataFrame:
    """Reimbursable line amounts per data year for one cohort, every line counted."""
    return (
        lines.where(cohort() == cohort_id)
        .groupBy("DT")
        .agg(F.sum("AllowedComp").cast(REPORT_AMOUNT).alias("AllowedComp"))
        .orderBy(F.col("DT").desc())
    )


def class_monthly_fee(lines: DataFrame, classes: Sequence[str] = DRUG_CLASSES) -> DataFrame:
    """Monthly FeeSum, AllowedComp and UnallowedComp per cohort, year and drug class.

    One aggregation computes all 36 monthly sums; each group then unfolds into
    one row per measure (feeType).
    """
    df = _months(lines.where(F.col("CompRatio_Type").isin(list(classes))))
    sums = []
    for i, measure in enumerate(LINE_MEASURES):
        sums += _monthly_sums(measure, f"s{i}_")
    grouped = df.groupBy(
        cohort().alias("personalType"), F.col("DT").alias("year"), F.col("CompRatio_Type").alias("class")
    ).agg(*sums)
    per_measure = F.array(
        *[
            F.struct(
                F.lit(measure).alias("feeType"),
                *[F.col(f"s{i}_{m}").cast(REPORT_AMOUNT).alias(f"m{m}") for m in range(1, 13)],
            )
            for i, measure in enumerate(LINE_MEASURES)
        ]
    )
    return grouped.select("personalType", "year", "class", F.inline(per_measure)).select(
        *[f"m{m}" for m in range(1, 13)], "year", "class", "feeType", "personalType"
    )


def admission_monthly_fee(lines: DataFrame) -> DataFrame:
    """Monthly TotalFee and RealComp per cohort and year as a 12-element list.

    Works at admission grain; each month is rounded half to even to 2 places.
    """
    df = _months(admission_fees(lines))
    sums = []
    for i, measure in enumerate(ADMISSION_MEASURES):
        sums += _monthly_sums(measure, f"s{i}_")
    grouped = df.groupBy(cohort().alias("personalType"), F.col("DT").alias("year")).agg(*sums)
    per_measure = F.array(
        *[
            F.struct(
                F.lit(measure).alias("feeType"),
                F.array(*[F.bround(F.col(f"s{i}_{m}"), 2).cast(REPORT_AMOUNT) for m in range(1, 13)]).alias("fee"),
            )
            for i, measure in enumerate(ADMISSION_MEASURES)
        ]
    )
    return grouped.select("personalType", "year", F.inline(per_measure)).select(
        "year", "fee", "feeType", "personalType"
    )


def item_monthly_fee(lines: DataFrame, classes: Sequence[str] = DRUG_CLASSES) -> DataFrame:
    """Monthly FeeSum per cohort, year, class and raw item name, largest total first."""
    df = _months(lines.where(F.col("CompRatio_Type").isin(list(classes))))
    grouped = df.groupBy(
        cohort().alias("personalType"),
        F.col("DT").alias("year"),
        F.col("CompRatio_Type").alias("drugType"),
        F.col("ItemName").alias("drugName"),
    ).agg(*_monthly_sums("FeeSum", "m"))
    months = [F.col(f"m{m}") for m in range(1, 13)]
    total = months[0]
    for m in months[1:]:
        total = total + m
    return grouped.select(
        "drugName",
        F.array(*[F.bround(m, 2).cast(REPORT_AMOUNT) for m in months]).alias("fee"),
        total.cast("decimal(18,4)").alias("sum"),
        "drugType",
        "year",
        "personalType",
    ).orderBy(F.col("sum").desc(), F.col("drugName").asc())


def drug_yearly_fee(
    lines: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    drug_class: str | None = None,
    truncate: bool = True,
) -> DataFrame:
    """Yearly spending of the registered-poor cohort per normalized drug name.

    Each line's FeeSum is truncated toward zero to whole units before summing
    (``truncate=False`` keeps exact amounts). Columns fee_<year> follow
    ``years``; rows are ordered by the last year's fee descending, then name.
    """
    df = lines.where((cohort() == 0) & (F.col("DrugName") != "0") & F.col("DT").isin(list(years)))
    if drug_class is not None:
        df = df.where(F.col("CompRatio_Type") == drug_class)
    fee = F.col("FeeSum").cast("bigint") if truncate else F.col("FeeSum")
    zero = F.lit(0) if truncate else F.lit(0).cast("decimal(18,4)")
    out = df.withColumn("drugName", normalize_name("DrugName")).groupBy("drugName").agg(
        *[F.coalesce(F.sum(F.when(F.col("DT") == y, fee)), zero).alias(f"fee_{y}") for y in years]
    )
    return out.orderBy(F.col(f"fee_{years[-1]}").desc(), F.col("drugName").asc())


def top_drugs_by_fee(yearly: DataFrame, years: Sequence[int] = DEFAULT_YEARS, n: int = 20) -> DataFrame:
    """The first ``n`` rows of drug_yearly_fee, each with its yearly list and 1-based rank."""
    last = f"fee_{years[-1]}"
    order = [F.col(last).desc(), F.col("drugName").asc()]
    top = yearly.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "drugName",
        F.array(*[F.col(f"fee_{y}") for y in years]).alias("drugFee"),
    ).orderBy("rank")


def drug_class_share(lines: DataFrame, classes: Sequence[str] = DRUG_CLASSES) -> DataFrame:
    """Each reimbursement class's part of yearly line spending per cohort.

    ``fee`` is the class's FeeSum and ``share`` its fraction of the FeeSum of
    all the cohort's lines that year (any class, uncatalogued items included).
    One row per (personalType, year, class) with at least one line of that class.
    """
    grouped = lines.groupBy(cohort().alias("personalType"), F.col("DT").alias("year")).agg(
        F.sum("FeeSum").alias("total"),
        *[F.sum(F.when(F.col("CompRatio_Type") == c, F.col("FeeSum"))).alias(f"fee{i}") for i, c in enumerate(classes)],
        *[F.count_if(F.col("CompRatio_Type") == c).alias(f"n{i}") for i, c in enumerate(classes)],
    )
    per_class = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"fee{i}").alias("fee"), F.col(f"n{i}").alias("n"))
        for i, c in enumerate(classes)
    ])
    rows = grouped.select("personalType", "year", "total", F.inline(per_class)).where(F.col("n") > 0)
    return rows.select(
        "personalType", "year", "class",
        F.col("fee").cast(REPORT_AMOUNT).alias("fee"),
        F.try_divide(F.col("fee").cast("double"), F.col("total").cast("double")).alias("share"),
    )


def institution_load(admissions: DataFrame, hos_register: DataFrame) -> DataFrame:
    """Admissions, mean length of stay and spending per hospital and data year.

    The hospital (InstitutionCode) of each cleaned admission comes from the
    register row kept for it, the same row the admission was built from. Busy
    hospitals are combined map-side by the aggregation.
    """
    kept = keep_one_per_key(hos_register.where(F.col("HosRegisterCode").isNotNull()), ["HosRegisterCode"])
    hospitals = kept.select("HosRegisterCode", "InstitutionCode")
    joined = admissions.select("HosRegisterCode", "DT", "DaysInHos", "TotalFee", "RealComp").join(
        hospitals, "HosRegisterCode", "inner")
    return joined.groupBy("InstitutionCode", "DT").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("DaysInHos").alias("mean_days"),
        F.sum("TotalFee").cast(REPORT_AMOUNT).alias("TotalFee"),
        F.sum("RealComp").cast(REPORT_AMOUNT).alias("RealComp"),
    )
