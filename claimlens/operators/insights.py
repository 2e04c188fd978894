"""Questions about spending: what drives it, where it is unusual, who causes it and what comes next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import age_band, cohort, normalize_name, register_month
from claimlens.functions.numbers import age_band_label
from claimlens.operators.demography import with_area
from claimlens.operators.fees import DEFAULT_YEARS, DRUG_CLASSES

AMOUNT = "decimal(18,4)"
# Fees are counted in steps of this width first, so that exact quartiles need only two steps in detail.
FEE_STEP = 100
# Weights of the same month last year, the same month the year before, and last year's average month.
FORECAST_BLENDS = [(1.0, 0.0, 0.0), (0.5, 0.5, 0.0), (0.5, 0.0, 0.5), (0.25, 0.25, 0.5), (0.0, 0.0, 1.0)]


def drug_spending_drivers(lines: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per drug and year, how much of the registered-poor cohort's change in spending is due to quantity and to price.

    Quantities and fees are truncated to whole units on each line. The quantity
    effect values the change in quantity at the earlier price, the price effect
    the change in price at the new quantity; together they are the change in fee.
    Both are NULL in the first year and where a year has no price.
    """
    years = sorted(set(years))
    used = lines.where((cohort() == 0) & (F.col("DrugName") != "0") & F.col("DT").isin(years))
    total = lambda c, y: F.coalesce(F.sum(F.when(F.col("DT") == y, F.col(c).cast("bigint"))), F.lit(0))
    sums = used.groupBy(normalize_name("DrugName").alias("drugName")).agg(
        *[total("Count", y).alias(f"quantity{y}") for y in years], *[total("FeeSum", y).alias(f"fee{y}") for y in years])

    def price(year: int) -> Column:
        return F.when(F.col(f"quantity{year}") > 0, F.col(f"fee{year}") / F.col(f"quantity{year}"))

    rows = []
    for before, year in zip([None, *years], years):
        quantity, none = F.col(f"quantity{year}"), F.lit(None).cast("double")
        by_quantity = by_price = none
        if before is not None:
            both = price(before).isNotNull() & price(year).isNotNull()
            by_quantity = F.when(both, (quantity - F.col(f"quantity{before}")) * price(before))
            by_price = F.when(both, (price(year) - price(before)) * quantity)
        rows.append(F.struct(F.lit(year).alias("year"), quantity.alias("quantity"), F.col(f"fee{year}").alias("fee"),
                             price(year).alias("unitPrice"), by_quantity.alias("quantityEffect"),
                             by_price.alias("priceEffect")))
    return sums.select("drugName", F.inline(F.array(*rows)))


def admission_drug_fees(lines: DataFrame) -> DataFrame:
    """What each admission spent on catalogued drugs and items: HosRegisterCode, DiseaseCode and drugFee."""
    fee = F.coalesce(F.sum(F.when(F.col("DrugName") != "0", F.col("FeeSum"))), F.lit(0))
    return lines.groupBy("HosRegisterCode", "DiseaseCode").agg(fee.cast(AMOUNT).alias("drugFee"))


def fee_quartiles(fees: DataFrame) -> DataFrame:
    """First and third quartile of drugFee per DiseaseCode, exactly, and the number of admissions (peers).

    A quartile is the smallest fee that at least a quarter, or three quarters, of
    the admissions do not exceed. Counts per step of fees tell in which step each
    quartile lies; only that step's fees are then ordered one by one. So the
    admissions of a common disease are never gathered in one task.
    """
    fees = fees.withColumn("step", F.floor(F.col("drugFee") / FEE_STEP))
    by_code = Window.partitionBy("DiseaseCode")
    steps = fees.groupBy("DiseaseCode", "step").agg(F.count(F.lit(1)).alias("n")).select(
        "DiseaseCode", "step", "n", F.sum("n").over(by_code).alias("peers"),
        F.sum("n").over(by_code.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    reached = steps.select("*", F.explode(F.array(F.lit(1), F.lit(3))).alias("quarter")).where(
        "4 * upto >= quarter * peers and 4 * (upto - n) < quarter * peers")
    upwards = Window.partitionBy("DiseaseCode", "quarter").orderBy("drugFee").rowsBetween(Window.unboundedPreceding, 0)
    single = fees.groupBy("DiseaseCode", "step", "drugFee").agg(F.count(F.lit(1)).alias("same"))
    ordered = single.join(reached, ["DiseaseCode", "step"]).withColumn("below", F.col("upto") - F.col("n") + F.sum("same").over(upwards))
    least = lambda quarter: F.min(F.when(F.col("quarter") == quarter, F.col("drugFee")))
    return ordered.where("4 * below >= quarter * peers").groupBy("DiseaseCode").agg(
        least(1).alias("q1"), least(3).alias("q3"), F.first("peers").alias("peers"))


def unusual_drug_spending(fees: DataFrame) -> DataFrame:
    """Admissions whose drugFee lies above q3 + 1.5 * (q3 - q1) of all admissions with the same disease code."""
    limit = F.col("q3") + F.lit("1.5").cast("decimal(2,1)") * (F.col("q3") - F.col("q1"))
    limits = fee_quartiles(fees).withColumn("upperLimit", limit.cast("decimal(20,5)"))
    return fees.join(limits, "DiseaseCode").where("drugFee > upperLimit").select(
        "HosRegisterCode", "DiseaseCode", "drugFee", "q1", "q3", "upperLimit", "peers")


def region_age_drug_use(lines: DataFrame, canton: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                        areas: Sequence[str] | None = None) -> DataFrame:
    """Registered-poor admissions and their spending on each drug class, per area, data year and age band.

    Lines are first summed per admission, so that each admission counts once.
    Unknown areas and negative ages form groups with a NULL name or label.
    """
    poor = lines.where((cohort() == 0) & F.col("DT").isin(list(years)))
    names = ["feeA", "feeB", "feeC"]
    fees = [F.sum(F.when(F.col("CompRatio_Type") == c, F.col("FeeSum"))).alias(n) for c, n in zip(DRUG_CLASSES, names)]
    placed = with_area(poor.groupBy("HosRegisterCode", "CantonCode", "DT", "Age").agg(*fees), canton)
    if areas is not None:
        placed = placed.where(F.col("CantonName").isin(list(areas)))
    return placed.groupBy("CantonName", F.col("DT").alias("year"), age_band_label(age_band("Age")).alias("label")).agg(
        F.count(F.lit(1)).alias("admissions"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast(AMOUNT).alias(n) for n in names])


def spending_forecast(admissions: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Next year's monthly reimbursements per cohort, from three years of admissions.

    Each of FORECAST_BLENDS predicts the last year from the two before. The one
    with the smallest mean absolute error, ``model_error``, makes the forecast.
    ``naive_error`` is that of repeating the months of the year before. As the
    blend is chosen by the last year, its error there is on the hopeful side.
    """
    first, second, last = sorted(years)
    known = admissions.withColumn("month", register_month("RegisterDate")).where(
        F.col("DT").isin(list(years)) & F.col("month").between(1, 12))
    month_sum = lambda y, m: F.coalesce(F.sum(F.when((F.col("DT") == y) & (F.col("month") == m), F.col("RealComp"))), F.lit(0))
    spent = known.groupBy(cohort().alias("personalType")).agg(
        *[F.array(*[month_sum(y, m).cast("double") for m in range(1, 13)]).alias(f"y{y}") for y in (first, second, last)])

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / 12

    def error(predicted: Column) -> Column:
        return mean(F.zip_with(predicted, F.col(f"y{last}"), lambda a, b: F.abs(a - b)))

    def predict(blend: tuple[float, float, float], earlier: Column, latest: Column) -> Column:
        recent, older, level = blend
        return F.zip_with(latest, earlier, lambda a, b: F.greatest(F.lit(0.0), recent * a + older * b + level * mean(latest)))

    y1, y2, y3 = (F.col(f"y{y}") for y in (first, second, last))
    tried = F.array(*[F.struct(error(predict(b, y1, y2)).alias("error"), F.lit(i).alias("order"),
                               predict(b, y2, y3).alias("months")) for i, b in enumerate(FORECAST_BLENDS)])
    best = spent.select("personalType", F.array_min(tried).alias("best"), error(y2).alias("naive_error"))
    return best.select("personalType", "naive_error", F.col("best.error").alias("model_error"),
                       F.posexplode("best.months").alias("at", "forecast")).select(
        "personalType", F.lit(last + 1).alias("year"), (F.col("at") + 1).alias("month"), "forecast", "model_error", "naive_error")


def yearly_drug_use(report: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """The registered-poor cohort's quantity of each drug per year, as ``quantity_<year>``, from monthly quantities."""
    used = report.where((F.col("type") == 0) & F.col("year").isin(list(years)))
    return used.groupBy("drugName").agg(
        *[F.coalesce(F.sum(F.when(F.col("year") == y, F.col("sum"))), F.lit(0)).alias(f"quantity_{y}") for y in sorted(years)])


def drug_use_forecast(yearly: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Next year's quantity of each drug, and the last year's as predicted from the two before it.

    A drug's use in one year is mostly chance, its share of all use much less so. The
    prediction is the mean of its last two shares, times the whole use of the last
    year. No setting is fitted, so ``backtest`` depends on nothing but the years before.
    """
    first, second, last = (f"quantity_{y}" for y in sorted(years))
    total = yearly.agg(*[F.sum(c).cast("double").alias(c) for c in (first, second, last)]).first()

    def predict(before: str, latest: str) -> Column:
        if not total[before]:
            return F.col(latest).cast("double")
        return (F.col(before) * F.lit(total[latest] / total[before]) + F.col(latest)) / 2

    return yearly.select("drugName", second, last, predict(first, second).alias("backtest"), predict(second, last).alias("forecast"))
