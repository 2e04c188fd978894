"""Drug-use reports: names, monthly quantities, cohort comparison and matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import clamp_quantity, cohort, month_series, normalize_name, register_month

MONTHS = [f"m{m}" for m in range(1, 13)]
REPORT_COLUMNS = ["drugName", *MONTHS, "year", "type", "drugType", "sum"]
MATRIX_PARTS = 4096  # parts of a matrix that are checked on their own
CHECKSUM_PRIMES = (2**31 - 1, 2**31 - 19)


def _catalogued(lines: DataFrame) -> DataFrame:
    """Lines whose item is in a catalog (the raw DrugName is not the '0' fill)."""
    return lines.where(F.col("DrugName") != "0")


def drug_vocabulary(lines: DataFrame) -> DataFrame:
    """Distinct normalized names of catalogued items on the lines, the empty name included."""
    return _catalogued(lines).select(normalize_name("DrugName").alias("drugName")).distinct()


def drug_monthly_quantity(lines: DataFrame, year: int | None = None, drug_class: str | None = None) -> DataFrame:
    """Monthly quantity per cohort, year, class and normalized drug.

    Each line counts its quantity truncated to an integer, returns clamped to 0.
    Lines whose normalized name is '0' are excluded. ``sum`` is the yearly total.
    """
    df = lines
    if year is not None:
        df = df.where(F.col("DT") == year)
    if drug_class is not None:
        df = df.where(F.col("CompRatio_Type") == drug_class)
    df = df.select(
        normalize_name("DrugName").alias("drugName"),
        register_month("RegisterDate").alias("month"),
        clamp_quantity(F.col("Count").cast("bigint")).alias("qty"),
        F.col("DT").alias("year"),
        cohort().alias("type"),
        F.col("CompRatio_Type").alias("drugType"),
    ).where(F.col("drugName") != "0")
    grouped = df.groupBy("type", "year", "drugType", "drugName").agg(*month_series("qty", "month"))
    total = F.col("m1")
    for m in MONTHS[1:]:
        total = total + F.col(m)
    return grouped.select("drugName", *MONTHS, "year", "type", "drugType", total.alias("sum"))


def top_drugs_cohort_compare(report: DataFrame, n: int = 20) -> DataFrame:
    """Cohort 0's top ``n`` drugs per (year, drugType) by yearly quantity, each
    paired with cohort 1's row for the same drug (zeros when cohort 1 never used it).

    Ties in ``sum`` are broken by drugName; ``rank`` is shared by both rows.
    """
    by_group = Window.partitionBy("year", "drugType").orderBy(F.col("sum").desc(), F.col("drugName").asc())
    top = report.where(F.col("type") == 0).withColumn("rank", F.row_number().over(by_group)).where(
        F.col("rank") <= n
    )
    other = report.where(F.col("type") == 1).select(
        "year", "drugType", "drugName", *[F.col(c).alias(f"o_{c}") for c in MONTHS + ["sum"]]
    )
    paired = top.join(other, ["year", "drugType", "drugName"], "left")
    cohort1 = paired.select(
        "drugName",
        *[F.coalesce(F.col(f"o_{c}"), F.lit(0).cast("bigint")).alias(c) for c in MONTHS],
        "year",
        F.lit(1).alias("type"),
        "drugType",
        F.coalesce(F.col("o_sum"), F.lit(0).cast("bigint")).alias("sum"),
        "rank",
    )
    return top.select(*REPORT_COLUMNS, "rank").unionByName(cohort1)


def top_rows_per_drug_year(report: DataFrame, type_id: int, drug_type: str, k: int = 2) -> DataFrame:
    """Rows among the ``k`` largest totals of their drug and year, for one cohort and class.

    A row's position counts every stored row of the same drug and year (any
    cohort or class) whose total is at least its own, ties included, so tied
    rows at the boundary all drop out. Ordered by year, total descending, name.
    """
    w = Window.partitionBy("drugName", "year").orderBy(F.col("sum").desc())
    ranked = report.withColumn("_c", F.count(F.lit(1)).over(w))
    return (
        ranked.where((F.col("_c") <= k) & (F.col("type") == type_id) & (F.col("drugType") == drug_type))
        .drop("_c")
        .orderBy(F.col("year").asc(), F.col("sum").desc(), F.col("drugName").asc())
    )


def drug_matrix(lines: DataFrame) -> DataFrame:
    """Admission-by-drug quantities in long form (HosRegisterCode, drugName, quantity).

    Quantities are truncated to integers and summed without clamping returns.
    """
    return _quantities(lines).groupBy("HosRegisterCode", "drugName").agg(F.sum("quantity").alias("quantity"))


def drug_matrix_wide(matrix: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The long matrix pivoted to one column per drug name, absent cells 0.

    ``vocabulary`` bounds the width and must be supplied by the caller.
    """
    return (
        matrix.groupBy("HosRegisterCode").pivot("drugName", vocabulary).agg(F.first("quantity")).fillna(0)
    )


def _quantities(lines: DataFrame) -> DataFrame:
    """One row per catalogued line with its cell of the matrix and its whole quantity."""
    return _catalogued(lines).select("HosRegisterCode", normalize_name("DrugName").alias("drugName"),
                                     F.col("Count").cast("bigint").alias("quantity"))


def _part() -> Column:
    return F.pmod(F.xxhash64("HosRegisterCode"), F.lit(MATRIX_PARTS)).cast("int")


def matrix_checksums(cells: DataFrame) -> DataFrame:
    """Two checksums of the quantities in each part of a long matrix, whatever its order.

    Every quantity is weighed with a hash of its cell before the sum. The lines that
    make up a cell so give the same checksum as the cell itself, and no line has to be
    grouped by cell. Sums are taken modulo a prime, which keeps them within 64 bits.
    """
    cell = F.struct("HosRegisterCode", "drugName")
    weighed = [
        F.pmod(F.pmod("quantity", F.lit(p)) * F.pmod(F.xxhash64(F.lit(p), cell), F.lit(p)), F.lit(p)).alias(f"c{i}")
        for i, p in enumerate(CHECKSUM_PRIMES)
    ]
    sums = cells.where("quantity is not null").select(_part().alias("part"), *weighed).groupBy("part").agg(
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(CHECKSUM_PRIMES))])
    return sums.select("part", *[F.pmod(f"c{i}", F.lit(p)).alias(f"c{i}") for i, p in enumerate(CHECKSUM_PRIMES)])


def differing_parts(a: DataFrame, b: DataFrame) -> DataFrame:
    """The parts, at most MATRIX_PARTS, in which two long matrices have other checksums."""
    sums = [f"c{i}" for i in range(len(CHECKSUM_PRIMES))]
    both = matrix_checksums(a).unionByName(matrix_checksums(b).select("part", *[(-F.col(c)).alias(c) for c in sums]))
    left = both.groupBy("part").agg(*[F.sum(c).alias(c) for c in sums])
    return left.where(" or ".join(f"{c} != 0" for c in sums)).select("part")


def reconcile_matrix(matrix: DataFrame, lines: DataFrame) -> DataFrame:
    """Cells where a stored long matrix differs from quantities recomputed from lines.

    Cells absent on one side count as 0; equal cells are not returned. Checksums are
    compared first, and only admissions in parts that differ are looked at cell by cell.
    """
    fresh = _quantities(lines)
    parts = F.broadcast(differing_parts(matrix, fresh))
    zero = F.lit(0).cast("bigint")
    sides = matrix.select("HosRegisterCode", "drugName", F.col("quantity").alias("matrix_value"), zero.alias("recomputed")).unionByName(
        fresh.select("HosRegisterCode", "drugName", zero.alias("matrix_value"), F.col("quantity").alias("recomputed")))
    cells = sides.withColumn("part", _part()).join(parts, "part", "left_semi").groupBy("HosRegisterCode", "drugName").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("matrix_value", "recomputed")])
    return cells.where("matrix_value != recomputed")


def drug_notes(lines: DataFrame) -> DataFrame:
    """The eight line-item columns of the drug-notes table, with numeric casts."""
    return lines.select(
        "HosRegisterCode", "ItemName", "Expense_Type_Name", "DrugName", "CompRatio_Type",
        F.col("Count").try_cast("int").alias("Count"),
        F.col("FeeSum").cast("double").alias("FeeSum"),
        F.col("UnallowedComp").cast("double").alias("UnallowedComp"),
    )


def admission_items(notes: DataFrame, code: str) -> DataFrame:
    """Drug-notes rows of one admission, compared by exact admission code."""
    return notes.where(F.col("HosRegisterCode") == F.lit(code))
