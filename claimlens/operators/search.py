"""Admission search, paging, patient histories, SQL search and nested documents.

Search values are bound as literals or SQL parameters, never spliced into SQL
text, so quotes and SQL in a value are plain characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import format_date

SEARCH_KEYS = {"name": "Name", "id": "CertificateCode", "hosid": "HosRegisterCode"}
SEARCH_COLUMNS = [
    "CertificateCode", "Desc", "AllName", "Name", "Age", "Sex", "HosRegisterCode", "OutHosDate",
    "InHosDate", "DaysInHos", "TotalFee",
]
PAGE_ORDER = ["InHosDate", "HosRegisterCode"]
INDEX_GROUP_ROWS = 50_000


def search_admissions(admissions: DataFrame, by: str, value: str) -> DataFrame:
    """Admissions whose name, ID number or admission code equals ``value`` exactly."""
    if by not in SEARCH_KEYS:
        raise ValueError(f"by must be one of {sorted(SEARCH_KEYS)}")
    return admissions.where(F.col(SEARCH_KEYS[by]) == F.lit(value)).select(*SEARCH_COLUMNS)


def store_search_index(admissions: DataFrame, path: str, rows_per_group: int = INDEX_GROUP_ROWS) -> str:
    """Store what a search returns, so that looking up one value reads only a few groups of rows.

    The rows are sorted by ID number, which keeps a patient's admissions together, and
    each group has a Bloom filter for every search key. Spark skips groups whose filter
    or value range excludes the value. The admission code is part of the order, so a
    number that very many admissions share is spread over several files.
    """
    order = ["CertificateCode", "HosRegisterCode"]
    options = {"parquet.block.row.count.limit": rows_per_group}
    for column in SEARCH_KEYS.values():
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
    rows = admissions.select(*SEARCH_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.options(**options).parquet(path)
    return path


def paginate(results: DataFrame, page: int = 1, limit: int = 20, order=PAGE_ORDER) -> DataFrame:
    """One 1-based page of ``results`` in a total order, with each row's position ``row``.

    Each partition keeps only its first page * limit rows before the merge, so
    paging never moves a whole result through one task.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    start = (page - 1) * limit
    keys = [F.col(c).asc() for c in order]
    rows = results.orderBy(*keys).offset(start).limit(limit)
    return rows.withColumn("row", (F.row_number().over(Window.orderBy(*keys)) + F.lit(start)).cast("int")).orderBy(
        "row"
    )


def _after(order, last: Mapping) -> Column:
    """Whether a row comes after ``last`` in ascending order of the keys, NULL first."""
    beyond, level = F.lit(False), F.lit(True)
    for key in order:
        value = F.lit(last[key])
        more = F.col(key).isNotNull() if last[key] is None else F.coalesce(F.col(key) > value, F.lit(False))
        beyond, level = beyond | (level & more), level & F.col(key).eqNullSafe(value)
    return beyond


def next_page(results: DataFrame, last: Row | None = None, limit: int = 20, order=PAGE_ORDER) -> DataFrame:
    """The page that follows the row ``last``, or the first page without one.

    ``last`` is the last row of the page before, from here or from ``paginate``. Earlier
    rows are filtered out, not sorted again, so any page costs what the first one does.
    The keys in ``order`` must tell all rows apart.
    """
    if last is None:
        return paginate(results, 1, limit, order)
    page = paginate(results.where(_after(order, last.asDict())), 1, limit, order)
    return page.withColumn("row", (F.col("row") + F.lit(last["row"])).cast("int"))


def patient_history(results: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` matching admissions grouped by patient ID.

    Patient fields come from the group's first admission; ``Info`` lists the
    visits in order with dates as yyyy-MM-dd text and ``Times`` counts them.
    """
    first = results.orderBy(*[F.col(c).asc() for c in PAGE_ORDER]).limit(limit)
    visit = F.struct(
        F.col("InHosDate").alias("k1"),
        F.col("HosRegisterCode").alias("k2"),
        F.struct(
            F.col("HosRegisterCode"),
            format_date("InHosDate").alias("InHosDate"),
            format_date("OutHosDate").alias("OutHosDate"),
            F.col("DaysInHos").alias("DayInHos"),
        ).alias("info"),
        F.struct("Name", "Age", "Sex", "Desc", "AllName").alias("person"),
    )
    grouped = first.groupBy("CertificateCode").agg(
        F.count(F.lit(1)).alias("Times"), F.sort_array(F.collect_list(visit)).alias("visits")
    )
    return grouped.select(
        "CertificateCode",
        *[F.col("visits")[0]["person"][c].alias(c) for c in ("Name", "Age", "Sex", "Desc", "AllName")],
        "Times",
        F.transform("visits", lambda v: v["info"]).alias("Info"),
    )


NAME_SEARCH_SQL = """
SELECT DISTINCT CertificateCode, `Desc`, AllName, Name, Age, Sex, HosRegisterCode
FROM {view}
WHERE Name = :name
"""


def sql_name_search(spark: SparkSession, lines: DataFrame, name: str, view: str = "claim_lines") -> DataFrame:
    """Register cleaned lines as a temporary view and search it by name in SQL.

    The name is a bound parameter; one row per matching admission.
    """
    lines.createOrReplaceTempView(view)
    return spark.sql(NAME_SEARCH_SQL.format(view=view), args={"name": name})
