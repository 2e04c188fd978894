"""Table profiles: row counts with each column's name, position and type."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name) with position, type and row count.

    Column metadata comes from each table's schema; all row counts are computed
    in one job (one partial count per table, unioned).
    """
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()],
    )
    columns = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    meta = spark.createDataFrame(columns, "table_name string, column_name string, position int, data_type string")
    return meta.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "row_count"
    ).orderBy("table_name", "position")
