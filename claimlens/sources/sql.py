"""SQL over named views with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, views: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``query`` with named
    parameters (``:name``) bound from ``args``; values are never spliced into
    the SQL text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
