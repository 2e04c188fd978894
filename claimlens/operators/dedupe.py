"""Keep one row per key under a total order.

Deduplication is an arg-min aggregation: every row is keyed by a sort struct
and ``min`` picks the winner. Aggregation combines rows map-side before the
shuffle, so a key carrying a large share of all rows never lands whole in one
task, and the choice does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    latest: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest ``latest`` value first (NULL oldest),
    then the smallest by the remaining columns in table order, NULLs last.

    ``latest`` must be numeric (for example a year or epoch seconds).
    Rows are returned with all columns, unchanged.
    """
    others = [c for c in df.columns if c not in keys]
    order: list[Column] = []
    if latest is not None:
        order += [latest.isNull(), -latest.cast("double")]
    for c in others:
        order += _nulls_last(F.col(c))
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("best"))
    # The columns' values are part of the order, each after its NULL flag, so they needn't be carried a second time.
    first = len(order) - 2 * len(others) + 1
    return picked.select(*keys, *[F.col(f"best.o{first + 2 * i}").alias(c) for i, c in enumerate(others)]).select(*df.columns)


def dedupe_persons(persons: DataFrame) -> DataFrame:
    """One person record per ID number; the latest data year wins.

    Records without an ID are dropped. The ID is compared as exact text.
    """
    with_id = persons.where(F.col("CertificateCode").isNotNull())
    return keep_one_per_key(with_id, ["CertificateCode"], latest=F.col("DT").try_cast("int"))
