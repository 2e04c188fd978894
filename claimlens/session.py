"""Session helpers: storage locations and small-table join guard."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (areas, dictionaries, catalogs) are broadcast only when they
# are proven to hold at most this many rows; larger ones use a shuffled join.
BROADCAST_MAX_ROWS = 200_000


SHARED_SETTING = "claimlens.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate and output tables shared by all executors.

    Uses ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh folder of its own, remembered under
    ``claimlens.shared.dir`` and registered as the checkpoint folder; a cluster
    session must name a shared one.
    """
    path = spark.conf.get(SHARED_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="claimlens-")
    spark.conf.set(SHARED_SETTING, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only when it is small.

    The check counts at most ``max_rows + 1`` rows of ``bound`` (default: the
    lookup itself). A lookup derived from a source table by filtering or
    de-duplication never has more rows than that source, so passing the raw
    source as ``bound`` proves the same limit with a plain scan. A lookup past
    the limit falls back to a shuffled join, which adaptive execution may still
    turn into a broadcast at run time.
    """
    check = small if bound is None else bound
    if check.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def partition_join_hint(spark: SparkSession, bound: DataFrame) -> str:
    """How to join the partitions of a large table with those of one that has no more rows than ``bound``.

    If a partition gets few rows of the latter, these are hashed and the large table
    streams past them unsorted. Otherwise both are sorted, which can go to disk. The
    join key must be unique in the hashed table, so that its rows spread evenly.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return "shuffle_hash" if bound.count() <= BROADCAST_MAX_ROWS * partitions else "merge"
