"""Word patterns and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import run_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


# Folders that tables were stored in within each open scratch block, the innermost last.
_scratch: list[list[str]] = []


# Tasks hold whole row groups in memory. By default, Parquet measures one for the first time after 100 rows.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}

# Bits in one bitmap of Spark's bitmap functions, and how many of these bitmaps a list of ids gets at most.
BITMAP_BITS = 1 << 15
MOST_BITMAPS = 1 << 11


def stored(df: DataFrame, name: str, compression: str | None = None, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    This cuts the lineage: later jobs and retries after a lost executor read
    the files instead of repeating the work. Rows of a megabyte or more need
    ``large_rows``, which keeps the files' row groups small.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path, compression=compression)
    if _scratch:
        _scratch[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that were stored on the way to it.

    Without this, an operator's intermediate tables stay on disk for as long as the
    shared folder does. Only folders that this call has made are removed.
    """
    _scratch.append([])
    try:
        out = make()
        spark = out.sparkSession
        path = f"{run_dir(spark, name)}/{name}"
        out.write.parquet(path)
    finally:
        made = _scratch.pop()
    for folder in made:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    if _scratch:
        _scratch[-1].append(path)
    return spark.read.schema(out.schema).parquet(path)


def without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose doc_id is not in ``keys``, a table with only that column.

    A list that grows with the corpus can't be broadcast, and a join would shuffle
    all texts to drop a few. So a bitmap of hashed ids is broadcast first, of 8 MB at
    most. Rows whose bit isn't set stay where they are; only the others are joined.
    """
    pages = min(MOST_BITMAPS, keys.count() * 16 // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(pages * BITMAP_BITS))
    page, bit = (place / BITMAP_BITS).cast("int"), place % BITMAP_BITS
    bitmaps = F.broadcast(keys.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = df.withColumn("_page", page).join(bitmaps, "_page", "left")
    doubtful = marked.where(listed).select(*df.columns).join(keys, "doc_id", "left_anti")
    return marked.where(~listed).select(*df.columns).unionByName(doubtful.select(*df.columns))


def smaller_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, for work that takes many times the memory of its input."""
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for mapInArrow that gives its memory back when a task ends.

    Python workers live on between tasks. Arrow would keep what it has freed, also
    while later jobs need the executor's memory for other things.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return task


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
