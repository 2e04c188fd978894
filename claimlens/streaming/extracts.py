"""Continuous ingest of delivered extract lines.

Lines arrive as files of (source_file, line_no, line) rows. A streaming
de-duplication on (source_file, line_no) drops lines delivered again, even in
a later micro-batch, and keeps its keys in the checkpointed state store. Each
micro-batch is written under its own batch id with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead
of appending it twice. The target holds one folder per source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.sources.extracts import split_extract_lines

LINE_SCHEMA = "source_file string, line_no bigint, line string"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk), for
    de-duplication or per-key state too large for executor memory. Applies to
    queries started afterwards; a checkpoint keeps the provider it began with."""
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)


def extract_line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of delivered lines that appear in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _writer(target: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name", "batch_id")
         .parquet(target))

    return write_batch


def start_extract_ingest(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, rocksdb: bool = False) -> StreamingQuery:
    """Start the ingest of a stream of extract lines into ``target``.

    Progress and de-duplication state live in ``checkpoint``; restarting with
    the same checkpoint resumes where the last committed batch ended. With
    ``rocksdb`` the state store is switched to RocksDB first.
    """
    if rocksdb:
        use_rocksdb_state(lines.sparkSession)
    parsed = split_extract_lines(lines)
    writer = parsed.writeStream.foreachBatch(_writer(target)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """All ingested lines, one row per (source_file, line_no)."""
    return spark.read.parquet(target).select("source_file", "line_no", "table_name", "fields")
