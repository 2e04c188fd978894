"""Latest settlement per admission from a settlement stream, and yearly totals.

A streaming aggregation keeps, per admission, the best settlement seen so far
(latest SettlementDate, NULL oldest; ties to the smallest remaining columns).
Each micro-batch emits the admissions it changed, which are written under the
batch id (replays overwrite their own output). The settlement table is read
merge-on-read: per admission, the best of its logged versions, which is the
state's current value. ``compact_settlements`` folds the log into a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.sources.tables import SOURCE_COLUMNS
from claimlens.streaming.extracts import use_rocksdb_state

COST_COLUMNS = SOURCE_COLUMNS["hos_cost"]
COST_SCHEMA = ", ".join(f"{c} string" for c in COST_COLUMNS)
SUM_TYPE = "decimal(28,8)"


def _best_settlement() -> Column:
    ts = F.unix_timestamp(F.try_to_timestamp(F.col("SettlementDate"), F.lit("yyyy-MM-dd HH:mm:ss")))
    order = [ts.isNull().alias("o_null"), (-ts).alias("o_ts")]
    rest = [c for c in COST_COLUMNS if c != "HosRegisterCode"]
    for i, c in enumerate(rest):
        order += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.min(F.struct(*order, F.struct(*[F.col(c) for c in rest]).alias("row"))).alias("best")


def latest_settlements(costs: DataFrame) -> DataFrame:
    """Per admission, the kept settlement (works on batch and streaming input)."""
    return costs.groupBy("HosRegisterCode").agg(_best_settlement())


def settlement_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COST_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_settlement_upsert(costs: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True, rocksdb: bool = False) -> StreamingQuery:
    """Maintain the latest settlement per admission from a stream into ``target``.

    With ``rocksdb`` the per-admission state is kept in the RocksDB state store.
    """
    if rocksdb:
        use_rocksdb_state(costs.sparkSession)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    writer = (latest_settlements(costs).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_settlements(spark: SparkSession, target: str) -> DataFrame:
    """The settlement table: one current row per admission."""
    log = spark.read.parquet(target).select("HosRegisterCode", "best")
    current = log.groupBy("HosRegisterCode").agg(F.min("best").alias("best"))
    return current.select("HosRegisterCode", *[F.col(f"best.row.{c}").alias(c) for c in COST_COLUMNS[1:]])


def compact_settlements(spark: SparkSession, target: str, snapshot: str) -> str:
    """Write the current settlement table as one snapshot folder."""
    read_settlements(spark, target).write.mode("overwrite").parquet(snapshot)
    return snapshot


def settlement_totals(settlements: DataFrame) -> DataFrame:
    """Per data year: kept settlements and exact sums of their amounts
    (unparseable amounts ignored), shown as decimal(18,2)."""
    return settlements.groupBy("DT").agg(
        F.count(F.lit(1)).alias("admissions"),
        *[F.sum(F.col(c).try_cast(SUM_TYPE)).cast("decimal(18,2)").alias(c)
          for c in ("TotalFee", "RealComp", "SelfPay")],
    )
