"""Streaming jobs: late re-deliveries and restarts from the checkpoint."""

import tempfile

import duckdb
from pyspark.sql import functions as F

from claimlens.sources.extracts import split_extract_lines
from claimlens.sources.tables import read_table
from claimlens.streaming import extracts as stream_extracts
from claimlens.streaming import settlements as stream_settlements
from tests.compare import same_multiset
from tests.conftest import data_dir


def test_extract_ingest_survives_restart_and_redelivery(spark):
    lines = read_table(spark, data_dir("sf0.01"), "extract_lines")
    root = tempfile.mkdtemp(prefix="run-stream-")
    src, target, checkpoint = f"{root}/in", f"{root}/tables", f"{root}/checkpoint"
    part = F.pmod(F.col("line_no"), F.lit(3))
    lines.where(part == 0).write.mode("append").parquet(src)
    lines.where(part == 1).limit(25).write.mode("append").parquet(src)
    stream = stream_extracts.extract_line_stream(spark, src, files_per_batch=1)
    stream_extracts.start_extract_ingest(stream, target, checkpoint).awaitTermination()
    first = stream_extracts.read_ingested(spark, target).count()
    # Second delivery after a stop: the rest, plus lines that already arrived.
    lines.where(part != 0).write.mode("append").parquet(src)
    lines.where(part == 0).limit(40).write.mode("append").parquet(src)
    stream = stream_extracts.extract_line_stream(spark, src, files_per_batch=2)
    stream_extracts.start_extract_ingest(stream, target, checkpoint).awaitTermination()
    got = stream_extracts.read_ingested(spark, target).collect()
    expected = split_extract_lines(lines).collect()
    assert 0 < first < len(got)
    assert same_multiset(got, expected)


def test_settlement_totals_keep_latest_settlement(spark):
    folder = data_dir("sf0.01")
    costs = read_table(spark, folder, "hos_cost")
    root = tempfile.mkdtemp(prefix="run-stream-")
    src, target, checkpoint = f"{root}/in", f"{root}/settlements", f"{root}/checkpoint"
    half = F.pmod(F.xxhash64("HosRegisterCode", "SettlementDate"), F.lit(2))
    costs.where(half == 0).write.mode("append").parquet(src)
    stream = stream_settlements.settlement_stream(spark, src)
    stream_settlements.start_settlement_upsert(stream, target, checkpoint).awaitTermination()
    costs.where(half == 1).write.mode("append").parquet(src)
    costs.where(half == 0).limit(30).write.mode("append").parquet(src)
    stream = stream_settlements.settlement_stream(spark, src)
    stream_settlements.start_settlement_upsert(stream, target, checkpoint).awaitTermination()
    kept = stream_settlements.read_settlements(spark, target)
    got = stream_settlements.settlement_totals(kept).collect()
    expected = duckdb.sql(f"""
        SELECT DT, count(*) AS admissions,
               CAST(sum(TRY_CAST(TotalFee AS DECIMAL(28, 8))) AS DECIMAL(18, 2)),
               CAST(sum(TRY_CAST(RealComp AS DECIMAL(28, 8))) AS DECIMAL(18, 2)),
               CAST(sum(TRY_CAST(SelfPay AS DECIMAL(28, 8))) AS DECIMAL(18, 2))
        FROM (SELECT *, row_number() OVER (PARTITION BY HosRegisterCode ORDER BY
                try_strptime(SettlementDate, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, TotalFee NULLS LAST,
                RealComp NULLS LAST, SelfPay NULLS LAST, SettlementDate NULLS LAST, Ecbc NULLS LAST,
                Zfdbbz NULLS LAST, Mzbcje NULLS LAST, DT NULLS LAST) AS rn
              FROM read_parquet('{folder}/hos_cost.parquet')) WHERE rn = 1
        GROUP BY DT""").fetchall()
    assert same_multiset(got, expected)
    assert kept.count() == kept.select("HosRegisterCode").distinct().count()


def test_compaction_keeps_one_current_row_per_admission(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-stream-")
    stream = stream_settlements.settlement_stream(spark, folder, "hos_cost.parquet")
    stream_settlements.start_settlement_upsert(stream, f"{root}/log", f"{root}/checkpoint").awaitTermination()
    snapshot = stream_settlements.compact_settlements(spark, f"{root}/log", f"{root}/snapshot")
    compacted = spark.read.parquet(snapshot)
    current = stream_settlements.read_settlements(spark, f"{root}/log")
    assert same_multiset(compacted.collect(), current.collect())
    keys = read_table(spark, folder, "hos_cost").select("HosRegisterCode").distinct().count()
    assert compacted.count() == keys


def test_ingest_with_rocksdb_state(spark):
    lines = read_table(spark, data_dir("sf0.001"), "extract_lines")
    root = tempfile.mkdtemp(prefix="run-stream-")
    lines.write.parquet(f"{root}/in")
    before = spark.conf.get(stream_extracts.STATE_STORE_SETTING)
    try:
        stream = stream_extracts.extract_line_stream(spark, f"{root}/in")
        stream_extracts.start_extract_ingest(stream, f"{root}/t", f"{root}/c", rocksdb=True).awaitTermination()
        assert spark.conf.get(stream_extracts.STATE_STORE_SETTING) == stream_extracts.ROCKSDB_PROVIDER
        got = stream_extracts.read_ingested(spark, f"{root}/t").collect()
        assert same_multiset(got, split_extract_lines(lines).collect())
    finally:
        spark.conf.set(stream_extracts.STATE_STORE_SETTING, before)
