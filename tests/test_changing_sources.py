"""Reports, refreshes and streams after the source tables changed or were stored as folders."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators.readmission import next_admission
from claimlens.plans import jobs
from claimlens.plans.claims import admissions
from claimlens.plans.warehouse import refresh_warehouse, stored_row_counts
from claimlens.sources.stores import ReportStore
from tests.compare import same_multiset
from tests.conftest import data_dir


@pytest.fixture
def folder(spark, tmp_path):
    """A copy of the tables in which the growing ones are folders of part files.

    Only contents are copied, so it can be changed where the tables can't.
    """
    out = tmp_path / "tables"
    out.mkdir()
    for table in Path(data_dir("sf0.001")).glob("*.parquet"):
        if table.stem in ("hos_cost", "extract_lines", "hos_register"):
            spark.read.parquet(str(table)).repartition(3).write.parquet(str(out / table.name))
        else:
            shutil.copyfile(table, out / table.name)
    return str(out)


def test_reports_and_refresh_follow_the_sources(spark, folder, tmp_path):
    out = str(tmp_path / "warehouse")
    before = jobs.yearly_reimbursement(spark, folder).collect()
    counts = stored_row_counts(spark, refresh_warehouse(spark, folder, out)).collect()
    more = spark.read.parquet(f"{folder}/hos_register.parquet").withColumn("HosRegisterCode", F.concat(F.lit("N"), "HosRegisterCode"))
    cost = spark.read.parquet(f"{folder}/hos_cost.parquet").withColumn("HosRegisterCode", F.concat(F.lit("N"), "HosRegisterCode"))
    more.checkpoint().write.mode("append").parquet(f"{folder}/hos_register.parquet")
    cost.checkpoint().write.mode("append").parquet(f"{folder}/hos_cost.parquet")
    after = jobs.yearly_reimbursement(spark, folder).collect()
    assert [r["Fee"] for r in after] == [2 * r["Fee"] for r in before]
    again = stored_row_counts(spark, refresh_warehouse(spark, folder, out)).collect()
    assert again[2]["row_count"] == 2 * counts[2]["row_count"]
    spark.conf.set("claimlens.warehouse.dir", out)
    try:
        with pytest.raises(ValueError):
            jobs.yearly_reimbursement(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset("claimlens.warehouse.dir")


def test_streams_read_folder_tables(spark, folder):
    single = data_dir("sf0.001")
    for job in (jobs.streaming_settlement_totals, jobs.streaming_extract_ingest):
        assert same_multiset(job(spark, folder).collect(), job(spark, single).collect())


def test_reading_reports_changes_nothing(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "report_store", lambda _: ReportStore({"path": str(tmp_path)}, "parquet"))
    single = data_dir("sf0.001")
    for job in (jobs.drug_report_readback, jobs.top_rows_per_drug_year, jobs.age_histogram_json):
        first = job(spark, single).collect()
        assert first and same_multiset(first, job(spark, single).collect())


def test_next_admission_equals_a_window_over_many_partitions(spark):
    rows = admissions(spark, data_dir("sf0.01")).where("CertificateCode is not null and CertificateCode != '0'")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = next_admission(rows, 64).select("HosRegisterCode", "next_code").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = Window.partitionBy("CertificateCode").orderBy("InHosDate", "HosRegisterCode")
    assert same_multiset(found, rows.select("HosRegisterCode", F.lead("HosRegisterCode").over(order)).collect())
