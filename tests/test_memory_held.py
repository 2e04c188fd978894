"""Large claim jobs stream lines through their tasks instead of holding them to sort them."""

import tempfile

import pytest

from claimlens import session
from claimlens.operators.warehouse import ADMISSION_COLUMNS, join_prescriptions
from claimlens.plans import claims, jobs
from claimlens.sources import files
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def joins_of_lines(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join [HosRegisterCode" in line and "Inner" in line]


def test_lines_meet_admissions_unsorted(spark):
    found = joins_of_lines(claims.wide_table(spark, SMALL))
    assert found and all("ShuffledHashJoin" in line for line in found)


def test_matrix_check_recomputes_quantities_from_unsorted_lines(spark):
    found = joins_of_lines(jobs.reconcile_matrix(spark, SMALL))
    assert found and all("ShuffledHashJoin" in line for line in found)


def test_large_admission_partitions_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 1)
    found = joins_of_lines(claims.wide_table(spark, SMALL))
    assert found and all("SortMergeJoin" in line for line in found)


@pytest.mark.parametrize("most", [0, session.BROADCAST_MAX_ROWS])
def test_every_join_keeps_repeated_lines_and_admissions_without_lines(spark, monkeypatch, most):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", most)
    admissions = spark.createDataFrame([(code, *[None] * 16) for code in ("a", "b", "")],
                                       ", ".join(f"`{c}` string" for c in ADMISSION_COLUMNS))
    lines = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", None), ("", "y"), (None, "z"), ("unknown", "z")],
                                  "HosRegisterCode string, ItemCode string")
    got = join_prescriptions(admissions, lines, bound=admissions).select("HosRegisterCode", "ItemCode").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", "x"), ("a", "x"), ("a", None), ("", "y"), ("b", None)], key=str)


def last_plan(spark):
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()


def test_partitioned_tables_are_written_unsorted(spark):
    before = spark.conf.get(files.OPEN_FILES_SETTING)
    path = files.write_parquet(spark.range(9).selectExpr("id", "id % 3 AS DT"), f"{tempfile.mkdtemp(prefix='run-parts-')}/t", ["DT"])
    assert "WriteFiles" in last_plan(spark) and "Sort" not in last_plan(spark)
    assert spark.conf.get(files.OPEN_FILES_SETTING) == before
    assert len(spark.read.parquet(path).select("DT").distinct().collect()) == 3


def test_more_partitions_than_open_files_keep_every_row(spark):
    rows = [(i % 3 or None, i % (3 * files.OPEN_FILES) or None) for i in range(200)] * 2
    made = spark.createDataFrame(rows, "id int, DT int").coalesce(1)
    path = files.write_parquet(made, f"{tempfile.mkdtemp(prefix='run-parts-')}/t", ["DT"])
    got = spark.read.parquet(path).select("id", "DT").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
