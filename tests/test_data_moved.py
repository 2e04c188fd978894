"""Large claim jobs shuffle codes instead of whole lines, and store compressed text."""

import tempfile

from claimlens.operators import documents
from claimlens.plans import claims, jobs, warehouse
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_item_names_are_looked_up_after_lines_meet_admissions(spark):
    plan = optimized(claims.wide_table(spark, SMALL))
    assert "Join LeftOuter" in plan.split("Union")[0]


def test_stored_wide_table_is_compressed(spark):
    assert all(f.endswith(".csv.gz") for f in jobs.build_wide_table(spark, SMALL).inputFiles())


def test_refreshed_wide_table_is_compressed(spark):
    paths = warehouse.refresh_warehouse(spark, SMALL, tempfile.mkdtemp(prefix="run-refresh-"))
    assert all(f.endswith(".csv.gz") for f in spark.read.text(paths["wide"]).inputFiles())


def test_reconciling_groups_lines_by_digest(spark):
    plan = optimized(jobs.reconcile_settlements(spark, SMALL))
    assert not any("ItemName" in line for line in plan.splitlines() if "Aggregate [" in line)


def test_large_admissions_are_told_apart_without_a_shuffle(spark):
    plan = optimized(documents.admission_documents(claims.claim_lines(spark, SMALL)))
    assert all("broadcast" in line for line in plan.splitlines() if "Join LeftAnti" in line)
