"""Stored-table jobs, stores, models and plan shape on the test tables."""

import tempfile

import pytest
from pyspark.sql import functions as F
from claimlens.operators import drugs
from claimlens.operators.warehouse import WIDE_COLUMNS, build_admissions
from claimlens.plans import jobs
from claimlens.plans.claims import admissions, claim_lines, wide_table
from claimlens.plans.warehouse import refresh_warehouse, stored_paths, stored_row_counts
from claimlens.sources import files
from claimlens.sources.stores import ReportStore, find_documents, write_documents
from claimlens.sources.tables import read_table
from tests.compare import same_multiset
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_admissions_from_rows_equal_admissions_from_lines(spark):
    for folder in (data_dir("odd"), SMALL):
        direct = admissions(spark, folder)
        via_lines = build_admissions(claim_lines(spark, folder), read_table(spark, folder, "disease_dict"))
        assert same_multiset(direct.collect(), via_lines.collect())


def test_warehouse_restart_gives_same_tables(spark):
    out = tempfile.mkdtemp(prefix="run-wh-")
    paths = stored_paths(out)
    # A run stopped after its first stage left only the wide table behind.
    files.write_csv(wide_table(spark, SMALL), paths["wide"])
    refresh_warehouse(spark, SMALL, out)
    counts = {r["table_name"]: r["row_count"] for r in stored_row_counts(spark, paths).collect()}
    refresh_warehouse(spark, SMALL, out, resume=False)
    again = {r["table_name"]: r["row_count"] for r in stored_row_counts(spark, paths).collect()}
    assert counts == again
    assert counts["wide"] == wide_table(spark, SMALL).count()
    assert counts["lines"] == claim_lines(spark, SMALL).count()
    assert counts["admissions"] == admissions(spark, SMALL).count()
    stored = files.read_csv(spark, paths["wide"], WIDE_COLUMNS)
    assert same_multiset(stored.collect(), wide_table(spark, SMALL).collect())


def test_purge_replaces_stored_lines(spark):
    purged = jobs.purge_invalid_lines(spark, data_dir("odd"))
    assert purged.where((F.col("DiseaseCode") == "66666") | (F.col("DaysInHos") < 0)).count() == 0
    lines = claim_lines(spark, data_dir("odd"))
    assert purged.count() == lines.where(F.col("DiseaseCode") != "66666").count()


def test_report_store_appends_and_slices(spark):
    store = ReportStore({"path": tempfile.mkdtemp(prefix="run-store-")}, "parquet")
    df = spark.createDataFrame([("a", 2019, 0), ("b", 2018, 1)], "drugName string, year int, type int")
    store.append(df, "drugNumList")
    assert same_multiset(store.read(spark, "drugNumList", df.schema).collect(), df.collect())
    store.append(df, "drugNumList")
    assert store.read(spark, "drugNumList", df.schema).count() == 4
    assert store.read(spark, "drugNumList", df.schema, year=2019, type=0).count() == 2


def test_documents_round_trip_nested(spark):
    target = tempfile.mkdtemp(prefix="run-docs-") + "/docs"
    df = spark.createDataFrame(
        [(2019, "男", 0, "0-9", ["a", "b"], [("a", 2), ("b", 1)]), (2019, "女", 1, "0-9", [], [])],
        "DT int, Sex string, PersonalType int, age string, DiseaseList array<string>, "
        "DiseaseNumList array<struct<name:string,value:bigint>>")
    write_documents(df, target)
    back = find_documents(spark, target, df.schema, Sex="男")
    assert back.collect() == df.where(F.col("Sex") == "男").collect()


def test_reconcile_matrix_finds_planted_change(spark):
    lines = claim_lines(spark, SMALL)
    matrix = drugs.drug_matrix(lines)
    assert drugs.reconcile_matrix(matrix, lines).count() == 0
    cell = matrix.orderBy("HosRegisterCode", "drugName").first()
    planted = matrix.withColumn(
        "quantity",
        F.when((F.col("HosRegisterCode") == cell["HosRegisterCode"]) & (F.col("drugName") == cell["drugName"]),
               F.col("quantity") + 5).otherwise(F.col("quantity")))
    diff = drugs.reconcile_matrix(planted, lines).collect()
    assert [(r["HosRegisterCode"], r["drugName"], r["matrix_value"] - r["recomputed"]) for r in diff] == [
        (cell["HosRegisterCode"], cell["drugName"], 5)]
    assert drugs.differing_parts(matrix, drugs.drug_matrix(lines)).count() == 0
    assert drugs.differing_parts(planted, matrix).count() == 1


def test_reconcile_matrix_covers_missing_negative_and_split_cells(spark):
    lines = spark.createDataFrame(
        [("A", "x", 3), ("A", "x", -5), ("B", "y", 4), ("C", "z", None), ("D", "0", 9), ("E", "w", 0)],
        "HosRegisterCode string, DrugName string, Count int")
    stored = "HosRegisterCode string, drugName string, quantity bigint"
    same = spark.createDataFrame([("A", "x", -2), ("B", "y", 1), ("B", "y", 3)], stored)
    assert drugs.reconcile_matrix(same, lines).collect() == []
    other = spark.createDataFrame([("A", "x", 2), ("F", "v", 7)], stored)
    assert sorted(map(tuple, drugs.reconcile_matrix(other, lines).collect())) == [
        ("A", "x", 2, -2), ("B", "y", 0, 4), ("F", "v", 7, 0)]


@pytest.mark.parametrize("name", ["yearly_reimbursement", "drug_monthly_quantity", "disease_counts_by_age",
                                  "region_distribution", "top_drugs_cohort_compare", "age_pyramid",
                                  "paginate_search", "drug_matrix"])
def test_plans_stay_in_the_jvm(spark, name):
    plan = getattr(jobs, name)(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_year_filter_prunes_stored_partitions(spark):
    stored = jobs.clean_claims(spark, SMALL)
    plan = stored.where(F.col("DT") == 2019)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(DT" in plan


def test_approx_patients_within_ten_percent(spark):
    from claimlens.operators.demography import with_area

    folder = data_dir("sf0.01")
    approx = jobs.approx_region_patients(spark, folder)
    exact = with_area(admissions(spark, folder), read_table(spark, folder, "canton"), None).groupBy(
        "CantonName", "DT").agg(F.count_distinct("CertificateCode").alias("exact"))
    joined = approx.join(exact, [approx.CantonName.eqNullSafe(exact.CantonName), approx.DT == exact.DT])
    rows = joined.select("patients", "exact").collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(abs(r["patients"] - r["exact"]) <= 0.1 * r["exact"] for r in rows)


def test_parameter_sweep_shape(spark):
    rows = jobs.parameter_sweep(spark, SMALL).collect()
    assert len(rows) == 23
    assert {r["sweep"] for r in rows} == {"maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain"}
    assert all(r["rmse"] > 0 and r["seconds"] > 0 for r in rows)
    gains = [r for r in rows if r["sweep"] == "minInfoGain"]
    assert all(r["maxDepth"] == 10 and r["maxBins"] == 100 and r["minInstancesPerNode"] == 5 for r in gains)


def test_reports_read_a_finished_warehouse(spark):
    folder = data_dir("sf0.001")
    expected = {n: getattr(jobs, n)(spark, folder).collect()
                for n in ("drug_monthly_quantity", "yearly_reimbursement", "age_pyramid", "audit_claims")}
    out = tempfile.mkdtemp(prefix="run-wh-")
    refresh_warehouse(spark, folder, out)
    spark.conf.set("claimlens.warehouse.dir", out)
    try:
        lines = claim_lines(spark, folder)
        assert "FileScan parquet" in lines._jdf.queryExecution().executedPlan().toString()
        for name, rows in expected.items():
            assert same_multiset(getattr(jobs, name)(spark, folder).collect(), rows)
        pruned = lines.where(F.col("DT") == 2019)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(DT" in pruned
    finally:
        spark.conf.unset("claimlens.warehouse.dir")


def test_local_session_without_checkpoint_setting_gets_its_own_folder(spark):
    from claimlens import session as claim_session

    class NoCheckpointConf:
        def __init__(self, conf):
            self.conf = conf

        def get(self, key, default=None):
            return None if key == "spark.checkpoint.dir" else self.conf.get(key, default)

        def set(self, key, value):
            self.conf.set(key, value)

    class LocalSession:
        def __init__(self, real):
            self.conf = NoCheckpointConf(real.conf)
            self.sparkContext = real.sparkContext

    before = spark.conf.get(claim_session.SHARED_SETTING, None)
    try:
        spark.conf.unset(claim_session.SHARED_SETTING)
        fake = LocalSession(spark)
        first = claim_session.shared_dir(fake)
        assert first == claim_session.shared_dir(fake) and "claimlens-" in first
        assert spark.sparkContext.getCheckpointDir().startswith("file:" + first)
    finally:
        if before:
            spark.conf.set(claim_session.SHARED_SETTING, before)
        else:
            spark.conf.unset(claim_session.SHARED_SETTING)


def test_top_n_is_limited_before_the_shuffle(spark):
    plan = jobs.top_drugs_cohort_compare(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_disease_lookup_of_unknown_slice_is_empty(spark):
    assert jobs.disease_report_lookup(spark, SMALL, dt=1999, sex="男", person_type=0).count() == 0
    found = jobs.disease_report_lookup(spark, SMALL, dt=2019, sex="女", person_type=1).collect()
    assert len(found) == 10 and {r["Sex"] for r in found} == {"女"}


def test_drug_report_readback_slices(spark):
    whole = jobs.drug_report_readback(spark, SMALL).collect()
    sliced = jobs.drug_report_readback(spark, SMALL, year=2019, type_id=1, drug_type="乙类").collect()
    expected = [r for r in whole if r["year"] == 2019 and r["type"] == 1 and r["drugType"] == "乙类"]
    assert sliced and same_multiset(sliced, expected)
