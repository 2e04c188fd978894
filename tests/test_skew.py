"""Exact results when one admission holds a third of all lines and one patient a third of all admissions."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from claimlens.plans import jobs
from claimlens.plans.oracles import oracle_queries
from claimlens.sources.tables import read_table
from tests.compare import same_multiset
from tests.conftest import data_dir
from tests.test_oracles import TABLES

CHECKED = ["build_wide_table", "drug_monthly_quantity", "drug_matrix", "yearly_allowed_comp", "readmission_rate",
           "age_pyramid", "disease_counts_by_age", "yearly_reimbursement", "build_admissions", "institution_load"]


@pytest.fixture(scope="module")
def skewed(spark):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-skew-")
    register = read_table(spark, src, "hos_register")
    hot_admission = register.agg(F.min("HosRegisterCode")).first()[0]
    hot_patient = register.where(F.col("CertificateCode").isNotNull()).agg(F.min("CertificateCode")).first()[0]
    for t in TABLES:
        df = read_table(spark, src, t)
        if t == "prescription_detail":
            extra = df.withColumn("HosRegisterCode", F.lit(hot_admission))
            df = df.unionByName(extra.limit(df.count() // 2))
        if t == "hos_register":
            pick = F.pmod(F.xxhash64("HosRegisterCode"), F.lit(3)) == 0
            df = df.withColumn("CertificateCode", F.when(pick, F.lit(hot_patient)).otherwise(F.col("CertificateCode")))
        df.coalesce(2).write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", CHECKED)
def test_skewed_tables_match_reference_sql(spark, skewed, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed}/{t}.parquet/*.parquet')")
    expected = con.execute(oracle_queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, skewed).collect()
    assert len(got) == len(expected)
    assert same_multiset(got, expected)
