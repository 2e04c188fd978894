"""The stored search index returns what a full search does, and reads little of the table."""

import pytest
from pyspark.sql import functions as F

from claimlens.operators.search import SEARCH_KEYS, search_admissions, store_search_index
from claimlens.plans.claims import admissions
from tests.compare import same_multiset
from tests.conftest import data_dir


def rows_read(df):
    """Rows that the scan of a collected query passed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


@pytest.mark.parametrize("by", SEARCH_KEYS)
def test_search_skips_most_groups_of_rows(spark, tmp_path, by):
    table = admissions(spark, data_dir("sf0.01")).cache()
    index = spark.read.parquet(store_search_index(table, str(tmp_path / "index"), rows_per_group=100))
    least = table.where(F.col(SEARCH_KEYS[by]) != "0").groupBy(SEARCH_KEYS[by]).count().orderBy("count", SEARCH_KEYS[by]).first()[0]
    for value in (least, "' OR 1=1"):
        found = search_admissions(index, by, value)
        assert rows_read(found) <= table.count() / 4
        assert same_multiset(found.collect(), search_admissions(table, by, value).collect())
