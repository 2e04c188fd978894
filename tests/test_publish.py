"""Publishing all reports into one store, again and after the sources changed."""

import shutil

from claimlens.plans import jobs
from claimlens.plans.publish import publish_reports
from claimlens.sources.stores import ReportStore
from tests.compare import same_multiset
from tests.conftest import data_dir


def test_published_reports_replace_the_earlier_ones(spark, tmp_path):
    store = ReportStore({"path": str(tmp_path / "reports")}, "parquet")
    folder = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)

    def published():
        return {r.report: r.row_count for r in publish_reports(spark, str(folder), store).collect()}

    first = published()
    fewer = spark.read.parquet(f"{data_dir('sf0.001')}/hos_register.parquet").where("DT != '2019'").toPandas()
    fewer.to_parquet(folder / "hos_register.parquet")
    spark.catalog.clearCache()
    second = published()
    assert len(second) == 8 and sum(second.values()) < sum(first.values())
    for name, n in second.items():
        assert store.read(spark, name).count() == n
    for name in ("class_monthly_fee", "disease_growth", "age_histogram_json"):
        assert same_multiset(store.read(spark, name).collect(), getattr(jobs, name)(spark, str(folder)).collect())
