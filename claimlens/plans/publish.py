"""Publishing the reports: all are computed from one state of the claims, then they replace the stored ones.

The cleaned lines and admissions are stored first, so every report counts the
same claims even if new ones arrive meanwhile, and the sources are joined once
instead of once per report. Stored reports are only touched after all new ones are
finished. A run that was stopped can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import demography, diseases, drugs, fees
from claimlens.operators.warehouse import build_admissions
from claimlens.plans.claims import claim_lines
from claimlens.session import run_dir
from claimlens.sources.files import read_parquet, write_parquet
from claimlens.sources.stores import ReportStore
from claimlens.sources.tables import read_table


def front_end_reports(lines: DataFrame, admissions: DataFrame) -> dict[str, DataFrame]:
    """The reports that the front end reads, by the name of their stored table."""
    return {
        "top_drugs_cohort_compare": drugs.top_drugs_cohort_compare(drugs.drug_monthly_quantity(lines)),
        "class_monthly_fee": fees.class_monthly_fee(lines),
        "item_monthly_fee": fees.item_monthly_fee(lines),
        "admission_monthly_fee": fees.admission_monthly_fee(admissions),
        "age_histogram_json": demography.age_histogram_json(admissions),
        "disease_counts_by_age": diseases.disease_counts_by_age(admissions),
        "disease_selfpay_by_age": diseases.disease_selfpay_by_age(admissions),
        "disease_growth": diseases.disease_growth(admissions),
    }


def publish_reports(spark: SparkSession, data_dir: str, store: ReportStore) -> DataFrame:
    """Replace all reports in ``store`` and return the number of rows of each."""
    out = run_dir(spark, "publish")
    disease_dict = read_table(spark, data_dir, "disease_dict")
    lines = read_parquet(spark, write_parquet(claim_lines(spark, data_dir), f"{out}/lines"))
    admissions = read_parquet(spark, write_parquet(build_admissions(lines, disease_dict), f"{out}/admissions"))
    finished = {name: read_parquet(spark, write_parquet(report, f"{out}/{name}"))
                for name, report in front_end_reports(lines, admissions).items()}
    for name, report in finished.items():
        store.replace(report, name)
    counts = [(name, store.read(spark, name, report.schema).agg(F.count(F.lit(1))).first()[0]) for name, report in finished.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")
