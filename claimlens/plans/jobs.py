"""Runnable jobs: each takes a Spark session and a folder of source tables.

Every job reads the whole source tables of ``data_dir`` (or data Spark derives
from them) and returns a DataFrame. Jobs that store tables write into a new
folder under the session's shared folder (``spark.checkpoint.dir``) and return
what they stored, read back. Report stores take their connection options from
the session configuration (``claimlens.reports.*``); without a URL they fall
back to Parquet folders under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.ml import classification as clf
from claimlens.ml import clustering, features, regression
from claimlens.operators import demography, diseases, documents, drugs, fees, insights, overlaps, profile, quality, readmission, search
from claimlens.operators.dedupe import dedupe_persons as dedupe_person_records
from claimlens.operators.warehouse import WIDE_COLUMNS, item_catalog as combine_catalogs
from claimlens.plans import deliveries, publish
from claimlens.plans.claims import admissions, claim_lines, cleaned_admission_rows, raw_admissions, wide_table
from claimlens.plans.warehouse import read_lines, refresh_warehouse, stored_row_counts
from claimlens.session import run_dir
from claimlens.sources import extracts, files
from claimlens.sources.stores import ReportStore, find_documents, write_documents
from claimlens.sources.tables import SOURCE_COLUMNS, read_table
from claimlens.streaming import extracts as stream_extracts
from claimlens.streaming import settlements as stream_settlements

# Default slice parameters of the single-slice reports.
DEFAULT_LOOKUP = {"DT": 2019, "Sex": "男", "PersonalType": 0}
DEFAULT_CLASS = "甲类"
PROFILED_TABLES = [
    "canton", "code_dictionary", "disease_dict", "drug_catalog", "treat_item", "personal_record", "hos_register",
    "prescription_detail", "hos_cost", "extract_lines", "hourly_usage", "flower_samples",
]


def report_store(spark: SparkSession) -> ReportStore:
    """The report store that the session names: a database, or else a folder of Parquet tables, by default a new one."""
    url = spark.conf.get("claimlens.reports.url", None)
    if url:
        options = {"url": url}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"claimlens.reports.{key}", None)
            if value:
                options[key] = value
        return ReportStore(options, "jdbc")
    return ReportStore({"path": spark.conf.get("claimlens.reports.dir", None) or run_dir(spark, "reports")}, "parquet")


# ---------------------------------------------------------------- ingest


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered extract lines into fields; store one headed table per source."""
    out = run_dir(spark, "ingest")
    parsed = extracts.split_extract_lines(read_table(spark, data_dir, "extract_lines"))
    files.write_parquet(parsed, f"{out}/parsed", partition_by=["table_name"])
    stored = files.read_parquet(spark, f"{out}/parsed")
    for source in extracts.extract_schemas():
        files.write_csv(extracts.fields_as_columns(stored, source), f"{out}/tables/{source}")
    return stored.select("source_file", "line_no", "table_name", "fields")


def read_tolerant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant reading of delivered extract lines."""
    return extracts.read_tolerant(read_table(spark, data_dir, "extract_lines"))


def _as_stream(data_dir: str, table: str) -> str:
    """A pattern that a file stream accepts whether the table is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def streaming_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extract lines as a stream with a checkpoint, then read the per-source tables."""
    out = run_dir(spark, "extract-stream")
    stream = stream_extracts.extract_line_stream(spark, _as_stream(data_dir, "extract_lines"))
    query = stream_extracts.start_extract_ingest(stream, f"{out}/tables", f"{out}/checkpoint")
    query.awaitTermination()
    return stream_extracts.read_ingested(spark, f"{out}/tables")


def streaming_settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest settlement per admission from a stream, then total per year."""
    out = run_dir(spark, "settlement-stream")
    stream = stream_settlements.settlement_stream(spark, _as_stream(data_dir, "hos_cost"))
    query = stream_settlements.start_settlement_upsert(stream, f"{out}/settlements", f"{out}/checkpoint")
    query.awaitTermination()
    kept = stream_settlements.read_settlements(spark, f"{out}/settlements")
    return stream_settlements.settlement_totals(kept)


# ---------------------------------------------------------------- warehouse


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the claim sources into the raw wide table and store it as headed CSV."""
    path = files.write_csv(wide_table(spark, data_dir), f"{run_dir(spark, 'wide')}/wide", compression="gzip")
    return files.read_csv(spark, path, WIDE_COLUMNS)


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the wide table into typed lines, stored as Parquet partitioned by year."""
    path = files.write_parquet(claim_lines(spark, data_dir), f"{run_dir(spark, 'lines')}/lines", ["DT"])
    return read_lines(spark, path)


def build_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce cleaned lines to admissions and store them as Parquet."""
    path = files.write_parquet(admissions(spark, data_dir), f"{run_dir(spark, 'admissions')}/admissions")
    return files.read_parquet(spark, path)


def claims_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged warehouse job and report the stored tables' row counts."""
    paths = refresh_warehouse(spark, data_dir, run_dir(spark, "warehouse"))
    return stored_row_counts(spark, paths)


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered extract files year by year into a new claims store and return its admissions."""
    lines, root = read_table(spark, data_dir, "delivery_lines"), run_dir(spark, "claims-store")
    year = F.regexp_extract("source_file", "_([0-9]{4})", 1)
    # One row per year of deliveries.
    for row in lines.select(year.alias("year")).distinct().orderBy("year").collect():
        deliveries.load_delivery(spark, lines.where(year == row["year"]), root)
    found = deliveries.current_admissions(spark, root, read_table(spark, data_dir, "disease_dict"))
    return files.read_parquet(spark, files.write_parquet(found, f"{run_dir(spark, 'loaded-admissions')}/admissions"))


def admission_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one nested document per admission, with its line items, and return the collection."""
    out = f"{run_dir(spark, 'admission-docs')}/admissions"
    found = documents.admission_documents(claim_lines(spark, data_dir))
    write_documents(found, out, options={"compression": "gzip"})
    return find_documents(spark, out, found.schema)


def audit_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions of the raw wide table that break each cleaning rule."""
    # Every admission of the wide table appears in the raw admission rows and
    # vice versa, so the audit reads those and skips the fan-out to lines.
    return quality.audit_claims(raw_admissions(spark, data_dir))


def purge_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned lines, purge invalid ones into a new table, and return it once it is verified."""
    out = run_dir(spark, "purge")
    path = files.write_parquet(claim_lines(spark, data_dir), f"{out}/lines", ["DT"])
    # The purged table goes to a folder of its own, so a stop half-way leaves the earlier one whole.
    purged = files.write_parquet(quality.purge_invalid_lines(read_lines(spark, path)), f"{out}/purged", ["DT"])
    remaining = quality.count_invalid_lines(read_lines(spark, purged))
    if remaining:
        raise RuntimeError(f"{remaining} invalid lines remain after the purge")
    return read_lines(spark, purged)


def reconcile_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission codes whose register row, settlement and prescription lines don't fit together."""
    return quality.reconcile_settlements(
        *[read_table(spark, data_dir, t) for t in ("hos_register", "hos_cost", "prescription_detail")])


def stay_length_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict length of stay per admission record, stored as Parquet."""
    result = quality.stay_length_strict(read_table(spark, data_dir, "hos_register"))
    path = files.write_parquet(result, f"{run_dir(spark, 'stay')}/stay")
    return files.read_parquet(spark, path)


def legacy_extract_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair disease and sex codes of the admission extract; store as headed CSV."""
    result = quality.legacy_extract_fix(read_table(spark, data_dir, "hos_register"))
    path = files.write_csv(result, f"{run_dir(spark, 'legacy-fix')}/hos_register")
    return files.read_csv(spark, path, SOURCE_COLUMNS["hos_register"])


def dedupe_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person record per ID number, latest year first."""
    return dedupe_person_records(read_table(spark, data_dir, "personal_record"))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both item catalogs as one list."""
    return combine_catalogs(read_table(spark, data_dir, "drug_catalog"), read_table(spark, data_dir, "treat_item"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and column layout of the input tables."""
    return profile.profile_tables(spark, {t: read_table(spark, data_dir, t) for t in PROFILED_TABLES})


# ---------------------------------------------------------------- spending


def yearly_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurance reimbursement per data year, once per admission."""
    return fees.yearly_reimbursement(cleaned_admission_rows(spark, data_dir))


def yearly_allowed_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reimbursable line amounts per year for the registered-poor cohort."""
    return fees.yearly_allowed_comp(claim_lines(spark, data_dir))


def class_monthly_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, reimbursable and non-reimbursable line amounts per cohort, year and drug class."""
    return fees.class_monthly_fee(claim_lines(spark, data_dir))


def admission_monthly_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admission totals and reimbursements per cohort and year, as rounded 12-month lists."""
    return fees.admission_monthly_fee(cleaned_admission_rows(spark, data_dir))


def item_monthly_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spending per cohort, year, class and raw item name, largest yearly total first."""
    return fees.item_monthly_fee(claim_lines(spark, data_dir))


def drug_yearly_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spending of the registered-poor cohort per normalized drug, lines truncated to whole units."""
    return fees.drug_yearly_fee(claim_lines(spark, data_dir))


def drug_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each reimbursement class in yearly line spending per cohort."""
    return fees.drug_class_share(claim_lines(spark, data_dir))


def institution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, mean stay and spending per hospital and data year."""
    return fees.institution_load(cleaned_admission_rows(spark, data_dir), read_table(spark, data_dir, "hos_register"))


def store_fee_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the monthly drug-class fee report to the report table drugFeeList."""
    store = report_store(spark)
    store.append(class_monthly_fee(spark, data_dir), "drugFeeList")
    return store.read(spark, "drugFeeList")


def top_drugs_by_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty drugs the registered-poor cohort spent most on in the last year, with yearly lists."""
    return fees.top_drugs_by_fee(fees.drug_yearly_fee(claim_lines(spark, data_dir)))


def drug_spending_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered-poor cohort's yearly change in spending per drug, split into quantity and price."""
    return insights.drug_spending_drivers(claim_lines(spark, data_dir))


def unusual_drug_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions whose drug costs lie far above those of others with the same disease."""
    fees_found = insights.admission_drug_fees(quality.purge_invalid_lines(claim_lines(spark, data_dir)))
    # Stored, since the fees are read three times.
    path = files.write_parquet(fees_found, f"{run_dir(spark, 'drug-fees')}/fees")
    return insights.unusual_drug_spending(files.read_parquet(spark, path))


def spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly reimbursements per cohort, with the error on a year held back."""
    return insights.spending_forecast(admissions(spark, data_dir))


def drug_use_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each drug the registered-poor cohort will use next year, and last year's figure as predicted before it."""
    # Stored, since the predictions need the totals of all drugs first.
    path = files.write_parquet(insights.yearly_drug_use(drug_monthly_quantity(spark, data_dir)), f"{run_dir(spark, 'drug-use')}/yearly")
    return insights.drug_use_forecast(files.read_parquet(spark, path))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all reports of the front end from one state of the claims and replace the stored ones."""
    return publish.publish_reports(spark, data_dir, report_store(spark))


# ---------------------------------------------------------------- drugs


def drug_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized names of catalogued items on the cleaned lines."""
    return drugs.drug_vocabulary(claim_lines(spark, data_dir))


def drug_monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drug quantities per cohort, year and class, returns clamped to zero."""
    return drugs.drug_monthly_quantity(claim_lines(spark, data_dir))


def top_drugs_cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered-poor cohort's top drugs per year and class, each paired with the other cohort."""
    return drugs.top_drugs_cohort_compare(drugs.drug_monthly_quantity(claim_lines(spark, data_dir)))


DRUG_REPORT_TABLE = "drugNumList"
DRUG_REPORT_TYPES = "drugName VARCHAR(512), drugType VARCHAR(16)"


def _store_drug_report(spark: SparkSession, data_dir: str, store: ReportStore) -> None:
    report = drugs.top_drugs_cohort_compare(drugs.drug_monthly_quantity(claim_lines(spark, data_dir)))
    store.append(report, DRUG_REPORT_TABLE, DRUG_REPORT_TYPES)


def store_drug_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cohort comparison of top drugs to the report table drugNumList."""
    store = report_store(spark)
    _store_drug_report(spark, data_dir, store)
    return store.read(spark, DRUG_REPORT_TABLE)


def drug_report_readback(spark: SparkSession, data_dir: str, year: int | None = None, type_id: int | None = None,
                         drug_type: str | None = None) -> DataFrame:
    """Read the stored drug report back, whole or sliced. Only a store without the report gets it first."""
    store = report_store(spark)
    if not store.has(spark, DRUG_REPORT_TABLE):
        _store_drug_report(spark, data_dir, store)
    return store.read(spark, DRUG_REPORT_TABLE, year=year, type=type_id, drugType=drug_type)


def top_rows_per_drug_year(spark: SparkSession, data_dir: str, type_id: int = 0,
                           drug_type: str = DEFAULT_CLASS, k: int = 2) -> DataFrame:
    """Rows of the stored report among the k largest totals of their drug and year."""
    stored = drug_report_readback(spark, data_dir)
    return drugs.top_rows_per_drug_year(stored, type_id, drug_type, k)


def drug_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission-by-drug quantity matrix in long form (returns not clamped)."""
    return drugs.drug_matrix(claim_lines(spark, data_dir))


def reconcile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the drug matrix, then list cells that differ from a recomputation."""
    lines = claim_lines(spark, data_dir)
    path = files.write_parquet(drugs.drug_matrix(lines), f"{run_dir(spark, 'matrix')}/drug_matrix")
    return drugs.reconcile_matrix(files.read_parquet(spark, path), lines)


def drug_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store the drug-notes table."""
    path = files.write_parquet(drugs.drug_notes(claim_lines(spark, data_dir)), f"{run_dir(spark, 'notes')}/notes")
    return files.read_parquet(spark, path)


def first_admission_code(notes: DataFrame) -> str:
    """The smallest admission code in a table, a stable default lookup key."""
    return notes.agg(F.min("HosRegisterCode")).first()[0]


def admission_items(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Line items of one admission from the stored drug-notes table."""
    notes = drug_notes(spark, data_dir)
    return drugs.admission_items(notes, code if code is not None else first_admission_code(notes))


# ---------------------------------------------------------------- age and region


def age_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions by cohort, year and exact age, split into male and female counts."""
    return demography.age_sex_counts(admissions(spark, data_dir))


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year age bands per cohort and year with male counts negated, empty bands zero."""
    return demography.age_pyramid(admissions(spark, data_dir))


def age_bands_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered-poor admissions per year and sex value in ten age-band columns, oldest first."""
    return demography.age_bands_by_sex(admissions(spark, data_dir))


def age_histogram_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the age histograms as JSON text in a report table and read them back."""
    store = report_store(spark)
    rows = demography.age_histogram_json(admissions(spark, data_dir))
    store.replace(rows, "ageHistogram", "sex VARCHAR(8), data VARCHAR(256)")
    return store.read(spark, "ageHistogram", rows.schema)


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered-poor admissions per township-level area and year, ordered by the last year."""
    return demography.region_distribution(admissions(spark, data_dir), read_table(spark, data_dir, "canton"))


def region_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the region report: each yearly column summed over all areas."""
    return demography.region_report_totals(region_distribution(spark, data_dir))


def approx_region_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per township-level area and year, all cohorts (HyperLogLog)."""
    return demography.approx_region_patients(admissions(spark, data_dir), read_table(spark, data_dir, "canton"))


def region_age_drug_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered-poor admissions and spending per drug class, by area, data year and age band."""
    return insights.region_age_drug_use(claim_lines(spark, data_dir), read_table(spark, data_dir, "canton"))


# ---------------------------------------------------------------- diseases


def disease_counts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, sex, cohort and age band, diseases with admission counts, most frequent first."""
    return diseases.disease_counts_by_age(admissions(spark, data_dir))


def disease_selfpay_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, sex, cohort and age band, diseases with self-paid amounts, largest first."""
    return diseases.disease_selfpay_by_age(admissions(spark, data_dir))


def top_diseases_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent diseases of each year, sex, cohort and age band."""
    return diseases.top_diseases_per_band(diseases.disease_counts_by_age(admissions(spark, data_dir)))


def disease_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per disease and cohort over three years with growth rates, highest average first."""
    return diseases.disease_growth(admissions(spark, data_dir))


def length_of_stay_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay summary per cohort, year and disease."""
    return diseases.length_of_stay_by_disease(admissions(spark, data_dir))


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission share per cohort and data year."""
    return readmission.readmission_rate(admissions(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of admissions that put one patient in hospital twice at the same time."""
    return overlaps.overlapping_stays(cleaned_admission_rows(spark, data_dir))


def disease_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw disease names carried by admissions."""
    return diseases.disease_vocabulary(admissions(spark, data_dir))


def disease_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission-by-disease indicator matrix in long form."""
    return diseases.disease_matrix(admissions(spark, data_dir))


def disease_report_lookup(spark: SparkSession, data_dir: str, dt: int = DEFAULT_LOOKUP["DT"],
                          sex: str = DEFAULT_LOOKUP["Sex"], person_type: int = DEFAULT_LOOKUP["PersonalType"]) -> DataFrame:
    """Store both disease-by-age reports as documents, then look up one slice's top ten per band."""
    out = run_dir(spark, "disease-docs")
    adm = admissions(spark, data_dir)
    counts = diseases.disease_counts_by_age(adm)
    write_documents(counts, f"{out}/disease_counts")
    write_documents(diseases.disease_selfpay_by_age(adm), f"{out}/disease_selfpay")
    found = find_documents(spark, f"{out}/disease_counts", counts.schema, DT=dt, Sex=sex, PersonalType=person_type)
    return diseases.top_diseases_per_band(found)


def disease_growth_lookup(spark: SparkSession, data_dir: str, person_type: int = 0) -> DataFrame:
    """Store the growth report as documents and read one cohort back in report order."""
    out = f"{run_dir(spark, 'growth-docs')}/growth"
    growth = diseases.disease_growth(admissions(spark, data_dir))
    write_documents(growth, out)
    found = find_documents(spark, out, growth.schema, PersonalType=person_type)
    return found.orderBy(F.col("averageRate").desc_nulls_last(), F.col("DiseaseName").asc())


def export_disease_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the disease dictionary as documents and return the written collection."""
    out = f"{run_dir(spark, 'dictionary-docs')}/diseases"
    dictionary = read_table(spark, data_dir, "disease_dict").select("DiseaseCode", "DiseaseName")
    write_documents(dictionary, out)
    return find_documents(spark, out, dictionary.schema)


# ---------------------------------------------------------------- search


def frequent_name(adm: DataFrame) -> str:
    """The patient name with the most admissions (smallest on ties), a stable default search value."""
    top = adm.groupBy("Name").count().orderBy(F.col("count").desc(), F.col("Name").asc()).first()
    return top["Name"]


def search_admissions(spark: SparkSession, data_dir: str, by: str = "name", value: str | None = None) -> DataFrame:
    """Admissions matching a patient name, ID number or admission code exactly, looked up in a stored search index."""
    path = search.store_search_index(admissions(spark, data_dir), f"{run_dir(spark, 'search')}/admissions")
    adm = files.read_parquet(spark, path)
    return search.search_admissions(adm, by, value if value is not None else frequent_name(adm))


def paginate_search(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 20, by: str = "name",
                    value: str | None = None) -> DataFrame:
    """One stable page of admission search results with row positions."""
    return search.paginate(search_admissions(spark, data_dir, by, value), page, limit)


def patient_history(spark: SparkSession, data_dir: str, limit: int = 20, by: str = "name",
                    value: str | None = None) -> DataFrame:
    """The first matching admissions grouped per patient, with visit count and dated visit list."""
    return search.patient_history(search_admissions(spark, data_dir, by, value), limit)


def sql_view_query(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Name search in SQL over the cleaned lines registered as a temporary view."""
    lines = claim_lines(spark, data_dir)
    return search.sql_name_search(spark, lines, name if name is not None else frequent_name(admissions(spark, data_dir)))


# ---------------------------------------------------------------- models


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.regression_features(read_table(spark, data_dir, "hourly_usage"))


def _flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.classification_features(read_table(spark, data_dir, "flower_samples"))


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export admission clustering features as headed CSV and read them back typed."""
    result = features.clustering_features(admissions(spark, data_dir))
    path = files.write_csv(result, f"{run_dir(spark, 'clustering')}/features")
    return spark.read.options(header="true").schema(result.schema).csv(path)


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows from headed text (header lines dropped) as feature vectors and labels."""
    hourly = read_table(spark, data_dir, "hourly_usage")
    path = files.write_csv(hourly, f"{run_dir(spark, 'hourly-text')}/hour")
    text = spark.read.text(path)
    return features.regression_features_from_text(text, hourly.columns)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 7:1:2 train, validation and test assignment per hourly row, independent of partitioning."""
    return features.split_dataset(read_table(spark, data_dir, "hourly_usage"))


def demand_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree on hourly rental features; validation error against a constant predictor."""
    return regression.demand_tree_regression(_hourly(spark, data_dir))


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE with registered users as a stand-in prediction of the hourly count."""
    hourly = read_table(spark, data_dir, "hourly_usage")
    return regression.rmse(hourly.select(F.col("registered").alias("prediction"), F.col("cnt").alias("label")))


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error and time of regression trees varying one setting at a time (23 fits)."""
    return regression.parameter_sweep(_hourly(spark, data_dir))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of every combination of four tree settings, best one marked."""
    return regression.grid_search(_hourly(spark, data_dir))


def classification_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flower measurements as four-number feature vectors with the species label."""
    return _flowers(spark, data_dir)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species-to-index mapping by descending frequency, with counts."""
    return features.index_labels(read_table(spark, data_dir, "flower_samples"))


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position, distinct values and whether it is treated as categorical."""
    return features.index_features(_flowers(spark, data_dir))


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an elastic-net multinomial logistic regression on flowers."""
    return clf.logistic_classifier(_flowers(spark, data_dir)).predictions


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a Gini decision-tree classifier on flowers."""
    return clf.tree_classifier(_flowers(spark, data_dir)).predictions


def petal_rule(petal_length) -> F.Column:
    """A fixed petal-length rule used as stand-in predictions when scoring."""
    return (F.when(petal_length < 2.5, "Flos-aurea").when(petal_length < 4.9, "Flos-caerulea")
            .otherwise("Flos-rubra"))


def classification_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the petal-length rule against the true species."""
    flowers = read_table(spark, data_dir, "flower_samples")
    scored = flowers.select(F.col("species").alias("label"), petal_rule(F.col("petal_length")).alias("prediction"))
    return clf.classification_score(scored)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient matrix, intercepts and shape of the fitted logistic model, as rows."""
    return clf.logistic_coefficients(clf.logistic_classifier(_flowers(spark, data_dir)))


def tree_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count and split rules of the fitted classification tree."""
    return clf.tree_description(clf.tree_classifier(_flowers(spark, data_dir)))


def admission_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cluster of each admission by disease, sex, age and total fee."""
    return clustering.admission_kmeans(features.clustering_features(admissions(spark, data_dir)))


