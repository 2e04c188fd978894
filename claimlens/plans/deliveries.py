"""A claims store that grows delivery by delivery.

Every delivery adds a folder of its own and changes nothing that is there: the source
rows it brought, the lines set aside, and new versions of the admissions and
prescription lines that its rows affect. A later version of an admission replaces the
earlier ones when the store is read. A commit, written last, lists the deliveries that
count. So a run that stops part-way leaves no trace for readers, and can be started again.

An admission is affected when its own register, settlement or prescription rows arrive,
or when its person, area, code descriptions or item names come out differently with the
new rows than before. Everything else stays as stored.

One delivery is loaded at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.dedupe import dedupe_persons, keep_one_per_key
from claimlens.operators.warehouse import (
    ADMISSION_COLUMNS,
    EXPENSE_TYPE_DICT,
    ITEM_TYPE_DICT,
    PERSON_TYPE_DICT,
    WIDE_COLUMNS,
    admission_table,
    clean_admission_rows,
    clean_claims,
    dictionary_lookup,
    item_lookup,
    join_prescriptions,
    line_table,
    name_diseases,
)
from claimlens.plans.warehouse import _done
from claimlens.sources.extracts import KEY, fields_as_columns, split_delivery
from claimlens.sources.files import write_parquet
from claimlens.sources.tables import EXTRACT_SOURCES, SOURCE_COLUMNS

CODE = "HosRegisterCode"


def _text(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


KEY_TYPE = "source_file string, line_no bigint"
ROWS_TYPE = f"{_text(ADMISSION_COLUMNS)}, delivery int"
TOUCHED_TYPE = f"{CODE} string, delivery int"


def committed(spark: SparkSession, root: str) -> list[str]:
    """Folders of the deliveries that count, oldest first."""
    n = 0
    while _done(spark, f"{root}/commits/{n + 1}"):
        n += 1
    if not n:
        return []
    return [r["folder"] for r in spark.read.schema("at int, folder string").json(f"{root}/commits/{n}").orderBy("at").collect()]


def _stored(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])


def _source(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    return _stored(spark, folders, f"sources/{table}", _text(SOURCE_COLUMNS[table]))


def _current(spark: SparkSession, folders: list[str], name: str, touched: str, schema: str) -> DataFrame:
    """Rows of the latest version of each admission."""
    latest = _stored(spark, folders, touched, TOUCHED_TYPE).groupBy(CODE).agg(F.max("delivery").alias("delivery"))
    return _stored(spark, folders, name, schema).join(latest, [CODE, "delivery"]).drop("delivery")


def _store_sources(spark: SparkSession, lines: DataFrame, folders: list[str], folder: str) -> None:
    """Split the lines that no earlier delivery brought, and store each source under its column names."""
    split = split_delivery(lines)
    no_code = (F.col("table_name") == "Comp_HosRegister") & F.col("fields")[0].isNull()
    split = split.withColumn("line", F.when(no_code, F.array_join("fields", "\t", "")).otherwise(F.col("line"))).withColumn(
        "fields", F.when(~no_code, F.col("fields")))
    fresh = split.join(_stored(spark, folders, "split", KEY_TYPE), KEY, "left_anti")
    write_parquet(fresh, f"{folder}/split")
    stored = spark.read.schema(split.schema).parquet(f"{folder}/split")
    write_parquet(stored.where("fields is null").select(*KEY, "line"), f"{folder}/set_aside")
    for source, table in EXTRACT_SOURCES.items():
        write_parquet(fields_as_columns(stored.where("fields is not null"), source), f"{folder}/sources/{table}")


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys, in the first column, of rows that are new or different."""
    return after.subtract(before).select(F.col(after.columns[0]).alias("key")).where("key is not null").distinct()


def _using(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return rows.join(keys, rows[column] == keys["key"], "left_semi").select(CODE)


def load_delivery(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Add delivered extract lines (source_file, line_no, line) to the store under ``root``.

    Lines delivered before are left out, so loading them again changes nothing. The
    store ends with the same admissions and lines whatever the order and grouping of
    deliveries. Returns the folder of this delivery.
    """
    old, folder = committed(spark, root), f"{root}/deliveries/{uuid.uuid4().hex}"
    _store_sources(spark, lines, old, folder)
    every, delivery = [*old, folder], F.lit(len(old) + 1)
    new = {t: _source(spark, [folder], t) for t in EXTRACT_SOURCES.values()}
    was = {t: _source(spark, old, t) for t in new}
    now = {t: _source(spark, every, t) for t in new}

    arrived = new["personal_record"].select("CertificateCode").distinct()
    person = lambda t: dedupe_persons(t["personal_record"].join(arrived, "CertificateCode", "left_semi")).select(
        "CertificateCode", "PersonalType", "CantonCode")
    area = lambda t: keep_one_per_key(t["canton"], ["CantonCode"], latest=F.col("DT").try_cast("int")).select("CantonCode", "AllName")
    meaning = lambda kind: lambda t: dictionary_lookup(t["code_dictionary"], kind, "code", "text")
    item = lambda t: item_lookup(t["drug_catalog"], t["treat_item"])
    changed = lambda lookup: _changed(lookup(was), lookup(now))

    rows = _current(spark, old, "admission_rows", "touched", ROWS_TYPE)
    touched = new["hos_register"].select(CODE).union(new["hos_cost"].select(CODE))
    for column, lookup in (("CertificateCode", person), ("CantonCode", area), ("PersonalType", meaning(PERSON_TYPE_DICT))):
        touched = touched.union(_using(rows, column, changed(lookup)))
    write_parquet(touched.where(F.col(CODE).isNotNull()).distinct().withColumn("delivery", delivery), f"{folder}/touched")

    own = lambda table, codes: now[table].join(codes.select(CODE), CODE, "left_semi").select(*SOURCE_COLUMNS[table])
    codes = _stored(spark, [folder], "touched", TOUCHED_TYPE)
    register = own("hos_register", codes)
    persons = now["personal_record"].join(register.select("CertificateCode"), "CertificateCode", "left_semi").select(
        *SOURCE_COLUMNS["personal_record"])
    made = admission_table(register, own("hos_cost", codes), persons, now["canton"], now["code_dictionary"])
    write_parquet(made.withColumn("delivery", delivery), f"{folder}/admission_rows")

    details = was["prescription_detail"]
    touched = codes.select(CODE).union(new["prescription_detail"].select(CODE))
    for column, lookup in (("ItemCode", item), ("ItemType", meaning(ITEM_TYPE_DICT)), ("DrugCatalog", meaning(EXPENSE_TYPE_DICT))):
        touched = touched.union(_using(details, column, changed(lookup)))
    write_parquet(touched.where(F.col(CODE).isNotNull()).distinct().withColumn("delivery", delivery), f"{folder}/touched_lines")

    codes = _stored(spark, [folder], "touched_lines", TOUCHED_TYPE)
    rows = _current(spark, every, "admission_rows", "touched", ROWS_TYPE).join(codes.select(CODE), CODE, "left_semi")
    made = line_table(own("prescription_detail", codes), now["code_dictionary"], now["drug_catalog"], now["treat_item"])
    write_parquet(clean_claims(join_prescriptions(rows.select(*ADMISSION_COLUMNS), made)).withColumn("delivery", delivery),
                  f"{folder}/lines", ["DT"])

    listed = spark.createDataFrame(list(enumerate(every)), "at int, folder string")
    listed.coalesce(1).write.mode("overwrite").json(f"{root}/commits/{len(every)}")
    return folder


def current_admissions(spark: SparkSession, root: str, disease_dict: DataFrame) -> DataFrame:
    """One cleaned row per admission of the store, with its disease name."""
    rows = _current(spark, committed(spark, root), "admission_rows", "touched", ROWS_TYPE)
    return name_diseases(clean_admission_rows(rows.select(*ADMISSION_COLUMNS)), disease_dict)


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned prescription lines of the store."""
    folders = committed(spark, root)
    schema = clean_claims(spark.createDataFrame([], _text(WIDE_COLUMNS))).withColumn("delivery", F.lit(1)).schema
    # Each folder is read on its own, since its year partitions start below it.
    parts = [spark.read.schema(schema).parquet(f"{folder}/lines") for folder in folders]
    lines = spark.createDataFrame([], schema)
    for part in parts:
        lines = lines.unionByName(part)
    latest = _stored(spark, folders, "touched_lines", TOUCHED_TYPE).groupBy(CODE).agg(F.max("delivery").alias("delivery"))
    return lines.join(latest, [CODE, "delivery"]).select(*WIDE_COLUMNS, "DaysInHos")


def lines_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that fit no source table, with their file and line number."""
    return _stored(spark, committed(spark, root), "set_aside", f"{KEY_TYPE}, line string")
