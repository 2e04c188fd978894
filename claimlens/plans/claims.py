"""Lazy claim tables built from a folder of raw source tables.

Every report builds its plan anew, so it reads the files that are there now, and
lookups are measured as they are now. Nothing is cached.

Admission reports read ``admissions``, which is cleaned at admission grain
before any fan-out to prescription lines; line reports read ``claim_lines``.

When the session names a warehouse folder (``claimlens.warehouse.dir``) that
holds a finished refresh of the stored tables, the wide, line and admission
tables are read from it instead of being rebuilt from the sources: reports
then skip the joins, and year filters prune the year partitions of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.warehouse import (
    ADMISSION_COLUMNS,
    WIDE_COLUMNS,
    admission_table,
    build_wide_table,
    clean_admission_rows,
    clean_claims,
    line_table,
    name_diseases,
)
from claimlens.plans.warehouse import noted_source
from claimlens.sources.files import read_csv, read_parquet
from claimlens.sources.tables import CLAIM_TABLES, read_table

WAREHOUSE_SETTING = "claimlens.warehouse.dir"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Path of a finished stored table of the session's warehouse folder, if any.

    A warehouse made from another source folder is an error, since its figures
    would answer a different question.
    """
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    path = root and f"{root.rstrip('/')}/{name}"
    made_from = path and noted_source(spark, path)
    if not made_from:
        return None
    if made_from[0] != data_dir.rstrip("/"):
        raise ValueError(f"{root} was made from {made_from[0]}, not from {data_dir}")
    return path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw text row per admission, joined from register, costs, persons, areas and dictionary."""
    return admission_table(
        *[_t(spark, data_dir, n) for n in ("hos_register", "hos_cost", "personal_record", "canton",
                                            "code_dictionary")])


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prescription lines with decoded types and catalog names."""
    return line_table(
        *[_t(spark, data_dir, n) for n in ("prescription_detail", "code_dictionary", "drug_catalog",
                                            "treat_item")])


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 30-column line table joined from the eight claim sources."""
    stored = stored_table(spark, data_dir, "wide")
    if stored:
        return read_csv(spark, stored, WIDE_COLUMNS)
    return build_wide_table(*[_t(spark, data_dir, n) for n in CLAIM_TABLES])


def claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed prescription lines."""
    stored = stored_table(spark, data_dir, "lines")
    if stored:
        return read_parquet(spark, stored).select(*WIDE_COLUMNS, "DaysInHos")
    return clean_claims(wide_table(spark, data_dir))


def cleaned_admission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned admission-level rows (17 columns and DaysInHos), one per admission."""
    if stored_table(spark, data_dir, "admissions"):
        return admissions(spark, data_dir).select(*ADMISSION_COLUMNS, "DaysInHos")
    return clean_admission_rows(raw_admissions(spark, data_dir))


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per admission, with its disease name."""
    stored = stored_table(spark, data_dir, "admissions")
    if stored:
        return read_parquet(spark, stored).select(*ADMISSION_COLUMNS, "DaysInHos", "DiseaseName")
    return name_diseases(cleaned_admission_rows(spark, data_dir), _t(spark, data_dir, "disease_dict"))
