"""The staged claims warehouse job: raw sources to stored wide, line and admission tables.

Each stage reads only what the previous stage wrote, so the lineage is cut at
every stored table. A finished stage notes which source files it was made from.
With ``resume`` on, leading stages made from the present files are skipped, so a
job stopped part-way restarts at the first unfinished stage, while changed or
added source files rebuild everything.
Every write overwrites its folder, so a rerun never appends duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.warehouse import WIDE_COLUMNS, build_admissions, build_wide_table, clean_claims
from claimlens.sources.files import read_csv, read_parquet, write_csv, write_parquet
from claimlens.sources.tables import CLAIM_TABLES, read_table, table_path

LINE_OUTPUT = [*WIDE_COLUMNS, "DaysInHos"]


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def source_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and times of all source files; their contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, t) for t in [*CLAIM_TABLES, "disease_dict"]])
    row = found.select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    return f"{row[0]}:{row[1]}"


def _note_source(spark: SparkSession, path: str, data_dir: str, state: str) -> None:
    note = spark.range(1).select(F.lit(data_dir.rstrip("/")).alias("folder"), F.lit(state).alias("state"))
    note.coalesce(1).write.mode("overwrite").json(f"{path}.source")


def noted_source(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Source folder and state that a finished stored table was made from."""
    if not _done(spark, f"{path}.source"):
        return None
    row = spark.read.schema("folder string, state string").json(f"{path}.source").first()
    return row["folder"], row["state"]


def stored_paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name) for name in ("wide", "lines", "admissions")}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored cleaned lines (Parquet partitioned by DT) in their column order."""
    return read_parquet(spark, path).select(*LINE_OUTPUT)


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str, resume: bool = True,
                      wide_files: int | None = None) -> dict[str, str]:
    """Run ingest-to-admissions and return the stored table paths."""
    paths = stored_paths(out_dir)
    state = source_state(spark, data_dir)
    made_from = (data_dir.rstrip("/"), state)

    def wide() -> None:
        # Each line repeats its admission, so the text shrinks a lot. A few large files stay plain, for several tasks to read.
        write_csv(build_wide_table(*[read_table(spark, data_dir, t) for t in CLAIM_TABLES]), paths["wide"], wide_files,
                  compression=None if wide_files else "gzip")

    def lines() -> None:
        write_parquet(clean_claims(read_csv(spark, paths["wide"], WIDE_COLUMNS)), paths["lines"], partition_by=["DT"])

    def admissions() -> None:
        found = build_admissions(read_lines(spark, paths["lines"]), read_table(spark, data_dir, "disease_dict"))
        write_parquet(found, paths["admissions"])

    # Once a stage runs, every later stage runs too, since its input changed.
    rebuilt = not resume
    for name, stage in (("wide", wide), ("lines", lines), ("admissions", admissions)):
        if rebuilt or noted_source(spark, paths[name]) != made_from:
            stage()
            _note_source(spark, paths[name], data_dir, state)
            rebuilt = True
    return paths


def stored_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row counts of the stored wide, lines and admissions tables."""
    wide = read_csv(spark, paths["wide"], WIDE_COLUMNS)
    lines = read_parquet(spark, paths["lines"])
    admissions = read_parquet(spark, paths["admissions"])
    counts = [(name, df.count()) for name, df in (("wide", wide), ("lines", lines), ("admissions", admissions))]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
