"""File sinks and scans: headed CSV and Parquet, with faithful round trips.

CSV options are explicit: no whitespace trimming, NULL and empty string kept
apart, UTF-8. Every column is read back as text. Line breaks inside values are
written as two other characters, so each line is a row and several tasks can read
one large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
}

# A task that writes a partitioned table keeps up to this many files open instead of sorting its rows by
# partition. Together their row groups take as much memory as one of Parquet's default size.
OPEN_FILES = 8
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ROW_GROUP_BYTES = (128 << 20) // OPEN_FILES

# What stands for the escape character itself and for line breaks in CSV values.
ESCAPE = "\u001b"
ESCAPED = {ESCAPE: ESCAPE + "0", "\n": ESCAPE + "n", "\r": ESCAPE + "r"}


def _escape(value: Column) -> Column:
    for plain, code in ESCAPED.items():
        value = F.replace(value, F.lit(plain), F.lit(code))
    return value


def _unescape(value: Column) -> Column:
    plain_text = value
    for plain, code in reversed(ESCAPED.items()):
        plain_text = F.replace(plain_text, F.lit(code), F.lit(plain))
    return F.when(F.contains(value, F.lit(ESCAPE)), plain_text).otherwise(value)


def write_csv(df: DataFrame, path: str, n_files: int | None = None, mode: str = "overwrite",
              compression: str | None = None) -> str:
    """Write ``df`` as headed CSV, optionally as exactly ``n_files`` parts.

    A file compressed with gzip is read by a single task, so that suits tables
    that are written as many files.
    """
    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    out = df.select(*[_escape(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])
    out = out.repartition(n_files) if n_files else out
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Scan headed CSV with every column as text.

    With ``columns`` the schema is fixed up front, so no inference pass runs. Files of
    other programs that have line breaks inside quoted values need ``multi_line``; each
    such file is read by a single task.
    """
    # Unquoted empty fields are NULL and quoted ones ("") the empty string; the
    # read-side NULL token is a control character that text never equals.
    reader = spark.read.options(**{**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": "", "multiLine": str(multi_line).lower()})
    if columns:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    table = reader.csv(path)
    return table.select(*[_unescape(F.col(f"`{c}`")).alias(c) for c in table.columns])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, optionally partitioned (for example by data year).

    Only tasks that meet more than OPEN_FILES partitions sort rows, those of further ones.
    """
    writer = df.write.mode(mode)
    if not partition_by:
        writer.parquet(path)
        return path
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        writer.partitionBy(*partition_by).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        conf.set(OPEN_FILES_SETTING, before)
    return path


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headerless tab-separated text with fields named by position, all text.

    No quote handling; short lines get NULL for missing fields and fields beyond
    ``columns`` are ignored.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(sep="\t", quote="", escape="", header="false", mode="PERMISSIVE",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                              nullValue="\u0001", emptyValue="").schema(schema).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the name of the file each came from (source_file, line)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")
    )
