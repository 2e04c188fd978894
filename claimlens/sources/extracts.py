"""Delivered extract lines: split headerless tab-separated records into fields.

Each row of the input holds one text line of a delivered file together with
the file name and its 1-based line number. The source table is the file name
up to the first '_' followed by a digit (``Comp_HosRegister_201803_000.txt``
is ``Comp_HosRegister``); its column list comes from a registry keyed by that
name, never from the order in which files arrive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.tables import EXTRACT_SOURCES, SOURCE_COLUMNS

KEY = ["source_file", "line_no"]


def extract_schemas(sources: Mapping[str, str] = EXTRACT_SOURCES) -> dict[str, list[str]]:
    """Column names per extract source name."""
    return {source: SOURCE_COLUMNS[table] for source, table in sources.items()}


def source_name(file_col: Column) -> Column:
    """The source table name of a delivered file name."""
    return F.regexp_extract(file_col, r"^(.*?)_(?=[0-9])", 1)


def _width(table: Column, schemas: Mapping[str, list[str]]) -> Column:
    widths = F.create_map(*[x for name, cols in schemas.items() for x in (F.lit(name), F.lit(len(cols)))])
    return widths[table]


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(line)


def _prepared(lines: DataFrame, schemas: Mapping[str, list[str]]) -> DataFrame:
    df = lines.dropDuplicates(KEY).select(
        "source_file", "line_no", _strip_cr(F.col("line")).alias("line")
    ).where(F.col("line") != "")
    table = source_name(F.col("source_file"))
    return df.select(
        "source_file", "line_no", table.alias("table_name"),
        F.split(F.col("line"), "\t", -1).alias("raw"),
        _width(table, schemas).alias("width"),
    )


def _fit(raw: Column, width: Column, null_token: str | None = None) -> Column:
    def pick(i):
        v = F.get(raw, i)
        return F.when(v != F.lit(null_token), v) if null_token is not None else v

    return F.transform(F.sequence(F.lit(0), width - 1), pick)


def split_extract_lines(lines: DataFrame, schemas: Mapping[str, list[str]] | None = None) -> DataFrame:
    """One row per distinct (source_file, line_no) with a non-empty line.

    ``fields`` has the schema's length: missing trailing fields are NULL and
    extra fields are dropped. Quotes, spaces, 'NULL' and empty strings stay as
    text. Lines of unknown sources keep ``fields`` NULL.
    """
    schemas = schemas or extract_schemas()
    df = _prepared(lines, schemas)
    fields = F.when(F.col("width").isNotNull(), _fit(F.col("raw"), F.col("width")))
    return df.select("source_file", "line_no", "table_name", fields.alias("fields"))


def read_tolerant(lines: DataFrame, schemas: Mapping[str, list[str]] | None = None,
                  null_token: str = "NULL") -> DataFrame:
    """Tolerant reading: lines with more fields than the schema are skipped,
    short lines are padded with NULL, and the exact token 'NULL' becomes NULL.
    Lines of unknown sources are skipped."""
    schemas = schemas or extract_schemas()
    df = _prepared(lines, schemas).where(
        F.col("width").isNotNull() & (F.size("raw") <= F.col("width"))
    )
    return df.select(
        "source_file", "line_no", "table_name",
        _fit(F.col("raw"), F.col("width"), null_token).alias("fields"),
    )


def split_delivery(lines: DataFrame, schemas: Mapping[str, list[str]] | None = None) -> DataFrame:
    """source_file, line_no, table_name, fields and line of every distinct delivered line that isn't empty.

    Empty fields and the token 'NULL' are missing. Lines with too many fields and lines
    of unknown sources have no ``fields``; they alone keep their text in ``line``.
    """
    df = _prepared(lines, schemas or extract_schemas())
    fits = F.col("width").isNotNull() & (F.size("raw") <= F.col("width"))
    present = F.transform(_fit(F.col("raw"), F.col("width"), "NULL"), lambda v: F.when(v != "", v))
    return df.select("source_file", "line_no", "table_name", F.when(fits, present).alias("fields"),
                     F.when(~fits, F.array_join("raw", "\t")).alias("line"))


def fields_as_columns(split: DataFrame, source: str, schemas: Mapping[str, list[str]] | None = None) -> DataFrame:
    """The rows of one source as a table with its named string columns."""
    schemas = schemas or extract_schemas()
    cols = schemas[source]
    return split.where(F.col("table_name") == source).select(
        *[F.col("fields")[i].alias(c) for i, c in enumerate(cols)]
    )


def split_text_lines(text: DataFrame, sep: str = ",", drop_header: bool = True) -> DataFrame:
    """Text lines (column ``value``) as arrays of fields; with ``drop_header``,
    every line equal to the first line of the input is dropped."""
    df = text
    if drop_header:
        header = text.limit(1).withColumnRenamed("value", "header")
        df = df.join(F.broadcast(header), F.col("value") == F.col("header"), "left_anti")
    return df.select(F.split("value", sep, -1).alias("fields"))


def split_fields(line: Column, width: int, null_token: str | None = None) -> Column:
    """A tab-separated text line as exactly ``width`` fields, NULL-padded."""
    return _fit(F.split(line, "\t", -1), F.lit(width), null_token)


def ingest_directory(spark, src: str, dst: str, tolerant: bool = False,
                     schemas: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Convert every delivered extract file in ``src`` into one headed CSV table
    per source under ``dst``; the schema is chosen by the file's source name.

    With ``tolerant`` lines with too many fields are skipped and the token
    'NULL' becomes NULL. Returns the written folder of each source.
    """
    from claimlens.sources.files import read_text_lines, write_csv

    schemas = schemas or extract_schemas()
    text = read_text_lines(spark, src).select(
        "source_file", source_name(F.col("source_file")).alias("table_name"),
        _strip_cr(F.col("line")).alias("line"),
    ).where(F.col("line") != "")
    written = {}
    for source, cols in schemas.items():
        rows = text.where(F.col("table_name") == source)
        raw = F.split(F.col("line"), "\t", -1)
        if tolerant:
            rows = rows.where(F.size(raw) <= len(cols))
        fields = split_fields(F.col("line"), len(cols), "NULL" if tolerant else None)
        table = rows.select(fields.alias("f")).select(*[F.col("f")[i].alias(c) for i, c in enumerate(cols)])
        written[source] = write_csv(table, f"{dst.rstrip('/')}/{source}")
    return written
