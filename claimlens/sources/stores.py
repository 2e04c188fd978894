"""Report tables and document collections.

Reports go to a relational table through Spark's JDBC source; connection
details (url, user, password, driver) come from the caller's options, never
from code. Any other Spark format with a ``path`` option (Parquet, for
instance) can stand in for the database, one folder per table. Documents go
to a collection through a document-store connector, or to a JSON Lines folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ReportStore:
    """Append-only report tables behind one set of connection options."""

    def __init__(self, options: Mapping[str, str], fmt: str = "jdbc"):
        self.fmt = fmt
        self.options = dict(options)

    def _table_options(self, table: str) -> dict[str, str]:
        if self.fmt == "jdbc":
            return {**self.options, "dbtable": table}
        return {**{k: v for k, v in self.options.items() if k != "path"},
                "path": f"{self.options['path'].rstrip('/')}/{table}"}

    def append(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        """Append ``df`` to ``table``; ``column_types`` sets JDBC column types on creation."""
        self._write(df, table, column_types, "append")

    def replace(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        """Store ``df`` as the whole content of ``table``, so that storing it again changes nothing."""
        self._write(df, table, column_types, "overwrite")

    def has(self, spark: SparkSession, table: str) -> bool:
        """Whether a file table exists. A database is taken to have its report tables."""
        if self.fmt == "jdbc":
            return True
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._table_options(table)["path"])
        return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def _write(self, df: DataFrame, table: str, column_types: str | None, mode: str) -> None:
        writer = df.write.format(self.fmt).mode(mode).options(**self._table_options(table))
        if column_types and self.fmt == "jdbc":
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save()

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None, **equals) -> DataFrame:
        """The stored table, optionally sliced by column equality (pushed to the store)."""
        reader = spark.read.format(self.fmt).options(**self._table_options(table))
        if schema is not None and self.fmt != "jdbc":
            reader = reader.schema(schema)
        df = reader.load()
        for column, value in equals.items():
            if value is not None:
                df = df.where(F.col(column) == F.lit(value))
        return df


def write_documents(df: DataFrame, target: str, fmt: str = "json", options: Mapping[str, str] | None = None,
                    mode: str = "append") -> None:
    """Append rows as documents; nested structs and arrays stay nested."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if fmt == "json":
        writer.save(target)
    else:
        writer.option("collection", target).save()


def find_documents(spark: SparkSession, target: str, schema: StructType, fmt: str = "json",
                   options: Mapping[str, str] | None = None, fields: list[str] | None = None,
                   **equals) -> DataFrame:
    """Documents whose fields equal the given values, projected to ``fields``."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    df = reader.load(target) if fmt == "json" else reader.option("collection", target).load()
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df.select(*fields) if fields else df
