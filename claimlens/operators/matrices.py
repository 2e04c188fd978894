"""Wide matrices as sparse vectors, for more names than a table can have columns.

A stored index gives every name a place in the vectors. Names that turn up later get
places behind the known ones, so vectors made before stay valid.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimlens.session import join_small, run_dir

SPARSE = 0  # marks a sparse vector in Spark ML's storage format


def index_names(names: DataFrame, path: str, known: DataFrame | None = None) -> DataFrame:
    """Store ``name`` and ``place``, from 0, for the distinct non-NULL names in the only column of ``names``.

    With ``known``, an index made before, its places are kept and only new names are
    added. Names are numbered part by part, so no task has to sort all of them.
    """
    spark = names.sparkSession
    new, start = names.toDF("name").where("name is not null").distinct(), 0
    if known is not None:
        new = new.join(known, "name", "left_anti")
        start = known.agg(F.coalesce(F.max("place") + 1, F.lit(0))).first()[0]
    parts = f"{run_dir(spark, 'names')}/parts"
    new.repartitionByRange("name").select("name", F.spark_partition_id().alias("part")).write.parquet(parts)
    dealt = spark.read.parquet(parts)
    # One row for each part, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inner = F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    index = dealt.withColumn("inner", inner).join(F.broadcast(offsets), "part").select(
        "name", (F.col("offset") + F.col("inner") + F.lit(start)).cast("int").alias("place"))
    (index if known is None else known.select("name", "place").unionByName(index)).write.parquet(path)
    return spark.read.parquet(path)


def store_vectors(matrix: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Store a long matrix (row key, name, value) as one sparse Spark ML vector per key.

    Values of one cell are added up, zeros are left out, and so are names that the index
    lacks. Keys of which nothing is left have an empty vector.
    """
    key, name, value = matrix.columns
    size = index.agg(F.coalesce(F.max("place") + 1, F.lit(0))).first()[0]
    placed = join_small(matrix.withColumnRenamed(name, "name"), index, "name")
    cells = placed.groupBy(key, "place").agg(F.sum(value).cast("double").alias("value"))
    filled = F.when(F.col("place").isNotNull() & (F.col("value") != 0), F.struct("place", "value"))
    rows = cells.groupBy(key).agg(F.sort_array(F.collect_list(filled)).alias("cells"))
    vector = F.struct(F.lit(SPARSE).cast("tinyint").alias("type"), F.lit(size).cast("int").alias("size"),
                      F.col("cells.place").alias("indices"), F.col("cells.value").alias("values"))
    rows.select(key, vector.alias("vector")).write.parquet(path)
    schema = StructType([matrix.schema[key], StructField("vector", VectorUDT())])
    return matrix.sparkSession.read.schema(schema).parquet(path)
