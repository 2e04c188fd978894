"""Sparse vectors of long matrices and the stored index of their names."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from claimlens.operators.matrices import index_names, store_vectors


def test_index_keeps_places_when_names_are_added(spark, tmp_path):
    first = index_names(spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "n string"), str(tmp_path / "1"))
    assert sorted(map(tuple, first.collect())) == [("a", 0), ("b", 1)]
    more = index_names(spark.createDataFrame([("",), ("b",), ("c",)], "n string"), str(tmp_path / "2"), first)
    assert sorted(map(tuple, more.collect())) == [("", 2), ("a", 0), ("b", 1), ("c", 3)]


def test_vectors_hold_fifty_thousand_names(spark, tmp_path):
    matrix = spark.range(100_000).select(
        (F.col("id") % 1000).cast("string").alias("HosRegisterCode"),
        F.format_string("drug %05d", F.col("id") % 50_000).alias("drugName"), (F.col("id") % 7).alias("quantity"))
    index = index_names(matrix.select("drugName"), str(tmp_path / "index"))
    vectors = store_vectors(matrix, index, str(tmp_path / "vectors"))
    assert index.agg(F.count("*"), F.countDistinct("place"), F.max("place")).first() == (50_000, 50_000, 49_999)
    got = {r["HosRegisterCode"]: r["vector"] for r in vectors.collect()}
    want = {}
    for i in range(3, 100_000, 1000):
        want[i % 50_000] = want.get(i % 50_000, 0) + i % 7
    assert len(got) == 1000 and got["3"].size == 50_000
    assert dict(zip(got["3"].indices.tolist(), got["3"].values.tolist())) == {k: v for k, v in want.items() if v}


def test_vectors_feed_a_model_and_keep_empty_rows(spark, tmp_path):
    rows = [("A", "x", 2), ("A", "x", 1), ("B", "y", 0), ("C", None, 5), ("D", "new", 1)]
    matrix = spark.createDataFrame(rows, "HosRegisterCode string, drugName string, quantity bigint")
    index = index_names(spark.createDataFrame([("x",), ("y",)], "n string"), str(tmp_path / "index"))
    vectors = store_vectors(matrix, index, str(tmp_path / "vectors"))
    got = {r["HosRegisterCode"]: r["vector"].toArray().tolist() for r in vectors.collect()}
    assert got == {"A": [3.0, 0.0], "B": [0.0, 0.0], "C": [0.0, 0.0], "D": [0.0, 0.0]}
    assert KMeans(k=2, seed=1, featuresCol="vector").fit(vectors).transform(vectors).count() == 4
