"""Mix the sources of a corpus to target weights by repeating or thinning documents.

Every source gets a target number of words. Its repetition rate is the target
divided by the words it has. A document is emitted floor(rate) times, plus one
more copy with probability equal to the fraction, decided by a seeded hash of
its doc_id. Copies therefore need no shuffle and are the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import stored, word_count
from claimlens.session import join_small

# Seeds tried per source; the one whose draw comes nearest to the target is used.
SEEDS = 32


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends only on the document and the seed."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its size in words, its target and its repetition rate.

    Sources in code-point order (NULL last) take the weights in turn. Together
    they are to hold ``share`` times all words. No target exceeds ``most`` times
    its source; what is cut off goes to the other sources by weight. That end
    point is one common level, words per unit of weight, found by going through
    the sources from the most easily exhausted to the least. The windows run
    over one row per source, never over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "_rank")
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(by_name))
        .withColumn("_weight", F.get(turns, (F.col("_rank") - 1) % len(weights)))
        .withColumn("_cap", F.col("source_size") * most)
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * share
                    - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(rest)).over(everything))
    )
    target = F.least(F.col("_cap"), F.col("_weight") * F.col("_level"))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Document sizes (doc_id, source, size) and the plan with one row per source.

    The plan adds to the targets the seed whose draw brings the source's words
    nearest to its target. NULL texts have size 0; NULL is a source of its own;
    a source without words gets target and rate 0. Both tables are stored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    drawn = _with_source(sizes.select("doc_id", F.col("source").alias("_source"), "size"), targets)
    extra = F.col("rate") - F.floor("rate")
    sums = drawn.groupBy("source", "source_size", "target", "rate").agg(*[
        F.sum(F.when(_draw(F.col("doc_id"), F.lit(s)) < extra, F.col("size")).otherwise(0)).alias(f"_{s}")
        for s in range(SEEDS)
    ])
    whole = F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[
        F.struct(F.abs(whole + F.col(f"_{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ]))
    return sizes, stored(sums.select("source", "source_size", "target", "rate", best["seed"].alias("seed")),
                         "mixing-plan")


def _with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents, whose source is in ``_source``, with their source's row; NULL meets NULL."""
    return join_small(docs, plan, F.col("_source").eqNullSafe(plan["source"]), "inner")


def copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents (with ``_source`` in place of source) and how many copies of each the mix takes."""
    extra = F.col("rate") - F.floor("rate")
    drawn = (_draw(F.col("doc_id"), F.col("seed")) < extra).cast("long")
    return _with_source(docs, plan).withColumn("copies", F.floor("rate") + drawn)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                  most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in its own columns.

    Repeated rows with one doc_id are repeated alike. An empty table gives an
    empty table. All columns of ``docs`` are kept, whatever their names.
    """
    _, plan = mixing_plan(docs, weights, share, most)
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id"), F.col("source").alias("_source"))
    repeated = copies(rows, plan).where("copies > 0")
    return repeated.select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_doc.*")
