"""Near duplicates by MinHash signatures, with a sequential test before the exact one.

The share of equal values in two signatures estimates how similar two sets of
shingles are. The work goes in steps:

1. Equal sets count as one. Each other set gets a signature, cut into bands. Sets
   with an equal band are candidates.
2. In each such bucket every set is paired with one of them, its hub, so a large
   group of copies costs as many comparisons as it has members.
3. Signatures are compared a batch of values at a time. After each batch, a pair goes
   once its similarity, given the values seen so far, reaches the threshold with
   less than ``MISS`` probability. The shingle sets of the survivors are compared.
4. Buckets that still hold several unconnected groups besides the hub are compared in
   full, group against group, in the same way.

Signatures are kept for all documents. Shingles are only made for those that a pair
survives with, from their texts.

Links are always confirmed on whole sets. What can be missed is a pair with no equal
band or with an unlikely signature, at most about one in a million at the threshold.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.llm.components import connected_components
from claimlens.llm.near_duplicates import shingles

BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
BATCH = 25
MISS = 1e-6
BLOCK_SHINGLES = 1 << 20
_PLACED = {"bucket": "bigint", "x": "int", "y": "int", "row": "bigint", "component": "bigint", "stray": "boolean",
           "member": "boolean", "signature": "binary"}
# A key with more than this share of all rows is dealt out to several tasks.
HOT_SHARE = 1000

_random = np.random.default_rng(11)
_MASKS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)
_FACTORS = _random.integers(0, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)

_SIGNED = "row bigint, doc_id bigint, text_hash bigint, n_shingles bigint, content binary, signature binary"


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of VALUES random orders of a set of 64-bit hashes; 16 bits of each are kept."""
    out = np.full(VALUES, np.uint64(2**64 - 1))
    for at in range(0, len(hashes), 1 << 10):
        part = hashes[None, at : at + (1 << 10)]
        np.minimum(out, ((part ^ _MASKS[:, None]) * _FACTORS[:, None]).min(axis=1), out=out)
    # The least values all start with zeros, so the lower bits tell them apart.
    return (out >> np.uint64(16)).astype("<u2")


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """How many equal values a pair needs after 1, 2, ... batches to stay.

    Before any value is seen, every similarity is equally likely. Given m equal
    values of n, the similarity is at least t with the probability that at most m
    of n + 1 trials with chance t succeed.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, VALUES + 1, BATCH):
        chances = np.cumsum([comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        needed.append(int(np.searchsorted(chances, miss)))
    return needed


def plausible(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Positions of the rows whose two signatures pass the test after every batch."""
    left = np.arange(max(len(a), len(b)))
    equal = np.zeros(len(left), np.int64)
    for i, least in enumerate(needed):
        batch = slice(i * BATCH, (i + 1) * BATCH)
        equal = equal + ((a[left] if len(a) > 1 else a)[:, batch] == (b[left] if len(b) > 1 else b)[:, batch]).sum(axis=1)
        left, equal = left[equal >= least], equal[equal >= least]
    return left


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, one row per ``key``, where one key may hold most rows.

    Rows of keys with over a thousandth of all rows are dealt out by ``by``, and their
    lookup rows repeated. There are under a thousand such keys, so their hashes become
    part of the query, grouped by the number of parts, a power of two.
    """
    total, name = rows.count(), F.xxhash64(key)
    hot = rows.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * HOT_SHARE > total).collect()
    names = defaultdict(list)
    for found in hot:
        names[1 << (found["n"] * HOT_SHARE // total).bit_length()].append(found["name"])
    parts = F.lit(1)
    for size, keys in sorted(names.items()):
        parts = F.when(name.isin(keys), F.lit(size)).otherwise(parts)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), parts).cast("int"))
    return dealt.join(lookup.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))), [key, "part"]).drop("part")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))


def sign_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs``, the size, a digest and the signature of its set of shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            row = batch["task"][0].as_py() << 40 if row is None else row
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                hashes = shingles(text.as_py() or "", shingle_words)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes, digest_size=16).digest())
                signatures.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pa.record_batch([
                pa.array(range(row, row + len(sizes)), pa.int64()), batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
            ], ["row", "doc_id", "text_hash", "n_shingles", "content", "signature"])
            row += len(sizes)

    return _texts(docs).withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(sign, _SIGNED)


def _shingle_sets(rows: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """row and shingles of the given rows, made from their texts again."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                hashes = shingles(text.as_py(), shingle_words).view(np.int64)
                yield pa.record_batch([pa.array([row]), pa.array([hashes], pa.list_(pa.int64()))], ["row", "shingles"])

    wanted = stored(sets.join(rows.distinct(), "row", "left_semi").select("row", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")), "wanted")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    # The wanted rows grow with the corpus, so they are never broadcast.
    return stored(_texts(docs).join(wanted.hint("merge"), same).select("row", "text").mapInArrow(cut, "row bigint, shingles array<bigint>"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, make_sets, percent: int) -> DataFrame:
    """The pairs (a, hub) whose sets are similar enough."""
    needed = least_matches(percent)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = [np.frombuffer(b"".join(batch[name].to_pylist()), "<u2").reshape(-1, VALUES) for name in ("own", "other")]
                yield pa.record_batch([batch["a"], batch["hub"]], ["a", "hub"]).take(pa.array(plausible(a, b, needed)))

    signed = pairs.join(sets.select(F.col("row").alias("a"), F.col("signature").alias("own")), "a")
    both = join_spread(signed, sets.select(F.col("row").alias("hub"), F.col("signature").alias("other")), "hub", "a")
    left = stored(both.select("a", "hub", "own", "other").mapInArrow(test, "a bigint, hub bigint"), "plausible-pairs")
    full = make_sets(left.select(F.col("a").alias("row")).union(left.select("hub")))
    whole = left.join(full.select(F.col("row").alias("a"), F.col("shingles").alias("own")), "a")
    both = join_spread(whole, full.select(F.col("row").alias("hub"), F.col("shingles").alias("other")), "hub", "a")
    shared = F.size(F.array_intersect("own", "other"))
    return both.where(_similar(shared, F.size("own"), F.size("other"), percent)).select("a", F.col("hub").alias("b"))


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, VALUES)


def _keep_plausible(percent: int):
    needed = least_matches(percent)

    def keep(table: pa.Table) -> pa.Table:
        """Rows that may be similar to one of another group: strays of one block to members of another."""
        group, signs, kept = table["component"].to_numpy(), _signatures(table), np.zeros(len(table), bool)
        others = np.flatnonzero(table["member"].to_numpy())
        for i in np.flatnonzero(table["stray"].to_numpy()):
            apart = others[group[others] != group[i]]
            near = apart[plausible(signs[i : i + 1], signs[apart], needed)] if len(apart) else apart
            kept[near] = True
            kept[i] |= len(near) > 0
        return table.filter(pa.array(kept))

    return keep


def _compare(percent: int):
    needed = least_matches(percent)

    def compare(table: pa.Table) -> pa.Table:
        """Links that connect similar sets of different groups."""
        rows, group = table["row"].to_numpy(), np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        signs, lists = _signatures(table), table["shingles"].combine_chunks()
        edges, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        own = lambda i: flat[edges[i] : edges[i + 1]]
        others = np.flatnonzero(table["member"].to_numpy())
        links = []
        for i in np.flatnonzero(table["stray"].to_numpy()):
            apart = others[group[others] != group[i]]
            for j in apart[plausible(signs[i : i + 1], signs[apart], needed)] if len(apart) else ():
                if group[j] == group[i]:
                    continue
                shared = len(np.intersect1d(own(i), own(j), assume_unique=True))
                if 100 * shared >= percent * (len(own(i)) + len(own(j)) - shared):
                    links.append((rows[i], rows[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links_among_rest(members: DataFrame, links: DataFrame, sets: DataFrame, make_sets, percent: int) -> DataFrame:
    """Links between sets of one bucket that the comparisons with its hub left unconnected.

    The largest group of a bucket is compared with the strays outside it, and these
    with each other. Both sides are dealt out in blocks, one pair of blocks to a task.
    """
    groups = connected_components(links).withColumnRenamed("node", "row")
    grouped = members.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    held = stored(grouped.join(mixed.select("bucket"), "bucket", "left_semi").select("bucket", "row", "component", "n_shingles"), "mixed-buckets")
    sizes = held.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    main = stored(main.select("bucket", "main", blocks(F.col("all")).alias("blocks"), blocks(F.col("all") - F.col("most")).alias("stray_blocks")), "main-groups")
    placed = join_spread(held, main, "bucket", "row").withColumn("stray", F.col("component") != F.col("main"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    deal = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    here = placed.select("bucket", "row", "component", deal("blocks").alias("y"), F.explode(every("stray_blocks")).alias("x"),
                         F.lit(False).alias("stray"), F.lit(True).alias("member"))
    away = placed.where("stray").select("bucket", "row", "component", F.explode(every("blocks")).alias("y"), deal("stray_blocks").alias("x"),
                                        F.lit(True).alias("stray"), F.lit(False).alias("member"))
    each = here.unionByName(away).join(sets.select("row", "signature"), "row").select(*_PLACED)
    left = stored(each.groupBy("bucket", "x", "y").applyInArrow(_keep_plausible(percent), ", ".join(map(" ".join, _PLACED.items()))), "plausible-rest")
    whole = left.join(make_sets(left.select("row")), "row")
    return whole.groupBy("bucket", "x", "y").applyInArrow(_compare(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Rows link when 100 * shared >= percent * (all shingles of both). The component is
    the least doc_id that can be reached by links. NULL and empty texts have no
    shingles and link with nothing. Rows with one doc_id, or with none, are compared
    like any others; a group in which no row has an id has a NULL component.
    """
    signed = stored(sign_documents(docs, shingle_words), "signatures")
    full = signed.where("n_shingles > 0")
    firsts = stored(full.groupBy("content").agg(F.min("row").alias("row"), F.min("doc_id").alias("least")), "equal-sets")
    sets = stored(signed.join(firsts.select("row"), "row", "left_semi").drop("content"), "distinct-sets")
    make_sets = lambda rows: _shingle_sets(rows, sets, docs, shingle_words)

    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", 2 * ROWS * i + 1, 2 * ROWS))
    entries = sets.select("row", "n_shingles", F.explode(F.array(*[band(i) for i in range(BANDS)])).alias("bucket"))
    entries = stored(entries, "bands")
    hubs = entries.groupBy("bucket").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(join_spread(entries, hubs, "bucket", "row").where("row != hub"), "buckets")
    pairs = stored(members.select(F.col("row").alias("a"), "hub").distinct(), "hub-pairs")
    links = stored(_confirmed(pairs, sets, make_sets, percent), "hub-links")
    more = stored(_links_among_rest(members, links, sets, make_sets, percent), "other-links")

    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "row")
    grouped = stored(firsts.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row")), "groups")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = stored(join_spread(grouped, least, "component", "row").select("content", "component_id"), "components")
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return join_spread(full.select("row", "doc_id", "n_shingles", "content"), known, "content", "row").select(
        "doc_id", "n_shingles", "component_id").unionByName(empty)
