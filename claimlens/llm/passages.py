"""Remove passages that already stand earlier in the corpus, byte by byte.

A byte goes if some ``LENGTH`` bytes around it occur earlier too. That is read off
an array of longest previous factors: how much each suffix has in common with any
that begins earlier. In suffix order, only the nearest suffixes with a smaller
position, one on either side, have to be looked at for that.

One suffix array of a whole corpus fits in no machine, so the suffixes are dealt
out. Every stretch of ``LENGTH`` bytes has an anchor, the least hash of the short
strings within it. Equal stretches have equal anchors and so meet in one bucket.
Neighbouring stretches with one anchor travel together as a slice of text, and only
anchors that occur more than once travel at all.

A short line that many documents have gives all of them the same anchor, each with
other text around it. The slices of such an anchor may be too many for one bucket,
so each of their stretches goes to a bucket of its own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.llm.near_duplicates import mix
from claimlens.llm.repeated import bucket_bits, find_repeated, shorten

LENGTH = 100
ANCHOR = 36  # bytes hashed for an anchor; with 64 places beside it in a stretch
STEPS = (1, 2, 4, 8, 16, 32, 1)  # widen a sliding least or highest value to those 65 places
MOST_STARTS = 64  # a slice ends after this many stretches, also where a text repeats one word for ever
HELD_SLICES = 200_000
ORDERED_BYTES = 1 << 22
ANCHOR_BYTES = 1 << 20  # an anchor with more text than this is dealt out by single stretches

_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)

_SLICES = [("anchor", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()),
           ("start", pa.int64()), ("end", pa.int64()), ("text", pa.binary())]
_SLICES_TYPE = "anchor bigint, row bigint, doc_id bigint, start bigint, end bigint, text binary"
_STRETCHES_TYPE = "bucket bigint, high bigint, low bigint, row bigint, doc_id bigint, start bigint, end bigint"
_GONE = [("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
_GONE_TYPE = "row bigint, start bigint, end bigint"


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ANCHOR bytes, and for each stretch of LENGTH bytes the least of those in it."""
    double = lambda h, size: h[:-size] * _ODD + (h[size:] ^ np.uint64(size))
    four = double(double(_BYTES[data], 1), 2)
    own = double(double(double(four, 4), 8), 16)  # of 32 bytes
    own = own[: len(data) - ANCHOR + 1] * _ODD + four[32:]
    least = own
    for step in STEPS:
        least = np.minimum(least[:-step], least[step:])
    return own, least


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchors of a text's stretches, each as often as it stands in the text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    own, least = _hashes(data)
    # A string is an anchor if it is the least of some stretch around it.
    highest = np.pad(least, LENGTH - ANCHOR)
    for step in STEPS:
        highest = np.maximum(highest[:-step], highest[step:])
    return mix(own[own == highest])


def slices(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in order, with the first and last place (exclusive) where neighbouring stretches with that anchor begin."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty
    least = _hashes(data)[1]
    begins = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    long = np.diff(np.append(begins, n))
    if long.max() > MOST_STARTS:
        parts = -(-long // MOST_STARTS)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins = np.repeat(begins, parts) + inner * MOST_STARTS
    return mix(least[begins]), begins, np.append(begins[1:], n)


def repeats_itself(piece: bytes) -> bool:
    """Whether two stretches of a slice may be equal: then the bytes that all its stretches share come again."""
    last = len(piece) - LENGTH
    return piece.find(piece[last : last + ANCHOR], last + 1) >= 0


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _cut(bits: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices with repeated anchors. Of equal ones in this task only the earliest is sent on; the others are gone."""
        held: dict[bytes, tuple] = {}
        gone: list[tuple] = []

        def flush() -> pa.RecordBatch:
            rows = [(a, row, doc, start, start + len(text), text) for text, (doc, start, row, a) in held.items()]
            rows += [(0, row, 0, start, end, None) for row, start, end in gone]
            held.clear()
            gone.clear()
            columns = zip(*rows) if rows else [()] * len(_SLICES)
            return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, _SLICES)], [name for name, _ in _SLICES])

        for batch in batches:
            for row, doc, text, repeated in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], batch["repeated"]):
                data = _bytes(text.as_py())
                found, begins, ends = slices(data)
                found = shorten(found, bits).astype(np.int64)
                wanted = np.isin(found, repeated.values.to_numpy())
                raw = data.tobytes()
                for a, begin, end in zip(found[wanted].tolist(), begins[wanted].tolist(), ends[wanted].tolist()):
                    piece = raw[begin : end - 1 + LENGTH]
                    new, old = (doc, begin, row, a), held.get(piece)
                    if old is None or new[:2] < old[:2]:
                        held[piece] = new
                        new, old = old, new
                    if new is not None and new[:2] != old[:2]:
                        gone.append((new[2], new[1], new[1] + len(piece)))
                if len(held) + len(gone) > HELD_SLICES:
                    yield flush()
        yield flush()

    return cut


def suffix_order(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes that begin ``at``, by their first LENGTH bytes, and the 8 bytes from every place as a number.

    Ranks by 8 bytes give those by 16, 32 and 64. Equal suffixes come in random order,
    which keeps the search for smaller positions short.
    """
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    words = padded[: len(padded) - 7].copy()
    for i in range(1, 8):
        words = (words << np.uint64(8)) | padded[i : len(padded) - 7 + i]
    rank = np.unique(words, return_inverse=True)[1]
    for step in (8, 16, 32):
        both = rank[:-step].astype(np.int64) * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(both, return_inverse=True)[1]
    mixed = np.random.default_rng(11).permutation(len(at))
    both = rank[at[mixed]].astype(np.int64) * (int(rank.max()) + 1) + rank[at[mixed] + LENGTH - 64]
    return mixed[np.argsort(both)], words


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Where the nearest smaller value before each one stands; -1 if there is none."""
    found = np.arange(-1, len(values) - 1)
    left = np.arange(1, len(values))
    while len(left := left[(found[left] >= 0) & (values[found[left]] >= values[left])]):
        # Whatever lies between a value and the one found for it is no smaller, so it can be skipped.
        found[left] = found[found[left]]
    return found


def shared_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to LENGTH, the suffixes at ``a`` and ``b`` have in common."""
    shared, left = np.full(len(a), LENGTH), np.arange(len(a))
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        differ = words[a[left] + step] ^ words[b[left] + step]
        ends = differ != 0
        shared[left[ends]] = step + sum((differ[ends] >> np.uint64(bits)) == 0 for bits in range(56, 0, -8))
        left = left[~ends]
    return shared


def previous_factors(text: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Length of the longest factor, up to LENGTH bytes, that each suffix ``at`` has in common with an earlier one.

    ``places`` are the suffixes' positions in the corpus. Of all suffixes with smaller
    positions, the nearest on either side in suffix order has the most in common.
    """
    order, words = suffix_order(text, at)
    sorted_places, factors = places[order], np.zeros(len(at), np.int64)
    after = len(order) - 1 - previous_smaller(sorted_places[::-1])[::-1]
    for near in (previous_smaller(sorted_places), np.where(after < len(order), after, -1)):
        has = near >= 0
        own = order[has]
        factors[own] = np.maximum(factors[own], shared_bytes(words, at[own], at[order[near[has]]]))
    return factors


def _compare(table: pa.Table) -> pa.Table:
    """Byte ranges of a bucket's slices that have an earlier copy."""
    table = table.sort_by([("anchor", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
    anchor, row, doc, start = (table[c].to_numpy() for c in ("anchor", "row", "doc_id", "start"))
    texts = table["text"].to_pylist()
    gone, seen, left = [], {}, []
    for i, text in enumerate(texts):
        j = seen.setdefault((anchor[i], text), i)
        if (doc[j], start[j]) != (doc[i], start[i]):
            gone.append((row[i], start[i], start[i] + len(text)))
        elif j == i or row[j] != row[i]:
            left.append(i)
    left = np.array(left, np.int64)
    if len(left):
        # An anchor with one text left has nothing more to compare, unless that text repeats itself.
        same = anchor[left][1:] == anchor[left][:-1]
        alone = ~(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        left = left[[not x or repeats_itself(texts[i]) for i, x in zip(left, alone)]]
    lengths = np.array([len(texts[i]) for i in left], np.int64)
    edges = np.flatnonzero(np.concatenate([[True], anchor[left][1:] != anchor[left][:-1]])) if len(left) else []
    begin = 0
    for edge in [*edges[1:], len(left)] if len(left) else []:
        if edge < len(left) and lengths[begin:edge].sum() < ORDERED_BYTES:
            continue
        group, size = left[begin:edge], lengths[begin:edge]
        owner = np.repeat(np.arange(len(group)), size)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        at = np.flatnonzero(inner <= size[owner] - LENGTH)
        # Documents are numbered in order, so that one number tells a suffix's position.
        docs = np.unique(doc[group], return_inverse=True)[1].astype(np.int64) << 40
        places = (docs + start[group])[owner[at]] + inner[at]
        text = np.frombuffer(b"".join(texts[i] for i in group), np.uint8)
        hits = at[previous_factors(text, at, places) >= LENGTH]
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)])) if len(hits) else []
        for a, b in zip(runs, [*runs[1:], len(hits)]):
            i, first, last = group[owner[hits[a]]], inner[hits[a]], inner[hits[b - 1]]
            gone.append((row[i], start[i] + first, start[i] + last + LENGTH))
        begin = edge
    columns = zip(*gone) if gone else [()] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], [name for name, _ in _GONE])


def _deal_stretches(bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of slices by hash. Of equal ones in this task only the earliest has a hash; the others are gone."""
        held: dict[bytes, tuple] = {}
        level: list[tuple] = []  # at the same place as the one held, in another row with that doc_id
        gone: list[list] = []
        names = [field.split()[0] for field in _STRETCHES_TYPE.split(", ")]

        def flush() -> pa.RecordBatch:
            high, low = np.frombuffer(b"".join([*held, *(key for key, _ in level)]), np.int64).reshape(-1, 2).T
            doc, start, row = np.array([*held.values(), *(place for _, place in level)], np.int64).reshape(-1, 3).T
            old_row, first, end = np.array(gone, np.int64).reshape(-1, 3).T
            both = lambda a, b: pa.array(np.concatenate([a, b]))
            or_null = lambda a: pa.concat_arrays([pa.array(a), pa.nulls(len(gone), pa.int64())])
            columns = [both(high >> (60 - bits), old_row >> (60 - bits)), or_null(high), or_null(low), both(row, old_row),
                       or_null(doc), both(start, first), both(start + LENGTH, end)]
            held.clear()
            level.clear()
            gone.clear()
            return pa.record_batch(columns, names)

        for batch in batches:
            for row, doc, begin, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "start", "text"))):
                for i in range(len(text) - LENGTH + 1):
                    key = blake2b(text[i : i + LENGTH], digest_size=16).digest()
                    new = (doc, begin + i, row)
                    old = held.setdefault(key, new)
                    if new[:2] < old[:2]:
                        held[key], new, old = new, old, new
                    if new[:2] != old[:2]:
                        if gone and gone[-1][0] == new[2] and gone[-1][2] == new[1] + LENGTH - 1:
                            gone[-1][2] += 1
                        else:
                            gone.append([new[2], new[1], new[1] + LENGTH])
                    elif new[2] != old[2]:
                        level.append((key, new))
                if len(held) + len(level) + len(gone) > HELD_SLICES:
                    yield flush()
        yield flush()

    return deal


def _later_stretches(table: pa.Table) -> pa.Table:
    """Byte ranges of a bucket's stretches that have an earlier copy."""
    gone = [table.filter(pc.is_null(table["high"])).select(["row", "start", "end"])]
    table = table.filter(pc.is_valid(table["high"])).sort_by([(c, "ascending") for c in ("high", "low", "doc_id", "start")])
    if table.num_rows:
        high, low, doc, start = (table[c].to_numpy() for c in ("high", "low", "doc_id", "start"))
        new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc[earliest] != doc) | (start[earliest] != start)
        gone.append(table.filter(pa.array(later)).select(["row", "start", "end"]))
    return pa.concat_tables(gone)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans, sizes = [], [], []
        for text, gone in zip(batch["text"], batch["gone"]):
            data = _bytes(text.as_py())
            edges = np.zeros(len(data) + 1, np.int64)
            if gone.is_valid:
                np.add.at(edges, gone.values.field("start").to_numpy(), 1)
                np.add.at(edges, gone.values.field("end").to_numpy(), -1)
            inside = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
            spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(data[~inside].tobytes())
            sizes.append(len(data))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``spans`` removed (start and end in bytes) and the bytes ``kept`` of every document.

    A byte is removed if it lies in LENGTH bytes that also begin earlier: in a
    document with a smaller doc_id, or further ahead in the same one. Matches may
    overlap, don't cross documents, and are judged on the texts as given. NULL
    counts as an empty text, and a NULL doc_id comes first. Rows with one doc_id
    don't count as earlier than each other.
    """
    bits = bucket_bits(docs)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    found = find_repeated(rows.select(F.col("row").alias("doc_id"), "text"), lambda text: anchors(_bytes(text)), bits)
    repeated = found.where("size(repeated) > 0").select(F.col("doc_id").alias("row"), "repeated").dropDuplicates(["row"])
    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    cut = rows.withColumn("doc_id", first).join(repeated, "row").select("row", "doc_id", "text", "repeated").mapInArrow(_cut(bits), _SLICES_TYPE)
    cut = stored(cut, "passage-slices", "zstd")  # slices overlap, so they shrink well
    known, left = cut.where("text is null").select("row", "start", "end"), cut.where("text is not null")
    frequent = left.groupBy("anchor").agg(F.sum(F.col("end") - F.col("start")).alias("n")).where(F.col("n") > ANCHOR_BYTES)
    frequent = F.broadcast(stored(frequent.select("anchor"), "frequent-anchors"))
    rare = left.join(frequent, "anchor", "left_anti").withColumn("bucket", F.shiftright("anchor", 48))
    by_anchor = rare.groupBy("bucket").applyInArrow(_compare, _GONE_TYPE)
    stretches = left.join(frequent, "anchor", "left_semi").select("row", "doc_id", "start", "text").mapInArrow(_deal_stretches(bits), _STRETCHES_TYPE)
    by_stretch = stretches.groupBy("bucket").applyInArrow(_later_stretches, _GONE_TYPE)
    gone = stored(known.union(by_anchor).union(by_stretch), "repeated-passages")
    per_row = gone.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    return rows.join(per_row, "row", "left").select(F.col("doc_id").cast("long"), "text", "gone").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
