"""Align the tokens that two tokenizers give to the same texts.

Both tokenizers cut a text's bytes into pieces. Where pieces of both end at the
same byte, the text falls into groups that stand for the same stretch in either
vocabulary. Two tokens are linked where their bytes overlap. How many documents of
the corpus link an id pair tells which ids translate into each other.

The work goes in Arrow tables. The token lists of some documents are flattened,
with the index of the document that each token came from. Running sums of piece
lengths, taken anew in each document, give the byte where a token ends, and a full
hash join on document and end puts both cuts into one table. Between two ends of
that table lies one linked pair.

A task sums the pairs of a chunk of documents. Spark adds up the chunks' counts and
sends each chunk the totals of its own pairs, so no task needs a table of all pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import stored

PIECE_BYTES = 1 << 21
CHUNK_BYTES = 1 << 24
LONG_RUN = 10_000

# How byte-level tokenizers cut a text into words before they merge bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

REPORT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


class Vocabulary:
    """A tokenizer and, for each of its ids, the bytes it stands for and its decimal name."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode = encode
        self.pieces = pa.array(pieces, pa.binary())
        self.sizes = pc.binary_length(self.pieces).cast(pa.int64())
        self.names = pa.array(map(str, range(len(pieces))), pa.string())


def byte_level_vocabulary(file: str) -> Vocabulary:
    """A byte-level tokenizer, given a space before each text. Special tokens in a text are plain text.

    The ids must stand in the order of the merges, as they do in such files. Then
    tiktoken gives the same ids in a fifth of the time. It can't take very long runs of
    white space, so texts with such a run go to the tokenizer itself.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, those from 256 on for the other bytes in turn.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    pieces = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    fast = Encoding("pieces", pat_str=BYTE_LEVEL_WORDS, special_tokens={}, mergeable_ranks={
        piece: i for i, piece in enumerate(pieces) if i not in special})

    def encode(text: str) -> list[int]:
        if len(text) > LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return Vocabulary(lambda texts: [encode(" " + text) for text in texts], pieces)


def piece_vocabulary(file: str) -> Vocabulary:
    """A sentence piece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    name = lambda i: model.id_to_piece(i)
    pieces = [bytes([int(name(i)[1:-1], 16)]) if model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(len(model))]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def _lists(owners: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of ``n`` owners; values come in the order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), values)


def _ends(ids: pa.ListArray, vocabulary: Vocabulary, name: str) -> pa.Table:
    """doc, end and id of every token."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(vocabulary.sizes.take(flat))
    last = pc.cumulative_sum(pc.list_value_length(ids).cast(pa.int64())).to_numpy(zero_copy_only=False)
    sums = np.concatenate([[0], total.to_numpy(zero_copy_only=False)])
    before = pa.array(sums[np.concatenate([[0], last[:-1]]).astype(np.int64)] if len(ids) else [], pa.int64())
    return pa.table({"doc": doc.cast(pa.int64()), "end": pc.subtract(total, before.take(doc)), name: flat})


def _joined(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    pieces = pa.ListArray.from_arrays(ids.offsets, vocabulary.pieces.take(ids.values))
    return pc.binary_join(pieces, b"")


def align(texts: list[str], a: Vocabulary, b: Vocabulary) -> tuple[pa.Table, pa.Table]:
    """Sizes and groups of each text, and its distinct linked pairs: doc, pair (a id * 2**32 + b id) and times.

    A text that is empty, or that either tokenizer doesn't give back whole, has no tokens.
    """
    lists = [pa.array(v.encode(texts), pa.list_(pa.int64())) for v in (a, b)]
    given = pa.array([b" " + t.encode() for t in texts], pa.binary())
    whole = pc.and_(*[pc.equal(_joined(ids, v), given) for ids, v in zip(lists, (a, b))])
    none = pa.array([[]] * len(texts), pa.list_(pa.int64()))
    ids_a, ids_b = [pc.if_else(whole, ids, none) for ids in lists]

    ends = _ends(ids_a, a, "a").join(_ends(ids_b, b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("doc", "ascending"), ("end", "ascending")]).combine_chunks()
    doc = ends["doc"].to_numpy()
    has_a, has_b = ends["a"].is_valid().to_numpy(), ends["b"].is_valid().to_numpy()
    shared = has_a & has_b
    group = np.cumsum(shared) - shared
    n_groups = int(shared.sum())
    sides = []
    for name, has, v in (("a", has_a, a), ("b", has_b, b)):
        names = v.names.take(ends[name].drop_null().combine_chunks())
        sides.append(pc.binary_join(_lists(group[has], names, n_groups), ","))
    written = pc.binary_join(_lists(doc[shared], pc.binary_join_element_wise(*sides, "|"), len(texts)), ";")
    count = lambda rows: pa.array(np.bincount(doc[rows], minlength=len(texts)), pa.int64())
    report = pa.table({
        "n_a": count(has_a), "n_b": count(has_b), "n_groups": count(shared), "n_links": count(slice(None)),
        "groups_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written.to_pylist()], pa.string()),
    })
    # The token over a stretch is the next one to end.
    over = [pc.fill_null_backward(ends[name]) for name in ("a", "b")]
    pairs = pa.table({"doc": ends["doc"], "pair": pc.add(pc.shift_left(over[0], 32), over[1])})
    times = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["doc", "pair", "times"])
    return report, times.sort_by([("doc", "ascending"), ("pair", "ascending")])


def _pack(chunk: int, doc_ids: list, reports: list[pa.Table], links: list[pa.Table]) -> pa.RecordBatch:
    """One row for a chunk: its distinct pairs, how many documents link each, and the documents as a compressed table."""
    report, linked = pa.concat_tables(reports), pa.concat_tables(links).combine_chunks()
    pairs, at = np.unique(linked["pair"].to_numpy(), return_inverse=True)
    doc = linked["doc"].to_numpy()
    table = report.append_column("doc_id", pa.array(doc_ids, pa.int64()))
    table = table.append_column("pair", _lists(doc, pa.array(at.astype(np.int32)), len(doc_ids)))
    table = table.append_column("times", _lists(doc, linked["times"].combine_chunks().cast(pa.int32()), len(doc_ids)))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return pa.record_batch({
        "chunk": pa.array([chunk], pa.int64()), "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "docs": pa.array([np.bincount(at, minlength=len(pairs))], pa.list_(pa.int64())),
        "data": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
    })


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[str], int]]:
    """task, doc_ids, texts and size of stretches of documents of bounded size; a longer text is one alone."""
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            length = len(text.as_buffer() or b"") if text.is_valid else 0
            if texts and size + length > PIECE_BYTES:
                yield batch["task"][0].as_py(), doc_ids, texts, size
                doc_ids, texts, size = [], [], 0
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += length
        if texts:
            yield batch["task"][0].as_py(), doc_ids, texts, size


def _report(chunk: pa.Table, totals: pa.Table) -> pa.Table:
    """Documents of a chunk with what the whole corpus says about their pairs."""
    table = pa.ipc.open_stream(chunk["data"][0].as_buffer()).read_all().combine_chunks()
    totals = totals.sort_by("at")
    n, best = totals["n"].to_numpy(), totals["best"].to_numpy()
    pair, times = [table[name].combine_chunks() for name in ("pair", "times")]
    at, weight = pair.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(pair).to_numpy())]).astype(np.int64)
    per_doc = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[edges]).astype(np.int64)
    table = table.append_column("n_best", pa.array(per_doc(weight * best[at])))
    table = table.append_column("count_sum", pa.array(per_doc(weight * n[at])))
    return table.select([column.split()[0] for column in REPORT.split(", ")])


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a sentence piece model (b) line up in each row of ``docs``.

    Returns doc_id, the number of tokens n_a and n_b, n_groups (stretches between
    common ends), n_links (linked token pairs), n_best (links whose id pair is in the
    most documents among all pairs of that a id, ties included), count_sum (over all
    links, in how many documents their id pair is linked) and groups_sha256 (of the
    groups written as ``a1,a2|b1;a3|b2``). Rows with one doc_id are documents of their
    own. NULL and empty texts, and texts that don't survive a tokenizer byte for byte,
    have zeros and an empty string.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        doc_ids, reports, links, held, chunk = [], [], [], 0, 0
        for task, ids, texts, size in _pieces(batches):
            report, linked = align(texts, a, b)
            reports.append(report)
            links.append(linked.set_column(0, "doc", pc.add(linked["doc"], len(doc_ids))))
            doc_ids += ids
            held += size
            if held >= CHUNK_BYTES:
                yield _pack((task << 32) + chunk, doc_ids, reports, links)
                doc_ids, reports, links, held, chunk = [], [], [], 0, chunk + 1
        if doc_ids:
            yield _pack((task << 32) + chunk, doc_ids, reports, links)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().cast("long").alias("task"))
    chunks = stored(rows.mapInArrow(encode, "chunk bigint, pairs array<bigint>, docs array<bigint>, data binary"), "aligned")
    each = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "one")).select(
        "chunk", "at", F.col("one.pairs").alias("pair"), "one.docs")
    # An a id has at most as many pairs as there are b ids.
    among = Window.partitionBy(F.shiftright("pair", 32))
    totals = each.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("best", F.col("n") == F.max("n").over(among))
    answers = each.select("chunk", "at", "pair").join(stored(totals, "pair-counts"), "pair").select(F.col("chunk").alias("to"), "at", "n", "best")
    return chunks.select("chunk", "data").groupBy("chunk").cogroup(answers.groupBy("to")).applyInArrow(_report, REPORT)
