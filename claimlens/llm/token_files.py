"""Token ids of a corpus as compressed binary blocks.

Ids are coded with an asymmetric numeral system (rANS): frequent ids take few
bits. All blocks share one frequency table, counted over the whole corpus, so
each block can be decoded alone. Within a block, neighbouring ids go to
different lanes that numpy advances together. Every few steps a checkpoint
keeps the lanes' states, from where decoding can start too, and a checksum
guards the ids.

Blocks are rows of a Parquet table, written in ascending doc_id order. Spark
commits the files, so a lost executor leaves no half-written ones.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import releasing, smaller_batches, stored

SCALE = 20  # frequencies add up to 2**SCALE, so a vocabulary can have up to a million ids
LANES = 512
BLOCK_IDS = 1 << 17  # a block ends with the document that reaches this many ids
CHECKPOINT_STEPS = 256  # one step codes one id in each lane
LOW = np.uint64(1 << 31)
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 64
CLOSING_MARKS = string.punctuation.replace("'", "")  # an apostrophe may start a contraction
LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
MARK = "~"  # stands between words that are encoded together

BLOCKS = ("file int, first bigint, doc_ids array<bigint>, lengths array<bigint>, states binary, "
          "offsets array<bigint>, words binary, crc32 bigint")


class FrequencyTable:
    """How often each id occurs, scaled to a sum of 2**SCALE; every id that occurs keeps at least one slot."""

    def __init__(self, counts: np.ndarray):
        size = 1 << SCALE
        seen = counts > 0
        if seen.sum() > size:
            raise ValueError(f"more than {size} different ids")
        scaled = np.where(seen, np.maximum(1, counts * (size / max(1, counts.sum()))), 0).astype(np.int64)
        while seen.any() and (excess := int(scaled.sum() - size)):
            # Rounding is made up for by the largest entries, none of which drops below one.
            order = np.argsort(-scaled, kind="stable")[: max(1, min(abs(excess), int((scaled > 1).sum())))]
            share = np.full(len(order), -(-abs(excess) // len(order)))
            share = np.minimum(share, np.maximum(0, abs(excess) - np.arange(len(order)) * share[0]))
            scaled[order] += share if excess < 0 else -np.minimum(share, scaled[order] - 1)
        self.freq = scaled.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64) if len(scaled) else self.freq
        self.slots = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, list[int], np.ndarray]:
    """States at each checkpoint, the checkpoints' offsets into the words, and the words."""
    state = np.full(LANES, LOW)
    freq, start = table.freq[ids], table.start[ids]
    limit = freq << np.uint64(63 - SCALE)
    steps = -(-len(ids) // LANES)
    words, written, states, offsets = [], 0, [], []
    for step in range(steps - 1, -1, -1):  # the decoder goes forwards, so the encoder goes backwards
        at = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        f, x = freq[at], state[: at.stop - at.start]
        full = x >= limit[at]
        if full.any():
            out = x[full].astype(np.uint32)
            words.append(out)
            written += len(out)
            x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(x)] = (whole << np.uint64(SCALE)) + (x - whole * f) + start[at]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            offsets.append(written)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return np.array(states[::-1], dtype=np.uint64), [written - x for x in offsets[::-1]], stream


def decode_ids(n: int, states: np.ndarray, offsets: list[int], words: np.ndarray, table: FrequencyTable,
               checkpoint: int = 0) -> np.ndarray:
    """The ids from a checkpoint to the end of a block of ``n`` ids."""
    first = checkpoint * CHECKPOINT_STEPS * LANES
    ids = np.empty(max(0, n - first), np.uint32)
    if not len(ids):
        return ids
    state, at = states[checkpoint].copy(), offsets[checkpoint]
    mask = np.uint64((1 << SCALE) - 1)
    for begin in range(0, len(ids), LANES):
        x = state[: min(LANES, len(ids) - begin)]
        slot = x & mask
        found = table.slots[slot]
        ids[begin : begin + len(x)] = found
        x = table.freq[found] * (x >> np.uint64(SCALE)) + slot - table.start[found]
        short = x < LOW
        need = int(short.sum())
        if need:
            x[short] = (x[short] << np.uint64(32)) | words[at : at + need]
            at += need
        state[: len(x)] = x
    return ids


def id_type(tokenizer_file: str, end_id: int) -> str:
    """The smallest unsigned type that holds every id, as numpy names it."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def encode_words(words: list[str], tokenizer, kind: str, at_once: int = WORDS_AT_ONCE) -> list[bytes]:
    """The ids of each word. More than one ``at_once`` needs a tokenizer that joins nothing across spaces.

    One call per word would cost more than its encoding. So words go together, with
    a mark between them that has an id of its own. Where a word has that id too,
    the marks don't tell the words apart, and these words are encoded one by one.
    """
    encode = lambda texts: [np.array(e.ids, kind) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    mark = encode([MARK])[0]
    groups = [words[i : i + at_once] for i in range(0, len(words), at_once)]
    out: list[bytes] = []
    for group, ids in zip(groups, encode([f" {MARK} ".join(group) for group in groups])):
        at = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(group) == 1:
            out.append(ids.tobytes())
        elif len(at) == len(group) - 1:
            data, edges = ids.tobytes(), [-1, *map(int, at), len(ids)]
            out += [data[(a + 1) * ids.itemsize : b * ids.itemsize] for a, b in zip(edges, edges[1:])]
        else:
            out += [x.tobytes() for x in encode(group)]
    return out


def folded(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Latin words in lower case, and the punctuation after each; other words as they are."""
    marks = pc.utf8_ltrim(words, LATIN_LETTERS)
    latin = pc.equal(pc.utf8_ltrim(marks, CLOSING_MARKS), "")
    stems = pc.utf8_lower(pc.utf8_rtrim(words, CLOSING_MARKS))
    return pc.if_else(latin, stems, words), pc.if_else(latin, marks, "")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and its token ids (binary, of type ``kind``), ending with ``end_id``; NULL is an empty text.

    Most tokenizers for words drop spaces and line breaks and join nothing across
    them. Each stretch between them is then encoded once and remembered. Where
    the tokenizer also ignores case and sets punctuation apart, words that differ
    only in these share their ids. Other tokenizers encode whole texts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        end = np.array([end_id], kind).tobytes()
        joined = lambda *texts: [i for text in texts for i in tokenizer.encode(text, add_special_tokens=False).ids]
        separate = joined("a b\nc  d") == joined("a", "b", "c", "d")
        folds = separate and all(joined(f"Élan{mark}.") == joined("élan", f"{mark}.") for mark in CLOSING_MARKS)
        normalizer = tokenizer.normalizer
        known: dict[str, bytes] = {"": b""}
        for batch in smaller_batches(batches):
            texts = pc.fill_null(batch["text"], "")
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " ") if separate else texts, " ",
                                     max_splits=None if separate else 0)
            pieces = split.flatten().dictionary_encode()
            parts = [part.dictionary_encode() for part in (folded(pieces.dictionary) if folds else [pieces.dictionary])]
            if len(known) > CACHED_WORDS:
                known = {"": b""}
            words = [part.dictionary.to_numpy(zero_copy_only=False).tolist() for part in parts]
            new = {x for part in words for x in part if x not in known}
            lower = {x for x in new if folds and x.isalpha() and x.islower() and (x.isascii() or max(x) <= "\xff")}
            for group, rules in ((list(lower), None), (list(new - lower), normalizer)):
                tokenizer.normalizer = rules  # words in lower case need no normalizing
                known.update(zip(group, encode_words(group, tokenizer, kind, WORDS_AT_ONCE if separate else 1)))
            coded = [pa.array([known[x] for x in own], pa.large_binary()).take(part.indices) for own, part in zip(words, parts)]
            ids = pc.binary_join_element_wise(*coded, pa.scalar(b"", pa.large_binary())).take(pieces.indices)
            # The ids of all pieces lie in one buffer, so a document is the stretch from its first to its last piece.
            data = ids.buffers()[2].to_pybytes() if ids.buffers()[2] else b""
            offsets = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
            edges = offsets[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
            out = [data[a:b] + end for a, b in zip(edges, edges[1:])]
            yield pa.record_batch([batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        releasing(encode), "doc_id bigint, ids binary")


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """Occurrences of each id over all documents. Only one row per id of the vocabulary reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in smaller_batches(batches):
            own = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
            if len(own) > len(total):
                own, total = total, own.astype(np.int64)
            total[: len(own)] += own
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(releasing(count), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def write_blocks(tokens: DataFrame, kind: str, counts: np.ndarray, path: str) -> None:
    """Encode tokenized documents in ascending doc_id order (NULL first) into the blocks of ``path``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        docs: list[int | None] = []
        parts: list[np.ndarray] = []
        held = written = file = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            states, offsets, words = encode_ids(ids, table)
            row = {"file": file, "first": written, "doc_ids": docs, "lengths": [len(p) for p in parts],
                   "states": states.tobytes(), "offsets": offsets, "words": words.tobytes(), "crc32": zlib.crc32(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, ids, file in zip(batch["doc_id"].to_pylist(), batch["ids"], batch["file"].to_pylist()):
                docs.append(doc_id)
                parts.append(np.frombuffer(ids.as_py(), kind).astype(np.uint32))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    written, held, docs, parts = written + held, 0, [], []
        if docs:
            yield block()

    schema = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("states", pa.binary()), ("offsets", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("crc32", pa.int64())])
    ranged = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ranged.withColumn("file", F.spark_partition_id()).mapInArrow(releasing(encode), BLOCKS).write.parquet(path)


def read_documents(blocks: DataFrame, counts: np.ndarray) -> DataFrame:
    """Decode blocks to one row per document: doc_id, start, n_tokens and ids (little-endian 32-bit binary).

    ``start`` is the number of ids of all documents before it. A block whose ids
    don't match its checksum raises an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                states = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
                ids = decode_ids(int(lengths.sum()), states, row["offsets"], np.frombuffer(row["words"], np.uint32), table)
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"damaged block at id {row['first']} of file {row['file']}")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.record_batch([
                    pa.array([row["file"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"]), pa.array(lengths),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], ["file", "doc_id", "start", "n_tokens", "ids"])

    docs = blocks.mapInArrow(releasing(decode), "file int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    files = blocks.groupBy("file").agg(F.sum(length).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, which is one per task of the writing job.
    offsets = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def encode_corpus(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Tokenize all documents, write them as blocks to ``path``, and read them back (see read_documents).

    Repeated doc_ids follow each other, ordered by their ids. An empty table
    gives no documents.
    """
    kind = id_type(tokenizer_file, end_id)
    tokens = stored(tokenize(docs, tokenizer_file, end_id, kind), "token-ids")
    counts = count_ids(tokens, kind)
    write_blocks(tokens, kind, counts, path)
    return read_documents(docs.sparkSession.read.schema(BLOCKS).parquet(path), counts)
