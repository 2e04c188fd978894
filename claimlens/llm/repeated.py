"""Which hashed features of a text occur anywhere else in the table.

Most features of most texts occur once in a corpus. Operators that look for
shared content first drop those, which leaves a small part of the data.

Documents are taken in chunks. A chunk sends each of its distinct hashes to the
bucket of their leading bits, where equal hashes of all chunks meet. A hash that
a chunk has twice is known to repeat, so it is sent there once and without its
documents: however many texts share it, a bucket gets one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import releasing

CHUNK_HASHES = 1 << 20
CHUNK_DOCS = 65_000
BUCKET_CHARS = 1 << 23
KNOWN = np.uint16(65_535)  # stands for documents that already know that the hash repeats

_SENT = [("bucket", pa.int64()), ("chunk", pa.int64()), ("known", pa.bool_()), ("hashes", pa.binary()),
         ("refs", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
_SENT_TYPE = ("bucket bigint, chunk bigint, known boolean, hashes binary, refs binary, doc_ids array<bigint>, "
              "sizes array<bigint>")


def bucket_bits(docs: DataFrame) -> int:
    """Bits of the bucket number, so that buckets keep their size as the table grows."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(16, max(6, int(chars // BUCKET_CHARS).bit_length()))


def shorten(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes as find_repeated returns them: the bucket number and 48 more bits."""
    return hashes >> np.uint64(16 - bits)


def _pack(values: np.ndarray) -> bytes:
    """48-bit numbers, byte by byte, so that the leading bytes of sorted numbers compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :6] = planes.T
    return out.view("<u8").ravel()


def _chunk_rows(chunk: int, bits: int, doc_ids: list, found: list[np.ndarray]) -> list[dict]:
    low = np.uint64((1 << 48) - 1)
    sizes = [len(x) for x in found]
    hashes = shorten(np.concatenate(found), bits) if found else np.zeros(0, np.uint64)
    refs = np.repeat(np.arange(len(found), dtype=np.uint16), sizes)
    order = np.argsort(hashes)
    hashes, refs = hashes[order], refs[order]
    begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(hashes)))
    sent, to = hashes[begins], np.where(counts == 1, refs[begins], KNOWN)
    edges = np.searchsorted(sent >> np.uint64(48), np.arange((1 << bits) + 1, dtype=np.uint64))
    row = lambda bucket, known, h, r: {"bucket": bucket, "chunk": chunk, "known": known, "hashes": h, "refs": r.tobytes()}
    rows = [row(b, False, _pack(sent[i:j] & low), to[i:j]) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if j > i]
    again = np.repeat(counts > 1, counts)
    # What the chunk knows already, and its list of documents, only pass through some bucket.
    rows.append(row(chunk % (1 << bits), True, hashes[again].tobytes(), refs[again]) | {"doc_ids": doc_ids, "sizes": sizes})
    return rows


def _meet(key: tuple, table: pa.Table) -> pa.Table:
    """Keep the entries of a bucket whose hash stands in it more than once."""
    rows = table.to_pylist()
    out = [r for r in rows if r["known"]]
    rows = [r for r in rows if not r["known"]]
    if rows:
        parts = [_unpack(r["hashes"]) for r in rows]
        hashes = np.concatenate(parts)
        refs = np.concatenate([np.frombuffer(r["refs"], np.uint16) for r in rows])
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        repeats = np.zeros(len(hashes), bool)
        repeats[order[1:][same]] = True
        repeats[order[:-1][same]] = True
        repeats &= refs != KNOWN
        full = hashes | np.uint64(key[0].as_py() << 48)
        at = 0
        for r, part in zip(rows, parts):
            mine = slice(at, at + len(part))
            at += len(part)
            if repeats[mine].any():
                out.append(r | {"hashes": full[mine][repeats[mine]].tobytes(), "refs": refs[mine][repeats[mine]].tobytes()})
    return pa.Table.from_pylist(out, pa.schema(_SENT))


def find_repeated(docs: DataFrame, features: Callable[[str], np.ndarray], bits: int, least_share: float = 0.0) -> DataFrame:
    """Per document, the feature hashes that occur at least twice in the whole table.

    ``features`` gives 64-bit hashes of a text (NULL counts as empty); a hash given
    twice for one text counts twice. Returns doc_id, ``size`` (number of hashes) and
    ``repeated`` (distinct, ascending, shortened). If they are fewer than
    ``least_share`` of the size, ``repeated`` is empty.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, found, held, chunk = [], [], 0, None
        pack = lambda: pa.RecordBatch.from_pylist(_chunk_rows(chunk, bits, doc_ids, found), pa.schema(_SENT))
        for batch in batches:
            chunk = batch["task"][0].as_py() << 32 if chunk is None and batch.num_rows else chunk
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                found.append(features(text.as_py() or ""))
                held += len(found[-1])
                if held >= CHUNK_HASHES or len(doc_ids) >= CHUNK_DOCS:
                    yield pack()
                    doc_ids, found, held, chunk = [], [], 0, chunk + 1
        if doc_ids:
            yield pack()

    def collect(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["doc_ids"] is not None)
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        refs = np.concatenate([np.frombuffer(r["refs"], np.uint16) for r in rows])
        order = np.lexsort((hashes, refs))
        hashes, refs = hashes[order], refs[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (refs[1:] != refs[:-1])]) if len(hashes) else np.zeros(0, bool)
        hashes, refs = hashes[new], refs[new]
        edges = np.searchsorted(refs, np.arange(len(head["doc_ids"]) + 1))
        sizes = np.array(head["sizes"], np.int64)
        enough = np.diff(edges) >= np.maximum(1, least_share * sizes - 1e-9)
        kept = np.repeat(enough, np.diff(edges))
        ends = np.concatenate([[0], np.cumsum(np.where(enough, np.diff(edges), 0))]).astype(np.int32)
        repeated = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[kept].astype(np.int64)))
        return pa.table({"doc_id": pa.array(head["doc_ids"], pa.int64()), "size": sizes, "repeated": repeated})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().alias("task"))
    met = rows.mapInArrow(releasing(send), _SENT_TYPE).groupBy("bucket").applyInArrow(_meet, _SENT_TYPE)
    return met.groupBy("chunk").applyInArrow(collect, "doc_id bigint, size bigint, repeated array<bigint>")
