"""A text classifier on learned subword embeddings.

Words, pairs of neighbouring words and character sequences are hashed to rows of
an embedding table. A document is the mean of its rows, and a softmax layer turns
the mean into class probabilities. Table and layer are learned together by
stochastic gradient descent in numpy, from a bounded number of labelled texts.
Scoring runs in parallel over whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
CHAR_SIZES = (2, 3, 4)  # bytes; a sequence may begin or end, but not continue, beyond its word
PIECE = 1 << 20  # long texts are hashed in pieces of this many bytes

_PRIME = np.uint32(0x01000193)
_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])
_POWERS = np.cumprod(np.full(PIECE + 2, _PRIME), dtype=np.uint32)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed ^ (mixed >> np.uint32(13))) % np.uint32(BUCKETS)


def text_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's words, word pairs and character sequences, piece by piece.

    A word that repeats the one before it counts as one fixed word, which makes
    stuttering texts recognizable whatever the word. NULL and empty texts have none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for begin in range(0, len(data), PIECE):
        piece = np.concatenate([[32], data[begin : begin + PIECE], [32]]).astype(np.uint8)
        space = _SPACE[piece]
        letters = np.where(space, 32, piece).astype(np.uint32) + np.uint32(1)
        edges = np.flatnonzero(np.diff(space.astype(np.int8)))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        if not len(starts):
            continue
        inner = np.arange(len(piece)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(piece)]])))
        terms = np.where(space, np.uint32(0), letters * _POWERS[inner])
        words = np.add.reduceat(terms, starts, dtype=np.uint32)
        again = np.concatenate([[False], words[1:] == words[:-1]])
        words[again] = 7
        yield _bucket(words)
        yield _bucket(words[:-1] * np.uint32(31) + words[1:] * np.uint32(0x9E3779B1))
        for n in CHAR_SIZES:
            if len(piece) < n:
                continue
            h = np.full(len(piece) - n + 1, n, np.uint32)
            for i in range(n):
                h = h * np.uint32(0x01000193) + letters[i : len(letters) - n + 1 + i]
            crosses = np.zeros(len(h), bool)
            for i in range(1, n - 1):
                crosses |= space[i : len(space) - n + 1 + i]
            yield _bucket(h[~crosses])


@dataclass(frozen=True)
class Model:
    """Embedding rows, output weights (classes by dimensions) and biases."""

    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """How much each bucket speaks for class 1 against class 0, which is all that scoring needs."""
        return (self.rows @ (self.weights[1] - self.weights[0])).astype(np.float32)


def _counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and how many of its features fall into each, in the smallest type that holds them."""
    parts = list(text_buckets(text))
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.uint8)
    at, n = np.unique(np.concatenate(parts), return_counts=True)
    return at.astype(np.int32), n.astype(np.min_scalar_type(n.max()))


def _all_counts(texts: list[str | None], at_once: int = 256) -> list[tuple[np.ndarray, np.ndarray]]:
    """``_counts`` of each text, as parts of a few large arrays, whose memory goes back to the system after training."""
    out: list[tuple[np.ndarray, np.ndarray]] = []
    for begin in range(0, len(texts), at_once):
        found = [_counts(text) for text in texts[begin : begin + at_once]]
        edges = np.cumsum([len(at) for at, _ in found])[:-1]
        out += zip(*(np.split(np.concatenate(column), edges) for column in zip(*found)))
    return out


def train(texts: list[str | None], labels: list[int], dimensions: int = 8, epochs: int = 8, rate: float = 4.0,
          seed: int = 1) -> Model:
    """Fit embeddings and output layer to binary labels; both classes weigh the same.

    With no texts, or only one class, the model gives that class's share.
    """
    rng = np.random.default_rng(seed)
    rows = ((rng.random((BUCKETS, dimensions)) - 0.5) / dimensions).astype(np.float32)
    weights, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    y = np.array(labels, np.int64)
    share = np.bincount(y, minlength=2) / max(1, len(y))
    if not share.all():
        return Model(rows, weights, np.array([0, 20 * (share[1] - share[0])], np.float32))
    features = _all_counts(texts)
    steps, done = epochs * len(y), 0
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            at, n = features[i]
            part = (n / max(1, n.sum())).astype(np.float32)
            own = rows[at]
            mean = part @ own
            z = weights @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[i]] -= 1
            p *= rate * (1 - done / steps) * 0.5 / share[y[i]]
            back = p @ weights
            weights -= np.outer(p, mean)
            bias -= 0.05 * p
            rows[at] = own - np.outer(part, back)
            done += 1
    return Model(rows, weights, bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = 4000, **options) -> Model:
    """Train on at most ``most_rows`` labelled documents where ``usable`` holds.

    ``labels`` has doc_id and label; NULL labels are left out. Which rows are
    taken depends only on a hash of doc_id.
    """
    chosen = (labels.where(usable & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("label").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "label", "text").collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows], **options)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score``, the probability of class 1; it replaces a column of that name.

    Texts without words get the score that the biases alone give.
    """
    scores, offset = model.bucket_scores(), float(model.bias[1] - model.bias[0])
    table = docs.sparkSession.sparkContext.broadcast(scores)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda text: _probability(text, table.value, offset))

    return docs.withColumn("score", score(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def _probability(text: str, scores: np.ndarray, offset: float) -> float:
    total, n = 0.0, 0
    for buckets in text_buckets(text):
        total += float(scores[buckets].sum(dtype=np.float64))
        n += len(buckets)
    return 1 / (1 + np.exp(-(offset + (total / n if n else 0.0))))
