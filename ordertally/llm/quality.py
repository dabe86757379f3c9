"""A document quality classifier on hashed word n-grams.

Texts become words and runs of punctuation, and these and their pairs are
hashed into a fixed number of features. Logistic regression is trained on
labelled documents with follow-the-regularised-leader updates, and a score is
the sparse dot product of a text's feature frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.llm.words import STEP, mix, slices, span_hashes, text_bytes

#: Hashed features; the last one is the constant.
FEATURES = 1 << 18
#: At most so many labelled documents are trained on, the first in the order of a hash of their ids.
MAX_TRAINING_DOCUMENTS = 10_000
#: And at most so many features of theirs, each counted once a document; 8 bytes each go to the task that trains.
MAX_TRAINING_FEATURES = 30_000_000

_KIND = np.full(256, 2, dtype=np.uint8)  # punctuation
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first feature of each row and the end, features) of the words and word pairs of each text.

    A word is a run of letters, digits and non-ASCII characters, or a run of
    ASCII punctuation. A word that follows itself gives the same feature
    whatever the word, so that repetition shows in unseen words too.
    """
    data, offsets = text_bytes(texts)
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = _KIND[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets[1:-1]] = True
    edges = np.flatnonzero(edge)
    word = kind[edges[:-1] + 1] > 0 if len(edges) else np.zeros(0, dtype=bool)
    starts, ends = edges[:-1][word], edges[1:][word]
    hashes = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    pairs = mix(hashes[:-1] * np.uint64(STEP) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = 1
    last = np.zeros(len(hashes), dtype=bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    both = np.empty(2 * len(hashes), dtype=np.uint64)
    both[::2] = hashes
    both[1:-1:2] = pairs
    keep = np.ones(len(both), dtype=bool)
    keep[1::2] = ~last
    n = np.concatenate([[0], np.cumsum(keep)])
    return n[2 * first], (both[keep] % np.uint64(FEATURES - 1)).astype(np.int64)


def frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first entry of each row and the end, distinct features, their shares), the constant last in each row."""
    sizes, found_features, found_shares = [np.zeros(1, dtype=np.int64)], [], []
    for start, stop in slices(texts):
        first, found = features(texts[start:stop])
        n = np.diff(first)
        rows = np.arange(len(n))
        keys = np.concatenate([np.repeat(rows, n) * FEATURES + found, rows * FEATURES + FEATURES - 1])
        keys, times = np.unique(keys, return_counts=True)
        row, feature = np.divmod(keys, FEATURES)
        sizes.append(np.bincount(row, minlength=len(n)))
        found_features.append(feature.astype(np.int32))
        found_shares.append(np.where(feature == FEATURES - 1, 1.0, times / np.maximum(n, 1)[row]).astype(np.float32))
    return np.cumsum(np.concatenate(sizes)), np.concatenate(found_features), np.concatenate(found_shares)


def train_ftrl(
    first: np.ndarray,
    features: np.ndarray,
    shares: np.ndarray,
    labels: np.ndarray,
    passes: int = 4,
    alpha: float = 10.0,
    beta: float = 0.1,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> np.ndarray:
    """Weights of a logistic regression by follow-the-regularised-leader proximal updates."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) > l1, (np.sign(own) * l1 - own) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            at, x = features[first[i] : first[i + 1]], shares[first[i] : first[i + 1]]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of good quality for each text."""
    out = np.empty(len(texts))
    for start, stop in slices(texts):
        first, found = features(texts[start:stop])
        sums = np.concatenate([[0.0], np.cumsum(weights[found])])
        dot = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))
        out[start:stop] = 1 / (1 + np.exp(-np.clip(dot + weights[-1], -30, 30)))
    return out


def _with_frequencies(texts: DataFrame) -> DataFrame:
    """``doc_id, label, n, features, shares`` for each row of ``texts (doc_id, label, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                first, found, shares = frequencies(batch.column(2)[start:stop])
                rows = list(zip(first.tolist(), first[1:].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:stop],
                        batch.column(1)[start:stop],
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array([found[a:b].tobytes() for a, b in rows], pa.binary()),
                        pa.array([shares[a:b].tobytes() for a, b in rows], pa.binary()),
                    ],
                    names=["doc_id", "label", "n", "features", "shares"],
                )

    return texts.select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        count, "doc_id long, label int, n long, features binary, shares binary"
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> np.ndarray:
    """Train on ``docs (doc_id, text)`` with ``labels (doc_id, quality)``; returns the weights.

    Labels other than 0 and 1 and ids without a document are left out. The
    sample has at most ``max_documents`` ids, so it is sent to the scan of the
    documents. Their texts are counted where they are read, and one task trains
    on the counts: those of at most ``max_documents`` rows which together have
    at most ``max_features``. Without labelled documents all weights are 0.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
    order = F.xxhash64("labelled_id"), "labelled_id", "label"
    sample = known.orderBy(*order).limit(max_documents)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")
    )
    counted = _with_frequencies(texts).withColumn("row", F.monotonically_increasing_id())
    counted = written(counted.withColumn("content", F.xxhash64("features", "shares")), "training-features")

    # These rows are as few as the sample, whatever ids repeat.
    order = F.xxhash64("doc_id"), "doc_id", "label", "content", "row"
    rows = counted.select("doc_id", "label", "content", "row", "n").orderBy(*order).limit(max_documents)
    so_far = F.sum("n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = rows.select("row", so_far.alias("so_far")).where(F.col("so_far") <= max_features).select("row")

    def train(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("doc_id", "ascending"), ("label", "ascending"), ("content", "ascending")])
        first = np.concatenate([[0], np.cumsum(batch.column("n").to_numpy())])
        found = np.frombuffer(b"".join(batch.column("features").to_pylist()), dtype=np.int32)
        shares = np.frombuffer(b"".join(batch.column("shares").to_pylist()), dtype=np.float32)
        weights = train_ftrl(first, found, shares, batch.column("label").to_numpy())
        return pa.table({"weights": pa.array([weights.astype("<f4").tobytes()])})

    one = counted.join(F.broadcast(chosen), "row").withColumn("model", F.lit(1)).groupBy("model")
    model = one.applyInArrow(train, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], dtype="<f4") if model else np.zeros(FEATURES, dtype="<f4")


def score_quality(docs: DataFrame, weights: np.ndarray, name: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and, as ``name``, the probability of good quality of its ``text``.

    A null text is scored as an empty one, which gets the constant's share. A
    column of that name is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(name)
    schema = docs.select("*", F.lit(0.0).alias(name)).schema
    at = [c.lower() for c in docs.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(batch.column(at), model.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of a third of the ids.

    An id is held out if the CRC-32 of its decimal digits leaves 1 when divided
    by 3.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs.withColumn("held_out", held_out), train_quality(docs, labels))
    return scored.select(
        "doc_id",
        "held_out",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
