"""Search for benchmark items inside training documents.

A short item inside a long document has a tiny share of its words, so plain
MinHash would miss it. Here items are partitioned by size, and each partition
sees the documents as overlapping windows of about its own size: an item that a
document holds then fills a good part of some window. Windows that share a
MinHash value with an item are candidates, and the containment of the item's
word shingles in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import (
    Words,
    minhash_functions,
    reordered,
    sequence_hashes,
    shingles,
    slices,
    split_words,
    whole_sequences,
)

#: MinHash samples. An item that makes up a quarter of a window is missed once in a million times.
SAMPLES = 48
#: Items are sent to all tasks in blocks of about this many characters; each block is one pass over the documents.
BLOCK_CHARACTERS = 16 << 20

HITS = "doc_id long, item_id long, n_shingles long, n_shared long, containment double"


class ItemIndex:
    """The word shingles of a block of items, and their MinHash samples by size partition."""

    def __init__(self, ids: list[int], texts: list[str], n: int):
        column = pc.utf8_lower(pa.array(texts, pa.string()))
        words = split_words(column)
        enough, hashes = words.counts >= n, words.hashes()
        # Items of fewer words are one sequence each, sorted by its hash.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for count in np.unique(words.counts[(words.counts > 0) & ~enough]).tolist():
            items = np.flatnonzero(words.counts == count)
            whole = sequence_hashes(hashes, count)[words.first[items]]
            order = np.argsort(whole, kind="stable")
            self.short[count] = whole[order], items[order]
        self.ids = np.array(ids, dtype=np.int64)
        row, value = shingles(column, n, lower=False)
        row, value = row[enough[row]], value[enough[row]]
        self.first = np.searchsorted(row, np.arange(len(ids) + 1))
        self.shingles = value
        self.functions = minhash_functions(SAMPLES, seed=10)
        # Partition p has the items of more than 2 ** (p - 1) and up to 2 ** p shingles.
        sizes = np.diff(self.first)
        partition = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self.partitions: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for p in np.unique(partition[sizes > 0]).tolist():
            items = np.flatnonzero((partition == p) & (sizes > 0))
            self.partitions[p] = []
            for function in self.functions:
                mixed = reordered(_high_half(value), function)
                least = np.array([mixed[self.first[i] : self.first[i + 1]].min() for i in items])
                order = np.argsort(least, kind="stable")
                self.partitions[p].append((least[order], items[order]))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (row, item) pairs where a window of the row shares a MinHash sample with the item.

        ``first[r] .. first[r + 1]`` are the shingles of row ``r``. A window is
        two blocks of ``2 ** p`` shingles, and one begins with every block, so
        an item of partition ``p`` lies in one window wherever it is.
        """
        found = [np.zeros((0, 2), dtype=np.int64)]
        low, blocks = _high_half(hashes), {}
        for p in self.partitions if len(hashes) else ():
            n = -(-np.diff(first) // (1 << p))
            rows = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
            blocks[p] = first[rows] + (within << p), rows, np.flatnonzero(rows[1:] == rows[:-1])
        for sample, function in enumerate(self.functions):
            mixed = reordered(low, function) if blocks else low
            for p, (starts, rows, paired) in blocks.items():
                single = np.minimum.reduceat(mixed, starts)
                window = single.copy()
                window[paired] = np.minimum(single[paired], single[paired + 1])
                least, items = self.partitions[p][sample]
                begin, end = np.searchsorted(least, window), np.searchsorted(least, window, side="right")
                hit = np.flatnonzero(end > begin)
                while len(hit):
                    found.append(np.stack([rows[hit], items[begin[hit]]], axis=1))
                    begin[hit] += 1
                    hit = hit[end[hit] > begin[hit]]
        return np.unique(np.concatenate(found), axis=0)


    def short_items(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Distinct (row, item) pairs where the words of a row have a short item in sequence."""
        found = [np.zeros((0, 2), dtype=np.int64)]
        for count, (whole, items) in self.short.items():
            sequences = sequence_hashes(hashes, count)
            keep = np.flatnonzero(whole_sequences(words.counts, count) & np.isin(sequences, whole))
            rows = words.rows[keep]
            begin, end = (np.searchsorted(whole, sequences[keep], side=side) for side in ("left", "right"))
            for more in range(int((end - begin).max(initial=0))):
                has = begin + more < end
                found.append(np.stack([rows[has], items[begin[has] + more]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _high_half(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the share ``containment``.

    ``docs (doc_id, text)`` and ``items (item_id, text)``. The share is that of
    the item's distinct sequences of ``shingle`` words, in lower case, that occur
    anywhere in the document. An item of fewer words is found where the document
    has all of them in a row, which common phrases can be by chance. Items and
    documents that are null or without words are in no pair. Repeated
    documents give repeated pairs, equal items with different ids a pair each.
    Other columns are ignored.

    The items are the query set: they go to the tasks in blocks of a bounded
    size, and each block is one more pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    result = spark.createDataFrame([], HITS)
    for ids, texts in _blocks(items):
        index = spark.sparkContext.broadcast(ItemIndex(ids, texts, shingle))
        result = result.unionByName(_search(rows, index, shingle, containment))
    return result


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    known = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    for row in known.distinct().toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search(docs: DataFrame, index: Broadcast, n: int, containment: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: ItemIndex = index.value
        for batch in batches:
            doc_ids, texts = batch.column(0), pc.utf8_lower(batch.column(1))
            out: list[tuple] = []
            for start, stop in slices(texts):
                words = split_words(texts[start:stop])
                hashes, counts, rows = words.hashes(), words.counts, words.rows
                full = sequence_hashes(hashes, n)
                keep = whole_sequences(counts, n)
                row, value = rows[: len(full)][keep], full[keep]
                first = np.searchsorted(row, np.arange(stop - start + 1))
                for r, i in own.short_items(words, hashes).tolist():
                    out.append((doc_ids[start + r].as_py(), int(own.ids[i]), 1, 1, 1.0))
                for r, i in own.candidates(value, first).tolist():
                    wanted = own.shingles[own.first[i] : own.first[i + 1]]
                    shared = int(np.isin(wanted, value[first[r] : first[r + 1]]).sum())
                    if shared >= containment * len(wanted):
                        out.append((doc_ids[start + r].as_py(), int(own.ids[i]), len(wanted), shared, shared / len(wanted)))
            names = [field.split(" ")[0] for field in HITS.split(", ")]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            columns = zip(*out) if out else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    return docs.mapInArrow(search, HITS)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
