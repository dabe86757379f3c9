"""Packing of documents into training sequences that cost about the same to train on.

What a document costs is estimated as its tokens plus their square, weighted, for
attention within it. Documents go from the longest to the shortest, each to the
sequence that costs least so far of those with room for it. The sequences are as
long together as the documents, so none needs padding: all but a few are full,
and what is left over makes sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.cached_tokenizer import load_cached_tokenizer
from ordertally.llm.tokenizers import default_tokenizer
from ordertally.llm.words import slices

#: Documents are packed in groups with about so many bytes of text, each by one task.
GROUP_BYTES = 16 << 20
#: What a token's attention to another one costs, where all else for a token costs 1.
ATTENTION = 1 / 24_576

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def balanced_places(
    lengths: np.ndarray, capacity: int, attention: float = ATTENTION
) -> list[tuple[int, int, int, int, int]]:
    """``item, start, length, sequence, offset`` of the pieces of items of the given lengths.

    An item is cut only if it is longer than a sequence or if no sequence has room
    for the whole of it. Then it fills the rooms that are left, those of the
    cheapest sequences first.
    """
    total = int(lengths.sum())
    rest = [1 << bit for bit in range(capacity.bit_length(), -1, -1) if total % capacity >> bit & 1]
    free = [capacity] * (total // capacity) + rest
    sizes, cost = list(free), [0.0] * len(free)
    placed: list[tuple[int, int, int, int, int]] = []

    def put(item: int, start: int, length: int, sequence: int) -> None:
        placed.append((item, start, length, sequence, sizes[sequence] - free[sequence]))
        free[sequence] -= length
        cost[sequence] += length + attention * length * length

    parts = [
        (min(capacity, n - start), item, start) for item, n in enumerate(lengths.tolist()) for start in range(0, n, capacity)
    ]
    parts.sort(key=lambda part: (-part[0], part[1:]))
    # Sequences too full for the part at hand wait by their room until the parts are short enough.
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence, room in enumerate(free):
        waiting[room].append(sequence)
    open_: list[tuple[float, int]] = []
    left, shortest = [], capacity + 1
    for length, item, start in parts:
        while shortest > length:
            shortest -= 1
            for sequence in waiting[shortest]:
                heappush(open_, (cost[sequence], sequence))
            waiting[shortest] = []
        if not open_:
            left.append((length, item, start))
            continue
        _, sequence = heappop(open_)
        put(item, start, length, sequence)
        if free[sequence] >= length:
            heappush(open_, (cost[sequence], sequence))
        else:
            waiting[free[sequence]].append(sequence)

    open_ = [(cost[sequence], sequence) for sequence, room in enumerate(free) if room]
    heapify(open_)
    for length, item, start in left:
        while length:
            _, sequence = heappop(open_)
            taken = min(length, free[sequence])
            put(item, start, taken, sequence)
            start, length = start + taken, length - taken
            if free[sequence]:
                heappush(open_, (cost[sequence], sequence))
    return placed


def balance_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    capacity: int = 4096,
    attention: float = ATTENTION,
    with_ids: bool = True,
) -> DataFrame:
    """Place all tokens of ``docs (doc_id, text)`` in sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset`` and, ``with_ids``, its ``ids``.
    ``start`` counts the document's ids before the piece and ``offset`` those of its
    sequence. Every document ends with ``end_id``, which ``doc_tokens`` counts. The
    checksum is that of the ids as little-endian unsigned 32-bit numbers. The
    length of a sequence is ``capacity`` or a power of two.

    A null text counts as empty and has its end token only. Every row is placed by
    itself, also if it repeats or has no ``doc_id``. Without rows the result is
    empty. Other columns are ignored.

    Documents are dealt at random into groups of about ``GROUP_BYTES`` of text. A task
    holds one group, whatever documents there are, and a group leaves at most one
    short sequence for each power of two.
    """
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    groups = total // GROUP_BYTES + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_cached_tokenizer(tokenizer)
        kind = _kind(encoder.vocabulary, end_id)
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                found = [np.append(ids, np.uint32(end_id)).astype(kind).tobytes() for ids in encoder.ids(part.column(2).to_pylist())]
                wide = pa.array([kind == "<u4"] * len(found))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], wide, pa.array(found, pa.binary())], ["grp", "doc_id", "wide", "ids"])

    def place(group: pa.Table) -> pa.Table:
        kind = "<u4" if group.column("wide")[0].as_py() else "<u2"
        ids = [np.frombuffer(own, kind) for own in group.column("ids").to_pylist()]
        doc_ids, first = group.column("doc_id").to_pylist(), group.column("grp")[0].as_py() << 32
        rows, parts = [], []
        for item, start, length, sequence, offset in balanced_places(np.array([*map(len, ids)]), capacity, attention):
            part = ids[item][start : start + length].astype("<u4")
            rows.append((doc_ids[item], start, length, zlib.crc32(part.tobytes()), len(ids[item]), first + sequence, offset))
            parts.append(part.view(np.int32) if with_ids else None)
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.table([*columns, pa.array(parts, pa.list_(pa.int32()))], names)

    row = F.monotonically_increasing_id()
    columns = [F.pmod(F.xxhash64(row), F.lit(groups)).alias("grp"), F.col("doc_id").cast("long").alias("doc_id")]
    texts = docs.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    encoded = texts.mapInArrow(encode, "grp long, doc_id long, wide boolean, ids binary")
    placed = encoded.groupBy("grp").applyInArrow(place, PIECES)
    return placed if with_ids else placed.drop("ids")


def _kind(vocabulary: int, end_id: int) -> str:
    """The narrowest numbers that hold all ids."""
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def balanced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of about equal cost, each piece with its place and checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return balance_documents(docs, default_tokenizer("word_bpe_49k.json"), with_ids=False)
