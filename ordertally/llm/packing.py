"""Packing of documents into training sequences of a fixed number of tokens.

A document becomes its token ids and an end token. A longer one than a sequence
is cut into full pieces and one shorter first piece; all others stay whole. The
pieces are then placed so that few sequences are needed: best fit gives a first
packing, and a local search between its underfull sequences empties more of
them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.llm.tokenizers import default_tokenizer, load_tokenizer

#: Pieces are packed in groups of about this many, each by one task.
GROUP_PIECES = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every row of ``docs (doc_id, text)``: place in the document, length and checksum.

    A null text counts as empty and still has its end token. Where a document
    is cut, its first piece takes the remainder. ``with_ids`` adds the token
    ids as an array.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows: list[tuple] = []
                ids: list[np.ndarray] = []
                part = batch.slice(at, 1_000)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    tokens = np.append(bpe.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    if len(tokens) <= capacity:
                        edges = [0, len(tokens)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        own = tokens[start:stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(own.tobytes())))
                        if with_ids:
                            ids.append(own)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32))))
                names = [field.split(" ")[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False
) -> DataFrame:
    """Place every piece of ``docs (doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    Returns the columns of ``cut_pieces`` and ``sequence_id`` and ``offset``,
    the piece's first place in its sequence; a sequence is filled without gaps
    from 0. Every row is packed by itself, also if it repeats or has no
    ``doc_id``. Without rows the result is empty. Other columns are ignored.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, so a task
    never holds more than that, and each group is packed alone; this costs at
    most about one underfull sequence for each group.
    """
    cut = cut_pieces(docs, tokenizer, end_id, capacity, with_ids)
    pieces = written(cut.withColumn("key", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.where(F.col("length") < capacity).count() / GROUP_PIECES))

    def place(batch: pa.Table) -> pa.Table:
        lengths = batch.column("length").to_numpy()
        bins, offsets = pack_lengths(lengths, capacity)
        group = int(batch.column("grp")[0].as_py())
        return pa.table({"key": batch.column("key"), "sequence_id": bins + (group << 32), "offset": offsets})

    part = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("grp")
    placed = (
        pieces.where(F.col("length") < capacity)
        .select("key", "length", part)
        .groupBy("grp")
        .applyInArrow(place, "key long, sequence_id long, offset long")
    )
    # A full piece is a sequence by itself; negative numbers are theirs.
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")}
    )
    return pieces.where(F.col("length") < capacity).join(placed, "key").unionByName(full).drop("key")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of items of the given lengths, in few bins of ``capacity``."""
    bins = _best_fit(lengths, capacity)
    bins = _empty_bins(lengths, bins, capacity)
    _, bins = np.unique(bins, return_inverse=True)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(bins[order], bins[order])
    offsets = np.empty(len(lengths), dtype=np.int64)
    offsets[order] = before - before[first]
    return bins.astype(np.int64), offsets


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Longest first, each into the bin that it fills best. Bins wait in a stack for each free size."""
    bins = np.empty(len(lengths), dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = 0  # bit f is set if a bin with f free places waits
    n = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = waiting[free].pop()
            if not waiting[free]:
                sizes ^= 1 << free
        else:
            free, chosen, n = capacity, n, n + 1
        bins[item] = chosen
        if free > length:
            waiting[free - length].append(chosen)
            sizes |= 1 << (free - length)
    return bins


def _empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by exchanges that increase the sum of squared fills.

    The emptiest bin gives: it moves an item to a bin with room, or exchanges
    one item, or two, for one shorter item of another underfull bin. Each step
    takes places from a bin with less in it to one with more, so the sum of
    squares grows and the search ends: when the bin is empty, or when no
    exchange is left and the next bin takes its turn. Every bin has one turn, unless
    the bins are as few as their items allow before. Items of one length are as good as
    each other, and a bin has few lengths, so all its pairs are seen.
    """
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    given_up = np.zeros(len(fill), dtype=bool)
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    while (fill > 0).sum() > least:
        under = np.flatnonzero((fill > 0) & (fill < capacity) & ~given_up)
        if len(under) < 2:
            break
        giver = int(under[np.argmin(fill[under])])
        others = np.flatnonzero((fill > 0) & (fill < capacity) & (np.arange(len(fill)) != giver))
        taking = np.zeros(len(fill), dtype=bool)
        taking[others] = True
        items = np.flatnonzero(taking[bins])
        item_lengths, item_free = lengths[items], (capacity - fill)[bins[items]]
        moved = True
        while moved and fill[giver]:
            moved = False
            own = np.flatnonzero(bins == giver)
            own = own[np.argsort(-lengths[own], kind="stable")]
            # Two of each length are enough to make every pair.
            place = np.arange(len(own)) - np.searchsorted(-lengths[own], -lengths[own])
            own = own[place < 2]
            totals = {int(lengths[a] + lengths[b]): (a, b) for i, a in enumerate(own) for b in own[i + 1 :]}
            gives = list(({int(lengths[a]): (a,) for a in own} | {-total: pair for total, pair in totals.items()}).items())
            room = (capacity - fill)[others]
            for total, given in ((abs(total), given) for total, given in gives):
                fits = np.flatnonzero(room >= total)
                if len(fits):  # a move, into the fullest bin with room
                    taker, back = int(others[fits[np.argmin(room[fits])]]), None
                else:  # an exchange that leaves the taker as full as can be
                    gain = total - item_lengths
                    gain = np.where((gain > 0) & (gain <= item_free) & (fill[bins[items]] + gain > fill[giver]), gain, 0)
                    best = int(np.argmax(gain)) if len(gain) else 0
                    if not len(gain) or not gain[best]:
                        continue
                    taker, back = int(bins[items[best]]), int(items[best])
                for a in given:
                    bins[a] = taker
                if back is not None:
                    bins[back] = giver
                change = total - (int(lengths[back]) if back is not None else 0)
                fill[taker] += change
                fill[giver] -= change
                items = np.flatnonzero(taking[bins])
                item_lengths, item_free = lengths[items], (capacity - fill)[bins[items]]
                moved = True
                break
        given_up[giver] = fill[giver] > 0
    return bins


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each piece with its place and the checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
