"""Phrases whose words occur together more often than apart.

The words of all texts are persisted as a relation of occurrences, sorted by
piece and position. Phrases grow word by word over that relation (SETM): frequent
phrases that occur at adjacent positions of a piece are merged into longer ones,
which are counted as groups, and only the frequent groups are extended further.

Whether a phrase is frequent is looked up in a bitmap of its hash. The bitmap has
a fixed size, so it can be sent to every task whatever the corpus. It may let an
infrequent phrase through, never hold a frequent one back, and the counts that
follow are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.llm.words import BASE, mix, sequence_hashes, slices, span_hashes, text_bytes

#: The bitmap has 2 ** FILTER_BITS places, 8 MB.
FILTER_BITS = 26
#: Texts and occurrences are worked through in parts of about so many bytes and words.
TEXT_BYTES, PART_WORDS = 1 << 22, 1 << 20
#: The first rows of a ranking are found in so many parts first.
RANK_PARTS = 64

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

OCCURRENCES = "words array<long>, lang string, word long, text string, n long"
_ARROW = pa.schema(
    [("words", pa.list_(pa.int64())), ("lang", pa.string()), ("word", pa.int64()), ("text", pa.string()), ("n", pa.int64())]
)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as an Arrow column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _occurrences(langs: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """First a row for each text with its words, then one for each different word with its count.

    A word is known by a hash of it and its language. In ``words`` a 0 ends each piece.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_OUTSIDE[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    seams = offsets[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    begins[seams] = stops[seams] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))

    lang_data, lang_offsets = text_bytes(langs)
    lang_hashes = span_hashes(lang_data, lang_offsets[:-1], lang_offsets[1:])
    words = mix(span_hashes(data, starts, ends) + lang_hashes[row] * np.uint64(BASE))
    words[words == 0] = 1

    piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts]
    last = np.ones(len(words), dtype=bool)
    last[:-1] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
    closed = np.concatenate([[0], np.cumsum(last)])
    relation = np.zeros(len(words) + closed[-1], dtype=np.uint64)
    relation[np.arange(len(words)) + closed[:-1]] = words
    lists = pa.ListArray.from_arrays(pa.array((first + closed[first]).astype(np.int32)), pa.array(relation.view(np.int64)))
    yield pa.RecordBatch.from_arrays([lists, *(pa.nulls(len(lists), kind) for kind in _ARROW.types[1:])], schema=_ARROW)

    different, at, counts = np.unique(words, return_index=True, return_counts=True)
    columns = [langs.take(pa.array(row[at])), pa.array(different.view(np.int64)), _strings(data, starts[at], ends[at]), pa.array(counts)]
    yield pa.RecordBatch.from_arrays([pa.nulls(len(at), _ARROW.types[0]), *columns], schema=_ARROW)


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Persist the occurrences of all words of ``docs (lang, text)``, and their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), TEXT_BYTES):
                yield from _occurrences(*(column.slice(start, stop - start) for column in batch.columns))

    columns = [F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit(""))]
    return written(docs.select(*columns).mapInArrow(find, OCCURRENCES), "occurrences")


def _columns(n: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + n)]


def _filter_of(groups: DataFrame, n: int) -> np.ndarray:
    """The bitmap of the phrases of ``n`` words in ``groups``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.stack([column.to_numpy() for column in batch.columns], axis=1).view(np.uint64)
                place = np.sort(sequence_hashes(words.ravel(), n)[::n] >> np.uint64(64 - FILTER_BITS))
                slot, first = np.unique(place >> np.uint64(6), return_index=True)
                bits = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])

    found = groups.select(_columns(n)).mapInArrow(places, "slot long, bits long")
    table = found.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    bitmap[table.column("slot").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _longer(words: np.ndarray, n: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``n`` words made of two frequent ones at adjacent positions: their words and counts."""
    place = sequence_hashes(words, n - 1) >> np.uint64(64 - FILTER_BITS)
    frequent = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    for i in range(n - 1):
        frequent &= words[i : len(words) - n + 2 + i] != 0
    at = np.flatnonzero(frequent[:-1] & frequent[1:])
    _, first, counts = np.unique(sequence_hashes(words, n)[at], return_index=True, return_counts=True)
    return words[at[first] + np.arange(n)[:, None]], counts


def _extended(occurrences: DataFrame, shorter: DataFrame, n: int, min_count: int) -> DataFrame:
    """The frequent phrases of ``n`` words and their counts, from those that are a word ``shorter``."""
    bitmap = occurrences.sparkSession.sparkContext.broadcast(_filter_of(shorter, n - 1))
    names = [*_columns(n), "n"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().view(np.uint64)
            for start in range(0, len(words) - n + 1, PART_WORDS):
                found, counts = _longer(words[start : start + PART_WORDS + n - 1], n, bitmap.value)
                yield pa.RecordBatch.from_arrays([*(pa.array(w.view(np.int64)) for w in found), pa.array(counts)], names)

    found = occurrences.where("words is not null").select("words").mapInArrow(extend, ", ".join(f"{c} long" for c in names))
    counted = found.groupBy(_columns(n)).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return written(counted, "phrases")


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact beyond 64 bits."""
    wide = [x.cast("decimal(19,0)") for x in (a, a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[1]), wide[2] * wide[3])


def mine_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, limit: int = 2_000
) -> DataFrame:
    """The ``limit`` best phrases of each language of ``docs (lang, text)``.

    A-Z are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs. Every phrase of 2 to ``max_words`` words
    that occurs ``min_count`` times within pieces is a candidate. It is cut in two
    where that gives the lowest score, a million times the square of its count
    over the product of its parts' counts. A candidate is left out if a longer one
    that contains it occurs at least ``covered_percent`` of its times.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase and
    of both parts, and all words of the language. Equal scores are ranked by count,
    then by phrase. A null language is ``und``, a null text is empty, and repeated
    rows count each time. Without candidates the result is empty. Other columns are
    ignored.
    """
    occurrences = word_occurrences(docs)
    counts = occurrences.where("word is not null")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.groupBy("lang", "word", "text").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = written(words.withColumnRenamed("word", "w1"), "words")
    frequent = {1: words.select("w1", "n")}
    for n in range(2, max_words + 1):
        frequent[n] = _extended(occurrences, frequent[n - 1], n, min_count)
    found = [_scored(frequent, words, n, covered_percent) for n in range(2, max_words + 1)]
    ranked = _first_of_each(reduce(DataFrame.unionByName, found), limit)
    result = ranked.join(totals, "lang")
    return result.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _scored(frequent: dict[int, DataFrame], words: DataFrame, n: int, covered_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the candidates of ``n`` words that no longer one covers."""
    phrases = frequent[n].withColumnRenamed("n", "a")
    inside = [
        frequent[longer].select(*(F.col(c).alias(own) for c, own in zip(_columns(n, first), _columns(n))), "n")
        for longer in range(n + 1, max(frequent) + 1)
        for first in range(1, longer - n + 2)
    ]
    if inside:
        cover = reduce(DataFrame.unionByName, inside).groupBy(_columns(n)).agg(F.max("n").alias("cover"))
        phrases = phrases.join(cover, _columns(n), "left")
        phrases = phrases.where(F.coalesce(100 * F.col("cover") < covered_percent * F.col("a"), F.lit(True))).drop("cover")
    for i in range(1, n + 1):
        own = words.select(F.col("w1").alias(f"w{i}"), F.col("text").alias(f"t{i}"), F.col("n").alias(f"n{i}_1"), "lang")
        phrases = phrases.join(own if i == 1 else own.drop("lang"), f"w{i}")
    for size in range(2, n):
        for first in {1, n - size + 1}:
            names = [F.col(c).alias(own) for c, own in zip(_columns(size), _columns(size, first))]
            phrases = phrases.join(frequent[size].select(*names, F.col("n").alias(f"n{first}_{size}")), _columns(size, first))
    cuts = []
    for k in range(1, n):
        left, right = F.col(f"n1_{k}"), F.col(f"n{k + 1}_{n - k}")
        score = _score(F.col("a"), left, right)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    cut = cuts[0] if len(cuts) == 1 else F.least(*cuts)
    phrase = F.concat_ws(" ", *(f"t{i}" for i in range(1, n + 1))).alias("phrase")
    return phrases.select("lang", phrase, "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _first_of_each(phrases: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases of each language with their ``rank``, found in parts so that no task sorts them all."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for keys in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        phrases = phrases.withColumn("rank", rank).where(F.col("rank") <= limit)
    return phrases


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
