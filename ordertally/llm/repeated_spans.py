"""Removal of word sequences that repeat across documents.

Every window of so many words is an edge of a de Bruijn graph of the corpus; its
nodes are the word sequences that neighbouring windows share. An edge is known by
its source, the place where it starts first.

1. Edges are dealt by their anchor, the shorter word sequence in them with the
   smallest hash. Equal windows have equal anchors, and neighbours mostly share
   theirs, so a stretch of windows travels as one row. Where an anchor occurs more
   than once, its windows are compared, and each repeated one gets its source. Where
   very many stretches share an anchor, a join compares their windows one by one.
2. A path goes on through a node as long as the next edge also follows at the
   source. At a node where the graph branches, or where a text begins or ends,
   the source changes and the path ends. Paths are compacted first within an
   anchor, then across anchors.
3. The paths are joined to the texts at their sources, which are read again there.
   Only words that stand at both places are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.storage import free_name, written
from ordertally.llm.words import STEP, mix, sequence_hashes, slices, split_words, whole_sequences

#: Words in an anchor.
ANCHOR = 5
#: Bytes kept of each window's hash. With the anchor's 64 bits, 112 bits must agree.
HASH_BYTES = 6
#: Text bytes whose anchors are compared in one group.
GROUP_BYTES = 12_000_000
#: Windows whose anchor has more stretches than this are not compared in a group, which one task holds in memory.
#: One stretch of so many is counted; how windows are compared does not change the result.
CROWD, COUNTED = 50_000, 16
#: The place of a window is its first word's number and, for rows with the same id, some bits of its text's hash.
TEXT_BITS = 12
#: Documents without an id come after all others, by so many bits of their text's hash.
NO_ID, NO_ID_BITS = (1 << 63) - 1, 40
#: A path ends where its source comes to a multiple of this. So a text is asked for a number of
#: different paths that its own length bounds, however many documents repeat parts of it.
PATH_WINDOWS = 256

#: The source is that of stretches without hashes, which are known to start earlier there.
STRETCHES = "anchor long, doc long, place long, shape int, hashes binary, source_doc long, source_place long"
#: ``shape`` is the anchor's distance from the first window's start, times this, and the number of windows.
SHAPE = 256
PATHS = "doc long, place long, windows int, source_doc long, source_place long"
#: What a path repeats.
SOURCE = ["source_doc", "source_hash", "source_start", "windows"]


def _sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values from each place on."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = n - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(docs: pa.Array, texts: pa.Array, text_hashes: np.ndarray, window: int) -> pa.RecordBatch | None:
    """Rows of neighbouring windows with the same anchor, for a slice of documents.

    Rows that repeat within the slice are settled here: all but the first come
    back without hashes, with the place where they start earlier.
    """
    words = split_words(texts)
    counts = words.counts
    whole = np.flatnonzero(whole_sequences(counts, window))
    if not len(whole):
        return None
    hashes = words.hashes()
    anchors = sequence_hashes(hashes, ANCHOR)
    bits = np.uint64(28)  # the low bits give the place, so that the first of equal anchors counts
    keyed = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
    at = (_sliding_minimum(keyed, window - ANCHOR + 1)[whole] & np.uint64((1 << 28) - 1)).astype(np.int64)
    own = sequence_hashes(hashes, window)[whole]

    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    ends = np.append(first[1:], len(whole))
    start, anchor_at = whole[first], at[first]
    row = np.searchsorted(words.first, start, side="right") - 1
    doc = np.asarray(docs)[row]
    place = ((start - words.first[row]) << TEXT_BITS) | text_hashes[row]
    anchor, before = anchors[anchor_at], anchor_at - start

    position = np.arange(len(whole)) - np.repeat(first, ends - first)
    content = np.add.reduceat(mix(own + position.astype(np.uint64) * np.uint64(STEP)), first)
    content = mix(content ^ anchor) + before.astype(np.uint64)
    order = np.lexsort((place, doc, content))
    same = content[order][1:] == content[order][:-1]
    earliest = order[np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))]
    settled = np.zeros(len(order), dtype=bool)
    settled[order] = (doc[order] != doc[earliest]) | (place[order] != place[earliest])
    source = np.empty(len(order), dtype=np.int64)
    source[order] = earliest

    taken = np.repeat(~settled, ends - first)
    data = np.ascontiguousarray(own[taken].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    lengths = np.where(settled, 0, ends - first)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * HASH_BYTES
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    # Settled rows need no partner, so they are spread by their place.
    anchor = np.where(settled, mix(place.astype(np.uint64) + doc.astype(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor.view(np.int64)),
            pa.array(doc),
            pa.array(place),
            pa.array((before * SHAPE + ends - first).astype(np.int32)),
            packed,
            pa.array(np.where(settled, doc[source], 0)),
            pa.array(np.where(settled, place[source], 0)),
        ],
        names=[field.split(" ")[0] for field in STRETCHES.split(", ")],
    )


def match_stretches(table: pa.Table) -> pa.Table:
    """Of all windows with the same anchors, the paths of those that also start earlier, and where."""
    table = table.combine_chunks()
    anchor, doc, place, shape = (table.column(i).to_numpy() for i in range(4))
    before, windows = np.divmod(shape, SHAPE)
    packed = table.column(4).combine_chunks()
    sizes = np.diff(np.frombuffer(packed.buffers()[1], dtype=np.int32)[packed.offset : packed.offset + len(packed) + 1])
    settled = sizes == 0
    _, number, times = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = np.flatnonzero((times[number] > 1) & ~settled)
    known = [table.column(i).to_numpy()[settled] for i in (5, 6)]
    paths = [(doc[settled], place[settled], windows[settled], *known)]
    if len(shared):
        some = packed.take(pa.array(shared))
        data = np.frombuffer(some.buffers()[2], dtype=np.uint8)[: int(sizes[shared].sum())].reshape(-1, HASH_BYTES)
        padded = np.zeros((len(data), 8), dtype=np.uint8)
        padded[:, :HASH_BYTES] = data
        own = padded.view("<u8").ravel()
        n = windows[shared].astype(np.int64)
        row = np.repeat(shared, n)
        position = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        group = number[row] * 64 + before[row] - position
        starts = place[row] + (position << TEXT_BITS)
        order = np.lexsort((starts, doc[row], own, group))
        new = np.concatenate([[True], (own[order][1:] != own[order][:-1]) | (group[order][1:] != group[order][:-1])])
        earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated = np.zeros(len(row), dtype=bool)
        repeated[order] = (doc[row[order]] != doc[row[earliest]]) | (starts[order] != starts[earliest])
        source_doc, source_place = np.empty(len(row), dtype=np.int64), np.empty(len(row), dtype=np.int64)
        source_doc[order], source_place[order] = doc[row[earliest]], starts[earliest]
        # Neighbouring windows of a row make one path while their sources are neighbours too.
        goes_on = (source_doc[1:] == source_doc[:-1]) & (source_place[1:] == source_place[:-1] + (1 << TEXT_BITS))
        edge = np.concatenate([[True], (row[1:] != row[:-1]) | ~goes_on])
        begins = np.flatnonzero(repeated & (edge | ~np.concatenate([[False], repeated[:-1]])))
        ends = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False))) + 1
        found = doc[row[begins]], starts[begins], (ends - begins).astype(np.int32)
        paths.append((*found, source_doc[begins], source_place[begins]))
    columns = [np.concatenate(c) for c in zip(*paths, strict=True)]
    columns[2] = columns[2].astype(np.int32)
    return pa.table(columns, names=[field.split(" ")[0] for field in PATHS.split(", ")])


def match_windows(crowded: DataFrame) -> DataFrame:
    """What ``match_stretches`` finds, for any number of stretches with one anchor: each window is a path."""
    i = F.col("i")
    windows = crowded.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("shape") % SHAPE - 1))).select(
        "anchor",
        (F.floor(F.col("shape") / SHAPE) - i).alias("before"),
        F.substring("hashes", i * HASH_BYTES + 1, F.lit(HASH_BYTES)).alias("own"),
        F.struct("doc", (F.col("place") + i.cast("long") * (1 << TEXT_BITS)).alias("place")).alias("start"),
    )
    same = ["anchor", "before", "own"]
    first = windows.groupBy(same).agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first < last")
    source = F.col("first.doc").alias("source_doc"), F.col("first.place").alias("source_place")
    return windows.join(first, same).where("start > first").select("start.*", F.lit(1).alias("windows"), *source)


def compact_paths(paths: DataFrame) -> DataFrame:
    """Join paths that meet at a node, in the document and at their source.

    Returns ``doc, text_hash, start, windows, source_doc, source_hash, source_start``.
    """
    along = Window.partitionBy("doc", "text_hash").orderBy("start", "source_doc", "source_place", "windows")
    columns = ["start", "windows", "source_doc", "source_place"]
    before = F.lag(F.struct(columns)).over(along)
    step = 1 << TEXT_BITS
    block = F.floor(F.col("source_place") / (step * PATH_WINDOWS))
    meets = (
        (F.col("before.source_doc") == F.col("source_doc"))
        & (F.col("before.start") + F.col("before.windows") == F.col("start"))
        & (F.col("before.source_place") + F.col("before.windows").cast("long") * step == F.col("source_place"))
        & (F.floor(F.col("before.source_place") / (step * PATH_WINDOWS)) == block)
    )
    again = F.col("before") == F.struct(columns)  # of a repeated row
    split = paths.withColumn("text_hash", F.col("place").bitwiseAND(step - 1))
    split = split.withColumn("start", F.shiftright("place", TEXT_BITS)).withColumn("before", before)
    split = split.withColumn("begins", F.when(meets | again, 0).otherwise(1))
    numbered = split.withColumn("path", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    start, source = F.min("start"), F.min("source_place")
    return numbered.groupBy("doc", "text_hash", "path").agg(
        start.alias("start"),
        (F.max(F.col("start") + F.col("windows")) - start).cast("int").alias("windows"),
        F.min("source_doc").alias("source_doc"),
        source.bitwiseAND(step - 1).alias("source_hash"),
        F.shiftright(source, TEXT_BITS).alias("source_start"),
    ).drop("path")


def gather_loops(paths: DataFrame) -> DataFrame:
    """One row, with all its ``starts``, for a path that a document takes again and again.

    A text that says the same few words over and over goes round in a loop of the
    graph, and each round ends a path.
    """
    return paths.groupBy("doc", "text_hash", *SOURCE).agg(F.collect_list("start").alias("starts"))


def span_digests(text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> list[bytes | None]:
    """A digest of the words from each first to each last one, whatever the white space; None beyond the text."""
    return [
        blake2b(b" ".join(text[starts[first] : ends[last]].split()), digest_size=16).digest() if last < len(starts) else None
        for first, last in spans
    ]


def read_sources(rows: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """``source_doc, source_hash, source_start, windows, digest`` of the words at the sources of ``paths``."""
    place = ["source_doc", "source_hash"]
    asked = paths.groupBy(place).agg(F.collect_set(F.struct("source_start", "windows")).alias("asked"))
    here = (F.col("doc") == F.col("source_doc")) & (F.col("text_hash") == F.col("source_hash"))
    texts = rows.join(asked, here).select(*place, "text", F.col("asked.source_start"), F.col("asked.windows"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                part = batch.slice(a, b - a)
                words = split_words(part.column(2))
                begin = np.cumsum(words.row_bytes) - words.row_bytes
                for i in range(b - a):
                    own = slice(words.first[i], words.first[i + 1])
                    starts, windows = part.column(3)[i].values, part.column(4)[i].values
                    first = starts.to_numpy()
                    spans = zip(first.tolist(), (first + windows.to_numpy() + window - 2).tolist(), strict=True)
                    text = part.column(2)[i].as_py().encode()
                    digests = span_digests(text, words.starts[own] - begin[i], words.ends[own] - begin[i], list(spans))
                    keys = [pa.repeat(part.column(k)[i], len(starts)) for k in (0, 1)]
                    columns = [*keys, starts, windows, pa.array(digests, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=[*place, "source_start", "windows", "digest"])

    schema = "source_doc long, source_hash long, source_start long, windows int, digest binary"
    return texts.mapInArrow(read, schema).where("digest is not null").distinct()


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> bytes:
    """The text without the removed words; white space before a removed run stays."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], removed.astype(np.int8), [0]])))
    parts, at = [], 0
    for first, stop in edges.reshape(-1, 2).tolist():
        parts.append(text[at : starts[first]])
        at = starts[stop] if stop < len(starts) else ends[-1]
    return b"".join([*parts, text[at:]])


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, counts: tuple[str, str] = ("n_words", "n_removed")
) -> DataFrame:
    """Cut words out of ``text`` that lie in a window which also starts earlier.

    Returns all columns of ``docs (doc_id, text, ...)`` with the shortened text,
    and, under the names in ``counts``, how many words it had and lost; columns
    of these names are replaced. A window is ``window`` consecutive words of one document. It goes if its words
    also start at an earlier place: in a document with a smaller ``doc_id``, or
    further up in the same one. Windows are judged on the texts as they came, so
    the first occurrence always stays.

    A null text stays null and has no words; texts of fewer words than a window
    stay as they are. Documents without a ``doc_id`` come last, in an order that
    their texts set. Rows with the same ``doc_id`` are ordered by place first, and
    exact repeats of a row are treated alike.
    """
    if window > SHAPE // 2:
        raise ValueError(f"a window has at most {SHAPE // 2} words")
    docs = docs.drop(*counts)
    text = F.col("text").cast("string")
    text_hash = F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS)).cast("long")
    by_text = F.shiftrightunsigned(F.xxhash64(text), 64 - NO_ID_BITS)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) - by_text)
    rows = docs.select(doc.alias("doc"), text.alias("text"), text_hash.alias("text_hash")).where("text is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for a, b in slices(batch.column(1)):
                found = stretches(ids[a:b], batch.column(1)[a:b], hashes[a:b], window)
                if found is not None:
                    yield found

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // GROUP_BYTES)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in cut(batches):
            anchor, doc, place = (found.column(i).to_numpy().view(np.uint64) for i in range(3))
            some = anchor[mix(doc * np.uint64(STEP) + place) % np.uint64(COUNTED) == 0]
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64))], names=["crowd"])

    counted = rows.mapInArrow(count, "crowd long").groupBy("crowd").agg(F.count("*").alias("n"))
    crowds = written(counted.where(F.col("n") > CROWD / COUNTED).select("crowd"), "crowded-anchors")
    filed = rows.mapInArrow(cut, STRETCHES)
    crowded = None
    if not crowds.isEmpty():
        # Settled stretches have no hashes and need no partner.
        in_crowd = (F.col("anchor") == F.col("crowd")) & (F.length("hashes") > 0)
        crowded = written(filed.join(F.broadcast(crowds), in_crowd, "left_semi"), "crowded-stretches")
        filed = filed.join(F.broadcast(crowds), in_crowd, "left_anti")
    filed = filed.withColumn("grp", F.pmod("anchor", F.lit(groups)).cast("int"))
    found = filed.groupBy("grp").applyInArrow(match_stretches, PATHS)
    found = found.unionByName(match_windows(crowded)) if crowded else found
    paths = written(gather_loops(compact_paths(found)), "repeated-paths")
    names = [free_name(docs, name) for name in ("path_doc", "path_text", "paths")]
    by_document = (
        paths.join(read_sources(rows, paths, window), SOURCE)
        .groupBy(F.col("doc").alias(names[0]), F.col("text_hash").alias(names[1]))
        .agg(F.collect_list(F.struct("starts", "windows", "digest")).alias(names[2]))
    )

    same_text = text.isNotNull() & (doc == F.col(names[0])) & (text_hash == F.col(names[1]))
    joined = docs.join(by_document, same_text, "left")
    joined = joined.select(*docs.columns, *(F.col(f"{names[2]}.{name}") for name in ("starts", "windows", "digest")))
    schema = docs.select("*", *(F.lit(0).cast("long").alias(name) for name in counts)).schema
    at = [c.lower() for c in docs.columns].index("text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at)):
                part = batch.slice(a, b - a)
                texts = part.column(at)
                words = split_words(texts)
                removed = np.zeros(b - a, dtype=np.int64)
                begin = np.cumsum(words.row_bytes) - words.row_bytes
                changed: dict[int, str] = {}
                for i in np.flatnonzero(part.column(-1).is_valid().to_numpy(zero_copy_only=False)).tolist():
                    first, last = words.first[i], words.first[i + 1]
                    own = texts[i].as_py().encode()
                    places = words.starts[first:last] - begin[i], words.ends[first:last] - begin[i]
                    starts, windows, digests = (part.column(k)[i].as_py() for k in (-3, -2, -1))
                    gone = np.zeros(last - first, dtype=bool)
                    for begins, n, there in zip(starts, windows, digests, strict=True):
                        spans = [(start, start + n + window - 2) for start in begins]
                        for span, here in zip(spans, span_digests(own, *places, spans), strict=True):
                            if here == there:
                                gone[span[0] : span[1] + 1] = True
                    removed[i] = gone.sum()
                    changed[i] = cut_words(own, *places, gone).decode()
                columns = part.columns[:-3]
                if changed:
                    columns[at] = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
                columns += [pa.array(words.counts.astype(np.int64)), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(shorten, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the words of 20-word windows that start earlier elsewhere; the rest by its digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256")
    )
