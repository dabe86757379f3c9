"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. Its MinHash samples make bands,
whose collisions give candidates, and are folded into an odd sketch: a bitmap
in which every sample turns one bit over. Where two sketches differ is where
the samples differ, so the bits set in their XOR tell how similar two sets are.
Pairs that pass this estimate are compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.components import connected_components
from ordertally.llm.running_sums import in_blocks, with_sum_before
from ordertally.llm.storage import written
from ordertally.llm.words import STEP, minhash_functions, mix, reordered, shingles, slices

#: 32 bands of 6 samples miss a pair of similarity 0.8 once in 16,000 times, one of 0.9 practically never.
BANDS, BAND_SAMPLES = 32, 6
SKETCH_BITS = 1024
#: Standard deviations of the estimate by which a pair may fall short before it is dropped unseen.
DOUBT = 5.0
#: Candidates are compared in blocks of at most so many documents and about so many bytes of text.
BLOCK_DOCUMENTS, BLOCK_BYTES = 1_000, 16 << 20

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _signatures(row: np.ndarray, value: np.ndarray, rows: int) -> dict[str, np.ndarray]:
    """Set size, set hashes, band hashes and odd sketch of each row's distinct shingle hashes."""
    size = np.bincount(row, minlength=rows)
    out = {
        "n_shingles": size,
        "set": np.zeros((rows, 2), dtype=np.uint64),
        "bands": np.zeros((rows, BANDS), dtype=np.uint64),
        "sketch": np.zeros((rows, SKETCH_BITS), dtype=np.uint8),
    }
    has = np.flatnonzero(size)
    if not len(has):
        return out
    first = np.searchsorted(row, has)
    out["set"][has, 0] = np.add.reduceat(mix(value), first)
    out["set"][has, 1] = np.add.reduceat(mix(value ^ np.uint64(STEP)), first)
    high = (value >> np.uint64(32)).astype(np.uint32)
    for i, function in enumerate(minhash_functions(BANDS * BAND_SAMPLES, seed=9)):
        least = np.minimum.reduceat(reordered(high, function), first).astype(np.uint64)
        band = out["bands"][:, i // BAND_SAMPLES]
        band[has] = mix(band[has] * np.uint64(STEP) + least + np.uint64(i + 1))
        bit = mix(least * np.uint64(STEP) + np.uint64(i)) % np.uint64(SKETCH_BITS)
        out["sketch"][has, bit.astype(np.int64)] ^= 1
    return out


def sign_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """The signature of each row of ``docs (doc_id, text)``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                n = stop - start
                found = _signatures(*shingles(batch.column(1)[start:stop], shingle), n)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(found["bands"].view(np.int64).ravel())
                )
                sketch = [bits.tobytes() for bits in np.packbits(found["sketch"], axis=1)]
                sets = found["set"].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:stop],
                        pa.array(found["n_shingles"].astype(np.int64)),
                        pa.array(np.ascontiguousarray(sets[:, 0])),
                        pa.array(np.ascontiguousarray(sets[:, 1])),
                        bands,
                        pa.array(sketch, pa.binary()),
                    ],
                    names=[field.split(" ")[0] for field in SIGNATURES.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURES)


def least_estimate(similarity: float) -> float:
    """The most bits in which the sketches of two sets of this similarity may differ, in doubt.

    Each of the samples that differ turns two bits over, and bits that meet
    cancel out.
    """
    samples = BANDS * BAND_SAMPLES
    worst = similarity - DOUBT * (similarity * (1 - similarity) / samples) ** 0.5
    expected = SKETCH_BITS / 2 * (1 - np.exp(-4 * samples * (1 - max(worst, 0.0)) / SKETCH_BITS))
    return float(expected + 3 * np.sqrt(SKETCH_BITS) / 2)


def link_sets(
    ids: np.ndarray,
    first: np.ndarray,
    values: np.ndarray,
    sketches: np.ndarray,
    similarity: float,
    split: int = 0,
    labels: np.ndarray | None = None,
) -> list[tuple[int, int]]:
    """Links between sets that are similar enough, as many as hold their components together.

    ``values[first[i] : first[i + 1]]`` are the distinct members of set ``i``
    and ``sketches[i]`` its odd sketch. Sets that are already connected are not
    compared again, and those with equal ``labels`` are connected from the
    start. With ``split``, only pairs of one set before that place and one from
    it on are compared.
    """
    n = len(ids)
    size = np.diff(first)
    group = np.arange(n) if labels is None else np.unique(labels, return_inverse=True)[1]
    _, number = np.unique(values, return_inverse=True)
    marked = np.zeros(int(number.max()) + 1 if len(number) else 1, dtype=np.int64)
    most, links = least_estimate(similarity), []
    for i in range(split or n):
        later = np.arange(max(i + 1, split), n)
        later = later[group[later] != group[i]]
        later = later[np.minimum(size[later], size[i]) >= similarity * np.maximum(size[later], size[i]) - 1e-9]
        later = later[np.bitwise_count(sketches[later] ^ sketches[i]).sum(axis=1) <= most]
        if not len(later):
            continue
        marked[number[first[i] : first[i + 1]]] = 1
        lengths = size[later]
        starts = np.cumsum(lengths) - lengths
        members = np.repeat(first[later] - starts, lengths) + np.arange(int(lengths.sum()))
        shared = np.add.reduceat(marked[number[members]], starts)
        marked[number[first[i] : first[i + 1]]] = 0
        for j in later[100 * shared >= round(100 * similarity) * (size[i] + lengths - shared)].tolist():
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Components of near-duplicate documents in ``docs (doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. A
    document's set has its distinct sequences of ``shingle`` words, A-Z in lower
    case, or its whole text if it has fewer words. Documents are linked if the
    Jaccard similarity of their sets is at least ``similarity`` (in whole
    hundredths); a pair at exactly 0.8 is missed about once in 16,000 times, more
    similar ones far more rarely. ``component_id`` is the smallest id that links lead to, and the
    document with that id is ``kept``.

    Null and empty texts, and rows without a ``doc_id``, are linked with
    nothing and kept. Rows with the same ``doc_id`` count as one document. Other
    columns are ignored.

    Equal sets are joined first, so that copies take part once. Each document is
    then compared with one other, the smallest id that it meets in a band, which
    already joins most of a large group. Only where documents that met are still
    apart are all of them compared, in blocks of bounded bytes, and of those that
    are joined already only with the others.
    """
    signed = written(sign_documents(docs, shingle), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    classes = written(classes, "equal-sets")
    first_rows = linkable.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")

    bands = first_rows.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = bands.groupBy("band", "value").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    buckets = buckets.where("a < last").select("band", "value", "a")
    meetings = bands.join(buckets, ["band", "value"]).where("doc_id != a").select("a", F.col("doc_id").alias("b"))
    meetings = written(meetings.distinct(), "meetings")
    wanted = written(meetings.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id", "left_semi")
    # A document's share of a block: its bytes, and as much again as keeps the number of documents bounded.
    share = (F.octet_length("text") + BLOCK_BYTES // BLOCK_DOCUMENTS).cast("long").alias("share")
    texts = texts.join(first_rows.select("doc_id", "sketch"), "doc_id").select("doc_id", "text", "sketch", share)
    texts = written(texts, "candidate-texts")
    shares = texts.groupBy("doc_id").agg(F.sum("share").alias("share"))

    found = connected_components(_compare(texts, shares, _with_smallest(meetings, shares), shingle, similarity))
    found = written(found, "joined")
    left = _still_apart(meetings, found)
    if not left.isEmpty():
        links = _compare(texts, shares, _with_others(left, shares), shingle, similarity)
        found = connected_components(links.unionByName(found.select(F.col("component").alias("a"), F.col("id").alias("b"))))
    found = found.select(F.col("id").alias("first_id"), "component")
    # Equal sets take the component of their first document, which may have joined a smaller one.
    named = classes.join(found, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _with_smallest(meetings: DataFrame, shares: DataFrame) -> DataFrame:
    """Members of comparisons between each document ``b`` and the smallest ``a`` that it met.

    Documents with the same partner are spread over blocks from 1 on; the
    partner is block 0 and meets each of them.
    """
    smallest = meetings.groupBy("b").agg(F.min("a").alias("a")).join(shares.withColumnRenamed("doc_id", "b"), "b")
    # Blocks are counted through all partners, so that nothing has to be gathered by partner.
    smallest = written(with_sum_before(smallest, ["a", "b"], "share", "before"), "smallest-met")
    y = (F.floor(F.col("before") / BLOCK_BYTES) + 1).cast("int").alias("y")
    others = smallest.select(F.col("b").alias("doc_id"), "a", y, y.alias("block"))
    partners = smallest.select("a", y).distinct().select(F.col("a").alias("doc_id"), "a", "y", F.lit(0).alias("block"))
    members = partners.unionByName(others)
    return members.select("doc_id", F.col("a").alias("component"), F.lit(0).alias("x"), "y", "block", F.col("doc_id").alias("label"))


def _still_apart(meetings: DataFrame, found: DataFrame) -> DataFrame:
    """``id, component, label`` of documents that may have links yet unseen.

    ``label`` is the component in ``found``. Where all documents that met the
    same ``a`` have one label, no link is left to find among them.
    """
    labels = found.select("id", F.col("component").alias("label"))

    def labelled(df: DataFrame, end: str) -> DataFrame:
        return df.join(labels.withColumnRenamed("id", end), end, "left").withColumn("label", F.coalesce("label", end))

    # Labels are summed up for each a before its own is joined: very many documents may have met it.
    met = labelled(meetings, "b").groupBy("a").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    apart = written(labelled(met, "a").where("least != label or most != label").select("a"), "apart")
    left = connected_components(meetings.join(apart, "a", "left_semi"))
    return written(labelled(left, "id").select("id", "component", "label"), "still-apart")


def _with_others(left: DataFrame, shares: DataFrame) -> DataFrame:
    """Members of comparisons within each component of ``left (id, component, label)``.

    The documents of a component's largest label are joined already, so their
    blocks meet only those of the others. A component that fits into one block
    is not divided.
    """
    left = left.join(shares.withColumnRenamed("doc_id", "id"), "id")
    labels = left.groupBy("component", "label").agg(F.sum("share").alias("share"))
    usual = labels.groupBy("component").agg(
        F.max_by("label", F.struct("share", "label")).alias("usual"), F.sum("share").alias("whole")
    )
    is_usual = ((F.col("label") == F.col("usual")) & (F.col("whole") > BLOCK_BYTES)).alias("is_usual")
    rows = left.join(usual, "component").select("id", "component", "label", "share", is_usual)
    rows = written(in_blocks(rows, ["component", "is_usual"], "id", "share", BLOCK_BYTES), "blocks")

    def blocks(which: Column) -> Column:
        return F.coalesce(F.max(F.when(which, F.col("block") + 1)), F.lit(0))

    sizes = rows.groupBy("component").agg(blocks(~F.col("is_usual")).alias("others"), blocks(F.col("is_usual")).alias("usuals"))
    block = F.col("block") + F.when(F.col("is_usual"), F.col("others")).otherwise(0)
    last = F.when(F.col("is_usual"), F.col("others")).otherwise(F.col("others") + F.col("usuals")) - 1
    members = rows.join(sizes, "component").select(
        F.col("id").alias("doc_id"), "component", "label", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")
    )
    # Block i is in the pairs (i, j) and (j, i).
    return members.select(
        "doc_id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "label"
    )


def _in_tasks(members: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``task`` to the members of comparisons; small comparisons share one.

    A comparison has up to two blocks, and a task less than one block before its
    last comparison, so that it gets no more than three blocks and their last rows.
    """
    pair = ["component", "x", "y"]
    pairs = members.join(shares, "doc_id").groupBy(*pair).agg(F.sum("share").alias("share"))
    task = F.floor(F.col("before") / BLOCK_BYTES).alias("task")
    return members.join(with_sum_before(pairs, pair, "share", "before").select(*pair, task), pair)


def _compare(texts: DataFrame, shares: DataFrame, members: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links ``a, b`` among ``members (doc_id, component, x, y, block, label)``.

    Of each component, blocks x and y are compared, or block x with itself.
    ``texts (doc_id, text, sketch)`` has all members, and ``shares (doc_id,
    share)`` what each takes of a block.
    """
    members = written(_in_tasks(written(members, "members"), shares), "tasks")
    gathered = texts.drop("share").join(members, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "x", "y", "block", "doc_id")]).combine_chunks()
        text = table.column("text").combine_chunks()
        found = [shingles(text[a:b], shingle) for a, b in slices(text)]
        counts = np.concatenate([np.bincount(r, minlength=b - a) for (r, _), (a, b) in zip(found, slices(text))])
        first, values = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([v for _, v in found])
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64)
        sketches = sketches.reshape(len(text), -1)
        ids, labels = table.column("doc_id").to_numpy(), table.column("label").to_numpy()
        component, x, y, own = (table.column(c).to_numpy() for c in ("component", "x", "y", "block"))
        new = (component[1:] != component[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(ids)]
        links = []
        for a, b in zip(edges, edges[1:]):
            split = int((own[a:b] == x[a]).sum()) if x[a] != y[a] else 0
            if split == b - a or (x[a] != y[a] and not split):
                continue
            part, at = slice(first[a], first[b]), first[a : b + 1] - first[a]
            links += link_sets(ids[a:b], at, values[part], sketches[a:b], similarity, split, labels[a:b])
        a, b = zip(*links, strict=True) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return gathered.groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=4)
