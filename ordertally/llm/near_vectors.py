"""Near-duplicate embeddings by cosine similarity.

Spherical k-means divides the directions into cells. Every vector is compared
with the members of its own cell and of those cells whose border is near it, as
one matrix product for each block of a cell. "Near" follows from the similarity
asked for: of two linked vectors in different cells, at least one is so near
the border between them that it visits the other's cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ordertally.llm.components import connected_components
from ordertally.llm.storage import written

#: Distinct vectors for each cell, and the most cells.
CELL_VECTORS, MAX_CELLS = 4_000, 2_048
#: Cells are fitted on at most so many numbers, of at most so many vectors.
SAMPLE_NUMBERS, SAMPLE_VECTORS = 2_000_000, 20_000
#: Members and visitors of a cell are compared in blocks of about so many numbers each.
BLOCK_NUMBERS = 1 << 19

LINKS = "a long, b long, n long"


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors by direction."""
    centres = vectors[np.random.default_rng(1).choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(vectors @ centres.T, axis=1), vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _units(column: pa.Array) -> np.ndarray:
    """A column of number lists of one length as unit rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.maximum(np.abs(flat).max(axis=1, keepdims=True), 1e-300)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Links between ``vectors (vec_id, embedding)`` of at least this cosine, and their components.

    Returns ``vec_id, n_links, component_id, kept`` for every row: how many
    others it is linked with directly, the smallest id that links lead to, and
    whether that is its own. Cosines are computed in double precision.

    A vector that is null, zero or has null or non-finite components is linked
    with nothing, and so are vectors of different lengths: each length is compared
    by itself, one after the other. Equal vectors take part once and
    count as often as they occur; so does a repeated row. Without a ``vec_id``,
    ``component_id`` may be null, and such a row is kept. Other columns are
    ignored.

    All pairs of at least ``similarity`` are linked, and none below it. The
    result does not depend on ``cell_vectors``, the mean number in a cell.
    """
    spark = vectors.sparkSession
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType())
    kind = "array<float>" if single else "array<double>"  # single precision is kept where it came, as it is half as long
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    found = spark.createDataFrame([], LINKS)
    for (length,) in distinct.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect():
        alike = distinct.where(F.size("embedding") == length)
        found = found.unionByName(written(_compare(alike, length, similarity, cell_vectors), "vector-links"))

    components = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("component", "least")
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "id")
    known = distinct.join(components, "id", "left").join(counts, "id", "left")
    known = known.select(
        "embedding",
        F.coalesce("least", "id").alias("least"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return (
        rows.join(known, "embedding", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("least", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def border_share(similarity: float) -> float:
    """How near a border one of two linked vectors on its sides is, as a share of the distance between the centres.

    The two are at most ``sqrt(2 - 2 * similarity)`` apart, and the nearer one has at most half of that to the border.
    """
    return float(np.sqrt(max(0.0, 2 - 2 * similarity)) / 2 + 1e-9)


def _compare(distinct: DataFrame, length: int, similarity: float, cell_vectors: int) -> DataFrame:
    """Rows ``a, null, n``: vector a has n links in a block; rows ``a, b, 0``: links that hold a block together."""
    n = distinct.count()
    size = min(SAMPLE_VECTORS, max(1, SAMPLE_NUMBERS // length))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(size).select("embedding").toArrow()
    drawn = _units(sample.column(0).combine_chunks())
    centres = spherical_kmeans(drawn, min(len(drawn), MAX_CELLS, -(-n // cell_vectors)))
    between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    shared = distinct.sparkSession.sparkContext.broadcast((centres, between))
    share = border_share(similarity)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, between = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                cosine = _units(part.column(2)) @ centres.T
                home = np.argmax(cosine, axis=1)
                visits = cosine.max(axis=1, keepdims=True) - cosine <= share * between[home] + 1e-9
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                ends = np.searchsorted(row, np.arange(len(home) + 1)).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)), cells], names=["id", "copies", "embedding", "home", "cells"]
                )

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"id long, copies long, embedding {kind}, home int, cells array<int>"
    assigned = written(distinct.select("id", "copies", "embedding").mapInArrow(assign, schema), "vector-cells")
    visits = assigned.select("*", F.explode("cells").alias("cell"))
    block = max(1, BLOCK_NUMBERS // length)
    # One row for each cell, of which there are at most MAX_CELLS.
    blocks = visits.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / block).cast("int").alias("xs"),
        F.ceil(F.count("*") / block).cast("int").alias("ys"),
    )
    placed = visits.join(F.broadcast(blocks.where("xs > 0")), "cell")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    # Members keep the list of cells that they visit, visitors need only their home.
    vector = ["id", "copies", "embedding", "home"]
    members = placed.where("home = cell").select("cell", own("xs").alias("x"), every("ys").alias("y"), *vector, "cells")
    visitors = placed.select(
        "cell", every("xs").alias("x"), own("ys").alias("y"), *vector, F.lit(None).cast("array<int>").alias("cells")
    )
    cells = len(centres)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, home = (table.column(c).to_numpy() for c in ("id", "copies", "home"))
        lists = table.column("cells").combine_chunks()
        member = lists.is_valid().to_numpy(zero_copy_only=False)
        units = _units(table.column("embedding").combine_chunks())
        base, base_ids, base_copies = units[member], ids[member], copies[member]
        own_lists = lists.filter(pa.array(member))
        visited = np.zeros((cells, len(base)), dtype=bool)
        visited[own_lists.flatten().to_numpy(), np.repeat(np.arange(len(base)), own_lists.value_lengths().to_numpy())] = True
        numbers, local = np.unique(ids, return_inverse=True)
        base_local, group = local[member], np.arange(len(numbers))
        a, b, n = [], [], []
        met = np.zeros(len(base), dtype=np.int64)
        asking = np.flatnonzero(~member)
        for at in range(0, len(asking), 500):
            some = asking[at : at + 500]
            near = units[some] @ base.T >= similarity
            near &= ids[some][:, None] != base_ids
            total = near @ base_copies
            # A member that visits the visitor's home counts this link there, and any other counts it here.
            linked = np.flatnonzero(total)
            met += copies[some[linked]] @ (near[linked] & ~visited[home[some[linked]]])
            for i in linked.tolist():
                own = local[some[i]]
                a.append(int(numbers[own]))
                b.append(None)
                n.append(int(total[i]))
                for j in base_local[near[i]][group[base_local[near[i]]] != group[own]].tolist():
                    if group[j] != group[own]:
                        a.append(int(numbers[own]))
                        b.append(int(numbers[j]))
                        n.append(0)
                        group[group == group[j]] = group[own]
        more = np.flatnonzero(met)
        a += base_ids[more].tolist()
        b += [None] * len(more)
        n += met[more].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    return members.unionByName(visitors).groupBy("cell", "x", "y").applyInArrow(compare, LINKS)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
