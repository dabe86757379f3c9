"""Even shards by vector bin packing.

Every shard gets about the same bytes, tokens and rows at once. Documents of
equal text form a group and go to one shard; each group is placed where the dot
product of its sizes with what the shard still lacks is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.cached_tokenizer import load_cached_tokenizer
from ordertally.llm.storage import written
from ordertally.llm.tokenizers import default_tokenizer
from ordertally.llm.words import slices

#: Bytes that each document takes besides its text.
ROW_BYTES = 16
#: Groups below this share of a shard's bytes or rows travel together in bundles.
LARGE_SHARE = 1 / 500
#: So many bundles for each shard. With the large groups this bounds what the placement sees.
BUNDLES_PER_SHARD = 400
#: Shards whose bytes differ by no more than this share are even enough.
EVEN = 1 / 2_000
#: Slots are numbered in runs of about this many rows.
RUN_ROWS = 100_000


def pack_vectors(sizes: np.ndarray, shards: int, first_weight: float = 4) -> np.ndarray:
    """The shard of each row of ``sizes``, so that the sums of every column are about even.

    Largest rows first, each to the shard where the dot product with the residual
    capacities is highest. A row that is large in one column thus goes where
    most of that column is left. The first column counts ``first_weight`` times, and
    exchanges between shards even it out in the end.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left = np.ones((shards, sizes.shape[1]))
    weighted = share * np.array([first_weight, *[1] * (sizes.shape[1] - 1)])
    out = np.empty(len(sizes), dtype=np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable").tolist():
        out[i] = best = int(np.argmax(left @ weighted[i]))
        left[best] -= share[i]
    return _even_out(share, out, left)


def _even_out(share: np.ndarray, shard_of: np.ndarray, left: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Exchange rows between the fullest and the emptiest shards by the first column, which rules the others.

    Each exchange lowers the sum of the squares of what is left in the two shards.
    """
    share = np.vstack([share, np.zeros(share.shape[1])])  # the last row stands for nothing in return
    weight = np.array([1_000, *[1] * (share.shape[1] - 1)])
    for _ in range(rounds):
        order = np.argsort(left[:, 0])
        if left[order[-1], 0] - left[order[0], 0] <= EVEN:
            break
        for full, empty in zip(order[: len(order) // 2], order[::-1]):
            for _ in range(20):
                gives, takes = (np.append(np.flatnonzero(shard_of == k), len(share) - 1) for k in (full, empty))
                moved = share[gives][:, None] - share[takes][None]
                change = 2 * moved * (moved + left[full] - left[empty]) @ weight
                i, j = np.unravel_index(np.argmin(change), change.shape)
                if change[i, j] > -1e-9:
                    break
                left[full] += moved[i, j]
                left[empty] -= moved[i, j]
                for row, to in ((gives[i], empty), (takes[j], full)):
                    if row < len(shard_of):
                        shard_of[row] = to
    return shard_of


def _measured(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, size, tokens, text_crc32, group`` of every row; ``group`` is a hash of the text."""
    schema = "doc_id long, size long, text_crc32 long, group long, tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_cached_tokenizer(tokenizer)
        for batch in batches:
            for start, stop in slices(batch.column(4)):
                part = batch.slice(start, stop - start)
                tokens = pa.array([len(ids) for ids in encoder.ids(part.column(4).to_pylist())], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:4], tokens], [field.split()[0] for field in schema.split(", ")])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        text.alias("text"),
    )
    return rows.mapInArrow(count, schema)


def assign_shards(docs: DataFrame, shards: int, tokenizer: str | None = None) -> DataFrame:
    """Put every row of ``docs (doc_id, text)`` into one of ``shards`` shards.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the UTF-8
    length of the text and 16; shards have nearly equal sums of it, and of the
    ``tokenizer``'s tokens and of rows as far as the texts allow. ``slot`` numbers a
    shard's rows from 0 without gaps.

    A null text counts as empty, and such rows are one group with the empty
    texts. Equal texts share a shard. Only a group that exceeds a shard's fair
    share by itself is divided, into as few equal parts as fit. Repeated rows are
    placed each by itself. Other columns are ignored.

    The placement sees groups above a fixed share of a shard and, for all
    others, a fixed number of bundles chosen by the text's hash; their number
    depends on the shards, not on the documents.
    """
    measured = _measured(docs, tokenizer or default_tokenizer("word_bpe_49k.json"))
    rows = written(measured.withColumn("row", F.monotonically_increasing_id()), "sizes")
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    if not total["n"]:
        empty = rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
        return empty.select("doc_id", "size", "text_crc32", "shard", "slot")
    fair_size, fair_rows = total["size"] / shards, total["n"] / shards

    sums = F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")
    groups = rows.groupBy("group", "text_crc32").agg(*sums)
    share = F.greatest(F.col("size") / fair_size, F.col("n") / fair_rows)
    large = groups.where(share >= LARGE_SHARE).withColumn("parts", F.ceil(share).cast("int"))
    # At most 2 * shards / LARGE_SHARE groups can be large.
    large = F.broadcast(written(large.select("group", "text_crc32", "parts"), "large-groups"))

    # A unit is a bundle of groups, or a part of a large one.
    key = ["group", "text_crc32"]
    bundle = F.pmod("group", F.lit(shards * BUNDLES_PER_SHARD))
    bundled = rows.join(large, key, "left_anti").select("*", bundle.alias("unit"), F.lit(-1).alias("part"))
    # The rows of a large group are dealt out in turn, in runs, so that no task has all of them.
    run = F.pmod(F.xxhash64("row"), F.lit(total["n"] // RUN_ROWS + 1))
    in_run = F.row_number().over(Window.partitionBy(*key, "run").orderBy("row"))
    dealt = rows.join(large, key).withColumn("run", run).withColumn("part", ((in_run + F.col("run")) % F.col("parts")).cast("int"))
    sized = bundled.unionByName(dealt.withColumn("unit", F.col("group")).drop("run", "parts"))
    units = (
        sized.groupBy("unit", "part")
        .agg(*sums)
        .orderBy("unit", "part")
        .toPandas()
    )
    units["shard"] = pack_vectors(units[["size", "tokens", "n"]].to_numpy(dtype=np.float64), shards)
    placed = docs.sparkSession.createDataFrame(
        pd.DataFrame(units[["unit", "part", "shard"]]), "unit long, part int, shard int"
    )
    located = sized.join(F.broadcast(placed), ["unit", "part"])
    return _with_slots(located, total["n"]).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame, n: int) -> DataFrame:
    """Number the rows of each shard from 0, in runs that are numbered apart and then shifted."""
    runs = max(1, n // RUN_ROWS)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int"))
    counts = rows.groupBy("shard", "run").agg(F.count("*").alias("in_run"))
    before = F.sum("in_run").over(Window.partitionBy("shard").orderBy("run")) - F.col("in_run")
    starts = counts.select("shard", "run", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).withColumn("slot", F.col("place") + F.col("before"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards=40)
    return docs.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
