"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that go on, with the columns of ``documents``; the last one returns packed
pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.decontamination import find_items
from ordertally.llm.near_duplicates import near_duplicates
from ordertally.llm.packing import pack_documents
from ordertally.llm.quality import score_quality, train_quality
from ordertally.llm.repeated_spans import remove_repeated_spans
from ordertally.llm.storage import free_name, written
from ordertally.llm.tokenizers import default_tokenizer


#: Rows that a Python task is handed at once. Documents can be long, and Spark's default is ten times as many.
BATCH_ROWS = 1_000


def _bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows in an Arrow batch to ``BATCH_ROWS``, unless it has fewer."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` takes for bad ones.

    A null text is scored as an empty one. Without labels nothing is dropped.
    """
    _bound_batches(spark)
    weights = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return score_quality(docs, weights, score).where(F.col(score) >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    _bound_batches(spark)
    return _without(docs, near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more out of all documents but the first that has them."""
    _bound_batches(spark)
    counts = free_name(docs, "n_words"), free_name(docs, "n_removed")
    cut = remove_repeated_spans(docs, counts=counts).drop(*counts)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``.

    Items of fewer than five words don't count, as clean documents have such phrases by chance.
    """
    _bound_batches(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")))
    return _without(docs, find_items(docs, items.where(n_words >= 5)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    _bound_batches(spark)
    return pack_documents(docs, default_tokenizer(), with_ids=True)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``found``; rows without an id stay."""
    ids = written(found.select(F.col("doc_id").alias("found_id")).distinct(), "dropped-ids")
    return docs.join(ids, docs["doc_id"].cast("long") == ids["found_id"], "left_anti")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "documents")
    return STAGES[-1][1](spark, docs, tables_dir)
