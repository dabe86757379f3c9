"""Token counts of whole texts without tokenising the texts.

Byte-level BPE first splits a text into pre-tokens and then works on each
alone, so a text has as many tokens as its pre-tokens have together. The
pre-tokens of a corpus repeat far more than its texts do: each distinct one is
counted once and joined to the pre-token frequencies of the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.llm.tokenizers import SPLIT, default_tokenizer, load_tokenizer

#: At most so many frequent pre-tokens, of at most so many characters, are sent to every task.
COMMON_PIECES, COMMON_LENGTH = 200_000, 32
#: They come from so many documents and from so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 3_000, 10_000

FREQUENCIES = "row long, doc_id long, n_bytes long, n_tokens long, piece string, frequency long"


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs (doc_id, text)``.

    ``tokenizer`` is the path of a byte-level BPE file on every machine. The
    counts are those of the ``tokenizers`` library, without added tokens; a
    special token written out in a text counts as one. ``over_limit`` tells
    whether a text has more than ``limit`` tokens.

    A null text counts as empty, with 0 bytes and 0 tokens. Repeated rows, and
    rows with the same or no ``doc_id``, are counted each by itself. Other
    columns are ignored.

    The most frequent pre-tokens of a sample are counted first and sent to all
    tasks, where they join the documents' frequencies on the spot; that table
    has a fixed largest size. All others go through a shuffled join. Which way
    a pre-token takes does not change the counts.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common_pieces(docs, tokenizer))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces_of, bpe = common.value, regex.compile(SPLIT).findall, load_tokenizer(tokenizer)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("row", "doc_id", "n_bytes", "n_tokens", "piece", "frequency")}
            rare: tuple[list, list, list] = ([], [], [])
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text, n = text or "", 0
                if bpe.has_special(text):
                    n = len(bpe.ids(text))
                else:
                    for piece, times in Counter(pieces_of(text)).items():
                        each = known.get(piece)
                        if each is None:
                            rare[0].append(row)
                            rare[1].append(piece)
                            rare[2].append(times)
                        else:
                            n += each * times
                for name, value in zip(out, (row, doc_id, len(text.encode()), n, None, None), strict=True):
                    out[name].append(value)
                if len(rare[0]) > 100_000:
                    yield _rare_batch(rare)
                    rare = ([], [], [])
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW)
            yield _rare_batch(rare)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    found = written(rows.mapInArrow(frequencies, FREQUENCIES), "piece-frequencies")
    rare = found.where("piece is not null").select("row", "piece", "frequency")

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bpe.counts(batch.column(0).to_pylist()))], ["piece", "each"])

    counted = rare.select("piece").distinct().mapInArrow(count_pieces, "piece string, each long")
    joined = rare.join(counted, "piece").select("row", (F.col("frequency") * F.col("each")).alias("n_tokens"))
    documents = found.where("piece is null").select("row", "n_tokens", "doc_id", "n_bytes")
    total = (
        documents.unionByName(joined, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    )
    return total.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


_ARROW = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("piece", pa.string()), ("frequency", pa.int64())]
)


def _rare_batch(rare: tuple[list, list, list]) -> pa.RecordBatch:
    none = pa.nulls(len(rare[0]), pa.int64())
    columns = [pa.array(rare[0], pa.int64()), none, none, none, pa.array(rare[1], pa.string()), pa.array(rare[2], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW)


def _common_pieces(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """Token counts of the pre-tokens that are most frequent in a bounded sample."""
    sample = docs.select(F.substring(F.col("text").cast("string"), 1, SAMPLE_CHARACTERS).alias("text"))
    seen: Counter[str] = Counter()
    find = regex.compile(SPLIT).findall
    for row in sample.where("text is not null").limit(SAMPLE_DOCUMENTS).toLocalIterator():
        seen.update(set(find(row["text"])))
    pieces = [piece for piece, _ in seen.most_common(COMMON_PIECES) if len(piece) <= COMMON_LENGTH]
    return dict(zip(pieces, load_tokenizer(tokenizer).counts(pieces).tolist(), strict=True)) if pieces else {}


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed 512 tokens."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
