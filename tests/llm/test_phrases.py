"""Phrase mining against counts of all phrases by plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordertally.llm import phrases
from ordertally.llm.phrases import document_phrases, mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(docs: list[tuple], max_words: int = 3, min_count: int = 10, limit: int = 2_000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    rows = []
    for lang, own in counts.items():
        total = sum(n for words, n in own.items() if len(words) == 1)
        candidates = {words: a for words, a in own.items() if len(words) > 1 and a >= min_count}
        cover: Counter = Counter()
        for words, a in candidates.items():
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    cover[words[i : i + size]] = max(cover[words[i : i + size]], a)
        found = []
        for words, a in candidates.items():
            if 100 * cover[words] < 50 * a:
                cuts = [(10**6 * a * a // (own[words[:k]] * own[words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(words).encode(), own[words[:k]], own[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(rows)


def got(df) -> list[tuple]:
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()))


def made_up_docs(seed: int, n: int) -> list[tuple]:
    random_ = random.Random(seed)
    words = ["New", "york", "city", "the", "a", "Émile", "émile", "\x01", "of ", "x-y", "b"]
    texts = ["".join(random_.choice(words) + random_.choice("   \t .,\n") for _ in range(random_.randrange(60))) for _ in range(n)]
    return [(random_.choice(["en", "fr", None]), text) for text in texts]


@pytest.mark.parametrize("max_words,limit", [(3, 2_000), (4, 7), (2, 5)])
def test_phrases_equal_plain_loops(spark, monkeypatch, max_words, limit):
    monkeypatch.setattr(phrases, "PART_WORDS", 50)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 700)
    docs = [*made_up_docs(max_words, 400), ("en", None), (None, ""), ("de", "..."), ("long", "One two. " * 50_000)]
    df = spark.createDataFrame([(*row, 1, "x") for row in docs], "lang string, text string, w1 int, phrase string")
    assert got(mine_phrases(df, max_words, limit=limit)) == brute_force(docs, max_words, limit=limit)


def test_all_documents(spark, small_tables):
    docs = [tuple(row) for row in spark.read.parquet(f"{small_tables}/documents.parquet").select("lang", "text").collect()]
    assert got(document_phrases(spark, small_tables)) == brute_force(docs)


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(6_000_000_007, 6_000_000_011, 7_000_000_001)], "a long, l long, r long")
    score = row.select(phrases._score(*map(F.col, "alr"))).first()[0]
    assert score == 10**6 * 6_000_000_007**2 // (6_000_000_011 * 7_000_000_001)


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
