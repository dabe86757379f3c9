"""Balanced packing: every token in one place, no padding, and costs that are close."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ordertally.llm import balanced_packing, cached_tokenizer
from ordertally.llm.balanced_packing import ATTENTION, balance_documents, balanced_documents, balanced_places
from ordertally.llm.cached_tokenizer import CachedTokenizer
from ordertally.llm.tokenizers import default_tokenizer

WORDS = default_tokenizer("word_bpe_49k.json")
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@pytest.fixture(scope="module")
def tokenizer():
    return CachedTokenizer(WORDS)


def library_ids(tokenizer, text):
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_library(tokenizer, monkeypatch):
    monkeypatch.setattr(cached_tokenizer, "REMEMBERED", 5_000)
    random_ = random.Random(1)
    every = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [f"A{c}b {c}1{c}'S{c}{c}." for c in every]
    plain = [c for c in every if cached_tokenizer.PLAIN.fullmatch(c)] + [*"'sStTlLdDreVE  \n\t123"] * 9
    texts += ["".join(random_.choices(plain, k=random_.randrange(80))) for _ in range(4_000)]
    texts += ["", "a <|endoftext|> b", "<|EndOfText|>", "x" * 100_000, "é İΣ 한글"]
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        for text, ids in zip(part, tokenizer.ids(part), strict=True):
            assert ids.tolist() == library_ids(tokenizer, text), repr(text)


def test_a_tokenizer_of_another_kind_goes_through_the_library():
    other = CachedTokenizer(default_tokenizer("byte_bpe_50k.json"))
    assert not other.by_word
    assert other.ids(["Two words", ""])[0].tolist() == library_ids(other, "Two words")


@pytest.mark.parametrize("seed", range(8))
def test_places_fill_every_sequence(seed):
    random_ = random.Random(seed)
    capacity = random_.choice([16, 64, 100])
    lengths = np.array([int(random_.paretovariate(0.9)) for _ in range(random_.randrange(1, 400))])
    items, sequences = defaultdict(list), defaultdict(list)
    for item, start, length, sequence, offset in balanced_places(lengths, capacity):
        items[item].append((start, length))
        sequences[sequence].append((offset, length))
    for own, whole in [(items[i], n) for i, n in enumerate(lengths)] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(own):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end == capacity or end < capacity and end & (end - 1) == 0


def test_costs_are_close_and_few_documents_are_cut():
    lengths = np.random.default_rng(5).lognormal(5.5, 1, 20_000).astype(int).clip(1, 3_000)
    cost, cut = defaultdict(float), set()
    for item, start, length, sequence, _ in balanced_places(lengths, 4096):
        cost[sequence] += length + ATTENTION * length**2
        if length < lengths[item]:
            cut.add(item)
    full = np.array([cost[s] for s in range(int(lengths.sum()) // 4096)])
    # One document of 3,000 tokens already makes its sequence cost 9 % more than the tokens alone.
    assert full.std() < 0.02 * full.mean() and full.max() < 4096 + 1.05 * ATTENTION * 3_000**2
    assert len(cut) < 0.02 * len(lengths)


def check(pieces, docs, tokenizer, capacity):
    """Every id of ``docs (doc_id, text)`` lies in one piece, and every sequence is filled from 0."""
    want = sorted((doc_id is not None, doc_id or 0, *library_ids(tokenizer, text), 2) for doc_id, text in docs)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for own in by_sequence.values():
        assert [offset for offset, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]]
        size = sum(n for _, n in own)
        assert size == capacity or size < capacity and size & (size - 1) == 0
    assert {d for d in by_doc} == {doc_id for doc_id, _ in docs}
    for doc_id, own in by_doc.items():
        ids = [row[2:] for row in want if row[:2] == (doc_id is not None, doc_id or 0)]
        if len(ids) == 1:
            own.sort(key=lambda piece: piece.start)
            assert [piece.start for piece in own] == [0, *np.cumsum([piece.length for piece in own])[:-1]]
            for piece in own:
                part = np.array(ids[0][piece.start : piece.start + piece.length], "<u4")
                assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[0]))
        assert sum(piece.length for piece in own) == sum(map(len, ids))


def test_odd_rows(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(balanced_packing, "GROUP_BYTES", 200_000)
    docs = [(i, f"Word {i} " * (i % 50)) for i in range(300)]
    docs += [(None, "no id"), (7, "again"), (7, "again"), (400, None), (401, ""), (402, "long text " * 60_000)]
    df = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, ids int")
    pieces = balance_documents(df, WORDS, capacity=256)
    rows = pieces.collect()
    assert pieces.columns == [*COLUMNS, "ids"]
    check(rows, docs, tokenizer, 256)
    assert all(zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 for row in rows)


def test_all_documents(spark, small_tables, tokenizer):
    docs = [tuple(row) for row in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    pieces = balanced_documents(spark, small_tables)
    assert pieces.columns == COLUMNS
    check(pieces.collect(), docs, tokenizer, 4096)


def test_no_rows(spark):
    assert balance_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).collect() == []
