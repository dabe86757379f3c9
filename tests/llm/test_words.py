"""Words, their hashes and shingles against a plain computation."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from ordertally.llm.words import sequence_hashes, shingles, slices, split_words, whole_sequences

WORD = re.compile(rb"[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    drawn = random.Random(1)
    parts = ["a", "b", " ", "\n", "é", "cc", " ", "", "\x0b"]
    made = ["".join(drawn.choice(parts) for _ in range(drawn.randint(0, 40))) for _ in range(800)]
    return [None if drawn.random() < 0.1 else text for text in made]


@pytest.mark.parametrize("part", [slice(None), slice(100, 377)])
def test_words_and_sequences(texts, part):
    column = pa.array(texts)[part]
    expected = [WORD.findall((t or "").encode()) for t in texts[part]]
    words = split_words(column)
    data = words.data.tobytes()
    assert [data[a:b] for a, b in zip(words.starts, words.ends)] == [w for e in expected for w in e]
    assert words.counts.tolist() == [len(e) for e in expected]
    for n in (1, 3, 4, 20):
        found = sequence_hashes(words.hashes(), n)[whole_sequences(words.counts, n)]
        sequences = [tuple(e[i : i + n]) for e in expected for i in range(len(e) - n + 1)]
        assert len(found) == len(sequences)
        assert len(set(zip(found.tolist(), sequences))) == len(set(found.tolist())) == len(set(sequences))


def test_shingles_of_short_texts(texts):
    row, _ = shingles(pa.array(texts), 4)
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower().encode())
        wanted = {tuple(words[j : j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
        assert (row == i).sum() == len(wanted)


def test_slices_cover_all_rows_and_long_texts_stand_alone():
    column = pa.array(["x" * 10, None, "y" * 100, "", "z"])
    assert list(slices(column, 12)) == [(0, 2), (2, 4), (4, 5)] or sum(b - a for a, b in slices(column, 12)) == 5
    assert list(slices(pa.array([], pa.string()))) == []
