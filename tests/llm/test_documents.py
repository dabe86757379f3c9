"""Operators on documents against brute-force versions, on small rows made up here."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from ordertally.llm import near_duplicates as near_duplicates_module
from ordertally.llm import repeated_spans
from ordertally.llm.cached_tokenizer import load_cached_tokenizer
from ordertally.llm.decontamination import find_items
from ordertally.llm.near_duplicates import near_duplicates
from ordertally.llm.packing import pack_documents, pack_lengths
from ordertally.llm.quality import score_quality, train_quality
from ordertally.llm.repeated_spans import remove_repeated_spans
from ordertally.llm.storage import written
from ordertally.llm.sharding import assign_shards, pack_vectors
from ordertally.llm.token_counts import count_tokens
from ordertally.llm.tokenizers import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0d]+")
#: Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, n_words int, component_id string, row string, kept boolean, path_doc int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: copies, near copies, shared passages, empty, null and very long texts."""
    drawn = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["Émile", "<|endoftext|>", "it's", "  ", "\n"]
    made: list[str | None] = [" ".join(drawn.choices(vocabulary, k=drawn.randint(0, 120))) for _ in range(60)]
    passage = " ".join(drawn.choices(vocabulary, k=45))
    for i in range(0, 20, 3):
        made.append(f"{made[i]} {passage} {made[i + 1]}")
    for text in made[:25]:
        words = text.split(" ")
        for _ in range(2):
            if words:
                words[drawn.randrange(len(words))] = "changed"
        made.append(" ".join(words))
    made += made[5:12] + ["", None, None, " \t\n", "one", "One two", "one two", " ".join(drawn.choices(vocabulary, k=30_000))]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y", None, 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, repeated ids and rows without an id."""
    long_text = " ".join(f"v{i}" for i in range(40))
    rows = [(1, long_text), (1, long_text), (1, "other text"), (None, long_text), (None, None), (2, None), (3, "")]
    return spark.createDataFrame([(i, t, 1, "x", "y", None, 2) for i, t in rows], SCHEMA)


def shingle_set(text: str | None, n: int) -> set:
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(default_tokenizer())
    found = {r.doc_id: r for r in count_tokens(docs, default_tokenizer(), limit=50).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 50)


def test_token_counts_of_odd_rows(odd_docs, docs):
    found = count_tokens(odd_docs, default_tokenizer()).collect()
    assert len(found) == 7 and sum(r.n_tokens == 0 for r in found) == 3
    assert count_tokens(docs.limit(0), default_tokenizer()).collect() == []


def test_packed_pieces_hold_the_ids_without_gaps(docs, texts):
    library = Tokenizer.from_file(default_tokenizer())
    found = pack_documents(docs, default_tokenizer(), capacity=64, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == ids
        assert len(pieces) == -(-len(ids) // 64) and all(r.length == 64 for r in pieces[1:])
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(pack_documents(docs.limit(0), default_tokenizer()).collect()) == 0


def test_local_search_saves_a_bin():
    # Cut from 8 full bins; best fit alone needs 10 of them.
    lengths = np.array([2, 5, 9, 14, 9, 21, 12, 11, 3, 4, 9, 2, 19, 26, 4, 3, 7, 14, 6, 3, 16, 8, 3, 2, 28])
    bins, offsets = pack_lengths(lengths, 30)
    assert np.bincount(bins, weights=lengths).max() <= 30 and bins.max() + 1 == -(-int(lengths.sum()) // 30)
    assert offsets.min() == 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = {r.doc_id: r for r in near_duplicates(docs, shingle=4).collect()}
    sets = [shingle_set(t, 4) for t in texts]
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert [found[i].component_id for i in range(len(texts))] == parent
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(found[i].kept == (parent[i] == i) for i in range(len(texts)))


def test_near_duplicates_of_odd_rows(odd_docs, docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == 7
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_repeated_windows_are_cut(docs, texts):
    found = {r.doc_id: r for r in remove_repeated_spans(docs, counts=("before", "gone")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        assert (found[i].before, found[i].gone) == (len(words), sum(gone))
        assert WORD.findall(found[i].text or "") == [w for w, g in zip(words, gone) if not g]
        if not any(gone):
            assert found[i].text == text
        assert found[i].n_words == 1 and found[i].path_doc == 2


def test_repeated_windows_of_odd_rows(odd_docs, docs):
    found = remove_repeated_spans(odd_docs).collect()
    assert sorted(r.n_removed for r in found) == [0] * 6 + [40]
    assert [r.n_removed for r in found if r.doc_id is None and r.text is not None] == [40]
    assert remove_repeated_spans(docs.limit(0)).collect() == []


def test_paths_end_where_the_graph_branches(spark):
    bits = repeated_spans.TEXT_BITS
    # Document 9 repeats windows 3 to 12 of document 1, and from there on those of document 2; one row comes twice.
    paths = [(9, 0, 4, 1, 3), (9, 4, 6, 1, 7), (9, 4, 6, 1, 7), (9, 10, 5, 2, 40), (9, 20, 5, 2, 50), (8, 15, 1, 2, 45)]
    rows = [(doc, start << bits | 5, n, source, at << bits | 6) for doc, start, n, source, at in paths]
    found = repeated_spans.compact_paths(spark.createDataFrame(rows, repeated_spans.PATHS)).collect()
    assert sorted(map(tuple, found)) == [
        (8, 5, 15, 1, 2, 6, 45),
        (9, 5, 0, 10, 1, 6, 3),
        (9, 5, 10, 5, 2, 6, 40),
        (9, 5, 20, 5, 2, 6, 50),
    ]


def test_a_text_that_goes_round_in_a_loop_asks_its_source_once(spark, monkeypatch):
    """Made-up texts that say two words over and over."""
    rows = {}

    def count_written(df, name):
        out = written(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(repeated_spans, "written", count_written)
    made = [f"{name}1 {name}2 {'round again ' * 200}{name}3" for name in "abc"]
    found = remove_repeated_spans(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert rows["repeated-paths"] <= 15
    expected, seen = {}, set()
    for i, text in enumerate(made):
        words = text.split()
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    assert {r.doc_id: " ".join(r.text.split()) for r in found} == expected


def test_words_stay_where_the_source_has_others(spark, monkeypatch):
    """Made-up paths that say of every stretch that it repeats another one, as if all hashes were equal."""
    match = repeated_spans.match_stretches

    def match_too_much(table):
        some = table.select(["doc", "place"]).append_column("windows", pa.array([1] * len(table), pa.int32()))
        for name in ("doc", "place"):
            some = some.append_column(f"source_{name}", pa.array(table.column(name).to_pylist()[::-1], pa.int64()))
        return pa.concat_tables([match(table), some.filter(pc.greater(some["doc"], some["source_doc"]))])

    monkeypatch.setattr(repeated_spans, "match_stretches", match_too_much)
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"] + [" ".join(f"b{i}" for i in range(10, 40))]
    found = remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 0, 2: 0, 3: 30}


def test_a_phrase_in_very_many_texts_is_not_one_group(spark, monkeypatch):
    """Made-up texts share five words, some of them also the words around."""
    monkeypatch.setattr(repeated_spans, "CROWD", 100, raising=False)
    match = repeated_spans.match_stretches

    def match_few(table):
        assert np.unique(table.column("anchor").to_numpy(), return_counts=True)[1].max() <= 100
        return match(table)

    monkeypatch.setattr(repeated_spans, "match_stretches", match_few)
    drawn = random.Random(4)
    phrase = "p3780 p3781 p3782 p3783 p3784"  # its hash is so small that it is the anchor of the windows around it

    def around(n: int) -> str:
        return " ".join(f"w{drawn.randrange(10**6)}" for _ in range(n))

    made = [f"{around(15)} {phrase} {around(15)}" for _ in range(300)]
    made += [f"{around(3)} {' '.join(text.split(' ')[4:28])} {around(3)}" for text in made[:40]] + [around(50)] * 2
    found = remove_repeated_spans(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    removed = {r.doc_id: r.n_removed for r in found}
    assert removed == {i: 0 if i < 300 or i == 340 else 50 if i == 341 else 24 for i in range(342)}


def test_near_duplicates_in_several_blocks(spark, monkeypatch):
    """Made-up copies of one text drift apart, so that some meet without a link and others join over a third."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", 7_000)
    drawn = random.Random(3)
    base = [f"b{i}" for i in range(100)]
    made = []
    for i in range(90):
        words = list(base)
        for j in drawn.sample(range(100), drawn.choice([1, 2, 3, 4, 6, 9])):
            words[j] = f"c{i}.{j}"
        made.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=3).collect()}
    sets = [shingle_set(text, 3) for text in made]
    group = list(range(len(made)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                least, other = sorted((group[i], group[j]))
                group = [least if g == other else g for g in group]
    assert 1 < len(set(group)) < 80
    assert found == dict(enumerate(group))


def test_items_inside_long_documents(spark, texts):
    drawn = random.Random(3)
    item = " ".join(drawn.choices([f"q{i}" for i in range(90)], k=22))
    short = "too short item"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item.upper())], "item_id long, text string")
    words = (texts[-1] or "").split(" ")
    rows = [(at, " ".join([*words[:at], item.upper() if at % 2 else item, *words[at:]])) for at in range(0, 1_000, 37)]
    rows += [(-1, " ".join(words)), (-2, None), (-3, short), (-4, " ".join(item.split(" ")[:12]))]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([(-3, 2), *((at, i) for at in range(0, 1_000, 37) for i in (1, 5))])
    assert all(r.containment == 1.0 for r in found)


def test_items_of_any_length_equal_brute_force(spark):
    drawn = random.Random(4)
    texts = [" ".join(drawn.choices("abcde", k=drawn.randint(0, 30))) for _ in range(300)]
    items = ["", " ", "A", "b c", "B C", "a b c", "d d d d", "c\nd e a", "a b c d e", "e e", *(texts[i] for i in range(20)), None]
    found = find_items(
        spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string"),
        spark.createDataFrame([(i, item, "x") for i, item in enumerate(items)], "item_id long, text string, doc_id string"),
    )
    want = []
    for doc_id, text in [*enumerate(texts), (7, texts[7])]:
        words = text.lower().split()
        for item_id, item in enumerate(items):
            asked = (item or "").lower().split()
            n = min(5, len(asked))
            parts = {tuple(asked[i : i + n]) for i in range(len(asked) - n + 1)} if n else set()
            held = parts & {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
            if parts and len(held) >= 0.8 * len(parts):
                want.append((doc_id, item_id, len(parts), len(held)))
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(want)


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, docs):
    drawn = random.Random(5)
    rows = [(i, "t" * drawn.randint(0, 500)) for i in range(3_000)] + [(10_000 + i, "copy " * 40) for i in range(900)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3_900 and sizes.max() < 1.01 * sizes.min()
    slots = found.groupby("shard")["slot"]
    assert (slots.max() + 1 == slots.size()).all() and (slots.nunique() == slots.size()).all()
    copies = found[found["doc_id"] >= 10_000]["shard"].nunique()
    assert copies <= 2  # more than one shard holds, so in as few parts as fit
    assert assign_shards(odd_docs, 3).count() == 7 and assign_shards(docs.limit(0), 3).count() == 0


def test_shards_have_even_bytes_tokens_and_rows(spark):
    drawn = random.Random(6)
    # Texts of very different lengths and of different bytes for each token.
    texts = [("word " if i % 3 else "Ω7:") * int(drawn.paretovariate(1.1) * 9) for i in range(4_000)]
    texts = [f"{i} {text[:4_000]}" for i, text in enumerate(texts)]
    count = load_cached_tokenizer(default_tokenizer("word_bpe_49k.json")).ids
    for copies in (0, 2_000):  # up to a half of all rows have the same text
        rows = list(enumerate(["copy " * 20] * copies + texts[copies:]))
        found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 10).toPandas()
        found["tokens"] = found["doc_id"].map(lambda i: len(count([rows[i][1]])[0]))
        sums = found.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
        spread = (sums.max() - sums.min()) / sums.mean()
        assert spread["size"] < 0.01, sums
        assert copies or (spread < 0.05).all(), sums


def test_vectors_fill_all_dimensions():
    sizes = np.random.default_rng(0).integers(1, 100, (2_000, 3)).astype(float)
    shards = pack_vectors(sizes, 10)
    sums = np.array([sizes[shards == k].sum(axis=0) for k in range(10)])
    assert (sums.max(axis=0) / sums.min(axis=0) < [1.01, 1.2, 1.2]).all()


def test_quality_is_learned_on_some_and_holds_for_others(spark):
    drawn = random.Random(11)

    def text(good: bool) -> str:
        words = ["".join(drawn.choices("abcdefg", k=5)) for _ in range(60)]
        return " ".join(words) if good else " ".join(w + "$$$" if i % 2 else w for i, w in enumerate(words))

    rows = [(i, text(i % 3 > 0), "mine") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "mine"), (-1, "", "mine")], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None), (9_999, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality(docs, labels), "score").collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 and r.quality_score == "mine" for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id >= 300]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out) >= 0.98 * len(held_out)
    assert score_quality(docs, train_quality(docs, labels.limit(0)), "score").first().score == 0.5


def test_quality_is_trained_on_as_many_features_as_are_asked_for(spark):
    """Made-up texts: some rows repeat very often, and one text is longer than all others together."""
    rows = [(i % 40, "good words here" if i % 2 else "bad ones there") for i in range(400)] + [(41, "bad " * 300_000), (42, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(43)], "doc_id long, quality int")
    for most in (20, 200, 10_000):
        weights = train_quality(docs, labels, max_documents=100, max_features=most)
        assert 0 < (weights != 0).sum() <= most
        scores = {r.text: r.quality_score for r in score_quality(docs.where("doc_id < 2"), weights).distinct().collect() if r.text}
        assert scores["good words here"] > scores["bad ones there"]
    assert not train_quality(docs, labels.limit(0)).any()
