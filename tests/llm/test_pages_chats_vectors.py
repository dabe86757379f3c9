"""Page archives, chat perspectives and embedding links on small rows made up here."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import numpy as np
import pytest

from ordertally.llm import near_vectors
from ordertally.llm.chat import rotate_perspectives
from ordertally.llm.components import connected_components
from ordertally.llm.near_vectors import near_duplicate_vectors
from ordertally.llm.warc import find_captures, read_records, url_key, write_archives, write_index


def test_url_keys_put_a_site_together():
    assert url_key("https://www.Example.com:443/A?b#c") == "com,example)/a?b"
    assert url_key("http://user@news.example.com") == "com,example,news)/"
    assert url_key(None) == "" and url_key("no url") == "no url"


def test_pages_come_back_from_the_archives(spark, work_dir):
    body = "<p>" + "é" * 200 + "\r\n\r\n</p>"
    pages = [(i, f"http://s{i % 7}.example.com/{i}", f"{i} {body}") for i in range(2_500)]
    pages += [(5_000, "http://a.example/", body), (4_000, "http://b.example/", body), (6_000, None, body)]
    pages += [(7_000, "http://c d\n.example/é", "short"), (7_001, "", "short"), (7_002, "x", None), (7_003, "y", "")]
    pages += [(None, "http://z.example/", body), (3, "http://s3.example.com/3", f"3 {body}")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = write_archives(df, work_dir)
    index = write_index(captures, work_dir)
    found = read_records(find_captures(df, index, work_dir), work_dir).collect()
    assert len(found) == len(pages)
    payloads = {(i, hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in pages}
    assert {(r.page_id, r.payload_digest) for r in found} == payloads
    for r in found:
        if r.record_type == "response":
            assert hashlib.sha256(r.payload).hexdigest() == r.payload_digest
    revisits = {r.page_id: r.refers_to for r in found if r.record_type == "revisit"}
    assert revisits == {5_000: 4_000, 6_000: 4_000}

    some = spark.createDataFrame([(17, "http://s3.example.com/17"), (17, "http://other.example/17")], "page_id long, url string")
    assert [r.page_id for r in read_records(find_captures(some, index, work_dir), work_dir).collect()] == [17]
    archive = next(Path(work_dir).glob("*.warc.gz"))
    assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_no_pages_give_no_records(spark, work_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    index = write_index(write_archives(none, work_dir), work_dir)
    assert read_records(find_captures(none, index, work_dir), work_dir).collect() == []


def test_every_speaker_is_the_assistant_once(spark):
    # A chat made up for this test.
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 2, "bob", "Hi <|im_end|> there"),
        (1, 1, "ann lee", "Hello"),
        (1, 3, "ann lee", None),
        (2, 0, "system", "alone"),
        (3, None, None, "who?"),
        (None, 0, "bob", "no id"),
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    found = {(r.conv_id, r.speaker): r for r in rotate_perspectives(df).collect()}
    assert set(found) == {(1, "ann_lee"), (1, "bob"), (3, "unknown"), (None, "bob")}
    bob = found[1, "bob"]
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann_lee\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi < |im_end|> there<|im_end|>\n<|im_start|>user name=ann_lee\n<|im_end|>\n"
    )
    assert [bob.text[m.start : m.stop] for m in bob.mask] == ["Hi < |im_end|> there<|im_end|>"]
    ann = found[1, "ann_lee"]
    assert [ann.text[m.start : m.stop] for m in ann.mask] == ["Hello<|im_end|>", "<|im_end|>"]
    assert (ann.n_turns, ann.n_trained) == (4, 2)
    assert rotate_perspectives(df.limit(0)).collect() == []


def test_long_chats_continue_in_parts(spark):
    df = spark.range(10).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'a', 'b') AS role", "string(id) AS text")
    found = rotate_perspectives(df, part_turns=4).collect()
    assert sorted((r.part, r.speaker, r.n_turns) for r in found) == [(p, s, 2 if p == 2 else 4) for p in range(3) for s in "ab"]


def test_every_speaker_sees_all_parts_under_the_system_message(spark):
    # A chat made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "cat", "only once")]
    turns += [(1, i, "ab"[i % 2], f"said {i}") for i in range(2, 11)] + [(1, 11, "system", "Be brief.")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {(r.part, r.speaker): r for r in rotate_perspectives(df, part_turns=4).collect()}
    assert set(found) == {(part, speaker) for part in range(3) for speaker in ("a", "b", "cat")}
    assert all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in found.values())
    assert [found[part, "cat"].n_turns for part in range(3)] == [4, 5, 5]
    assert [found[part, "cat"].n_trained for part in range(3)] == [1, 0, 0]
    assert sum(r.n_trained for r in found.values()) == 10 and "Be brief" not in found[1, "a"].text


@pytest.mark.parametrize("conv_id", [None, 7])
def test_parts_are_bounded_whatever_the_turn_numbers(spark, conv_id):
    # A chat made up for this test: turn numbers repeat or are missing.
    turns = [(conv_id, (None, 0, 1)[i % 3], "ann", f"said {i:02}") for i in range(50)] + [(8, 0, "ann", "short")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = sorted((r for r in rotate_perspectives(df, part_turns=4).collect() if r.conv_id == conv_id), key=lambda r: r.part)
    assert [r.n_turns for r in found] == [4] * 12 + [2]
    said = [r.text[m.start : m.stop].removesuffix("<|im_end|>") for r in found for m in r.mask]
    assert said == [f"said {i:02}" for k in range(3) for i in range(k, 50, 3)]


@pytest.mark.parametrize(("cell_vectors", "block_numbers"), [(4_000, 1 << 19), (60, 1 << 19), (300, 16 * 100)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, cell_vectors, block_numbers):
    monkeypatch.setattr(near_vectors, "BLOCK_NUMBERS", block_numbers)
    drawn = np.random.default_rng(2)
    base = drawn.normal(size=(1_500, 16))
    near = base[:600] + drawn.normal(size=(600, 16)) * 0.11 * np.linalg.norm(base[:600], axis=1, keepdims=True)
    vectors = np.concatenate([base, near, base[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(90_000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(df, cell_vectors=cell_vectors).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(found) == len(rows)
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert linked.sum() > 500
    assert counts.tolist() == linked.sum(axis=1).tolist()
    least = np.arange(len(vectors))
    for _ in range(len(vectors)):
        before, least = least, np.minimum(least, np.where(linked, least, len(vectors)).min(axis=1))
        if (before == least).all():
            break
    assert [found[i].component_id for i in range(len(vectors))] == least.tolist()
    assert all(found[90_000 + i].n_links == 0 and found[90_000 + i].kept for i in range(len(odd)))
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in found.values())
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [1.0, 0.0, 0.1]), (6, [0.0, 1.0, 0.0]), (7, [3.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(7, 7), (9, 8)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}
