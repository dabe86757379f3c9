"""Sums over whole tables and blocks of bounded bytes."""

from __future__ import annotations

import random

from ordertally.llm import near_duplicates
from ordertally.llm.running_sums import in_blocks, with_sum_before


def test_sums_equal_a_plain_loop(spark):
    drawn = random.Random(5)
    rows = [(drawn.choice("abc"), i, drawn.choice([0, 1, 5, 1 << 40])) for i in range(500)]
    df = spark.createDataFrame(rows, "kind string, id long, size long").repartition(7)
    found = {(r.kind, r.id): r.before for r in with_sum_before(df, ["kind", "id"], "size", "before").collect()}
    want, before = {}, 0
    for kind, i, size in sorted(rows):
        want[kind, i] = before
        before += size
    assert found == want
    assert with_sum_before(df.limit(0), ["kind", "id"], "size", "before").collect() == []


def test_only_the_last_row_takes_a_block_beyond_its_bound(spark):
    drawn = random.Random(6)
    # Two thirds of all rows are in one group, and some rows are larger than a block.
    rows = [("hot" if i % 3 else f"g{i % 10}", i, drawn.choice([1, 20, 300])) for i in range(900)]
    df = spark.createDataFrame(rows, "kind string, id long, size long")
    found = in_blocks(df, ["kind"], "id", "size", 100).collect()
    assert sorted((r.kind, r.id, r["size"]) for r in found) == sorted(rows)
    blocks: dict[tuple[str, int], list[int]] = {}
    for r in sorted(found, key=lambda r: r.id):
        blocks.setdefault((r.kind, r.block), []).append(r["size"])
    assert all(sum(sizes[:-1]) < 100 for sizes in blocks.values())
    assert all(min(b for k, b in blocks if k == kind) == 0 for kind, _ in blocks)


def test_no_task_gathers_more_than_its_bytes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100)
    drawn = random.Random(7)
    size = {i: drawn.choice([1, 5, 40]) for i in range(600)}
    shares = spark.createDataFrame(list(size.items()), "doc_id long, share long")
    # Half of all documents met the first one; the others met in pairs.
    met = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(300, 600, 2)]
    members = near_duplicates._with_smallest(spark.createDataFrame(met, "a long, b long"), shares)
    gathered: dict[int, list[int]] = {}
    compared: dict[tuple, set[int]] = {}
    for r in near_duplicates._in_tasks(members, shares).collect():
        gathered.setdefault(r.task, []).append(size[r.doc_id])
        compared.setdefault((r.task, r.component, r.y), set()).add(r.doc_id)
    assert max(map(sum, gathered.values())) < 3 * 100 + 3 * 40
    assert all(any({a, b} <= ids for ids in compared.values()) for a, b in met)
