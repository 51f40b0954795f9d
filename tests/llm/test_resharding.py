"""Resharding: balance, gapless slots, few bytes moved, and nothing lost."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

from sparkwright.llm.resharding import Block, FlowNetwork, plan_moves, reshard

SCHEMA = "doc_id long, text string, shard string, slot string, size int"


def check_shards(rows: list[tuple], got: list, shards: int) -> dict:
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots, sizes = defaultdict(list), dict.fromkeys(range(shards), 0)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return sizes


def test_rows_of_several_files_end_in_equal_shards(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "", "é" * rng.randint(1, 400), "x" * rng.randint(1, 900)]), "old", "old", 1) for i in range(2000)]
    rows += rows[:3] + [(None, "no id", "old", "old", 1)]
    for files, shards in ((1, 8), (5, 8), (11, 3)):
        path = str(tmp_path / f"{files}")
        spark.createDataFrame(rows, SCHEMA).repartition(files).write.parquet(path)
        for max_blocks in (65_536, 100):
            sizes = check_shards(rows, reshard(spark, path, shards, max_blocks).collect(), shards)
            mean = sum(sizes.values()) / shards
            slack = 901 if max_blocks > 2000 else 901 * -(-2004 // (max_blocks - files))
            assert max(sizes.values()) - min(sizes.values()) <= slack, (files, shards, mean)


def test_one_huge_text_and_an_empty_table(spark, tmp_path):
    rows = [(0, "z" * 500_000, None, None, 1), (1, "a", None, None, 1), (2, None, None, None, 1)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "few"))
    check_shards(rows, reshard(spark, str(tmp_path / "few"), 8).collect(), 8)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    assert reshard(spark, str(tmp_path / "none"), 8).collect() == []


def test_moves_no_more_than_leaves_the_homes_full():
    rng = random.Random(9)
    blocks = [Block(f"f{f}", n, 1, rng.randint(1, 50)) for f in range(6) for n in range(rng.randint(20, 400))]
    plan = plan_moves(blocks, 4)
    sizes = Counter()
    for b in blocks:
        sizes[b.file] += b.size
    files = sorted(sizes, key=lambda f: (-sizes[f], f))
    stayed = sum(b.size for b in blocks if files.index(b.file) == plan[b])
    fair = sum(sizes.values()) / 4
    assert stayed >= sum(min(sizes[f], fair) for f in files[:4]) - 4 * 50


def test_balanced_files_stay_untouched():
    blocks = [Block(f"f{f}", n, 1, 10) for f in range(4) for n in range(9)]
    plan = plan_moves(blocks, 4)
    assert all(plan[b] == int(b.file[1]) for b in blocks)


def test_few_of_many_files_are_rewritten():
    rng = random.Random(3)
    for files, parts in ((1_000, 6), (100_000, 1)):
        blocks = [Block(f"f{f}", n, 1, rng.randint(90, 110)) for f in range(files) for n in range(parts)]
        plan = plan_moves(blocks, 8)
        shards, sizes = defaultdict(set), Counter()
        for b, k in plan.items():
            shards[b.file].add(k)
            sizes[k] += b.size
        assert len(plan) == len(blocks) and sum(len(s) > 1 for s in shards.values()) <= 8
        assert max(sizes.values()) - min(sizes.values()) <= 110


def test_flow_has_the_lowest_cost_of_all_ways():
    rng = random.Random(10)
    for _ in range(20):
        supply, demand = [rng.randint(0, 3) for _ in range(2)], [rng.randint(0, 3) for _ in range(3)]
        cost = [[rng.randint(0, 5) for _ in demand] for _ in supply]
        net = FlowNetwork()
        for i, s in enumerate(supply):
            net.add("s", ("a", i), s, 0)
            for j in range(3):
                net.add(("a", i), ("b", j), 9, cost[i][j])
        for j, d in enumerate(demand):
            net.add(("b", j), "t", d, 0)
        want = min(sum(supply), sum(demand))
        ways = []
        for x in product(range(4), repeat=6):
            sent = [x[:3], x[3:]]
            if (sum(x) == want and all(sum(r) <= s for r, s in zip(sent, supply))
                    and all(a + b <= d for a, b, d in zip(*sent, demand))):
                ways.append(sum(n * cost[i][j] for i, r in enumerate(sent) for j, n in enumerate(r)))
        assert net.send("s", "t") == min(ways)
