"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sparkwright.llm.exact import ENTRY, mark_duplicates, merge_runs

SCHEMA = "doc_id long, text string, n int, first string, run string"


@pytest.mark.parametrize("fan_in, partitions", [(16, 4), (2, 9)])
def test_matches_a_dictionary_of_texts(spark, fan_in, partitions):
    rng = random.Random(6)
    base = ["a b c", "a  b\tc", "a b c ", "A b c", None, "", " ", "\n\r\x0b\x0c", "a\xa0b", "x" * 300_000, "one"]
    rows = [(i, rng.choice(base[:-1]), 1, "x", "y") for i in rng.sample(range(10_000), 300)] + [(20_000, "one", 1, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    got = {r.doc_id: r for r in mark_duplicates(docs, fan_in).collect()}
    assert len(got) == len(rows)
    for i, t in plain.items():
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (min(groups[t]), len(groups[t]), i == min(groups[t]))
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    rows = [(3, "t", 1, "x", "y")] * 3 + [(None, "t", 1, "x", "y"), (None, "u", 1, "x", "y"), (None, "u", 1, "x", "y")]
    got = mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in got) == [("3", 4)] * 4 + [("None", 2)] * 2
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["3", "None"]
    assert mark_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_merge_in_bounded_pieces_over_several_rounds(spark):
    rng = random.Random(8)
    digests = [hashlib.sha256(bytes([i])).digest() for i in range(200)]
    rows = [(i % 11, rng.choice(digests), 1, 2, False, rng.randrange(50), i, 1) for i in range(3_000)]
    runs = spark.createDataFrame(rows, "run long, sha256 binary, length int, check long, no_id boolean, doc_id long, row long, n long")
    got = merge_runs(runs, fan_in=2, piece=40).collect()
    groups = defaultdict(list)
    for _, digest, _, _, _, doc_id, row, _ in rows:
        groups[digest].append((doc_id, row))
    assert got[0].asDict().keys() == set(ENTRY)
    assert {bytes(r.sha256): (r.doc_id, r.row, r.n) for r in got} == {d: (*min(g), len(g)) for d, g in groups.items()}
    assert len(got) == len(groups)
