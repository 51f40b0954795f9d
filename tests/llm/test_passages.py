"""Repeated passages against a dictionary of all word windows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from sparkwright.llm.passages import WordHashes, cut_repeated_passages, repeated_passages, without_spans

SCHEMA = "doc_id long, text string, start string, doc int"


def plain_passages(rows: list[tuple], n: int) -> set:
    holders, covered = defaultdict(set), defaultdict(set)
    texts = {(i, t): (t or "").split() for i, t, *_ in rows}
    for doc, tokens in texts.items():
        for s in range(len(tokens) - n + 1):
            holders[tuple(tokens[s:s + n])].add(doc)
    for doc, tokens in texts.items():
        for s in range(len(tokens) - n + 1):
            if len(holders[tuple(tokens[s:s + n])]) > 1:
                covered[doc].update(range(s, s + n))
    spans = set()
    for (doc_id, _), at in covered.items():
        for s in sorted(at):
            if s - 1 not in at:
                end = s
                while end in at:
                    end += 1
                spans.add((doc_id, s, end))
    return spans


@pytest.mark.parametrize("seed, n, reach", [(1, 50, 25), (2, 50, 25), (3, 20, 10), (4, 20, 15)])
def test_matches_a_dictionary_of_windows(spark, seed, n, reach):
    rng = random.Random(seed)
    say = lambda k: [f"w{rng.randrange(500)}" for _ in range(k)]
    passages = [say(k) for k in (n - 1, n, n, n + 1, n + 3, n + 20, 3 * n, 8 * n)]
    passages += [passages[1][:n // 2] + say(n), say(n) + passages[5][n // 2:], ["same"] * (2 * n)]
    docs = []
    for _ in range(60):
        parts = [say(rng.choice([0, 1, 7, 60]))]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            p = rng.choice(passages)
            cut = rng.choice([0, 0, 0, 5])
            parts += [p[cut:], say(rng.choice([0, 1, 7, 60]))]
        docs.append(" ".join(w for part in parts for w in part))
    docs += [docs[0], docs[1] + " end", " ".join(say(200) * 2), None, "", "x" * 100_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(docs)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA), n, reach).collect()
    assert len(got) == len({(r.doc_id, r.start) for r in got})
    assert {(r.doc_id, r.start, r.end) for r in got} == plain_passages(rows, n)
    assert all(r.n_words == r.end - r.start for r in got)
    assert all(r.start <= c.start < c.end <= r.end for r in got for c in r.cuts)
    # Whatever window several documents had, one of them has still; unshared words all stay.
    clean = {r.doc_id: (r.text or "").split() for r in cut_repeated_passages(spark.createDataFrame(rows, SCHEMA), n, reach).collect()}
    windows = lambda tokens: {tuple(tokens[s:s + n]) for s in range(len(tokens) - n + 1)}
    cut = {(r.doc_id, at) for r in got for c in r.cuts for at in range(c.start, c.end)}
    assert cut and len(clean) == len(rows)
    for i, text, *_ in rows:
        assert clean[i] == [w for at, w in enumerate((text or "").split()) if (i, at) not in cut]
    held = defaultdict(set)
    for i, text, *_ in rows:
        for w in windows((text or "").split()):
            held[w].add(i)
    words_left = {w for tokens in clean.values() for w in tokens}
    assert words_left == {w for _, text, *_ in rows for w in (text or "").split()}
    left = sum(len(windows(tokens) & {w for w in held if len(held[w]) > 1}) for tokens in clean.values())
    assert left < 0.5 * sum(len(ids) for ids in held.values() if len(ids) > 1)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(80))
    once = spark.createDataFrame([(1, text, "x", 1)] * 3, SCHEMA)
    assert repeated_passages(once).collect() == []
    two = spark.createDataFrame([(1, text, "x", 1), (None, text, "x", 1), (2, "short", "x", 1)], SCHEMA)
    assert {(r.doc_id, r.start, r.end) for r in repeated_passages(two).collect()} == {(1, 0, 80), (None, 0, 80)}
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        repeated_passages(once, 50, 46)


def test_hashes_of_runs_depend_on_their_words_alone():
    a, b = WordHashes(b"x a b c d"), WordHashes(b"a b c e a b c")
    same = {int(a.runs(np.array([1]), 3)[0]), *map(int, b.runs(np.array([0, 4]), 3))}
    assert len(same) == 1 and len(set(b.runs(np.arange(5), 3).tolist())) == 4


def test_one_copy_of_a_passage_stays(spark):
    say = lambda name, k: " ".join(f"{name}{i}" for i in range(k))
    shared = say("s", 60)
    rows = [(3, f"{say('a', 9)}\n{shared}\n\n{say('b', 9)}", "x", 1), (1, f"{shared}  end", "x", 1), (2, shared, "x", 1),
            (2, shared, "x", 1), (4, say("s", 49), "x", 1), (5, None, "x", 1), (6, " é\tü ", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, _doc int")
    got = cut_repeated_passages(docs)
    assert got.columns == docs.columns
    want = [(3, f"{say('a', 9)}\n{say('b', 9)}", "x", 1), rows[1], (2, "", "x", 1), (2, "", "x", 1), *rows[4:]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert cut_repeated_passages(docs.limit(0)).collect() == []


def test_spans_without_those_that_stay():
    rng = random.Random(5)
    for _ in range(300):
        sides = [sorted(rng.sample(range(40), 2 * rng.randrange(5))) for _ in range(2)]
        spans, stay = ([*zip(s[::2], s[1::2])] for s in sides)
        points = lambda parts: {x for a, b in parts for x in range(a, b)}
        left = without_spans(spans, stay)
        assert points(left) == points(spans) - points(stay) and left == sorted(left) and all(a < b for a, b in left)
