"""Boilerplate lines: exact spread counts, one copy kept, everything else unchanged."""

from __future__ import annotations

import random

from sparkwright.llm.boilerplate import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, n_chars long, line string, sites int"


def plain_result(rows: list[tuple], min_sites: int) -> dict:
    """Each row's text without the lines on ``min_sites`` sites, but for their first copy."""
    sites, first = {}, {}
    for doc_id, text, source, *_ in sorted(rows, key=lambda r: r[0]):
        for pos, line in enumerate(text.split("\n") if text is not None else []):
            if line.strip():
                sites.setdefault(line.strip(), set()).update({source} - {None})
                first.setdefault(line.strip(), (doc_id, pos))
    return {doc_id: None if text is None else "\n".join(
        line for pos, line in enumerate(text.split("\n"))
        if not line.strip() or len(sites[line.strip()]) < min_sites or first[line.strip()] == (doc_id, pos))
        for doc_id, text, *_ in rows}


def test_matches_exact_counts_around_the_threshold(spark):
    rng = random.Random(1)
    shared = [f"line on {n} sites" for n in range(1, 20)]
    texts = {i: [f"own line {i}"] for i in range(60)}
    for n, line in enumerate(shared, 1):
        for site in rng.sample(range(20), n):
            texts[rng.choice([i for i in texts if i % 20 == site])].insert(0, rng.choice([line, f" {line}\t"]))
    rows = [(i, "\n".join(t) + "\n\n", f"site{i % 20}", 5, "x", 1) for i, t in texts.items()]
    rows += [(100, None, "site1", None, "x", 1), (101, "", "site2", 0, "x", 1), (102, "line on 19 sites", None, 16, "x", 1),
             (103, "\n".join(["line on 19 sites"] * 3 + ["end"]), "site3", 1, "x", 1), (104, "w" * 200_000, "site4", 1, "x", 1)]
    for min_sites in (10, 2):
        got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites).collect()
        assert {r.doc_id: r.text for r in got} == plain_result(rows, min_sites)
        before = {r[0]: r for r in rows}
        for r in got:
            assert r.n_chars == (before[r.doc_id][3] if r.text == before[r.doc_id][1] else len(r.text))
            assert (r.source, r.line, r.sites) == (before[r.doc_id][2], "x", 1)


def test_a_text_copied_by_many_sites_is_kept_once(spark):
    text = "first line\nsecond line"
    rows = [(i, text, f"site{i}", 22, None, None) for i in range(12)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: text, **dict.fromkeys(range(1, 12), "")}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(i, "same\nown", f"site{i}", 8, None, None) for i in range(12)] + [(0, "same\nown", "site0", 8, None, None)]
    rows += [(None, "same\nnull id", "site3", 1, None, None)]
    got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 14
    assert [r.text for r in got if r.doc_id is None] == ["same\nnull id"]
    assert [r.text for r in got if r.doc_id == 0] == ["own"] * 2
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []
