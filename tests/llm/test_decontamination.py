"""Benchmark windows found in documents against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sparkwright.llm.decontamination import (contamination_report, mark_contamination, remove_contaminated,
                                             word_frequencies)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, marks int, item_id string"


def plain_words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_marks(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, list[str]]:
    tokens, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for i in range(len(tokens) - len(part) + 1):
                if tokens[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found |= {str(item)} - {"None"}
    return len(tokens), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [16_000_000, 200])
def test_matches_plain_search(spark, block_chars):
    rng = random.Random(7)
    vocabulary = ["The", "the", "of", "a", "to", "é", "42", "don't", *(f"w{i}" for i in range(30))]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)]
    items += [(3, items[3][1]), (None, say(12)), (50, None), (51, " - "), (52, items[4][1])]
    texts = [None, "", "...", say(400)]
    for _, text in items:
        tokens = (text or "").split()
        texts += [f"{say(5)} {text} {say(5)}", (text or "").upper().replace(" ", " -\n "),
                  " ".join(tokens[2:]), " ".join(tokens[:11]), f"{text} {text}"]
    texts.append(texts[4])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.marks for r in mark_contamination(docs, bench, block_chars=block_chars).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == plain_marks(text, items), text
        assert got[i].n_hit == sum(s.end - s.start for s in got[i].spans)
    clean = {r.doc_id for r in remove_contaminated(docs, bench).collect()}
    assert clean == {i for i, m in got.items() if m.n_hit == 0}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", 1, "x"), (None, "a b c", 1, "x")], DOCS)
    bench = spark.createDataFrame([(1, "B c")], "item_id long, text string")
    assert [m.marks.n_hit for m in mark_contamination(docs, bench).collect()] == [2, 2]
    assert [m.marks.n_hit for m in mark_contamination(docs, bench.limit(0)).collect()] == [0, 0]
    assert mark_contamination(docs.limit(0), bench).collect() == []


def test_report_digests_follow_the_item_lists(spark):
    rows = contamination_report(spark, data_dir("odd")).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    for r in rows:
        assert r.items_sha256 == hashlib.sha256(",".join(r["items"]).encode()).hexdigest()
        assert r.n_items == len(r["items"]) and r.contaminated == (r.n_hit > 0)


def test_documents_are_counted_for_each_word_asked_for(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(["Free free software", "software", None, "other"])], DOCS)
    assert word_frequencies(docs, {b"free", b"software", b"absent"}) == {b"free": 1, b"software": 2, b"absent": 0}
    assert word_frequencies(docs, set()) == {}
