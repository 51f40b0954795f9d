"""Licence scan: mentions against a plain search, notices with gaps and missing key phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkwright.llm.licences import PHRASES, LicenceIndex, document_licences, scan_licences
from sparkwright.llm.notices import TEMPLATES
from sparkwright.llm.text import words
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, labels string, score int"


def plain_mentions(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(tokens))
            if tokens[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return len(tokens), len(hits), min(starts, default=None), max(starts, default=None), sorted({x for _, x in hits})


def test_mentions_match_a_plain_search(spark):
    texts = [None, "", "cc by", "CC-BY CC BY cc by-sa", "The MIT License; mit\nlicense. Apache  License", "éapache license",
             "gnu general public gnu general public license", "word " * 100_000 + "MIT license", "cc cc by by"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by", "x", 1), (2, "cc by", "x", 1)]
    got = scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        x = r.licence
        assert (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) == plain_mentions(r.text), r.text
        assert set(x.base_labels) <= set(x["labels"]) and 0 <= x.score <= 1
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_notices_are_found_whole_and_with_small_changes(spark):
    rows = [(k, f"some words before it {text} and after", label, 1) for k, (label, text, _) in enumerate(TEMPLATES)]
    changed = "Permission is hereby granted, free of charge, to every person obtaining a copy of the software and " \
              "associated documentation files to deal in the Software without restriction"
    rows += [(100, changed, "mit-grant", 1), (101, changed.replace("without restriction", "with care"), "", 1),
             (102, " ".join(reversed(changed.split())), "", 1)]
    for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect():
        own = set(r.licence["labels"]) - set(r.licence.base_labels)
        assert own == {r["labels"]} - {""}, r.text
        if r.doc_id < 100:
            assert r.licence.score == 1


def test_every_licence_line_of_the_corpus_gets_a_notice_label(spark):
    rows = document_licences(spark, data_dir("sf0.01")).collect()
    named = [r for r in rows if r.base_labels]
    assert named and len(rows) == 1000
    assert sum(r["labels"] != r.base_labels for r in named) > 0.9 * len(named)


def test_a_notice_with_its_rarest_words_changed_is_found():
    text = next(t for label, t, _ in TEMPLATES if label == "gpl-notice")
    changes = {"redistribute": "copy", "modify": "change", "published": "issued"}
    # Every word but these three stands in each of the 1000 documents.
    common = Counter({w: 1000 for w in LicenceIndex.vocabulary() if w.decode() not in changes})
    for old, new in changes.items():
        text = text.replace(old, new)
    found = LicenceIndex(common).find(text.lower().replace(":", "").replace("/", " ").encode().split())
    assert 0.75 <= found["gpl-notice"] < 1


@pytest.mark.parametrize("seed", range(4))
def test_the_index_finds_what_every_alignment_finds(seed):
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(k))
    templates = [(f"t{k}", say(n), []) for k, n in enumerate([1, 2, 3, 5, 8, 13, 40, 120])]
    templates += [("key", say(20) + " must stand", ["must stand"]), ("none", " - ", [])]
    index = LicenceIndex(Counter({w: rng.randrange(100) for w in LicenceIndex.vocabulary(templates)}), templates)
    hits = 0
    for _ in range(60):
        tokens = words(" ".join([say(rng.randrange(20)), rng.choice(templates)[1], say(rng.randrange(20))]).encode())
        for _ in range(rng.randrange(len(tokens) // 3 + 1)):
            at = rng.randrange(len(tokens))
            tokens[at:at + 1] = rng.choice([[b"other"], [b"other"], [], [tokens[at], b"more"]])
        plain: dict[str, float] = {}
        for k, (label, own, *_) in enumerate(index.templates):
            best = max(index.in_line(tokens, k, s) for s in range(-len(own) - 3, len(tokens) + 4))
            if best:
                plain[label] = best / len(own)
        assert index.find(tokens) == plain
        hits += any(int(label[1:]) > 4 for label in plain if label[1:].isdigit())
    assert hits > 5


def test_templates_may_come_from_a_table(spark):
    whole = next(text for label, text, _ in TEMPLATES if label == "isc")
    table = spark.createDataFrame([("isc", whole, ["with or without fee"]), ("none", None, None), (None, "text", None),
                                   ("house", "for internal use only", None)], "label string, text string, keys array<string>")
    rows = [(1, "/* " + whole.replace("AUTHOR", "OWNER").replace("\n", "\n * ") + " */", "isc", 1),
            (2, "For internal use only.", "house", 1), (3, "Released under the MIT License", "mit", 1), (4, None, "", 1)]
    got = scan_licences(spark.createDataFrame(rows, SCHEMA), templates=table).collect()
    assert all(",".join(r.licence["labels"]) == r["labels"] for r in got) and len(got) == 4
    none = scan_licences(spark.createDataFrame(rows, SCHEMA), templates=table.limit(0)).collect()
    assert [r.licence["labels"] for r in none] == [[], [], ["mit"], []]
