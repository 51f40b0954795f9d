"""Language identification: held-out accuracy, exact filter look-ups, and odd rows."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from sparkwright.llm.language import LanguageFilters, document_languages, fit, has_letter, identify, ngrams, slots_of
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, score int"


def test_held_out_accuracy(spark):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, data_dir("sf0.1")).collect()
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]) > 0.99


def test_masks_name_every_language_that_holds_an_ngram():
    rng = np.random.default_rng(2)
    own = [rng.integers(0, 1 << 32, 500).astype(np.uint64) for _ in range(40)]
    slots = np.zeros(1 << 16, np.uint64)
    for k, grams in enumerate(own):
        for at in slots_of(grams, len(slots)):
            slots[at] |= np.uint64(1 << k)
    filters = LanguageFilters([str(k) for k in range(40)], slots, np.zeros(40), 4)
    for k, grams in enumerate(own):
        assert (filters.languages_of(grams) >> np.uint64(k) & np.uint64(1)).all()
    others = filters.languages_of(rng.integers(1 << 33, 1 << 34, 5000).astype(np.uint64))
    assert np.bitwise_count(others).mean() < 0.01


def test_ngrams_ignore_case_and_marks():
    assert ngrams(b"Ab, c!", 3).tolist() == [int.from_bytes(g, "big") for g in (b" ab", b"ab ", b"b c", b" c ")]
    assert ngrams(b"", 4).tolist() == []
    assert [has_letter(t) for t in (None, "", "12_ 3!", "½ 5²", "é", "中", "a1")] == [False] * 4 + [True] * 3


def test_odd_rows(spark):
    rows = [(i, ["the cat and the dog", "der Hund und die Katze"][i % 2] + f" {i}", ["en", "de"][i % 2], 0) for i in range(60)]
    odd = [(None, "the dog", "en", 0), (70, None, "de", 0), (71, "123 -", None, 0), (71, "123 -", None, 0), (72, "der Hund " * 200_000, None, 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    filters = fit(docs)
    got = [(r.doc_id, r.language.lang) for r in identify(docs, filters).collect()]
    assert sorted(got, key=str) == sorted([(r[0], r[2]) for r in rows] + [(None, "en"), (70, "und"), (71, "und"), (71, "und"), (72, "de")], key=str)
    assert identify(docs.limit(0), filters).collect() == []
    with pytest.raises(ValueError):
        fit(docs.where("lang IS NULL"))


def test_more_languages_than_a_machine_word_has_bits(spark):
    # Made-up languages, each with words of its own.
    rng = np.random.default_rng(5)
    say = {f"x{k:03}": ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(20)] for k in range(150)}
    rows = [(i, " ".join(rng.permutation(own)), lang, 0) for i, (lang, own) in enumerate(list(say.items()) * 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    filters = fit(docs)
    assert filters.languages == sorted(say)
    assert all(r.language.lang == r.lang for r in identify(docs, filters).collect())


def test_a_long_text_is_judged_alike_however_it_is_cut():
    rng = np.random.default_rng(5)
    slots = rng.integers(0, 4, (1 << 12, 1)).astype(np.uint64)
    filters = LanguageFilters(["a", "b"], slots, np.array([0.1, 0.1]), 4)
    text = " ".join("".join(rng.choice(list("abcdeé -"), 9)) for _ in range(400)).encode()
    assert len({filters.decide(text, step) for step in (7, 64, 1000, 1 << 20)}) == 1


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_languages(spark, str(tmp_path)).collect() == []


def test_decisions_match_counts_over_plain_sets(spark):
    # Made-up languages that share half of their words.
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9)))
    common = [word() for _ in range(40)]
    say = {lang: common + [word() for _ in range(40)] for lang in ("aa", "bb", "cc")}
    text = lambda lang: " ".join(rng.choice(say[lang], rng.integers(1, 50)))
    rows = [(i, text(lang), lang, 0) for i, lang in enumerate(list(say) * 100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = {lang: Counter() for lang in say}
    for i, t, lang, _ in rows:
        if zlib.crc32(str(i).encode()) % 3 != 1:
            counts[lang].update(ngrams(t.encode(), 4).tolist())
    own = {lang: {g for g, n in c.items() if n >= 1e-3 * c.total()} for lang, c in counts.items()}
    for r in identify(docs, fit(docs, min_share=1e-3)).collect():
        held = {lang: sum(g in grams for g in ngrams(r.text.encode(), 4).tolist()) for lang, grams in own.items()}
        best = max(held.values())
        # A filter may hold a few n-grams too many, which can only turn a near tie.
        assert held[r.language.lang] >= best - 2, r.text
        assert abs(r.language.score - held[r.language.lang] / max(sum(held.values()), 1)) < 0.05 or best < 20
