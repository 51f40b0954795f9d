"""Quality rules: counts against plain definitions, learned thresholds, held-out accuracy, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm.quality import held_out
from sparkwright.llm.rules import STATISTICS, document_verdicts, fit, judge, learn_rules, measure, measure_text
from tests.conftest import data_dir


def plain_counts(text: str) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tokens[i:i + 3] for i in range(len(tokens) - 2)]
    hit = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = text.split("\n")
    repeats = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(hit)


def test_counts_match_plain_definitions():
    rng = random.Random(8)
    texts = ["", " \n\t\n", "a", "a a a a", "é ü # |\n\n é ü # |\nx", "a b c a b c", "a b c d a b c"]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "<", "\x0b", " "], k=rng.randint(5, 120))) for _ in range(300)]
    for text in texts:
        n_words, chars, symbols, _, repeats, repeated, *_ = measure_text(text.encode())
        assert (n_words, chars, symbols, repeats, repeated) == plain_counts(text), repr(text)


def test_planted_rules_are_found():
    rng = np.random.default_rng(3)
    table = rng.random((3000, len(STATISTICS)))
    first, second = table[:, 2] > 0.8, (table[:, 4] <= 0.3) & (table[:, 6] > 0.5)
    found = learn_rules(table, first | second).rules
    for rule in found:
        assert {c.statistic for c in rule} <= {"symbols_per_word", "repeated_line_share", "capital_share"}
    covered = np.any([np.all([c.holds(table) for c in rule], axis=0) for rule in found], axis=0)
    assert np.mean(covered == (first | second)) > 0.98
    assert learn_rules(table, np.zeros(3000, bool)).rules == learn_rules(table, np.ones(3000, bool)).rules == []
    assert learn_rules(table[:0], np.zeros(0, bool)).rules == []


def test_held_out_documents_are_judged_as_labelled(spark):
    path = data_dir("sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    unseen = document_verdicts(spark, path).where(~F.col("base_failed")).where(held_out()).join(labels, "doc_id")
    shares = {r.quality: r.kept for r in unseen.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_odd_rows_get_a_verdict(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(None, None, "x"), (1, "", "x"), (2, prose, "x"), (2, prose, "x"), (3, "same again " * 60, "x"), (4, prose * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    nothing = spark.createDataFrame([(None, 1), (2, None)], "doc_id long, quality int")
    rules = fit(docs, nothing)
    assert rules.rules == []
    got = [(r.doc_id, r.base_failed, r.kept) for r in judge(measure(docs, "doc_id"), rules).collect()]
    assert got == [(None, True, False), (1, True, False), (2, False, True), (2, False, True), (3, True, False), (4, True, False)]
    assert judge(measure(docs.limit(0), "doc_id"), fit(docs.limit(0), nothing)).collect() == []
