"""Quality rules that people can read, learned from labelled documents.

Every text is measured once: words, symbols, repeated lines and phrases, capitals.
From these statistics a decision list is learned by sequential covering. A rule is
a conjunction of thresholds that is grown until it covers no good document of the
growing rows, then cut back to the part that does best on rows it hasn't seen.
What it covers is set aside, and the next rule is learned from the rest.

The list becomes one conditional expression that Spark evaluates, and the rule
that rejects a document is reported as text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.quality import held_out
from sparkwright.llm.text import utf8
from sparkwright.operators.relational import lookup
from sparkwright.sources.tables import load

_SPACE = b" \t\n\r\x0b\x0c"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a character in UTF-8, all but the first
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(0x41, 0x5B))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_calls"]
MEASURES = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

# What rules are made of: each a number for every document, with or without words.
STATISTICS = {
    "words": "n_words",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_calls / greatest(n_words, 1)",
}


def repeated_words(tokens: list[bytes], width: int = 3) -> int:
    """Words inside any run of ``width`` words that stands in the text twice or more, its first place included."""
    runs = list(zip(*(tokens[i:] for i in range(width))))
    if len(set(runs)) == len(runs):
        return 0
    seen, n, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            n += at + width - max(at, end)
            end = at + width
    return n


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; a null text has no words."""
    text = text or b""
    tokens = text.split()
    count = lambda kind: len(text) - len(text.translate(None, kind))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(tokens), len(text.translate(None, _SPACE + _LATER_BYTES)), count(_SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_words(tokens), count(_CAPITALS), text.count(b"!"))


@F.arrow_udf(MEASURES)
def _measure(text: pa.Array) -> pa.Array:
    rows = [measure_text(t) for t in utf8(text)]
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def measure(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the ``COUNTS`` of ``text``; repeated rows are measured alike."""
    return docs.select(*keep, _measure.asNondeterministic()("text").alias("_counts")).select("*", "_counts.*").drop("_counts")


@dataclass(frozen=True)
class Condition:
    """``statistic`` above ``threshold``, or else at most as large."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, table: np.ndarray) -> np.ndarray:
        values = table[:, list(STATISTICS).index(self.statistic)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order they are tried; a document that none covers is kept."""

    rules: list[list[Condition]]

    def rejected_by(self) -> Column:
        """The first rule that covers a measured document, as text, or null."""
        verdict = F.when(F.lit(False), "")
        for rule in self.rules:
            covers = F.lit(True)
            for condition in rule:
                covers &= condition.column()
            verdict = verdict.when(covers, " and ".join(map(str, rule)))
        return verdict


def _covered(rule: list[Condition], table: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), bool)


def _best_condition(table: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The condition with the highest information gain for the bad rows (FOIL's), if any gains."""
    best, top = None, 1e-9
    before = np.log2(bad.mean())
    for at, name in enumerate(STATISTICS):
        order = np.argsort(table[:, at])
        values = table[order, at]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        below, n_below = np.cumsum(bad[order])[cuts], cuts + 1
        for above, hit, n in ((False, below, n_below), (True, bad.sum() - below, len(bad) - n_below)):
            gain = hit * (np.log2(np.maximum(hit, 1e-9) / n) - before)
            if len(gain) and gain.max() > top:
                cut = cuts[gain.argmax()]
                best, top = Condition(name, above, float(values[cut] + values[cut + 1]) / 2), gain.max()
    return best


def _grow(table: np.ndarray, bad: np.ndarray) -> list[Condition]:
    rule = []
    while not bad.all() and (condition := _best_condition(table, bad)):
        rule.append(condition)
        inside = condition.holds(table)
        table, bad = table[inside], bad[inside]
    return rule


def _worth(rule: list[Condition], table: np.ndarray, bad: np.ndarray) -> float:
    """Bad less good rows, as a share of those covered."""
    hit = bad[_covered(rule, table)]
    return 2 * hit.mean() - 1 if len(hit) else -1.0


def learn_rules(table: np.ndarray, bad: np.ndarray, min_precision: float = 0.9) -> DecisionList:
    """Cover the ``bad`` rows of ``table``, whose columns are the ``STATISTICS``, rule by rule.

    Every third row is kept out of growing and decides how much of a rule stays. The
    list ends when a rule's share of bad rows among these falls below ``min_precision``.
    Without bad or without good rows there is nothing to tell apart, and no rule.
    """
    rules: list[list[Condition]] = []
    check = np.arange(len(bad)) % 3 == 2
    while bad[~check].any() and not bad[~check].all():
        rule = _grow(table[~check], bad[~check])
        parts = [rule[:i] for i in range(1, len(rule) + 1)]
        rule = max(parts, key=lambda part: _worth(part, table[check], bad[check]), default=[])
        if not rule or _worth(rule, table[check], bad[check]) < 2 * min_precision - 1:
            break
        rules.append(rule)
        rest = ~_covered(rule, table)
        table, bad, check = table[rest], bad[rest], check[rest]
    return DecisionList(rules)


def base_failure(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a measured document is too short, or mostly repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000) -> DecisionList:
    """Learn from documents whose ``labels.quality`` is 0 (bad) or 1, and that are not held out.

    At most about ``sample_rows`` labelled documents are measured, drawn by a hash of
    their ids. Those that fail the base rules teach nothing, since these decide on
    them. Labels of one kind only, or none, give an empty list, which keeps everything.
    """
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out()).select("doc_id", "quality")
    share = sample_rows / max(usable.count(), 1)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("rules")), F.lit(1 << 30)) < share * (1 << 30))
    # The few labels go to the documents, whose texts stay where they are.
    known = measure(lookup(docs.select("doc_id", "text"), drawn, "doc_id", "inner"), "doc_id", "quality").where(~base_failure())
    rows = known.select("doc_id", "quality", *[F.expr(e).cast("double").alias(s) for s, e in STATISTICS.items()]).toPandas()
    # In an order of their own, so that a rerun learns the same rules.
    rows = rows.sort_values(["doc_id", "quality", *STATISTICS])
    return learn_rules(rows[list(STATISTICS)].to_numpy(float), (rows["quality"] == 0).to_numpy())


def judge(measured: DataFrame, rules: DecisionList) -> DataFrame:
    """``measured`` documents with ``base_failed``, ``kept`` and ``rejected_by``, the learned rule that drops one."""
    return (measured.withColumn("base_failed", base_failure())
                    .withColumn("rejected_by", F.when(~F.col("base_failed"), rules.rejected_by()))
                    .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say which ones the base rules and the learned rules keep.

    Null and empty texts have no words and fail the base rules.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(measure(docs, "doc_id"), fit(docs, load(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")
