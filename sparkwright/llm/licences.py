"""Licence notices in documents, found through a positional index of rare words.

Every known notice is a template: a standard text, the key phrases that must stand
in it, and a label. The index leads from a word to the templates and places that
hold it, and keeps only each template's rarest words, by the number of documents
that hold them (the highest IDF): so many that a notice can't be missed. Each
posting of a document's word proposes where the template would start; proposals
that agree are intersected. A template counts as found where most of its words
stand in line and all of its key phrases are there.

Plain mentions of a licence by name are found separately, at every place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.decontamination import word_frequencies
from sparkwright.llm.notices import TEMPLATES
from sparkwright.llm.text import utf8, words
from sparkwright.sources.tables import load

# Names by which a licence is mentioned, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

MAX_TEMPLATE_CHARS = 64_000_000  # every task holds the templates

RESULT = ("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>, "
          "labels: array<string>, score: double>")


class LicenceIndex:
    """Where the templates' rarest words stand in them, and the names to look for.

    A template is found where a ``share`` of its words stand within ``slack`` words
    of their places. At most the rest are out of line, so of its rarest words, that
    many and ``least`` more, ``least`` or more are in line. Only those are indexed.
    """

    def __init__(self, frequency: Counter, templates=TEMPLATES, phrases=PHRASES, slack: int = 2, share: float = 0.75):
        self.slack = slack
        self.phrases = [(words(p.encode()), label) for p, label in phrases.items()]
        self.templates = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for label, text, keys in templates:
            if not (own := words(text.encode())):
                continue
            need = ceil(share * len(own))
            # Long templates ask for more agreement, or chance would propose many starts.
            least = max(min(2, need), need // 5)
            rarest = sorted(range(len(own)), key=lambda at: (frequency[own[at]], at))
            for place in rarest[:len(own) - need + least]:
                self.postings[own[place]].append((len(self.templates), place))
            self.templates.append((label, own, [words(k.encode()) for k in keys], need, least))

    @staticmethod
    def vocabulary(templates=TEMPLATES) -> set[bytes]:
        return {w for _, text, _ in templates for w in words(text.encode())}

    def find(self, tokens: list[bytes]) -> dict[str, float]:
        """Labels of the templates in ``tokens`` with the best share of words in line."""
        starts: dict[int, Counter] = defaultdict(Counter)
        for at, token in enumerate(tokens):
            if token in self.postings:
                for k, place in self.postings[token]:
                    starts[k].update(range(at - place - self.slack, at - place + self.slack + 1))
        found: dict[str, float] = {}
        for k, proposed in starts.items():
            label, own, _, _, least = self.templates[k]
            for start in (s for s, agreed in proposed.items() if agreed >= least):
                if inside := self.in_line(tokens, k, start):
                    found[label] = max(found.get(label, 0.0), inside / len(own))
        return found

    def in_line(self, tokens: list[bytes], k: int, start: int) -> int:
        """How many words of template ``k`` are in line if it begins at ``start``; 0 if it isn't there."""
        _, own, keys, need, _ = self.templates[k]
        near = lambda a, b: tokens[max(0, start + a - self.slack):max(0, start + b + self.slack)]
        inside = sum(w in near(at, at + 1) for at, w in enumerate(own))
        return inside if inside >= need and all(_count(near(0, len(own)), key) for key in keys) else 0

    def mentions(self, tokens: list[bytes]) -> list[tuple[int, str]]:
        """Every place where the words of a phrase stand one after another."""
        return sorted((at, label) for phrase, label in self.phrases for at in _count(tokens, phrase))


def _count(tokens: list[bytes], phrase: list[bytes]) -> list[int]:
    """The places where ``phrase`` begins in ``tokens``."""
    found, at = [], -1
    while True:
        try:
            at = tokens.index(phrase[0], at + 1)
        except ValueError:
            return found
        if tokens[at:at + len(phrase)] == phrase:
            found.append(at)


def read_templates(table: DataFrame) -> list[tuple[str, str, list[str]]]:
    """Templates from ``table(label, text, keys)``; rows without a label or text are left out."""
    table = table.where("label is not null and text is not null")
    if (table.agg(F.sum(F.length("text"))).first()[0] or 0) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_CHARS} characters")
    return [(r.label, r.text, [k for k in r["keys"] or [] if k]) for r in table.select("label", "text", "keys").collect()]


def scan_licences(docs: DataFrame, out: str = "licence", templates: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct column ``out`` on the licences that each text names or carries.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where licences
    are mentioned by name (places in words from 0, null without any); ``labels``
    adds the notices found. ``score`` is the best share of a notice's words in
    line, at least 0.5 if a name is mentioned, 0 without either. A null text
    counts as empty. All rows stay, and a column already named ``out`` is replaced.
    ``templates(label, text, keys)`` may name other notices than the built-in ones,
    whole licence texts among them; ``keys`` are the phrases that must stand there.
    """
    notices = TEMPLATES if templates is None else read_templates(templates)
    frequency = word_frequencies(docs, LicenceIndex.vocabulary(notices))
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(frequency, notices))

    @F.arrow_udf(RESULT)
    def scan(text: pa.Array) -> pa.Array:
        rows = []
        for data in utf8(text):
            tokens = words(data or b"")
            named = index.value.mentions(tokens)
            carried = index.value.find(tokens)
            base = sorted({label for _, label in named})
            rows.append({"n_words": len(tokens), "n_base": len(named), "first_word": named[0][0] if named else None,
                         "last_word": named[-1][0] if named else None, "base_labels": base,
                         "labels": sorted({*base, *carried}), "score": max([0.5 if named else 0.0, *carried.values()])})
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pa.array(rows, pa.struct(list(zip(names, kinds))))

    return docs.withColumn(out, scan.asNondeterministic()("text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions and notices in the ``documents`` table, labels joined by commas."""
    found = scan_licences(load(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[f"licence.{c}" for c in ("n_words", "n_base", "first_word", "last_word")],
        F.array_join("licence.base_labels", ",").alias("base_labels"),
        F.array_join("licence.labels", ",").alias("labels"), "licence.score")
