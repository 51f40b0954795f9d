"""Language identification with bit-sliced Bloom filters over byte n-grams.

Every language has a Bloom filter of its frequent n-grams. The filters are
stored by slot, not by language: a slot holds a bit for each language, in as many
64-bit words as that takes. The conjunction of an n-gram's few slots is then a mask of all
languages that contain it, found in one look-up however many languages there
are. A text's n-grams are counted per language; the share that false positives
add, known from how full each filter is, is taken off, and the language with the
most n-grams left is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.quality import held_out
from sparkwright.llm.text import utf8
from sparkwright.sources.tables import load

UNDETERMINED = "und"
# Lower-cases A-Z and makes every other ASCII character that is no letter a space.
_FOLD = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalpha() else b if b >= 0x80 else 0x20 for b in range(256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def fold(text: bytes) -> bytes:
    """Lower-cased words, each with one space before and after it."""
    return b" " + b" ".join(text.translate(_FOLD).split()) + b" "


def ngrams(text: bytes, n: int) -> np.ndarray:
    """Every run of ``n`` bytes (up to 8) of the folded text as an integer."""
    return _runs(fold(text), n)


def _runs(folded: bytes, n: int) -> np.ndarray:
    octets = np.frombuffer(folded, np.uint8).astype(np.uint64)
    size = len(octets) - n + 1
    grams = np.zeros(max(size, 0), np.uint64)
    for i in range(n if size > 0 else 0):
        grams = grams << np.uint64(8) | octets[i:i + size]
    return grams


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits such as ² and ½ are none."""
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[i, k // 64]`` has bit ``k % 64`` set if the filter of ``languages[k]`` has its bit ``i`` set."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    n: int

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """A bit mask of the languages that contain each n-gram, in words like those of a slot."""
        return np.bitwise_and.reduce([self.slots[i] for i in slots_of(grams, len(self.slots))])

    def decide(self, text: bytes, step: int = 1 << 20) -> tuple[str, float]:
        """The likeliest language, and its share of the corrected counts of all languages.

        Equal counts go to the language that comes first in the alphabet.
        """
        total, seen, folded = 0, np.zeros(len(self.languages)), fold(text)
        # Parts overlap by less than an n-gram, so each one is counted once, wherever a long text is cut.
        for at in range(0, len(folded), step):
            grams = _runs(folded[at:at + step + self.n - 1], self.n)
            total += len(grams)
            # With more words to a mask, fewer masks are held at once.
            some = max(step // self.slots.shape[1], 1)
            for part in range(0, len(grams), some):
                seen += _count_bits(self.languages_of(grams[part:part + some]), len(self.languages))
        # Of the n-grams not in a language, this share shows up in its filter anyway.
        true = np.maximum((seen - total * self.false_positives) / (1 - self.false_positives), 0) + 1e-9
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum())


def _count_bits(masks: np.ndarray, n: int) -> np.ndarray:
    """How many rows of ``masks`` have each of the first ``n`` bits set."""
    return np.array([np.count_nonzero(masks[:, k // 64] & np.uint64(1 << k % 64)) for k in range(n)])


def slots_of(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each n-gram, one array per hash function; ``size`` is a power of two."""
    shift = np.uint64(64 - (size.bit_length() - 1))
    return [(grams ^ grams >> np.uint64(29)) * m >> shift for m in _MIX]


def teaching_rows(docs: DataFrame) -> DataFrame:
    """The rows that a language can be learned from."""
    return docs.where(~held_out()).where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")


def fit(docs: DataFrame, n: int = 4, sample_rows: int = 4000, min_share: float = 2e-5,
        slots: int = 1 << 20) -> LanguageFilters:
    """Learn the n-grams of every language in ``docs(doc_id, text, lang)``.

    Rows that are held out or lack an id, a text or a language teach nothing.
    About ``sample_rows`` documents of each language are read, drawn by a hash of
    their ids; an n-gram belongs to a language if it makes up at least
    ``min_share`` of the n-grams there. There may be any number of languages; the
    filters take 8 bytes a slot for every 64 of them.
    """
    usable = teaching_rows(docs)
    limits = {r.lang: sample_rows / r.n for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(limits)
    if not languages:
        raise ValueError("no row to learn a language from")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                grams, seen = np.unique(ngrams(text, n), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(seen)],
                    ["lang", "gram", "n"])

    spark = docs.sparkSession
    limit = F.broadcast(spark.createDataFrame(list(limits.items()), "lang string, draws double"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    counts = (usable.join(limit, "lang").where(draw < F.col("draws")).select("lang", "text")
                    .mapInArrow(count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    floors = [(lang, k, totals[lang] * min_share) for k, lang in enumerate(languages) if lang in totals]
    floor = F.broadcast(spark.createDataFrame(floors, "lang string, k int, floor double"))
    # At most 1 / min_share n-grams of a language pass, so this stays small.
    frequent = counts.join(floor, "lang").where("n >= floor").select("k", "gram").toArrow()
    which, grams = frequent["k"].to_numpy(), frequent["gram"].to_numpy().view(np.uint64)
    table = np.zeros((slots, -(-len(languages) // 64)), np.uint64)
    for at in slots_of(grams, slots):
        np.bitwise_or.at(table, (at, which // 64), np.uint64(1) << (which % 64).astype(np.uint64))
    full = _count_bits(table, len(languages)) / slots
    return LanguageFilters(languages, table, full ** len(_MIX), n)


def identify(docs: DataFrame, filters: LanguageFilters, out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out`` of the ``lang`` found and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    get equal results, and a column already named ``out`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang: string, score: double>")
    def find(text: pa.Array) -> pa.Array:
        found = [known.value.decide(t.encode()) if has_letter(t) else (UNDETERMINED, 0.0) for t in text.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return docs.withColumn(out, find.asNondeterministic()("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out.

    Where these name no language, or there are none, every document is undetermined.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    if teaching_rows(docs).isEmpty():
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        found = docs.withColumn("language", unknown)
    else:
        found = identify(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score")
