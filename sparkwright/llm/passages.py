"""Passages that stand in several documents, found with a sparse suffix array.

A suffix array over all words of a corpus is too large, so only the suffixes that
begin at minimisers are kept: places whose few first words have the smallest hash
within ``reach`` words. Equal passages choose equal places. The suffixes are
sorted by their first words across the cluster, and each is compared with its
neighbours. Where two documents agree from a place on for ``min_words``, the
passage is found; where they agree for less, the match is extended to the left
and right by comparing every window of ``min_words`` around the place.

The result is every word covered by any run of ``min_words`` words that another
document has too. Words are compared by 64-bit hashes, of single words and of
whole runs.

Of each run, the copy in the first document stays; the others can be cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.decontamination import merge_spans
from sparkwright.llm.text import column, unused_name, utf8
from sparkwright.session import materialize
from sparkwright.sources.tables import load

GRAM = 5  # words that a minimiser is chosen by
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64


class WordHashes:
    """Hashes of any run of words of a text, each in constant time."""

    def __init__(self, text: bytes | None):
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in (text or b"").split()], np.uint64)
        power = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(hashes), base, np.uint64)])
        self.sums = np.r_[np.uint64(0), np.add.accumulate(hashes * power(_BASE)[:-1])]
        self.shift = power(pow(_BASE, -1, 1 << 64))

    def __len__(self) -> int:
        return len(self.sums) - 1

    def runs(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the ``n`` words from each of ``starts``."""
        return (self.sums[starts + n] - self.sums[starts]) * self.shift[starts]

    def minimisers(self, gram: int, reach: int) -> np.ndarray:
        """Places with the smallest hash of ``gram`` words among ``reach + 1`` in a row."""
        grams = self.runs(np.arange(max(len(self) - gram + 1, 0)), gram)
        grams = (grams ^ grams >> np.uint64(31)) * np.uint64(_BASE)
        if len(grams) <= reach:
            return np.zeros(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(grams, reach + 1)
        return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _document() -> list:
    """A document's key and its text. The key's hash covers both, so repeated ids stay apart."""
    return [F.struct("doc_id", F.xxhash64("doc_id", "text").alias("hash")).alias("doc"), "text"]


def sparse_suffixes(docs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """The suffixes at minimisers: ``doc``, ``pos``, the ``gap`` to the place before, hashes of
    the first words (``head``) and of the first ``min_words`` (``whole``, null near the end)."""
    head = min_words - reach

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(utf8(batch.column(1))):
                if text is None or len(hashes := WordHashes(text)) < min_words:
                    continue
                at = hashes.minimisers(GRAM, reach)
                gap = np.diff(at, prepend=-1)
                at, gap = at[at + head <= len(hashes)], gap[at + head <= len(hashes)]
                long = at + min_words <= len(hashes)
                found.append((np.full(len(at), row), at, gap, hashes.runs(at, head),
                              hashes.runs(np.where(long, at, 0), min_words), ~long))
            if found:
                row, at, gap, heads, wholes, short = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(gap.astype(np.int32)),
                     pa.array(heads.view(np.int64)), pa.array(wholes.view(np.int64), mask=short)],
                    ["doc", "pos", "gap", "head", "whole"])

    return docs.select(*_document()).mapInArrow(
        run, "doc struct<doc_id: long, hash: long>, pos int, gap int, head long, whole long")


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose ``head`` another document has, in sorted order.

    ``found`` tells that it shares ``min_words`` words with a neighbour. Every batch of
    sorted rows is compared by itself: at its ends, where neighbours may be
    missing, a suffix is kept, and is left to the extension if none is found.
    """
    order = ["head", "whole", "doc", "pos"]

    def several(keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, whether rows with equal keys have other documents; and the key's group."""
        new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]
        group = np.cumsum(new) - 1
        differ = np.r_[False, (doc[1:] != doc[:-1]) & ~new[1:]]
        return np.bincount(group, differ)[group] > 0, group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            head, doc = batch["head"].to_numpy(), batch["doc"].field("hash").to_numpy()
            whole = batch["whole"].fill_null(0).to_numpy()
            shared, group = several([head], doc)
            found = several([head, whole], doc)[0] & batch["whole"].is_valid().to_numpy(False)
            keep = np.flatnonzero(shared | (group == 0) | (group == group[-1]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(keep)) for c in ("doc", "pos", "gap", "head", "whole")), pa.array(found[keep])],
                ["doc", "pos", "gap", "head", "whole", "found"])

    return (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(run, "doc struct<doc_id: long, hash: long>, pos int, gap int, head long, whole long, found boolean"))


def extend_matches(docs: DataFrame, shared: DataFrame, min_words: int, reach: int) -> DataFrame:
    """The windows ``(doc, pos, whole)`` at the ends of matches, which other documents may have.

    A place needs no extension if the places found before it reach ``reach`` words
    back without a hole. Of the others, all documents with an equal suffix take
    part.
    """
    along = Window.partitionBy("doc").orderBy("pos")
    hole = ~F.col("found") | ~F.coalesce(F.lag("found").over(along), F.lit(False)) | (F.lag("pos").over(along) != F.col("pos") - F.col("gap"))
    runs = shared.withColumn("run", F.sum(hole.cast("int")).over(along))
    begin = F.min("pos").over(Window.partitionBy("doc", "run"))
    ends = runs.where(F.col("found")).withColumn("begin", begin).where(F.col("pos") - F.col("begin") < reach)
    # Stored, so that a suffix with very many documents can be split over tasks in the join.
    open_heads = materialize(shared.where(~F.col("found")).select("head").unionByName(ends.select("head")).distinct(), "open-heads")
    places = (shared.join(open_heads, "head", "left_semi").groupBy("doc").agg(F.collect_list("pos").alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, at) in enumerate(zip(utf8(batch.column(1)), batch.column(2).to_pylist())):
                hashes = WordHashes(text)
                starts = np.unique(np.subtract.outer(np.array(at), np.arange(reach + 1)))
                starts = starts[(starts >= 0) & (starts + min_words <= len(hashes))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(starts), row))), pa.array(starts.astype(np.int32)),
                     pa.array(hashes.runs(starts, min_words).view(np.int64))], ["doc", "pos", "whole"])

    texts = docs.select(*_document()).join(places, "doc").select("doc", "text", "places")
    return texts.mapInArrow(run, "doc struct<doc_id: long, hash: long>, pos int, whole long")


def repeated_windows(docs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Windows of ``min_words`` words that several documents have: ``doc``, ``pos``, and ``kept`` in the first of them.

    Together they cover all words that any such window covers.
    """
    shared = materialize(compare_neighbours(materialize(sparse_suffixes(docs, min_words, reach), "suffixes")), "shared-suffixes")
    windows = materialize(shared.where("found").select("doc", "pos", "whole")
                                .unionByName(extend_matches(docs, shared, min_words, reach)), "windows")
    # Stored, so that a window with very many documents can be split over tasks in the join.
    equal = materialize(windows.groupBy("whole").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                               .where("first.hash <> last.hash").select("whole", "first"), "equal-windows")
    return windows.join(equal, "whole").select("doc", "pos", (F.col("doc.hash") == F.col("first.hash")).alias("kept"))


def without_spans(spans: list[tuple[int, int]], stay: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of ``spans`` outside of ``stay``; both are in order and don't overlap."""
    left, k = [], 0
    for start, end in spans:
        while k and stay[k - 1][1] > start:
            k -= 1
        while k < len(stay) and stay[k][0] < end:
            if stay[k][0] > start:
                left.append((start, stay[k][0]))
            start = max(start, stay[k][1])
            k += 1
        if start < end:
            left.append((start, end))
    return left


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _passages(docs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """One row per document with repeated passages: ``doc``, and ``spans(start, end, cuts)``."""
    if not 0 < reach <= min_words - GRAM:
        raise ValueError(f"reach must lie between 1 and {min_words - GRAM}")

    @F.arrow_udf("array<struct<start: long, end: long, cuts: array<struct<start: long, end: long>>>>")
    def spans(kept: pa.Array, other: pa.Array) -> pa.Array:
        rows = []
        for stay, go in zip(kept.to_pylist(), other.to_pylist()):
            stay, go = (merge_spans([(s, s + min_words) for s in starts]) for starts in (stay, go))
            cuts = without_spans(go, stay)
            rows.append([])
            for a, b in merge_spans(stay + go):
                own = []
                while cuts and cuts[0][0] < b:
                    own.append(dict(zip(("start", "end"), cuts.pop(0))))
                rows[-1].append({"start": a, "end": b, "cuts": own})
        return pa.array(rows, pa.list_(pa.struct([*_SPANS.value_type, ("cuts", _SPANS)])))

    starts = lambda kept: F.collect_set(F.when(F.col("kept") == kept, F.col("pos")))
    return (repeated_windows(docs, min_words, reach).groupBy("doc").agg(starts(True).alias("stay"), starts(False).alias("go"))
            .select("doc", spans("stay", "go").alias("spans")))


def repeated_passages(docs: DataFrame, min_words: int = 50, reach: int = 25) -> DataFrame:
    """Passages of at least ``min_words`` words that another document has too.

    One row per passage: ``doc_id``, ``start`` and ``end`` (places of its words, split at
    white space, from 0), ``n_words``, and ``cuts``: the parts whose first copy stands in
    another document, so none where the passage is to stay. Overlapping and touching
    matches are one passage; documents without any have no row. Copies within one
    document don't count, and neither do repeated rows, which are one document. Null
    and short texts have no passages; an empty table gives an empty result. ``reach``
    may be up to ``min_words - 5``; a smaller one keeps more suffixes.
    """
    return (_passages(docs, min_words, reach).select(F.col("doc.doc_id").alias("doc_id"), F.explode("spans").alias("span"))
            .select("doc_id", "span.start", "span.end", (F.col("span.end") - F.col("span.start")).alias("n_words"), "span.cuts"))


@F.arrow_udf(T.StringType())
def _cut(text: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the words in ``cuts`` and the white space after them."""
    rows = []
    for data, spans in zip(utf8(text), cuts.to_pylist()):
        if data is not None and spans:
            begins = [m.start() for m in re.finditer(rb"\S+", data)] + [len(data)]
            ends = [0, *(begins[s["end"]] for s in spans)]
            data = b"".join(data[a:b] for a, b in zip(ends, [*(begins[s["start"]] for s in spans), len(data)]))
        rows.append(data)
    return pa.array(rows, pa.binary()).cast(pa.string())


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, reach: int = 25) -> DataFrame:
    """``docs`` with every passage of ``min_words`` words or more left in one document only.

    The copy in the document with the smallest ``doc_id`` (nulls first) stays, and
    nothing is cut that doesn't stand whole in another document. Words of a passage
    that stays are never cut, also where a passage that goes overlaps it. All
    rows stay, some perhaps with an empty text, and ``n_chars`` follows the text where
    the table has it. Repeated rows are one document and are treated alike.
    """
    key, cuts = unused_name(docs, "_doc"), unused_name(docs, "_cuts")
    found = _passages(docs, min_words, reach).select(
        F.col("doc").alias(key), F.flatten(F.transform("spans", lambda s: s["cuts"])).alias(cuts)).where(F.size(cuts) > 0)
    marked = docs.withColumn(key, _document()[0]).join(found, key, "left")
    # Only texts that lose words pass through the function.
    gone = F.col(cuts).isNotNull()
    clean = marked.withColumn("text", F.coalesce(_cut(F.when(gone, F.col("text")), cuts), F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(gone, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean.select(*map(column, docs.columns))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that several rows of the ``documents`` table share."""
    return repeated_passages(load(spark, data_dir, "documents"))
