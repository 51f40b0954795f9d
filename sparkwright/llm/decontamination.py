"""Benchmark decontamination by a prefix-filtered join of word windows.

Every run of ``window`` words in a benchmark item is a shingle that must not
stand in the corpus. For a document to contain a shingle it must contain all
its words, so it is enough to look up one of them: words are ordered by how many
documents hold them, and the rarest word of each shingle is its join prefix.
Where a document has such a word, its place and the word's place in the shingle
fix where the window would start; windows that don't fit between the text's
first and last word are passed over, and the others are compared word by word.

Tasks cut the items into shingles and find their prefixes. The finished index is
sent to the tasks that scan the documents in blocks of bounded size, so the
documents themselves are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.text import column, unused_name, utf8, words
from sparkwright.session import materialize
from sparkwright.sources.tables import load

MARKS = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, items: array<string>>"

# Words are counted in this many slots, so that counts take the same room for any vocabulary.
SLOTS = 1 << 18

# Rarest word of a shingle -> (its place there, words in the shingle) -> shingle -> items that hold it.
Index = dict[bytes, dict[tuple[int, int], dict[bytes, list[str]]]]


def _slots(tokens: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens)) % SLOTS


def document_frequencies(docs: DataFrame, wanted: np.ndarray | None = None) -> np.ndarray:
    """In how many texts of ``docs`` a word of each slot stands; all texts are read.

    With ``wanted``, a truth value for each slot, the others are left at zero.

    Words that share a slot look more frequent than they are. That can only make
    a prefix less selective; it never loses a match.
    """
    mask = docs.sparkSession.sparkContext.broadcast(np.ones(SLOTS, bool) if wanted is None else wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                seen[_slots(set(words(text or b"")))] += 1
        used = np.flatnonzero(seen * mask.value)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["slot", "n"])

    counted = (docs.select("text").mapInArrow(count, "slot long, n long")
                   .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return frequency


def word_frequencies(docs: DataFrame, vocabulary: Collection[bytes]) -> Counter:
    """``document_frequencies`` of the words of ``vocabulary``, by word."""
    at = _slots(vocabulary)
    wanted = np.zeros(SLOTS, bool)
    wanted[at] = True
    return Counter(dict(zip(vocabulary, document_frequencies(docs, wanted)[at].tolist())))


def prefixed_shingles(benchmark: DataFrame, window: int, frequency: np.ndarray) -> DataFrame:
    """``word, place, n_words, shingle, item``: every shingle of every item once, with its rarest word.

    An item with fewer words than a window is one shingle.
    """
    known = benchmark.sparkSession.sparkContext.broadcast(frequency)
    names = ["word", "place", "n_words", "shingle", "item"]
    types = [pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                tokens = words(text or b"")
                order = list(zip(known.value[_slots(tokens)].tolist(), tokens))
                found = []
                for start in range(max(1, len(tokens) - window + 1) if tokens else 0):
                    shingle = tokens[start:start + window]
                    place = min(range(len(shingle)), key=lambda i: order[start + i])
                    found.append((shingle[place], place, len(shingle), b" ".join(shingle), item))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return (benchmark.select(F.col("item_id").cast("string"), "text")
                     .mapInArrow(cut, "word binary, place int, n_words int, shingle binary, item string").distinct())


def index_blocks(shingles: DataFrame, block_chars: int) -> Iterator[Index]:
    """The index in blocks of about ``block_chars`` characters; a shingle of many items may be in several."""
    size = shingles.agg(F.sum(F.length("shingle") + F.coalesce(F.length("item"), F.lit(0)))).first()[0] or 0
    blocks = -(-size // block_chars)
    for block in range(blocks):
        index: Index = {}
        own = shingles.where(F.pmod(F.xxhash64("shingle", "item"), F.lit(blocks)) == block)
        for word, place, n_words, shingle, item in own.collect():
            same = index.setdefault(bytes(word), {}).setdefault((place, n_words), {})
            same.setdefault(bytes(shingle), []).extend([] if item is None else [item])
        yield index


def find_windows(tokens: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged word spans of all shingles that occur in ``tokens``, and their items."""
    hits, items = [], set()
    for at, token in enumerate(tokens):
        if token in index:
            for (place, n_words), shingles in index[token].items():
                start, end = at - place, at - place + n_words
                if start >= 0 and end <= len(tokens):
                    ids = shingles.get(b" ".join(tokens[start:end]))
                    if ids is not None:
                        hits.append((start, end))
                        items.update(ids)
    return merge_spans(hits), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_chars: int = 32_000_000, out: str = "marks") -> DataFrame:
    """``docs`` with a struct column ``out`` on the ``benchmark(item_id, text)`` windows found.

    Its fields are ``n_words``, ``n_hit`` (words inside a window), ``spans`` (their
    merged word ranges) and ``items`` (ids of the items, sorted as text). Null and
    blank texts have no words. An item without an id marks words but isn't
    listed; repeated items count once. All rows stay, repeated ones with equal
    marks, and a column already named ``out`` is replaced. Without items nothing
    is marked.
    """
    spark = docs.sparkSession
    marked = docs.withColumn(out, F.lit(None).cast(MARKS))
    frequency = document_frequencies(docs, wanted=document_frequencies(benchmark) > 0)
    # Stored, since every block reads them again.
    shingles = materialize(prefixed_shingles(benchmark, window, frequency), "benchmark-shingles")
    blocks = index_blocks(shingles, block_chars)
    block = next(blocks, {})
    while True:
        index = spark.sparkContext.broadcast(block)

        @F.arrow_udf(MARKS)
        def find(text: pa.Array, before: pa.Array) -> pa.Array:
            found = []
            for data, old in zip(utf8(text), before.to_pylist()):
                tokens = words(data or b"")
                spans, items = find_windows(tokens, index.value)
                if old:
                    spans = merge_spans(spans + [(s["start"], s["end"]) for s in old["spans"]])
                    items.update(old["items"])
                found.append({"n_words": len(tokens), "n_hit": sum(b - a for a, b in spans),
                              "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
            return pa.array(found, before.type)

        marked = marked.withColumn(out, find.asNondeterministic()("text", out))
        block = next(blocks, None)
        if block is None:
            return marked
        # One block of the benchmark is in memory at a time.
        marked = materialize(marked, "marked-documents")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with their columns."""
    marks = unused_name(docs, "_marks")
    marked = mark_contamination(docs, benchmark, window, out=marks)
    return marked.where(F.col(marks)["n_hit"] == 0).select(*map(column, docs.columns))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and of which items.

    ``items_sha256`` is the digest of the comma-joined item ids, so runs can be
    compared without carrying the lists.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, load(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "marks.n_words", "marks.n_hit", F.size("marks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"),
        (F.col("marks.n_hit") > 0).alias("contaminated"), F.col("marks.items").alias("items"))
