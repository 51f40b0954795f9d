"""Packing documents into training sequences by power-of-two decomposition.

Each document is tokenised and cut into pieces whose lengths are powers of two:
as many pieces of the context length as fit, then one for every set bit of what
is left, the longest first. Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding; sequences of equal length
form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.text import utf8
from sparkwright.session import materialize
from sparkwright.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
_MARKS = string.punctuation.encode()
PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"


def _word_and_marks(part: bytes) -> tuple[bytes, bytes]:
    """``part`` cut before the ASCII marks at its end, where an ASCII letter or digit stands before them."""
    word = part.rstrip(_MARKS)
    if word[-1:].isalnum() and b"<|" not in part:
        return word, part[len(word):]
    return part, b""


class CachedTokenizer:
    """Token ids of texts as little-endian 32-bit integers, remembering frequent words.

    White space separates tokens for this vocabulary, so a text's ids are those
    of its parts between spaces, and a part seen before needs no second look. It
    also ignores case, so parts are remembered in lower case. ``max_words`` bounds
    the memory used, some 200 bytes a word.
    """

    def __init__(self, path: str, max_words: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes, step: int = 1 << 16) -> bytes:
        # Only the names of special tokens, such as <|endoftext|>, depend on case.
        parts = (text if b"<|" in text else text.lower()).split()
        return b"".join(self._encode(parts[i:i + step]) for i in range(0, len(parts), step))

    def _encode(self, parts: list[bytes]) -> bytes:
        if new := [p for p in set(parts) if p not in self.known]:
            if len(self.known) + len(new) > self.max_words:
                self.known.clear()
                new = list(set(parts))
            # A word and the marks after it are coded apart, so both are met more often.
            pairs = [(p, *_word_and_marks(p)) for p in new]
            unseen = list({x for _, *pair in pairs for x in pair if x not in self.known})
            coded = self.tokenizer.encode_batch_fast([x.decode() for x in unseen], add_special_tokens=False)
            for x, ids in zip(unseen, (c.ids for c in coded)):
                self.known[x] = pack(f"<{len(ids)}I", *ids)
            self.known.update((p, self.known[word] + self.known[marks]) for p, word, marks in pairs if marks)
        return b"".join([self.known[p] for p in parts])


@cache
def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedTokenizer(path)


def binary_pieces(n: int, context: int) -> list[int]:
    """Lengths that add up to ``n``: full contexts, then falling powers of two."""
    rest = n % context
    return [context] * (n // context) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def cut_documents(docs: DataFrame, tokenizer_path: str, context: int = 4096) -> DataFrame:
    """The pieces of every document, with their token ids as little-endian 32-bit integers.

    ``start`` is a piece's place among its document's ``doc_tokens`` ids, of which
    the last is the end-of-document id. A null text counts as empty and is one
    piece of that id alone. Repeated rows are cut alike; an empty table gives an
    empty result. ``context`` must be a power of two. The tokenizer file has to be
    readable at ``tokenizer_path`` on every executor.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("the context length must be a power of two")
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = tokenizer.encode(text or b"") + end
                start, n = 0, len(ids) // 4
                for length in binary_pieces(n, context):
                    rows.append((doc_id, start, length, n, ids[4 * start:4 * (start + length)]))
                    start += length
                size += len(ids)
                if size > 1 << 22:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])


def number_sequences(pieces: DataFrame, blocks: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id``: 0, 1, ... through the buckets, shortest length first.

    Pieces of one length are numbered in hash blocks, which are offset by the
    sizes of the blocks before them, so no bucket is ordered in one task.
    ``pieces`` is read twice and should be a stored table.
    """
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "start", "_row"), F.lit(blocks)).cast("int"))
    sizes = blocked.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("n"))
    # At most `blocks` rows for each power of two, whatever the corpus holds.
    before = sizes.select("length", "_block", (F.sum("n").over(Window.orderBy("length", "_block")) - F.col("n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "start", "_row"))
    return (blocked.withColumn("_local", local).join(F.broadcast(before), ["length", "_block"])
                   .withColumn("sequence_id", F.col("_before") + F.col("_local") - 1)
                   .drop("_block", "_before", "_local"))


def packed_pieces(docs: DataFrame, tokenizer_path: str, context: int = 4096, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies, and with ``with_ids`` its token ids too.

    ``ids_crc32`` is the checksum of the piece's ids, ``sequence_id`` its sequence
    and ``offset`` its place there, always 0, since a sequence is one piece. ``ids``
    are little-endian 32-bit integers; without them this is the plan of a packed corpus.
    """
    ids = ["ids"] if with_ids else []
    pieces = cut_documents(docs, tokenizer_path, context).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", F.monotonically_increasing_id().alias("_row"), *ids)
    return (number_sequences(materialize(pieces, "pieces"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.lit(0).cast("long").alias("offset"), *ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table with the vocabulary in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_pieces(load(spark, data_dir, "documents"), path)
