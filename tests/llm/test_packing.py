"""Packing: the pieces give back every document's ids, and sequences hold one piece each."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkwright.llm.packing import TOKENIZER, CachedTokenizer, binary_pieces, cut_documents, packed_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
SCHEMA = "doc_id long, text string, length string, sequence_id int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    plain = [" ".join("".join(rng.choices("abctheéß", k=rng.randint(1, 9))) for _ in range(n)) for n in (1, 7, 300, 9000)]
    return [*plain, plain[1], None, "", " \n\t ", "x" * 3000, "It's 12 o'clock, ISN'T it?\r\nÀ́ b c d",
            "é ́e", "\x1ca\x1fb\x85c", "ΑΣ Σ ΟΔΟΣ İi", "日本語 テキスト 👍🏽", "a\x0bb\x0cc", "<|endoftext|> <|end"]


def test_pieces_give_back_every_documents_ids(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    got = {}
    for r in sorted(cut_documents(spark.createDataFrame(rows, SCHEMA), PATH).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = got.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length & (r.length - 1) == 0 and r.length <= 4096
        ids += np.frombuffer(r.ids, "<u4").tolist()
        assert r.doc_tokens >= len(ids)
    whole = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        assert got[i] == [*whole.encode(text or "", add_special_tokens=False).ids, 2], text


def test_sequences_hold_one_piece_and_are_numbered_by_length(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], "x", 0), (None, "a b", "x", 0)]
    packed = packed_pieces(spark.createDataFrame(rows, SCHEMA), PATH).collect()
    assert sorted(r.sequence_id for r in packed) == list(range(len(packed)))
    lengths = [r.length for r in sorted(packed, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths) and {r.offset for r in packed} == {0}
    empty = [r for r in packed if r.doc_id == 5]
    assert [(r.start, r.length, r.ids_crc32) for r in empty] == [(0, 1, zlib.crc32(b"\2\0\0\0"))]


def test_empty_table_and_wrong_context(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packed_pieces(none, PATH).collect() == []
    with pytest.raises(ValueError):
        cut_documents(none, PATH, context=1000)


def test_forgotten_words_are_coded_again():
    small, whole = CachedTokenizer(PATH, max_words=3), Tokenizer.from_file(PATH)
    for text in ("a b c", "b c d e", "a b", "f g h i j", "a a b F",
                 "a. b, a's. d's' $$$ e!!! (f) é. é… …. 1.5. x|> a<|endoftext|> <|endoftext|>. s' don't. 'll. a_ _."):
        assert np.frombuffer(small.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_lengths_are_the_binary_digits():
    assert binary_pieces(2 * 8 + 5, 8) == [8, 8, 4, 1] and binary_pieces(8, 8) == [8]
    for n in range(1, 300):
        assert sum(binary_pieces(n, 64)) == n
