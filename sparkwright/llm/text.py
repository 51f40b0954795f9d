"""Splitting text into words inside Arrow batches, shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte map that lower-cases A-Z, keeps digits, letters and every byte of a
# non-ASCII character, and turns all other ASCII characters into spaces.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20
    for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow text column, without decoding them."""
    return column.cast(pa.large_binary()).to_pylist()


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`").alias(name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
