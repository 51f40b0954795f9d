"""Column expressions for delimited text lines.

Records arrive as raw lines split on a one-character separator with no
quoting. Trailing separators are removed before splitting, so ``a,b,,`` has two
fields, and a line that is empty or holds only separators has no fields at
all. A field beyond the last one is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(line: Column | str, sep: str = ",") -> Column:
    """``line`` without trailing separators (a plain trim for one-character separators)."""
    line = _col(line)
    if len(sep) == 1:
        return F.call_function("rtrim", F.lit(sep), line)
    return F.regexp_replace(line, f"({re.escape(sep)})+\\z", "")


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Array of the fields of ``line`` after dropping trailing separators."""
    stripped = strip_trailing(line, sep)
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields of ``line``, counted without splitting it.

    Cheap enough to use in filters, which Spark evaluates before (and
    separately from) the projection that splits the surviving lines.
    """
    stripped = strip_trailing(line, sep)
    seps = (F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))) / len(sep)
    return F.when(stripped == "", F.lit(0)).otherwise(seps.cast("int") + 1)


def has_field(line: Column | str, value: str, sep: str = ",") -> Column:
    """Whether some field of ``line`` equals ``value``, tested without splitting."""
    s = strip_trailing(line, sep)
    return ((s == value) | s.startswith(value + sep) | s.endswith(sep + value)
            | s.contains(sep + value + sep))


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (counting from 0), null when the line is shorter."""
    return F.get(_col(fields), index)


def split_words(text: Column | str) -> Column:
    """Tokens of ``text`` split on the single space character.

    Empty tokens between adjacent spaces are words too; case, punctuation,
    newlines and non-ASCII letters are kept.
    """
    return F.split(_col(text), " ", -1)
