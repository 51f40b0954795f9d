"""Text and semi-structured fields: word counts, JSON properties, pattern matches."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import split_words
from sparkwright.operators.relational import count_by
from sparkwright.session import fresh_path, materialize
from sparkwright.sources.tables import load

PROPS_SCHEMA = "struct<k: bigint>"


def words(texts: DataFrame, col: str = "text") -> DataFrame:
    """One row per word occurrence (``word``); null text gives none."""
    return texts.select(F.explode(split_words(col)).alias("word"))


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences per distinct word, partially aggregated before the shuffle."""
    return count_by(words(texts, col), "word")


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """Render (key, value) rows as ``(key,value)`` text lines; null prints as ``null``."""
    return df.select(F.concat(F.lit("("), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                              F.lit(","), F.col(value).cast("string"), F.lit(")")).alias("value"))


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` text lines, failing if the path exists."""
    pair_lines(df, key, value).write.mode("error").text(path)


def parse_json_column(df: DataFrame, col: str, schema: str, out: str | None = None) -> DataFrame:
    """Parse JSON text with a declared schema.

    Text that is not a JSON object gives a null struct; a field that is missing
    or of the wrong type is null.
    """
    parsed = F.when(F.json_object_keys(F.col(col)).isNotNull(), F.from_json(F.col(col), schema))
    return df.withColumn(out or col, parsed)


def extract_matches(df: DataFrame, col: str, pattern: str, mode: str = "all") -> DataFrame:
    """Regex matches of ``col``: every match as a row, the first match, or the groups.

    ``all`` adds (``ordinal``, ``match``) rows; ``first`` adds ``match`` (null
    without one); ``groups`` adds one column per capture group.
    """
    c = F.col(col)
    if mode == "all":
        return df.select("*", F.posexplode(F.regexp_extract_all(c, F.lit(pattern), 0))) \
                 .withColumnRenamed("col", "match").withColumn("ordinal", F.col("pos") + 1).drop("pos")
    if mode == "first":
        return df.withColumn("match", F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 0)))
    n = re.compile(pattern).groups
    return df.select("*", *[F.when(c.rlike(pattern), F.regexp_extract(c, pattern, i)).alias(f"group_{i}")
                            for i in range(1, n + 1)])


# ----------------------------------------------------------------------------
# Jobs over a data folder
# ----------------------------------------------------------------------------

def word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts of all documents, also written as ``(word,n)`` lines."""
    counts = materialize(word_count(load(spark, data_dir, "documents")), "word-count-table")
    write_pairs(counts, "word", "n", out or fresh_path(spark, "word-count"))
    return counts


def event_props_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load(spark, data_dir, "events")
    return parse_json_column(events.select("event_id", "props"), "props", PROPS_SCHEMA)


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents
                                 WHERE text IS NOT NULL) GROUP BY word
"""

EVENT_PROPS_PARSE_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
            THEN {'k': CASE WHEN json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')
                            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END} END AS props
FROM events
"""
