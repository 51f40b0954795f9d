"""Removal of boilerplate lines: text that many sites repeat line by line.

How far a line spreads is the number of distinct sites it stands on. A
HyperLogLog sketch of the sites is kept per line hash and merged by the
aggregation, so a line on millions of pages costs one small sketch per task.
Only lines whose estimate lies near the threshold are counted again exactly.

One copy of every line stays in the corpus: the first, by document id. A text
that many sites copy whole is therefore kept once instead of vanishing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.text import column, unused_name
from sparkwright.session import materialize
from sparkwright.sources.tables import load


def _key(*cols: str | Column) -> Column:
    """A 128-bit hash of the columns; nulls count as a value of their own."""
    return F.struct(F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("second"), *cols).alias("h2"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


@F.arrow_udf(T.StringType())
def _without(text: pa.Array, cut: pa.Array) -> pa.Array:
    """Texts without the lines at the positions given; null where the text is null."""
    def rest(t: str, positions: list[int]) -> str:
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pa.array([None if t is None else rest(t, c) for t, c in zip(text.to_pylist(), cut.to_pylist())],
                    pa.string())


def spread_lines(lines: DataFrame, min_sites: int, error: float = 0.1) -> DataFrame:
    """The ``line`` keys of ``lines(line, site, at)`` that stand on ``min_sites`` sites or more.

    ``first`` is the smallest ``at`` of each. ``error`` is the relative width of
    the band around ``min_sites`` in which sketches are not trusted: several
    standard errors of a sketch with 4,096 registers, 1.6 % each.
    """
    sketched = materialize(
        lines.groupBy("line").agg(F.hll_sketch_agg("site").alias("sites"), F.min("at").alias("first"))
             .select("line", "first", F.hll_sketch_estimate("sites").alias("sites"))
             .where(F.col("sites") >= min_sites * (1 - error)), "spread-lines")
    sure = F.col("sites") > min_sites * (1 + error)
    near = sketched.where(~sure)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
                  .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    return (sketched.where(sure).select("line", "first")
            .unionByName(near.join(exact, "line", "left_semi").select("line", "first")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more distinct sites.

    Lines are compared without surrounding spaces; blank lines always stay. The
    copy in the document with the smallest ``doc_id`` (nulls first) stays too,
    at its first place there. Every row is kept, with ``n_chars`` following the
    text where the table has it; a document may be left with an empty text. Null
    texts stay null, and a null site counts towards no spread. Repeated rows are
    treated alike. An empty table gives an empty result.
    """
    key, cut = unused_name(docs, "_doc"), unused_name(docs, "_cut")
    place = F.struct("doc_id", _key("doc_id", "text").alias("doc"), "pos").alias("at")
    lines = (docs.select("doc_id", "text", F.col(site).alias("site"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
                 .select("site", place, F.trim(F.regexp_replace("line", r"[\t\r\x0B\f]", " ")).alias("line"))
                 .where("line <> ''")
                 .withColumn("line", _key("line")))
    lines = materialize(lines, "lines")
    spread = spread_lines(lines, min_sites)
    cuts = (lines.join(spread, "line").where("at.pos <> first.pos OR at.doc <> first.doc")
                 .groupBy(F.col("at.doc").alias(key)).agg(F.collect_set("at.pos").alias(cut)))
    marked = docs.withColumn(key, _key("doc_id", "text")).join(cuts, key, "left")
    # Only texts that lose a line pass through the function.
    text = F.coalesce(_without(F.when(F.col(cut).isNotNull(), F.col("text")), cut), F.col("text"))
    clean = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col(cut).isNull(), F.col("n_chars"))
                                             .otherwise(F.length("text").cast(kind)))
    return clean.select(*map(column, docs.columns))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without the lines that ten or more sources share."""
    return remove_boilerplate(load(spark, data_dir, "documents"))
