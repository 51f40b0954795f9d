"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, whole, and all but
the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import boilerplate, decontamination, packing, quality, simhash
from sparkwright.llm.text import column, unused_name
from sparkwright.session import materialize
from sparkwright.sources.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, load(spark, sf_dir, "labels"))
    score = unused_name(docs, "_score")
    return quality.score(docs, model, out=score).where(F.col(score) >= 0.5).select(*map(column, docs.columns))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share; every document stays."""
    return boilerplate.remove_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, an id before none.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    # Stored, so that every later read sees the same numbers.
    own = unused_name(docs, "_place")
    rows = materialize(docs.withColumn(own, place), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col(own).alias("doc_id"), "text"))
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("row"))
    return rows.join(first, rows[own]["row"] == first["row"], "left_semi").select(*map(column, docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences, with their token ids."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
