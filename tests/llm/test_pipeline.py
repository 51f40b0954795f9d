"""The corpus pipeline: every stage keeps the table's columns and its decisions take effect."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from sparkwright.llm.decontamination import mark_contamination
from sparkwright.llm.simhash import near_duplicates
from sparkwright.session import materialize
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_hand_on_what_they_keep(spark, folder):
    path = data_dir(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, path), name.replace(" ", "-"))
        assert docs.columns == columns, name
        counts.append(docs.count())
    good, cut, unique, clean = counts[1:]
    assert counts[0] > good == cut > unique > clean > counts[0] / 2
    groups = near_duplicates(docs)
    assert groups.where("doc_id <> component_id").count() == 0
    bench = spark.read.parquet(f"{path}/benchmark.parquet")
    assert mark_contamination(docs, bench).where("marks.n_hit > 0").count() == 0
    packed = pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == clean


def test_run_applies_all_stages(spark):
    packed = pipeline.run(spark, data_dir("sf0.001"))
    assert {"doc_id", "start", "length", "sequence_id"} <= set(packed.columns)
    assert packed.count() == packed.select("sequence_id").distinct().count() > 0


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (7, c), (None, c)], "doc_id long, text string")
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c)], key=str)


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    # Row 1 is there twice; two texts share id 2, and one of them is a copy of row 1.
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (2, b), (3, b), (4, c)], "doc_id long, text string")
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, a), (2, b), (4, c)]


def test_extra_columns_come_back_unchanged_and_empty_tables_empty(spark, tmp_path):
    # Columns called like those the stages use, and one with a dot.
    names = ["_doc", "_cut", "_marks", "_row", "_score", "_place", "row", "a.b"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    text = " ".join(f"Word{i}" for i in range(60))
    rows = [(i, f"shared line\n{text} {i}" if i % 3 else None, "en", f"s{i}", None, *names) for i in range(12)]
    for table, kind in (("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], kind).write.parquet(str(tmp_path / f"{table}.parquet"))
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        n = docs.count()
        for name, stage in pipeline.STAGES[:-1]:
            docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
            assert docs.schema.names == spark.createDataFrame([], schema).columns, name
            assert all(tuple(r)[5:] == tuple(names) for r in docs.collect()), name
        assert docs.count() > 0 or n == 0
        assert pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() >= docs.count()


def test_sequences_hold_their_token_ids(spark):
    docs = spark.createDataFrame([(1, "some words " * 40), (2, None)], "doc_id long, text string")
    rows = pipeline.pack(spark, docs, "").collect()
    assert all(len(r.ids) == 4 * r.length for r in rows) and {r.doc_id for r in rows} == {1, 2}
