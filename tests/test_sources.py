"""Sources, sinks and catalog round trips through fresh folders, and small operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.ml import learning as ml
from sparkwright.operators import relational as rel
from sparkwright.functions import text as tx
from sparkwright.functions.time import hours_text, parse_wall_clock
from sparkwright.sources import files as fs
from sparkwright.plans.movies import load_rating_lines
from sparkwright.plans.shop import members_json_roundtrip
from sparkwright.session import fresh_name


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_delimited_and_runtime_schema(spark, tmp_path):
    # Made-up rating lines in the double-colon layout.
    src = _write(tmp_path / "r.dat", "1::10::5::978300760\n2::11::x::978300761\n")
    df = fs.read_delimited(spark, src, "::", "user_id int, movie_id int, rating int, ts long")
    assert [tuple(r) for r in df.collect()] == [(1, 10, 5, 978300760), (2, 11, None, 978300761)]
    lines = fs.read_lines(spark, src)
    names = {"user_id": 0, "movie_id": 1, "rating": 2, "ts": 3, "extra": 4}
    typed = fs.cast_columns(fs.apply_schema(lines, names, "::"), {"rating": "int"})
    assert [tuple(r) for r in typed.collect()] == [("1", "10", 5, "978300760", None),
                                                   ("2", "11", None, "978300761", None)]


def test_well_formed_and_headers(spark):
    df = spark.createDataFrame([("a,b,,",), ("Name,x",), ("Names,y",), ("a,b,c",)], "value string")
    assert df.where(tx.field_count("value") >= 3).count() == 1
    assert [r.value for r in df.where(~tx.has_field("value", "Name")).collect()] == ["a,b,,", "Names,y", "a,b,c"]


def test_json_absent_fields(spark, tmp_path):
    # Made-up people records; nobody has a height.
    people = spark.createDataFrame([("A", 30, None), ("B", 19, None), ("C", None, None)], "name string, age int, height int")
    df = members_json_roundtrip(people, str(tmp_path / "people"), fresh_name("people"))
    assert df.dtypes == [("name", "string"), ("age", "bigint"), ("height", "bigint")]
    assert sorted(tuple(r) for r in df.collect()) == [("A", 30, None), ("B", 19, None), ("C", None, None)]


def test_text_sink_keeps_the_place_of_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), (None, None, None)], "k string, n int, v string")
    fs.write_text(df, str(tmp_path / "t"))
    assert sorted(r.value for r in fs.read_lines(spark, str(tmp_path / "t")).collect()) == [",,", "a,1,x", "b,,y"]


def test_catalog_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "key int, value string")
    fs.save_table(df, "kv_once", path=str(tmp_path / "kv"))
    assert fs.save_table(df, "kv_once", path=str(tmp_path / "kv")).count() == 2
    part = fs.save_partitioned(df, "kv_part", ["value"], str(tmp_path / "kvp"))
    fs.save_partitioned(df, "kv_part", ["value"], str(tmp_path / "kvp"))
    assert part.where("value = 'x'").count() == 2
    plan = spark.table("kv_part").where("value = 'x'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "value" in plan
    # Made-up key-value lines separated by \x01.
    src = _write(tmp_path / "kv1.txt", "1\x01a\n2\x01\n")
    for _ in range(2):
        fs.create_text_table(spark, "kv_text", "key INT, value STRING", location=str(tmp_path / "kvt"))
        again = fs.append_rows(fs.read_delimited(spark, src, "\x01", "key INT, value STRING"), "kv_text")
    assert again.count() == 4
    odd = [(1, " a "), (2, "\\N"), (3, 'say "hi" \\"'), (4, ""), (5, None), (None, None), (7, "\\"), (8, "it's, ok"), (9, '"')]
    fs.create_text_table(spark, "kv_odd", "key INT, value STRING", location=str(tmp_path / "odd"))
    kept = fs.append_rows(spark.createDataFrame(odd, "key int, value string"), "kv_odd")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(odd, key=str)
    fs.insert_overwrite("kv_text", df)
    assert sorted(tuple(r) for r in fs.insert_overwrite("kv_text", df).collect()) == [(1, "x"), (2, "y")]
    df.write.json(str(tmp_path / "school"))
    assert fs.register_json_table(spark, "school_json", str(tmp_path / "school")).count() == 2


def test_libsvm_and_vectors(spark, tmp_path):
    src = _write(tmp_path / "d.txt", "1.0 1:0.5 3:2.0\n0.0 2:1.0\n")
    df = fs.read_libsvm(spark, src, 3)
    assert [r.label for r in df.collect()] == [1.0, 0.0]
    lines = spark.createDataFrame([("Channel,Region",), (" 1, 2 ,,3",), ("",)], "value string")
    vecs = ml.read_vectors(lines, ",", header_marker="Channel")
    assert [list(r.features) for r in vecs.collect()] == [[1.0, 2.0, 3.0]]


def test_aggregate_columns_golden(spark):
    df = spark.createDataFrame([(1, 0.3, 1.0), (1, 0.5, 0.0), (-1, 0.6, 0.5), (-1, 5.6, 0.2)],
                               "k int, a double, b double")
    def table(fn):
        return {r[0]: tuple(round(x, 6) for x in r) for r in
                rel.aggregate_columns(df, ["k"], fn).collect()}
    assert table("sum") == {2: (2, 0.8, 1.0), -2: (-2, 6.2, 0.7)}
    assert table("min") == {1: (1, 0.3, 0.0), -1: (-1, 0.6, 0.2)}
    assert table("mean") == {1: (1, 0.4, 0.5), -1: (-1, 3.1, 0.35)}


def test_clock_times(spark):
    df = spark.createDataFrame([(1800, "20160101080000"), (-79200, "20160230080000")], "s long, t string")
    time = parse_wall_clock("t", "yyyyMMddHHmmss")
    got = df.select(hours_text("s"), F.unix_timestamp(time), F.date_format(time, "yyyy-MM-dd HH:mm:ss")).collect()
    assert [tuple(r) for r in got] == [(".50", 1451635200, "2016-01-01 08:00:00"), ("-22.00", None, None)]


def test_cast_columns_with_defaults(spark):
    df = spark.createDataFrame([(" 12", "true", "1.5"), ("x", "no", None)], "a string, b string, c string")
    got = fs.cast_columns(df, {"a": "int", "b": "boolean", "c": "double"}, default={"a": 9999},
                          trim=True).collect()
    assert [tuple(r) for r in got] == [(12, True, 1.5), (9999, False, None)]


def test_extract_matches_modes(spark):
    from sparkwright.plans.text import extract_matches
    df = spark.createDataFrame([("tel 12-34 and 56-78",), ("none",)], "s string")
    every = extract_matches(df, "s", r"(\d+)-(\d+)", "all").collect()
    assert [(r.ordinal, r.match) for r in every] == [(1, "12-34"), (2, "56-78")]
    first = [r.match for r in extract_matches(df, "s", r"(\d+)-(\d+)", "first").collect()]
    assert first == ["12-34", None]
    groups = extract_matches(df, "s", r"(\d+)-(\d+)", "groups").collect()
    assert [(r.group_1, r.group_2) for r in groups] == [("12", "34"), (None, None)]


def test_rating_lines_to_parquet(spark, tmp_path):
    # Made-up rating lines: stray spaces, a word for a number, a missing field, one too many.
    src = _write(tmp_path / "r.dat", "1::10::5::978300760\n 2 ::11:: 4::7\n3::x::::8\n4::12::3\n5::13::2::9::z\n")
    out = load_rating_lines(spark, src, str(tmp_path / "pq"))
    assert [t for _, t in out.dtypes] == ["bigint", "bigint", "int", "bigint"]
    assert [tuple(r) for r in out.orderBy("user_id").collect()] == [
        (1, 10, 5, 978300760), (2, 11, 4, 7), (3, None, None, 8), (4, 12, 3, None), (5, 13, 2, 9)]


def test_small_relational_operators(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(3, "z")], "k int, v string")
    assert rel.union_all(a, b).count() == 4
    combined = rel.one_row(a.agg(F.count(F.lit(1)).alias("n_a")), b.agg(F.max("v").alias("top_b"))).first()
    assert (combined.n_a, combined.top_b) == (3, "z")
    assert [r.k for r in rel.top_k(rel.union_all(a, b), [F.desc("k")], 3).collect()] == [3, 2, 2]
