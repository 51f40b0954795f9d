"""Guest register reports against reference SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.functions import guest as g
from sparkwright.plans import guests as gp
from tests.conftest import assert_same_rows, data_dir, duck, embedded_database


def enrichment(spark, path):
    return gp.guest_enrichment(spark, path, embedded_database())


CASES = [
    (gp.guest_top_regions, gp.GUEST_TOP_REGIONS_SQL, True),
    (gp.guest_top_districts, gp.GUEST_TOP_DISTRICTS_SQL, True),
    (gp.guest_unknown_regions, gp.GUEST_UNKNOWN_REGIONS_SQL, False),
    (gp.guests_by_province, gp.GUESTS_BY_PROVINCE_SQL, False),
    (gp.guests_by_district, gp.GUESTS_BY_DISTRICT_SQL, False),
    (gp.guests_by_zodiac, gp.GUESTS_BY_ZODIAC_SQL, False),
    (gp.guests_by_surname, gp.GUESTS_BY_SURNAME_SQL, False),
    (gp.guests_by_gender, gp.GUESTS_BY_GENDER_SQL, False),
    (gp.guests_by_zodiac_gender, gp.GUESTS_BY_ZODIAC_GENDER_SQL, False),
    (gp.guests_by_birth_year_gender, gp.GUESTS_BY_BIRTH_YEAR_GENDER_SQL, False),
    (gp.guests_by_checkin_hour, gp.GUESTS_BY_CHECKIN_HOUR_SQL, False),
    (gp.guest_repeat_visitors, gp.GUEST_REPEAT_VISITORS_SQL, True),
    (gp.guest_gender_quality, gp.GUEST_GENDER_QUALITY_SQL, False),
    (gp.guest_format_validation, gp.GUEST_FORMAT_VALIDATION_SQL, False),
    (gp.guest_id_usability, gp.GUEST_ID_USABILITY_SQL, False),
    (gp.guest_record_routing, gp.GUEST_RECORD_ROUTING_SQL, False),
    (gp.guest_routing_counts, gp.GUEST_ROUTING_COUNTS_SQL, False),
    (gp.guest_short_records, gp.GUEST_SHORT_RECORDS_SQL, False),
    (gp.guest_fields, gp.GUEST_FIELDS_SQL, False),
    (enrichment, gp.GUEST_ENRICHMENT_SQL, False),
    (gp.guest_archive_by_province, gp.GUEST_ARCHIVE_SQL, False),
    (gp.guest_table_load, gp.GUEST_TABLE_LOAD_SQL, False),
    (gp.guest_table_overwrite, gp.GUEST_TABLE_OVERWRITE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    path = data_dir(folder)
    expected = duck(path).execute(sql).df()
    assert_same_rows(job(spark, path), expected, ordered=ordered)


def test_zodiac_boundaries(spark):
    days = ["19900119", "19900120", "19900219", "19900220", "19901232", "19900231",
            "19901222", "19901223", "19901231", "19900101", "1990012", "abcd0120", None]
    df = spark.createDataFrame([(d,) for d in days], "b string")
    got = [r[0] for r in df.select(g.zodiac_sign("b")).collect()]
    assert got == ["摩蝎座", "水瓶座", "水瓶座", "双鱼座", "未知", "双鱼座",
                   "射手座", "摩蝎座", "摩蝎座", "摩蝎座", "未知", "水瓶座", "未知"]
    name = g.register_sql_functions(spark)
    via_sql = [r[0] for r in df.select(F.expr(f"{name}(b)")).collect()]
    assert via_sql == got


def test_gender_and_routing_cases(spark):
    # Made-up ID numbers for the test.
    rows = [("a,b,c,d,11000119900101002X",), ("a,b,c,d,990001199001010021",),
            ("a,b,c,d,110001900101002",), ("aaaa,bbbb",), ("",), (",,,,",),
            ("a,b,c,d,11000119900101002x,,",)]
    df = spark.createDataFrame(rows, "line string").withColumn("file", F.lit("f"))
    status = [r.status for r in gp.route_records(df).collect()]
    assert status == ["qualified", "bad_province", "bad_format", "malformed", "malformed",
                      "malformed", "qualified"]
    ids = spark.createDataFrame([("11000119900101002X",), ("11000119900101001X",), ("1100011990010100",)], "i string")
    assert [r[0] for r in ids.select(g.gender_from_id("i")).collect()] == ["F", "M", "未知"]
    assert [r[0] for r in ids.select(g.gender_from_id("i", even="M")).collect()] == ["M", "F", "未知"]


def test_checkin_hour_cases(spark):
    df = spark.createDataFrame([("2012-3-4 7:05:03",), ("",), ("2016-03-26 00:17:36",),
                                ("2016-2-30 10:00:00",), ("20160326001736",), ("0",)], "c string")
    assert [r[0] for r in df.select(g.checkin_hour("c")).collect()] == ["7", "25", "0", None, None, "25"]


def test_field_split_rules(spark):
    from sparkwright.functions.text import split_fields
    df = spark.createDataFrame([("a,b,,",), ("",), (",,,",), ("a,,b",)], "l string")
    assert [r[0] for r in df.select(F.size(split_fields("l"))).collect()] == [2, 0, 0, 3]


def test_archive_appends_and_prunes(spark, tmp_path):
    lines = spark.read.parquet(data_dir("sf0.001") + "/guest_lines.parquet")
    table = "archive_twice"
    first = gp.archive_by_province(lines, table, str(tmp_path / "t")).count()
    second = gp.archive_by_province(lines, table, str(tmp_path / "t")).count()
    assert second == 2 * first
    one = gp.read_archive(spark, table, "11").count()
    assert one == 2 * gp.guest_records(lines).where(F.col("province") == "11").count()


def test_cheap_field_predicates_agree_with_split(spark):
    import random
    from sparkwright.functions.text import field_count, has_field, split_fields
    rng = random.Random(5)
    pieces = ["Name", "Names", "aName", "x", "", ",", ",,", " Name", "名"]
    lines = ["".join(rng.choice(pieces) + rng.choice([",", ""]) for _ in range(rng.randint(0, 8)))
             for _ in range(400)] + ["", ",", "Name", "Name,,", ",Name", "a,Name,b"]
    df = spark.createDataFrame([(l,) for l in lines], "l string")
    f = split_fields("l")
    rows = df.select(field_count("l").alias("a"), F.size(f).alias("b"),
                     has_field("l", "Name").alias("c"), F.array_contains(f, "Name").alias("d")).collect()
    assert all(r.a == r.b and r.c == r.d for r in rows)
    multi = spark.createDataFrame([("a::b::",), ("a:::b",), ("",), ("::",)], "l string")
    got = multi.select(field_count("l", "::"), F.size(split_fields("l", "::"))).collect()
    assert all(r[0] == r[1] for r in got)


def test_routing_counts_sum_to_input(spark):
    path = data_dir("odd")
    counts = {r.status: r.n for r in gp.guest_routing_counts(spark, path).collect()}
    total = spark.read.parquet(path + "/guest_lines.parquet").count()
    assert sum(counts.values()) == total and set(counts) <= {"qualified", "bad_format", "bad_province", "malformed"}
