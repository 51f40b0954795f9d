"""Rating and shop reports against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.operators import overlap
from sparkwright.plans import movies as mv
from sparkwright.plans import shop as sh
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (mv.rating_summary_job, mv.RATING_SUMMARY_SQL, False),
    (mv.top_rated_movies, mv.TOP_RATED_MOVIES_SQL, True),
    (mv.most_active_raters, mv.MOST_ACTIVE_RATERS_SQL, True),
    (mv.popular_by_age_job, mv.POPULAR_BY_AGE_SQL, True),
    (mv.popular_by_gender_job, mv.POPULAR_BY_GENDER_SQL, False),
    (mv.movie_audience_job, mv.MOVIE_AUDIENCE_SQL, False),
    (mv.rated_movie_titles, mv.RATED_MOVIE_TITLES_SQL, False),
    (mv.audience_growth, mv.AUDIENCE_GROWTH_SQL, False),
    (mv.similar_movies_job, mv.SIMILAR_MOVIES_SQL, False),
    (sh.segment_sales_job, sh.SEGMENT_SALES_SQL, False),
    (sh.orders_in_year_job, sh.ORDERS_IN_YEAR_SQL, False),
    (sh.orders_of_member, sh.ORDERS_OF_MEMBER_SQL, False),
    (sh.member_price_stats, sh.MEMBER_PRICE_STATS_SQL, False),
    (sh.member_average_age, sh.MEMBER_AVERAGE_AGE_SQL, False),
    (sh.height_extremes_job, sh.HEIGHT_EXTREMES_SQL, False),
    (sh.height_report_job, sh.HEIGHT_REPORT_SQL, False),
    (sh.tallest_members, sh.TALLEST_MEMBERS_SQL, True),
    (sh.members_by_region_gender, sh.MEMBERS_BY_REGION_GENDER_SQL, False),
    (sh.product_price_stats_job, sh.PRODUCT_PRICE_STATS_SQL, False),
    (sh.teenager_labels_job, sh.TEENAGER_LABELS_SQL, False),
    (sh.purchase_load, sh.PURCHASE_LOAD_SQL, False),
    (sh.order_calendar_job, sh.ORDER_CALENDAR_SQL, False),
    (sh.members_json_table, sh.MEMBERS_JSON_TABLE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path).execute(sql).df(), ordered=ordered)


def test_movie_by_title_ignores_case(spark):
    movies = spark.createDataFrame([(5, "Heat (1995)", "x"), (3, "HEAT (1995)", "y"), (9, "Other", "z")],
                                   "movie_id long, title string, genres string")
    ratings = spark.createDataFrame([(1, 3, 4, 0), (2, 3, 5, 0), (1, 5, 1, 0)],
                                    "user_id long, movie_id long, rating int, ts long")
    viewers = spark.createDataFrame([(1, "M", 18), (2, "F", 25)], "user_id long, gender string, age int")
    got = sorted(tuple(r) for r in mv.movie_audience(ratings, viewers, movies, title="heat (1995)").collect())
    assert got == [("F", 25, 1), ("M", 18, 1)]
    assert mv.movie_audience(ratings, viewers, movies, title="nope").count() == 0


def test_calendar_sunday_week(spark):
    df = spark.createDataFrame([("1", "2017-1-8", 1, 10, "1"), ("2", "2015-2-30", 1, 10, "1")],
                               "order_id string, order_date string, product_id int, price int, user_id string")
    (row,) = sh.order_calendar(df).collect()
    assert (str(row.day), str(row.week_start), str(row.week_end), str(row.month_end)) == (
        "2017-01-08", "2017-01-02", "2017-01-08", "2017-01-31")


def test_top_k_per_group_is_exact_with_spread(spark):
    from sparkwright.operators.relational import top_k_per_group
    rows = [("a" if i % 10 else "b", i, (i * 37) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, n long")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("id")], 5, spread=16)
    want = {}
    for g_ in ("a", "b"):
        want[g_] = sorted([r for r in rows if r[0] == g_], key=lambda r: (-r[2], r[1]))[:5]
    got_rows = sorted((r.g, r.rank, r.id) for r in got.collect())
    assert got_rows == sorted((g_, i + 1, r[1]) for g_ in want for i, r in enumerate(want[g_]))


def test_days_stored_one_at_a_time_give_the_same_growth(spark, tmp_path):
    path, store = data_dir("sf0.001"), str(tmp_path / "days")
    ratings = spark.read.parquet(f"{path}/ratings.parquet").where("ts < 957139200 + 5 * 86400").withColumn(
        "day", F.floor(F.col("ts") / 86_400))
    days = [r.day for r in ratings.select("day").distinct().collect()]
    assert len(days) > 1
    for day in [*days, days[0]]:  # in no order, and the first one twice
        mv.store_rating_days(ratings.where(F.col("day") == day).drop("day"), store)
    whole = str(tmp_path / "whole")
    mv.store_rating_days(ratings.drop("day"), whole)
    assert sorted(mv.audience_by_day(spark, store).collect()) == sorted(mv.audience_by_day(spark, whole).collect())


def test_buyers_join_and_group_without_a_shuffle(spark):
    path = data_dir("sf0.001")
    load = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    sh.save_buyer_tables(load("purchases"), load("members"), "bucketed_totals", "bucketed_profiles", buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = sh.segment_sales(spark.table("bucketed_totals"), spark.table("bucketed_profiles"))
        plan = sales._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(user_id" not in plan
        assert_same_rows(sales, duck(path).execute(sh.SEGMENT_SALES_SQL).df())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_overlaps_match_in_any_number_of_blocks(spark, monkeypatch):
    # User 0 rated every movie, others few; movies 90 and up have a user of their own only, besides a missing one.
    rows = [(0, m) for m in range(90)] + [(u, (u * u * step) % 90) for u in range(1, 60) for step in (1, 2, 5, 7)]
    rows += [(1000 + m, m) for m in range(90, 95)] + [(None, 90), (None, 3)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long").distinct()
    holders = {}
    for r in ratings.collect():
        holders.setdefault(r.movie_id, set()).add(r.user_id)
    expected = set()
    for m, own in holders.items():
        common = {o: len((own & other) - {None}) for o, other in holders.items() if o != m}
        scored = sorted((-n / (len(own) + len(holders[o]) - n), o, n) for o, n in common.items() if n)
        expected |= {(m, rank, o, n, -s) for rank, (s, o, n) in enumerate(scored[:5], 1)}
    for cells, members in [(4_000_000, 8_000_000), (64, 50)]:
        monkeypatch.setattr(overlap, "CELLS", cells)
        monkeypatch.setattr(overlap, "BLOCK_MEMBERS", members)
        got = overlap.top_overlaps(ratings, "movie_id", "user_id", 5).collect()
        assert {(r.movie_id, r["rank"], r.similar_id, r.n_common, r.similarity) for r in got} == expected and len(got) == len(expected)
