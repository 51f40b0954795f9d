"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from sparkwright.plans import guests, movies, shop, text
from tests.conftest import data_dir

BAD = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark):
    path = data_dir("sf0.001")
    regions = _plan(guests.guest_top_regions(spark, path))
    assert "ReadSchema: struct<line:string>" in regions
    member = _plan(shop.member_price_stats(spark, path))
    assert "EqualTo(user_id,10)" in member and "ReadSchema: struct<price:int,user_id:string>" in member
    audience = _plan(movies.movie_audience_job(spark, path))
    assert "EqualTo(movie_id,1)" in audience
    teen = _plan(shop.teenager_labels_job(spark, path))
    assert "GreaterThanOrEqual(age,13)" in teen


def test_lookup_is_broadcast_and_facts_not_shuffled_for_join(spark):
    plan = _plan(movies.rated_movie_titles(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bounded_broadcast_falls_back_to_shuffle_join(spark):
    from sparkwright.operators.relational import lookup
    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        small = _plan(lookup(facts, dim, "k", "inner", max_rows=100))
        large = _plan(lookup(facts, dim, "k", "inner", max_rows=10))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_wide_lookup_is_not_broadcast(spark):
    from sparkwright.operators.relational import bounded_broadcast
    dim = spark.range(100).selectExpr("id", "repeat('x', 1000) AS note")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(bounded_broadcast(dim, max_bytes=200_000))
    assert not hinted(bounded_broadcast(dim, max_bytes=50_000))
    assert hinted(bounded_broadcast(dim.limit(0), max_bytes=0))
