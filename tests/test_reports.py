"""Audit, retention, reconciliation and profile reports against reference SQL."""

from __future__ import annotations

import pytest

from sparkwright.plans import  profile, shop
from tests.conftest import data_dir


def test_vectors_read_back_the_same_from_text(spark, tmp_path):
    got = shop.member_spend_vectors(spark, data_dir("sf0.01"), str(tmp_path / "out"))
    text = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "out" / "text"))
    assert sorted(tuple(r) for r in text.collect()) == sorted(tuple(r.features) for r in got.collect())
