"""Application log stitching and parsing against reference SQL and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.functions import logs as L
from sparkwright.operators.ordered import running_count


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, pos long, line string")


def test_numbering_is_independent_of_blocks_and_partitions(spark):
    rows = [("f", i, ("2016-01-01 00:00:0%d x" % (i % 10)) if i % 3 == 0 else "cont")
            for i in range(1, 200)]
    df = _lines(spark, rows)
    flag = F.col("line").rlike(r"^\d{4}")
    small = running_count(df.repartition(7), ["file"], "pos", flag, block_size=5)
    large = running_count(df.coalesce(1), ["file"], "pos", flag, block_size=1 << 16)
    a = sorted((r.pos, r.record_no) for r in small.collect())
    b = sorted((r.pos, r.record_no) for r in large.collect())
    assert a == b and a[-1] == (199, 66)


def test_exception_names_begin_at_the_first_letter_they_can(spark):
    # Made-up lines around the places where a name may begin.
    plain = r"([a-z][a-z0-9_]*\.)+[A-Z][A-Za-z0-9_]*(Exception|Error)"
    texts = ["java.io.IOException: x", "a.BErrorcd.EError", "a.BError1cd.EError", "1ab.CError _ab.CError Xab.CError", "..a.b..c.DError",
             "A.BError", "a.b.c a.b.C a.Bc1Error2 a.BErrorException", "x" * 300 + " y.ZError" + "x" * 300, "a1" * 99 + ".BError", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    names = lambda pattern: F.regexp_extract_all("line", F.lit(pattern), 0)
    rows = df.select(names(plain).alias("plain"), names(L.EXCEPTION_PATTERN).alias("names")).collect()
    assert [r.names for r in rows] == [r.plain for r in rows]
    assert rows[1].names == ["a.BError", "cd.EError"] and rows[5].names == []
