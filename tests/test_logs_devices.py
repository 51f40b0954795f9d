"""Device-log sessions and access-log parsing against reference SQL and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkwright.plans import access_logs as ac


def _events(spark, seconds, imei="d1"):
    base = dt.datetime(2016, 1, 1)
    return spark.createDataFrame([(imei, base + dt.timedelta(seconds=s)) for s in seconds],
                                 "imei string, ts timestamp_ntz")


def test_access_parse_cases(spark):
    # Made-up log lines for the test.
    lines = ['1.2.3.4 - - [01/Jan/2016:13:03:21 +0800] "GET /a HTTP/1.1" 200 - "r" "a" tail',
             '::1 - bob [01/Jan/2016:13:03:21 +0800] "GET /b HTTP/1.1" 404 12',
             '1.2.3.4 - - [01/Jan/2016:13:03:21 +0800] "JUNK" 400 5 "-" "-"',
             'cut off 1.2.3.4 - - [01/Jan']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = ac.parse_access_log(df).collect()
    assert (got[0].format, got[0].bytes, got[0].method, got[0].agent) == ("combined", 0, "GET", "a")
    assert (got[1].format, got[1].ip, got[1].user, got[1].request, got[1].bytes) == (
        "common", "::1", "bob", "GET /b HTTP/1.1", 12)
    assert (got[2].request, got[2].method) == ("JUNK", None)
    assert got[3].format is None and got[3].ip is None
    stats = {(r.ip, r.request): (r.n, r.bytes) for r in ac.access_stats(ac.parse_access_log(df)).collect()}
    assert stats[(None, None)] == (1, 0)
