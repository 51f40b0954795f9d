"""Web server access logs: parse combined or common format, aggregate traffic.

Parsing is a set of built-in ``regexp_extract`` calls evaluated inside the
scan stage; unparsed lines are kept and flagged, never dropped. Traffic per
client is a partially aggregated group-by, so a crawler that sends a large
share of requests is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions import logs as L
from sparkwright.sources.tables import load

ACCESS_COLUMNS = ["line", "format", "ip", "identd", "user", "date_time", "request", "method",
                  "endpoint", "protocol", "status", "bytes", "referrer", "agent"]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One typed row per line in combined or common format; others have ``format`` null."""
    line = F.col("line")
    # Group 1 (the client address) is never empty on a match, so a non-empty
    # group 1 marks the layout without a separate pattern test.
    is_comb = F.regexp_extract(line, L.COMBINED_PATTERN, 1) != ""
    is_comm = ~is_comb & (F.regexp_extract(line, L.COMMON_PATTERN, 1) != "")
    fmt = F.when(is_comb, "combined").when(is_comm, "common")

    def grp(comb_idx, comm_idx=None):
        c = F.regexp_extract(line, L.COMBINED_PATTERN, comb_idx)
        if comm_idx is None:
            return F.when(is_comb, c)
        m = F.regexp_extract(line, L.COMMON_PATTERN, comm_idx)
        return F.when(is_comb, c).when(is_comm, m)

    common_request = F.concat_ws(" ", *[F.regexp_extract(line, L.COMMON_PATTERN, i) for i in (5, 6, 7)])
    request = F.when(is_comb, F.regexp_extract(line, L.COMBINED_PATTERN, 5)).when(is_comm, common_request)
    size = grp(7, 9)
    parsed = lines.select(
        "line", fmt.alias("format"), grp(1, 1).alias("ip"), grp(2, 2).alias("identd"),
        grp(3, 3).alias("user"), grp(4, 4).alias("date_time"), request.alias("request"),
        grp(6, 8).cast("int").alias("status"),
        F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long")).alias("bytes"),
        grp(8).alias("referrer"), grp(9).alias("agent"))
    parts = F.split(F.col("request"), " ", -1)
    three = F.size(parts) == 3
    return parsed.select(
        "line", "format", "ip", "identd", "user", "date_time", "request",
        F.when(three, F.get(parts, 0)).alias("method"),
        F.when(three, F.get(parts, 1)).alias("endpoint"),
        F.when(three, F.get(parts, 2)).alias("protocol"),
        "status", "bytes", "referrer", "agent")


def access_stats(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); unparsed lines form one null group."""
    return parsed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_log")


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(_lines(spark, data_dir))


def access_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_stats(parse_access_log(_lines(spark, data_dir)))


_PARSE_SQL = r"""
WITH m AS (
  SELECT line,
    regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([^\]]+)\] "(.+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"') AS is_comb,
    regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)') AS is_comm,
    regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([^\]]+)\] "(.+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"',
                   ['ip', 'identd', 'usr', 'dt', 'req', 'st', 'sz', 'ref', 'ag']) AS c,
    regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
                   ['ip', 'identd', 'usr', 'dt', 'm', 'e', 'p', 'st', 'sz']) AS o
  FROM access_log),
p AS (
  SELECT line,
    CASE WHEN is_comb THEN 'combined' WHEN is_comm THEN 'common' END AS format,
    CASE WHEN is_comb THEN c.ip WHEN is_comm THEN o.ip END AS ip,
    CASE WHEN is_comb THEN c.identd WHEN is_comm THEN o.identd END AS identd,
    CASE WHEN is_comb THEN c.usr WHEN is_comm THEN o.usr END AS "user",
    CASE WHEN is_comb THEN c.dt WHEN is_comm THEN o.dt END AS date_time,
    CASE WHEN is_comb THEN c.req WHEN is_comm THEN o.m || ' ' || o.e || ' ' || o.p END AS request,
    CAST(CASE WHEN is_comb THEN c.st WHEN is_comm THEN o.st END AS INT) AS status,
    CASE WHEN is_comb THEN (CASE WHEN c.sz = '-' THEN 0 ELSE TRY_CAST(c.sz AS BIGINT) END)
         WHEN is_comm THEN TRY_CAST(o.sz AS BIGINT) END AS bytes,
    CASE WHEN is_comb THEN c.ref END AS referrer,
    CASE WHEN is_comb THEN c.ag END AS agent
  FROM m)
"""

ACCESS_LOG_PARSE_SQL = _PARSE_SQL + """
SELECT line, format, ip, identd, "user", date_time, request,
       CASE WHEN len(string_split(request, ' ')) = 3 THEN string_split(request, ' ')[1] END AS method,
       CASE WHEN len(string_split(request, ' ')) = 3 THEN string_split(request, ' ')[2] END AS endpoint,
       CASE WHEN len(string_split(request, ' ')) = 3 THEN string_split(request, ' ')[3] END AS protocol,
       status, bytes, referrer, agent
FROM p
"""

ACCESS_STATS_SQL = _PARSE_SQL + """
SELECT ip, "user", request, count(*) AS n, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM p GROUP BY 1, 2, 3
"""
