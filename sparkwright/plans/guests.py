"""Hotel guest register: clean, route, enrich and profile raw check-in lines.

Input is one raw comma-separated line per row (``line``, ``file``), with no
quoting. Field positions count from 0: 0 name, 4 ID number, 5 declared
gender, 6 birthday, 7 address, 22 e-mail, 31 check-in time. Header lines
(a field equal to ``Name``) can appear anywhere and are skipped by the
profile reports.

Reports are built as one Catalyst plan each: split and filter in the scan
stage, partial aggregation before every shuffle, the district lookup joined
only after guests are pre-aggregated per ID prefix, and top-k reports planned
as per-partition top-k rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions import guest as g
from sparkwright.functions.text import field, field_count, has_field, split_fields
from sparkwright.functions.time import parse_wall_clock
from sparkwright.operators.relational import count_by, lookup, one_row, top_k
from sparkwright.session import fresh_name, fresh_path, materialize
from sparkwright.sources import jdbc as jdbc_io
from sparkwright.sources.files import (append_rows, apply_schema, create_text_table, insert_overwrite,
                                       save_partitioned)
from sparkwright.sources.tables import load

# Field positions in a register line.
NAME, ID, GENDER, BIRTHDAY, ADDRESS, EMAIL, CHECKIN = 0, 4, 5, 6, 7, 22, 31

# Field counts: profile reports need the check-in time (field 31), region
# reports only the ID (more than 7 fields).
FULL_RECORD = 32
ID_RECORD = 8


# ----------------------------------------------------------------------------
# Building blocks
# ----------------------------------------------------------------------------

def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``f``, the array of comma-separated fields of each line."""
    return lines.withColumn("f", split_fields(line_col, ","))


def guest_rows(lines: DataFrame, min_fields: int = FULL_RECORD) -> DataFrame:
    """Lines with at least ``min_fields`` fields and no header field ``Name``.

    Repeated lines are kept: every check-in counts.
    """
    keep = (field_count("line") >= min_fields) & ~has_field("line", "Name")
    return with_fields(lines.where(keep))


def guest_records(lines: DataFrame, min_fields: int = FULL_RECORD) -> DataFrame:
    """Typed guest records: name, id, address, check-in and the derived attributes."""
    rows = guest_rows(lines, min_fields)
    idn = field("f", ID)
    return rows.select(
        field("f", NAME).alias("name"),
        idn.alias("id"),
        field("f", GENDER).alias("declared_gender"),
        field("f", ADDRESS).alias("address"),
        field("f", CHECKIN).alias("checkin"),
        g.gender_from_id(idn).alias("gender"),
        g.birthday_from_id(idn).alias("birthday"),
        g.birth_year_from_id(idn).alias("birth_year"),
        F.substring(idn, 1, 2).alias("province"),
        F.substring(idn, 1, 6).alias("district"),
    )


# Grouping expressions for the distribution reports, by report name.
DISTRIBUTIONS = {
    "province": lambda r: [F.col("province")],
    "district": lambda r: [F.col("district")],
    "zodiac": lambda r: [g.zodiac_sign(F.col("birthday")).alias("zodiac")],
    "surname": lambda r: [F.substring("name", 1, 1).alias("surname")],
    "gender": lambda r: [F.col("gender")],
    "zodiac_gender": lambda r: [g.zodiac_sign(F.col("birthday")).alias("zodiac"), F.col("gender")],
    "birth_year_gender": lambda r: [F.col("birth_year"), F.col("gender")],
    "checkin_hour": lambda r: [g.checkin_hour(F.col("checkin")).alias("kf_hour")],
}


def guest_distribution(records: DataFrame, by: str) -> DataFrame:
    """Guest counts per attribute (see ``DISTRIBUTIONS``); nulls form a group."""
    return count_by(records, *DISTRIBUTIONS[by](records))


def route_records(lines: DataFrame) -> DataFrame:
    """Every input line with its routing status (see ``functions.guest.id_status``)."""
    return with_fields(lines).select("line", "file", g.id_status(F.col("f")).alias("status"))


def short_records(lines: DataFrame, min_fields: int = 17) -> DataFrame:
    """Lines with fewer than ``min_fields`` fields, with their field count."""
    n = field_count("line")
    return lines.where(n < min_fields).select("line", "file", n.cast("int").alias("n_fields"))


def enrich(lines: DataFrame, even: str = "F") -> DataFrame:
    """Typed guest records with derived gender, birthday, zodiac and check-in hour."""
    rows = guest_rows(lines, FULL_RECORD)
    idn = field("f", ID)
    birthday = g.birthday_from_id(idn)
    return rows.select(
        field("f", NAME).alias("name"),
        idn.alias("id"),
        g.gender_from_id(idn, even=even).alias("gender"),
        birthday.alias("birthday"),
        field("f", ADDRESS).alias("address"),
        g.zodiac_sign(birthday).alias("zodiac"),
        g.checkin_hour(field("f", CHECKIN)).alias("kf_hour"),
    )


def district_names(districts: DataFrame) -> DataFrame:
    """One row per district code: the location of its lowest-id row."""
    return (districts.where(F.col("code").isNotNull())
            .groupBy("code").agg(F.min_by("location", "id").alias("location")))


def prefix_counts(lines: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Guest rows per ID prefix, aggregated map-side before any shuffle."""
    rows = guest_rows(lines, ID_RECORD)
    return count_by(rows.select(F.substring(field("f", ID), 1, prefix_len).alias("code")), "code")


def top_regions(lines: DataFrame, districts: DataFrame, prefix_len: int = 6, k: int = 10) -> DataFrame:
    """The ``k`` locations most guests come from, by the district code of their ID.

    Guests are first counted per ID prefix, so the lookup join sees one row per
    distinct prefix instead of one per guest. Unmatched prefixes form one null
    location. Ties go to the location, null first.
    """
    per_code = lookup(prefix_counts(lines, prefix_len), district_names(districts), "code", "left")
    per_location = per_code.groupBy("location").agg(F.sum("n").alias("n"))
    return top_k(per_location, [F.desc("n"), F.asc_nulls_first("location")], k)


def top_districts(lines: DataFrame, districts: DataFrame, prefix_len: int = 6, k: int = 10) -> DataFrame:
    """The ``k`` most frequent district codes with their lookup names."""
    per_code = lookup(prefix_counts(lines, prefix_len), district_names(districts), "code", "left")
    return top_k(per_code.select("code", "location", "n"), [F.desc("n"), F.asc("code")], k)


def unknown_regions(lines: DataFrame, districts: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Guest rows, and distinct prefixes, whose district code is not in the lookup."""
    known = districts.where(F.col("code").isNotNull()).select("code").distinct()
    unknown = lookup(prefix_counts(lines, prefix_len), known, "code", "left_anti")
    return unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                       F.count(F.lit(1)).cast("long").alias("n_prefixes"))


def id_usability(lines: DataFrame) -> DataFrame:
    """Guest rows whose ID has the usable 18-character length (``use``) or not."""
    rows = guest_rows(lines, ID_RECORD)
    dtype = F.when(F.length(field("f", ID)) == 18, "use").otherwise("useless").alias("dtype")
    return count_by(rows.select(dtype), "dtype")


def gender_quality(lines: DataFrame, prefer_declared: bool = False) -> DataFrame:
    """Guest rows whose gender can (useful) or cannot (useless) be derived."""
    rows = guest_rows(lines, FULL_RECORD)
    declared = field("f", GENDER) if prefer_declared else None
    gender = g.gender_from_id(field("f", ID), declared=declared)
    return rows.agg(F.count_if(gender.isin("M", "F")).cast("long").alias("useful"),
                    F.count_if(gender == g.UNKNOWN).cast("long").alias("useless"))


def repeat_visitors(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent (id, name, address) triples, exactly as written."""
    rows = guest_rows(lines, FULL_RECORD).select(
        field("f", ID).alias("id"), field("f", NAME).alias("name"), field("f", ADDRESS).alias("address"))
    return top_k(count_by(rows, "id", "name", "address"),
                 [F.desc("n"), F.asc("id"), F.asc("name"), F.asc("address")], k)


def format_validation(lines: DataFrame) -> DataFrame:
    """Valid, invalid and empty counts of the ID and e-mail fields."""
    rows = guest_rows(lines, FULL_RECORD)

    per_check = rows.select(F.explode(F.array(
        F.struct(F.lit("id").alias("check"), field("f", ID).alias("value")),
        F.struct(F.lit("email").alias("check"), field("f", EMAIL).alias("value")),
    )).alias("c")).select("c.check", "c.value")
    value = F.col("value")
    shaped = (F.when(F.col("check") == "id", value.rlike(g.ID_PATTERN))
              .otherwise(value.rlike(g.EMAIL_PATTERN)))
    valid = (value != "") & shaped
    return per_check.groupBy("check").agg(
        F.count_if(valid).cast("long").alias("n_valid"),
        F.count_if((value != "") & ~valid).cast("long").alias("n_invalid"),
        F.count_if(value == "").cast("long").alias("n_empty"))


def write_routed(routed: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write each status's lines to its own folder ``status=<status>`` below ``path``.

    Returns the rows per status (``status, count``), counted by the write itself, so
    neither the input nor the output is read again.
    """
    written = Observation()
    counts = [F.count_if(F.col("status") == s).alias(s) for s in g.STATUSES]
    routed.observe(written, *counts).write.partitionBy("status").format(fmt).mode("error").save(path)
    return routed.sparkSession.createDataFrame([(s, n) for s, n in written.get.items() if n], "status string, count long")


# ----------------------------------------------------------------------------
# Catalog jobs
# ----------------------------------------------------------------------------

ARCHIVE_COLUMNS = ["name", "id", "address", "checkin", "province"]
LOAD_COLUMNS = ["name", "id", "gender", "birthday", "address", "checkin"]


def archive_by_province(lines: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append typed guest records to a Parquet table partitioned by province.

    The table is created if absent. An empty province (empty ID) is stored in
    Spark's default partition, which reads back as null; ``read_archive`` maps
    it back to the empty string.
    """
    rows = guest_rows(lines, FULL_RECORD).select(
        field("f", NAME).alias("name"), field("f", ID).alias("id"),
        field("f", ADDRESS).alias("address"), field("f", CHECKIN).alias("checkin"),
        F.substring(field("f", ID), 1, 2).alias("province"))
    # One province's rows meet before the write, in as many tasks as their size asks for.
    save_partitioned(rows.hint("rebalance", "province"), table, ["province"], location)
    return read_archive(lines.sparkSession, table)


def read_archive(spark: SparkSession, table: str, province: str | None = None) -> DataFrame:
    """Rows of a province archive, optionally of one province (partition pruned)."""
    df = spark.table(table).select(*ARCHIVE_COLUMNS).withColumn(
        "province", F.coalesce(F.col("province"), F.lit("")))
    if province is not None:
        df = df.where(F.col("province") == province)
    return df


def load_qualified(lines: DataFrame, table: str, location: str | None = None,
                   sep: str = "\u0001") -> DataFrame:
    """Append qualified lines to a delimited-text catalog table, creating it if absent.

    Every run appends, and fields are read back exactly as they stand in the lines.
    """
    create_text_table(lines.sparkSession, table, ", ".join(f"{c} STRING" for c in LOAD_COLUMNS), sep, location)
    routed = with_fields(lines).where(g.id_status(F.col("f")) == "qualified")
    positions = [NAME, ID, GENDER, BIRTHDAY, ADDRESS, CHECKIN]
    return append_rows(routed.select(*[field("f", pos).alias(name) for name, pos in zip(LOAD_COLUMNS, positions)]), table)


def overwrite_rejects(source: str, target: str) -> DataFrame:
    """Replace ``target``'s rows with the rejected lines of ``source``; count both.

    Runs twice leave the same rows. Returns one row (n_source, n_target).
    """
    spark = SparkSession.getActiveSession()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} (line STRING, file STRING) USING parquet")
    src = spark.table(source)
    rejects = route_records(src).where(F.col("status").isin("bad_format", "bad_province"))
    replaced = insert_overwrite(target, rejects.select("line", "file"))
    return one_row(spark.table(source).agg(F.count(F.lit(1)).cast("long").alias("n_source")),
                   replaced.agg(F.count(F.lit(1)).cast("long").alias("n_target")))


def merge_guests(lines: DataFrame) -> DataFrame:
    """One row per guest: birth month, stays, and first and last check-in.

    Guests are told apart by the upper-case ID number of qualified rows, and a
    repeated line is one stay. Name and address come from the latest stay; those
    without a time rank last, and equal ones by their line.
    """
    rows = guest_rows(lines, FULL_RECORD).where(g.id_status(F.col("f")) == "qualified")
    stays = rows.select(F.upper(field("f", ID)).alias("id"), "line", field("f", NAME).alias("name"),
                        field("f", ADDRESS).alias("address"),
                        parse_wall_clock(field("f", CHECKIN), g.CHECKIN_FORMAT).alias("time")).distinct()
    latest = F.struct(F.coalesce(-F.unix_micros(F.col("time").cast("timestamp")), F.lit((1 << 63) - 1)).alias("rank"),
                      "line", "name", "address")
    never = F.lit("1990-01-01 00:00:00").cast("timestamp_ntz")
    merged = stays.groupBy("id").agg(
        F.min(latest).alias("last"), F.count(F.lit(1)).alias("stays"),
        F.countDistinct(F.to_date("time")).alias("checkin_days"),
        F.min("time").alias("first_checkin"), F.max("time").alias("last_checkin"))
    return merged.select(
        "id", "last.name", "last.address", F.substring("id", 7, 6).alias("birth_month"), "stays", "checkin_days",
        F.coalesce("first_checkin", never).alias("first_checkin"), F.coalesce("last_checkin", never).alias("last_checkin"))


# ----------------------------------------------------------------------------
# Jobs over a data folder
# ----------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "guest_lines")


def guest_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten locations do guests come from, by the district code of their ID?"""
    return top_regions(_lines(spark, data_dir), load(spark, data_dir, "districts"))


def guest_top_districts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top ten district codes with names, saved as Parquet (failing if the path exists)."""
    out = out or fresh_path(spark, "top-districts")
    top_districts(_lines(spark, data_dir), load(spark, data_dir, "districts")
                  ).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def guest_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest rows and distinct ID prefixes missing from the district lookup."""
    return unknown_regions(_lines(spark, data_dir), load(spark, data_dir, "districts"))


def guests_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "province")


def guests_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest counts per 6-digit district code at the start of the ID number."""
    return guest_distribution(guest_records(_lines(spark, data_dir)), "district")


def guests_by_zodiac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per zodiac sign, grouping through the registered SQL function."""
    fn = g.register_sql_functions(spark)
    records = guest_records(_lines(spark, data_dir))
    return count_by(records.select(F.expr(f"{fn}(birthday)").alias("zodiac")), "zodiac")


def guests_by_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "surname")


def guests_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "gender")


def guests_by_zodiac_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "zodiac_gender")


def guests_by_birth_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "birth_year_gender")


def guests_by_checkin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_distribution(guest_records(_lines(spark, data_dir)), "checkin_hour")


def guest_record_routing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Route every line; each status is written to its own folder under ``out``.

    Returns the routed rows read back from the written output.
    """
    out = out or fresh_path(spark, "guest-routing")
    write_routed(route_records(_lines(spark, data_dir)), out)
    return spark.read.parquet(out).select("line", "file", "status")


def guest_routing_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per routing status, counted from the written per-status folders."""
    out = out or fresh_path(spark, "guest-routing")
    return write_routed(route_records(_lines(spark, data_dir)), out).select(
        "status", F.col("count").cast("long").alias("n"))


def guest_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return short_records(_lines(spark, data_dir))


def guest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named text columns applied at run time to raw lines, headers included."""
    names = {"name": NAME, "id": ID, "gender": GENDER, "birthday": BIRTHDAY,
             "address": ADDRESS, "email": EMAIL, "checkin": CHECKIN}
    return apply_schema(_lines(spark, data_dir), names, col="line")


def guest_enrichment(spark: SparkSession, data_dir: str, url: str,
                     table: str | None = None) -> DataFrame:
    """Typed, enriched guest records, stored once and appended to a database table."""
    records = materialize(enrich(_lines(spark, data_dir)), "guests")
    jdbc_io.write_jdbc(records, url, table or fresh_name("guests"), mode="append")
    return records


def guest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_guests(_lines(spark, data_dir))


def guest_id_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_usability(_lines(spark, data_dir))


def guest_gender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_quality(_lines(spark, data_dir))


def guest_repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_visitors(_lines(spark, data_dir))


def guest_format_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_validation(_lines(spark, data_dir))


def guest_archive_by_province(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append guest records to a province-partitioned Parquet catalog table."""
    table = table or fresh_name("guest_archive")
    return archive_by_province(_lines(spark, data_dir), table, fresh_path(spark, table))


def guest_table_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append qualified lines to a delimited-text catalog table."""
    table = table or fresh_name("guests_text")
    return load_qualified(_lines(spark, data_dir), table, fresh_path(spark, table))


def guest_table_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a table with the rejected lines of the register, then count both."""
    source = fresh_name("guest_lines_src")
    _lines(spark, data_dir).createOrReplaceTempView(source)
    target = target or fresh_name("guest_rejects")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} (line STRING, file STRING) USING parquet "
              f"LOCATION '{fresh_path(spark, target)}'")
    return overwrite_rejects(source, target)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic reports
# ----------------------------------------------------------------------------

_GUEST_FIELDS_SQL = """
WITH raw AS (
  SELECT line, file,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM guest_lines)
"""

_GUEST_ROWS_SQL = _GUEST_FIELDS_SQL + """,
guests AS (SELECT * FROM raw WHERE len(f) > 31 AND NOT list_contains(f, 'Name')),
attrs AS (
  SELECT f[1] AS name, f[5] AS id, f[8] AS address, f[32] AS checkin,
         CASE WHEN length(f[5]) = 18 AND regexp_full_match(substr(f[5], 17, 1), '[0-9]')
              THEN CASE WHEN CAST(substr(f[5], 17, 1) AS INT) % 2 = 0 THEN 'F' ELSE 'M' END
              ELSE '未知' END AS gender,
         CASE WHEN length(f[5]) = 18 THEN substr(f[5], 7, 8) END AS birthday,
         CASE WHEN length(f[5]) = 18 THEN substr(f[5], 7, 4) END AS birth_year
  FROM guests),
signs AS (
  SELECT *, CASE
      WHEN mmdd BETWEEN 120 AND 219 THEN '水瓶座' WHEN mmdd BETWEEN 220 AND 320 THEN '双鱼座'
      WHEN mmdd BETWEEN 321 AND 420 THEN '白羊座' WHEN mmdd BETWEEN 421 AND 521 THEN '金牛座'
      WHEN mmdd BETWEEN 522 AND 621 THEN '双子座' WHEN mmdd BETWEEN 622 AND 722 THEN '巨蟹座'
      WHEN mmdd BETWEEN 723 AND 823 THEN '狮子座' WHEN mmdd BETWEEN 824 AND 923 THEN '处女座'
      WHEN mmdd BETWEEN 924 AND 1023 THEN '天秤座' WHEN mmdd BETWEEN 1024 AND 1122 THEN '天蝎座'
      WHEN mmdd BETWEEN 1123 AND 1222 THEN '射手座' WHEN mmdd BETWEEN 1223 AND 1231 THEN '摩蝎座'
      WHEN mmdd BETWEEN 101 AND 119 THEN '摩蝎座' ELSE '未知' END AS zodiac
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(birthday, 5, 4), '[+-]?[0-9]+')
                       THEN CAST(substr(birthday, 5, 4) AS INT) END AS mmdd FROM attrs))
"""

GUESTS_BY_PROVINCE_SQL = _GUEST_ROWS_SQL + """
SELECT substr(id, 1, 2) AS province, count(*) AS n FROM signs GROUP BY 1
"""

GUESTS_BY_DISTRICT_SQL = _GUEST_ROWS_SQL + """
SELECT substr(id, 1, 6) AS district, count(*) AS n FROM signs GROUP BY 1
"""

GUESTS_BY_ZODIAC_SQL = _GUEST_ROWS_SQL + """
SELECT zodiac, count(*) AS n FROM signs GROUP BY 1
"""

GUESTS_BY_SURNAME_SQL = _GUEST_ROWS_SQL + """
SELECT substr(name, 1, 1) AS surname, count(*) AS n FROM signs GROUP BY 1
"""

GUESTS_BY_GENDER_SQL = _GUEST_ROWS_SQL + """
SELECT gender, count(*) AS n FROM signs GROUP BY 1
"""

GUESTS_BY_ZODIAC_GENDER_SQL = _GUEST_ROWS_SQL + """
SELECT zodiac, gender, count(*) AS n FROM signs GROUP BY 1, 2
"""

GUESTS_BY_BIRTH_YEAR_GENDER_SQL = _GUEST_ROWS_SQL + """
SELECT birth_year, gender, count(*) AS n FROM signs GROUP BY 1, 2
"""

GUESTS_BY_CHECKIN_HOUR_SQL = _GUEST_ROWS_SQL + """
SELECT CASE WHEN length(checkin) < 10 THEN '25'
            ELSE CAST(hour(try_strptime(checkin, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) END AS kf_hour,
       count(*) AS n
FROM signs GROUP BY 1
"""

GUEST_ENRICHMENT_SQL = _GUEST_ROWS_SQL + """
SELECT name, id, gender, birthday, address, zodiac,
       CASE WHEN length(checkin) < 10 THEN '25'
            ELSE CAST(hour(try_strptime(checkin, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) END AS kf_hour
FROM signs
"""

GUEST_ARCHIVE_SQL = _GUEST_ROWS_SQL + """
SELECT name, id, address, checkin, substr(id, 1, 2) AS province FROM signs
"""

GUEST_REPEAT_VISITORS_SQL = _GUEST_ROWS_SQL + """
SELECT id, name, address, count(*) AS n FROM signs GROUP BY 1, 2, 3
ORDER BY n DESC, id, name, address LIMIT 50
"""

GUEST_GENDER_QUALITY_SQL = _GUEST_ROWS_SQL + """
SELECT count(*) FILTER (WHERE gender IN ('M', 'F')) AS useful,
       count(*) FILTER (WHERE gender = '未知') AS useless
FROM signs
"""

GUEST_FORMAT_VALIDATION_SQL = _GUEST_FIELDS_SQL + """,
guests AS (SELECT f[5] AS id, f[23] AS email FROM raw
           WHERE len(f) > 31 AND NOT list_contains(f, 'Name')),
checks AS (
  SELECT 'id' AS "check", id AS v, regexp_full_match(id, '[0-9]{15}|[0-9]{17}[0-9Xx]') AS ok FROM guests
  UNION ALL
  SELECT 'email', email,
         regexp_full_match(email, '[A-Za-z0-9_-]+(\\.[A-Za-z0-9_-]+)*@[A-Za-z0-9_-]+(\\.[A-Za-z0-9_-]+)+')
  FROM guests)
SELECT "check",
       count(*) FILTER (WHERE v <> '' AND ok) AS n_valid,
       count(*) FILTER (WHERE v <> '' AND NOT ok) AS n_invalid,
       count(*) FILTER (WHERE v = '') AS n_empty
FROM checks GROUP BY 1
"""

_ID_ROWS_SQL = _GUEST_FIELDS_SQL + """,
idrows AS (SELECT f[5] AS id, substr(f[5], 1, 6) AS code FROM raw
           WHERE len(f) > 7 AND NOT list_contains(f, 'Name')),
names AS (SELECT code, arg_min(location, id) AS location FROM districts
          WHERE code IS NOT NULL GROUP BY code)
"""

GUEST_TOP_REGIONS_SQL = _ID_ROWS_SQL + """
SELECT n.location, count(*) AS n
FROM idrows r LEFT JOIN names n ON r.code = n.code
GROUP BY n.location
ORDER BY n DESC, n.location ASC NULLS FIRST LIMIT 10
"""

GUEST_TOP_DISTRICTS_SQL = _ID_ROWS_SQL + """
SELECT r.code, n.location, count(*) AS n
FROM idrows r LEFT JOIN names n ON r.code = n.code
GROUP BY r.code, n.location
ORDER BY n DESC, r.code LIMIT 10
"""

GUEST_UNKNOWN_REGIONS_SQL = _ID_ROWS_SQL + """
SELECT count(*) AS n_rows, count(DISTINCT code) AS n_prefixes
FROM idrows r WHERE NOT EXISTS (SELECT 1 FROM districts d WHERE d.code = r.code)
"""

GUEST_ID_USABILITY_SQL = _GUEST_FIELDS_SQL + """
SELECT CASE WHEN length(f[5]) = 18 THEN 'use' ELSE 'useless' END AS dtype, count(*) AS n
FROM raw WHERE len(f) > 7 AND NOT list_contains(f, 'Name') GROUP BY 1
"""

_ROUTED_SQL = _GUEST_FIELDS_SQL + """,
routed AS (
  SELECT line, file,
         CASE WHEN len(f) < 5 THEN 'malformed'
              WHEN NOT regexp_full_match(f[5], '[0-9]{17}[0-9Xx]') THEN 'bad_format'
              WHEN substr(f[5], 1, 2) NOT IN ('11','12','13','14','15','21','22','23',
                   '31','32','33','34','35','36','37','41','42','43','44','45','46',
                   '50','51','52','53','54','61','62','63','64','65','71','81','82','91')
                   THEN 'bad_province'
              ELSE 'qualified' END AS status,
         f
  FROM raw)
"""

GUEST_RECORD_ROUTING_SQL = _ROUTED_SQL + """
SELECT line, file, status FROM routed
"""

GUEST_ROUTING_COUNTS_SQL = _ROUTED_SQL + """
SELECT status, count(*) AS n FROM routed GROUP BY status
"""

GUEST_TABLE_LOAD_SQL = _ROUTED_SQL + """
SELECT f[1] AS name, f[5] AS id, f[6] AS gender, f[7] AS birthday, f[8] AS address,
       f[32] AS checkin
FROM routed WHERE status = 'qualified'
"""

GUEST_TABLE_OVERWRITE_SQL = _ROUTED_SQL + """
SELECT (SELECT count(*) FROM guest_lines) AS n_source,
       count(*) AS n_target
FROM routed WHERE status IN ('bad_format', 'bad_province')
"""

GUEST_SHORT_RECORDS_SQL = _GUEST_FIELDS_SQL + """
SELECT line, file, CAST(len(f) AS INT) AS n_fields FROM raw WHERE len(f) < 17
"""

GUEST_FIELDS_SQL = _GUEST_FIELDS_SQL + """
SELECT f[1] AS name, f[5] AS id, f[6] AS gender, f[7] AS birthday, f[8] AS address,
       f[23] AS email, f[32] AS checkin
FROM raw
"""

GUEST_MASTER_SQL = r"""
WITH s AS (SELECT DISTINCT line, rtrim(line, ',') AS l FROM guest_lines),
f AS (SELECT line, string_split(l, ',') AS f FROM s),
q AS (SELECT upper(f[5]) AS id, line, f[1] AS name, f[8] AS address,
             CASE WHEN regexp_full_match(f[32], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                  THEN try_strptime(f[32], '%Y-%m-%d %H:%M:%S') END AS time
      FROM f WHERE len(f) >= 32 AND NOT list_contains(f, 'Name') AND regexp_full_match(f[5], '\d{17}[0-9Xx]')
        AND substr(f[5], 1, 2) IN ({provinces})),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, line) AS rn FROM q)
SELECT id, max(name) FILTER (WHERE rn = 1) AS name, max(address) FILTER (WHERE rn = 1) AS address,
       substr(id, 7, 6) AS birth_month, count(*) AS stays, count(DISTINCT CAST(time AS DATE)) AS checkin_days,
       coalesce(min(time), TIMESTAMP '1990-01-01 00:00:00') AS first_checkin,
       coalesce(max(time), TIMESTAMP '1990-01-01 00:00:00') AS last_checkin
FROM r GROUP BY id
""".replace("{provinces}", ", ".join(f"'{p}'" for p in g.PROVINCE_CODES))
