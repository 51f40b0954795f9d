"""Shop members and orders: order statistics, member profiles, loads.

``purchases`` is the largest table and one member account places a large
share of all orders, so member filters are pushed into the scan, per-member
figures are pre-aggregated before meeting ``members``, and membership checks
join a distinct member list, so a repeated member row never multiplies orders.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.time import parse_date, with_calendar
from sparkwright.ml.learning import read_vectors
from sparkwright.operators.relational import count_by, lookup, top_k
from sparkwright.session import fresh_name, fresh_path, materialize
from sparkwright.sources import jdbc as jdbc_io
from sparkwright.sources.files import read_libsvm, read_lines, register_json_table
from sparkwright.sources.tables import load

PURCHASE_COLUMNS = ["order_id", "order_date", "product_id", "price", "user_id"]


def orders_in_year(purchases: DataFrame, members: DataFrame, year: int = 2015) -> DataFrame:
    """Orders in ``year``, those by known members, and their distinct buyers.

    The year is the text before the first ``-`` of the date, so orders with an
    impossible day still count. Orders are first counted per buyer, so the
    membership join sees one row per buyer however skewed the buyers are.
    """
    in_year = purchases.where(F.substring_index("order_date", "-", 1) == str(year))
    per_buyer = count_by(in_year.select("user_id"), "user_id")
    known = members.select("user_id").distinct().withColumn("known", F.lit(True))
    flagged = lookup(per_buyer, known, "user_id", "left")
    is_known = F.coalesce(F.col("known"), F.lit(False))
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce(F.sum(F.when(is_known, F.col("n"))), F.lit(0)).cast("long").alias("n_matched"),
        F.count_if(is_known).cast("long").alias("n_buyers"))


def member_orders(purchases: DataFrame, members: DataFrame, user_id: str) -> DataFrame:
    """Purchases rows of one member, provided the member exists."""
    mine = purchases.where(F.col("user_id") == user_id)
    exists = members.where(F.col("user_id") == user_id).select("user_id").limit(1)
    return mine.join(F.broadcast(exists), "user_id", "left_semi")


def orders_of_member_rows(purchases: DataFrame, members: DataFrame, user_id: str = "1") -> DataFrame:
    return member_orders(purchases, members, user_id).select("order_id", "product_id", "price")


def member_price_stats_rows(purchases: DataFrame, members: DataFrame, user_id: str = "10") -> DataFrame:
    """Highest, lowest and mean order price of one member; no row without orders."""
    return member_orders(purchases, members, user_id).groupBy("user_id").agg(
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).cast("long").alias("n"))


def average_age(members: DataFrame) -> DataFrame:
    """Sum, count and mean of ages over all rows (one aggregate pass)."""
    return members.agg(F.sum("age").cast("long").alias("total"),
                       F.count(F.lit(1)).cast("long").alias("n")).withColumn(
        "avg", F.col("total") / F.col("n"))


def height_extremes(members: DataFrame) -> DataFrame:
    """Count, shortest and tallest height for genders M and F."""
    return members.where(F.col("gender").isin("M", "F")).groupBy("gender").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("height_cm").alias("lowest"),
        F.max("height_cm").alias("highest"))


def height_report(members: DataFrame) -> DataFrame:
    """Tall men and women counts, mean male height and maximum female height."""
    g, h = F.col("gender"), F.col("height_cm")
    return members.agg(
        F.count_if((g == "M") & (h > 180)).cast("long").alias("men_over_180"),
        F.count_if((g == "F") & (h > 170)).cast("long").alias("women_over_170"),
        F.avg(F.when(g == "M", h)).alias("avg_male"),
        F.max(F.when(g == "F", h)).alias("max_female"))


def tallest(members: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` tallest member rows (repeated rows stay separate)."""
    rows = members.where(F.col("height_cm").isNotNull()).select("user_id", "gender", "height_cm")
    return top_k(rows, [F.desc("height_cm"), F.asc("user_id"), F.asc_nulls_first("gender")], k)


def product_price_stats(purchases: DataFrame) -> DataFrame:
    """Per product: orders, minimum, sum and mean price."""
    return purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("price").alias("min_price"),
        F.sum("price").cast("long").alias("sum_price"), F.avg("price").alias("avg_price"))


def teenager_labels(members: DataFrame) -> DataFrame:
    """Members aged 13-19 rendered as a labelled string and a name-to-value map."""
    teen = members.where(F.col("age").between(13, 19))
    age = F.col("age").cast("string")
    return teen.select(
        "user_id",
        F.concat(F.lit("Id: "), F.col("user_id"), F.lit(", Age: "), age).alias("label"),
        F.create_map(F.lit("user_id"), F.col("user_id"), F.lit("age"), age).alias("fields"))


def split_valid_dates(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a real ``yyyy-M-d`` date, untouched rows with an impossible one)."""
    day = parse_date(F.col("order_date"), "yyyy-M-d")
    valid = purchases.where(day.isNotNull()).withColumn("order_date", day).select(*PURCHASE_COLUMNS)
    invalid = purchases.where(day.isNull())
    return valid, invalid


def load_purchases(purchases: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Write valid rows as typed Parquet and quarantine rows with impossible dates."""
    valid, invalid = split_valid_dates(purchases)
    valid.write.mode("error").parquet(out)
    invalid.write.mode("error").parquet(quarantine)
    return purchases.sparkSession.read.parquet(out)


def order_calendar(purchases: DataFrame) -> DataFrame:
    """Calendar anchors (previous day, Monday-Sunday week, month bounds) per order date."""
    valid, _ = split_valid_dates(purchases)
    days = valid.select(F.col("order_date").alias("day")).distinct()
    return with_calendar(days, "day").select("day", "prev_day", "week_start", "week_end",
                                             "month_start", "month_end")


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first order, how many buyers ordered in that and each later month.

    Orders are reduced to distinct buyer-months before buyers are looked at, so an
    account with very many orders weighs no more than its months.
    """
    valid, _ = split_valid_dates(purchases)
    months = valid.select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort").cast("int")
    counts = cohorts.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    first = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("buyers") / first)


def buyer_accounts(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """One row per buyer: whether a member, orders, money spent, first and last order day.

    Copies of an order count once. An order with an impossible date counts, but gives no day.
    """
    day = parse_date(F.col("order_date"), "yyyy-M-d")
    accounts = purchases.dropDuplicates(["order_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("spent"),
        F.min(day).alias("first_order"), F.max(day).alias("last_order"))
    known = members.select("user_id").distinct().withColumn("known", F.lit(True))
    return lookup(accounts, known, "user_id", "left").select(
        "user_id", F.coalesce("known", F.lit(False)).alias("known"), "n_orders", "spent", "first_order", "last_order")


def save_buyer_tables(purchases: DataFrame, members: DataFrame, totals: str, profiles: str, buckets: int = 64) -> None:
    """Save orders per buyer and product, and member profiles, as catalog tables bucketed by ``user_id``.

    Joins and groupings by buyer then read matching buckets and shuffle nothing. An
    account with very many orders has one row per product, so no bucket is large.
    """
    orders = purchases.dropDuplicates(["order_id"]).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("revenue"))
    people = members.select("user_id", "region", "role", "gender").dropDuplicates(["user_id"])
    for rows, table in ((orders, totals), (people, profiles)):
        # One task per bucket, so each is one file.
        (rows.repartition(buckets, "user_id").write.mode("overwrite").bucketBy(buckets, "user_id").sortBy("user_id")
             .saveAsTable(table))


def segment_sales(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per product and customer group, from the tables of ``save_buyer_tables``.

    Buyers who are no members form groups of their own, with ``known`` false.
    """
    sold = totals.join(profiles.withColumn("known", F.lit(True)), "user_id", "left")
    group = ["product_id", F.coalesce("known", F.lit(False)).alias("known"), "region", "role", "gender"]
    return sold.groupBy(*group).agg(F.sum("n_orders").alias("n_orders"), F.count(F.lit(1)).alias("n_buyers"),
                                    F.sum("revenue").alias("revenue"))


def spend_vectors(purchases: DataFrame, members: DataFrame, products: int = 10) -> DataFrame:
    """Per member with orders: ``label`` (age) and ``features``, the money spent on each product.

    Copies of an order or a member count once.
    """
    orders = (purchases.select("order_id", "user_id", "product_id", "price").dropDuplicates(["order_id"])
                       .where(F.col("product_id").between(1, products)))
    spent = [F.sum(F.when(F.col("product_id") == p, F.col("price")).otherwise(0)).cast("double") for p in range(1, products + 1)]
    buyers = orders.groupBy("user_id").agg(F.array(*spent).alias("features"))
    return (buyers.join(members.select("user_id", F.col("age").cast("double").alias("label")).dropDuplicates(["user_id"]), "user_id")
                  .select("label", "features"))


def write_vectors(vectors: DataFrame, text_path: str, libsvm_path: str) -> None:
    """Store ``features`` as comma-separated numbers under a header, and with ``label`` as LIBSVM text."""
    size = F.size("features")
    n = vectors.agg(F.max(size)).first()[0] or 0
    vectors.select(*[F.col("features")[i].alias(f"product_{i + 1}") for i in range(n)]).write.option("header", True).csv(text_path)
    vectors.select("label", array_to_vector("features").alias("features")).write.format("libsvm").save(libsvm_path)


def members_json_roundtrip(members: DataFrame, folder: str, table: str) -> DataFrame:
    """Write members as JSON lines, register an external table over them, read it back.

    A column without any value has no field in the lines, and comes back as nulls of its type.
    """
    members.write.mode("error").json(folder)
    back = register_json_table(members.sparkSession, table, folder)
    # Whole numbers in JSON are read as long.
    kinds = {f.name: "long" if isinstance(f.dataType, T.IntegralType) else f.dataType for f in members.schema}
    return back.select(*[F.col(c) if c in back.columns else F.lit(None).cast(kind).alias(c)
                         for c, kind in kinds.items()])


# ----------------------------------------------------------------------------
# Jobs over a data folder
# ----------------------------------------------------------------------------

def _t(spark, data_dir, name):
    return load(spark, data_dir, name)


def refresh_buyer_accounts(spark: SparkSession, data_dir: str, url: str, table: str = "buyer_accounts") -> DataFrame:
    """Bring a database table of buyer accounts up to date and return it."""
    accounts = buyer_accounts(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"))
    jdbc_io.upsert_jdbc(accounts, url, table, "user_id")
    return jdbc_io.read_jdbc(spark, url, table)


def segment_sales_job(spark: SparkSession, data_dir: str, totals: str | None = None,
                      profiles: str | None = None) -> DataFrame:
    """Which customer groups buy which products?"""
    totals, profiles = totals or fresh_name("buyer_products"), profiles or fresh_name("buyer_profiles")
    save_buyer_tables(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"), totals, profiles)
    return segment_sales(spark.table(totals), spark.table(profiles))


def orders_in_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_in_year(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"))


def orders_of_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_of_member_rows(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"))


def member_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_price_stats_rows(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"))


def member_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_age(_t(spark, data_dir, "members"))


def height_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return height_extremes(_t(spark, data_dir, "members"))


def height_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return height_report(_t(spark, data_dir, "members"))


def tallest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallest(_t(spark, data_dir, "members"))


def members_by_region_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(_t(spark, data_dir, "members"), "region", "gender")


def product_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_stats(_t(spark, data_dir, "purchases"))


def teenager_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return teenager_labels(_t(spark, data_dir, "members"))


def purchase_load(spark: SparkSession, data_dir: str, out: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    out = out or fresh_path(spark, "purchases")
    return load_purchases(_t(spark, data_dir, "purchases"), out,
                          quarantine or out + "-quarantine")


def buyer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_retention(_t(spark, data_dir, "purchases"))


def member_spend_vectors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Members' spending as training vectors, written below ``out`` and read back from LIBSVM.

    The job fails if the vectors stored as plain numbers differ from those.
    """
    out = out or fresh_path(spark, "spend-vectors")
    vectors = materialize(spend_vectors(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members")), "spend")
    write_vectors(vectors, f"{out}/text", f"{out}/libsvm")
    stored = read_libsvm(spark, f"{out}/libsvm", 10).select("label", vector_to_array("features").alias("features"))
    text = read_vectors(read_lines(spark, f"{out}/text"), ",", header_marker="product_1")
    checksum = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("features").cast("decimal(38,0)"))).first()
    if checksum(stored) != checksum(text.select(vector_to_array("features").alias("features"))):
        raise RuntimeError(f"the vectors below {out} differ between text and LIBSVM")
    return stored


def order_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_calendar(_t(spark, data_dir, "purchases"))


def members_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_name("members_json")
    return members_json_roundtrip(_t(spark, data_dir, "members"), fresh_path(spark, table), table)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

ORDERS_IN_YEAR_SQL = """
WITH y AS (SELECT * FROM purchases WHERE split_part(order_date, '-', 1) = '2015'),
     m AS (SELECT * FROM y WHERE user_id IN (SELECT user_id FROM members))
SELECT (SELECT count(*) FROM y) AS n_orders, count(*) AS n_matched,
       count(DISTINCT user_id) AS n_buyers
FROM m
"""

ORDERS_OF_MEMBER_SQL = """
SELECT order_id, product_id, price FROM purchases
WHERE user_id = '1' AND EXISTS (SELECT 1 FROM members WHERE user_id = '1')
"""

MEMBER_PRICE_STATS_SQL = """
SELECT user_id, max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price,
       count(*) AS n
FROM purchases WHERE user_id = '10' AND EXISTS (SELECT 1 FROM members WHERE user_id = '10')
GROUP BY user_id
"""

MEMBER_AVERAGE_AGE_SQL = """
SELECT CAST(sum(age) AS BIGINT) AS total, count(*) AS n, sum(age) / count(*) AS avg FROM members
"""

HEIGHT_EXTREMES_SQL = """
SELECT gender, count(*) AS n, min(height_cm) AS lowest, max(height_cm) AS highest
FROM members WHERE gender IN ('M', 'F') GROUP BY gender
"""

HEIGHT_REPORT_SQL = """
SELECT count(*) FILTER (WHERE gender = 'M' AND height_cm > 180) AS men_over_180,
       count(*) FILTER (WHERE gender = 'F' AND height_cm > 170) AS women_over_170,
       avg(height_cm) FILTER (WHERE gender = 'M') AS avg_male,
       max(height_cm) FILTER (WHERE gender = 'F') AS max_female
FROM members
"""

TALLEST_MEMBERS_SQL = """
SELECT user_id, gender, height_cm FROM members WHERE height_cm IS NOT NULL
ORDER BY height_cm DESC, user_id, gender NULLS FIRST LIMIT 50
"""

MEMBERS_BY_REGION_GENDER_SQL = """
SELECT region, gender, count(*) AS n FROM members GROUP BY 1, 2
"""

PRODUCT_PRICE_STATS_SQL = """
SELECT product_id, count(*) AS n, min(price) AS min_price, CAST(sum(price) AS BIGINT) AS sum_price,
       avg(price) AS avg_price
FROM purchases GROUP BY 1
"""

TEENAGER_LABELS_SQL = """
SELECT user_id, 'Id: ' || user_id || ', Age: ' || CAST(age AS VARCHAR) AS label,
       MAP {'user_id': user_id, 'age': CAST(age AS VARCHAR)} AS fields
FROM members WHERE age BETWEEN 13 AND 19
"""

_VALID_DATES_SQL = """
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d
  FROM purchases)
"""

PURCHASE_LOAD_SQL = _VALID_DATES_SQL + """
SELECT order_id, d AS order_date, product_id, price, user_id FROM v WHERE d IS NOT NULL
"""

ORDER_CALENDAR_SQL = _VALID_DATES_SQL + """
SELECT DISTINCT d AS day, d - 1 AS prev_day,
       date_trunc('week', d)::DATE AS week_start, date_trunc('week', d)::DATE + 6 AS week_end,
       date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end
FROM v WHERE d IS NOT NULL
"""

MEMBERS_JSON_TABLE_SQL = """
SELECT user_id, gender, CAST(age AS BIGINT) AS age, register_date, role, region,
       CAST(height_cm AS BIGINT) AS height_cm
FROM members
"""

BUYER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', try_strptime(order_date, '%Y-%m-%d'))::DATE AS month
           FROM purchases WHERE try_strptime(order_date, '%Y-%m-%d') IS NOT NULL),
c AS (SELECT month, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, count(*) AS buyers FROM c GROUP BY 1, 2)
SELECT cohort, months_since, buyers, buyers / max(buyers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS share
FROM n
"""

MEMBER_SPEND_VECTORS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, price FROM purchases WHERE product_id BETWEEN 1 AND 10),
m AS (SELECT DISTINCT user_id, age FROM members)
SELECT CAST(age AS DOUBLE) AS label, [{sums}] AS features
FROM o JOIN m USING (user_id) GROUP BY user_id, age
""".replace("{sums}", ", ".join(f"CAST(coalesce(sum(price) FILTER (WHERE product_id = {p}), 0) AS DOUBLE)" for p in range(1, 11)))

_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
m AS (SELECT DISTINCT ON (user_id) * FROM members)
"""

BUYER_ACCOUNTS_SQL = _ORDERS_SQL + """
SELECT user_id, user_id IN (SELECT user_id FROM m) AS known, count(*) AS n_orders, CAST(sum(price) AS BIGINT) AS spent,
       CAST(min(try_strptime(order_date, '%Y-%-m-%-d')) AS DATE) AS first_order,
       CAST(max(try_strptime(order_date, '%Y-%-m-%-d')) AS DATE) AS last_order
FROM o GROUP BY user_id
"""

SEGMENT_SALES_SQL = _ORDERS_SQL + """
SELECT product_id, m.user_id IS NOT NULL AS known, region, role, gender, count(*) AS n_orders,
       count(DISTINCT o.user_id) AS n_buyers, CAST(sum(price) AS BIGINT) AS revenue
FROM o LEFT JOIN m ON o.user_id = m.user_id GROUP BY ALL
"""
