"""Movie ratings: summaries, top-k reports and audience breakdowns.

``ratings`` (user_id, movie_id, rating, ts) is the large, skewed table (one
movie draws a large share of ratings, a few users are very active);
``viewers`` and ``movies`` are per-user and per-movie dimensions. Every
report aggregates ratings first (partial aggregation absorbs the hot keys)
and attaches titles only to the few rows that survive a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkwright.operators.overlap import top_overlaps
from sparkwright.operators.relational import (count_by, lookup, semi_join, top_k,
                                              top_k_per_group)
from sparkwright.session import fresh_path, materialize
from sparkwright.sources.files import cast_columns, read_delimited
from sparkwright.sources.tables import load

RATING_TYPES = {"user_id": "long", "movie_id": "long", "rating": "int", "ts": "long"}


def load_rating_lines(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Convert ``user::movie::rating::time`` lines to a typed Parquet table at ``out``.

    Numbers may have spaces around them; a field that is no number is null, and
    no line is left out.
    """
    lines = read_delimited(spark, path, "::", ", ".join(f"{c} string" for c in RATING_TYPES))
    cast_columns(lines, RATING_TYPES, trim=True).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and distinct rated movies (exact)."""
    return ratings.agg(F.count(F.lit(1)).cast("long").alias("n_ratings"),
                       F.count_distinct("user_id").cast("long").alias("n_users"),
                       F.count_distinct("movie_id").cast("long").alias("n_movies"))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the stored title; null when the movie is unknown."""
    return lookup(df, movies.select("movie_id", "title"), "movie_id", "left")


def store_rating_days(ratings: DataFrame, store: str) -> None:
    """Add each day of ``ratings`` that ``store`` lacks, as bitmaps of the users and movies seen on it.

    Bitmaps merge exactly, so nothing else of the day is needed later. A day is stored
    once, when complete; loading it again changes nothing.
    """
    days = ratings.withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86_400).cast("int")))
    stored = _stored_days(ratings.sparkSession, store).select("day").distinct()
    seen = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
    ids = days.join(F.broadcast(stored), "day", "left_anti").select("day", F.inline(F.array(seen("user"), seen("movie"))))
    (ids.groupBy("day", "kind", F.bitmap_bucket_number("id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"), F.count(F.lit(1)).alias("n"))
        .repartition("day").write.mode("append").partitionBy("day").parquet(store))


def _stored_days(spark: SparkSession, store: str) -> DataFrame:
    schema = "kind string, bucket long, bits binary, n long, day date"
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def audience_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Ratings, active and new raters per stored day, with all users and movies seen so far (exact)."""
    days = Window.partitionBy("kind", "bucket").orderBy("day")
    stored = (_stored_days(spark, store).withColumn("total", F.bitmap_count(F.bitmap_or_agg("bits").over(days)))
              .withColumn("new", F.col("total") - F.coalesce(F.lag("total").over(days), F.lit(0))))
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    per_day = stored.groupBy("day").agg(
        of("user", F.col("n")).alias("n_ratings"), of("user", F.bitmap_count("bits")).alias("active_users"),
        of("user", F.col("new")).alias("new_users"), of("movie", F.col("new")).alias("new_movies"))
    # One row per day, however many ratings there are.
    so_far = Window.orderBy("day")
    return per_day.select("day", "n_ratings", "active_users", "new_users", F.sum("new_users").over(so_far).alias("total_users"),
                          F.sum("new_movies").over(so_far).alias("total_movies"))


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every rated movie, the ``k`` others whose audiences overlap most with its own (Jaccard similarity).

    Only movies that share a user meet. Repeated ratings count once.
    """
    best = top_overlaps(ratings.select("user_id", "movie_id").distinct(), "movie_id", "user_id", k)
    titles = movies.select(F.col("movie_id").alias("similar_id"), "title")
    return lookup(best, titles, "similar_id", "left").select(
        "movie_id", F.col("rank").cast("int").alias("rank"), "similar_id", "title", "n_common", "similarity")


def genre_audience(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings, raters, films and mean rating per genre, gender and age band.

    A rating counts in full for every genre of its film. Ratings are summed up per
    user and film first, so repeats don't take part in the joins.
    """
    genres = F.explode(F.array_distinct(F.filter(F.split("genres", r"\|", -1), lambda g: g != "")))
    films = movies.select("movie_id", genres.alias("genre"))
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    group = ["genre", "gender", "age"]
    return (lookup(lookup(pairs, viewers.select("user_id", "gender", "age"), "user_id", "inner"), films, "movie_id", "inner")
            .groupBy(*group).agg(
                F.sum("n").alias("n_ratings"), F.count_distinct("user_id").alias("n_raters"),
                F.count_distinct("movie_id").alias("n_movies"), (F.sum("stars") / F.sum("n")).alias("mean_rating")))


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest mean rating (no minimum vote count)."""
    per_movie = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                                F.count(F.lit(1)).alias("n"))
    best = top_k(per_movie, [F.desc("avg_rating"), F.asc("movie_id")], k)
    return (with_titles(best, movies).select("movie_id", "title", "avg_rating", "n")
            .orderBy(F.desc("avg_rating"), F.asc("movie_id")))


def most_active(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most ratings."""
    return top_k(count_by(ratings, "user_id"), [F.desc("n"), F.asc("user_id")], k)


def popular_by_age(ratings: DataFrame, viewers: DataFrame, movies: DataFrame, age: int = 18,
                   k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies among raters of one age band, with titles."""
    band = viewers.where(F.col("age") == age).select("user_id")
    counts = count_by(semi_join(ratings, band, "user_id"), "movie_id")
    best = top_k(counts, [F.desc("n"), F.asc("movie_id")], k)
    return (with_titles(best, movies).select("movie_id", "title", "n")
            .orderBy(F.desc("n"), F.asc("movie_id")))


def popular_by_gender(ratings: DataFrame, viewers: DataFrame, movies: DataFrame,
                      age: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies per gender (optionally within one age band)."""
    who = viewers if age is None else viewers.where(F.col("age") == age)
    rated = lookup(ratings.select("user_id", "movie_id"), who.select("user_id", "gender"),
                   "user_id", "inner")
    counts = count_by(rated, "gender", "movie_id")
    ranked = top_k_per_group(counts, ["gender"], [F.desc("n"), F.asc("movie_id")], k,
                             spread_by=["movie_id"])
    return with_titles(ranked, movies).select(
        "gender", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n")


def movie_audience(ratings: DataFrame, viewers: DataFrame, movies: DataFrame,
                   movie_id: int | None = 1, title: str | None = None) -> DataFrame:
    """Raters of one movie per (gender, age band).

    With ``title``, the movie is the lowest id whose title equals it ignoring
    case; no match gives no rows.
    """
    if title is not None:
        chosen = (movies.where(F.lower("title") == F.lower(F.lit(title)))
                  .agg(F.min("movie_id").alias("movie_id")).where(F.col("movie_id").isNotNull()))
        of_movie = ratings.join(F.broadcast(chosen), "movie_id", "left_semi")
    else:
        of_movie = ratings.where(F.col("movie_id") == movie_id)
    rated = lookup(of_movie.select("user_id"), viewers.select("user_id", "gender", "age"),
                   "user_id", "inner")
    return count_by(rated, "gender", "age")


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of known movies with title and genres."""
    return lookup(ratings, movies, "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres")


# ----------------------------------------------------------------------------
# Jobs over a data folder
# ----------------------------------------------------------------------------

def _t(spark, data_dir, name):
    return load(spark, data_dir, name)


def genre_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_audience(*[load(spark, data_dir, t) for t in ("ratings", "movies", "viewers")])


def audience_growth(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How does the rating audience grow? Brings the stored days up to date and reports on all of them."""
    store = store or fresh_path(spark, "rating-days")
    store_rating_days(load(spark, data_dir, "ratings"), store)
    return audience_by_day(spark, store)


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"))


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_summary(_t(spark, data_dir, "ratings"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def most_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active(_t(spark, data_dir, "ratings"))


def popular_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_by_age(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "viewers"),
                          _t(spark, data_dir, "movies"))


def popular_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_by_gender(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "viewers"),
                             _t(spark, data_dir, "movies"))


def movie_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_audience(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "viewers"),
                          _t(spark, data_dir, "movies"))


def rated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_titles(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

RATING_SUMMARY_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings
"""

TOP_RATED_MOVIES_SQL = """
SELECT r.movie_id, m.title, r.avg_rating, r.n
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM ratings GROUP BY 1) r
LEFT JOIN movies m USING (movie_id)
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

MOST_ACTIVE_RATERS_SQL = """
SELECT user_id, count(*) AS n FROM ratings GROUP BY 1 ORDER BY n DESC, user_id LIMIT 10
"""

POPULAR_BY_AGE_SQL = """
SELECT r.movie_id, m.title, r.n
FROM (SELECT movie_id, count(*) AS n FROM ratings
      WHERE user_id IN (SELECT user_id FROM viewers WHERE age = 18) GROUP BY 1) r
LEFT JOIN movies m USING (movie_id)
ORDER BY n DESC, movie_id LIMIT 10
"""

POPULAR_BY_GENDER_SQL = """
SELECT gender, CAST(rank AS INT) AS rank, movie_id, title, n FROM (
  SELECT c.gender, row_number() OVER (PARTITION BY c.gender ORDER BY c.n DESC, c.movie_id) AS rank,
         c.movie_id, m.title, c.n
  FROM (SELECT v.gender, r.movie_id, count(*) AS n
        FROM ratings r JOIN viewers v USING (user_id) GROUP BY 1, 2) c
  LEFT JOIN movies m USING (movie_id))
WHERE rank <= 10
"""

MOVIE_AUDIENCE_SQL = """
SELECT v.gender, v.age, count(*) AS n
FROM ratings r JOIN viewers v USING (user_id) WHERE r.movie_id = 1 GROUP BY 1, 2
"""

RATED_MOVIE_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r JOIN movies m USING (movie_id)
"""

GENRE_AUDIENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, gender, age, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_raters,
       count(DISTINCT r.movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ratings r JOIN g USING (movie_id) JOIN viewers v ON r.user_id = v.user_id
WHERE genre <> '' GROUP BY genre, gender, age
"""

AUDIENCE_GROWTH_SQL = """
WITH r AS (SELECT user_id, movie_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM ratings),
u AS (SELECT min(day) AS day, count(*) AS n FROM (SELECT user_id, min(day) AS day FROM r GROUP BY 1) GROUP BY day),
m AS (SELECT min(day) AS day, count(*) AS n FROM (SELECT movie_id, min(day) AS day FROM r GROUP BY 1) GROUP BY day),
d AS (SELECT day, count(*) AS n_ratings, count(DISTINCT user_id) AS active_users FROM r GROUP BY day)
SELECT day, n_ratings, active_users, CAST(coalesce((SELECT n FROM u WHERE u.day = d.day), 0) AS BIGINT) AS new_users,
       CAST((SELECT sum(n) FROM u WHERE u.day <= d.day) AS BIGINT) AS total_users,
       CAST((SELECT sum(n) FROM m WHERE m.day <= d.day) AS BIGINT) AS total_movies
FROM d
"""

SIMILAR_MOVIES_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
z AS (SELECT movie_id, count(*) AS size FROM s GROUP BY 1),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
j AS (SELECT p.*, n_common / (za.size + zb.size - n_common) AS similarity
      FROM p JOIN z za ON p.movie_id = za.movie_id JOIN z zb ON p.similar_id = zb.movie_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INT) AS rank FROM j)
SELECT k.movie_id, rank, similar_id, title, n_common, similarity
FROM k LEFT JOIN movies ON movies.movie_id = k.similar_id WHERE rank <= 10
"""
