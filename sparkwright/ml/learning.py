"""Clustering, regression and recommendation with ``pyspark.ml``.

Fits run on executors through Spark ML; only model parameters (k centres,
regression weights) come back to the driver. Inputs fitted repeatedly are
checkpointed into the shared folder so each fit reads materialised rows
rather than recomputing the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkwright.operators.ordered import dense_index
from sparkwright.operators.relational import one_row
from sparkwright.session import fresh_path, materialize, shared_dir


# ----------------------------------------------------------------------------
# Vectors and splits
# ----------------------------------------------------------------------------

def vectors(df: DataFrame, array_col: str = "embedding", dim: int | None = None,
            out: str = "features") -> DataFrame:
    """Rows whose array holds ``dim`` non-null numbers, with a dense vector column.

    Without ``dim`` the most common length is used. Rows with a null or
    wrong-length array, or a null element, are skipped.
    """
    arr = F.col(array_col).cast("array<double>")
    if dim is None:
        dim = (df.where(F.col(array_col).isNotNull())
               .groupBy(F.size(array_col).alias("d")).count()
               .orderBy(F.desc("count"), F.asc("d")).first()["d"])
    keep = (F.col(array_col).isNotNull() & (F.size(array_col) == dim)
            & F.forall(arr, lambda x: x.isNotNull()))
    return df.where(keep).withColumn(out, array_to_vector(arr))


def read_vectors(lines: DataFrame, sep: str = r"\s+", header_marker: str | None = None,
                 col: str = "value", out: str = "features") -> DataFrame:
    """Numeric text lines to dense vectors; tokens are trimmed and empty ones skipped.

    Lines containing ``header_marker`` (a header row) are dropped.
    """
    if header_marker:
        lines = lines.where(~F.col(col).contains(header_marker))
    tokens = F.filter(F.transform(F.split(F.trim(F.col(col)), sep), lambda t: F.trim(t)),
                      lambda t: t != "")
    return lines.where(F.size(tokens) > 0).select(
        array_to_vector(F.transform(tokens, lambda t: t.cast("double"))).alias(out))


def random_split(df: DataFrame, weights: Sequence[float], seed: int, id_col: str,
                 names: Sequence[str] = ("train", "test"), out: str = "split") -> DataFrame:
    """Label each row with a split drawn from a hash of its id and ``seed``.

    Deterministic however the data is partitioned or recomputed.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    expr, acc = None, 0.0
    for name, w in zip(names, weights):
        acc += w / total
        cond = u < acc
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr.otherwise(F.lit(names[-1])))


def split_sizes(df: DataFrame, col: str = "split") -> DataFrame:
    return df.groupBy(col).count()


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error over scored rows, with scored and total counts."""
    err = F.col(prediction) - F.col(label)
    scored = F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction))
    return predictions.agg(F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
                           F.count_if(scored).cast("long").alias("n_scored"),
                           F.count(F.lit(1)).cast("long").alias("n_total"))


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage into the shared checkpoint folder before repeated fits."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ----------------------------------------------------------------------------
# K-means
# ----------------------------------------------------------------------------

def kmeans_fit(vecs: DataFrame, k: int, max_iter: int, seed: int, init: str = "random"):
    return KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init, featuresCol="features").fit(vecs)


def within_cluster_cost(vecs: DataFrame, centres: list) -> float:
    """Sum of squared distances to the nearest of ``centres``.

    Spark's own training cost belongs to the centres before the last step.
    """
    return float(nearest_centre(vecs.select("features"), centres).agg(F.sum(F.col("distance") * F.col("distance"))).first()[0] or 0.0)


def kmeans_clusters(vecs: DataFrame, k: int = 2, max_iter: int = 10, seed: int = 1,
                    init: str = "random") -> DataFrame:
    """One row per cluster: centre, size and the total within-cluster cost."""
    model = kmeans_fit(vecs, k, max_iter, seed, init)
    spark = vecs.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center array<double>")
    sizes = model.transform(vecs).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).cast("long").alias("size"))
    cost = within_cluster_cost(vecs, model.clusterCenters())
    return (centres.join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.lit(cost).alias("cost")))


def kmeans_sweep(vecs: DataFrame, ks: Sequence[int] = range(3, 21), max_iter: int = 30,
                 seed: int = 1) -> DataFrame:
    """Within-cluster cost for each k, to choose the number of clusters."""
    data = _materialise(vecs.select("features"))
    rows = [(int(k), within_cluster_cost(data, kmeans_fit(data, k, max_iter, seed, "k-means||").clusterCenters()))
            for k in ks]
    return vecs.sparkSession.createDataFrame(rows, "k int, cost double")


def nearest_centre(vecs: DataFrame, centres: list, features: str = "features") -> DataFrame:
    """Index of the nearest centre (ties to the lower index) and the distance to it."""
    arr = vector_to_array(F.col(features))
    centre_list = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    sq = F.transform(centre_list, lambda c: F.aggregate(
        F.zip_with(F.col("_arr"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    with_d = vecs.withColumn("_arr", arr).withColumn("_sq", sq)
    best = F.array_min(F.col("_sq"))
    return (with_d.withColumn("cluster", (F.array_position(F.col("_sq"), best) - 1).cast("int"))
            .withColumn("distance", F.sqrt(best)).drop("_arr", "_sq"))


def kmeans_segments(vecs: DataFrame, id_col: str = "vec_id", k: int = 8, max_iter: int = 30,
                    seeds: Sequence[int] = (1, 2, 3)):
    """Fit on ids not divisible by 3, keep the lowest-cost run, segment the rest.

    Returns (assignments of held-out rows, winning centres).
    """
    train = _materialise(vecs.where(F.col(id_col) % 3 != 0).select("features"))
    test = vecs.where(F.col(id_col) % 3 == 0)
    centres = min((kmeans_fit(train, k, max_iter, s, "k-means||").clusterCenters() for s in seeds),
                  key=lambda c: within_cluster_cost(train, c))
    assigned = nearest_centre(test, centres).select(id_col, "cluster", "distance")
    spark = vecs.sparkSession
    centre_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                        "cluster int, center array<double>")
    return assigned, centre_rows


# ----------------------------------------------------------------------------
# Least squares
# ----------------------------------------------------------------------------

def least_squares(vecs: DataFrame, id_col: str = "vec_id", label: str = "label",
                  weights: Sequence[float] = (0.8, 0.2), seed: int = 42):
    """Fit ordinary least squares without intercept on a hash split; score every row.

    Training uses the labelled train rows; every vector, labelled or not, gets
    a prediction. Returns (predictions, summary) where summary has the split
    sizes and the RMSE over labelled test rows.
    """
    data = random_split(vecs.withColumn("label", F.col(label).cast("double")), weights, seed, id_col)
    # Rows without a label are scored but cannot take part in the fit.
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull() & ~F.isnan("label"))
    model = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                             regParam=0.0, solver="normal").fit(train)
    scored = model.transform(data).select(id_col, "split", "label", "prediction")
    test = scored.where(F.col("split") == "test")
    summary = one_row(rmse(test).select(F.col("rmse").alias("test_rmse")),
                      data.agg(F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
                               F.count_if(F.col("split") == "test").cast("long").alias("n_test")))
    return scored, summary


# ----------------------------------------------------------------------------
# Ratings: split, candidates, ALS
# ----------------------------------------------------------------------------

def split_ratings(ratings: DataFrame, personal: DataFrame | None = None) -> DataFrame:
    """``ts % 10``: 0-5 train, 6-7 validation, 8-9 test; personal rows join train."""
    d = F.pmod(F.col("ts"), F.lit(10))
    out = ratings.withColumn("split", F.when(d <= 5, "train").when(d <= 7, "validation")
                             .otherwise("test"))
    if personal is not None:
        out = out.unionByName(personal.withColumn("split", F.lit("train")))
    return out


def rating_candidates(ratings: DataFrame, movies: DataFrame, k: int = 50, fraction: float = 0.2,
                      seed: int = 0) -> DataFrame:
    """Movies kept with probability ``fraction`` (hash of id and seed) from the ``k`` most rated."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("movie_id")).limit(k)
    u = F.pmod(F.xxhash64(F.col("movie_id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    kept = top.where(u < fraction).select("movie_id")
    titles = movies.select("movie_id", "title")
    return kept.join(titles, "movie_id", "left").select("movie_id", "title")


GRID_RANKS = (8, 12)
GRID_REGS = (0.1, 10.0)
GRID_ITERS = (10, 20)


def _als(rank: int, reg: float, iters: int, seed: int = 0) -> ALS:
    return ALS(rank=rank, regParam=reg, maxIter=iters, userCol="user", itemCol="item",
               ratingCol="rating", coldStartStrategy="drop", seed=seed, nonnegative=False)


INT_MAX = 2**31 - 1


def als_input(ratings: DataFrame) -> DataFrame:
    """Integer user and item ids as ALS requires, with the rating as double.

    Ids already in the 32-bit range are used as they are; use ``rekey`` for
    wider ids. Casting an id out of range fails rather than wrapping.
    """
    return ratings.select(F.col("user_id").cast("int").alias("user"),
                          F.col("movie_id").cast("int").alias("item"),
                          F.col("rating").cast("double").alias("rating"), "user_id", "movie_id",
                          *[c for c in ratings.columns if c == "split"])


def rekey(ratings: DataFrame, movies: DataFrame | None = None):
    """Replace 64-bit user and movie ids by dense 0..n-1 ids for ALS.

    Returns (re-keyed ratings, user map, movie map); the maps turn model ids
    back into the original ones with a join.
    """
    users = dense_index(ratings, "user_id", "new_user")
    items_from = ratings if movies is None else ratings.select("movie_id").unionByName(movies.select("movie_id"))
    items = dense_index(items_from, "movie_id", "new_movie")
    keyed = (ratings.join(users, "user_id", "inner").join(items, "movie_id", "inner")
             .withColumn("user_id", F.col("new_user")).withColumn("movie_id", F.col("new_movie"))
             .drop("new_user", "new_movie"))
    return keyed, users, items


def ids_fit(df: DataFrame, *ids: str) -> bool:
    """Whether every value of the columns ``ids`` is in the 32-bit range that ALS takes."""
    outside = [~F.col(c).between(-INT_MAX - 1, INT_MAX) for c in ids]
    return df.where(reduce(or_, outside)).isEmpty()


def with_als_ids(ratings: DataFrame) -> DataFrame:
    """The ratings as they are if ALS can take their ids, else re-keyed and written once."""
    if ids_fit(ratings, "user_id", "movie_id"):
        return ratings
    keyed, _, _ = rekey(ratings)
    return materialize(keyed, "rekeyed-ratings")


def als_search(train: DataFrame, validation: DataFrame, ranks=GRID_RANKS, regs=GRID_REGS,
               iters=GRID_ITERS, seed: int = 0):
    """Fit every grid point on ``train``; return (grid table, best model, best params)."""
    train_m = _materialise(als_input(train).select("user", "item", "rating"))
    val = als_input(validation).select("user", "item", "rating")
    rows, best = [], None
    for rank in ranks:
        for reg in regs:
            for it in iters:
                model = _als(rank, reg, it, seed).fit(train_m)
                r = rmse(model.transform(val), "rating").first()
                val_rmse = float(r["rmse"]) if r["rmse"] is not None else float("inf")
                rows.append((rank, float(reg), it, val_rmse, int(r["n_scored"])))
                if best is None or val_rmse < best[0]:
                    best = (val_rmse, model, (rank, float(reg), it))
    spark = train.sparkSession
    grid = spark.createDataFrame(
        [(a, b, c, d, e, (a, b, c) == best[2]) for a, b, c, d, e in rows],
        "rank int, reg_param double, max_iter int, val_rmse double, n_scored long, chosen boolean")
    return grid, best[1], best[2]


GRID_SCHEMA = "rank int, reg_param double, max_iter int, val_rmse double, n_scored long, chosen boolean"


def saved_search(split: DataFrame, folder: str, seed: int = 0):
    """``als_search`` over a table from ``split_ratings``, run once for each content of it.

    The grid is stored below ``folder`` under a fingerprint of the rows, with the path
    of the chosen model, so later calls with the same ratings load both. Returns the
    same as ``als_search``.
    """
    spark = split.sparkSession
    rows = F.xxhash64("user_id", "movie_id", "rating", "split").cast("decimal(38, 0)")
    n, total = split.agg(F.count(F.lit(1)), F.sum(rows)).first()
    store = f"{folder}/model-search-{n}-{total}-{seed}"
    try:
        grid = spark.read.schema(GRID_SCHEMA + ", model string").parquet(store)
    except AnalysisException:
        found, model, _ = als_search(split.where("split = 'train'"), split.where("split = 'validation'"), seed=seed)
        path = fresh_path(spark, "recommender")
        model.save(path)
        # Written last and as a whole, so a stored grid always has its model.
        found.withColumn("model", F.lit(path)).coalesce(1).write.mode("append").parquet(store)
        grid = spark.read.schema(GRID_SCHEMA + ", model string").parquet(store)
    best = grid.where("chosen").orderBy("model").first()
    # Two first calls at the same time store one grid each; either will do.
    grid = grid.where(F.col("model") == best["model"]).drop("model")
    return grid, ALSModel.load(best["model"]), (best["rank"], best["reg_param"], best["max_iter"])


def baseline_gain(train_val: DataFrame, test: DataFrame, model_rmse: float) -> DataFrame:
    """RMSE of predicting the train-plus-validation mean, and the model's gain in percent."""
    mean = train_val.agg(F.avg("rating")).first()[0]
    base = test.agg(
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).cast("long").alias("n_total"))
    return base.withColumn("gain_pct", (F.col("baseline_rmse") - F.lit(model_rmse))
                           / F.col("baseline_rmse") * 100)


def recommend(model, ratings: DataFrame, movies: DataFrame, user_id: int, k: int = 50,
              maps: Sequence[DataFrame] | None = None) -> DataFrame:
    """The ``k`` best-scoring movies the user has not rated, with titles and ranks.

    ``maps`` are the user and movie maps of ``rekey`` if the model was trained on
    re-keyed ratings; ``ratings`` and ``movies`` have the original ids in any case.
    """
    rated = ratings.where(F.col("user_id") == user_id).select("movie_id").distinct()
    candidates = movies.select("movie_id", "title").join(rated, "movie_id", "left_anti")
    user, item = F.lit(user_id), F.col("movie_id")
    if maps:
        users, items = maps
        candidates = (candidates.join(items, "movie_id")
                      .crossJoin(F.broadcast(users.where(F.col("user_id") == user_id).select("new_user"))))
        user, item = F.col("new_user"), F.col("new_movie")
    candidates = candidates.withColumn("user", user.cast("int")).withColumn("item", item.cast("int"))
    scored = model.transform(candidates).where(~F.isnan("prediction"))
    best = scored.orderBy(F.desc("prediction"), F.asc("movie_id")).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("prediction"), F.asc("movie_id")))
                       .cast("int").alias("rank"), "movie_id", "title",
                       F.col("prediction").cast("double").alias("score"))


def recommend_to_new_user(ratings: DataFrame, personal: DataFrame, movies: DataFrame, params: tuple[int, float, int],
                          user_id: int = 0, k: int = 50, seed: int = 0) -> DataFrame:
    """Recommendations for a user known only by the ``personal`` ratings.

    A model with ``params`` (rank, regularisation, iterations) is trained on the
    training split with these ratings added, since a factor model can score nobody
    it wasn't trained with.
    """
    split = keyed = split_ratings(ratings, personal)
    maps = None
    if not (ids_fit(split, "user_id", "movie_id") and ids_fit(movies, "movie_id")):
        keyed, *maps = rekey(split, movies)
    train = _materialise(als_input(keyed.where("split = 'train'")).select("user", "item", "rating"))
    return recommend(_als(*params, seed).fit(train), split, movies, user_id, k, maps)
