"""Model jobs over a data folder: k-means on embeddings, least squares, recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.ml import learning as ml
from sparkwright.session import shared_dir
from sparkwright.sources.tables import load

# Fixed seeds so reruns give the same fits.
KMEANS_SEED = 1
SEGMENT_SEEDS = (1, 2, 3)
SPLIT_SEED = 42
ALS_SEED = 0


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.vectors(load(spark, data_dir, "embeddings"), "embedding")


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters of the embeddings (random initial centres), with sizes and cost."""
    return ml.kmeans_clusters(_vectors(spark, data_dir), k=2, max_iter=10, seed=KMEANS_SEED,
                              init="random")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of k-means for every k from 3 to 20."""
    return ml.kmeans_sweep(_vectors(spark, data_dir), range(3, 21), max_iter=30, seed=KMEANS_SEED)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of three 8-cluster fits; held-out vectors with their segment and distance."""
    assigned, _ = ml.kmeans_segments(_vectors(spark, data_dir), "vec_id", 8, 30, SEGMENT_SEEDS)
    return assigned


def kmeans_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning centres of ``kmeans_segments``."""
    _, centres = ml.kmeans_segments(_vectors(spark, data_dir), "vec_id", 8, 30, SEGMENT_SEEDS)
    return centres


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares without intercept on an 80/20 split; every vector scored."""
    scored, _ = ml.least_squares(_vectors(spark, data_dir), "vec_id", "label", (0.8, 0.2), SPLIT_SEED)
    return scored


def linear_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes and the test RMSE of ``linear_regression``."""
    _, summary = ml.least_squares(_vectors(spark, data_dir), "vec_id", "label", (0.8, 0.2), SPLIT_SEED)
    return summary


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.split_ratings(load(spark, data_dir, "ratings"))


def rating_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split of ``rating_split``."""
    return ml.split_sizes(rating_split(spark, data_dir)).select(
        "split", F.col("count").cast("long").alias("n"))


def rating_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.rating_candidates(load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"),
                                k=50, fraction=0.2, seed=ALS_SEED)


def _search(spark: SparkSession, data_dir: str):
    """The ratings by split, and the stored search over them: grid, chosen model and its parameters.

    The ratings have the ids that the model knows.
    """
    split = ml.with_als_ids(rating_split(spark, data_dir))
    return split, ml.saved_search(split, shared_dir(spark), seed=ALS_SEED)


def recommender_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of eight ALS models; the lowest is marked chosen."""
    _, (grid, _, _) = _search(spark, data_dir)
    return grid


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the chosen model against predicting the mean, with the gain."""
    split, (_, model, _) = _search(spark, data_dir)
    test = ml.als_input(split.where(F.col("split") == "test"))
    scored = ml.rmse(model.transform(test.select("user", "item", "rating")), "rating").first()
    test_rmse = float(scored["rmse"])
    base = ml.baseline_gain(split.where(F.col("split").isin("train", "validation")), test, test_rmse)
    return base.select(F.lit(test_rmse).alias("test_rmse"),
                       F.lit(int(scored["n_scored"])).cast("long").alias("n_scored"),
                       "n_total", "baseline_rmse", "gain_pct")


def movie_recommendations(spark: SparkSession, data_dir: str, personal: DataFrame, user_id: int = 0,
                          k: int = 50) -> DataFrame:
    """The best-scoring movies for a new user, given that user's ``personal`` ratings.

    The model has the parameters that the search chose and is trained anew with
    these ratings.
    """
    _, (_, _, params) = _search(spark, data_dir)
    return ml.recommend_to_new_user(load(spark, data_dir, "ratings"), personal, load(spark, data_dir, "movies"),
                                    params, user_id, k, ALS_SEED)


RATING_SPLIT_SQL = """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
FROM ratings
"""

RATING_SPLIT_SIZES_SQL = """
SELECT CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END AS split,
       count(*) AS n
FROM ratings GROUP BY 1
"""
