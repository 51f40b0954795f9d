"""Model jobs: planted structure is recovered and the stated laws hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.ml import learning as ml
from sparkwright.plans import models as md
from tests.conftest import assert_same_rows, data_dir, duck


def _points(spark, rows):
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)],
                               "vec_id long, embedding array<double>")
    return ml.vectors(df, "embedding")


def test_kmeans_recovers_two_clusters(spark):
    pts = [(x, x, x) for x in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)]
    got = sorted(ml.kmeans_clusters(_points(spark, pts), k=2, max_iter=10, seed=1).collect(),
                 key=lambda r: r.center[0])
    assert [round(r.center[0], 6) for r in got] == [0.1, 9.1]
    assert [r.size for r in got] == [3, 3]
    assert round(got[0].cost, 6) == 0.12


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_kmeans_cost_laws(spark, folder):
    path = data_dir(folder)
    clusters = md.kmeans_cost(spark, path).collect()
    vecs = md._vectors(spark, path)
    assert sum(r.size for r in clusters) == vecs.count()
    centres = [r.center for r in sorted(clusters, key=lambda r: r.cluster)]
    recomputed = ml.nearest_centre(vecs, centres).agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert abs(recomputed - clusters[0].cost) <= 1e-6 * max(1.0, recomputed)


def test_vectors_skip_bad_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [0.5, 0.5])],
                               "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in ml.vectors(df, "embedding").collect()) == [1, 5]


def test_kmeans_sweep_bounded_by_single_centre(spark):
    vecs = _points(spark, [(i % 7, (i * 3) % 11, i % 5) for i in range(60)])
    sweep = ml.kmeans_sweep(vecs, range(3, 6), max_iter=30, seed=1).collect()
    arr = np.array([[i % 7, (i * 3) % 11, i % 5] for i in range(60)], dtype=float)
    total = float(((arr - arr.mean(axis=0)) ** 2).sum())
    assert [r.k for r in sweep] == [3, 4, 5]
    assert all(0 <= r.cost <= total for r in sweep)


def test_segments_use_nearest_winning_centre(spark):
    path = data_dir("sf0.01")
    vecs = md._vectors(spark, path)
    assigned, centres = ml.kmeans_segments(vecs, "vec_id", 8, 30, (1, 2, 3))
    rows = assigned.collect()
    assert len(rows) == vecs.where(F.col("vec_id") % 3 == 0).count()
    c = np.array([r.center for r in sorted(centres.collect(), key=lambda r: r.cluster)])
    emb = {r.vec_id: np.array(r.embedding, dtype=float) for r in vecs.select("vec_id", "embedding").collect()}
    for r in rows[:50]:
        d = np.sqrt(((c - emb[r.vec_id]) ** 2).sum(axis=1))
        assert r.cluster == int(np.argmin(d)) and abs(r.distance - d.min()) < 1e-6


def test_least_squares_reproduces_ols(spark):
    path = data_dir("sf0.01")
    scored, summary = ml.least_squares(md._vectors(spark, path), "vec_id", "label", (0.8, 0.2), 42)
    rows = {r.vec_id: r for r in scored.collect()}
    emb = {r.vec_id: np.array(r.embedding, dtype=float)
           for r in md._vectors(spark, path).select("vec_id", "embedding").collect()}
    train = [v for v, r in rows.items() if r.split == "train"]
    X = np.stack([emb[v] for v in train])
    y = np.array([rows[v].label for v in train])
    w, *_ = np.linalg.lstsq(X, y, rcond=None)
    for v in list(rows)[:100]:
        assert abs(rows[v].prediction - float(emb[v] @ w)) < 1e-4
    s = summary.first()
    assert s.n_train + s.n_test == len(rows) and s.n_test > 0 and s.test_rmse >= 0


def test_rating_split_matches_sql(spark):
    path = data_dir("sf0.01")
    assert_same_rows(md.rating_split(spark, path), duck(path).execute(md.RATING_SPLIT_SQL).df())


def test_rating_split_sizes_match_sql(spark):
    path = data_dir("sf0.01")
    assert_same_rows(md.rating_split_sizes(spark, path), duck(path).execute(md.RATING_SPLIT_SIZES_SQL).df())


def test_rating_candidates_properties(spark):
    path = data_dir("sf0.01")
    got = md.rating_candidates(spark, path).collect()
    top = duck(path).execute("SELECT movie_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, movie_id "
                             "LIMIT 50").fetchall()
    ids = [r.movie_id for r in got]
    assert 1 <= len(ids) <= 25 and len(set(ids)) == len(ids)
    assert set(ids) <= {t[0] for t in top}
    assert ids == [r.movie_id for r in md.rating_candidates(spark, path).collect()]


def test_als_beats_mean_on_low_rank_ratings(spark):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 2)), rng.normal(size=(30, 2))
    rows = []
    for u in range(40):
        for i in range(30):
            if rng.random() < 0.6:
                rows.append((u, i, float(np.clip(3 + users[u] @ items[i], 1, 5)), int(rng.integers(0, 10))))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    split = ml.split_ratings(df)
    grid, model, best = ml.als_search(split.where("split = 'train'"), split.where("split = 'validation'"),
                                      ranks=(2,), regs=(0.1, 10.0), iters=(10,))
    g = grid.collect()
    assert sum(r.chosen for r in g) == 1
    chosen = [r for r in g if r.chosen][0]
    mean = split.where("split = 'train'").agg(F.avg("rating")).first()[0]
    val = split.where("split = 'validation'").toPandas()
    assert chosen.val_rmse < float(np.sqrt(((val.rating - mean) ** 2).mean()))
    assert chosen.val_rmse == min(r.val_rmse for r in g)
    movies = spark.createDataFrame([(i, f"m{i}") for i in range(30)], "movie_id long, title string")
    recs = ml.recommend(model, df, movies, user_id=0, k=5).collect()
    rated0 = {r[1] for r in rows if r[0] == 0}
    assert 0 < len(recs) <= 5 and not ({r.movie_id for r in recs} & rated0)
    assert [r.score for r in recs] == sorted((r.score for r in recs), reverse=True)


def test_baseline_gain_compares_with_the_mean(spark):
    train = spark.createDataFrame([(2,), (4,)], "rating int")
    test = spark.createDataFrame([(1,), (5,), (3,)], "rating int")
    got = ml.baseline_gain(train, test, 0.5).first()
    base = (8 / 3) ** 0.5
    assert got.n_total == 3 and abs(got.baseline_rmse - base) < 1e-9
    assert abs(got.gain_pct - (base - 0.5) / base * 100) < 1e-9


def test_recommender_evaluation_covers_the_test_split(spark):
    path = data_dir("sf0.001")
    got = md.recommender_evaluation(spark, path).first().asDict()
    sizes = {r.split: r.n for r in md.rating_split_sizes(spark, path).collect()}
    assert got["n_total"] == sizes["test"] and got["baseline_rmse"] > 0
    gain = (got["baseline_rmse"] - got["test_rmse"]) / got["baseline_rmse"] * 100
    assert abs(got["gain_pct"] - gain) < 1e-6


def test_a_new_user_gets_movies_of_the_taste_shown(spark):
    # Made-up ratings: even users love even movies, odd users odd ones.
    rng = np.random.default_rng(6)
    rows = [(u, m, 5 if u % 2 == m % 2 else 1, int(rng.integers(0, 6)))
            for u in range(1, 41) for m in range(40) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long")
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(45)], "movie_id long, title string")
    personal = spark.createDataFrame([(0, m, 5, 0) for m in (1, 7, 13)], ratings.schema)
    got = ml.recommend_to_new_user(ratings, personal, movies, (4, 0.1, 10), k=12).collect()
    assert [r.rank for r in got] == list(range(1, 13)) and len({r.movie_id for r in got}) == 12
    assert all(r.movie_id % 2 == 1 and r.movie_id not in (1, 7, 13) and r.movie_id < 40 for r in got)
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_a_new_user_gets_movies_with_ids_beyond_32_bits(spark):
    # Made-up ratings: even users love even movies, odd users odd ones.
    far = 5_000_000_000
    rng = np.random.default_rng(6)
    rows = [(u + far, m + far, 5 if u % 2 == m % 2 else 1, int(rng.integers(0, 6)))
            for u in range(1, 41) for m in range(40) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long")
    movies = spark.createDataFrame([(m + far, f"m{m}") for m in range(45)], "movie_id long, title string")
    personal = spark.createDataFrame([(0, m + far, 5, 0) for m in (1, 7, 13)], ratings.schema)
    got = ml.recommend_to_new_user(ratings, personal, movies, (4, 0.1, 10), k=12).collect()
    liked = [r.movie_id - far for r in got]
    assert [r.rank for r in got] == list(range(1, 13)) and len(set(liked)) == 12
    assert all(m % 2 == 1 and m not in (1, 7, 13) and m < 40 for m in liked)
    assert [r.title for r in got] == [f"m{m}" for m in liked]


def test_a_model_search_is_stored_and_loaded(spark, tmp_path, monkeypatch):
    split = md.rating_split(spark, data_dir("sf0.001"))
    first, _, params = ml.saved_search(split, str(tmp_path))
    first = first.collect()
    monkeypatch.setattr(ml, "als_search", None)  # a second search would fail
    again, model, same = ml.saved_search(split.repartition(3), str(tmp_path))
    assert sorted(again.collect()) == sorted(first) and same == params and model.rank == params[0]
    with pytest.raises(TypeError):
        ml.saved_search(split.limit(100), str(tmp_path))


def wide_ids(spark, folder):
    """Made-up ratings and movies, stored in ``folder``; odd ids are moved beyond 32 bits."""
    wide = lambda i: i + (i % 2) * 5_000_000_000
    rows = [(wide(u), wide(m), (u + m) % 5 + 1, u * 7 + m) for u in range(1, 31) for m in range(20) if (u + m) % 3]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long").write.parquet(f"{folder}/ratings.parquet")
    movies = [(wide(m), f"m{m}") for m in range(25)]
    spark.createDataFrame(movies, "movie_id long, title string").write.parquet(f"{folder}/movies.parquet")
    return rows


def test_model_search_takes_ids_beyond_32_bits(spark, tmp_path):
    rows = wide_ids(spark, tmp_path)
    grid = md.recommender_model_search(spark, str(tmp_path)).collect()
    assert len(grid) == 8 and sum(r.chosen for r in grid) == 1
    assert {r.n_scored for r in grid} == {sum(r[3] % 10 in (6, 7) for r in rows)}


def test_recommender_evaluation_takes_ids_beyond_32_bits(spark, tmp_path):
    rows = wide_ids(spark, tmp_path)
    got = md.recommender_evaluation(spark, str(tmp_path)).first()
    known = [r[2] for r in rows if r[3] % 10 <= 7]
    test = [r[2] for r in rows if r[3] % 10 > 7]
    base = float(np.sqrt(np.mean((np.array(test) - np.mean(known)) ** 2)))
    assert got.n_scored == got.n_total == len(test) and abs(got.baseline_rmse - base) < 1e-9


def test_least_squares_scores_unlabelled_rows(spark):
    # Planted weights (1, -2); one row has no label.
    rows = [(i, [float(i % 7), float(i % 5)], float(i % 7) - 2 * float(i % 5)) for i in range(60)]
    rows.append((60, [1.0, 1.0], None))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label double")
    scored, summary = ml.least_squares(ml.vectors(df, "embedding"), "vec_id", "label", (0.8, 0.2), 42)
    got = {r.vec_id: r for r in scored.collect()}
    assert len(got) == 61 and got[60].label is None and abs(got[60].prediction - (-1.0)) < 1e-6
    assert summary.first().test_rmse < 1e-6


def test_dense_index_and_rekey(spark):
    from sparkwright.operators.ordered import dense_index
    ids = [(5_000_000_000 + 7 * i,) for i in range(500)] + [(None,), (5_000_000_000,)]
    df = spark.createDataFrame(ids, "user_id long")
    got = dense_index(df, "user_id", "ix", buckets=16).collect()
    assert sorted(r.ix for r in got) == list(range(500))
    assert len({r.user_id for r in got}) == 500
    ratings = spark.createDataFrame([(5_000_000_000, 9_000_000_000, 4, 1), (5_000_000_007, 9_000_000_000, 3, 2)],
                                    "user_id long, movie_id long, rating int, ts long")
    keyed, users, items = ml.rekey(ratings)
    rows = keyed.collect()
    assert sorted(r.user_id for r in rows) == [0, 1] and {r.movie_id for r in rows} == {0}
    assert ml.als_input(keyed).count() == 2
