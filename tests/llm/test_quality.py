"""Quality classifier: accuracy on held-out labels, the formula, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from sparkwright.llm.quality import N_STATISTICS, QualityModel, fit, quality_scores, score, statistics
from tests.conftest import data_dir

DOCS = "doc_id long, text string, quality int, score string"


def test_held_out_accuracy(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").collect()}
    rows = quality_scores(spark, data_dir("sf0.1")).collect()
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    known = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    for label in (0, 1):
        own = [r.predicted == label for r in known if labels[r.doc_id] == label]
        assert np.mean(own) > 0.98, label


def test_score_is_the_difference_of_log_densities():
    rng = np.random.default_rng(0)
    means, covariances = rng.normal(size=(2, 3)), []
    for _ in range(2):
        a = rng.normal(size=(3, 3))
        covariances.append(a @ a.T + np.eye(3))
    factors = np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in covariances])
    model = QualityModel(means, factors, np.array([np.log(np.diag(f)).sum() for f in factors]))
    x = rng.normal(size=(5, 3))
    density = [np.array([np.exp(-0.5 * (v - m) @ np.linalg.inv(c) @ (v - m)) / np.sqrt(np.linalg.det(c)) for v in x])
               for m, c in zip(means, covariances)]
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]))


def test_odd_rows_get_scores_and_missing_labels_are_refused(spark):
    good = [(i, f"The cat number {i} sat on a mat near the door.", None, None) for i in range(40)]
    bad = [(i, "BUY!!! NOW!!! $$$ " * (i % 5 + 1), None, None) for i in range(40, 80)]
    odd = [(None, None, None, None), (90, "", None, None), (90, "", None, None), (91, "z" * 300_000, None, None)]
    docs = spark.createDataFrame(good + bad + odd, DOCS)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit(docs, labels)
    got = score(docs, model).collect()
    assert model.means.shape == (2, N_STATISTICS) and len(got) == 84
    assert all(r.score > 0.5 for r in got if r.doc_id is not None and r.doc_id < 40)
    assert all(r.score < 0.5 for r in got if r.doc_id is not None and 40 <= r.doc_id < 80)
    assert all(0 <= r.score <= 1 for r in got)
    assert score(docs.limit(0), model).collect() == []
    with pytest.raises(ValueError):
        fit(docs, labels.where("quality = 1"))


def test_the_fit_equals_plain_means_and_shrunk_covariances(spark):
    rng = np.random.default_rng(3)
    pieces = ["word", "Word", "12", "!", "$ $", "a a", "\n", "é,", "longerword", "."]
    rows = [(i, " ".join(rng.choice(pieces, rng.integers(1, 60))), None, None) for i in range(120)] + [(120, None, None, None)]
    quality = {i: int(i % 3 == 0) for i in range(121)}
    labels = spark.createDataFrame(list(quality.items()) + [(500, 1)], "doc_id long, quality int")
    model = fit(spark.createDataFrame(rows, DOCS).repartition(5), labels, shrinkage=0.2)
    for label in (0, 1):
        own = np.array([statistics((t or "").encode()) for i, t, *_ in rows
                        if quality[i] == label and zlib.crc32(str(i).encode()) % 3 != 1])
        covariance = np.cov(own.T, bias=True)
        shrunk = 0.8 * covariance + 0.2 * np.diag(np.diag(covariance) + 1e-4)
        assert np.allclose(model.means[label], own.mean(axis=0))
        assert np.allclose(model.factors[label].T @ model.factors[label], np.linalg.inv(shrunk))
        assert np.isclose(model.offsets[label], -0.5 * np.linalg.slogdet(shrunk)[1])
