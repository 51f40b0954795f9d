"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (length, symbols,
capitals, repetition, line shape). Either class is a Gaussian over these
vectors whose covariance is shrunk towards its diagonal, and a document's score
is the logistic of the log-density difference, computed from Mahalanobis
distances with Cholesky factors that are derived once.

The Gaussians are estimated from sums and products over all labelled training
rows, which Spark aggregates; only those sums reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.text import utf8
from sparkwright.sources.tables import load

_UPPER = bytes(range(0x41, 0x5B))
_LETTERS = _UPPER + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_COMMON_MARKS = b".,;:'\"()-"
N_STATISTICS = 10
PRIOR_WORDS = 20


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of one text; a null text counts as empty.

    Every text is measured as if it went on with ``PRIOR_WORDS`` words of plain
    prose, so that a short one isn't judged by the chance of its few words.
    Shares of bytes or words are square-rooted, which spreads the many values
    near zero; lengths and ratios are in logarithms.
    """
    text = text or b""
    tokens = text.split()
    n = len(tokens) + PRIOR_WORDS
    size = len(text) + 6 * PRIOR_WORDS
    count = lambda kind: len(text) - len(text.translate(None, kind))
    letters, capitals, digits = count(_LETTERS), count(_UPPER), count(_DIGITS)
    marks = len(text) - letters - digits - count(_SPACE)
    common = count(_COMMON_MARKS)
    repeats = sum(a == b for a, b in zip(tokens, tokens[1:]))
    return [
        np.log(n),
        np.log((letters + 5 * PRIOR_WORDS) / n),
        np.log(n / (text.count(b"\n") + 1)),
        np.log((len(set(tokens)) + PRIOR_WORDS) / n),
        *np.sqrt([(common + PRIOR_WORDS / 6) / size, (marks - common) / size, digits / size,
                  (capitals + PRIOR_WORDS / 10) / size, repeats / n, text.count(b"!") / n]),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(text: pa.Array) -> pa.Array:
    return pa.array([statistics(t) for t in utf8(text)], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, log-density offset."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``vectors``."""
        log_density = [o - 0.5 * (((vectors - m) @ f.T) ** 2).sum(axis=1)
                       for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def held_out(key: str = "doc_id") -> Column:
    """True for the third of documents that no model may learn from; false without an id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on documents whose ``labels.quality`` is 0 or 1 and that are not held out.

    ``shrinkage`` is the weight of the diagonal in each covariance, which keeps
    it invertible when a statistic is constant or follows from others. Both
    classes weigh the same, however rare one is. With labels of one class only the fit
    fails, since no boundary can be drawn; with none at all, as for an empty table,
    every text scores 0.5.
    """
    vectors = docs.select("doc_id", _statistics("text").alias("v")).where(~held_out())
    known = vectors.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    at = range(N_STATISTICS)
    sums = known.groupBy("quality").agg(
        F.count(F.lit(1)), *[F.sum(F.col("v")[i]) for i in at],
        *[F.sum(F.col("v")[i] * F.col("v")[j]) for i in at for j in at if i <= j])
    rows = {r[0]: np.array(r[1:], float) for r in sums.collect()}
    if not rows:
        return QualityModel(np.zeros((2, N_STATISTICS)), np.zeros((2, N_STATISTICS, N_STATISTICS)), np.zeros(2))
    if set(rows) != {0, 1}:
        raise ValueError("quality labels of both kinds are needed outside the held-out rows")
    means, factors, offsets = [], [], []
    for label in (0, 1):
        n, total, products = np.split(rows[label], [1, 1 + N_STATISTICS])
        mean = total / n
        second = np.zeros((N_STATISTICS, N_STATISTICS))
        second[np.triu_indices(N_STATISTICS)] = products / n
        covariance = second + np.triu(second, 1).T - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance) + 1e-4)
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread))
        means.append(mean)
        factors.append(factor)
        offsets.append(np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def score(docs: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """``docs`` with the column ``out``: how likely a text is of quality 1.

    Every text gets a score, null and empty ones too. A column already named
    ``out`` is replaced.
    """
    @F.arrow_udf("double")
    def rate(text: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t) for t in utf8(text)]).reshape(-1, N_STATISTICS)))

    return docs.withColumn(out, rate.asNondeterministic()("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from 0.5)."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
