"""Word counts over text streams: running totals, per-batch counts, watchlists.

Words are the tokens of each message split on the single space character,
empty tokens included. Running totals keep one state row per distinct word
(partitioned across the state store) and are emitted in update mode, so each
batch writes only the words it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.text import split_words
from sparkwright.plans.audit import typed_audit_lines
from sparkwright.plans.text import word_count, words
from sparkwright.session import fresh_path
from sparkwright.sources.tables import table_path
from sparkwright.streaming import runner
from sparkwright.streaming.behaviour import windows_from_panes

COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                             T.StructField("n", T.LongType())])


def running_counts(texts: DataFrame, col: str = "text") -> DataFrame:
    """Total per word since the stream started; state never expires."""
    return word_count(texts, col)


def watchlist_counts(texts: DataFrame, watch: Sequence[str], col: str = "text") -> DataFrame:
    """Occurrences of the listed words (exact, case-sensitive)."""
    return words(texts, col).where(F.col("word").isin(list(watch))) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def with_total(counts: DataFrame) -> DataFrame:
    """Add one row with a null word holding the total of all counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")) \
        .select(F.lit(None).cast("string").alias("word"), "n")
    return counts.select("word", F.col("n").cast("long").alias("n")).unionByName(total)


def batch_word_count(batch: DataFrame, col: str = "value") -> DataFrame:
    """Word counts of one micro-batch only (no carry-over between batches)."""
    return word_count(batch, col)


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.read_table_stream(spark, table_path(data_dir, "documents"))


def running_word_count(spark: SparkSession, data_dir: str, out: str | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Running word totals of the documents read as a stream, resumable from the checkpoint."""
    out = out or fresh_path(spark, "word-totals")
    runner.run_to_end(runner.run_changelog(running_counts(_stream(spark, data_dir)),
                                           out + "/changes", out + "/ck", ["word"], trigger), trigger)
    return runner.latest_state(spark, out + "/changes", COUNT_SCHEMA, ["word"])


def batch_word_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                      trigger: str | None = None, max_files: int | None = None) -> DataFrame:
    """Word counts of each micro-batch alone (no carry-over), with ``batch_id``."""
    out = out or fresh_path(spark, "batch-words")
    stream = runner.read_table_stream(spark, table_path(data_dir, "documents"), max_files)
    runner.run_to_end(runner.run_per_batch(stream, {out + "/batches": lambda b: batch_word_count(b, "text")},
                                           out + "/ck", trigger,
                                           output_mode="append"), trigger)
    return runner.read_batches(spark, out + "/batches", COUNT_SCHEMA)


PANE_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType())] + COUNT_SCHEMA.fields)


def pane_words(messages: DataFrame, max_delay: str = "10 minutes", pane_seconds: int = 2) -> DataFrame:
    """Counts per word and two-second pane of ``messages(time, text)``, by the messages' own time.

    State is kept for panes that can still change: those that end less than
    ``max_delay`` before the newest message. What comes later than that is dropped.
    """
    timed = messages.withWatermark("time", max_delay).select("time", F.explode(split_words("text")).alias("word"))
    pane = F.window("time", f"{pane_seconds} seconds")
    counts = timed.groupBy(pane.alias("pane"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("pane.start").alias("batch_start"), "word", "n")


def windowed_word_count(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                        max_delay: str = "10 minutes", max_files: int | None = None) -> DataFrame:
    """Words of the audit log's descriptions per ten-minute window, a new one every two seconds.

    The stream counts short panes, and the windows are summed up from them, so a word
    isn't copied into the 300 windows it belongs to. Times are wall clock.
    """
    out = out or fresh_path(spark, "word-windows")
    lines = runner.read_table_stream(spark, table_path(data_dir, "audit_log"), max_files)
    messages = typed_audit_lines(lines).select(F.col("log_time").cast("timestamp").alias("time"), F.col("log_desc").alias("text"))
    runner.run_to_end(runner.run_changelog(pane_words(messages, max_delay), f"{out}/panes", f"{out}/ck",
                                           ["batch_start", "word"], trigger), trigger)
    panes = runner.latest_state(spark, f"{out}/panes", PANE_SCHEMA, ["batch_start", "word"])
    wall_clock = lambda name: F.col(name).cast("timestamp_ntz").alias(name)
    return windows_from_panes(panes, 600, 2, key="word").select(
        wall_clock("window_start"), wall_clock("window_end"), "word", "n")


WATCHLIST = ["error", "free", "password"]


def watchlist_hits(spark: SparkSession, data_dir: str, out: str | None = None,
                   trigger: str | None = None, watch: Sequence[str] = tuple(WATCHLIST)) -> DataFrame:
    """Running counts of the listed words, plus a null-word row with the total of hits."""
    out = out or fresh_path(spark, "watchlist")
    runner.run_to_end(runner.run_changelog(watchlist_counts(_stream(spark, data_dir), watch),
                                           out + "/changes", out + "/ck", ["word"], trigger), trigger)
    return with_total(runner.latest_state(spark, out + "/changes", COUNT_SCHEMA, ["word"]))


RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents
                                 WHERE text IS NOT NULL) GROUP BY word
"""

WATCHLIST_HITS_SQL = """
WITH w AS (SELECT word, count(*) AS n FROM (
             SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
           WHERE word IN ('error', 'free', 'password') GROUP BY word)
SELECT word, n FROM w UNION ALL SELECT NULL, CAST(coalesce(sum(n), 0) AS BIGINT) FROM w
"""

WINDOWED_WORD_COUNT_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM audit_log),
m AS (SELECT epoch_us(try_strptime(f[1], '%Y-%m-%d %H:%M:%S')) AS t, f[4] AS log_desc FROM f
      WHERE len(f) >= 4 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
w AS (SELECT t - t % 2000000 AS pane, unnest(string_split(log_desc, ' ')) AS word FROM m WHERE t IS NOT NULL)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, word, count(*) AS n
FROM (SELECT word, pane - k * 2000000 AS s FROM w, range(0, 300) r(k)) GROUP BY s, word
"""
