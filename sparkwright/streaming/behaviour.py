"""Page-behaviour messages: parse, de-duplicate, score and count pages.

A message value is ``pageN|clicks|stay|like``. Functions here work on batch
and streaming DataFrames alike; the jobs at the bottom run them as streams
that stop when the input is consumed and resume from their checkpoints.

Redelivered messages (a ``msg_id`` seen before) are dropped with
``dropDuplicates(["msg_id"])``, whose state is partitioned by ``msg_id``
across the state store, so every message counts exactly once however late it
arrives. Sliding windows are derived from two-second pane counts instead of
copying each message into all 300 windows it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.utils import AnalysisException

from sparkwright.operators.ordered import next_in_order, running_count
from sparkwright.session import fresh_path, rocksdb_state
from sparkwright.sources import topic
from sparkwright.sources.tables import load, table_path
from sparkwright.streaming import runner

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PAGE_TEXT = r"^page[0-9]+\z"

PARSED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("page", T.StringType()), T.StructField("clicks", T.IntegerType()),
    T.StructField("stay", T.DoubleType()), T.StructField("like", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType())])


def parse_behaviour(msgs: DataFrame) -> DataFrame:
    """Add typed fields and ``valid`` to (msg_id, ts, value) messages.

    Valid: exactly four ``|``-separated fields which, trimmed of spaces, are
    ``page`` plus an integer 1-100, an integer, a finite decimal and an integer.
    """
    parts = F.split(F.col("value"), r"\|", -1)
    p = [F.trim(F.get(parts, i)) for i in range(4)]
    page_no = F.when(p[0].rlike(PAGE_TEXT), p[0].substr(F.lit(5), F.length(p[0])).try_cast("int"))
    clicks = F.when(p[1].rlike(INT_TEXT), p[1].try_cast("int"))
    stay = F.when(p[2].rlike(DECIMAL_TEXT), p[2].try_cast("double"))
    like = F.when(p[3].rlike(INT_TEXT), p[3].try_cast("int"))
    valid = ((F.size(parts) == 4) & page_no.between(1, 100) & clicks.isNotNull()
             & stay.isNotNull() & ~F.isnan(stay) & (F.abs(stay) < F.lit(float("inf")))
             & like.isNotNull())
    return msgs.select(
        "msg_id", "ts", "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.concat(F.lit("page"), page_no.cast("string")).alias("page"),
        clicks.alias("clicks"), stay.alias("stay"), like.alias("like"))


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """Drop redeliveries: keep the first delivery of every ``msg_id``."""
    return msgs.dropDuplicates(["msg_id"])


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select(*PARSED_SCHEMA.names)


def malformed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*QUARANTINE_SCHEMA.names)


def valid_messages(msgs: DataFrame) -> DataFrame:
    """Typed rows of the valid messages, each ``msg_id`` once.

    Messages are parsed before redeliveries are dropped, so typed columns are shuffled
    for that and not the text. A malformed first delivery still counts as the first.
    """
    return typed_rows(distinct_messages(parse_behaviour(msgs)))


def contribution(clicks: Column, stay: Column, like: Column) -> Column:
    """Popularity added by one message."""
    return F.lit(0.8) * clicks + F.lit(0.8) * stay + like


def page_scores(valid: DataFrame) -> DataFrame:
    """Running popularity per page (without the initial state)."""
    return valid.groupBy("page").agg(
        F.sum(contribution(F.col("clicks"), F.col("stay"), F.col("like"))).alias("score"))


def with_initial(scores: DataFrame, initial: dict[str, float]) -> DataFrame:
    """Add an initial score per page; pages only in ``initial`` appear with it."""
    spark = scores.sparkSession
    init = spark.createDataFrame(list(initial.items()), "page string, score double")
    return scores.unionByName(init).groupBy("page").agg(F.sum("score").alias("score"))


def top_pages(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores, ties by page text, numbered from 1."""
    best = scores.orderBy(F.desc("score"), F.asc("page")).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), F.asc("page")))
                       .cast("int").alias("rank"), "page", "score")


def pane_start(ts: Column, pane_seconds: int = 2) -> Column:
    """Start of the ``pane_seconds`` interval (aligned to the epoch) holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(pane_seconds * 1_000_000)))


def pane_counts(valid: DataFrame, pane_seconds: int = 2) -> DataFrame:
    """Valid messages per (pane start, page)."""
    return valid.groupBy(pane_start(F.col("ts"), pane_seconds).alias("batch_start"), "page") \
                .agg(F.count(F.lit(1)).alias("n"))


def windows_from_panes(panes: DataFrame, size_seconds: int = 600, slide_seconds: int = 2,
                       key: str = "page") -> DataFrame:
    """Sliding-window counts per ``key`` from pane counts (panes must be ``slide_seconds`` long).

    A pane's count is added where its first window starts and taken off after its
    last one. The running sum between two such changes is the count of every
    window that starts there, so no rows arise but those of the result. Sums run
    in bounded blocks of time, which keeps a busy key from filling one task.
    """
    slide_us = slide_seconds * 1_000_000
    step = lambda at: F.floor(F.unix_micros(at) / slide_us)
    # Of two changes at one start, the one that adds comes a microsecond later; only the sum after both lasts.
    change = lambda start, later, n: F.struct((start * slide_us + later).alias("us"), n.alias("change"))
    pane = step("batch_start")
    changes = (panes.select(key, F.explode(F.array(
        change(pane - (size_seconds // slide_seconds - 1), 1, F.col("n")), change(pane + 1, 0, -F.col("n")))).alias("c"))
        .select(key, "c.us", "c.change"))
    counts = running_count(changes, [key], "us", F.col("change"), out="n", block_size=slide_us << 15)
    spans = (next_in_order(counts.select(key, F.timestamp_micros("us").alias("at"), "n"), [key], "at", "until", bucket_seconds=43_200)
             .select(key, "n", step("at").alias("first"), (step("until") - 1).alias("last"))
             .where("n > 0 AND first <= last"))
    start = F.col("start") * slide_us
    return (spans.select(key, "n", F.explode(F.sequence("first", "last")).alias("start"))
                 .select(F.timestamp_micros(start).alias("window_start"),
                         F.timestamp_micros(start + size_seconds * 1_000_000).alias("window_end"), key, "n"))


def encode_behaviour(rows: DataFrame) -> DataFrame:
    """``page|clicks|stay|like`` text; stay with exactly three decimals, half up."""
    stay = F.format_string("%.3f", F.round(F.col("stay"), 3))
    return rows.withColumn("value", F.concat_ws("|", "page", F.col("clicks").cast("string"), stay,
                                                F.col("like").cast("string")))


def publish_behaviour(rows: DataFrame, path: str | None = None, brokers: str | None = None,
                      topic: str | None = None, key: str | None = None) -> None:
    """Publish encoded messages to a Kafka topic, or as JSON lines to a folder.

    With ``key``, that column becomes the message key. Repeated rows publish
    repeatedly.
    """
    encoded = encode_behaviour(rows)
    cols = [F.col("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    msgs = encoded.select(*cols)
    if brokers:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", brokers) \
            .option("topic", topic).save()
    else:
        msgs.write.mode("error").json(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key string, value string").json(path)


# ----------------------------------------------------------------------------
# Stream jobs over a data folder: each runs until the input is consumed
# ----------------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return runner.read_table_stream(spark, table_path(data_dir, "behaviour_msgs"), max_files)


def _route_messages(spark: SparkSession, data_dir: str, out: str, trigger: str | None) -> None:
    """Valid messages to ``out/valid`` and malformed ones to ``out/quarantine``, each once."""
    parsed = parse_behaviour(distinct_messages(_stream(spark, data_dir)))
    outputs = {f"{out}/valid": typed_rows, f"{out}/quarantine": malformed_rows}
    runner.run_to_end(runner.run_per_batch(parsed, outputs, f"{out}/ck", trigger, output_mode="append"), trigger)


def behaviour_parse(spark: SparkSession, data_dir: str, out: str | None = None,
                    trigger: str | None = None) -> DataFrame:
    """Typed valid messages; malformed ones are set aside in ``out/quarantine``."""
    out = out or fresh_path(spark, "behaviour")
    _route_messages(spark, data_dir, out, trigger)
    return runner.read_batches(spark, f"{out}/valid", PARSED_SCHEMA).drop("batch_id")


def behaviour_quarantine(spark: SparkSession, data_dir: str, out: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    """The malformed messages set aside by ``behaviour_parse`` (one per msg_id)."""
    out = out or fresh_path(spark, "behaviour")
    _route_messages(spark, data_dir, out, trigger)
    return runner.read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


SCORE_SCHEMA = T.StructType([T.StructField("page", T.StringType()),
                             T.StructField("score", T.DoubleType())])
INITIAL_SCORES = {"page1": 0.0}


def page_popularity(spark: SparkSession, data_dir: str, out: str | None = None,
                    trigger: str | None = None, initial: dict[str, float] | None = None) -> DataFrame:
    """Running popularity per page, kept in checkpointed state, plus the initial scores."""
    out = out or fresh_path(spark, "popularity")
    scores = page_scores(valid_messages(_stream(spark, data_dir)))
    runner.run_to_end(runner.run_changelog(scores, out + "/changes", out + "/ck", ["page"], trigger), trigger)
    state = runner.latest_state(spark, out + "/changes", SCORE_SCHEMA, ["page"])
    return with_initial(state, INITIAL_SCORES if initial is None else initial)


def hot_pages(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10,
              trigger: str | None = None) -> DataFrame:
    """Top ``k`` pages of the whole state after every batch; returns the latest ranking."""
    out = out or fresh_path(spark, "hot-pages")
    scores = page_scores(valid_messages(_stream(spark, data_dir)))
    runner.run_to_end(runner.run_per_batch(
        scores, {out + "/tops": lambda b: top_pages(with_initial(b, INITIAL_SCORES), k)}, out + "/ck",
        trigger), trigger)
    schema = T.StructType([T.StructField("rank", T.IntegerType())] + SCORE_SCHEMA.fields)
    return runner.last_batch(spark, out + "/tops", schema)


def score_processor() -> StatefulProcessor:
    """Keeps the score of one part of a page's messages, continued from a starting score.

    The class is local, so it is sent whole: the process in which Spark first sets up a
    stream's state doesn't get the Python files of a job and could not import it.
    """
    class ContinuedScore(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.scores = handle.getValueState("scores", "start_score double, score double")

        def handleInitialState(self, key, initialState, timerValues) -> None:
            self.scores.update((initialState["score"], initialState["score"]))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            start, score = self.scores.get() if self.scores.exists() else (0.0, 0.0)
            score = sum((row["added"] for row in rows), score)
            self.scores.update((start, score))
            yield Row(page=key[0], part=key[1], start_score=start, score=score)

        def close(self) -> None:
            pass

    return ContinuedScore()


PART_SCHEMA = T.StructType([T.StructField("page", T.StringType()), T.StructField("part", T.IntegerType()),
                            T.StructField("start_score", T.DoubleType()), T.StructField("score", T.DoubleType())])


def continued_scores(valid: DataFrame, start: DataFrame, parts: int = 16) -> DataFrame:
    """Running scores of a stream of valid messages, loaded with ``start(page, score)`` when it first starts.

    A page's messages are dealt over ``parts`` states by ``msg_id``, so a busy page
    keeps several tasks busy; the starting score belongs to part 0. A restarted
    stream takes all scores from its checkpoint and ignores ``start``.
    """
    part = F.pmod(F.xxhash64("msg_id"), F.lit(parts)).cast("int").alias("part")
    added = contribution(F.col("clicks"), F.col("stay"), F.col("like")).alias("added")
    initial = start.select("page", F.lit(0).alias("part"), "score").groupBy("page", "part")
    return valid.select("page", part, added).groupBy("page", "part").transformWithState(
        score_processor(), PART_SCHEMA, "Update", "None", initial)


def popularity_backfill(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                        cutoff: str = "2016-07-01 00:00:00+00:00") -> DataFrame:
    """Page popularity continued from stored history instead of replaying its messages.

    Messages before ``cutoff`` are summed up once and stored as starting scores; the
    stream loads these into its state and takes in only later messages. Returns the
    starting and the current score of every page, those without new messages included.
    """
    out = out or fresh_path(spark, "popularity-backfill")
    recent = F.col("ts") >= F.lit(cutoff).cast("timestamp")
    try:
        # A resumed stream keeps the scores it was started with, whatever happened to the history.
        start = spark.read.schema(SCORE_SCHEMA).parquet(f"{out}/start")
    except AnalysisException:
        history = load(spark, data_dir, "behaviour_msgs").where(~recent)
        with_initial(page_scores(valid_messages(history)), INITIAL_SCORES).write.parquet(f"{out}/start")
        start = spark.read.schema(SCORE_SCHEMA).parquet(f"{out}/start")
    scores = continued_scores(valid_messages(_stream(spark, data_dir).where(recent)), start)
    with rocksdb_state(spark):
        query = runner.run_changelog(scores, f"{out}/changes", f"{out}/ck", ["page", "part"], trigger)
    runner.run_to_end(query, trigger)
    live = runner.latest_state(spark, f"{out}/changes", PART_SCHEMA, ["page", "part"])
    added = live.groupBy("page").agg(F.sum(F.col("score") - F.col("start_score")).alias("added"))
    start_score = F.coalesce(start["score"], F.lit(0.0))
    return start.join(added, "page", "full").select(
        "page", start_score.alias("start_score"), (start_score + F.coalesce("added", F.lit(0.0))).alias("score"))


def behaviour_topic_relay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Send behaviour messages through a topic; the consumer stops halfway and resumes.

    The older half is published and consumed. The consumer is then stopped, the newer
    half is published, and a new consumer goes on from the checkpoint. Every message
    arrives once, with the partition and offset it had in the topic.
    """
    out = out or fresh_path(spark, "relay")
    msgs = load(spark, data_dir, "behaviour_msgs").select(
        "partition", F.col("msg_id").cast("string").alias("key"), "ts", "value")
    half = msgs.agg(F.percentile_approx("ts", 0.5)).first()[0]
    for part in (msgs.where(F.col("ts") < F.lit(half)), msgs.where(F.col("ts") >= F.lit(half))):
        topic.publish(part, f"{out}/topic")
        relay_topic(spark, f"{out}/topic", out)
    return (runner.read_batches(spark, f"{out}/messages", T.StructType.fromDDL(topic.MESSAGE))
            .select("partition", "offset", F.col("key").cast("long").alias("msg_id"), "ts", "value"))


def relay_topic(spark: SparkSession, path: str, out: str, trigger: str | None = None) -> None:
    """Copy a topic's new messages to ``out/messages``, each once, and stop at its present end."""
    runner.run_to_end(runner.run_per_batch(topic.read_topic_stream(spark, path), {f"{out}/messages": lambda batch: batch},
                                           f"{out}/ck", trigger, output_mode="append"), trigger)


PANE_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType()),
                            T.StructField("page", T.StringType()),
                            T.StructField("n", T.LongType())])


def _panes(spark: SparkSession, data_dir: str, out: str, trigger: str | None) -> DataFrame:
    panes = pane_counts(valid_messages(_stream(spark, data_dir)))
    runner.run_to_end(runner.run_changelog(panes, out + "/panes", out + "/ck", ["batch_start", "page"], trigger), trigger)
    return runner.latest_state(spark, out + "/panes", PANE_SCHEMA, ["batch_start", "page"])


def tumbling_page_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    """Valid messages per page within each two-second interval of arrival time."""
    return _panes(spark, data_dir, out or fresh_path(spark, "panes"), trigger)


def windowed_page_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    """Counts per page in ten-minute windows sliding every two seconds."""
    panes = _panes(spark, data_dir, out or fresh_path(spark, "windows"), trigger)
    return windows_from_panes(panes, 600, 2)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------

_VALID_SQL = r"""
WITH d AS (SELECT DISTINCT ON (msg_id) * FROM behaviour_msgs ORDER BY msg_id),
p AS (SELECT msg_id, ts, value, string_split(value, '|') AS parts FROM d),
f AS (SELECT msg_id, ts, value, len(parts) AS n,
             trim(parts[1], ' ') AS p0, trim(parts[2], ' ') AS p1,
             trim(parts[3], ' ') AS p2, trim(parts[4], ' ') AS p3 FROM p),
t AS (SELECT *, CASE WHEN regexp_full_match(p0, 'page[0-9]+') THEN TRY_CAST(substr(p0, 5) AS INT) END AS page_no,
             CASE WHEN regexp_full_match(p1, '[+-]?[0-9]+') THEN TRY_CAST(p1 AS INT) END AS clicks,
             CASE WHEN regexp_full_match(p2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(p2 AS DOUBLE) END AS stay,
             CASE WHEN regexp_full_match(p3, '[+-]?[0-9]+') THEN TRY_CAST(p3 AS INT) END AS "like"
      FROM f),
v AS (SELECT msg_id, ts, 'page' || CAST(page_no AS VARCHAR) AS page, clicks, stay, "like" FROM t
      WHERE n = 4 AND page_no BETWEEN 1 AND 100 AND clicks IS NOT NULL AND stay IS NOT NULL
        AND isfinite(stay) AND "like" IS NOT NULL)
"""

BEHAVIOUR_QUARANTINE_SQL = _VALID_SQL + """
SELECT msg_id, value, ts FROM d WHERE msg_id NOT IN (SELECT msg_id FROM v)
"""

BEHAVIOUR_PARSE_SQL = _VALID_SQL + """
SELECT msg_id, ts, page, clicks, stay, "like" FROM v
"""

PAGE_POPULARITY_SQL = _VALID_SQL + """
SELECT page, sum(score) AS score FROM (
  SELECT page, 0.8 * clicks + 0.8 * stay + "like" AS score FROM v
  UNION ALL SELECT 'page1', 0.0) GROUP BY page
"""

HOT_PAGES_SQL = _VALID_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, page) AS INT) AS rank, page, score FROM (
  SELECT page, sum(score) AS score FROM (
    SELECT page, 0.8 * clicks + 0.8 * stay + "like" AS score FROM v
    UNION ALL SELECT 'page1', 0.0) GROUP BY page)
ORDER BY score DESC, page LIMIT 10
"""

TUMBLING_PAGE_COUNTS_SQL = _VALID_SQL + """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 2000000) AS batch_start, page, count(*) AS n
FROM v GROUP BY 1, 2
"""

WINDOWED_PAGE_COUNTS_SQL = _VALID_SQL + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, page, count(*) AS n
FROM (SELECT page, epoch_us(ts) - epoch_us(ts) % 2000000 - k * 2000000 AS s
      FROM v, range(0, 300) r(k))
GROUP BY s, page
"""

POPULARITY_BACKFILL_SQL = _VALID_SQL + """,
s AS (SELECT page, ts < TIMESTAMP '2016-07-01 00:00:00' AS old, 0.8 * clicks + 0.8 * stay + "like" AS score FROM v
      UNION ALL SELECT 'page1', true, 0.0)
SELECT page, coalesce(sum(score) FILTER (WHERE old), 0.0) AS start_score, sum(score) AS score FROM s GROUP BY page
"""

BEHAVIOUR_TOPIC_RELAY_SQL = """
SELECT partition, row_number() OVER (PARTITION BY partition ORDER BY ts, msg_id) - 1 AS "offset", msg_id, ts, value
FROM behaviour_msgs
"""
