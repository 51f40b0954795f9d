"""Stream jobs: final state equals the batch answer, also across a restart."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans import text as tx
from sparkwright.session import STATE_STORE
from sparkwright.sources import topic
from sparkwright.streaming import behaviour as bh
from sparkwright.streaming import runner
from sparkwright.streaming import words as wd
from tests.conftest import assert_same_rows, assert_same_rows_in_duckdb, data_dir, duck

CASES = [
    (bh.behaviour_parse, bh.BEHAVIOUR_PARSE_SQL, False),
    (bh.behaviour_quarantine, bh.BEHAVIOUR_QUARANTINE_SQL, False),
    (bh.page_popularity, bh.PAGE_POPULARITY_SQL, False),
    (bh.hot_pages, bh.HOT_PAGES_SQL, False),
    (bh.tumbling_page_counts, bh.TUMBLING_PAGE_COUNTS_SQL, False),
    (wd.running_word_count, wd.RUNNING_WORD_COUNT_SQL, False),
    (wd.watchlist_hits, wd.WATCHLIST_HITS_SQL, False),
    (tx.word_count_job, tx.WORD_COUNT_SQL, False),
    (tx.event_props_parse, tx.EVENT_PROPS_PARSE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path).execute(sql).df(), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windowed_counts_match_reference_sql(spark, folder, tmp_path):
    path = data_dir(folder)
    assert_same_rows_in_duckdb(bh.windowed_page_counts(spark, path), duck(path),
                               bh.WINDOWED_PAGE_COUNTS_SQL, str(tmp_path / "got"))


def _split_table(spark, tmp_path, parts):
    """Copy behaviour_msgs into a folder table whose files arrive one by one."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.01"), "behaviour_msgs.parquet"))
    staged = []
    for i, cond in enumerate(parts):
        p = str(tmp_path / f"stage{i}")
        src.where(cond).coalesce(1).write.parquet(p)
        staged.append([os.path.join(p, f) for f in os.listdir(p) if f.endswith(".parquet")][0])
    table = tmp_path / "data" / "behaviour_msgs.parquet"
    table.mkdir(parents=True)
    return str(tmp_path / "data"), table, staged


def test_popularity_survives_restart(spark, tmp_path):
    # Redelivered copies land in both halves (same msg_id), so dedup state must carry over.
    folder, table, staged = _split_table(
        spark, tmp_path, [F.col("msg_id") % 2 == 0, (F.col("msg_id") % 2 == 1) | (F.col("msg_id") % 7 == 0)])
    out = str(tmp_path / "out")
    os.link(staged[0], table / "part-0.parquet")
    first = {r.page: r.score for r in bh.page_popularity(spark, folder, out=out).collect()}
    os.link(staged[1], table / "part-1.parquet")
    final = bh.page_popularity(spark, folder, out=out)
    expected = duck(data_dir("sf0.01")).execute(bh.PAGE_POPULARITY_SQL).df()
    assert_same_rows(final, expected)
    assert first != {r.page: r.score for r in final.collect()}


def test_word_totals_survive_restart(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    table = tmp_path / "data" / "documents.parquet"
    docs.where("doc_id % 2 = 0").write.parquet(str(table))
    out = str(tmp_path / "out")
    wd.running_word_count(spark, str(tmp_path / "data"), out=out)
    docs.where("doc_id % 2 = 1").write.mode("append").parquet(str(table))
    final = wd.running_word_count(spark, str(tmp_path / "data"), out=out)
    assert_same_rows(final, duck(data_dir("sf0.01")).execute(wd.RUNNING_WORD_COUNT_SQL).df())


def test_popularity_two_batches(spark):
    msgs = spark.createDataFrame([(1, "page9|5|1.5|-1"), (2, "page9| 1 |0.5|1"), (2, "page9| 1 |0.5|1")],
                                 "msg_id long, value string").withColumn("ts", F.current_timestamp())
    first = bh.page_scores(bh.valid_messages(msgs.where("msg_id = 1"))).collect()[0].score
    both = bh.page_scores(bh.valid_messages(msgs)).collect()[0].score
    assert (round(first, 6), round(both, 6)) == (4.2, 6.4)


def test_parse_rejects(spark):
    vals = ["page0|1|1|1", "page101|1|1|1", "page5|1|NaN|1", "page5|1|1", "page5|x|1|1",
            "page5|1|1|1|", " page5 | 2 | .5 | -1 ", "", "page7|1|2.0|3\n", "page7\n|1|2.0|3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "msg_id long, value string") \
        .withColumn("ts", F.current_timestamp())
    assert [r.valid for r in bh.parse_behaviour(df).orderBy("msg_id").collect()] == \
        [False, False, False, False, False, False, True, False, False, False]


def test_redeliveries_are_dropped_without_shuffling_the_text(spark):
    # Made-up messages: one malformed at every delivery, one valid at every delivery.
    msgs = spark.createDataFrame([(1, "page5|x|1|1"), (1, "page5|x|1|1"), (2, "page5|1|1|1"), (2, "page5|1|1|1"), (3, None)],
                                 "msg_id long, value string").withColumn("ts", F.current_timestamp())
    valid = bh.valid_messages(msgs)
    assert [(r.msg_id, r.page) for r in valid.collect()] == [(2, "page5")]
    plan = bh.valid_messages(msgs)._jdf.queryExecution().optimizedPlan().toString()
    dropped = plan[plan.index("Aggregate"):].splitlines()[0]
    assert "page" in dropped and "value#" not in dropped, plan


def test_windows_from_panes_match_direct_windows(spark):
    rows = [(i, f"page{i % 3 + 1}|1|1|0") for i in range(50)]
    df = spark.createDataFrame(rows, "msg_id long, value string").withColumn(
        "ts", F.timestamp_seconds(F.lit(1_451_606_400) + F.col("msg_id") * 37))
    valid = bh.valid_messages(df)
    via_panes = bh.windows_from_panes(bh.pane_counts(valid), 60, 2)
    direct = valid.groupBy(F.window("ts", "60 seconds", "2 seconds"), "page").count().select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "page", F.col("count").alias("n"))
    assert sorted(map(tuple, via_panes.collect())) == sorted(map(tuple, direct.collect()))


def test_windows_that_meet_or_span_midnight(spark):
    # Panes that enter a window just as others leave it, a steady page, and one without a name.
    rows = [("page1", s, 1 + s % 3) for s in (0, 2, 58, 60, 62, 118, 120, 240)] + [("page2", s, 2) for s in range(0, 100, 2)] + [(None, 4, 1)]
    panes = spark.createDataFrame(rows, "page string, s long, n long").select(
        F.timestamp_seconds(F.lit(1_451_606_400 - 60) + F.col("s")).alias("batch_start"), "page", "n")
    got = bh.windows_from_panes(panes, 60, 2)
    expected = panes.where("page IS NOT NULL").groupBy(F.window("batch_start", "60 seconds", "2 seconds").alias("w"), "page").agg(
        F.sum("n").alias("n")).select("w.start", "w.end", "page", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    plan = bh.windows_from_panes(panes, 60, 2)._jdf.queryExecution().executedPlan().toString()
    # The changes need no grouping, and so no shuffle, before they are summed up.
    assert plan.count("Exchange hashpartitioning") <= 10, plan


def test_batch_word_counts_do_not_carry_over(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    table = tmp_path / "data" / "documents.parquet"
    docs.where("doc_id % 2 = 0").coalesce(1).write.parquet(str(table))
    docs.where("doc_id % 2 = 1").coalesce(1).write.mode("append").parquet(str(table))
    got = wd.batch_word_counts(spark, str(tmp_path / "data"), out=str(tmp_path / "out"), max_files=1)
    assert got.select("batch_id").distinct().count() == 2
    totals = got.groupBy("word").agg(F.sum("n").alias("n"))
    assert_same_rows(totals.select("word", F.col("n").cast("long").alias("n")),
                     duck(data_dir("sf0.01")).execute(wd.RUNNING_WORD_COUNT_SQL).df())


def test_interval_runs_return_and_resume(spark, tmp_path):
    folder, table, staged = _split_table(spark, tmp_path, [F.col("msg_id") % 2 == 0, F.col("msg_id") % 2 == 1])
    out = str(tmp_path / "interval")
    os.link(staged[0], table / "part-0.parquet")
    bh.page_popularity(spark, folder, out, trigger="1 second").count()
    os.link(staged[1], table / "part-1.parquet")
    got = bh.page_popularity(spark, folder, out, trigger="1 second")
    path = data_dir("sf0.01")
    assert_same_rows(got, duck(path).execute(bh.PAGE_POPULARITY_SQL).df())


def test_state_is_read_from_the_last_snapshot(spark, tmp_path):
    out = str(tmp_path / "changes")
    table = tmp_path / "numbers"
    for i in range(5):
        spark.createDataFrame([(f"k{i % 3}", 1), ("all", 1)], "word string, n long").coalesce(1).write.mode("append").parquet(str(table))
        counts = runner.read_table_stream(spark, str(table)).groupBy("word").agg(F.sum("n").alias("n"))
        runner.run_to_end(runner.run_changelog(counts, out, str(tmp_path / "ck"), ["word"], snapshot_every=2))
    assert sorted(os.listdir(f"{out}-snapshots")) == ["batch_id=1", "batch_id=3"]
    schema = spark.read.parquet(f"{out}/batch_id=0").schema
    # Batches before the snapshot are no longer read, so a change to them goes unseen.
    spark.createDataFrame([("k2", 99)], schema).write.mode("overwrite").parquet(f"{out}/batch_id=2")
    state = runner.latest_state(spark, out, schema, ["word"])
    assert {r.word: r.n for r in state.collect()} == {"k0": 2, "k1": 2, "k2": 1, "all": 5}


def test_backfilled_popularity_counts_the_start_once(spark, tmp_path):
    folder, table, staged = _split_table(
        spark, tmp_path, [F.col("msg_id") % 2 == 0, (F.col("msg_id") % 2 == 1) | (F.col("msg_id") % 7 == 0)])
    path, out = data_dir("sf0.01"), str(tmp_path / "out")
    expected = duck(path).execute(bh.POPULARITY_BACKFILL_SQL).df()
    assert_same_rows(bh.popularity_backfill(spark, path), expected)
    os.link(staged[0], table / "part-0.parquet")
    first = {r.page: r for r in bh.popularity_backfill(spark, folder, out=out).collect()}
    # History that arrives after the first start no longer changes the starting scores.
    os.link(staged[1], table / "part-1.parquet")
    final = {r.page: r for r in bh.popularity_backfill(spark, folder, out=out).collect()}
    assert {p: r.start_score for p, r in first.items()} == {p: final[p].start_score for p in first}
    added = {r.page: r.score - r.start_score for r in expected.itertuples()}
    assert {p: round(r.score - r.start_score, 6) for p, r in final.items()} == {p: round(a, 6) for p, a in added.items()}


def test_backfill_runs_in_a_session_with_the_default_state_store(spark, tmp_path):
    # Made-up messages, one before the cutoff and two after it.
    rows = [(1, "2016-06-30 12:00:00", 0, "page2|1|0|0"), (2, "2016-07-01 00:00:00", 0, "page2|0|0|1"), (3, "2016-07-02 00:00:00", 0, "page3|0|0|2")]
    (spark.createDataFrame(rows, "msg_id long, ts string, partition int, value string").withColumn("ts", F.col("ts").cast("timestamp"))
          .write.parquet(str(tmp_path / "behaviour_msgs.parquet")))
    before = spark.conf.get(STATE_STORE)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, default)
    try:
        got = {r.page: (r.start_score, r.score) for r in bh.popularity_backfill(spark, str(tmp_path)).collect()}
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, before)
    assert got == {"page1": (0.0, 0.0), "page2": (0.8, 1.8), "page3": (0.0, 2.0)}


def test_the_score_processor_loads_where_the_library_is_not_installed(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    load = "import pickle, sys; from pyspark import cloudpickle; print(type(pickle.load(sys.stdin.buffer)).__name__, 'sparkwright' in sys.modules)"
    run = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(bh.score_processor()), cwd=tmp_path, env=env,
                         capture_output=True)
    assert run.stdout.split() == [b"ContinuedScore", b"False"], run.stderr.decode()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relay_delivers_every_message_once(spark, folder):
    path = data_dir(folder)
    got = bh.behaviour_topic_relay(spark, path)
    assert_same_rows(got, duck(path).execute(bh.BEHAVIOUR_TOPIC_RELAY_SQL).df())


def test_broken_publications_are_never_read(spark, tmp_path):
    path, out = str(tmp_path / "topic"), str(tmp_path / "out")
    message = lambda i: (i % 2, str(i), f" text\n{i} ")
    frame = lambda ids: spark.createDataFrame([message(i) for i in ids], "partition int, key string, value string").withColumn(
        "ts", F.timestamp_seconds(F.lit(0)))
    topic.publish(frame(range(8, 12)), path)
    bh.relay_topic(spark, path, out)
    with pytest.raises(Exception, match="broke"):
        topic.publish(frame(range(12, 20)).withColumn("value", F.raise_error(F.lit("broke"))), path)
    # What a publication wrote without entering it in the log doesn't count either.
    frame([1]).select("partition", "key", "value", F.lit(4).cast("long").alias("offset"), F.lit(0).cast("long").alias("ts")) \
        .write.partitionBy("partition").parquet(f"{path}/messages_left_over")
    for ids in (range(12, 20), range(20, 21)):
        topic.publish(frame(ids), path)
        bh.relay_topic(spark, path, out)
    bh.relay_topic(spark, path, out)
    rows = runner.read_batches(spark, f"{out}/messages", T.StructType.fromDDL(topic.MESSAGE)).collect()
    assert sorted((r.partition, r.offset, r.key, r.value) for r in rows) == sorted(
        (i % 2, (i - 8) // 2, str(i), f" text\n{i} ") for i in range(8, 21))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_windowed_words_match_reference_sql(spark, folder, tmp_path):
    path = data_dir(folder)
    assert_same_rows_in_duckdb(wd.windowed_word_count(spark, path), duck(path), wd.WINDOWED_WORD_COUNT_SQL, str(tmp_path / "got"))


def test_late_words_count_within_the_delay_and_old_panes_are_forgotten(spark, tmp_path):
    table, out, ck = tmp_path / "messages", str(tmp_path / "panes"), str(tmp_path / "ck")
    state = []
    # Minutes of made-up messages, one file a batch: 11 is late but within the delay of 30, 2 is too late then.
    for minutes in ([0, 1, 12], [20], [11], [60], [61, 2], [62]):
        spark.createDataFrame([(m * 60, "a  b") for m in minutes], "time long, text string") \
            .select(F.timestamp_seconds("time").alias("time"), "text").coalesce(1).write.mode("append").parquet(str(table))
        query = runner.run_changelog(wd.pane_words(runner.read_table_stream(spark, str(table)), "30 minutes"), out, ck,
                                     ["batch_start", "word"])
        runner.run_to_end(query)
        state.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    got = runner.latest_state(spark, out, wd.PANE_SCHEMA, ["batch_start", "word"])
    seen = {(r.t // 60, r.word): r.n for r in got.withColumn("t", F.unix_timestamp("batch_start")).collect()}
    assert seen == {(m, w): 1 for m in (0, 1, 11, 12, 20, 60, 61, 62) for w in ("a", "", "b")}
    assert max(state) == 15 and state[-1] == 9
