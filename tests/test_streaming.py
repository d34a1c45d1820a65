"""Streaming jobs equal their batch forms across micro-batches and a restart.

The log is split into files read one per micro-batch, in an order where many
lines that lie after the end marker arrive before it.  Half of the files are
added only after a first run, which then resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans import coding, coding_jobs, social
from scoreline.sources.tables import table_path
from scoreline.streaming import coding as stream_coding
from scoreline.streaming import consumers
from scoreline.streaming import social as stream_social
from tests.helpers import as_bag


def _split(spark, data_root, scratch, table):
    """Writes the odd table in two halves; returns (folder, add_second_half)."""
    rows = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    target = f"{scratch}/{table}.parquet"
    half = (F.col("line_id") % 2) == 0
    rows.filter(half).repartition(3).write.parquet(target)

    def add_rest():
        rows.filter(~half).repartition(3).write.mode("append").parquet(target)

    return scratch, add_rest


@pytest.fixture()
def coding_split(spark, data_root, scratch):
    return _split(spark, data_root, scratch, "coding_log")


@pytest.fixture()
def social_split(spark, data_root, scratch):
    return _split(spark, data_root, scratch, "social_log")


def _twice(run, add_rest):
    run()
    add_rest()
    return run()


def test_ingest_equals_batch(spark, coding_split):
    folder, add_rest = coding_split
    out = f"{folder}/ingest"

    def run():
        stream_coding.start_ingest(spark, table_path(folder, "coding_log"), out, f"{out}/checkpoint",
                                   files_per_trigger=1).awaitTermination()

    _twice(run, add_rest)
    cols = ["line_id", "received_at", "value", "kind"]
    assert as_bag(stream_coding.read_accepted(spark, out).collect(), cols) == as_bag(
        coding.cut_at_eof(spark, folder).collect(), cols)
    cols = ["line_id", "analysis", "reason", "value"]
    assert as_bag(stream_coding.read_quarantine(spark, out).collect(), cols) == as_bag(
        coding_jobs.quarantine(spark, folder).collect(), cols)


def test_ingest_holds_no_parsed_lines(spark, scratch, monkeypatch):
    """Parsed lines take many times the room of the log, so a task that reads them back reads too much."""
    _add(spark, scratch, ["problem u1 p1 DP Easy s1 Passed C 1000", "solution u1 p1 s5 x", "EOF", "solution u1 p1 s5 7"], 0)
    held = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), name, lambda rows, *level: held.append(rows.columns) or rows)
    assert [r["line_id"] for r in stream_coding.stream_cut_at_eof(spark, scratch).sort("line_id").collect()] == [0, 1]
    assert [tuple(r) for r in stream_coding.stream_rejected_events(spark, scratch).collect()] == [
        (1, "upvotes", "bad_number", "solution u1 p1 s5 x")]
    assert not held


def test_router_equals_batch(spark, coding_split):
    folder, add_rest = coding_split
    out = f"{folder}/router"

    def run():
        stream_coding.run_router(spark, table_path(folder, "coding_log"), f"{out}/topics", f"{out}/cp",
                                 files_per_trigger=1)

    _twice(run, add_rest)
    got = coding_jobs.read_topics(spark, f"{out}/topics", ["problem", "competition", "solution"])
    cols = ["topic", "line_id", "received_at", "value"]
    assert as_bag(got.collect(), cols) == as_bag(coding_jobs.routed_topics(spark, folder).collect(), cols)


TOPICS = {"problem": "tasks", "competition": "contests", "solution": "answers"}


def test_consumers_equal_batch_with_other_topic_names(spark, coding_split):
    folder, add_rest = coding_split
    run = lambda: consumers.run_platform(spark, table_path(folder, "coding_log"), f"{folder}/live", topics=TOPICS,
                                         files_per_trigger=1)
    state = _twice(run, add_rest)
    for name, batch in (("problem_report", coding_jobs.problem_report), ("leaderboard_report", coding_jobs.leaderboard_report),
                        ("user_report", coding_jobs.user_report)):
        written = consumers.read_report(spark, name, f"{state}/{name}").collect()
        assert written == batch(spark, folder).collect() and written[0]["is_final"]
    cols = ["comp_id", "user_id", "points"]
    assert as_bag(consumers.leaderboard_table(spark, f"{state}/leaderboard_report").collect(), cols) == as_bag(
        coding.competition_leaderboard(spark, folder).collect(), cols)
    cols = ["user_id", "rating", "upvotes"]
    assert as_bag(consumers.user_table(spark, f"{state}/user_report").collect(), cols) == as_bag(
        coding.user_stats(spark, folder).collect(), cols)
    cols = ["line_id", "analysis", "reason", "value"]
    rejected = [r for name in coding_jobs.REPORTS for r in consumers.read_rejected(spark, f"{state}/{name}").collect()]
    assert as_bag(rejected, cols) == as_bag(coding_jobs.quarantine(spark, folder).collect(), cols)


def _add(spark, folder, lines, first):
    """Made-up log lines, appended as one file; ``first`` is the first line's number."""
    rows = [(first + i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=first + i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, schemas.EVENT_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/coding_log.parquet")


@pytest.mark.parametrize("runtime", ["1e-15", "1e-308", "100"])
def test_a_marker_that_arrives_late_leaves_no_trace_of_later_lines(spark, scratch, runtime):
    run = lambda: consumers.run_platform(spark, table_path(scratch, "coding_log"), f"{scratch}/live")
    _add(spark, scratch, ["problem u1 p1 DP Easy s1 Passed C 1000", "competition c1 u1 p1 DP Easy s2 Passed C 100 10"], 0)
    _add(spark, scratch, [f"problem u1 p1 DP Hard s3 Passed C {runtime}", "competition c1 u2 p1 DP Easy s4 Passed C 100 10",
                          "solution u3 p1 s5 7"], 10)
    state = run()
    assert consumers.user_table(spark, f"{state}/user_report").count() == 3
    assert not consumers.read_report(spark, "user_report", f"{state}/user_report").first()["is_final"]
    _add(spark, scratch, ["EOF"], 5)
    state = run()
    users = {r["user_id"]: (r["rating"], r["upvotes"]) for r in consumers.user_table(spark, f"{state}/user_report").collect()}
    assert users == {"u1": (1329, None)}  # 1200 + (32 * 0.3 + 10) + (32 * 0.3 + 100)
    assert [r["user_id"] for r in consumers.leaderboard_table(spark, f"{state}/leaderboard_report").collect()] == ["u1"]
    assert consumers.read_report(spark, "user_report", f"{state}/user_report").first()["is_final"]


def test_consumers_read_no_stored_table_until_a_marker_arrives(spark, scratch, monkeypatch):
    """Twenty micro-batches; each one's work depends on its own lines only."""
    for i in range(20):
        _add(spark, scratch, [f"competition c1 u{i % 3} p1 DP Easy s{i} Passed C 100 10", "solution u1 p1 s5 7"], 10 * i)
    topics, state = f"{scratch}/topics", f"{scratch}/state"
    stream_coding.run_router(spark, table_path(scratch, "coding_log"), topics, f"{scratch}/cp", files_per_trigger=1)
    real, reads = consumers.read_batches, []
    monkeypatch.setattr(consumers, "read_batches", lambda *a, **k: reads.append(a[2]) or real(*a, **k))
    query = consumers.start_consumer(spark, "leaderboard_report", topics, state, files_per_trigger=1)
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(progress) == 20 and {p["numInputRows"] for p in progress} == {1}
    assert reads == ["marks"]  # once, before the first micro-batch
    assert {r["user_id"]: r["points"] for r in consumers.leaderboard_table(spark, state).collect()} == {
        f"u{k}": len(range(k, 20, 3)) * 9850 for k in range(3)}


def test_sums_are_kept_per_day(spark, scratch):
    """Made-up lines, one an hour: they take a sum per day, and the marker cuts the second day in its fourth hour."""
    start = dt.datetime(2026, 3, 2)
    rows = [(i, start + dt.timedelta(hours=i), f"solution u1 p1 s{i} 1") for i in range(30)]
    rows.append((30, start + dt.timedelta(hours=27, minutes=30), "EOF"))
    spark.createDataFrame(rows, schemas.EVENT_LOG).coalesce(1).write.parquet(f"{scratch}/coding_log.parquet")
    state = consumers.run_platform(spark, table_path(scratch, "coding_log"), f"{scratch}/live", ["user_report"]) + "/user_report"
    totals = consumers.read_batches(spark, state, "totals", consumers.TABLES["totals"], batch_col="batch")
    assert sorted(r["n"] for r in totals.filter("analysis = 'upvotes'").collect()) == [6, 24]
    assert [tuple(r) for r in consumers.user_table(spark, state).collect()] == [("u1", None, 28)]
    assert "SortAggregate(key=[topic" not in consumers._latest(totals)._jdf.queryExecution().executedPlan().toString()


def test_partitions_end_at_their_own_markers(spark, scratch):
    """Even line ids go to partition 0, which ends at line 4; partition 1 ends at line 9, which arrives later."""
    run = lambda: consumers.run_platform(spark, table_path(scratch, "coding_log"), f"{scratch}/live", ["leaderboard_report"], partitions=2)
    line = "competition c1 {} p1 DP Easy s2 Passed C 100 10"
    _add(spark, scratch, [line.format(f"u{i}") for i in range(4)] + ["EOF"] + [line.format(f"u{i}") for i in range(5, 9)], 0)
    state = f"{run()}/leaderboard_report"
    users = lambda: {r["user_id"] for r in consumers.leaderboard_table(spark, state).collect()}
    assert users() == {"u0", "u1", "u2", "u3", "u5", "u7"}
    assert not consumers.read_report(spark, "leaderboard_report", state).first()["is_final"]
    _add(spark, scratch, ["EOF", line.format("u10"), line.format("u11")], 9)
    run()
    assert users() == {"u0", "u1", "u2", "u3", "u5", "u7"}
    report = consumers.read_report(spark, "leaderboard_report", state).first()
    assert report["is_final"] and set(report["leaderboard"]["c1"]) == users()


def test_lines_routed_but_not_consumed_change_nothing(spark, scratch):
    _add(spark, scratch, ["competition c1 u1 p1 DP Easy s2 Passed C 100 10", "EOF"], 0)
    state = consumers.run_platform(spark, table_path(scratch, "coding_log"), f"{scratch}/live")
    before = consumers.leaderboard_table(spark, f"{state}/leaderboard_report").collect()
    _add(spark, scratch, ["competition c1 u1 p1 DP Easy s9 Passed C 100 10"], 10)
    stream_coding.run_router(spark, table_path(scratch, "coding_log"), f"{scratch}/live/topics",
                             f"{scratch}/live/checkpoints/router")
    assert consumers.leaderboard_table(spark, f"{state}/leaderboard_report").collect() == before


def test_social_fanout_equals_batch(spark, social_split):
    folder, add_rest = social_split
    out = f"{folder}/fanout"

    def run():
        stream_social.start_social_fanout(spark, table_path(folder, "social_log"), out, f"{out}/cp",
                                          files_per_trigger=1).awaitTermination()

    _twice(run, add_rest)
    cols = ["topic", "line_id", "payload", "is_stop"]
    assert as_bag(stream_social.read_social_fanout(spark, out).collect(), cols) == as_bag(
        social.social_fanout(spark, folder).collect(), cols)
