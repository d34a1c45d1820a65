"""Router and consumer jobs end to end: independent SQL, a hand-worked log and edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from scoreline.plans import coding, coding_jobs, coding_sql
from scoreline.sources.topics import last_run, read_topics
from tests.helpers import as_bag, assert_same_as_sql, log_rows, write_tables

JOBS = {
    "route_coding_events": coding_jobs.routed_topics,
    "problem_report": coding_jobs.problem_report,
    "leaderboard_report": coding_jobs.leaderboard_report,
    "user_report": coding_jobs.user_report,
    "coding_platform_reports": coding_jobs.coding_platform_reports,
    "rejected_events": coding_jobs.quarantine,
    "rejection_summary": coding_jobs.quarantine_summary,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_independent_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_as_sql(JOBS[name](spark, data_dir), data_dir, getattr(coding_sql, name.upper()))


# A made-up submission log for the test, with one line after the end marker.
HAND_LOG = [
    "problem u1 p1 Arrays Easy s1 Passed Python 100",
    "problem u2 p2 Graphs Hard s2 Failed Java 200",
    "problem u1 p3 DP Medium s3 TLE Python 400",
    "problem u2 p1 Arrays Easy s4 Passed Java 500",
    "competition c1 u1 q1 Graphs Hard t1 Passed Python 100 20",
    "competition c1 u2 q2 DP Medium t2 TLE Java 3000 10",
    "competition c1 u2 q3 DP Easy t3 Passed Java 5000 60",
    "competition c2 u10 q4 Arrays Easy t4 Failed C++ 50 1",
    "competition c2 u1 q4 Arrays Easy t5 Passed Python abc 5",
    "solution u1 p1 s1 7",
    "solution u3 p2 s9 4",
    "solution u3 p1 s8 3",
    "EOF",
    "problem u9 p1 Arrays Easy s5 Passed Python 100",
]


@pytest.fixture()
def hand_log(spark, scratch):
    return write_tables(spark, scratch, coding_log=log_rows(HAND_LOG))


def test_hand_worked_reports(spark, hand_log):
    [row] = coding_jobs.coding_platform_reports(spark, hand_log).collect()
    assert row.most_used_language == ["Java", "Python"]
    assert row.most_difficult_category == ["DP", "Graphs"]
    assert row.leaderboard == {"c1": {"u1": 28800, "u2": 173}, "c2": {"u10": 0}}
    assert row.best_contributor == ["u1", "u3"]
    assert row.user_elo_rating == {"u1": 1471, "u10": 1397, "u2": 1289}
    assert row.is_final is True


def test_hand_worked_routing_counts(spark, hand_log):
    counts = {r.topic: r["count"] for r in coding_jobs.routed_topics(spark, hand_log).groupBy("topic").count().collect()}
    assert counts == {"problem": 6, "competition": 6, "solution": 4}


def test_report_documents_are_json(spark, hand_log, scratch):
    out = f"{scratch}/job"
    coding_jobs.run_coding_platform(spark, f"{hand_log}/coding_log.parquet", out).collect()
    text = spark.read.text(f"{out}/reports/leaderboard_report").collect()[0].value
    assert json.loads(text) == {"leaderboard": {"c1": {"u1": 28800, "u2": 173}, "c2": {"u10": 0}}, "is_final": True}
    rejected = spark.read.parquet(f"{out}/facts").filter("rejected = 'true'").collect()
    assert {(r.line_id, r.analysis, r.reason) for r in rejected} == {(9, "leaderboard", "bad_number"),
                                                                    (9, "ratings", "bad_number")}


def test_only_marker_gives_empty_reports(spark, scratch):
    folder = write_tables(spark, scratch, coding_log=log_rows(["EOF"]))
    [row] = coding_jobs.coding_platform_reports(spark, folder).collect()
    assert (row.most_used_language, row.most_difficult_category, row.leaderboard, row.best_contributor,
            row.user_elo_rating, row.is_final) == ([], [], {}, [], {}, True)


def test_edge_cases(spark, scratch):
    # Made-up malformed and borderline lines for the test.
    lines = [
        "problem u1 p1 A Easy s1 Passed Python 100 extra",  # 10 tokens: not for stats, counted for ratings
        "problem u2 p1 A Easy s1 Passed Python abc",  # counted for stats, rejected for ratings
        "competition c1 u3 q1 A Medium t1 Passed Java 0 4",  # 200 points; rejected for ratings
        "competition c1 u4 q1 A Easy t1 Passed Java 12.5 4",  # rejected for points, counted for ratings
        "problem u5 p1 A Easy s1 passed Python 100",  # not a pass: rating delta 100
    ] + ["problem u6 p1 A Easy s1 Passed Python 1000"] * 5  # 5 x 19.6 from 1200
    folder = write_tables(spark, scratch, coding_log=log_rows(lines + ["EOF"]))
    assert [r.line_id for r in coding.parse_problems(spark, folder).collect() if r.user_id == "u1"] == []
    assert {r.user_id for r in coding.parse_rated_submissions(spark, folder).collect()} == {"u1", "u4", "u5", "u6"}
    assert {r.user_id: r.points for r in coding.submission_points(spark, folder).collect()} == {"u3": 200}
    ratings = {r.user_id: r.rating for r in coding.user_ratings(spark, folder).collect()}
    ordered = {r.user_id: r.rating for r in coding.user_ratings_ordered(spark, folder).collect()}
    assert (ratings["u6"], ordered["u6"]) == (1298, 1297)
    assert ratings["u5"] == 1300
    reasons = as_bag(coding_jobs.quarantine(spark, folder).collect(), ["line_id", "analysis", "reason"])
    assert reasons == as_bag([
        {"line_id": 1, "analysis": "problem_stats", "reason": "token_count"},
        {"line_id": 2, "analysis": "ratings", "reason": "bad_number"},
        {"line_id": 3, "analysis": "ratings", "reason": "zero_runtime"},
        {"line_id": 4, "analysis": "leaderboard", "reason": "bad_number"},
    ], ["line_id", "analysis", "reason"])


def test_out_of_range_rating_does_not_fail_the_job(spark, scratch):
    # Made-up line with a runtime so small that the rating leaves the 64-bit range.
    folder = write_tables(spark, scratch, coding_log=log_rows(
        ["problem u1 p1 A Easy s1 Passed Python 1e-300", "problem u2 p1 A Easy s1 Passed Python 100", "EOF"]))
    ratings = {r.user_id: r.rating for r in coding.user_ratings(spark, folder).collect()}
    ordered = {r.user_id: r.rating for r in coding.user_ratings_ordered(spark, folder).collect()}
    assert ratings == ordered == {"u1": None, "u2": 1309}


def test_positions_on_empty_input(spark, scratch):
    folder = write_tables(spark, scratch, coding_log=log_rows(["EOF"]))
    for query in (coding.most_used_languages, coding.hardest_categories, coding.best_contributors,
                  coding.competition_leaderboard, coding.user_ratings_ordered, coding.user_stats):
        assert query(spark, folder).count() == 0


def test_largest_votes_and_close_fractions(spark, scratch):
    # Made-up lines: totals beyond 64 bits must not stop the job, and equal fractions must tie.
    big = 9_000_000_000_000_000_000
    lines = [f"solution u1 p1 s1 {big}", f"solution u1 p1 s2 {big}", f"solution u2 p1 s3 {big}"]
    lines += [f"problem u3 p1 {c} Easy s4 {status} C 100" for c, statuses in (
        ("A", "PFF"), ("B", "PPFFFF"), ("C", "PPFFF")) for status in statuses.replace("P", "Passed ").replace("F", "Failed ").split()]
    folder = write_tables(spark, scratch, coding_log=log_rows([*lines, "EOF"]))
    assert {r.user_id: r.upvotes for r in coding.user_upvotes(spark, folder).collect()} == {"u1": None, "u2": big}
    assert [r.user_id for r in coding.best_contributors(spark, folder).collect()] == ["u1"]
    assert [r.category for r in coding.hardest_categories(spark, folder).orderBy("position").collect()] == ["A", "B"]
    report = coding_jobs.coding_platform_reports(spark, folder).first()
    assert (report["best_contributor"], report["most_difficult_category"]) == (["u1"], ["A", "B"])


def test_topics_are_written_in_arrival_order(spark, data_root):
    rows = coding_jobs.routed_topics(spark, f"{data_root}/odd")
    files = rows.select("*", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    parts = {}
    for r in files.orderBy("at").collect():
        parts.setdefault(r["file"], []).append((r["received_at"], r["line_id"]))
    assert all(part == sorted(part) for part in parts.values())


def test_a_rerun_replaces_what_a_stopped_run_left(spark, scratch):
    folder = write_tables(spark, scratch, coding_log=log_rows(["solution u1 p1 s1 1", "problem u1 p1", "EOF"]))
    topics = f"{scratch}/topics"
    # what a run that was stopped while writing leaves: some rows and no record of completion
    spark.createDataFrame([(1, "solution u1 p1 s1 1")], "line_id long, value string").write.parquet(f"{topics}/runs/stopped/topic=solution")
    for _ in range(2):
        coding_jobs.run_router(spark, f"{folder}/coding_log.parquet", topics)
        rows = read_topics(spark, last_run(spark, topics), ["problem", "competition", "solution"])
        assert sorted((r.topic, r.line_id) for r in rows.collect()) == [
            ("competition", 3), ("problem", 2), ("problem", 3), ("solution", 1), ("solution", 3)]


def test_a_rating_change_reads_its_line_only_a_few_times(spark):
    """Each time that the plan names a number's syntax, every line is matched against it again."""
    rows = spark.createDataFrame([], "topic string, line_id bigint, received_at timestamp, value string")
    facts = coding_jobs.facts_of(coding_jobs.topic_lines(rows), None, ["ratings"])
    matched = facts._jdf.queryExecution().analyzed().toString().count("RLIKE")
    assert 0 < matched < 30


def test_facts_are_made_in_generated_code(spark, capsys):
    rows = spark.createDataFrame([("problem", 1, None, "EOF")], "topic string, line_id bigint, received_at timestamp, value string")
    facts = coding_jobs.facts_of(coding_jobs.topic_lines(rows), None, coding_jobs.REPORTS["user_report"][0])
    facts.explain(True)
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and "lambda" not in plan
