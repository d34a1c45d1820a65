"""Laws the jobs must keep, plan shapes, and source round trips."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans import coding, coding_jobs, medals, social
from scoreline.sources.lines import read_text_lines, social_lines
from scoreline.sources.tables import read_csv
from scoreline.sources.topics import read_topics, write_topics
from tests.helpers import as_bag


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_routing_copies_each_line_once_or_three_times(spark, data_root):
    routed = coding_jobs.routed_topics(spark, f"{data_root}/odd")
    copies = {r["count"] for r in routed.groupBy("line_id", "received_at", "value").count().collect()}
    scanned = coding.scan_coding_lines(spark, f"{data_root}/odd")
    dup = {r["count"] for r in scanned.groupBy("line_id", "received_at", "value").count().collect()}
    assert copies <= {c * k for c in dup for k in (1, 3)}


def test_accepted_plus_rejected_is_the_input_of_each_analysis(spark, data_root):
    summary = coding_jobs.quarantine_summary(spark, f"{data_root}/odd").collect()
    accepted = {r.analysis: r.accepted for r in summary if r.reason is None}
    rejected = {}
    for r in summary:
        if r.reason is not None:
            rejected[r.analysis] = rejected.get(r.analysis, 0) + r.rejected
    d = f"{data_root}/odd"
    assert accepted["problem_stats"] == coding.parse_problems(spark, d).count()
    assert accepted["leaderboard"] == coding.parse_competitions(spark, d).count()
    assert accepted["ratings"] == coding.parse_rated_submissions(spark, d).count()
    assert accepted["upvotes"] == coding.parse_solutions(spark, d).count()
    cut = coding.cut_at_eof(spark, d)
    assert accepted["problem_stats"] + rejected.get("problem_stats", 0) == cut.filter("kind = 'problem'").count()
    assert accepted["leaderboard"] + rejected.get("leaderboard", 0) == cut.filter("kind = 'competition'").count()


def test_repartitioned_input_changes_no_result(spark, data_root, scratch):
    src = f"{data_root}/odd"
    for table in ("coding_log", "athletes", "medals", "coaches"):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(7).write.parquet(f"{scratch}/{table}.parquet")
    for query, cols in [(coding.user_stats, ["user_id", "rating", "upvotes"]),
                        (coding.competition_leaderboard, ["comp_id", "user_id", "points", "position"]),
                        (medals.coach_rank, ["country", "coach_id", "coach_name", "rank"])]:
        assert as_bag(query(spark, scratch).collect(), cols) == as_bag(query(spark, src).collect(), cols)


@pytest.mark.parametrize("query", [
    medals.athlete_rank, medals.medal_report, coding_jobs.quarantine, coding.user_ratings_ordered,
    coding.competition_leaderboard, social.parse_social_events,
])
def test_plans_have_no_python_udfs(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_plans_limit_each_group_before_the_shuffle(spark, data_root):
    plan = _plan(medals.top_coaches_per_country(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_country_filter_reaches_the_entry_scan(spark, data_root):
    out = io.StringIO()
    with redirect_stdout(out):
        medals.top_coaches_per_country(spark, f"{data_root}/sf0.001").explain()
    scans = [line for line in out.getvalue().splitlines() if "FileScan parquet" in line and "country" in line]
    assert any("DataFilters: [upper(country" in line and "IN (CHINA,INDIA,USA)" in line for line in scans)


def test_csv_with_and_without_schema(spark, scratch):
    path = f"{scratch}/medals.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,sport,event,year,country,medal\na_1,judo,light,2012,UK,gold\na_2,judo,light,2016,Brazil,silver\n")
    typed = read_csv(spark, path, schemas.MEDALS)
    inferred = read_csv(spark, path)
    assert typed.schema == schemas.MEDALS
    assert dict(inferred.dtypes)["year"] == "int"
    assert [r.medal for r in typed.orderBy("id").collect()] == ["gold", "silver"]


def test_text_log_lines_in_file_order(spark, scratch):
    # Made-up feed lines in the plain text layout, with CRLF endings and a blank line.
    path = f"{scratch}/feed.txt"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('comment @a @b 1 "So nice" \r\nlike @a @b 1\r\n\r\nshare @a @c 2 @d @d\r\nEOF\r\nlike @x @y 3\r\n')
    lines = social_lines(read_text_lines(spark, path))
    kinds = [r.kind for r in lines.orderBy("line_id").collect()]
    assert kinds == ["comment", "like", "share", "EOF", "like"]
    fan = social.fanout_of(read_text_lines(spark, path))
    assert fan.filter("topic = 'comments'").collect()[0].payload == ["@b", "1", "So nice"]
    assert fan.filter("is_stop").count() == 3


def test_text_logs_follow_the_order_of_their_files(spark, scratch):
    # Made-up feed lines; Spark reads the larger second file first.
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as f:
        f.write("like @a @b 1\n")
    with open(f"{scratch}/b.txt", "w", encoding="utf-8") as f:
        f.write("like @a @b 2\nEOF\n" + "like @a @b 3\n" * 50)
    likes = social.fanout_of(read_text_lines(spark, scratch)).filter("topic = 'likes' and not is_stop").collect()
    assert sorted(r.payload[1] for r in likes) == ["1", "2"]


def test_topics_round_trip(spark, data_root, scratch):
    routed = coding_jobs.routed_topics(spark, f"{data_root}/sf0.001")
    write_topics(routed, f"{scratch}/topics")
    back = read_topics(spark, f"{scratch}/topics", ["problem", "competition", "solution"])
    cols = ["topic", "line_id", "received_at", "value"]
    assert as_bag(back.collect(), cols) == as_bag(routed.collect(), cols)
    only = read_topics(spark, f"{scratch}/topics", ["solution"])
    assert "PartitionFilters: [isnotnull(topic" in _plan(only) and only.filter(F.col("topic") != "solution").count() == 0


def test_marker_candidates_are_filtered_at_the_scan(spark, data_root):
    out = io.StringIO()
    with redirect_stdout(out):
        coding.cut_at_eof(spark, f"{data_root}/sf0.001").explain()
    assert "Contains(line" in out.getvalue()


def test_lines_are_split_once_per_scan(spark, data_root):
    # The validity rules read the token array many times; the split must not be inlined into them.
    out = io.StringIO()
    with redirect_stdout(out):
        coding.parse_rated_submissions(spark, f"{data_root}/sf0.001").explain()
    plan = out.getvalue()
    scans = plan.count("FileScan parquet")
    assert plan.count("split(") <= scans
