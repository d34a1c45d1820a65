"""Whole coding-platform jobs: the router and the three consumers, end to end.

The router writes the raw log to three file topics, each in arrival order.  A consumer reads
its topics as written and parses every line once, into *facts*: one narrow row per line and
analysis, accepted with its keys and amounts or set aside with a reason.  Facts are stored,
totals per key come from them, and reports from the totals.  The streaming consumers make the
same facts and keep only their totals.

Reports are one row each; the maps inside them hold one entry per competition, user or
category, so for very large populations the leaderboard and rating tables
(``competition_leaderboard``, ``user_stats``) are the outputs to use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import rules, schemas
from scoreline.functions import scoring
from scoreline.functions.exact_sums import whole_part
from scoreline.functions.text import plain_double, plain_long, tokens
from scoreline.operators.markers import arrival
from scoreline.operators.ranking import best_with_ties
from scoreline.plans import coding as C
from scoreline.session import work_dir
from scoreline.sources.lines import coding_lines, kinds_only, split_once
from scoreline.sources.tables import table_path
from scoreline.sources.topics import last_run, read_topics, write_topics

PROBLEM_REPORT = T.StructType([
    T.StructField("most_used_language", T.ArrayType(T.StringType())),
    T.StructField("most_difficult_category", T.ArrayType(T.StringType())),
    T.StructField("is_final", T.BooleanType()),
])
LEADERBOARD_REPORT = T.StructType([
    T.StructField("leaderboard", T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))),
    T.StructField("is_final", T.BooleanType()),
])
USER_REPORT = T.StructType([
    T.StructField("best_contributor", T.ArrayType(T.StringType())),
    T.StructField("user_elo_rating", T.MapType(T.StringType(), T.LongType())),
    T.StructField("is_final", T.BooleanType()),
])
REJECTED = "line_id bigint, analysis string, reason string, value string"

#: What each report reads: its analyses and the kinds whose topics hold their lines.
REPORTS = {
    "problem_report": (("problem_stats",), ("problem",)),
    "leaderboard_report": (("leaderboard",), ("competition",)),
    "user_report": (("ratings", "upvotes"), ("problem", "competition", "solution")),
}
SCHEMAS = {"problem_report": PROBLEM_REPORT, "leaderboard_report": LEADERBOARD_REPORT, "user_report": USER_REPORT}
FACTS = ("analysis string, reason string, key string, subkey string, level int, amount decimal(38,0), "
         "topic string, line_id bigint, received_at timestamp, value string")


# -- facts and totals --------------------------------------------------------------------

def topic_lines(rows: DataFrame) -> DataFrame:
    """Topic rows with their tokens and kind, as the consumers see them."""
    return split_once(rows, "tokens", tokens(F.col("value"))).withColumn("kind", F.get(F.col("tokens"), 0))


def marks_of(rows: DataFrame) -> DataFrame:
    """Per topic with an end marker: ``end``, its first line exactly ``EOF``, and ``first``, its
    first line whose first token is ``EOF``."""
    eof = topic_lines(rows.filter(F.col("value").startswith(rules.END_MARKER))).filter(F.col("kind") == rules.END_MARKER)
    exact = F.when(F.col("value") == rules.END_MARKER, arrival())
    return eof.groupBy("topic").agg(F.min(exact).alias("end"), F.min(arrival()).alias("first"))


def is_before(analysis: Column) -> Column:
    """Whether a row lies before the mark that closes its topic for the analysis."""
    mark = F.when(analysis.isin("ratings", "upvotes"), F.col("first")).otherwise(F.col("end"))
    return mark.isNull() | (arrival() < mark)


def facts_of(lines: DataFrame, marks: DataFrame | None, analyses: Iterable[str]) -> DataFrame:
    """One row per line and analysis that reads it, before the topic's mark (see :data:`FACTS`).

    ``reason`` is null for accepted lines.  Keys and amounts: language, category and whether it
    passed; competition, user and points; user and rating change; user and upvotes.  A rating
    change is split into ``level`` and ``amount``, which add up exactly.  The analysis ``marker``
    gives the end markers themselves.  ``marks`` has a row per topic, or per topic and partition;
    without it no line is left out.

    Numbers are read once per line, before the rules that name them many times.  A rating change is
    split after the facts are, because the split names it dozens of times too.
    """
    analyses = list(analyses)
    t = lambda i: F.get(F.col("tokens"), i)
    problem, kind = F.col("kind") == "problem", F.col("kind")
    pick = lambda a, b: F.when(problem, t(a)).otherwise(t(b))
    none = F.lit(None).cast("string")
    whole = lambda x: x.cast("decimal(38,0)")
    number = lambda name: F.col("numbers")[name]
    points = scoring.submission_points(t(7), t(5), number("runtime"), number("taken"))
    change = scoring.rating_delta(pick(6, 7), pick(4, 5), number("rated"))
    found = {
        "problem_stats": (problem, C.problem_stats_reason(), t(7), t(3), whole((t(6) == "Passed").cast("int"))),
        "leaderboard": (kind == "competition", C.leaderboard_reason(number("runtime"), number("taken")), t(1), t(2), whole(points)),
        "ratings": (kind.isin("problem", "competition"), C.ratings_reason(number("rated")), pick(1, 2), none, whole(none), change),
        "upvotes": (kind == "solution", C.upvotes_reason(number("upvotes")), t(1), none, whole(number("upvotes"))),
        "marker": (kind == rules.END_MARKER, none, none, none, whole(none)),
    }

    def fact(name: str) -> Column:
        applies, reason, key, subkey, amount, *change = found[name]
        double = (change[0] if change else F.lit(None)).cast("double")
        kept = F.struct(key.alias("key"), subkey.alias("subkey"), amount.alias("amount"), double.alias("change"))
        in_time = F.lit(True) if marks is None else is_before(F.lit(name))
        return F.when(applies & in_time, F.struct(F.lit(name).alias("analysis"), reason.alias("reason"), F.when(reason.isNull(), kept).alias("kept")))

    facts = F.array(*map(fact, analyses))
    place = [c for c in ("topic", "partition") if c in lines.columns]
    if marks is not None:  # at most one row per topic and partition
        lines = lines.join(F.broadcast(marks), [c for c in place if c in marks.columns], "left")
    used = lambda name, applies, value: F.when(applies, value) if name in analyses else F.lit(None)
    numbers = F.struct(
        used("leaderboard", kind == "competition", plain_long(t(9))).cast("bigint").alias("runtime"),
        used("leaderboard", kind == "competition", plain_long(t(10))).cast("bigint").alias("taken"),
        used("ratings", kind.isin("problem", "competition"), plain_double(pick(8, 9))).cast("double").alias("rated"),
        used("upvotes", kind == "solution", plain_long(t(4))).cast("bigint").alias("upvotes"))
    lines = split_once(lines, "numbers", numbers)
    # nulls go after the generator: a filter on the array would keep all of it out of generated code
    found = lines.select(*place, "line_id", "received_at", "value", F.explode(facts).alias("f")).filter("f is not null")
    split = F.col("split")
    return split_once(found, "split", whole_part(F.col("f.kept.change"))).select(
        "f.analysis", "f.reason", "f.kept.key", "f.kept.subkey", split["level"].alias("level"),
        F.coalesce(split["amount"], F.col("f.kept.amount")).alias("amount"), *place, "line_id", "received_at",
        F.when(F.col("f.reason").isNotNull() | (F.col("f.analysis") == "marker"), F.col("value")).alias("value"))


def totals_of(facts: DataFrame) -> DataFrame:
    """Number of accepted lines and exact sums of their amounts per analysis, keys and level."""
    accepted = facts.filter(F.col("reason").isNull())
    return accepted.groupBy("analysis", "key", "subkey", "level").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))


# -- reports -------------------------------------------------------------------------

def sorted_names(tag: str) -> Column:
    """The ``item`` values of rows tagged ``tag``, gathered and sorted by code point."""
    return F.array_sort(F.collect_list(F.when(F.col("tag") == tag, F.col("item"))))


def problem_report_of(totals: DataFrame, is_final: Column) -> DataFrame:
    """Most used languages and hardest categories, as one row."""
    stats = totals.filter("analysis = 'problem_stats'")
    langs = best_with_ties(stats.groupBy("key").agg(F.sum("n").alias("n")), F.col("n"))
    rates = stats.groupBy("subkey").agg(C.exact_ratio(F.sum("amount"), F.sum("n")).alias("ratio"))
    hardest = best_with_ties(rates, F.col("ratio"), largest=False)
    tagged = langs.select(F.lit("lang").alias("tag"), F.col("key").alias("item")).unionByName(
        hardest.select(F.lit("cat").alias("tag"), F.col("subkey").alias("item")))
    return tagged.agg(sorted_names("lang").alias("most_used_language"),
                      sorted_names("cat").alias("most_difficult_category")).withColumn("is_final", is_final)


def leaderboard_from(totals: DataFrame) -> DataFrame:
    """``comp_id, user_id, points``; null for a total beyond 64 bits."""
    return totals.filter("analysis = 'leaderboard'").select(
        F.col("key").alias("comp_id"), F.col("subkey").alias("user_id"), F.col("amount").try_cast("bigint").alias("points"))


def ratings_from(totals: DataFrame, start: int = rules.START_RATING) -> DataFrame:
    parts = F.collect_list(F.struct("level", "amount"))
    return totals.filter("analysis = 'ratings'").groupBy(F.col("key").alias("user_id")).agg(
        scoring.rating_of(parts, start).alias("rating"))


def upvotes_from(totals: DataFrame) -> DataFrame:
    """Exact upvote totals per user."""
    return totals.filter("analysis = 'upvotes'").select(F.col("key").alias("user_id"), F.col("amount").alias("upvotes"))


def leaderboard_report_of(board: DataFrame, is_final: Column) -> DataFrame:
    """``{comp_id: {user_id: points}}`` with keys in code-point order, built in two levels:
    one map per competition (grouped by competition), then one map of those."""
    per_comp = board.groupBy("comp_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("user_id", "points")))).alias("users"))
    by_comp = F.array_sort(F.collect_list(F.struct("comp_id", "users")),
                           lambda a, b: F.when(a["comp_id"] < b["comp_id"], -1)
                           .when(a["comp_id"] > b["comp_id"], 1).otherwise(0))
    report = per_comp.agg(F.map_from_entries(by_comp).alias("leaderboard"))
    return report.withColumn("is_final", is_final)


def user_report_of(ratings: DataFrame, upvotes: DataFrame, is_final: Column) -> DataFrame:
    """Users tied for the most upvotes, and the map of final ratings, as one row."""
    best = best_with_ties(upvotes, F.col("upvotes"))
    tagged = best.select(F.lit("best").alias("tag"), "user_id", F.lit(None).cast("bigint").alias("rating")).unionByName(
        ratings.select(F.lit("rating").alias("tag"), "user_id", "rating"))
    report = tagged.agg(
        F.array_sort(F.collect_list(F.when(F.col("tag") == "best", F.col("user_id")))).alias("best_contributor"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("tag") == "rating", F.struct("user_id", "rating"))))).alias("user_elo_rating"))
    return report.withColumn("is_final", is_final)


def report_of(name: str, totals: DataFrame, is_final: Column, start: int = rules.START_RATING) -> DataFrame:
    """The report ``name`` as one row, from the totals of its analyses."""
    if name == "problem_report":
        return problem_report_of(totals, is_final)
    if name == "leaderboard_report":
        return leaderboard_report_of(leaderboard_from(totals), is_final)
    return user_report_of(ratings_from(totals, start), upvotes_from(totals), is_final)


def is_final(name: str, marks: DataFrame) -> Column:
    """Whether every topic of the report has the mark that closes it."""
    kinds = REPORTS[name][1]
    mark = "first" if name == "user_report" else "end"
    return marks.agg((F.count(mark) == len(kinds)).alias("all")).scalar()


# -- writing and whole jobs -------------------------------------------------------------

def run_router(spark: SparkSession, log_path: str, topics_dir: str, topics: Mapping[str, str] = rules.CODING_TOPICS) -> None:
    """Writes every line of the log to its topic, each topic in arrival order.

    A rerun takes the place of what an earlier one wrote, whether that was stopped or not.
    """
    log = spark.read.schema(schemas.EVENT_LOG).parquet(log_path)
    write_topics(C.route_lines(kinds_only(log), topics), topics_dir)


def run_reports(spark: SparkSession, log_path: str, out_dir: str, names: Iterable[str],
                topics: Mapping[str, str] = rules.CODING_TOPICS, start: int = rules.START_RATING) -> dict[str, DataFrame]:
    """Router, then the consumers of the named reports; returns each report read back.

    Writes ``topics/``, ``facts/`` (``rejected=true`` is the quarantine) and one JSON document
    per report under ``reports/``.
    """
    run_router(spark, log_path, f"{out_dir}/topics", topics)
    names = list(names)
    used = {topics[kind] for name in names for kind in REPORTS[name][1]}
    rows = read_topics(spark, last_run(spark, f"{out_dir}/topics"), used)
    marks_of(rows).coalesce(1).write.parquet(f"{out_dir}/marks")
    marks = spark.read.parquet(f"{out_dir}/marks")
    facts = facts_of(topic_lines(rows), marks, [a for name in names for a in REPORTS[name][0]])
    facts.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(f"{out_dir}/facts")
    totals = totals_of(spark.read.schema(f"{FACTS}, rejected boolean").parquet(f"{out_dir}/facts").filter("not rejected"))
    found = {}
    for name in names:
        own = marks.filter(F.col("topic").isin([topics[kind] for kind in REPORTS[name][1]]))
        found[name] = write_json_report(report_of(name, totals, is_final(name, own), start),
                                        f"{out_dir}/reports/{name}", SCHEMAS[name])
    return found


def write_json_report(report: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Writes a one-row report as one JSON document and returns it read back."""
    report.select(F.to_json(F.struct(*report.columns)).alias("value")).coalesce(1).write.text(path)
    return report.sparkSession.read.schema(schema).json(path)


def run_coding_platform(spark: SparkSession, log_path: str, out_dir: str,
                        topics: Mapping[str, str] = rules.CODING_TOPICS, start: int = rules.START_RATING) -> DataFrame:
    """Router and all three consumers in one run; returns the three reports as one row."""
    found = run_reports(spark, log_path, out_dir, REPORTS, topics, start)
    rows = [report.withColumnRenamed("is_final", f"final_{i}") for i, report in enumerate(found.values())]
    joined = rows[0].join(rows[1], F.lit(True)).join(rows[2], F.lit(True))  # one row each
    return joined.select("most_used_language", "most_difficult_category", "leaderboard", "best_contributor",
                         "user_elo_rating", (F.col("final_0") & F.col("final_1") & F.col("final_2")).alias("is_final"))


def routed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router job over ``data_dir``: writes the three topics, returns them read back."""
    out = f"{work_dir(spark, 'route_coding_events')}/topics"
    run_router(spark, table_path(data_dir, "coding_log"), out)
    return read_topics(spark, last_run(spark, out), rules.CODING_TOPICS.values())


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_reports(spark, table_path(data_dir, "coding_log"), work_dir(spark, name), [name])[name]


def problem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used languages and hardest categories, from the routed problem topic."""
    return _report(spark, data_dir, "problem_report")


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition points per user as a nested map, from the routed competition topic."""
    return _report(spark, data_dir, "leaderboard_report")


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best contributors and final ratings, from all three routed topics."""
    return _report(spark, data_dir, "user_report")


def coding_platform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router and all three consumers in one run, as one row."""
    return run_coding_platform(spark, table_path(data_dir, "coding_log"), work_dir(spark, "coding_platform"))


def run_quarantine(spark: SparkSession, log_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``rejected/``, the lines that an analysis cannot use, partitioned by analysis, and
    ``summary/`` beside it; returns both tables read back."""
    log = spark.read.schema(schemas.EVENT_LOG).parquet(log_path)
    candidates = coding_lines(log.filter(F.col("line").contains(rules.END_MARKER)))
    classified = C.classify(coding_lines(log), C.end_marker(candidates), C.topic_marker(candidates))
    (classified.filter(F.col("reason").isNotNull()).select("line_id", "analysis", "reason", "value")
     .write.partitionBy("analysis").parquet(f"{out_dir}/rejected"))
    C.summary_of(spark, C.summary_counts(classified)).coalesce(1).write.parquet(f"{out_dir}/summary")
    rejected = spark.read.schema(REJECTED).parquet(f"{out_dir}/rejected").select(
        "line_id", "analysis", "reason", "value")
    return rejected, spark.read.parquet(f"{out_dir}/summary")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine job over ``data_dir``: writes the rejected lines as a table, returns it."""
    rejected, _ = run_quarantine(spark, table_path(data_dir, "coding_log"), work_dir(spark, "quarantine"))
    return rejected


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine job over ``data_dir``: writes the summary beside the table, returns it."""
    _, summary = run_quarantine(spark, table_path(data_dir, "coding_log"), work_dir(spark, "quarantine"))
    return summary
