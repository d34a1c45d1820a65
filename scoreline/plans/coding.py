"""Coding-platform analytics over the raw submission log.

The log holds whitespace-delimited lines whose first token is the kind:

    problem user problem_id category difficulty submission_id status language runtime
    competition comp_id user problem_id category difficulty submission_id status language runtime time_taken
    solution user problem_id submission_id upvotes

A line that is exactly ``EOF`` closes the collection window.  Language and
category statistics and the leaderboard use only lines before the first such line.
Ratings and upvotes read their own topics, each of which ends at its first line
whose first token is ``EOF``; since such lines reach every topic, that is one
position for all of them.

Every analysis has its own validity rule.  A line it cannot use is set aside with
a reason (``token_count``, ``bad_number`` or ``zero_runtime``) instead of failing the
job, and the same rule decides both the typed rows and the rejected rows, so
accepted plus rejected always equals the input of that analysis.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import rules
from scoreline.functions import scoring
from scoreline.functions.exact_sums import whole_part
from scoreline.functions.scoring import rating_of
from scoreline.functions.text import WHITESPACE, plain_double, plain_long
from scoreline.operators.markers import at_or_after, before, first_position, with_marker
from scoreline.operators.ordered_sum import ordered_sum
from scoreline.operators.ranking import best_with_ties, position
from scoreline.operators.routing import route
from scoreline.sources.lines import coding_lines
from scoreline.sources.tables import read_table

PROBLEM_FIELDS = ["user_id", "problem_id", "category", "difficulty", "submission_id", "status", "language",
                  "runtime"]
COMPETITION_FIELDS = ["comp_id", "user_id", "problem_id", "category", "difficulty", "submission_id", "status",
                      "language"]
ANALYSES = ("problem_stats", "leaderboard", "ratings", "upvotes")


def _t(i: int) -> Column:
    return F.get(F.col("tokens"), i)


def _n() -> Column:
    return F.size(F.col("tokens"))


# -- markers --------------------------------------------------------------------

def end_marker(lines: DataFrame) -> Column:
    """Position of the first line exactly ``EOF``."""
    return first_position(lines.filter(F.col("value").startswith(rules.END_MARKER)),
                          F.col("value") == rules.END_MARKER)


def topic_marker(lines: DataFrame) -> Column:
    """Position of the first line whose first token is ``EOF``."""
    return first_position(lines.filter(F.col("value").startswith(rules.END_MARKER)),
                          F.col("kind") == rules.END_MARKER)


# -- validity rules (null reason = accepted) ------------------------------------

def problem_stats_reason() -> Column:
    return F.when(_n() != 9, F.lit("token_count"))


def leaderboard_reason(runtime: Column | None = None, taken: Column | None = None) -> Column:
    """The numbers may be given if they are columns already, here and below."""
    runtime = plain_long(_t(9)) if runtime is None else runtime
    taken = plain_long(_t(10)) if taken is None else taken
    return (F.when(_n() < 11, F.lit("token_count"))
            .when(runtime.isNull() | taken.isNull(), F.lit("bad_number")))


def _rated_runtime_token() -> Column:
    return F.when(F.col("kind") == "problem", _t(8)).otherwise(_t(9))


def ratings_reason(runtime: Column | None = None) -> Column:
    needed = F.when(F.col("kind") == "problem", F.lit(9)).otherwise(F.lit(10))
    runtime = plain_double(_rated_runtime_token()) if runtime is None else runtime
    return (F.when(_n() < needed, F.lit("token_count"))
            .when(runtime.isNull(), F.lit("bad_number"))
            .when(runtime == 0.0, F.lit("zero_runtime")))


def upvotes_reason(upvotes: Column | None = None) -> Column:
    upvotes = plain_long(_t(4)) if upvotes is None else upvotes
    return (F.when(_n() < 5, F.lit("token_count"))
            .when(upvotes.isNull(), F.lit("bad_number")))


# -- scans and cuts -------------------------------------------------------------

def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return coding_lines(read_table(spark, data_dir, "coding_log"))


def marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The only lines that can be markers: a trimmed line starting with EOF contains EOF,
    and that test on the raw text is cheap and reaches the parquet reader."""
    log = read_table(spark, data_dir, "coding_log")
    return coding_lines(log.filter(F.col("line").contains(rules.END_MARKER)))


def scan_coding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed non-blank lines with tokens and kind."""
    return log_lines(spark, data_dir).select("line_id", "received_at", "value", "tokens", "kind")


def tokenize_coding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token arrays of every line and their length."""
    return log_lines(spark, data_dir).select("line_id", "tokens", _n().alias("n_tokens"))


def route_lines(lines: DataFrame, topics: Mapping[str, str] = rules.CODING_TOPICS) -> DataFrame:
    return route(lines, topics).select("topic", "line_id", "received_at", "value")


def broadcast_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines copied to every topic because their kind is none of the three known kinds."""
    lines = log_lines(spark, data_dir)
    return lines.filter(~F.col("kind").isin(*rules.CODING_KINDS)).select("line_id", "received_at", "value", "kind")


def cut_lines(lines: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    marker = end_marker(lines if candidates is None else candidates)
    return with_marker(before(lines, marker), marker)


def cut_at_eof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines strictly before the first ``EOF`` line, with that marker's id and time."""
    return cut_lines(log_lines(spark, data_dir), marker_lines(spark, data_dir)).select(
        "line_id", "received_at", "value", "kind", "marker_line_id", "marker_at")


def late_events_after_eof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the marker cuts off (the marker and its copies included), per kind."""
    lines = log_lines(spark, data_dir)
    late = at_or_after(lines, end_marker(marker_lines(spark, data_dir)))
    return late.groupBy("kind").agg(F.count("*").alias("lines"), F.min("received_at").alias("first_at"),
                                    F.max("received_at").alias("last_at"))


def topic_markers(routed: DataFrame, topics: Mapping[str, str] = rules.CODING_TOPICS) -> DataFrame:
    """Per topic, the first routed line whose first token is ``EOF``, and whether all topics have one."""
    spark = routed.sparkSession
    names = spark.createDataFrame([(t,) for t in topics.values()], "topic string")
    first_token = F.split(F.col("value"), rf"{WHITESPACE}+", 2).getItem(0)
    eof = routed.filter(F.col("value").startswith(rules.END_MARKER) & (first_token == rules.END_MARKER))
    firsts = eof.groupBy("topic").agg(F.min(F.struct("received_at", "line_id")).alias("m"))
    table = names.join(F.broadcast(firsts), "topic", "left")
    everywhere = Window.partitionBy(F.lit(1))
    return table.select(
        "topic", F.col("m.line_id").alias("marker_line_id"), F.col("m.received_at").alias("marker_at"),
        (F.min(F.col("m").isNotNull().cast("int")).over(everywhere) == 1).alias("is_final"))


def eof_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every routed topic has reached its own end marker."""
    return topic_markers(route_lines(marker_lines(spark, data_dir).filter(F.col("kind") == rules.END_MARKER)))


# -- typed submissions ----------------------------------------------------------

def problems_of(cut: DataFrame, *extra: str) -> DataFrame:
    rows = cut.filter((F.col("kind") == "problem") & problem_stats_reason().isNull())
    return rows.select("line_id", *extra, *[_t(i + 1).alias(c) for i, c in enumerate(PROBLEM_FIELDS)])


def competitions_of(cut: DataFrame) -> DataFrame:
    rows = cut.filter((F.col("kind") == "competition") & leaderboard_reason().isNull())
    return rows.select("line_id", *[_t(i + 1).alias(c) for i, c in enumerate(COMPETITION_FIELDS)],
                       plain_long(_t(9)).alias("runtime"), plain_long(_t(10)).alias("time_taken"))


def solutions_of(cut: DataFrame, *extra: str) -> DataFrame:
    rows = cut.filter((F.col("kind") == "solution") & upvotes_reason().isNull())
    return rows.select("line_id", *extra, _t(1).alias("user_id"), _t(2).alias("problem_id"),
                       _t(3).alias("submission_id"), plain_long(_t(4)).alias("upvotes"))


def rated_of(cut: DataFrame, *extra: str) -> DataFrame:
    rows = cut.filter(F.col("kind").isin("problem", "competition") & ratings_reason().isNull())
    is_problem = F.col("kind") == "problem"
    return rows.select(
        "line_id", *extra, F.col("kind").alias("source"),
        F.when(is_problem, _t(1)).otherwise(_t(2)).alias("user_id"),
        F.when(is_problem, _t(6)).otherwise(_t(7)).alias("status"),
        F.when(is_problem, _t(4)).otherwise(_t(5)).alias("difficulty"),
        plain_double(_rated_runtime_token()).alias("runtime"))


def end_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before the log's end marker."""
    return before(log_lines(spark, data_dir), end_marker(marker_lines(spark, data_dir)))


def topic_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before the marker that ends every topic."""
    return before(log_lines(spark, data_dir), topic_marker(marker_lines(spark, data_dir)))


def parse_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem lines of exactly 9 tokens before the end marker, as text fields."""
    return problems_of(end_cut(spark, data_dir))


def parse_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition lines with integer runtime and time taken, before the end marker."""
    return competitions_of(end_cut(spark, data_dir))


def parse_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solution lines with integer upvotes, before the solution topic's marker."""
    return solutions_of(topic_cut(spark, data_dir))


def parse_rated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem and competition submissions with a finite, non-zero float runtime."""
    return rated_of(topic_cut(spark, data_dir))


# -- quarantine -------------------------------------------------------------------

def classify(lines: DataFrame, end: Column | None = None, topic: Column | None = None) -> DataFrame:
    """One row per (line, analysis that reads its kind): ``reason`` null when accepted.

    Problem statistics and the leaderboard read lines before the end marker;
    ratings and upvotes read lines before the topic marker, which never comes later.
    Both markers default to the ones found in ``lines``.
    """
    end = end_marker(lines) if end is None else end
    topic = topic_marker(lines) if topic is None else topic
    rows = before(lines.filter(F.col("kind").isin(*rules.CODING_KINDS)), end).withColumn(
        "_in_topic", topic.isNull() | (F.struct("received_at", "line_id") < topic))
    in_topic = F.col("_in_topic")
    kind = F.col("kind")

    def check(name: str, applies: Column, reason: Column) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("analysis"), reason.alias("reason")))

    checks = F.array(
        check("problem_stats", kind == "problem", problem_stats_reason()),
        check("leaderboard", kind == "competition", leaderboard_reason()),
        check("ratings", kind.isin("problem", "competition") & in_topic, ratings_reason()),
        check("upvotes", (kind == "solution") & in_topic, upvotes_reason()),
    )
    return (rows.select("line_id", "received_at", "value",
                        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
            .select("line_id", "c.analysis", "c.reason", "value", "received_at"))


def summary_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("analysis", "reason").count()


def summary_of(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Accepted rows per analysis (0 when it saw none) and rejected rows per (analysis, reason)."""
    names = spark.createDataFrame([(a,) for a in ANALYSES], "analysis string")
    accepted = names.join(counts.filter(F.col("reason").isNull()).select("analysis", "count"), "analysis", "left")
    return (accepted.select("analysis", F.lit(None).cast("string").alias("reason"),
                            F.coalesce("count", F.lit(0)).alias("accepted"), F.lit(None).cast("bigint").alias("rejected"))
            .unionByName(counts.filter(F.col("reason").isNotNull()).select(
                "analysis", "reason", F.lit(None).cast("bigint").alias("accepted"), F.col("count").alias("rejected"))))


# -- scores -------------------------------------------------------------------------

def points_of(competitions: DataFrame) -> DataFrame:
    return competitions.select("line_id", "comp_id", "user_id", scoring.submission_points(
        F.col("status"), F.col("difficulty"), F.col("runtime"), F.col("time_taken")).alias("points"))


def deltas_of(rated: DataFrame, *extra: str) -> DataFrame:
    return rated.select("line_id", "source", "user_id", *extra, scoring.rating_delta(
        F.col("status"), F.col("difficulty"), F.col("runtime")).alias("delta"))


def submission_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard points of every valid competition submission."""
    return points_of(parse_competitions(spark, data_dir))


def rating_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating change of every rated submission."""
    return deltas_of(parse_rated_submissions(spark, data_dir))


# -- problem statistics -----------------------------------------------------------------

def language_counts_of(problems: DataFrame) -> DataFrame:
    return problems.groupBy("language").agg(F.count("*").alias("submissions"))


def category_rates_of(problems: DataFrame) -> DataFrame:
    rates = problems.groupBy("category").agg(F.count_if(F.col("status") == "Passed").alias("passed"),
                                             F.count("*").alias("total"))
    return rates.withColumn("pass_ratio", F.col("passed").cast("double") / F.col("total").cast("double"))


def exact_ratio(passed: Column, total: Column) -> Column:
    """passed / total as three groups of 18 decimal digits, compared from the left.

    Two different fractions of 64-bit counts differ within 38 digits, so equal values
    mean equal fractions.
    """
    unit, total = F.lit(10 ** 18).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    rest, digits = passed.cast("decimal(19,0)"), []
    for _ in range(3):
        scaled = (rest * unit).cast("decimal(38,0)")
        rest = (scaled % total).cast("decimal(19,0)")
        digits.append(((scaled - rest) / total).cast("decimal(38,0)"))
    return F.struct(*digits)


def numbered(few: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position`` 1, 2, ... to a table of names that is known to be small."""
    return few.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def most_used_of(counts: DataFrame) -> DataFrame:
    return numbered(best_with_ties(counts, F.col("submissions"), largest=True), F.col("language").asc())


def hardest_of(rates: DataFrame) -> DataFrame:
    keyed = rates.withColumn("_exact", exact_ratio(F.col("passed"), F.col("total")))
    best = best_with_ties(keyed, F.col("_exact"), largest=False)
    return numbered(best.select("category", "pass_ratio"), F.col("category").asc())


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem submissions per language before the end marker."""
    return language_counts_of(parse_problems(spark, data_dir))


def category_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed count, total and pass ratio per category before the end marker."""
    return category_rates_of(parse_problems(spark, data_dir))


def most_used_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language tied for the most problem submissions."""
    return most_used_of(language_counts(spark, data_dir))


def hardest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category tied for the lowest pass ratio (compared as exact fractions)."""
    return hardest_of(category_pass_rates(spark, data_dir))


# -- leaderboard ---------------------------------------------------------------------------

def leaderboard_of(points: DataFrame) -> DataFrame:
    return points.groupBy("comp_id", "user_id").agg(scoring.whole_sum("points").try_cast("bigint").alias("points"))


def competition_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per (competition, user), zero totals kept, numbered by ids."""
    board = leaderboard_of(points_of(parse_competitions(spark, data_dir)))
    return position(board, [F.col("comp_id").asc(), F.col("user_id").asc()], kind="bigint")


# -- ratings and upvotes ------------------------------------------------------------------------

def parts_of(deltas: DataFrame, *by: str) -> DataFrame:
    """``level, amount``: the exact parts of the summed deltas of every group."""
    parts = deltas.select(*by, whole_part(F.col("delta")).alias("p")).groupBy(*by, F.col("p.level").alias("level"))
    return parts.agg(F.sum("p.amount").alias("amount"))


def ratings_of(deltas: DataFrame, start: int = rules.START_RATING) -> DataFrame:
    """Start plus the exact sum of deltas per user, rounded to 6 places, truncated toward zero."""
    parts = F.collect_list(F.struct("level", "amount"))
    return parts_of(deltas, "user_id").groupBy("user_id").agg(rating_of(parts, start).alias("rating"))


def ordered_ratings_of(deltas_with_position: DataFrame, start: int = rules.START_RATING) -> DataFrame:
    """The rating accumulated one delta at a time in arrival order, in double precision."""
    totals = ordered_sum(deltas_with_position, "user_id", ["received_at", "line_id"], "delta", float(start))
    return totals.select("user_id", F.col("total").try_cast("bigint").alias("rating"))


def exact_upvotes_of(solutions: DataFrame) -> DataFrame:
    return solutions.groupBy("user_id").agg(scoring.whole_sum("upvotes").alias("upvotes"))


def upvotes_of(exact: DataFrame) -> DataFrame:
    """Exact totals as 64-bit numbers; null for a total beyond them."""
    return exact.withColumn("upvotes", F.col("upvotes").try_cast("bigint"))


def user_ratings(spark: SparkSession, data_dir: str, start: int = rules.START_RATING) -> DataFrame:
    """Final rating per rated user."""
    return ratings_of(rating_deltas(spark, data_dir), start)


def user_ratings_ordered(spark: SparkSession, data_dir: str, start: int = rules.START_RATING) -> DataFrame:
    """Final rating per user, summed in arrival order exactly as a running float total."""
    rated = rated_of(topic_cut(spark, data_dir), "received_at")
    return ordered_ratings_of(deltas_of(rated, "received_at"), start)


def user_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total upvotes per user from valid solutions."""
    return upvotes_of(exact_upvotes_of(parse_solutions(spark, data_dir)))


def best_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user tied for the most upvotes."""
    totals = exact_upvotes_of(parse_solutions(spark, data_dir))
    best = best_with_ties(totals, F.col("upvotes"), largest=True)
    return position(upvotes_of(best), [F.col("user_id").asc()])


def user_stats_of(deltas: DataFrame, solutions: DataFrame, start: int = rules.START_RATING) -> DataFrame:
    """Rating and upvotes per user, null where a user has none."""
    none = F.lit(None)
    both = parts_of(deltas, "user_id").withColumn("upvotes", none.cast("decimal(38,0)")).unionByName(
        exact_upvotes_of(solutions).select("user_id", none.cast("int").alias("level"), none.cast("decimal(38,0)").alias("amount"), "upvotes"))
    parts = F.collect_list(F.when(F.col("level").isNotNull(), F.struct("level", "amount")))
    return both.groupBy("user_id").agg(F.when(F.count("level") > 0, rating_of(parts, start)).alias("rating"),
                                       F.max("upvotes").try_cast("bigint").alias("upvotes"))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and total upvotes per user, from one pass over the cut log."""
    cut = topic_cut(spark, data_dir)
    return user_stats_of(deltas_of(rated_of(cut)), solutions_of(cut))


def language_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed count, total and pass ratio per programming language before the end marker."""
    problems = parse_problems(spark, data_dir)
    rates = problems.groupBy("language").agg(F.count_if(F.col("status") == "Passed").alias("passed"),
                                             F.count("*").alias("total"))
    return rates.withColumn("pass_ratio", F.col("passed").cast("double") / F.col("total").cast("double"))


def competition_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions, distinct users, passed submissions and pass ratio per competition
    before the end marker; sizes the large weekly contest next to the others."""
    subs = parse_competitions(spark, data_dir)
    return subs.groupBy("comp_id").agg(
        F.count("*").alias("submissions"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("status") == "Passed").alias("passed"),
    ).withColumn("pass_ratio", F.col("passed").cast("double") / F.col("submissions").cast("double"))
