"""Who does what over time on the coding platform: daily totals, places and attempts.

Days are the calendar dates of ``received_at`` in UTC.  Every running total is taken over daily
sums, so a very active user's rows are added up on all executors first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import rules
from scoreline.functions.exact_sums import whole_part
from scoreline.functions.scoring import rating_of, whole_sum
from scoreline.operators.markers import arrival
from scoreline.plans import coding as C


def utc_day(time: str) -> Column:
    """The calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / 86400).cast("int"))


def _until_today(user: str, day: str):
    return Window.partitionBy(user).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solutions and upvotes per user and day, with the user's running total of upvotes."""
    solutions = C.solutions_of(C.topic_cut(spark, data_dir), "received_at")
    daily = solutions.groupBy("user_id", utc_day("received_at").alias("day")).agg(
        F.count("*").alias("solutions"), whole_sum("upvotes").alias("upvotes"))
    total = F.sum("upvotes").over(_until_today("user_id", "day")).cast("decimal(38,0)")
    return daily.withColumn("total_upvotes", total)


def user_rating_history(spark: SparkSession, data_dir: str, start: int = rules.START_RATING) -> DataFrame:
    """The rating each user has reached at the end of every day with a rated submission."""
    deltas = C.deltas_of(C.rated_of(C.topic_cut(spark, data_dir), "received_at"), utc_day("received_at").alias("day"))
    parts = deltas.select("user_id", "day", whole_part(F.col("delta")).alias("p")).groupBy("user_id", "day", "p.level").agg(
        F.count("*").alias("n"), F.sum("p.amount").alias("amount"))
    daily = parts.groupBy("user_id", "day").agg(
        F.sum("n").alias("submissions"), F.map_from_entries(F.collect_list(F.struct("level", "amount"))).alias("amounts"))
    # a level that a day doesn't touch keeps its sum, so every day gets all levels of its user
    levels = F.array_distinct(F.flatten(F.collect_set(F.map_keys("amounts")).over(Window.partitionBy("user_id"))))
    filled = daily.withColumn("levels", levels).withColumn("level", F.explode("levels")).withColumn(
        "amount", F.coalesce(F.try_element_at("amounts", F.col("level")), F.lit(0).cast("decimal(38,0)")))
    reached = Window.partitionBy("user_id", "level").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = filled.withColumn("amount", F.sum("amount").over(reached))
    return totals.groupBy("user_id", "day").agg(F.first("submissions").alias("submissions"), rating_of(
        F.collect_list(F.struct("level", "amount")), start).alias("rating"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitions entered, wins, podium places and best place of every user.

    Places come from the number of users per competition and points value, so a competition
    that most users enter is not ranked in one task.
    """
    points = C.points_of(C.parse_competitions(spark, data_dir))
    board = points.groupBy("comp_id", "user_id").agg(F.coalesce(whole_sum("points"), F.lit(0)).alias("points"))  # exact beyond 64 bits
    scores = board.groupBy("comp_id", "points").agg(F.count("*").alias("users"))
    better = Window.partitionBy("comp_id").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    places = scores.select("comp_id", "points", (F.coalesce(F.sum("users").over(better), F.lit(0)) + 1).alias("place"))
    return board.join(places, ["comp_id", "points"]).groupBy("user_id").agg(
        F.count("*").alias("competitions"), F.count_if(F.col("place") == 1).alias("wins"),
        F.count_if(F.col("place") <= 3).alias("podiums"), F.min("place").alias("best_place"))


def problem_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who tried and who solved each problem, and the mean attempts up to the first pass.

    A line that was received again is the same attempt.
    """
    tries = C.problems_of(C.end_cut(spark, data_dir), "received_at").select(
        "problem_id", "user_id", "status", "received_at", "line_id").distinct()
    solved = tries.groupBy("problem_id", "user_id").agg(F.min(F.when(F.col("status") == "Passed", arrival())).alias("at"))
    needed = tries.join(solved, ["problem_id", "user_id"]).groupBy("problem_id", "user_id").agg(
        F.count_if(arrival() <= F.col("at")).alias("attempts"), F.max(F.col("at").isNotNull().cast("int")).alias("solved"))
    return needed.groupBy("problem_id").agg(
        F.count("*").alias("users"), F.sum("solved").alias("solvers"), F.avg("solved").alias("solve_rate"),
        F.avg(F.when(F.col("solved") == 1, F.col("attempts"))).alias("mean_attempts"))
