"""Reactions in the social feed: engagement per post, and influence of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.text import tokens, trimmed
from scoreline.plans.social import parse_social_events
from scoreline.session import work_dir

REACTIONS = ("comment", "like", "share")


def _reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = parse_social_events(spark, data_dir)
    return events.filter(F.col("kind").isin(*REACTIONS) & F.col("owner").isNotNull())


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, likes and shares of every post, people who reacted and people it was shared to."""
    rows = _reactions(spark, data_dir).filter(F.col("post_id").isNotNull())
    post = ["owner", "post_id"]
    by_actor = rows.groupBy(*post, "actor").agg(*[F.count_if(F.col("kind") == k).alias(f"{k}s") for k in REACTIONS])
    counts = by_actor.groupBy(*post).agg(*[F.sum(f"{k}s").alias(f"{k}s") for k in REACTIONS],
                                         F.count("actor").alias("actors"))
    to = rows.filter("kind = 'share'").select(*post, F.explode(tokens(trimmed(F.col("rest")))).alias("recipient"))
    reached = to.filter("recipient <> ''").distinct().groupBy(*post).agg(F.count("*").alias("reached"))
    return counts.join(reached, post, "left").withColumn("reached", F.coalesce("reached", F.lit(0)))


def social_influence(spark: SparkSession, data_dir: str, damping: float = 0.85, exact_to: float = 1e-12) -> DataFrame:
    """Influence of every account, given by who reacts to it and how influential they are.

    Each account shares its influence among the accounts it reacts to; accounts that react to
    nobody share theirs with all.  Rounds repeat until the total change is below ``exact_to``.
    Accounts are numbered, and links and influence stay dealt by these numbers, so a round
    shuffles nothing but the shares given, and its checkpoint keeps plans short.
    """
    out, parts = work_dir(spark, "social_influence"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def settled(rows: DataFrame) -> DataFrame:
        """A checkpoint that still knows how its rows are dealt, which adaptive plans do not tell."""
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return rows.checkpoint()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def dealt(rows: DataFrame) -> DataFrame:
        return settled(rows.repartition(parts, "id").sortWithinPartitions("id"))

    pairs = keep(_reactions(spark, data_dir).select("actor", "owner").distinct(), "pairs")
    names = pairs.select(F.explode(F.array("actor", "owner")).alias("account")).filter("account is not null").distinct()
    accounts = keep(names.withColumn("id", F.monotonically_increasing_id()), "accounts")
    n = accounts.count()
    number = lambda role, name: accounts.select(F.col("account").alias(role), F.col("id").alias(name))
    numbered = pairs.filter("actor <> owner").join(number("actor", "id"), "actor").join(number("owner", "to"), "owner")
    links = dealt(keep(numbered.select("id", "to"), "links"))
    degree = links.groupBy("id").agg(F.count("*").alias("degree"))
    ranks = dealt(accounts.select("id").join(degree, "id", "left").withColumn("influence", F.lit(1.0 / max(n, 1))))
    idle, change = F.sum(F.when(F.col("degree").isNull(), F.col("influence"))), 1.0
    rest = ranks.agg(idle).first()[0] or 0.0
    while n and change > exact_to:
        given = links.join(ranks, "id").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("influence") / F.col("degree")).alias("given"))
        now = (1 - damping) / n + damping * (F.coalesce("given", F.lit(0.0)) + rest / n)
        ranks = settled(ranks.join(given, "id", "left").select(
            "id", "degree", now.alias("influence"), F.abs(now - F.col("influence")).alias("change")))
        change, rest = ranks.agg(F.sum("change"), F.coalesce(idle, F.lit(0.0))).first()
    return keep(accounts.join(ranks, "id").select("account", "influence"), "influence")
