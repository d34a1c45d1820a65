"""Social feed fan-out: comment, like and share lines reshaped into JSON messages.

Lines are split into at most five parts (``kind actor owner post_id rest``); the
rest of a comment is its quoted text, unquoted by dropping its first and last
character, and the rest of a share is its recipient list kept as one string.
The feed ends at its first line whose first part is ``EOF``: that line and
everything after it in arrival order produce no event.

Topics: comments get ``[owner, post_id, text]``, likes get the parts from the
owner on, and the all-events topic gets every event's parts.  When the feed has
its marker, each topic also gets one stop message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import rules
from scoreline.functions.text import without_outer_chars
from scoreline.operators.markers import at_or_after, before, first_position
from scoreline.sources.lines import social_lines
from scoreline.sources.tables import read_table

PAYLOAD = T.ArrayType(T.StringType())


def feed_marker(lines: DataFrame) -> Column:
    """Position of the first line whose first part is ``EOF``."""
    return first_position(lines.filter(F.col("value").startswith(rules.END_MARKER)),
                          F.col("kind") == rules.END_MARKER)


def feed_of(log: DataFrame) -> DataFrame:
    lines = social_lines(log)
    return before(lines, feed_marker(lines)).select("line_id", "received_at", "value", "parts", "kind")


def events_of(feed: DataFrame) -> DataFrame:
    """Events as kind, actor, owner, post and rest; comments unquoted, textless comments dropped."""
    parts = F.col("parts")
    is_comment = F.col("kind") == "comment"
    rest = F.get(parts, 4)
    return (feed.filter(~is_comment | rest.isNotNull())
            .select("line_id", "received_at", "kind", "parts",
                    F.get(parts, 1).alias("actor"), F.get(parts, 2).alias("owner"),
                    F.get(parts, 3).alias("post_id"),
                    F.when(is_comment, without_outer_chars(rest)).otherwise(rest).alias("rest")))


def fanout_of(log: DataFrame, topics: Mapping[str, str] = rules.SOCIAL_TOPICS) -> DataFrame:
    """Every message of the fan-out: ``topic, line_id, received_at, payload, is_stop``."""
    lines = social_lines(log)
    marker = feed_marker(lines)
    return messages_before(lines, marker, topics).unionByName(stops_at(log.sparkSession, marker, topics))


def messages_before(lines: DataFrame, marker: Column, topics: Mapping[str, str] = rules.SOCIAL_TOPICS) -> DataFrame:
    """Event messages of the lines before ``marker`` (all lines when it is null).

    Each line gives its one or two messages at once: comments without text none, comments and
    likes one for their own topic, and every event one for the all-events topic.
    """
    parts, rest = F.col("parts"), F.get(F.col("parts"), 4)
    is_comment, is_like = F.col("kind") == "comment", F.col("kind") == "like"
    text = F.when(is_comment, without_outer_chars(rest)).otherwise(rest)
    whole = F.when(is_comment, F.concat(F.slice(parts, 1, 4), F.array(text))).otherwise(parts)
    message = lambda name, payload: F.struct(F.lit(topics[name]).alias("topic"), payload.alias("payload"))
    messages = F.array(
        F.when(is_comment & rest.isNotNull(), message("comment", F.array(F.get(parts, 2), F.get(parts, 3), text))),
        F.when(is_like, message("like", F.slice(parts, 3, F.size(parts)))),
        F.when(~is_comment | rest.isNotNull(), message("all", whole)))
    sent = before(lines, marker).select("line_id", "received_at", F.explode(F.filter(messages, lambda m: m.isNotNull())).alias("m"))
    return sent.select("line_id", "received_at", "m.payload", "m.topic", F.lit(False).alias("is_stop"))


def stops_at(spark: SparkSession, marker: Column, topics: Mapping[str, str] = rules.SOCIAL_TOPICS) -> DataFrame:
    """One stop message per topic at ``marker``; none when there is no marker."""
    names = spark.createDataFrame([(t,) for t in topics.values()], "topic string")
    stops = names.filter(marker.isNotNull()).select(
        "topic", marker.getField("line_id").alias("line_id"), marker.getField("received_at").alias("received_at"),
        F.lit(None).cast(PAYLOAD).alias("payload"), F.lit(True).alias("is_stop"))
    return stops


def message_of(payload: Column, is_stop: Column) -> Column:
    """The JSON text of a message: an array of strings, or the string ``"stop"``."""
    return F.when(is_stop, F.lit(f'"{rules.STOP_MESSAGE}"')).otherwise(F.to_json(payload))


def _log(spark, data_dir):
    return read_table(spark, data_dir, "social_log")


def scan_social_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed non-blank feed lines in at most five parts, up to the first end marker."""
    return feed_of(_log(spark, data_dir))


def parse_social_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as kind, actor, owner, post_id and rest, comment text unquoted."""
    return events_of(feed_of(_log(spark, data_dir))).select("line_id", "kind", "actor", "owner", "post_id", "rest")


def _payloads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = social_lines(_log(spark, data_dir))
    topic = rules.SOCIAL_TOPICS[kind]
    messages = messages_before(lines.filter(F.col("kind") == kind), feed_marker(lines))
    return messages.filter(F.col("topic") == topic).select("line_id", "payload")


def comment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the comments topic: owner, post and unquoted text."""
    return _payloads(spark, data_dir, "comment")


def like_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the likes topic: the parts from the owner on."""
    return _payloads(spark, data_dir, "like")


def social_stop_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end marker of the feed and how many non-blank lines it drops after itself."""
    lines = social_lines(_log(spark, data_dir))
    marker = feed_marker(lines)
    late = at_or_after(lines, marker).agg((F.count("*") - 1).alias("dropped"))
    return late.filter(marker.isNotNull()).select(
        marker.getField("line_id").alias("marker_line_id"), marker.getField("received_at").alias("marker_at"),
        "dropped")


def run_social_fanout(spark: SparkSession, log_path: str, out_dir: str,
                      topics: Mapping[str, str] = rules.SOCIAL_TOPICS) -> DataFrame:
    """The whole fan-out job: read the feed, write each topic's JSON messages in arrival order.

    Messages land in ``out_dir/topic=<name>/`` sorted by arrival, each topic's stop
    message last (the marker follows every event it lets through).  Rows are
    range-partitioned on (topic, arrival), so the all-events topic, which holds
    every event, is written by many tasks, in order of their part numbers.
    Returns the written messages.
    """
    from scoreline import schemas
    log = spark.read.schema(schemas.EVENT_LOG).parquet(log_path)
    fan = fanout_of(log, topics)
    out = fan.select("topic", "line_id", "received_at", "is_stop",
                     message_of(F.col("payload"), F.col("is_stop")).alias("message"))
    ordered = out.repartitionByRange("topic", "received_at", "line_id", "is_stop")
    ordered.sortWithinPartitions("topic", "received_at", "line_id", "is_stop").write.partitionBy("topic").parquet(out_dir)
    return spark.read.parquet(out_dir)


def read_fanout(written: DataFrame) -> DataFrame:
    return written.select("topic", "line_id", F.when(~F.col("is_stop"), F.from_json("message", PAYLOAD))
                          .alias("payload"), "is_stop")


def social_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out job over ``data_dir``, written under the shared work folder and read back."""
    from scoreline.session import work_dir
    from scoreline.sources.tables import table_path
    written = run_social_fanout(spark, table_path(data_dir, "social_log"), f"{work_dir(spark, 'social_fanout')}/topics")
    return read_fanout(written)


def social_owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events received per owner and kind up to the feed's end marker.

    One owner can receive a large share of all events; the counts are combined
    map-side, so that owner never lands whole in one task.
    """
    events = events_of(feed_of(_log(spark, data_dir)))
    return events.groupBy("owner", "kind").agg(F.count("*").alias("events"))


def late_social_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of feed lines the end marker cuts off (the marker and its copies included), per kind."""
    lines = social_lines(_log(spark, data_dir))
    late = at_or_after(lines, feed_marker(lines))
    return late.groupBy("kind").agg(F.count("*").alias("lines"), F.min("received_at").alias("first_at"),
                                    F.max("received_at").alias("last_at"))
