"""The social fan-out as a stream, stopping at the feed's end marker.

Each micro-batch logs its own markers, keeps only lines before the earliest marker known so far
(lines after a marker in the same batch produce nothing), and appends its JSON messages to the
table of each topic exactly once.  When an earlier marker than before arrives, every topic also
gets a stop message at its place.  Topics are read through the earliest marker, so a message
written before the marker arrived but lying after it is hidden.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreline import rules, schemas
from scoreline.operators.markers import arrival
from scoreline.plans import social as S
from scoreline.session import work_dir
from scoreline.sources.batches import Attempt, create_tables, read_batches
from scoreline.sources.lines import social_lines
from scoreline.sources.tables import table_path
from scoreline.streaming.sources import stream_files

MARKERS = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("line_id", T.LongType())])
MESSAGES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])


def _earliest(markers: DataFrame) -> Column:
    return markers.agg(F.min(arrival()).alias("m")).scalar()


def start_social_fanout(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str,
                        topics: Mapping[str, str] = rules.SOCIAL_TOPICS, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Streams the feed into one table of JSON messages per topic and a ``markers`` log under ``out_dir``."""
    create_tables(spark, out_dir, {"markers": MARKERS} | {f"topics/{name}": MESSAGES for name in topics.values()})

    def each(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, Attempt(batch.sparkSession, out_dir, batch_id)
        lines = social_lines(batch).persist()  # parsed once
        own = attempt.append("markers", lines.filter(F.col("kind") == rules.END_MARKER).agg(F.min(arrival()).alias("m"))
                             .select("m.*").filter(F.col("line_id").isNotNull()))
        seen = read_batches(session, out_dir, "markers", MARKERS, before=batch_id)
        known, marker = _earliest(seen), _earliest(seen.unionByName(own))
        stops = S.stops_at(session, marker, topics).filter(known.isNull() | (marker < known))
        sent = S.messages_before(lines, marker, topics).unionByName(stops).select(
            "topic", "line_id", "received_at", S.message_of(F.col("payload"), F.col("is_stop")).alias("message"))
        for name in topics.values():
            attempt.append(f"topics/{name}", sent.filter(F.col("topic") == name).drop("topic"))
        attempt.commit()
        lines.unpersist()

    feed = stream_files(spark, log_path, schemas.EVENT_LOG, files_per_trigger)
    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_topic(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """``line_id, message`` of one topic: the messages before the end marker, and the stop message at it."""
    marker = _earliest(read_batches(spark, out_dir, "markers", MARKERS))
    rows = read_batches(spark, out_dir, f"topics/{topic}", MESSAGES)
    is_stop = F.col("message") == f'"{rules.STOP_MESSAGE}"'
    return rows.filter(F.when(is_stop, arrival() == marker).otherwise(marker.isNull() | (arrival() < marker))).select(
        "line_id", "message")


def read_social_fanout(spark: SparkSession, out_dir: str,
                       topics: Mapping[str, str] = rules.SOCIAL_TOPICS) -> DataFrame:
    """The messages of all topics: ``topic, line_id, payload, is_stop``."""
    parts = [read_topic(spark, out_dir, name).withColumn("topic", F.lit(name)) for name in topics.values()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    is_stop = F.col("message") == f'"{rules.STOP_MESSAGE}"'
    return rows.select("topic", "line_id", F.when(~is_stop, F.from_json("message", S.PAYLOAD)).alias("payload"),
                       is_stop.alias("is_stop"))


def stream_social_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out streamed over the whole feed; returns every message written."""
    out = work_dir(spark, "stream_social_fanout")
    start_social_fanout(spark, table_path(data_dir, "social_log"), out, f"{out}/checkpoint").awaitTermination()
    return read_social_fanout(spark, out)
