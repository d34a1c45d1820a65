"""The coding router as a stream: raw log -> scan -> route -> one folder per topic.

Spark's file sink records every committed file in its own log, so the topics are
written exactly once however often the job stops and restarts from its checkpoint.
Every row keeps its arrival position ``(received_at, line_id)``, which is how
readers replay a topic in arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline import rules, schemas
from scoreline.operators.routing import route
from scoreline.sources.lines import kinds_only
from scoreline.streaming.sources import stream_files


def routed_stream(log: DataFrame, topics: Mapping[str, str] = rules.CODING_TOPICS, partitions: int = 1) -> DataFrame:
    """``topic, partition, line_id, received_at, value`` for every routed copy of every line.

    A line's id decides in which partition of its topics it goes.
    """
    place = F.pmod("line_id", F.lit(partitions)).cast("int").alias("partition")
    return route(kinds_only(log), topics).select("topic", place, "line_id", "received_at", "value")


def start_router(spark: SparkSession, log_path: str, topics_dir: str, checkpoint: str,
                 topics: Mapping[str, str] = rules.CODING_TOPICS, available_now: bool = True,
                 files_per_trigger: int | None = None, partitions: int = 1) -> StreamingQuery:
    """Streams the raw log into one folder per topic and partition; restarts resume from ``checkpoint``."""
    log = stream_files(spark, log_path, schemas.EVENT_LOG, files_per_trigger)
    writer = (routed_stream(log, topics, partitions).writeStream.format("parquet").partitionBy("topic", "partition")
              .option("path", topics_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_router(spark: SparkSession, log_path: str, topics_dir: str, checkpoint: str,
               topics: Mapping[str, str] = rules.CODING_TOPICS, files_per_trigger: int | None = None,
               partitions: int = 1) -> None:
    """Routes everything the log holds now, then stops; a rerun writes no line twice."""
    start_router(spark, log_path, topics_dir, checkpoint, topics, True, files_per_trigger, partitions).awaitTermination()


def start_kafka_router(spark: SparkSession, servers: str, source_topic: str, checkpoint: str,
                       topics: Mapping[str, str] = rules.CODING_TOPICS) -> StreamingQuery:
    """The router between Kafka topics: raw lines from ``source_topic``, routed copies published
    to the topic of each row, one unkeyed message per copy.

    The message offset and timestamp stand in for the line id and receive time.  Needs Spark's
    Kafka connector on the classpath and a reachable broker.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", source_topic).option("startingOffsets", "earliest").load())
    log = raw.select(F.col("offset").alias("line_id"), F.col("timestamp").alias("received_at"),
                     F.col("value").cast("string").alias("line"))
    out = routed_stream(log, topics).select("topic", F.col("value").cast("binary").alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
