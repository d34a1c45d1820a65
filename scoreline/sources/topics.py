"""Topics: routed lines stored per topic, as folders or on a Kafka broker.

A file topic is the folder ``<root>/topic=<name>/`` of parquet files holding
``line_id, received_at, value``; every row keeps its arrival position, so a
reader replays a topic in arrival order by sorting on it, and partition pruning
reads only the topics asked for.  Streams may split a topic into partitions, one
folder ``partition=<number>/`` each.  The Kafka forms use Spark's Kafka connector,
which must be on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "line_id bigint, received_at timestamp, value string, topic string, partition int"
_RUNS = "number bigint, path string"


def write_topics(routed: DataFrame, root: str) -> None:
    """Writes ``topic, line_id, received_at, value`` rows as one folder per topic, in arrival order.

    Every run gets a folder of its own under ``root`` and is recorded once it is complete, so a
    rerun replaces all topics as a whole and what a stopped run left is never read.
    """
    spark = routed.sparkSession
    path = f"{root}/runs/{uuid.uuid4().hex}"
    ordered = routed.repartitionByRange("topic", "received_at", "line_id")
    ordered.sortWithinPartitions("topic", "received_at", "line_id").write.partitionBy("topic").parquet(path)
    spark.createDataFrame([], _RUNS).write.mode("append").parquet(f"{root}/complete")
    number = spark.read.schema(_RUNS).parquet(f"{root}/complete").count()
    spark.createDataFrame([(number, path)], _RUNS).coalesce(1).write.mode("append").parquet(f"{root}/complete")


def last_run(spark: SparkSession, root: str) -> str:
    """The folder of topics that the last complete run of :func:`write_topics` wrote under ``root``.

    Streams write their topics right under ``root``, so without recorded runs it is ``root`` itself.
    """
    try:
        runs = spark.read.schema(_RUNS).parquet(f"{root}/complete")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return root
    return runs.agg(F.max_by("path", "number")).first()[0]


def read_topics(spark: SparkSession, root: str, topics: Iterable[str]) -> DataFrame:
    """Rows of the given file topics: ``topic, line_id, received_at, value``."""
    rows = spark.read.schema(TOPIC_SCHEMA).parquet(last_run(spark, root))
    return rows.filter(F.col("topic").isin(list(topics))).select("topic", "line_id", "received_at", "value")


def stream_topics(spark: SparkSession, root: str, topics: Iterable[str],
                  files_per_trigger: int | None = None) -> DataFrame:
    """The given file topics as one stream (new committed files are picked up as they land), with their partition."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(root)
    return rows.filter(F.col("topic").isin(list(topics))).select("topic", "partition", "line_id", "received_at", "value")


def write_kafka(routed: DataFrame, servers: str) -> None:
    """Publishes ``topic, value`` rows to a Kafka cluster, one unkeyed message per row."""
    (routed.select("topic", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def stream_kafka(spark: SparkSession, servers: str, topics: Iterable[str], group: str | None = None) -> DataFrame:
    """Kafka topics as one stream; the message timestamp and offset give the arrival position."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(
        "topic", F.col("offset").alias("line_id"), F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))
