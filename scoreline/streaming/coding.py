"""The coding log as a stream: its router, its accepted lines and its quarantine.

Router: raw log stream -> scan -> route -> file topics, through Spark's file sink,
whose commit log makes the output exactly-once across restarts.

End markers arrive out of order: lines that lie after ``EOF`` in arrival order can
reach the stream before it.  Accepted and rejected lines are appended per micro-batch,
filtered by the markers seen so far, through :mod:`scoreline.sources.batches`; a marker
log is kept beside them and the tables are read through the earliest marker, which
hides rows written before it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreline import rules, schemas
from scoreline.functions.text import tokens
from scoreline.operators.markers import arrival, before
from scoreline.plans import coding as C
from scoreline.sources.batches import Attempt, create_tables, read_batches
from scoreline.sources.lines import kinds_only, split_once
from scoreline.sources.topics import read_topics
from scoreline.streaming.router import run_router
from scoreline.streaming.sources import stream_files


# -- ingest: markers, accepted lines and quarantine, appended per micro-batch ---------------


MARKERS = T.StructType([
    T.StructField("marker", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_id", T.LongType()),
])
ACCEPTED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
])
QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("analysis", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def _earliest(markers: DataFrame, name: str) -> Column:
    return markers.filter(F.col("marker") == name).agg(F.min(arrival()).alias("m")).scalar()


def batch_markers(lines: DataFrame) -> DataFrame:
    """The earliest end marker (line exactly EOF) and topic marker (first token EOF) in ``lines``."""
    eof = lines.filter(F.col("kind") == rules.END_MARKER)
    return (eof.filter(F.col("value") == rules.END_MARKER).agg(F.min(arrival()).alias("m"))
            .select(F.lit("end").alias("marker"), "m.*")
            .unionByName(eof.agg(F.min(arrival()).alias("m")).select(F.lit("topic").alias("marker"), "m.*"))
            .filter(F.col("line_id").isNotNull()))


def start_ingest(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str, available_now: bool = True,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Streams the log into ``markers``, ``accepted`` and ``quarantine`` tables under ``out_dir``.

    Each micro-batch first logs its own markers, then keeps only lines before the
    earliest marker known so far (its own included, so lines after a marker in
    the same batch never pass), and appends them exactly once.  The quarantine is
    made from the accepted lines as written, so no parsed lines are held.
    """
    create_tables(spark, out_dir, {"markers": MARKERS, "accepted": ACCEPTED, "quarantine": QUARANTINE})

    def each(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, Attempt(batch.sparkSession, out_dir, batch_id)
        own = attempt.append("markers", batch_markers(kinds_only(batch.filter(F.col("line").contains(rules.END_MARKER)))))
        known = read_batches(session, out_dir, "markers", MARKERS, before=batch_id).unionByName(own)
        end, topic = _earliest(known, "end"), _earliest(known, "topic")
        accepted = attempt.append("accepted", before(kinds_only(batch), end).select(*ACCEPTED.fieldNames()))
        # the topic marker never comes after the end marker, so every line to check is an accepted one
        lines = split_once(accepted, "tokens", tokens(F.col("value")))
        quarantine = C.classify(lines, end, topic).filter(F.col("reason").isNotNull())
        attempt.append("quarantine", quarantine.select(*QUARANTINE.fieldNames()))
        attempt.commit()

    log = stream_files(spark, log_path, schemas.EVENT_LOG, files_per_trigger)
    writer = log.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines seen through the earliest marker: rows written before it arrived are hidden."""
    end = _earliest(read_batches(spark, out_dir, "markers", MARKERS), "end")
    return before(read_batches(spark, out_dir, "accepted", ACCEPTED), end)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines, each analysis seen through its own earliest marker."""
    markers = read_batches(spark, out_dir, "markers", MARKERS)
    end, topic = _earliest(markers, "end"), _earliest(markers, "topic")
    rows = read_batches(spark, out_dir, "quarantine", QUARANTINE)
    late_kind = F.col("analysis").isin("ratings", "upvotes")
    keep = F.when(late_kind, topic.isNull() | (arrival() < topic)).otherwise(end.isNull() | (arrival() < end))
    return rows.filter(keep).select("line_id", "analysis", "reason", "value")


def _ingest(spark, data_dir, files_per_trigger=None):
    from scoreline.session import work_dir
    from scoreline.sources.tables import table_path
    out = work_dir(spark, "ingest")
    start_ingest(spark, table_path(data_dir, "coding_log"), out, f"{out}/checkpoint",
                 files_per_trigger=files_per_trigger).awaitTermination()
    return out


def stream_cut_at_eof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of the streamed log, cut at its first end marker."""
    return read_accepted(spark, _ingest(spark, data_dir))


def stream_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written while the log streams in."""
    return read_quarantine(spark, _ingest(spark, data_dir))


def stream_route_coding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router run as a stream over the whole log; returns the topics written."""
    from scoreline.session import work_dir
    from scoreline.sources.tables import table_path
    out = work_dir(spark, "stream_router")
    run_router(spark, table_path(data_dir, "coding_log"), f"{out}/topics", f"{out}/checkpoint")
    return read_topics(spark, f"{out}/topics", rules.CODING_TOPICS.values())
