"""The coding platform's three consumers as streams over the routed topics.

Every line is parsed once into facts (see :mod:`scoreline.plans.coding_jobs`), and Spark's state store
keeps their sums per day, topic partition and key.  A micro-batch writes only the sums that it
changed, so its work does not grow with what came before.  Most users send few lines an hour, so
sums per hour would be nearly as many as the lines.

A partition of a topic ends at its first end marker, which can arrive after lines that it cuts off.
Days before the marker's count whole, later ones not at all, and only the lines of the marker's own
day are read again and summed up to it.  Nothing is ever subtracted.  Once every partition of a
consumer's topics has its marker, micro-batches that change something before it also write the report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreline import rules
from scoreline.plans import coding_jobs as J
from scoreline.session import work_dir
from scoreline.sources.batches import Attempt, create_tables, read_batches
from scoreline.sources.tables import table_path
from scoreline.sources.topics import TOPIC_SCHEMA, stream_topics
from scoreline.streaming.router import run_router

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"  # costs a lookup per written sum
DAY = 86400


def _table(columns: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_TEXT, _LONG, _TIME, _WHOLE = T.StringType(), T.LongType(), T.TimestampType(), T.DecimalType(38, 0)
_PLACE = {"topic": _TEXT, "partition": T.IntegerType()}
_KEYS = {"analysis": _TEXT, "key": _TEXT, "subkey": _TEXT, "level": T.IntegerType()}
_SUMS = {"n": _LONG, "amount": _WHOLE}
_POSITION = _table({"received_at": _TIME, "line_id": _LONG})
#: Lines set aside and end markers keep their text and position, so each is a sum of its own copies.
STATE = {**_PLACE, "day": _LONG, **_KEYS, "reason": _TEXT, "line_id": _LONG, "received_at": _TIME, "value": _TEXT}
TABLES = {
    "totals": _table({**STATE, **_SUMS}),
    "marks": _table({**_PLACE, "end": _POSITION, "first": _POSITION}),
    "edges": _table({**_KEYS, **_SUMS}),
    "reports": _table({"value": _TEXT}),
}


def _day(time: str) -> Column:
    return F.floor(F.unix_seconds(F.col(time)) / DAY).cast("bigint")


def _sums_per_day(rows: DataFrame, analyses: tuple[str, ...]) -> DataFrame:
    """The running sums of a stream of topic rows, kept in the state store."""
    facts = J.facts_of(J.topic_lines(rows), None, [*analyses, "marker"])
    placed = F.col("reason").isNotNull() | (F.col("analysis") == "marker")
    keys = {c: F.col(c) for c in STATE} | {"day": _day("received_at")} | {
        c: F.when(placed, F.col(c)) for c in ("line_id", "received_at")}
    return facts.groupBy(*[key.alias(c) for c, key in keys.items()]).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))


def _earliest(marks: DataFrame) -> DataFrame:
    """One row per topic partition with a marker."""
    return marks.groupBy("topic", "partition").agg(F.min("end").alias("end"), F.min("first").alias("first"))


def _marks_in(changed: DataFrame) -> DataFrame:
    place = F.struct("received_at", "line_id")
    found = changed.filter("analysis = 'marker'").select(
        "topic", "partition", F.when(F.col("value") == rules.END_MARKER, place).alias("end"), place.alias("first"))
    return _earliest(found)


def _closing_day(analysis: Column) -> Column:
    mark = F.when(analysis.isin("ratings", "upvotes"), F.col("first")).otherwise(F.col("end"))
    return F.floor(F.unix_seconds(mark["received_at"]) / DAY)


def _edges(spark: SparkSession, topics_dir: str, marks: DataFrame, analyses: tuple[str, ...]) -> DataFrame:
    """Sums of the lines in each marker's day that lie before the marker."""
    days = marks.select(F.explode(F.array(*[_closing_day(F.lit(a)).cast("bigint") for a in analyses])).alias("day"))
    span = days.agg(F.min("day").alias("low"), F.max("day").alias("high")).first()
    # known before the scan, so files and row groups of other days are skipped
    low, high = (0, 0) if span["low"] is None else (span["low"], span["high"] + 1)
    at = lambda day: F.timestamp_seconds(F.lit(day * DAY))
    rows = spark.read.schema(TOPIC_SCHEMA).parquet(topics_dir).filter((F.col("received_at") >= at(low)) & (F.col("received_at") < at(high)))
    near = rows.join(F.broadcast(marks.select("topic", "partition")), ["topic", "partition"], "left_semi")
    facts = J.facts_of(J.topic_lines(near), marks, analyses).join(F.broadcast(marks), ["topic", "partition"])
    return J.totals_of(facts.filter(_day("received_at") == _closing_day(F.col("analysis"))))


def _combined(totals: DataFrame, marks: DataFrame, edges: DataFrame) -> DataFrame:
    """Sums over all that lies before the markers; ``totals`` has the latest sums per day."""
    before = totals.filter("reason is null and analysis <> 'marker'").join(F.broadcast(marks), ["topic", "partition"], "left")
    closing = _closing_day(F.col("analysis"))
    whole = before.filter(closing.isNull() | (F.col("day") < closing)).select(*_KEYS, *_SUMS)
    return whole.unionByName(edges.select(*_KEYS, *_SUMS)).groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))


def _latest(versions: DataFrame) -> DataFrame:
    """The last written version of every sum; ``batch`` numbers the versions."""
    # one column at a time, since Spark would sort all versions to aggregate structs
    return versions.groupBy(*STATE).agg(*[F.max_by(c, "batch").alias(c) for c in _SUMS])


def _last_batch(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("batch") == versions.agg(F.max("batch")).scalar())


def start_consumer(spark: SparkSession, name: str, topics_dir: str, state_dir: str,
                   topics: Mapping[str, str] = rules.CODING_TOPICS, start: int = rules.START_RATING,
                   available_now: bool = True, files_per_trigger: int | None = None, partitions: int = 1) -> StreamingQuery:
    """Starts the consumer that writes the report ``name`` (a key of ``coding_jobs.REPORTS``).

    ``topics`` names the topic of each kind, and ``partitions`` says how many each has, as given to
    the router.  Totals and reports live under ``state_dir``; a restart resumes from its checkpoint there.
    """
    analyses, kinds = J.REPORTS[name]
    create_tables(spark, state_dir, TABLES)
    # at most one row per topic partition, so each micro-batch is compared with them without reading a table
    known = {(m.topic, m.partition): m for m in _earliest(read_batches(spark, state_dir, "marks", TABLES["marks"])).collect()}
    mark = "first" if name == "user_report" else "end"

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        attempt = Attempt(session, state_dir, batch_id)
        changed = attempt.append("totals", batch.select(*STATE, *_SUMS))
        fresh = _marks_in(changed).collect()
        if fresh:
            attempt.append("marks", session.createDataFrame(fresh, TABLES["marks"]))
            both = session.createDataFrame([*known.values(), *fresh], TABLES["marks"])
            known.update({(m.topic, m.partition): m for m in _earliest(both).collect()})
        if known:
            marks = session.createDataFrame(list(known.values()), TABLES["marks"])
            closing = _closing_day(F.lit(analyses[0]))
            touched = changed.join(F.broadcast(marks), ["topic", "partition"], "left").filter(closing.isNull() | (F.col("day") <= closing))
            if fresh or not touched.isEmpty():
                update(session, attempt, batch_id, changed, marks)
        attempt.commit()

    def update(session: SparkSession, attempt: Attempt, batch_id: int, changed: DataFrame, marks: DataFrame) -> None:
        """Sums up the days of the markers again, and writes the report if all partitions are closed."""
        edges = _edges(session, topics_dir, marks, analyses)
        nothing = session.createDataFrame([("none", None, None, None, 0, None)], TABLES["edges"])  # also replaces sums by none
        edges = attempt.append("edges", edges.select(*TABLES["edges"].fieldNames()).unionByName(nothing))
        if sum(m[mark] is not None for m in known.values()) == len(kinds) * partitions:
            seen = read_batches(session, state_dir, "totals", TABLES["totals"], before=batch_id, batch_col="batch")
            versions = seen.unionByName(changed.withColumn("batch", F.lit(batch_id).cast("bigint")))
            report = J.report_of(name, _combined(_latest(versions), marks, edges), F.lit(True), start)
            attempt.append("reports", report.select(F.to_json(F.struct(*report.columns)).alias("value")))

    rows = stream_topics(spark, topics_dir, [topics[kind] for kind in kinds], files_per_trigger)
    writer = _sums_per_day(rows, analyses).writeStream.outputMode("update").foreachBatch(each)
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = {_STORE: _ROCKSDB, _COUNT_ROWS: "false"}
    before = {setting: spark.conf.get(setting, None) for setting in settings}
    for setting, value in settings.items():
        spark.conf.set(setting, value)  # a query keeps the settings that it was started with
    try:
        return writer.start()
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def _marks(spark: SparkSession, state_dir: str) -> DataFrame:
    return _earliest(read_batches(spark, state_dir, "marks", TABLES["marks"]))


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """A consumer's current totals per analysis and keys, up to the end markers."""
    read = lambda table: read_batches(spark, state_dir, table, TABLES[table], batch_col="batch")
    return _combined(_latest(read("totals")), _marks(spark, state_dir), _last_batch(read("edges"))).filter("analysis <> 'none'")


def read_rejected(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines that a consumer has set aside, with the reason."""
    versions = read_batches(spark, state_dir, "totals", TABLES["totals"], batch_col="batch").filter("reason is not null")
    marked = _latest(versions).join(F.broadcast(_marks(spark, state_dir)), ["topic", "partition"], "left")
    repeated = marked.filter(J.is_before(F.col("analysis"))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return repeated.select("line_id", "analysis", "reason", "value")


def read_report(spark: SparkSession, name: str, state_dir: str, start: int = rules.START_RATING) -> DataFrame:
    """The last report written; before the end markers are there, a report of the totals so far."""
    written = read_batches(spark, state_dir, "reports", TABLES["reports"], batch_col="batch")
    last = written.agg(F.max_by("value", "batch").alias("value")).filter(F.col("value").isNotNull())
    if not last.isEmpty():
        return last.select(F.from_json("value", J.SCHEMAS[name]).alias("r")).select("r.*")
    return J.report_of(name, read_totals(spark, state_dir), F.lit(False), start)


def leaderboard_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The leaderboard consumer's table: ``comp_id, user_id, points``."""
    return J.leaderboard_from(read_totals(spark, state_dir))


def user_table(spark: SparkSession, state_dir: str, start: int = rules.START_RATING) -> DataFrame:
    """The user consumer's table: rating and upvotes per user, null where a user has none."""
    totals = read_totals(spark, state_dir)
    both = J.ratings_from(totals, start).join(J.upvotes_from(totals), "user_id", "full")
    return both.select("user_id", "rating", F.col("upvotes").try_cast("bigint").alias("upvotes"))


def run_platform(spark: SparkSession, log_path: str, out_dir: str, names=tuple(J.REPORTS),
                 topics: Mapping[str, str] = rules.CODING_TOPICS, start: int = rules.START_RATING,
                 files_per_trigger: int | None = None, partitions: int = 1) -> str:
    """Router and consumers as streams over everything the log holds now; returns the state folder.

    The consumers run side by side and read nothing but the topics.  A rerun continues where
    the last one stopped.
    """
    run_router(spark, log_path, f"{out_dir}/topics", f"{out_dir}/checkpoints/router", topics, files_per_trigger, partitions)
    running = [start_consumer(spark, name, f"{out_dir}/topics", f"{out_dir}/state/{name}", topics, start,
                              files_per_trigger=files_per_trigger, partitions=partitions) for name in names]
    for query in running:
        query.awaitTermination()
    return f"{out_dir}/state"


def _run(spark: SparkSession, data_dir: str, name: str) -> str:
    state = run_platform(spark, table_path(data_dir, "coding_log"), work_dir(spark, f"stream_{name}"), [name])
    return f"{state}/{name}"


def stream_problem_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming first consumer over the whole log: its report."""
    return read_report(spark, "problem_report", _run(spark, data_dir, "problem_report"))


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming second consumer over the whole log: its leaderboard table."""
    return leaderboard_table(spark, _run(spark, data_dir, "leaderboard_report"))


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming third consumer over the whole log: its table of users."""
    return user_table(spark, _run(spark, data_dir, "user_report"))


def report_entries(reports: Mapping[str, DataFrame]) -> DataFrame:
    """One row per entry of the three reports: ``field, comp_id, item, value, is_final``."""
    none, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def names(report: str, column: str, field: str) -> DataFrame:
        return reports[report].select(F.lit(field).alias("field"), none.alias("comp_id"), F.explode(column).alias("item"),
                                      number.alias("value"), "is_final")

    boards = reports["leaderboard_report"].select(F.explode("leaderboard").alias("comp_id", "users"), "is_final")
    board = boards.select("comp_id", "is_final", F.explode("users").alias("item", "value")).select(
        F.lit("leaderboard").alias("field"), "comp_id", "item", "value", "is_final")
    ratings = reports["user_report"].select("is_final", F.explode("user_elo_rating").alias("item", "value")).select(
        F.lit("user_elo_rating").alias("field"), none.alias("comp_id"), "item", "value", "is_final")
    return (names("problem_report", "most_used_language", "most_used_language")
            .unionByName(names("problem_report", "most_difficult_category", "most_difficult_category"))
            .unionByName(board).unionByName(names("user_report", "best_contributor", "best_contributor"))
            .unionByName(ratings))


def stream_coding_platform(spark: SparkSession, data_dir: str, topics: Mapping[str, str] = rules.CODING_TOPICS,
                           partitions: int = 1) -> DataFrame:
    """The whole platform as streams over the log: every entry of its three reports."""
    state = run_platform(spark, table_path(data_dir, "coding_log"), work_dir(spark, "stream_platform"), topics=topics,
                         partitions=partitions)
    return report_entries({name: read_report(spark, name, f"{state}/{name}") for name in J.REPORTS})


def stream_partitioned_platform(spark: SparkSession, data_dir: str, partitions: int = 2) -> DataFrame:
    """The platform on topics of several partitions, each closed by an end marker of its own."""
    return stream_coding_platform(spark, data_dir, partitions=partitions)
