"""Exactly-once appends from ``foreachBatch`` to a group of tables.

A micro-batch can run again after a failure.  Each run writes its rows to every
table of the group, in a folder named by the batch id and a fresh attempt id, and then
records ``(batch, attempt)`` in the group's commit table, one row per batch.
Readers keep, for every batch, the rows of one committed attempt, so rows of a
failed or repeated run are never read twice and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("_batch", T.LongType()), T.StructField("_attempt", T.StringType())])


def _folder(root: str, name: str, batch_id: int, attempt: str) -> str:
    return f"{root}/{name}/_batch={batch_id}/_attempt={attempt}"


def _with_tags(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + list(_COMMITS.fields))


def create_tables(spark: SparkSession, root: str, tables: Mapping[str, T.StructType]) -> None:
    """Creates the folders of empty tables and their commit table (appending nothing is harmless)."""
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(_folder(root, name, -1, "none"))
    spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{root}/_commits")


class Attempt:
    """One run of a micro-batch: tables are appended one by one and count only once committed."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        self._spark, self._root, self._batch = spark, root, batch_id
        self._id = uuid.uuid4().hex

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Appends rows to a table and returns them as written, so they are computed once."""
        path = _folder(self._root, name, self._batch, self._id)
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        row = self._spark.createDataFrame([(self._batch, self._id)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self._root}/_commits")


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 before: int | None = None, batch_col: str | None = None) -> DataFrame:
    """The committed rows of one table, every micro-batch once.

    ``before`` leaves out that batch and later ones, which a repeated run must not see;
    ``batch_col`` adds the batch's number under that name.
    """
    rows = spark.read.schema(_with_tags(schema)).parquet(f"{root}/{name}")
    commits = spark.read.schema(_COMMITS).parquet(f"{root}/_commits").groupBy("_batch").agg(
        F.min("_attempt").alias("_attempt"))
    if before is not None:
        commits = commits.filter(F.col("_batch") < before)
    number = [F.col("_batch").alias(batch_col)] if batch_col else []
    return rows.join(commits, ["_batch", "_attempt"], "left_semi").select(*schema.fieldNames(), *number)
