"""Input tables, read with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scoreline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV file with a header; types come from ``schema`` or, without one, are inferred."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_csv_records(spark: SparkSession, path: str, known: StructType, line_breaks: bool = True) -> DataFrame:
    """Every record of a CSV file with a header, the damaged ones set aside in columns of their own.

    The header may name the ``known`` columns in any order and leave some out; other or repeated
    names are an error.  Returns the header's columns with their types, ``reason`` and ``record``: for
    a damaged record its text and ``field_count`` (not as many fields as the header) or ``bad_value``
    (a field does not fit its type), with all columns null.  An empty field is null, a quoted empty
    one an empty text; quotes are doubled inside quotes.  Without ``line_breaks`` inside of fields, a
    file is read by many tasks.
    """
    quoted_empty = "\0"  # told apart from an empty field, which is null
    style = {"header": True, "escape": '"', "multiLine": line_breaks, "mode": "PERMISSIVE", "emptyValue": quoted_empty}
    header = spark.read.options(**style).csv(path).columns
    types = {f.name: f for f in known.fields}
    if not set(header) <= set(types):
        raise ValueError(f"unexpected columns in {path}: {sorted(set(header) - set(types))}")
    whole = StructType([types[c] for c in header] + [StructField("record", StringType())])
    rows = spark.read.schema(whole).options(**style, columnNameOfCorruptRecord="record").csv(path)
    as_text = ", ".join(f"`{c}` string" for c in header) + ", record string"
    fields = F.from_csv("record", F.lit(as_text), {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"})
    reason = F.when(F.col("record").isNotNull(), F.when(fields["record"].isNotNull(), "field_count").otherwise("bad_value"))
    value = lambda c: F.when(F.col(c) == quoted_empty, "").otherwise(F.col(c)) if types[c].dataType == StringType() else F.col(c)
    return rows.select(reason.alias("reason"), "record", *[F.when(F.col("record").isNull(), value(c)).alias(c) for c in header])
