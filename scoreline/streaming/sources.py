"""Streaming sources over the input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table (one file or a folder of files) read as a stream.

    The path is matched as a pattern inside its parent folder, which the file
    source needs for a single file; a folder is listed as usual.
    """
    clean = path.rstrip("/")
    parent, name = posixpath.split(clean)
    pattern = f"{parent}/{name[:-1]}[{name[-1]}]"
    reader = spark.readStream.schema(schema).option("basePath", parent)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)
