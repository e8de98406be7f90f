"""Streaming file sources."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanloom.schema import CSV_LINES_SCHEMA
from loanloom.sources.csv_files import is_line_table, add_file_metadata
from loanloom.sources.folders import is_file

# Splits a backlog into micro-batches that are small enough to reprocess after a restart.
BYTES_PER_BATCH = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from a directory of Parquet files or from a single Parquet file."""
    if is_file(spark, path):
        # Spark's file source only accepts a single file if its path is a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines with their source file metadata from a CSV directory or a CSV lines table."""
    if is_line_table(path):
        return read_parquet_stream(spark, path, CSV_LINES_SCHEMA, files_per_batch)
    return add_file_metadata(_create_stream_reader(spark, files_per_batch).text(path))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)
