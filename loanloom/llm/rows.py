"""Helpers for adding results to input rows that may have extra columns and duplicate ids."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows with the same id and text are one document. Including the text hash in the join key keeps
# a null or reused id from matching the results of a different text.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, and pack all input columns into the ``row`` struct."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def doc_id_sort_key(*extra_columns: str) -> Column:
    """Return a struct that sorts by ``doc_id`` ascending, with nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, *extra_columns
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, columns: str = "*"
) -> DataFrame:
    """Select ``columns`` and add the fields of ``struct_col``, overwriting same-named columns."""
    temp_name = f"record_{uuid.uuid4().hex}"
    packed_df = df.withColumn(temp_name, struct_col).select(columns, temp_name)
    fields = packed_df.schema[temp_name].dataType.names
    return packed_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per array element in it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges within each group of ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    return (
        ranges.withColumn(
            "after_gap", F.col("start") > F.max("stop").over(preceding_window)
        )
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def collect_document_spans(ranges: DataFrame) -> DataFrame:
    """Apply ``merge_ranges`` per document and collect the result into a sorted ``spans`` array."""
    spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    return merge_ranges(ranges, DOCUMENT_KEY).groupBy(DOCUMENT_KEY).agg(spans)
