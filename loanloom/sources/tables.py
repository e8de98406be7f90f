"""The register's Parquet tables, stored at ``<data_dir>/<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.schema import TABLE_SCHEMAS
from loanloom.sources.folders import exists


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, further_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or with all columns if ``further_columns`` is set."""
    reader = spark.read if further_columns else spark.read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(get_table_path(data_dir, name))


def resolve_csv_source(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Return the ``<dataset>_csv`` directory if it exists, otherwise the CSV lines table path."""
    csv_dir = f"{data_dir}/{dataset}_csv"
    return (
        csv_dir
        if exists(spark, csv_dir)
        else get_table_path(data_dir, f"{dataset}_csv_lines")
    )
