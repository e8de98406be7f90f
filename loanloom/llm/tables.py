"""Schemas and reader for the corpus tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.tables import get_table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def get_column_names(name: str) -> list[str]:
    """Return the column names of a corpus table."""
    return [field.split()[0] for field in CORPUS_TABLES[name].split(",")]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table without casting their stored types."""
    return spark.read.parquet(get_table_path(data_dir, name)).select(
        get_column_names(name)
    )
