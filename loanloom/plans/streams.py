"""Streaming jobs that process all currently available files and then stop.

When rerun with the same ``output``, a job processes only new files. It rejects another job's output
directory, because that checkpoint would make it skip files it has never processed. To run a job
continuously, call ``start`` on its class in ``loanloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.schema import LOAN_UPDATES_SCHEMA
from loanloom.sources.origins import growing_folder
from loanloom.sources.tables import resolve_csv_source, read_table, get_table_path
from loanloom.streaming.arrivals import read_csv_stream, read_parquet_stream
from loanloom.streaming.loading import (
    CsvIngest,
    HeaderedCsvIngest,
    JsonExport,
    LoanUpsert,
)
from loanloom.streaming.monitors import DailyFilings, DuplicateKeys, OutlierAlerts
from loanloom.streaming.reports import StateShares, TopLenders


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Ingest loan CSV files incrementally and report line counts for each file."""
    output_kind = "streamed CSV files by header" if by_header else "streamed CSV files"
    output_dir = growing_folder(spark, output, output_kind, data_dir)
    job = (HeaderedCsvIngest if by_header else CsvIngest)(spark, output_dir)
    return job.catch_up(
        read_csv_stream(spark, resolve_csv_source(spark, data_dir, "loan"))
    )


def stream_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming conforming loan, joined to its lender, to its state's JSON export.

    The export is append-only, so a changed institutions table is rejected. Use
    ``refresh_working_table`` for an export that stays in sync with that table.
    """
    output_dir = growing_folder(
        spark, output, "streamed JSON export", data_dir, "institutions"
    )
    job = JsonExport(spark, output_dir, read_table(spark, data_dir, "institutions"))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_loan_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert loan updates, keeping each loan's latest version even if they arrive out of order."""
    job = LoanUpsert(spark, growing_folder(spark, output, "streamed loans", data_dir))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report incoming loan keys that duplicate a stored loan or another streamed row."""
    output_dir = growing_folder(spark, output, "duplicate keys", data_dir, "loans")
    job = DuplicateKeys(spark, output_dir, read_table(spark, data_dir, "loans"))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on incoming amounts at or beyond the IQR fences of their state's stored loans."""
    output_dir = growing_folder(spark, output, "outlier alerts", data_dir, "loans")
    job = OutlierAlerts(spark, output_dir, read_table(spark, data_dir, "loans"))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_daily_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count filings, missing amounts and late-arriving rows per day and state."""
    job = DailyFilings(spark, growing_folder(spark, output, "daily filings", data_dir))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_state_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain volume, amount and share per year and state as loans are inserted and updated."""
    job = StateShares(spark, growing_folder(spark, output, "state shares", data_dir))
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def stream_top_lenders(
    spark: SparkSession, data_dir: str, output: str | None = None, top: int = 10
) -> DataFrame:
    """Maintain each state's top lenders, ranked by distinct conforming loans in the stream."""
    output_dir = growing_folder(spark, output, "top lenders", data_dir)
    job = TopLenders(
        spark, output_dir, read_table(spark, data_dir, "institutions"), top
    )
    return job.catch_up(_read_loan_update_stream(spark, data_dir))


def _read_loan_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, get_table_path(data_dir, "loan_updates"), LOAN_UPDATES_SCHEMA
    )
