"""End-to-end analysis job, from the two CSV sources to all reports and data quality checks."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.jobs.export import export_once
from loanloom.jobs.ingest import load_register
from loanloom.jobs.prepare import CLEANED_LOANS, profile_and_clean_tables, working_table
from loanloom.jobs.steps import Tables, run_together, write_tables
from loanloom.operators import outliers
from loanloom.operators.duplicates import duplicate_keys
from loanloom.register import Register, StateFilter, PrecomputedTotals, parse_states
from loanloom.reports import lenders, markets, states
from loanloom.schema import (
    AMOUNT,
    COUNTY,
    CONFORMING_FLAG,
    LENDER_KEY,
    LENDER_NAME,
    LOAN_KEY,
    METRO,
    PURPOSE,
    REPORT_YEARS,
    STATE,
    YEAR,
)
from loanloom.sources.folders import qualify_path
from loanloom.sources.requests import JobRequest

_WORKING_TABLE = "prepare_loans"
_EXPORT = "json_export_by_state"
_TOTALS_BY_LOCATION = "totals_by_place"
_TOTALS_BY_LENDER = "totals_by_lender"


def run_analysis(
    spark: SparkSession,
    loan_files: str,
    institution_files: str,
    output: str,
    trend_states: StateFilter = None,
    years: Sequence[int] = REPORT_YEARS,
    by_header: bool = False,
) -> DataFrame:
    """Load loan and lender CSV files, then prepare, export, profile, clean, report and validate.

    Returns each result's ``output_name``, ``row_count`` and ``path``. Each result is published
    atomically, so an interrupted run can be resumed by calling this again with the same ``output``.
    A resumed run uses the rows loaded originally, even if the source files have since changed.
    Reusing ``output`` with different sources or arguments raises an error.

    The files must have exactly the register's columns, in order, unless ``by_header`` is set. Then
    columns are matched by name, and extra columns are included in the working table and the export.
    """
    output = output.rstrip("/")
    request = JobRequest.of(
        spark,
        "analysis",
        inputs={},
        sources=[
            qualify_path(spark, files) for files in (loan_files, institution_files)
        ],
        states=parse_states(trend_states),
        years=years,
        by_header=by_header,
    )
    request.reserve(output)
    register = load_register(
        spark, loan_files, institution_files, output, by_header, take_new_lines=False
    )
    tables = write_tables(request, output, _base_table_builders(register))

    reports = _report_builders(
        PrecomputedTotals(tables[_TOTALS_BY_LOCATION]),
        PrecomputedTotals(tables[_TOTALS_BY_LENDER]),
        trend_states,
        years,
    )
    result_builders = _data_quality_builders(register) | reports
    final_steps = {
        _EXPORT: partial(export_once, tables[_WORKING_TABLE], f"{output}/{_EXPORT}"),
        "results": partial(write_tables, request, output, result_builders),
    }
    paths = {
        _EXPORT: f"{run_together(spark, final_steps)[_EXPORT]}/manifest",
        "profile_and_clean_loans": f"{output}/{CLEANED_LOANS}",
        **{
            name: f"{output}/{name}"
            for name in (_WORKING_TABLE, "null_counts", *result_builders)
        },
    }
    return request.table(f"{output}/summary", partial(_count_rows, spark, paths))


def _base_table_builders(register: Register) -> Tables:
    """Return builders for the row-level tables, the profile and the two shared report aggregates."""
    totals = partial(
        register.conforming().totals, CONFORMING_FLAG, YEAR, STATE, PURPOSE
    )
    return {
        _WORKING_TABLE: partial(working_table, register),
        _TOTALS_BY_LOCATION: partial(totals, COUNTY, METRO),
        _TOTALS_BY_LENDER: partial(totals, LENDER_NAME),
        **profile_and_clean_tables(register),
    }


def _report_builders(
    by_location: PrecomputedTotals,
    by_lender: PrecomputedTotals,
    trend_states: StateFilter,
    years: Sequence[int],
) -> Tables:
    return {
        "loan_volume_trend": partial(states.volume_trend, by_location, trend_states),
        "loan_volume_share": partial(states.volume_share, by_location),
        "loan_amount_trend": partial(states.amount_trend, by_location, trend_states),
        "loan_amount_share": partial(states.amount_share, by_location),
        "purpose_mix": partial(states.purpose_mix, by_location),
        "purpose_volume_by_year": partial(states.purpose_volume, by_location),
        "top_lenders_by_year": partial(
            lenders.top_lenders_by_year, by_lender, years=years
        ),
        "top_lenders_by_purpose": partial(lenders.top_lenders_by_purpose, by_lender),
        "county_market_metrics": partial(markets.market_metrics, by_location, COUNTY),
        "metro_market_metrics": partial(markets.market_metrics, by_location, METRO),
        "purpose_market_metrics": partial(markets.market_metrics, by_location, PURPOSE),
    }


def _data_quality_builders(register: Register) -> Tables:
    loans = register.loans
    return {
        "mad_replace_outliers": partial(
            outliers.replace_mad_outliers, loans, AMOUNT, "repaired_amount"
        ),
        "iqr_outliers": partial(outliers.iqr_outliers, loans, AMOUNT),
        "zscore_outliers": partial(outliers.zscore_outliers, loans, AMOUNT),
        "duplicate_loan_keys": partial(duplicate_keys, loans, LOAN_KEY),
        "duplicate_institution_keys": partial(
            duplicate_keys, register.institutions, LENDER_KEY
        ),
    }


def _count_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Count the rows in each table. With an empty schema, only the Parquet footers are read."""
    row_counts = (
        spark.read.schema(StructType())
        .parquet(path)
        .select(F.lit(name), F.count("*"), F.lit(path))
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, row_counts).toDF("output_name", "row_count", "path")
