"""Jobs that detect and repair outliers in loan amounts and incomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from loanloom.jobs.screen import screen_and_repair
from loanloom.operators import outliers
from loanloom.operators.distribution import VALUE
from loanloom.operators.outliers import IQR_MULTIPLIER, MAD_THRESHOLD, Z_THRESHOLD
from loanloom.quality import amounts
from loanloom.quality.profile import NUMERIC_COLUMNS
from loanloom.quality.screening import (
    OutlierScreener,
    to_finite_double,
    resolve_screening_columns,
)
from loanloom.schema import AMOUNT
from loanloom.sources.requests import JobRequest
from loanloom.sources.tables import read_table
from loanloom.workspace import resolve_output_dir


def iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = IQR_MULTIPLIER,
    column: str = AMOUNT,
) -> DataFrame:
    """List loans whose ``column`` (the amount by default) is at or beyond the IQR fences."""
    return outliers.iqr_outliers(
        *_load_with_numeric_column(spark, data_dir, column), multiplier=multiplier
    )


def mad_replace_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MAD_THRESHOLD,
    column: str = AMOUNT,
) -> DataFrame:
    """Replace MAD outliers in ``column`` (the amount by default) with the median."""
    loans, value_column = _load_with_numeric_column(spark, data_dir, column)
    output_column = "repaired_amount" if value_column == AMOUNT else "repaired_value"
    return outliers.replace_mad_outliers(
        loans, value_column, output_column, threshold=threshold
    )


def zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = Z_THRESHOLD,
    column: str = AMOUNT,
) -> DataFrame:
    """List loans whose ``column`` (the amount by default) is a z-score outlier."""
    return outliers.zscore_outliers(
        *_load_with_numeric_column(spark, data_dir, column), threshold=threshold
    )


def screen_columns_for_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    threshold: float = MAD_THRESHOLD,
) -> DataFrame:
    """Apply the IQR, MAD and z-score rules to ``columns``; write findings and repaired loans."""
    screener = OutlierScreener.of(
        read_table(spark, data_dir, "loans", further_columns=True), columns
    )
    params = {"columns": screener.columns, "threshold": threshold}
    request = JobRequest.over_tables(
        spark, "screen_columns_for_outliers", data_dir, "loans", **params
    )
    return screen_and_repair(
        screener, threshold, resolve_output_dir(spark, output), request
    )


def county_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans whose amount is an IQR outlier within their county and year."""
    return amounts.find_county_outliers(read_table(spark, data_dir, "loans"))


def lender_income_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse applicant incomes and replace each lender's MAD outliers with that lender's median."""
    return amounts.repair_incomes(read_table(spark, data_dir, "loans"))


def outlier_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the IQR, MAD and z-score rules to help choose one for each column."""
    return amounts.compare_outlier_rules(read_table(spark, data_dir, "loans"))


def iterative_zscore_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's amount range after iterative z-score trimming.

    Iterating catches smaller outliers that extreme values would otherwise mask.
    """
    return amounts.compute_trimmed_ranges(read_table(spark, data_dir, "loans"))


def _load_with_numeric_column(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str]:
    """Return the loans and the name of the numeric column to check.

    Integer columns are used as is; any other type is parsed into a ``value`` column.
    """
    loans = read_table(spark, data_dir, "loans")
    (column,) = resolve_screening_columns(loans, [name])
    if isinstance(loans.schema[column].dataType, IntegralType):
        return loans, column
    return loans.withColumn(VALUE, to_finite_double(loans, column)), VALUE
