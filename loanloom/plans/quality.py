"""Jobs that profile the loan register and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.describe import describe_numeric
from loanloom.operators.duplicates import duplicate_keys
from loanloom.quality import audits, cleaning, profile
from loanloom.register import Register
from loanloom.schema import LENDER_KEY, LOAN_KEY
from loanloom.sources.tables import read_table


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and exact quartiles per numeric loan column.

    Missing values are not imputed.
    """
    return describe_numeric(
        read_table(spark, data_dir, "loans"), profile.NUMERIC_COLUMNS
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, distinct count and mode for each text column of the joined loans."""
    return profile.describe_text_columns(Register.read(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the monitored columns of the joined loans."""
    return profile.null_counts(Register.read(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years, states, counties, metro areas and purposes available as report filters."""
    return profile.distinct_values(read_table(spark, data_dir, "loans"))


def unparsable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that numeric cleaning cannot parse, so that lenders can correct them."""
    return cleaning.find_unparsable_values(read_table(spark, data_dir, "loans"))


def na_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the short NA markers that were loaded as strings instead of nulls."""
    return cleaning.find_na_markers(Register.read(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with empty and whitespace-only strings replaced by null."""
    return cleaning.blanks_to_nulls(read_table(spark, data_dir, "loans"))


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw state, flag, purpose and county values to normalized codes, with row counts."""
    return cleaning.count_code_variants(read_table(spark, data_dir, "loans"))


def split_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lender names on commas into parts such as legal suffixes and trade names."""
    return cleaning.split_lender_names(read_table(spark, data_dir, "institutions"))


def duplicate_loan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan keys that occur more than once."""
    return duplicate_keys(read_table(spark, data_dir, "loans"), LOAN_KEY)


def duplicate_institution_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate lender keys in the institutions table, which cause join fan-out."""
    return duplicate_keys(read_table(spark, data_dir, "institutions"), LENDER_KEY)


def lender_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lender keys that are unmatched on either side of the join or cause fan-out."""
    return audits.audit_lender_join(Register.read(spark, data_dir))


def lender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lender's yearly filing by its missing, unparsable, duplicate and outlier rows."""
    return audits.build_filing_scorecard(read_table(spark, data_dir, "loans"))


def conforming_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per market, the loans flagged as conforming that exceed their conforming limit."""
    return audits.audit_conforming_limits(read_table(spark, data_dir, "loans"))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reports with the register, counting excluded loans by year and reason."""
    return audits.audit_report_coverage(Register.read(spark, data_dir))


def county_area_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List counties whose loans have conflicting metro area or area median income values."""
    return audits.find_area_conflicts(read_table(spark, data_dir, "loans"))
