"""Outlier detection and repair for loan amounts and applicant incomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import parse_number
from loanloom.operators import outliers
from loanloom.operators.describe import numeric_value_counts
from loanloom.operators.distribution import VALUE, WEIGHT, Distribution
from loanloom.operators.reshape import COLUMN_NAME
from loanloom.operators.trimming import trim_outliers_iteratively
from loanloom.schema import (
    AMOUNT,
    COUNTY,
    INCOME,
    LENDER_ID_COLUMNS,
    LOAN_KEY,
    MARKET_KEY,
    STATE,
)


def find_county_outliers(loans: DataFrame) -> DataFrame:
    """Return loans whose amount is at or beyond the IQR fences for their county and year."""
    loans_with_market = loans.where(all_not_null(*MARKET_KEY)).select(
        *LOAN_KEY, STATE, COUNTY, AMOUNT
    )
    return outliers.iqr_outliers(loans_with_market, AMOUNT, MARKET_KEY)


def repair_incomes(loans: DataFrame) -> DataFrame:
    """Return each loan's parsed income and a copy with MAD outliers set to the lender's median."""
    incomes = loans.select(*LOAN_KEY, parse_number(F.col(INCOME)).alias("income"))
    return outliers.replace_mad_outliers(
        incomes, "income", "repaired_income", LENDER_ID_COLUMNS
    )


def compare_outlier_rules(loans: DataFrame) -> DataFrame:
    """Return the count and range of amounts and incomes for each combination of outlier flags."""
    distribution = Distribution.from_counts(
        numeric_value_counts(loans, (AMOUNT, INCOME)), [COLUMN_NAME]
    )
    return (
        outliers.add_outlier_flags(distribution.counts, VALUE, distribution)
        .groupBy(COLUMN_NAME, *outliers.OUTLIER_FLAG_COLUMNS)
        .agg(
            F.sum(WEIGHT).alias("value_count"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
        )
    )


def compute_trimmed_ranges(loans: DataFrame) -> DataFrame:
    """Summarize each state's remaining amounts after iterative z-score trimming converges."""
    trimmed = trim_outliers_iteratively(
        loans.where(all_not_null(STATE)), AMOUNT, [STATE]
    )
    return trimmed.withColumnRenamed("passes", "rounds")
