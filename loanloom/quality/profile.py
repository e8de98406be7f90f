"""Data profiling of the joined loans before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.describe import (
    describe_numeric,
    describe_text,
    text_value_counts,
)
from loanloom.operators.distribution import WEIGHT, value_counts
from loanloom.operators.joins import null_safe_join
from loanloom.operators.reshape import COLUMN_NAME, unpivot_columns
from loanloom.register import JOINED_ROW_COUNT, Register
from loanloom.schema import (
    AMOUNT,
    AREA_INCOME,
    COUNTY,
    CONFORMING_FLAG,
    INCOME,
    LENDER_KEY,
    LENDER_NAME,
    LENDER_ZIP,
    CONFORMING_LIMIT,
    METRO,
    PURPOSE,
    RESPONDENT,
    STATE,
    NUMERIC_STRING_COLUMNS,
    TOTAL_VOLUME,
    TRACT_INCOME,
    YEAR,
)
from loanloom.workspace import checkpoint

NUMERIC_COLUMNS = (AMOUNT, CONFORMING_LIMIT, *NUMERIC_STRING_COLUMNS)
LOAN_TEXT_COLUMNS = (
    RESPONDENT,
    STATE,
    COUNTY,
    METRO,
    PURPOSE,
    CONFORMING_FLAG,
    *NUMERIC_STRING_COLUMNS,
)
LENDER_TEXT_COLUMNS = (LENDER_NAME, LENDER_ZIP)
MONITORED_COLUMNS = (
    AMOUNT,
    LENDER_NAME,
    INCOME,
    AREA_INCOME,
    TRACT_INCOME,
    LENDER_ZIP,
    CONFORMING_LIMIT,
)
DIMENSIONS = (YEAR, STATE, COUNTY, METRO, PURPOSE)


def null_counts(
    register: Register, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Count nulls per column of the joined rows. NaN counts as null; blank strings do not."""
    loan_columns = [name for name in columns if name in register.loans.columns]
    lender_columns = [name for name in columns if name not in loan_columns]
    counts_per_key = null_safe_join(
        _count_non_null_per_lender(register.loans, loan_columns, "loans"),
        _count_non_null_per_lender(
            register.institutions, lender_columns, JOINED_ROW_COUNT
        ),
        LENDER_KEY,
    )
    loan_count = F.col("loans")
    fanout = F.coalesce(JOINED_ROW_COUNT, F.lit(1))

    def count_nulls(name: str) -> Column:
        non_null_count = F.zeroifnull(f"filled_{name}") * (
            fanout if name in loan_columns else loan_count
        )
        return F.zeroifnull(F.sum(loan_count * fanout - non_null_count)).alias(name)

    return counts_per_key.agg(*map(count_nulls, columns)).unpivot(
        [], list(columns), COLUMN_NAME, "null_count"
    )


def describe_text_columns(register: Register) -> DataFrame:
    """Return the count, distinct count and mode of each string column of the joined rows."""
    loans = register.weighted_loans(*LOAN_TEXT_COLUMNS)
    lenders = register.totals(*LENDER_TEXT_COLUMNS)
    counts = text_value_counts(loans, LOAN_TEXT_COLUMNS, JOINED_ROW_COUNT).union(
        text_value_counts(lenders, LENDER_TEXT_COLUMNS, TOTAL_VOLUME)
    )
    return describe_text(counts, LOAN_TEXT_COLUMNS + LENDER_TEXT_COLUMNS)


def describe_numeric_text_column(register: Register, column: str) -> DataFrame:
    """Return one row of text and numeric statistics for a numeric string column after the join."""
    counts = value_counts(
        register.weighted_loans(column), column, weight=JOINED_ROW_COUNT
    )
    raw_value_counts = checkpoint(counts.toDF(column, WEIGHT))
    columns = [column]
    text_stats = describe_text(
        text_value_counts(raw_value_counts, columns, WEIGHT), columns
    )
    numeric_stats = describe_numeric(raw_value_counts, columns, WEIGHT)
    return text_stats.join(
        numeric_stats.withColumnRenamed("value_count", "number_count"), COLUMN_NAME
    )


def distinct_values(loans: DataFrame, columns: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Return the distinct values of each column as strings, including null."""
    return unpivot_columns(loans, columns, "column_value").distinct()


def _count_non_null_per_lender(
    df: DataFrame, columns: Sequence[str], count_alias: str
) -> DataFrame:
    """Return the row count and non-null, non-NaN counts (``filled_<column>``) per lender key."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    values = {
        name: F.nanvl(name, F.lit(None)) if name in float_columns else name
        for name in columns
    }
    non_null_counts = (
        F.count(value).alias(f"filled_{name}") for name, value in values.items()
    )
    return df.groupBy(*LENDER_KEY).agg(
        F.count("*").alias(count_alias), *non_null_counts
    )
