"""Audits of the market reports' assumptions about the lender join, filings and conforming flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import holds, all_not_null
from loanloom.functions.numbers import is_unparsable, parse_number, sum_or_zero
from loanloom.functions.text import normalize_code, null_if_blank
from loanloom.operators.describe import summarize_value_counts
from loanloom.operators.distribution import VALUE, Distribution, value_counts
from loanloom.operators.joins import join_group_statistics
from loanloom.operators.outliers import is_iqr_outlier, compute_iqr_fences
from loanloom.operators.reshape import (
    COLUMN_NAME,
    unpivot_columns,
    sum_per_key,
    add_group_percentages,
)
from loanloom.register import Register, conforming_loans, is_conforming
from loanloom.schema import (
    AMOUNT,
    AREA_INCOME,
    CONFORMING,
    CONFORMING_FLAG,
    INCOME,
    LENDER_KEY,
    LENDER_NAME,
    CONFORMING_LIMIT,
    LOAN_KEY,
    MARKET_KEY,
    METRO,
    STATE,
    NUMERIC_STRING_COLUMNS,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    YEAR,
)


def audit_lender_join(register: Register) -> DataFrame:
    """Find unmatched lender keys (``no_lender``, ``no_loans``) and fan-out (``multiplied``)."""
    keys = register.loans.select(*LENDER_KEY, F.lit(True).alias("is_loan")).union(
        register.institutions.select(*LENDER_KEY, F.lit(False))
    )
    counts = keys.groupBy(*LENDER_KEY).agg(
        F.count_if("is_loan").alias("loan_rows"),
        F.count_if(~F.col("is_loan")).alias("institution_rows"),
    )
    loan_rows = F.col("loan_rows")
    institution_rows = F.col("institution_rows")
    finding = (
        F.when(institution_rows == 0, "no_lender")
        .when(loan_rows == 0, "no_loans")
        .when(institution_rows > 1, "multiplied")
    )
    extra_rows = loan_rows * F.greatest(institution_rows - 1, F.lit(0))
    return counts.withColumns({"finding": finding, "extra_rows": extra_rows}).where(
        all_not_null("finding")
    )


def build_filing_scorecard(loans: DataFrame) -> DataFrame:
    """Count, per lender and year, rows failing each of four quality checks and rows failing any."""
    with_fences = join_group_statistics(
        loans, compute_iqr_fences(Distribution.of(loans, AMOUNT)), keys=()
    )
    issue_flags = {
        "missing_amounts": F.col(AMOUNT).isNull(),
        "unparsable_incomes": is_unparsable(F.col(INCOME)),
        "amount_outliers": is_iqr_outlier(F.col(AMOUNT)),
    }
    per_loan = (
        with_fences.withColumns(issue_flags)
        .groupBy(*LOAN_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.greatest(*issue_flags)).alias("flawed"),
            *(F.count_if(flag).alias(flag) for flag in issue_flags),
        )
    )
    duplicate_rows = F.when(F.col("rows") > 1, F.col("rows"))
    per_filing = per_loan.groupBy(*LENDER_KEY).agg(
        F.sum("rows").alias("loan_rows"),
        F.sum("missing_amounts").alias("missing_amounts"),
        F.sum("unparsable_incomes").alias("unparsable_incomes"),
        sum_or_zero(duplicate_rows).alias("duplicate_rows"),
        F.sum("amount_outliers").alias("amount_outliers"),
        F.sum(duplicate_rows.otherwise(F.col("flawed"))).alias("flawed_rows"),
    )
    return per_filing.withColumn(
        "flawed_fraction", F.col("flawed_rows") / F.col("loan_rows")
    )


def audit_conforming_limits(loans: DataFrame) -> DataFrame:
    """Count, per market, loans flagged conforming that exceed their limit or cannot be checked."""
    over_limit = F.col(AMOUNT) > F.nanvl(CONFORMING_LIMIT, F.lit(None))
    return (
        conforming_loans(loans, *MARKET_KEY)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("conforming_loans"),
            F.count_if(over_limit.isNull()).alias("unchecked_loans"),
            F.count_if(over_limit).alias("over_limit_loans"),
            sum_or_zero(F.when(over_limit, F.col(AMOUNT))).alias("over_limit_amount"),
        )
    )


def audit_report_coverage(register: Register) -> DataFrame:
    """Aggregate the joined loans by year and the first reason a report excludes them, if any.

    State reports exclude loans for every reason up to and including ``no_state``, and list a
    ``misspelt_state`` as a separate state. Reports by lender name also exclude ``no_lender_name``.
    """
    exclusion_reason = (
        F.when(
            ~holds(normalize_code(F.col(CONFORMING_FLAG)) == CONFORMING),
            "not_conforming",
        )
        .when(~is_conforming(), "misspelt_flag")
        .when(F.col(YEAR).isNull(), "no_year")
        .when(F.col(STATE).isNull(), "no_state")
        .when(normalize_code(F.col(STATE)) != F.col(STATE), "misspelt_state")
    )
    labeled_register = Register(
        register.loans.withColumn("reason", exclusion_reason),
        register.institutions.withColumn("named", all_not_null(LENDER_NAME)),
    )
    coverage = F.coalesce(
        "reason", F.when(F.col("named"), "reported").otherwise("no_lender_name")
    )
    totals = labeled_register.totals(YEAR, "reason", "named").select(
        YEAR, coverage.alias("coverage"), TOTAL_VOLUME, TOTAL_AMOUNT
    )
    return add_group_percentages(
        sum_per_key(totals, [YEAR, "coverage"]), [YEAR], percent=TOTAL_VOLUME
    )


def find_area_conflicts(
    loans: DataFrame, columns: Sequence[str] = (METRO, AREA_INCOME)
) -> DataFrame:
    """Find markets whose loans have conflicting values in an area-level column.

    ``top_value`` is the most frequent value, and so the likely correction for the others. Blank
    and unparsable values are ignored, and numbers are compared by value to two decimal places.
    """

    def normalize_column(name: str) -> Column:
        if name not in NUMERIC_STRING_COLUMNS:
            return null_if_blank(F.col(name).cast("string"))
        decimal_string = (
            parse_number(F.col(name)).try_cast("decimal(18, 2)").cast("string")
        )
        return F.regexp_replace(decimal_string, r"\.00$", "")

    keys = [*MARKET_KEY, COLUMN_NAME]
    normalized = loans.where(all_not_null(*MARKET_KEY)).withColumns(
        {name: normalize_column(name) for name in columns}
    )
    unpivoted = unpivot_columns(normalized, columns, VALUE, MARKET_KEY)
    return summarize_value_counts(value_counts(unpivoted, VALUE, keys), keys).where(
        F.col("unique_count") > 1
    )
