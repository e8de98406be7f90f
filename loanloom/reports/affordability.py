"""Affordability reports comparing loan amounts with applicant and census tract income."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import parse_positive
from loanloom.operators.binning import SKETCH_ACCURACY
from loanloom.operators.distribution import VALUE, WEIGHT, Distribution, median
from loanloom.operators.joins import join_group_statistics
from loanloom.operators.outliers import FENCE_COLUMNS, is_iqr_outlier, fence_columns
from loanloom.register import conforming_loans, volume_and_amount
from loanloom.schema import (
    AMOUNT,
    INCOME,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    TRACT_INCOME,
    YEAR,
)

# Exclusive upper bound of each band, as a percentage of area median income; the rest is "upper".
INCOME_BANDS = {"low": 50, "moderate": 80, "middle": 120}


def loan_to_income() -> Column:
    """Return the loan-to-income ratio, or null unless both amount and income are positive."""
    return F.when(
        F.col(AMOUNT) > 0, F.try_divide(AMOUNT, parse_positive(F.col(INCOME)))
    )


def summarize_by_income_band(loans: DataFrame) -> DataFrame:
    """Aggregate conforming loans by year, state and tract income band.

    Returns the volume, amount and exact median loan-to-income ratio of each group.
    """
    tract_income = F.col(TRACT_INCOME)
    band = F.when(tract_income.isNull(), "unknown")
    for name, upper_bound in INCOME_BANDS.items():
        band = band.when(tract_income < upper_bound, name)
    counts = (
        conforming_loans(loans, YEAR, STATE)
        .withColumns(
            {TRACT_INCOME: parse_positive(tract_income), VALUE: loan_to_income()}
        )
        .groupBy(YEAR, STATE, band.otherwise("upper").alias("income_band"), VALUE)
        .agg(F.count(VALUE).alias(WEIGHT), *volume_and_amount())
    )
    totals = {name: F.sum(name) for name in (TOTAL_VOLUME, TOTAL_AMOUNT)}
    ratio_distribution = Distribution.from_counts(counts, [YEAR, STATE, "income_band"])
    return ratio_distribution.summarize(**totals, median_loan_to_income=median())


def approximate_ratio_fences(loans: DataFrame) -> DataFrame:
    """Compute approximate loan-to-income quartiles and IQR fences by year and state.

    The count of outliers beyond those fences is exact.
    """
    keys = (YEAR, STATE)
    ratios = loans.where(all_not_null(*keys)).select(
        *keys, loan_to_income().alias("ratio")
    )
    percentiles = F.percentile_approx("ratio", [0.25, 0.75], SKETCH_ACCURACY)
    quartiles = ratios.groupBy(*keys).agg(
        percentiles[0].alias("p25"), percentiles[1].alias("p75")
    )
    fences = quartiles.withColumns(fence_columns(F.col("p25"), F.col("p75")))
    return (
        join_group_statistics(ratios, fences, keys)
        .groupBy(*keys)
        .agg(
            F.count("ratio").alias("value_count"),
            *(F.max(name).alias(name) for name in ("p25", "p75", *FENCE_COLUMNS)),
            F.count_if(is_iqr_outlier(F.col("ratio"))).alias("outlier_count"),
        )
        .where(F.col("value_count") > 0)
    )
