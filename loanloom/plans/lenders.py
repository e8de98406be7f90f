"""Jobs that rank and compare lenders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.register import Register, StateFilter
from loanloom.reports import counties, lenders
from loanloom.schema import REPORT_YEARS
from loanloom.sources.tables import read_table


def top_lenders_by_year(
    spark: SparkSession,
    data_dir: str,
    states: StateFilter = None,
    top: int = 10,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Return the top lenders in each state's latest year, with loan counts pivoted by year."""
    return lenders.top_lenders_by_year(
        Register.read(spark, data_dir), states, top, years
    )


def top_lenders_by_purpose(
    spark: SparkSession, data_dir: str, states: StateFilter = None, top: int = 10
) -> DataFrame:
    """Return each state's top lenders across all years, with purchase and refinance counts."""
    return lenders.top_lenders_by_purpose(Register.read(spark, data_dir), states, top)


def stack_offsets(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Compute yearly loan counts and stacked bar chart offsets per state and lender."""
    return lenders.compute_yearly_stack_offsets(Register.read(spark, data_dir), years)


def county_top_lenders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top lenders per county and year, with their market shares."""
    return counties.get_top_lenders(Register.read(spark, data_dir), top)


def county_lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lender concentration (Herfindahl-Hirschman index) per county and year."""
    return counties.compute_lender_concentration(read_table(spark, data_dir, "loans"))


def approx_distinct_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct lender count for each county, per year and across all years."""
    return counties.estimate_distinct_lenders(read_table(spark, data_dir, "loans"))


def approx_heavy_lenders(
    spark: SparkSession, data_dir: str, percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: lenders with at least ``percent`` % of a state's conforming loans."""
    return lenders.find_heavy_hitters(read_table(spark, data_dir, "loans"), percent)


def lender_rank_changes(
    spark: SparkSession, data_dir: str, earlier: int = 2013, later: int = 2014
) -> DataFrame:
    """Compare lender ranks in each state between two years, including market entries and exits."""
    return lenders.compute_rank_changes(
        read_table(spark, data_dir, "loans"), earlier, later
    )


def lender_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lenders by total loan amount per year and compute their cumulative market share."""
    return lenders.rank_lenders_by_amount(read_table(spark, data_dir, "loans"))


def lender_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of conforming loan amounts per lender, with exact quartiles."""
    return lenders.describe_lender_amounts(read_table(spark, data_dir, "loans"))
