"""Jobs that report on the market by state, county, metro area, purpose and loan size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.export import STATE_FOLDER, state_labels
from loanloom.register import (
    MAIN_STATES,
    REGISTER_TABLES,
    Register,
    StateFilter,
    parse_states,
)
from loanloom.reports import affordability, breakdowns, counties, markets, sizes
from loanloom.reports import states as by_state
from loanloom.schema import COUNTY, LENDER_NAME, METRO, PURPOSE, REPORT_YEARS, LOAN_SIZE
from loanloom.sources.requests import JobRequest
from loanloom.sources.tables import read_table
from loanloom.workspace import resolve_output_dir


def loan_volume_trend(
    spark: SparkSession, data_dir: str, states: StateFilter = MAIN_STATES
) -> DataFrame:
    """Count conforming loans per year in the selected states, as a time series."""
    return by_state.volume_trend(Register.read(spark, data_dir), states)


def loan_volume_share(
    spark: SparkSession, data_dir: str, states: StateFilter = None
) -> DataFrame:
    """Compute each state's share of the yearly conforming loan count."""
    return by_state.volume_share(Register.read(spark, data_dir), states)


def loan_amount_trend(
    spark: SparkSession, data_dir: str, states: StateFilter = MAIN_STATES
) -> DataFrame:
    """Sum conforming loan amounts per year in the selected states."""
    return by_state.amount_trend(Register.read(spark, data_dir), states)


def loan_amount_share(
    spark: SparkSession, data_dir: str, states: StateFilter = None
) -> DataFrame:
    """Compute each state's share of the yearly conforming loan amount."""
    return by_state.amount_share(Register.read(spark, data_dir), states)


def purpose_mix(
    spark: SparkSession, data_dir: str, states: StateFilter = None
) -> DataFrame:
    """Count conforming purchase and refinance loans per year and state."""
    return by_state.purpose_mix(Register.read(spark, data_dir), states)


def purpose_mix_preview(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return purchase and refinance counts for each year's first ``top`` states alphabetically."""
    return by_state.preview_purpose_mix(Register.read(spark, data_dir), top)


def purpose_stack_offsets(
    spark: SparkSession, data_dir: str, states: StateFilter = None
) -> DataFrame:
    """Compute purchase and refinance counts and stacked bar chart offsets per year and state."""
    return by_state.compute_purpose_stack_offsets(
        Register.read(spark, data_dir), states
    )


def purpose_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conforming loans per year and purpose."""
    return by_state.purpose_volume(Register.read(spark, data_dir))


def market_metrics(
    spark: SparkSession, data_dir: str, dimension: str = LENDER_NAME, top: int = 10
) -> DataFrame:
    """Compute yearly amount, volume and shares for the most frequent values of a working-table column."""
    register = Register.read(spark, data_dir, further_columns=True)
    register, (column,) = breakdowns.resolve_dimensions(register, [dimension])
    return markets.market_metrics(register, column, top)


def state_report_pack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: StateFilter = None,
    dimensions: Sequence[str] = (COUNTY, LENDER_NAME, PURPOSE, LOAN_SIZE),
) -> DataFrame:
    """Write yearly market breakdowns by the given working-table columns, partitioned by state."""
    register = Register.read(spark, data_dir, further_columns=True)

    def build_reports() -> DataFrame:
        return breakdowns.state_reports(register, dimensions, states).withColumns(
            state_labels()
        )

    params = {
        "states": parse_states(states),
        "dimensions": sorted({d.lower() for d in dimensions}),
    }
    request = JobRequest.over_tables(
        spark, "state_report_pack", data_dir, *REGISTER_TABLES, **params
    )
    path = f"{resolve_output_dir(spark, output)}/state_reports"
    return request.table(path, build_reports, folder_per=[STATE_FOLDER]).drop(
        STATE_FOLDER
    )


def county_market_metrics(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Compute yearly amount, volume and shares for the top county names by loan count."""
    return markets.market_metrics(Register.read(spark, data_dir), COUNTY, top)


def metro_market_metrics(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Compute yearly amount, volume and shares for the top metro areas by loan count."""
    return markets.market_metrics(Register.read(spark, data_dir), METRO, top)


def purpose_market_metrics(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Compute yearly amount, volume and shares for the most common loan purposes."""
    return markets.market_metrics(Register.read(spark, data_dir), PURPOSE, top)


def county_amount_crosstab(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Pivot loan amounts, divided by 1000, to one row per year and one column per top county."""
    return markets.build_market_crosstab(
        Register.read(spark, data_dir), COUNTY, top=top
    )


def county_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each county's conforming loan volume and amount."""
    return counties.compute_year_over_year(read_table(spark, data_dir, "loans"))


def county_volume_forecast(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Forecast each county's conforming loan volume one year ahead, to find growing markets."""
    return counties.forecast_volume(read_table(spark, data_dir, "loans"), years)


def market_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a rollup of volume, amount and lender count by year, state and county."""
    loans = read_table(spark, data_dir, "loans")
    path = f"{resolve_output_dir(spark, output)}/market_rollup"
    request = JobRequest.over_tables(spark, "market_rollup", data_dir, "loans")
    return request.table(path, lambda: counties.rollup(loans))


def loan_size_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges, loan count and total amount for each loan size decile."""
    return sizes.size_deciles(Register.read(spark, data_dir))


def approx_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan amount deciles with a quantile sketch, avoiding the cost of exact bin edges."""
    return sizes.approximate_size_deciles(read_table(spark, data_dir, "loans"))


def loan_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of conforming loans across amount deciles per year and state."""
    return sizes.size_mix(Register.read(spark, data_dir))


def tract_income_lending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan totals and the median loan-to-income ratio by census tract income band."""
    return affordability.summarize_by_income_band(read_table(spark, data_dir, "loans"))


def approx_ratio_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan-to-income ratio quartiles and count outliers per year and state."""
    return affordability.approximate_ratio_fences(read_table(spark, data_dir, "loans"))
