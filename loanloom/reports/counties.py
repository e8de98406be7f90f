"""County-level market reports on conforming loans, keyed by state and county."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import percent_of
from loanloom.operators.ranking import top_k_per_group
from loanloom.register import LoanTotals, conforming_loans, volume_and_amount
from loanloom.schema import (
    COUNTY,
    LENDER_ID_COLUMNS,
    LENDER_NAME,
    MARKET_KEY,
    PURPOSE,
    REPORT_YEARS,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    YEAR,
)

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_year_over_year(loans: DataFrame) -> DataFrame:
    """Compute each county's yearly totals and percent change from the previous calendar year."""
    totals = (
        conforming_loans(loans, *MARKET_KEY)
        .groupBy(STATE, COUNTY, YEAR)
        .agg(*volume_and_amount())
    )
    window = Window.partitionBy(STATE, COUNTY).orderBy(F.col(YEAR).cast("long"))
    change_measures = {
        "volume_change_percent": TOTAL_VOLUME,
        "amount_change_percent": TOTAL_AMOUNT,
    }
    previous = {
        m: F.sum(m).over(window.rangeBetween(-1, -1)) for m in change_measures.values()
    }
    return totals.withColumns(
        {
            name: percent_of(F.col(m) - previous[m], previous[m])
            for name, m in change_measures.items()
        }
    )


def get_top_lenders(register: LoanTotals, top_k: int = 10) -> DataFrame:
    """Return each market's ``top_k`` lender names and their share of its loans with a lender name."""
    measures = (TOTAL_VOLUME, TOTAL_AMOUNT)
    lender_totals = register.conforming().known_totals(*MARKET_KEY, LENDER_NAME)
    order = [F.desc(TOTAL_VOLUME), LENDER_NAME]
    top_lenders = top_k_per_group(
        lender_totals, MARKET_KEY, order, top_k, "lender_rank"
    )
    market_totals = lender_totals.groupBy(*MARKET_KEY).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # Unioning the top lenders with a total row caps each window partition at top_k + 1 rows.
    market_volume = F.max(TOTAL_VOLUME).over(Window.partitionBy(*MARKET_KEY))
    shares = top_lenders.unionByName(market_totals, allowMissingColumns=True).select(
        *MARKET_KEY,
        "lender_rank",
        LENDER_NAME,
        F.col(TOTAL_VOLUME).alias("loan_count"),
        TOTAL_AMOUNT,
        percent_of(F.col(TOTAL_VOLUME), market_volume).alias("volume_percent"),
    )
    return shares.where(all_not_null("lender_rank"))


def compute_lender_concentration(loans: DataFrame) -> DataFrame:
    """Compute each market's Herfindahl-Hirschman index and the share of its ten largest lenders."""
    counts = (
        conforming_loans(loans, *MARKET_KEY, *LENDER_ID_COLUMNS)
        .groupBy(*MARKET_KEY, *LENDER_ID_COLUMNS)
        .count()
    )
    market_stats = counts.groupBy(*MARKET_KEY).agg(
        F.sum("count").alias(TOTAL_VOLUME),
        F.count("*").alias("lender_count"),
        (F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2) * 10_000).alias(
            "concentration"
        ),
    )
    top_lenders = top_k_per_group(counts, MARKET_KEY, [F.desc("count")], 10, "rank")
    top_ten_totals = top_lenders.groupBy(*MARKET_KEY).agg(
        F.sum("count").alias("top_ten")
    )
    share = percent_of(F.col("top_ten"), F.col(TOTAL_VOLUME)).alias("top_ten_percent")
    return market_stats.join(top_ten_totals, list(MARKET_KEY)).select(
        *market_stats.columns, share
    )


def estimate_distinct_lenders(loans: DataFrame) -> DataFrame:
    """Count loans and estimate distinct lenders per county, by year and overall (null year).

    Only fixed-size HyperLogLog sketches are shuffled. Yearly sketches are merged for the overall row.
    """
    sketches = (
        conforming_loans(loans, *MARKET_KEY, *LENDER_ID_COLUMNS)
        .groupBy(STATE, COUNTY, YEAR)
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg(F.xxhash64(*LENDER_ID_COLUMNS), _SKETCH_BITS).alias(
                "lenders"
            ),
        )
    )
    exploded = sketches.withColumn(YEAR, F.explode(F.array(YEAR, F.lit(None))))
    return exploded.groupBy(STATE, COUNTY, YEAR).agg(
        F.sum("loans").alias("loan_count"),
        F.hll_sketch_estimate(F.hll_union_agg("lenders")).alias("lender_estimate"),
    )


def rollup(loans: DataFrame) -> DataFrame:
    """Roll up volume, amount and exact lender count by market, state and year, year, and overall."""
    totals = (
        conforming_loans(loans, *MARKET_KEY)
        .groupBy(*MARKET_KEY, *LENDER_ID_COLUMNS)
        .agg(*volume_and_amount())
    )
    grain = F.get(
        F.lit(["county", "state", "year", "all"]), F.bit_count(F.grouping_id())
    )
    summary = totals.rollup(*MARKET_KEY).agg(
        grain.alias("grain"),
        F.sum(TOTAL_VOLUME).alias(TOTAL_VOLUME),
        F.sum(TOTAL_AMOUNT).alias(TOTAL_AMOUNT),
        F.count_distinct(*LENDER_ID_COLUMNS).alias("lender_count"),
    )
    return summary.select(
        "grain", *MARKET_KEY, TOTAL_VOLUME, TOTAL_AMOUNT, "lender_count"
    )


def forecast_volume(loans: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Forecast next year's loan count per county and purpose by linear regression over ``years``.

    Years without loans count as 0, and negative forecasts are clamped to 0.
    """
    if len(years) < 2:
        raise ValueError("a trend needs at least two years")
    keys = (STATE, COUNTY, PURPOSE)
    last_year, mean_year = max(years), fmean(years)
    slope = F.sum(F.col(YEAR) - mean_year) / sum(
        (year - mean_year) ** 2 for year in years
    )
    forecast = F.count("*") / len(years) + slope * (last_year + 1 - mean_year)
    return (
        conforming_loans(loans, *keys)
        .where(F.col(YEAR).isin(*years))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col(YEAR) == last_year).alias(f"loans_{last_year}"),
            F.round(slope, 2).alias("yearly_trend"),
            F.round(F.greatest(forecast, F.lit(0.0)), 2).alias(
                f"forecast_{last_year + 1}"
            ),
        )
    )
