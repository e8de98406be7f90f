"""Reports on lenders and their conforming loans.

The top-lender and stacked bar reports group by lender name. The others group by lender ID and do
not need the institutions table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import percent_of, sum_or_zero
from loanloom.operators.distribution import (
    VALUE,
    WEIGHT,
    Distribution,
    stddev,
    mean,
    quartiles,
)
from loanloom.operators.ranking import SortOrder, OrderedGroups, top_k_per_group
from loanloom.operators.reshape import crosstab, add_stack_offsets, sum_per_key
from loanloom.register import (
    LoanTotals,
    StateFilter,
    conforming_loans,
    volume_and_amount,
)
from loanloom.schema import (
    AMOUNT,
    LENDER_ID_COLUMNS,
    LENDER_KEY,
    LENDER_NAME,
    PURPOSE,
    PURPOSE_COLUMNS,
    REPORT_YEARS,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    YEAR,
)
from loanloom.workspace import checkpoint


def top_lenders_by_year(
    register: LoanTotals,
    states: StateFilter = None,
    top: int = 10,
    years: Sequence[int] | None = REPORT_YEARS,
) -> DataFrame:
    """Return the top lenders in each state's latest year, with a ``loans_<year>`` column per year.

    Lenders come from each state's first ``top`` (lender, year) rows, ordered by year and loan count
    descending. If the latest year has too few lenders, earlier years fill the remaining rows, so
    there may be fewer than ``top`` distinct lenders. With ``years=None``, there is a column for
    every year in which a selected lender has loans.
    """
    order = [F.desc(YEAR), F.desc(TOTAL_VOLUME), LENDER_NAME]
    counts = _get_top_lender_counts(register.conforming(states), YEAR, order, top)
    if years is None:
        counts = checkpoint(counts)
        years = sorted(row[YEAR] for row in counts.select(YEAR).distinct().collect())
    columns = {year: f"loans_{year}" for year in years}
    return crosstab(counts, [STATE, LENDER_NAME], YEAR, TOTAL_VOLUME, columns)


def top_lenders_by_purpose(
    register: LoanTotals, states: StateFilter = None, top: int = 10
) -> DataFrame:
    """Return the lenders in each state's ``top`` (lender, purpose) pairs by all-time loan count.

    A lender can appear in several pairs, so ``state_lenders`` gives the number of distinct lenders
    selected for the state.
    """
    order = [F.desc(TOTAL_VOLUME), LENDER_NAME, PURPOSE]
    counts = _get_top_lender_counts(register.conforming(states), PURPOSE, order, top)
    pivoted = crosstab(
        counts, [STATE, LENDER_NAME], PURPOSE, TOTAL_VOLUME, PURPOSE_COLUMNS
    )
    return pivoted.withColumn(
        "state_lenders", F.count("*").over(Window.partitionBy(STATE))
    )


def get_top_lender_groups(
    loans: DataFrame, groups: DataFrame, top: int = 10
) -> DataFrame:
    """Return each state's ``top`` lender groups by conforming loan count, summed over member IDs.

    ``groups`` comes from ``resolve_lender_identities``. An unmatched lender forms its own group.
    """
    by_lender = conforming_loans(loans, STATE, *LENDER_ID_COLUMNS).groupBy(
        STATE, *LENDER_ID_COLUMNS
    )
    group_keys = {
        f"group_{name}": F.coalesce(f"group_{name}", name) for name in LENDER_ID_COLUMNS
    }
    member_totals = (
        by_lender.agg(F.lit(1).alias("active_lenders"), *volume_and_amount())
        .join(
            groups.select(*LENDER_ID_COLUMNS, *group_keys),
            list(LENDER_ID_COLUMNS),
            "left",
        )
        .withColumns(group_keys)
    )
    totals = sum_per_key(member_totals.drop(*LENDER_ID_COLUMNS), [STATE, *group_keys])
    return top_k_per_group(
        totals, [STATE], [F.desc(TOTAL_VOLUME), *group_keys], top, "group_rank"
    )


def compute_yearly_stack_offsets(
    register: LoanTotals, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Count each lender's loans per state and year, with offsets for a bar chart stacked by year."""
    filtered = register.conforming().where(F.col(YEAR).isin(*years))
    counts = filtered.known_totals(STATE, LENDER_NAME, YEAR)
    with_offsets = add_stack_offsets(
        counts, [STATE, LENDER_NAME], YEAR, TOTAL_VOLUME, years
    )
    return with_offsets.withColumnRenamed(TOTAL_VOLUME, "loan_count")


def rank_lenders_by_amount(loans: DataFrame) -> DataFrame:
    """Rank all lenders by amount within each year, with cumulative amount and share."""
    amounts = (
        conforming_loans(loans, *LENDER_KEY)
        .groupBy(*LENDER_KEY)
        .agg(sum_or_zero(AMOUNT).alias(TOTAL_AMOUNT))
    )
    by_year = OrderedGroups.of(
        amounts, [YEAR], [F.desc(TOTAL_AMOUNT), *LENDER_ID_COLUMNS]
    )
    return by_year.running_sums(lenders=F.lit(1), amount=F.col(TOTAL_AMOUNT)).select(
        *amounts.columns,
        F.col("running_lenders").alias("lender_rank"),
        F.col("running_amount").alias("cumulative_amount"),
        percent_of(F.col("running_amount"), F.col("overall_amount")).alias(
            "cumulative_percent"
        ),
    )


def compute_rank_changes(loans: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Compare each lender's loan count and rank within a state between two years.

    ``movement`` indicates whether the lender ``entered``, ``left`` or ``stayed`` in the state.
    """
    filtered = conforming_loans(loans, STATE, *LENDER_ID_COLUMNS).where(
        F.col(YEAR).isin(start_year, end_year)
    )
    counts = filtered.groupBy(STATE, YEAR, *LENDER_ID_COLUMNS).count()
    by_state_year = OrderedGroups.of(
        counts, [STATE, YEAR], [F.desc("count"), *LENDER_ID_COLUMNS]
    )
    ranked = by_state_year.running_sums(lenders=F.lit(1))

    def value_for_year(year: int, column: str) -> Column:
        return F.max(F.when(F.col(YEAR) == year, F.col(column)))

    pivoted = ranked.groupBy(STATE, *LENDER_ID_COLUMNS).agg(
        *(
            F.zeroifnull(value_for_year(year, "count")).alias(f"loans_{year}")
            for year in (start_year, end_year)
        ),
        *(
            value_for_year(year, "running_lenders").alias(f"rank_{year}")
            for year in (start_year, end_year)
        ),
    )
    start_rank = F.col(f"rank_{start_year}")
    end_rank = F.col(f"rank_{end_year}")
    movement = (
        F.when(start_rank.isNull(), "entered")
        .when(end_rank.isNull(), "left")
        .otherwise("stayed")
    )
    return pivoted.withColumns(
        {"rank_gain": start_rank - end_rank, "movement": movement}
    )


def describe_lender_amounts(loans: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each lender's amounts."""
    counts = (
        conforming_loans(loans, *LENDER_ID_COLUMNS)
        .groupBy(*LENDER_ID_COLUMNS, F.col(AMOUNT).alias(VALUE))
        .agg(F.count(AMOUNT).alias(WEIGHT), F.count("*").alias("loans"))
    )
    return Distribution.from_counts(counts, LENDER_ID_COLUMNS).summarize(
        loan_count=F.sum("loans"),
        amount_count=F.sum(WEIGHT),
        mean=mean(),
        std=stddev(sample=True),
        min_amount=F.min(VALUE),
        **quartiles(),
        max_amount=F.max(VALUE),
    )


def find_heavy_hitters(loans: DataFrame, percent: float = 1.0) -> DataFrame:
    """Return lenders with at least ``percent`` of a state's loans, with lender and state counts.

    At most ``100 / percent`` lenders per state can qualify, so each task emits only that many.
    The per-lender aggregate is small enough to compute exactly, so ``loan_estimate`` has no error.
    """
    counts = (
        conforming_loans(loans, STATE, *LENDER_ID_COLUMNS)
        .groupBy(STATE, *LENDER_ID_COLUMNS)
        .count()
    )
    candidates = top_k_per_group(
        counts, [STATE], [F.desc("count")], math.ceil(100 / percent), "rank"
    )
    state_totals = counts.groupBy(STATE).agg(F.sum("count").alias("state_loans"))
    return (
        candidates.join(state_totals, STATE)
        .where(F.col("count") * 100 >= F.col("state_loans") * percent)
        .select(
            STATE,
            *LENDER_ID_COLUMNS,
            "state_loans",
            F.col("count").alias("loan_estimate"),
        )
    )


def _get_top_lender_counts(
    register: LoanTotals, dimension: str, order: SortOrder, top: int
) -> DataFrame:
    """Return all counts by state, name and ``dimension`` for lenders in a state's ``top`` rows."""
    counts = register.known_totals(STATE, LENDER_NAME, dimension)
    top_rows = top_k_per_group(counts, [STATE], order, top, "place")
    return counts.join(
        top_rows.select(STATE, LENDER_NAME), [STATE, LENDER_NAME], "left_semi"
    )
