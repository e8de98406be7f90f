"""Reports on conforming loans by year and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import year_start
from loanloom.operators.ranking import top_k_per_group
from loanloom.operators.reshape import (
    crosstab,
    add_stack_offsets,
    add_group_percentages,
)
from loanloom.register import LoanTotals, StateFilter, in_states
from loanloom.schema import (
    PURPOSE,
    PURPOSE_COLUMNS,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    YEAR,
)

LOAN_TOTAL = "total_confirmed_loans"


def volume_trend(register: LoanTotals, states: StateFilter = None) -> DataFrame:
    """Count loans per year and state, adding a year-start timestamp. Missing years are not filled."""
    return _compute_yearly_totals(register, states).select(
        YEAR, year_start(F.col(YEAR)).alias("year_start"), STATE, LOAN_TOTAL
    )


def amount_trend(register: LoanTotals, states: StateFilter = None) -> DataFrame:
    """Return the total loan amount per year and state."""
    return _compute_yearly_totals(register, states).select(YEAR, STATE, TOTAL_AMOUNT)


def volume_share(register: LoanTotals, states: StateFilter = None) -> DataFrame:
    """Return each state's percentage of the yearly loan count across all states, selected or not."""
    return _compute_yearly_share(register, LOAN_TOTAL, states)


def amount_share(register: LoanTotals, states: StateFilter = None) -> DataFrame:
    """Return each state's percentage of the yearly amount across all states, selected or not."""
    return _compute_yearly_share(register, TOTAL_AMOUNT, states)


def purpose_mix(register: LoanTotals, states: StateFilter = None) -> DataFrame:
    """Count purchase and refinance loans per year and state, with null where there are none."""
    counts = register.conforming(states).known_totals(YEAR, STATE, PURPOSE)
    return crosstab(counts, [YEAR, STATE], PURPOSE, TOTAL_VOLUME, PURPOSE_COLUMNS)


def preview_purpose_mix(register: LoanTotals, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows per year of ``purpose_mix``, ordered by state code."""
    preview = top_k_per_group(
        purpose_mix(register), [YEAR], [STATE], num_rows, "row_position"
    )
    return preview.select(YEAR, "row_position", STATE, *PURPOSE_COLUMNS.values())


def compute_purpose_stack_offsets(
    register: LoanTotals, states: StateFilter = None
) -> DataFrame:
    """Return the ``purpose_mix`` counts with stacked bar offsets, refinances above purchases."""
    counts = register.conforming(states).known_totals(YEAR, STATE, PURPOSE)
    return add_stack_offsets(
        counts, [YEAR, STATE], PURPOSE, TOTAL_VOLUME, list(PURPOSE_COLUMNS)
    )


def purpose_volume(register: LoanTotals) -> DataFrame:
    """Count loans per year and purpose, for every purpose in the data."""
    return (
        register.conforming()
        .known_totals(YEAR, PURPOSE)
        .select(YEAR, PURPOSE, TOTAL_VOLUME)
    )


def _compute_yearly_totals(register: LoanTotals, states: StateFilter) -> DataFrame:
    totals = register.conforming(states).known_totals(YEAR, STATE)
    return totals.withColumnRenamed(TOTAL_VOLUME, LOAN_TOTAL)


def _compute_yearly_share(
    register: LoanTotals, measure: str, states: StateFilter
) -> DataFrame:
    all_state_totals = _compute_yearly_totals(register, None).select(
        YEAR, STATE, measure
    )
    return add_group_percentages(all_state_totals, [YEAR], percent=measure).where(
        in_states(states)
    )
