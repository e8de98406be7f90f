"""State-level market reports broken down by any columns of the working table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import percent_of, round_percent
from loanloom.operators.joins import Lookup, suffix_overlapping_columns
from loanloom.operators.reshape import add_group_percentages
from loanloom.register import Register, StateFilter, in_states
from loanloom.reports.sizes import size_edges, with_size_label
from loanloom.schema import (
    LENDER_KEY,
    LOAN_SIZE,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    YEAR,
)
from loanloom.workspace import checkpoint

_SHARE_MEASURES = {"volume_percent": TOTAL_VOLUME, "amount_percent": TOTAL_AMOUNT}


def resolve_dimensions(
    register: Register, names: Sequence[str]
) -> tuple[Register, list[str]]:
    """Return a register that can be grouped by these working-table columns, and their exact names.

    Matching is case-insensitive. The size label is computed, over all loans, only if requested.
    """
    loans, institutions = suffix_overlapping_columns(
        register.loans, register.institutions, LENDER_KEY
    )
    columns = {
        name.lower(): name
        for name in (*loans.columns, *institutions.columns, LOAN_SIZE)
    }
    if unknown := [name for name in names if name.lower() not in columns]:
        raise ValueError(
            f"the working table has no columns {unknown}, only {sorted(columns)}"
        )
    resolved = list(dict.fromkeys(columns[name.lower()] for name in names))
    if LOAN_SIZE in resolved:
        loans = with_size_label(loans, size_edges(register))
    return Register(loans, institutions), resolved


def state_reports(
    register: Register, dimensions: Sequence[str], states: StateFilter = None
) -> DataFrame:
    """Return a total row and one row per non-null dimension value for each state and year.

    Total rows have the dimension ``state``, and their shares are relative to the yearly total of
    all states, regardless of ``states``. Other rows' shares are relative to their state's total row.
    """
    register, dimensions = resolve_dimensions(register, dimensions)
    market = register.conforming().where(all_not_null(STATE, YEAR))

    def aggregate_by(source: Register, dimension: str) -> DataFrame:
        totals = source.known_totals(*dict.fromkeys((STATE, YEAR, dimension)))
        name = F.lit(dimension.lower()).alias("dimension")
        value = F.col(dimension).cast("string").alias("dimension_value")
        return totals.select(STATE, YEAR, name, value, *_SHARE_MEASURES.values())

    state_totals = checkpoint(aggregate_by(market, STATE))
    reports = add_group_percentages(state_totals, [YEAR], **_SHARE_MEASURES).where(
        in_states(states)
    )
    selected = market.where(in_states(states))
    if breakdowns := [
        aggregate_by(selected, name) for name in dimensions if name != STATE
    ]:
        denominators = state_totals.select(
            STATE, YEAR, F.struct(*_SHARE_MEASURES.values()).alias("whole")
        )
        shares = {
            name: round_percent(percent_of(F.col(measure), F.col("whole")[measure]))
            for name, measure in _SHARE_MEASURES.items()
        }
        joined = Lookup(denominators, [STATE, YEAR]).attach(
            reduce(DataFrame.union, breakdowns)
        )
        reports = reports.unionByName(joined.withColumns(shares).drop("whole"))
    return reports
