"""Yearly reports on the top values of any dimension, such as county or metro area."""

from collections import Counter
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import in_thousands
from loanloom.operators.ranking import top_k_overall
from loanloom.operators.reshape import crosstab, add_group_percentages
from loanloom.register import AMOUNT_COUNT, LoanTotals
from loanloom.schema import TOTAL_AMOUNT, TOTAL_VOLUME, YEAR
from loanloom.workspace import checkpoint


def market_metrics(register: LoanTotals, dimension: str, top: int = 10) -> DataFrame:
    """Compute yearly conforming amount, volume and shares for the ``top`` values of ``dimension``.

    Values are ranked by their count of loans with a non-null amount across all years. Shares are
    relative to the yearly total of the top values, not the whole market.
    """
    yearly_totals, top_values = _get_totals_and_top_values(register, dimension, top)
    metrics = yearly_totals.join(F.broadcast(top_values), dimension).select(
        YEAR,
        dimension,
        "dim_rank",
        TOTAL_AMOUNT,
        TOTAL_VOLUME,
        in_thousands(F.col(TOTAL_AMOUNT)).alias("amount_k"),
        in_thousands(F.col(TOTAL_VOLUME)).alias("volume_k"),
    )
    return add_group_percentages(
        metrics, [YEAR], amount_percent=TOTAL_AMOUNT, volume_percent=TOTAL_VOLUME
    )


def build_market_crosstab(
    register: LoanTotals, dimension: str, measure: str = TOTAL_AMOUNT, top: int = 10
) -> DataFrame:
    """Pivot a ``market_metrics`` measure, in thousands, to a row per year and a column per value.

    Columns are ordered by rank and named after their value. The rank is appended, as in
    ``Kent (2)``, if a name is blank or would be ambiguous under Spark's case-insensitive resolution.
    """
    yearly_totals, top_values = _get_totals_and_top_values(register, dimension, top)
    values = [
        row[dimension]
        for row in sorted(top_values.collect(), key=lambda row: row.dim_rank)
    ]
    scaled = yearly_totals.where(F.col(dimension).isin(values)).withColumn(
        measure, in_thousands(F.col(measure))
    )
    return crosstab(
        scaled,
        [YEAR],
        dimension,
        measure,
        dict(zip(values, _unique_column_names(values))),
    )


def _unique_column_names(values: list[object]) -> list[str]:
    names = [str(value) for value in values]
    while True:
        name_counts = Counter(name.upper().lower() for name in (YEAR, *names))
        needs_suffix = [
            name_counts[name.upper().lower()] > 1 or not name.strip() for name in names
        ]
        if not any(needs_suffix):
            return names
        for i in compress(range(len(names)), needs_suffix):
            names[i] = f"{names[i]} ({i + 1})".lstrip()


def _get_totals_and_top_values(
    register: LoanTotals, dimension: str, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the yearly totals and the ``top`` values of ``dimension``.

    Loans with a null year count towards the ranking but are excluded from the yearly totals.
    """
    totals = checkpoint(
        register.conforming().totals(YEAR, dimension).where(all_not_null(dimension))
    )
    overall_counts = totals.groupBy(dimension).agg(
        F.sum(AMOUNT_COUNT).alias(AMOUNT_COUNT)
    )
    top_values = top_k_overall(overall_counts, dimension, AMOUNT_COUNT, top, "dim_rank")
    return totals.where(all_not_null(YEAR)), top_values
