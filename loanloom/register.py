"""Joins and aggregations over the loans and institutions tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import sum_or_zero
from loanloom.operators.joins import (
    SkewProfile,
    Lookup,
    SkewedLookup,
    null_safe_join,
    suffix_overlapping_columns,
)
from loanloom.operators.reshape import sum_per_key
from loanloom.schema import (
    AMOUNT,
    CONFORMING,
    COUNTY,
    CONFORMING_FLAG,
    LENDER_KEY,
    METRO,
    PURPOSE,
    LOAN_SIZE,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
)
from loanloom.sources.tables import read_table
from loanloom.workspace import checkpoint

StateFilter = str | Iterable[str] | None

# The two largest markets, used as the default states for the built-in trend jobs.
MAIN_STATES = ("VA", "MD")

# Tables in the data directory that a register is read from.
REGISTER_TABLES = ("loans", "institutions")

AMOUNT_COUNT = "amount_count"
JOINED_ROW_COUNT = "_joined_rows"

_MEASURES = (TOTAL_VOLUME, TOTAL_AMOUNT, AMOUNT_COUNT)
# Grouping by these columns yields few rows even for the largest lender, so the join needs no salting.
_LOW_CARDINALITY_COLUMNS = frozenset(
    (STATE, COUNTY, METRO, PURPOSE, CONFORMING_FLAG, LOAN_SIZE)
)


def is_conforming() -> Column:
    """Return a predicate for conventional conforming loans, the only ones in market reports."""
    return F.col(CONFORMING_FLAG) == CONFORMING


def conforming_loans(loans: DataFrame, *required: str) -> DataFrame:
    """Filter to conforming loans with no nulls in the ``required`` columns."""
    return loans.where(is_conforming() & all_not_null(*required))


def volume_and_amount() -> tuple[Column, Column]:
    """Return aggregate expressions for loan count and total amount (0 if all amounts are null)."""
    return F.count("*").alias(TOTAL_VOLUME), sum_or_zero(AMOUNT).alias(TOTAL_AMOUNT)


def parse_states(states: StateFilter) -> list[str] | None:
    """Parse a comma-separated string or iterable into trimmed, uppercase, distinct state codes.

    ``None`` means all states and is returned unchanged.
    """
    if states is None:
        return None
    raw_codes = states.split(",") if isinstance(states, str) else states
    return sorted({code.strip().upper() for code in raw_codes} - {""})


def in_states(states: StateFilter) -> Column:
    """Return a predicate for the requested states. Stored state codes are not normalized."""
    codes = parse_states(states)
    return F.lit(True) if codes is None else F.col(STATE).isin(codes)


class LoanTotals(ABC):
    """Interface used by market reports to aggregate the joined loans by any of their columns."""

    @abstractmethod
    def where(self, condition: Column) -> Self:
        """Filter the loans by a condition on loan columns."""

    @abstractmethod
    def totals(self, *dimensions: str) -> DataFrame:
        """Aggregate volume, amount and non-null amount count by loan or lender columns."""

    def conforming(self, states: StateFilter = None) -> Self:
        """Filter to conforming loans in the given states."""
        return self.where(is_conforming() & in_states(states))

    def known_totals(self, *dimensions: str) -> DataFrame:
        """Return ``totals``, excluding groups with a null dimension."""
        return self.totals(*dimensions).where(all_not_null(*dimensions))


@dataclass(frozen=True)
class PrecomputedTotals(LoanTotals):
    """Pre-aggregated ``totals`` that serve reports on their columns without scanning the loans."""

    rows: DataFrame

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def totals(self, *dimensions: str) -> DataFrame:
        return sum_per_key(self.rows.select(*dimensions, *_MEASURES), dimensions)


class _InstitutionLookup:
    """The institutions lookup table and its cached statistics, shared by filtered registers."""

    def __init__(self, institutions: DataFrame) -> None:
        self.lookup = SkewedLookup(institutions, LENDER_KEY)

    def counts(self, *columns: str) -> DataFrame:
        """Count institution rows, as ``JOINED_ROW_COUNT``, by lender key and the given columns."""
        return self.lookup.table.groupBy(*LENDER_KEY, *columns).agg(
            F.count("*").alias(JOINED_ROW_COUNT)
        )

    def repeated(self) -> DataFrame:
        """Return duplicate lender keys, which fan out the join. Other loans yield exactly one row."""
        return self.counts().where(F.col(JOINED_ROW_COUNT) > 1)

    @cached_property
    def repeated_lookup(self) -> Lookup:
        return Lookup.stored(self.repeated(), LENDER_KEY)


class Register(LoanTotals):
    """Loans left-joined to institutions on the lender key.

    The join is null-safe, unmatched loans are kept, and duplicate institution keys fan out their
    loans. Only ``joined`` builds the full join. The other methods derive the same results from
    per-key counts, which shuffles far less data and avoids skew on large lenders.
    """

    def __init__(self, loans: DataFrame, institutions: DataFrame) -> None:
        self.loans = loans
        self.institutions = institutions
        self._roster = _InstitutionLookup(institutions)
        self._crowding = SkewProfile(loans)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, further_columns: bool = False
    ) -> Self:
        """Read the loans and institutions tables from ``data_dir``."""
        tables = (
            read_table(spark, data_dir, name, further_columns)
            for name in REGISTER_TABLES
        )
        return cls(*tables)

    def with_loans(self, loans: DataFrame) -> Self:
        """Return a copy that uses ``loans`` and reuses the cached institution statistics.

        ``loans`` can be any DataFrame with the lender key columns.
        """
        updated = copy(self)
        updated.loans, updated._crowding = loans, SkewProfile(loans)
        return updated

    def where(self, condition: Column) -> Self:
        return self.with_loans(self.loans.where(condition))

    def joined(self) -> DataFrame:
        """Left-join loans to institutions, suffixing overlapping columns with ``_x`` and ``_y``."""
        loans, institutions = suffix_overlapping_columns(
            self.loans, self.institutions, LENDER_KEY
        )
        was_renamed = institutions is not self.institutions
        lookup = (
            SkewedLookup(institutions, LENDER_KEY)
            if was_renamed
            else self._roster.lookup
        )
        return lookup.attach(loans, self._crowding)

    def weighted_loans(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the loans, with each loan's join fan-out as ``JOINED_ROW_COUNT``."""
        projected = self.loans.select(*dict.fromkeys((*LENDER_KEY, *columns)))
        fanout = F.coalesce(JOINED_ROW_COUNT, F.lit(1)).alias(JOINED_ROW_COUNT)
        return self._roster.repeated_lookup.attach(projected, self._crowding).select(
            *columns, fanout
        )

    def totals(self, *dimensions: str) -> DataFrame:
        non_key_columns = [name for name in dimensions if name not in LENDER_KEY]
        loan_columns = [name for name in non_key_columns if name in self.loans.columns]
        lender_columns = [name for name in non_key_columns if name not in loan_columns]
        loan_totals = self.loans.groupBy(*LENDER_KEY, *loan_columns).agg(
            *volume_and_amount(), F.count(AMOUNT).alias(AMOUNT_COUNT)
        )
        institution_counts = (
            self._roster.counts(*lender_columns)
            if lender_columns
            else self._roster.repeated()
        )
        if _LOW_CARDINALITY_COLUMNS.issuperset(loan_columns):
            joined = null_safe_join(loan_totals, institution_counts, LENDER_KEY)
        else:
            joined = Lookup(checkpoint(institution_counts), LENDER_KEY).attach(
                checkpoint(loan_totals)
            )
        fanout = F.coalesce(JOINED_ROW_COUNT, F.lit(1))
        weighted_sums = (F.sum(F.col(name) * fanout).alias(name) for name in _MEASURES)
        return joined.groupBy(*dimensions).agg(*weighted_sums)
