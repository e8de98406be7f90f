"""Incrementally maintain yearly state totals as of each delivery date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.logic import holds, all_not_null
from loanloom.operators.duplicates import filter_new_rows
from loanloom.operators.joins import Lookup
from loanloom.operators.reshape import sum_per_key
from loanloom.register import conforming_loans, is_conforming
from loanloom.schema import (
    AMOUNT,
    BATCH_DATE,
    CONFORMING_FLAG,
    LOAN_KEY,
    STATE,
    TOTAL_AMOUNT,
    TOTAL_VOLUME,
    UPDATE_ID,
    VERSION,
    YEAR,
)
from loanloom.sources.journal import Journal
from loanloom.workspace import checkpoint

# The loan version columns that the totals depend on. As a struct, they sort oldest to newest.
VERSION_COLUMNS = (*VERSION, STATE, CONFORMING_FLAG, AMOUNT)

_DELIVERIES_SCHEMA = f"{BATCH_DATE} date, refresh int"
_TOTALS_SCHEMA = f"{_DELIVERIES_SCHEMA}, {YEAR} int, {STATE} string, {TOTAL_VOLUME} long, {TOTAL_AMOUNT} long"


def refresh_totals(loans: DataFrame, updates: DataFrame, journal_dir: str) -> DataFrame:
    """Apply any unprocessed updates and return the totals as of each delivery.

    Updates are identified by ``update_id``, so they can arrive in any order and any batching. Only
    loans affected by new updates are reprocessed. Totals are recomputed from the earliest date
    with a new update; stored totals for earlier dates are unchanged.
    """
    spark = loans.sparkSession
    journal = Journal(spark, journal_dir)
    new_updates = updates.select(*LOAN_KEY, BATCH_DATE, *VERSION_COLUMNS)
    processed_updates = journal.read(new_updates.schema, "versions")
    if journal.numbers():
        new_updates = filter_new_rows(new_updates, processed_updates, [UPDATE_ID])
    if not (new_dates := _collect_batch_dates(new_updates)):
        return read_totals_history(journal)

    stored_dates = _collect_batch_dates(
        journal.read(StructType.fromDDL(_DELIVERIES_SCHEMA), "deliveries")
    )
    refresh_dates = sorted(
        day for day in stored_dates | new_dates if day >= min(new_dates)
    )
    with journal.entry() as entry:
        new_updates = entry.write("versions", new_updates)
        if journal.numbers():
            affected_keys = Lookup(
                checkpoint(new_updates.select(*LOAN_KEY).distinct()), LOAN_KEY
            )
            prior_updates = checkpoint(affected_keys.matching(processed_updates))
            negated_totals = {
                name: -F.col(name) for name in (TOTAL_VOLUME, TOTAL_AMOUNT)
            }
            deltas = _compute_deltas(loans, prior_updates.union(new_updates))
            deltas = deltas.union(
                _compute_deltas(loans, prior_updates).withColumns(negated_totals)
            )
        else:
            baseline = _to_signed_deltas(loans, 1).withColumn(BATCH_DATE, F.lit(None))
            deltas = _compute_deltas(loans, new_updates).unionByName(baseline)
        deltas = entry.write(
            "movements", sum_per_key(deltas, [BATCH_DATE, YEAR, STATE])
        )

        totals = _compute_running_totals(
            journal.read(deltas.schema, "movements").union(deltas), refresh_dates
        )
        refresh_id = F.lit(entry.number).alias("refresh")
        entry.write("totals", totals.select("*", refresh_id))
        entry.write(
            "deliveries",
            spark.range(1, numPartitions=1).select(
                _explode_dates(refresh_dates), refresh_id
            ),
        )
    return read_totals_history(journal)


def read_totals_history(journal: Journal) -> DataFrame:
    """Return the stored totals for each delivery, from the latest refresh that computed them."""
    deliveries = journal.read(StructType.fromDDL(_DELIVERIES_SCHEMA), "deliveries")
    latest_refreshes = deliveries.groupBy(BATCH_DATE).agg(
        F.max("refresh").alias("refresh")
    )
    totals = journal.read(StructType.fromDDL(_TOTALS_SCHEMA), "totals")
    return totals.join(latest_refreshes, latest_refreshes.columns, "left_semi").drop(
        "refresh"
    )


def compute_replacement_deltas(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the signed deltas from replacing each loan's ``before`` version with ``after``.

    Both are structs of ``VERSION_COLUMNS``; ``before`` is null if the loan has no prior version.
    """
    signed_versions = (
        F.struct(F.col(name).alias("version"), F.lit(sign).alias("sign"))
        for name, sign in (("before", -1), ("after", 1))
    )
    versions = changes.select(*extra_columns, YEAR, F.inline(F.array(*signed_versions)))
    return _to_signed_deltas(
        versions.select("*", "version.*"), F.col("sign"), *extra_columns
    )


def _to_signed_deltas(
    loans: DataFrame, sign: Column | int, *extra_columns: str
) -> DataFrame:
    return conforming_loans(loans, YEAR, STATE).select(
        *extra_columns,
        YEAR,
        STATE,
        F.lit(sign).cast("long").alias(TOTAL_VOLUME),
        (F.zeroifnull(AMOUNT) * sign).alias(TOTAL_AMOUNT),
    )


def _compute_deltas(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return signed deltas by delivery date, given the full update history of a set of loans."""
    daily_versions = (
        updates.where(all_not_null(*LOAN_KEY))
        .groupBy(*LOAN_KEY, BATCH_DATE)
        .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
    )
    # Each window partition has one row per delivery date, however often the loan is resent.
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy(BATCH_DATE)
    latest_versions = {
        name: F.max("version").over(
            loan_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, frame_end in (("before", -1), ("after", 0))
    }
    changes = checkpoint(daily_versions.withColumns(latest_versions).drop("version"))

    first_updates = changes.where(F.col("before").isNull()).select(
        *LOAN_KEY, BATCH_DATE
    )
    superseded = Lookup(first_updates, LOAN_KEY).matching(loans.where(is_conforming()))
    return compute_replacement_deltas(changes, BATCH_DATE).union(
        _to_signed_deltas(superseded, -1, BATCH_DATE)
    )


def _compute_running_totals(deltas: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the non-empty cumulative totals as of each date, including the undated baseline."""
    applicable_deltas = (
        deltas.withColumnRenamed(BATCH_DATE, "moved_on")
        .select(_explode_dates(dates), "*")
        .where(~holds(F.col("moved_on") > F.col(BATCH_DATE)))
        .drop("moved_on")
    )
    return sum_per_key(applicable_deltas, [BATCH_DATE, YEAR, STATE]).where(
        F.col(TOTAL_VOLUME) > 0
    )


def _explode_dates(dates: Sequence[date]) -> Column:
    return F.explode(F.lit(list(dates))).alias(BATCH_DATE)


def _collect_batch_dates(df: DataFrame) -> set[date]:
    """Collect the distinct delivery dates. The result is small: at most one per calendar day."""
    return {row[BATCH_DATE] for row in df.select(BATCH_DATE).distinct().collect()}
