"""Slowly changing dimension (SCD Type 2) history: row versions with their validity periods."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.logic import holds, all_not_null
from loanloom.operators.duplicates import newest_per_key, filter_new_rows
from loanloom.operators.joins import SparseLookup
from loanloom.schema import BATCH_DATE, UPDATE_ID, VERSION, build_result_schema
from loanloom.sources.journal import Journal
from loanloom.sources.origins import TableLineage
from loanloom.workspace import ScratchSpace, scratch_table

_INITIAL_ROWS = "first_rows"
_DELIVERED = "delivered"
_RESTATED = "restated"


class VersionHistory:
    """A table's initial snapshot plus the validity periods of subsequent updates.

    Each batch recomputes the full history of the keys it affects and leaves other keys unchanged.
    An initial row expires when the earliest period for its key begins, so applying a batch never
    needs to read the initial snapshot. ``schema`` is the table's row schema.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.journal = Journal(spark, folder)
        self.schema = schema
        self.keys = list(keys)
        period_schema = build_result_schema(
            [UPDATE_ID], "valid_from date, valid_to date, revision int"
        )
        self._stored = StructType([*schema, *period_schema])

    def create(self, df: DataFrame, lineage: TableLineage | None = None) -> None:
        """Write the initial snapshot and record its ``lineage``, unless it already exists."""
        if not self.journal.has(0):
            with self.journal.entry(0) as entry:
                write = partial(entry.write, _INITIAL_ROWS)
                if lineage:
                    lineage.store(df, write)
                else:
                    write(df)

    def update(self, updates: DataFrame) -> None:
        """Apply new updates, skipping those already applied or with a null key column."""
        prior_updates = self.journal.read(updates.schema, _DELIVERED)
        new_updates = updates.where(all_not_null(*self.keys))
        if self.journal.has(1):
            new_updates = filter_new_rows(new_updates, prior_updates, [UPDATE_ID])
        if new_updates.isEmpty():
            return
        with ScratchSpace(self.journal.spark) as scratch, self.journal.entry() as entry:
            versions = entry.write(_DELIVERED, new_updates)
            if self.journal.has(1):
                affected_keys = scratch.table(versions.select(self.keys).distinct())
                versions = versions.unionByName(
                    SparseLookup(affected_keys, self.keys).matching(prior_updates)
                )
            periods = self._periods(versions)
            entry.write(_RESTATED, periods.withColumn("revision", F.lit(entry.number)))

    def read(self) -> DataFrame:
        """Return all versions, each valid over ``[valid_from, valid_to)``; null means unbounded."""
        # Legacy histories also store copies of superseded initial rows here; filter them out.
        periods = self.journal.read(self._stored, _RESTATED).where(
            all_not_null(UPDATE_ID)
        )
        # Batches are append-only, so no older revision of a key starts before its latest revision.
        aggregates = [F.min("valid_from").alias("replaced_on")]
        if has_multiple_revisions := len(self.journal.numbers_with(_RESTATED)) > 1:
            aggregates.append(F.max("revision").alias("newest"))
        key_stats = periods.groupBy(self.keys).agg(*aggregates)
        key_lookup = SparseLookup.stored(key_stats, self.keys, scratch_table)
        if has_multiple_revisions:
            periods = key_lookup.attach(periods).where(
                F.col("revision") == F.col("newest")
            )
        initial_rows = key_lookup.attach(self.journal.read(self._stored, _INITIAL_ROWS))
        initial_periods = initial_rows.withColumn(
            "valid_to", F.col("replaced_on")
        ).select(self._stored.names)
        return initial_periods.union(periods.select(self._stored.names)).drop(
            "revision"
        )

    def read_as_of(self, as_of_date: date) -> DataFrame:
        """Return a point-in-time snapshot including batches up to and including ``as_of_date``."""
        return self.read().where(
            ~holds(
                (F.col("valid_from") > as_of_date) | (F.col("valid_to") <= as_of_date)
            )
        )

    def _periods(self, versions: DataFrame) -> DataFrame:
        # Keep one version per key and batch date, so resent rows cannot inflate the window.
        daily_versions = newest_per_key(versions, [*self.keys, BATCH_DATE], VERSION)
        window = Window.partitionBy(self.keys).orderBy(BATCH_DATE)
        is_latest = F.max(F.struct(*VERSION)).over(window)[UPDATE_ID] == F.col(
            UPDATE_ID
        )
        effective_versions = daily_versions.withColumn("wins", is_latest).where("wins")
        valid_to = F.lead(BATCH_DATE).over(window).alias("valid_to")
        valid_from = F.col(BATCH_DATE).alias("valid_from")
        return effective_versions.select(
            *self.schema.names, UPDATE_ID, valid_from, valid_to
        )
