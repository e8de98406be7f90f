"""Append-only Parquet tables stored as numbered entries: ``<root>/entry=<number>/table=<name>/``.

One entry can append to several tables, such as a main table and its quarantine table. Each entry is
published atomically, so a failed job never exposes a partial entry.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.sources import folders
from loanloom.sources.buckets import BUCKET, lookup_by_keys, in_buckets

# A snapshot is rewritten once pending changes exceed this fraction of its row count.
REWRITE_FRACTION = 0.05

_METADATA_FILE = "_note.json"


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    existing_paths = [path for path in paths if folders.exists(spark, path)]
    if not existing_paths:
        return (
            spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")
        )
    return spark.read.schema(schema).parquet(*existing_paths)


@dataclass(frozen=True)
class JournalEntry:
    """A single journal entry, backed by a directory."""

    spark: SparkSession
    number: int
    folder: str

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` in this entry and read it back."""
        df.write.parquet(f"{self.folder}/table={table}")
        return self.read(df.schema, table)

    def route(self, df: DataFrame, table_expr: Column) -> None:
        """Write each row to the table named by ``table_expr``, in a single pass."""
        routed_df = df.withColumn("table", table_expr)
        with folders.unsorted_writes(df.sparkSession):
            routed_df.write.mode("append").partitionBy("table").parquet(self.folder)

    def note(self, **metadata: object) -> None:
        """Write metadata for this entry that can be read back without a Spark job."""
        folders.write_json_file(self.spark, f"{self.folder}/{_METADATA_FILE}", metadata)

    def has(self, table: str) -> bool:
        """Return whether this entry has written to ``table``."""
        return folders.exists(self.spark, f"{self.folder}/table={table}")

    def read(self, schema: StructType, *tables: str) -> DataFrame:
        """Read the rows that this entry wrote to ``tables``."""
        return _read(
            self.spark, [f"{self.folder}/table={table}" for table in tables], schema
        )


@dataclass(frozen=True)
class Journal:
    """An append-only log of published entries under ``root``."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the published entry numbers in ascending order."""
        names = folders.list_children(self.spark, self.root, "entry=")
        return sorted(int(name.removeprefix("entry=")) for name in names)

    def has(self, number: int) -> bool:
        """Return whether entry ``number`` is published."""
        return folders.exists(self.spark, self.folder(number))

    def last_with(self, table: str, since: int = 0) -> int:
        """Return the latest entry number at or after ``since`` that wrote to ``table``, or -1."""
        for number in reversed(
            [number for number in self.numbers() if number >= since]
        ):
            if folders.exists(self.spark, f"{self.folder(number)}/table={table}"):
                return number
        return -1

    def numbers_with(self, table: str) -> list[int]:
        """Return the numbers of the entries that wrote to ``table``, in ascending order."""
        return [
            n
            for n in self.numbers()
            if JournalEntry(self.spark, n, self.folder(n)).has(table)
        ]

    def note(self, number: int) -> dict:
        """Read an entry's metadata, or return an empty dict if it has none."""
        return (
            folders.read_json_file(
                self.spark, f"{self.folder(number)}/{_METADATA_FILE}"
            )
            or {}
        )

    def read(self, schema: StructType, *tables: str, since: int = 0) -> DataFrame:
        """Read all rows written to ``tables`` by entries at or after ``since``."""
        return self.read_entries(
            (n for n in self.numbers() if n >= since), schema, *tables
        )

    def read_entries(
        self, entry_numbers: Iterable[int], schema: StructType, *tables: str
    ) -> DataFrame:
        """Read all rows written to ``tables`` by the given entries."""
        paths = [
            f"{self.folder(n)}/table={table}"
            for n in sorted(entry_numbers)
            for table in tables
        ]
        return _read(self.spark, paths, schema)

    def read_entry(self, number: int, schema: StructType, table: str) -> DataFrame:
        """Read the rows written to ``table`` by entry ``number``."""
        return JournalEntry(self.spark, number, self.folder(number)).read(schema, table)

    def latest(self, schema: StructType, table: str) -> DataFrame:
        """Read the latest version of a table that is written as full snapshots."""
        return self.read_entry(self.last_with(table), schema, table)

    @contextmanager
    def entry(self, number: int | None = None) -> Iterator[JournalEntry]:
        """Stage entry ``number`` (the next one by default) and publish it if the block succeeds."""
        number = self._next_number() if number is None else number
        with folders.publishing(self.spark, self.folder(number)) as staging_dir:
            yield JournalEntry(self.spark, number, staging_dir)

    def add_entries(self, df: DataFrame, step_expr: Column, table_expr: Column) -> None:
        """Write ``df`` in one pass and publish an entry per ``step_expr`` value in lexical order."""
        staging_dir = folders.new_staging_path(self.root)
        routed_df = df.withColumns({"step": step_expr, "table": table_expr})
        routed_df.write.partitionBy("step", "table").parquet(staging_dir)
        step_dirs = folders.list_children(self.spark, staging_dir, "step=")
        for number, step_dir in enumerate(step_dirs, self._next_number()):
            folders.publish(
                self.spark, f"{staging_dir}/{step_dir}", self.folder(number)
            )

    def folder(self, number: int) -> str:
        """Return the directory that entry ``number`` is published to."""
        return f"{self.root}/entry={number:08d}"

    def _next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that applies ``combine`` (e.g. latest row per key) to all appended rows.

    Appends write only the new rows. Every ``compact_every`` entries, the rows appended since the
    last snapshot are compacted, which bounds the number of entries a read has to scan. The snapshot
    itself is rewritten only when pending rows exceed ``REWRITE_FRACTION`` of its row count.
    ``combine`` must preserve the schema and return the same result whether or not part of its input
    was already combined.

    If ``lookup_keys`` is set, rows are bucketed by those keys to support ``increments_for``.
    """

    journal: Journal
    name: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 16
    lookup_keys: Sequence[str] = ()

    def add(self, entry: JournalEntry, df: DataFrame) -> DataFrame:
        """Append ``df`` as part of ``entry`` and read the written rows back."""
        self._write(entry, self.name, df)
        self.compact(entry)
        return entry.read(self.schema, self.name)

    def compact(self, entry: JournalEntry) -> None:
        """Compact pending rows, including those written by ``entry``, if compaction is due."""
        if entry.number - max(self._compacted_at()) < self.compact_every:
            return
        snapshot_df, pending_df = self._snapshot_and_waiting(self.schema)
        pending_df = pending_df.union(entry.read(self.schema, self.name))
        if pending_df.count() > REWRITE_FRACTION * snapshot_df.count():
            self._write(
                entry,
                f"{self.name}_snapshot",
                self.combine(snapshot_df.union(pending_df)),
            )
        else:
            self._write(entry, f"{self.name}_waiting", self.combine(pending_df))

    def increments(self) -> DataFrame:
        """Return the published snapshot and pending rows without applying ``combine``."""
        return DataFrame.union(*self._snapshot_and_waiting(self.schema))

    def increments_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``increments`` matching ``batch_df``, which must be unique on ``lookup_keys``."""
        bucketed_schema = StructType([*self.schema]).add(BUCKET, "integer")
        bucketed_df = DataFrame.union(*self._snapshot_and_waiting(bucketed_schema))
        return lookup_by_keys(bucketed_df, batch_df.select(*self.lookup_keys))

    def read(self, including: JournalEntry | None = None) -> DataFrame:
        """Read the current table, optionally ``including`` an unpublished entry."""
        df = self.increments()
        if including:
            df = df.union(including.read(self.schema, self.name))
        return self.combine(df).select(self.schema.names)

    def _write(self, entry: JournalEntry, table: str, df: DataFrame) -> None:
        df = df.select(self.schema.names)
        entry.write(table, in_buckets(df, self.lookup_keys) if self.lookup_keys else df)

    def _compacted_at(self) -> tuple[int, int]:
        """Return the entry numbers of the last snapshot and the last minor compaction after it."""
        snapshot_number = self.journal.last_with(f"{self.name}_snapshot")
        return snapshot_number, self.journal.last_with(
            f"{self.name}_waiting", since=snapshot_number
        )

    def _snapshot_and_waiting(self, schema: StructType) -> tuple[DataFrame, DataFrame]:
        snapshot_number, compaction_number = self._compacted_at()
        uncompacted_df = self.journal.read(
            schema, self.name, since=max(snapshot_number, compaction_number) + 1
        )
        return (
            self.journal.read_entry(snapshot_number, schema, f"{self.name}_snapshot"),
            self.journal.read_entry(
                compaction_number, schema, f"{self.name}_waiting"
            ).union(uncompacted_df),
        )
