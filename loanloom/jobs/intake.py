"""Validate incoming rows before appending them, and write deduplicated tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.duplicates import deduplicate_with_counts, filter_new_rows
from loanloom.schema import UPDATE_ID
from loanloom.sources.journal import Journal
from loanloom.workspace import checkpoint

Check = Callable[[DataFrame, DataFrame], DataFrame]

ROWS = "rows"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class IngestResult:
    """A stored ``table``, its quarantined rows, and the validation result for each checked row."""

    table: DataFrame
    quarantine: DataFrame
    verdicts: DataFrame


def validate_and_append(
    existing: DataFrame, incoming: DataFrame, check: Check, folder: str
) -> IngestResult:
    """Copy ``existing`` to ``folder`` and append the incoming rows that pass ``check``.

    ``check(incoming, existing)`` returns the incoming rows with a boolean ``accepted`` column and
    reason columns. A later row can reveal an earlier one as a duplicate, or shift the outlier
    thresholds. So whenever new rows arrive, all rows received so far are revalidated together and
    the results replace the previous ones. The outcome is independent of batch order.
    """
    journal = Journal(existing.sparkSession, folder)
    if not journal.has(0):
        with journal.entry(0) as entry:
            entry.write(ROWS, existing)
    base = journal.read_entry(0, existing.schema, ROWS)

    def read_latest(schema: StructType, *tables: str) -> DataFrame:
        return journal.read(schema, *tables, since=max(1, journal.numbers()[-1]))

    prior_rows = read_latest(incoming.schema, ROWS, QUARANTINE)
    new_rows = (
        checkpoint(filter_new_rows(incoming, prior_rows, [UPDATE_ID]))
        if journal.has(1)
        else incoming
    )
    if new_rows.isEmpty():
        # Only the result schema is needed, so avoid scanning the existing rows.
        validated = check(new_rows, base.where(F.lit(False)))
    else:
        validated = check(prior_rows.union(new_rows), base)
        with journal.entry() as entry:
            entry.route(
                validated, F.when(F.col("accepted"), ROWS).otherwise(QUARANTINE)
            )
    return IngestResult(
        table=base.union(read_latest(existing.schema, ROWS)),
        quarantine=read_latest(validated.schema, QUARANTINE),
        verdicts=read_latest(validated.schema, ROWS, QUARANTINE),
    )


def store_deduplicated(df: DataFrame, keys: Sequence[str], folder: str) -> IngestResult:
    """Deduplicate ``df`` and write it with unique ``keys``, quarantining conflicting rows."""
    journal = Journal(df.sparkSession, folder)
    deduplicated = deduplicate_with_counts(df, keys)
    if not journal.has(0):
        with journal.entry(0) as entry:
            entry.route(
                deduplicated, F.when(F.col("key_conflict"), QUARANTINE).otherwise(ROWS)
            )
    return IngestResult(
        table=journal.read(df.schema, ROWS),
        quarantine=journal.read(deduplicated.schema, QUARANTINE),
        verdicts=journal.read(deduplicated.schema, ROWS, QUARANTINE),
    )
