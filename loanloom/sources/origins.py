"""Lineage checks that prevent an incremental table from resuming with different source data.

An incremental table performs its initial load once, and later runs only append updates. A run with
different source data would get results based on the original data, so it is rejected. Source files
may still be copied, compacted or moved during the table's lifetime, so validation has two steps:

1. If the file fingerprints match the previous run, no data is read. This is the common case.
2. Otherwise, row checksums are computed in a single scan without shuffling the rows. If they match,
   the new fingerprints are saved so that the next run takes the fast path again.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import OtherRequestError
from loanloom.sources.journal import Journal
from loanloom.sources.requests import describe_differences, fingerprint_inputs
from loanloom.sources.tables import read_table, get_table_path
from loanloom.workspace import resolve_output_dir

_LINEAGE_RECORD = "_origin"


def growing_folder(
    spark: SparkSession,
    output: str | None,
    kind: str,
    data_dir: str,
    *tables: str,
    digests: Callable[[], dict[str, str]] | None = None,
) -> str:
    """Resolve an incremental table's output directory, validating and recording its lineage.

    Raises ``OtherRequestError`` without writing anything if the directory holds a different
    ``kind`` of table or was initialized from rows other than those of ``tables`` in ``data_dir``.
    Callers that already read the tables can avoid the extra scan by passing ``digests``, a function
    that returns checksums by table name.
    """
    output_dir = resolve_output_dir(spark, output)
    lineage_journal = Journal(spark, f"{output_dir}/{_LINEAGE_RECORD}")
    last_metadata = lineage_journal.note(max(lineage_journal.numbers(), default=0))
    file_fingerprints = fingerprint_inputs(
        spark, {name: get_table_path(data_dir, name) for name in tables}
    )
    if (
        last_metadata.get("files") == file_fingerprints
        and last_metadata["began"]["kind"] == kind
    ):
        return output_dir

    if digests:
        lineage = digests()
    else:
        lineage = {
            name: compute_row_checksum(read_table(spark, data_dir, name))
            for name in tables
        }
    lineage["kind"] = kind
    if last_metadata and last_metadata["began"] != lineage:
        raise OtherRequestError(
            f"{output_dir} began otherwise: {describe_differences(last_metadata['began'], lineage)}; "
            "deliver changed rows as updates, or name another output folder"
        )
    with lineage_journal.entry() as entry:
        entry.note(began=lineage, files=file_fingerprints)
    return output_dir


class TableLineage:
    """Lineage tracking for an incremental table whose first entry is a copy of one source table.

    An output directory already in use is validated immediately with ``growing_folder``. For a new
    directory, ``store`` records the lineage in the same pass that copies the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        kind: str,
        data_dir: str,
        table: str,
    ) -> None:
        self.folder = resolve_output_dir(spark, output)
        self._table = table
        self._record = partial(
            growing_folder, spark, self.folder, kind, data_dir, table
        )
        journals = Journal(spark, self.folder), Journal(
            spark, f"{self.folder}/{_LINEAGE_RECORD}"
        )
        self._is_new = not any(journal.numbers() for journal in journals)
        if not self._is_new:
            self._record()

    def store(self, df: DataFrame, write_fn: Callable[[DataFrame], object]) -> None:
        """Write the initial load with ``write_fn``.

        Publish the rows only after this call, so that published data always has a lineage record.
        """
        if self._is_new:
            self._record(
                digests=lambda: {self._table: compute_row_checksum(df, write_fn)}
            )
            self._is_new = False
        else:
            write_fn(df)


def compute_row_checksum(
    df: DataFrame, write_fn: Callable[[DataFrame], object] | None = None
) -> str:
    """Return a checksum of all rows, including duplicates, independent of order and file layout.

    If ``write_fn`` is given, it must write every row; the checksum is computed in the same pass.
    """
    # Spark's hash skips nulls, so include null flags to detect a value moving to the next column.
    hashed_df = df.withColumn(
        "_hash", F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    )
    agg_exprs = F.count("*").alias("rows"), F.sum(
        F.col("_hash").cast("decimal(28)")
    ).alias("total")
    if write_fn:
        observation = Observation()
        write_fn(hashed_df.observe(observation, *agg_exprs).drop("_hash"))
        metrics = observation.get
    else:
        metrics = hashed_df.agg(*agg_exprs).first()
    return f"{metrics['rows']} rows ({int(metrics['total'] or 0) % 2**64:016X})"
