"""Read WARC archives in parallel, verifying record boundaries by reachability from the file start.

A task that starts mid-file cannot rely on magic bytes, because a payload may embed complete
records. Tasks therefore only report candidates: an offset and the offset where its successor would
start. A candidate is a real record if and only if it is reachable by following successors from the
start of the file. Pointer jumping (Wyllie, 1979) computes this in a logarithmic number of steps:
first locally within each split, then across splits using joins.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.errors import LoanloomError
from loanloom.llm.rows import with_struct_fields
from loanloom.llm.warc_format import ArchiveRange, open_file_system, payload_digest
from loanloom.operators.joins import Lookup
from loanloom.workspace import ScratchSpace, scratch_table, ship_package

SPLIT_BYTES = 8 * 1024**2

_SPLITS_PER_TASK = 16
_ROWS_PER_BATCH = 256
_RECORD_KEY = ["file", "offset"]
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


class DamagedArchiveError(LoanloomError):
    """Raised when an archive's sequence of valid records ends before the end of the file."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob pattern), one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``target_uri``,
    ``refers_to``, ``headers`` (all fields, keyed by lowercase name), ``http_head``, ``payload`` and
    ``payload_digest`` (computed from the bytes read). Missing fields are null, and empty files or
    directories produce no rows. A record may span multiple splits.

    A file that is truncated, corrupt or gzipped as a single stream raises ``DamagedArchiveError``.
    If ``strict`` is false, the records before the corruption are returned instead.
    """
    ship_package(spark)
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select(F.col("path").alias("file"), "length").where(
        F.col("length") > 0
    )
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        n or 1
        for n in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    n_partitions = min(
        total_splits,
        max(spark.sparkContext.defaultParallelism, total_splits // _SPLITS_PER_TASK),
    )

    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.select("file", F.explode(start_offsets).alias("start"))
    splits = splits.withColumn("stop", F.col("start") + split_bytes).repartition(
        n_partitions
    )
    with ScratchSpace(spark) as scratch:
        schema = "file string, offset long, successor long, exit long"
        candidates = scratch.table(splits.mapInArrow(_find_candidates, schema))
        ranges = scratch_table(_find_reachable_ranges(candidates, max_splits, scratch))
    if strict:
        _validate_archives_complete(files, ranges)
    return ranges.repartition(n_partitions).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that each revisit refers to.

    It is null for other record types and for revisits whose original is not in ``records``. The
    input is scanned more than once, so materialize it first.
    """
    target = F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias(
        "target"
    )
    referenced_ids = records.select(target).dropna().distinct()
    originals = records.select(F.col("record_id").alias("target"), F.struct(*columns))
    originals = originals.toDF("target", "original").join(
        referenced_ids, "target", "left_semi"
    )
    lookup = Lookup(scratch_table(originals.dropDuplicates(["target"])), ["target"])
    resolved_df = lookup.attach(records.select(F.struct("*").alias("row"), target))
    return with_struct_fields(resolved_df, F.struct("original"), "row.*")


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveRange]]:
    for batch in batches:
        for row in batch.to_pylist():
            file_system, path = open_file_system(row["file"])
            with file_system.open_input_file(path) as file:
                yield row["file"], ArchiveRange(file, row["start"], row["stop"])


def _find_candidates(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their ``successor`` and ``exit``, where the chain leaves the split."""
    for file, split in _open_ranges(splits):
        if candidates := list(split.candidates()):
            offsets, successors = (np.array(column) for column in zip(*candidates))
            exit_offsets = _find_exit_offsets(offsets, successors)
            columns = {"offset": offsets, "successor": successors, "exit": exit_offsets}
            yield pa.record_batch({"file": pa.repeat(file, len(candidates)), **columns})


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each of the sorted ``offsets`` to the first successor that is not in ``offsets``."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _find_reachable_ranges(
    candidates: DataFrame, max_splits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return, per split, the ``start`` and ``stop`` offsets of the real records that begin in it.

    Only entry points (candidates where a chain enters a split) are considered. After iteration k,
    each points 2**k entries ahead, and the first 2**k entries of the file are marked as reached.
    """
    is_first = F.col("offset") == 0
    exit_offsets = candidates.select("file", F.col("exit").alias("offset")).distinct()
    entry_points = candidates.where(is_first).unionByName(
        candidates.join(exit_offsets, _RECORD_KEY, "left_semi")
    )
    chain = entry_points.select(
        *_RECORD_KEY, "exit", F.col("exit").alias("jump"), is_first.alias("reached")
    )
    for _ in range(math.ceil(math.log2(max_splits))):
        chain = scratch.table(chain)
        newly_reached = (
            chain.where("reached")
            .select("file", "jump", "reached")
            .toDF(*_RECORD_KEY, "landed")
        )
        next_jumps = chain.select(*_RECORD_KEY, "jump").toDF("file", "jump", "onward")
        is_reached = F.coalesce("landed", "reached").alias("reached")
        chain = chain.join(newly_reached.dropna(), _RECORD_KEY, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        chain = chain.select(
            *_RECORD_KEY, "exit", F.col("onward").alias("jump"), is_reached
        )
    return (
        chain.where("reached")
        .select(*_RECORD_KEY, "exit")
        .toDF("file", "start", "stop")
    )


def _validate_archives_complete(files: DataFrame, runs: DataFrame) -> None:
    end_offsets = runs.groupBy("file").agg(F.max("stop").alias("end"))
    coverage_df = files.join(end_offsets, "file", "left").fillna(0)
    if damaged := coverage_df.where(F.col("end") != F.col("length")).first():
        raise DamagedArchiveError(
            f"no whole record at byte {damaged.end} of {damaged.file}"
        )


def _read_records(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file, archive_range in _open_ranges(runs):
        for offset, record in archive_range.records():
            rows.append(
                {
                    "file": file,
                    "offset": offset,
                    "record_type": record.headers.get("warc-type"),
                    "record_id": record.headers.get("warc-record-id"),
                    "target_uri": record.headers.get("warc-target-uri"),
                    "refers_to": record.headers.get("warc-refers-to"),
                    "payload_digest": payload_digest(record.payload),
                    **record._asdict(),
                }
            )
            buffered_bytes += len(record.payload)
            if len(rows) == _ROWS_PER_BATCH or buffered_bytes >= SPLIT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
