"""Streaming jobs for CSV ingestion, JSON export and loan upserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import sum_or_zero
from loanloom.jobs.export import STATE_FOLDER, state_labels
from loanloom.jobs.ingest import CsvTable, HeaderCsvTable
from loanloom.operators.duplicates import newest_per_key
from loanloom.operators.joins import Lookup
from loanloom.operators.reshape import sum_per_key
from loanloom.register import conforming_loans
from loanloom.schema import (
    AMOUNT,
    CSV_LINES_SCHEMA,
    FILED_AT,
    LENDER_KEY,
    LOAN_KEY,
    LOAN_UPDATES_SCHEMA,
    LOANS_SCHEMA,
    STATE,
    TOTAL_AMOUNT,
    UPDATE_ID,
    VERSION,
)
from loanloom.sources import folders
from loanloom.sources.csv_files import (
    ACCEPTED,
    PARSE_OUTCOMES,
    REJECTED,
    add_line_numbers,
    typed,
)
from loanloom.sources.journal import JournalEntry, IncrementalTable
from loanloom.sources.json_files import read_json_lines, write_json_lines
from loanloom.streaming.job import StreamJob
from loanloom.workspace import ScratchSpace


class CsvIngest(StreamJob):
    """Loads incoming loan CSV lines into ``table`` and tracks per-file load statistics.

    Accepts the output of ``read_csv_stream``, or a stream of lines that are already numbered.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = CsvTable(spark, self.journal.root, LOANS_SCHEMA)
        schema = StructType.fromDDL(
            "file_name string, skipped_lines long, rejected_lines long, accepted_lines long, "
            f"{TOTAL_AMOUNT} long"
        )
        sum_by_file = partial(sum_per_key, keys=["file_name"])
        self._account = IncrementalTable(self.journal, "account", schema, sum_by_file)

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        lines_df = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        outcome = F.col("outcome")
        file_stats_df = (
            self._load(lines_df, entry)
            .groupBy("file_name")
            .agg(
                F.count_if(~outcome.isin(ACCEPTED, REJECTED)).alias("skipped_lines"),
                F.count_if(outcome == REJECTED).alias("rejected_lines"),
                F.count_if(outcome == ACCEPTED).alias("accepted_lines"),
                sum_or_zero(AMOUNT).alias(TOTAL_AMOUNT),
            )
        )
        self._account.add(entry, file_stats_df)

    def result(self) -> DataFrame:
        """Return each file's skipped, rejected and accepted line counts and total loaded amount."""
        return self._account.read()

    def _load(self, lines_df: DataFrame, entry: JournalEntry) -> DataFrame:
        """Write the lines, and return the ``file_name``, ``outcome`` and amount of each."""
        self.table.write(lines_df, entry)
        schema = StructType.fromDDL(f"file_name string, outcome string, {AMOUNT} long")
        return entry.read(schema, *PARSE_OUTCOMES)


class HeaderedCsvIngest(CsvIngest):
    """A ``CsvIngest`` that maps columns by header, allowing reordered and extra columns.

    A stream delivers each line only once, so lines from a file without a valid header are buffered.
    They are loaded and added to the load statistics if the header arrives in a later batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = HeaderCsvTable(
            spark, self.journal.root, LOANS_SCHEMA, required=LOANS_SCHEMA.names
        )

    def held_lines(self) -> DataFrame:
        """Return the buffered lines of the files listed by ``table.refused_files``."""
        return _filter_by_files(
            self.journal.read(CSV_LINES_SCHEMA, "held"), self.table.refused_files()
        )

    def _load(self, lines_df: DataFrame, entry: JournalEntry) -> DataFrame:
        with ScratchSpace(self.spark) as scratch:
            incoming_df = scratch.table(lines_df.select(CSV_LINES_SCHEMA.names))
            headers_df = incoming_df.where(F.col("line_no") == 1)
            retry_df = _filter_by_files(
                self.journal.read(CSV_LINES_SCHEMA, "held"), headers_df
            )
            self.table.write(incoming_df.union(retry_df), entry)
            rejected_files_df = entry.read(
                StructType([CSV_LINES_SCHEMA["file_name"]]), "refused"
            )
            if not rejected_files_df.isEmpty():
                entry.write("held", _filter_by_files(incoming_df, rejected_files_df))
        schema = StructType.fromDDL(
            "file_name string, outcome string, cells map<string, string>"
        )
        amount = typed(F.col("cells")[AMOUNT], LOANS_SCHEMA[AMOUNT].dataType)
        return entry.read(schema, *PARSE_OUTCOMES).withColumn(AMOUNT, amount)


def _filter_by_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    return Lookup(files_df.select("file_name").distinct(), ["file_name"]).matching(
        lines_df
    )


class JsonExport(StreamJob):
    """Appends incoming conforming loans, with lender data, to JSON Lines partitioned by state."""

    def __init__(
        self, spark: SparkSession, output_dir: str, institutions: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._lenders = Lookup(institutions, LENDER_KEY)
        self._records = f"{output_dir}/records"
        lender_fields = institutions.drop(*LENDER_KEY).schema
        self._schema = StructType(
            [LOAN_UPDATES_SCHEMA[UPDATE_ID], *LOANS_SCHEMA, *lender_fields]
        )
        folders.make_dirs(spark, self._records)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return conforming_loans(stream_df, STATE).select(UPDATE_ID, *LOANS_SCHEMA.names)

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        """Publish the batch one state at a time; a replay skips states already published."""
        staging_path = folders.new_staging_path(self.folder)
        write_json_lines(
            self._lenders.attach(batch_df),
            staging_path,
            state_labels(),
            batch_df.count(),
        )
        for state_dir in folders.list_children(self.spark, staging_path, STATE_FOLDER):
            target_path = f"{self._records}/{state_dir}/batch={entry.number:08d}"
            if not folders.exists(self.spark, target_path):
                folders.publish(self.spark, f"{staging_path}/{state_dir}", target_path)

    def result(self) -> DataFrame:
        """Read back the exported records."""
        return read_json_lines(self.spark, self._records, self._schema)


class LoanUpsert(StreamJob):
    """Upserts incoming loans, keeping the latest version of each regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = StructType(
            [
                *LOANS_SCHEMA,
                LOAN_UPDATES_SCHEMA[UPDATE_ID],
                LOAN_UPDATES_SCHEMA[FILED_AT],
            ]
        )
        schema.add("version_count", LongType())
        keep_latest = partial(
            newest_per_key, keys=LOAN_KEY, version=VERSION, summed=["version_count"]
        )
        self._loans = IncrementalTable(self.journal, "loans", schema, keep_latest)

    def store(self, batch_df: DataFrame, entry: JournalEntry) -> None:
        versions_df = batch_df.withColumn("version_count", F.lit(1).cast("long"))
        entry.route(
            versions_df,
            F.when(all_not_null(*LOAN_KEY), self._loans.name).otherwise("quarantine"),
        )
        self._loans.compact(entry)

    def result(self) -> DataFrame:
        """Return one row per loan key, with the number of versions received."""
        return self._loans.read()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for having a null key column."""
        return self.journal.read(LOAN_UPDATES_SCHEMA, "quarantine")
