"""Load CSV files with line breaks inside quoted fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.joins import Lookup
from loanloom.schema import TABLE_SCHEMAS
from loanloom.sources.csv_files import ACCEPTED, REJECTED, WRONG_HEADER, parse_lines
from loanloom.sources.csv_records import assemble_records, read_text
from loanloom.sources.folders import list_file_metadata
from loanloom.sources.journal import Journal
from loanloom.workspace import ScratchSpace, checkpoint

_FILES = "files"
_SOURCE_SCHEMA = "file_name string, first_line long, line_count long"
_FILE_METADATA_SCHEMA = "file_name string, size long, modified timestamp"


class MultilineCsvTable:
    """A table in ``folder``, loaded from CSV files whose columns match ``schema`` by position.

    Fields, missing values and types are parsed as in ``CsvTable``. Line breaks inside quotes are
    preserved verbatim. If a record's quotes are unclosed or do not enclose a whole field, only its
    first line is rejected, so a stray quote affects a single line. A correctly quoted record with
    too many fields is rejected in full.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.journal = Journal(spark, folder)
        self.schema = schema

    def load_from(self, path: str) -> None:
        """Load new and modified files, skipping unchanged ones.

        Appended lines can complete a previously rejected record, so a modified file is reloaded in
        full and its records replace those from the earlier load.
        """
        file_metadata, text = checkpoint(
            list_file_metadata(self.spark, path)
        ), read_text(self.spark, path)
        if self.journal.numbers():
            file_metadata = file_metadata.subtract(
                self._loaded().select(file_metadata.columns)
            )
            # Safe to collect: bounded by the file listing, which is already held on the driver.
            file_names = [row.file_name for row in file_metadata.collect()]
            if not file_names:
                return
            text = text.where(F.col("file_name").isin(file_names))

        with ScratchSpace(self.spark) as scratch, self.journal.entry() as entry:
            records = assemble_records(text, scratch).withColumn(
                "load", F.lit(entry.number)
            )
            lines = records.withColumnsRenamed(
                {"first_line": "line_no", "text": "line_text"}
            )
            parsed = parse_lines(lines, self.schema, keep=["line_count", "load"])
            entry.route(
                parsed.withColumnRenamed("line_no", "first_line"), F.col("outcome")
            )
            entry.write(_FILES, file_metadata.withColumn("load", F.lit(entry.number)))

    def rows(self) -> DataFrame:
        """Return the accepted records."""
        return self._current(ACCEPTED).select(self.schema.names)

    def records(self) -> DataFrame:
        """Return all records with their source and a ``rejected`` flag; rejects have null fields."""
        is_rejected = (F.col("outcome") == REJECTED).alias("rejected")
        stored = self._current(ACCEPTED, REJECTED)
        return stored.select(
            "file_name", "first_line", "line_count", is_rejected, *self.schema.names
        )

    def quarantine(self) -> DataFrame:
        """Return the file name, first line number and text of each rejected record."""
        return self._current(REJECTED).select("file_name", "first_line", "line_text")

    def wrong_headers(self) -> DataFrame:
        """Return header lines that do not list the schema's columns in order, ignoring case."""
        return self._current(WRONG_HEADER).select("file_name", "line_text")

    def _loaded(self) -> DataFrame:
        """Return each file's latest ``load``, size, modification time and number of ``loads``."""
        files = self.journal.read(
            StructType.fromDDL(f"{_FILE_METADATA_SCHEMA}, load int"), _FILES
        )
        latest_load = F.max(F.struct("load", "size", "modified")).alias("newest")
        load_stats = files.groupBy("file_name").agg(
            latest_load, F.count("*").alias("loads")
        )
        return load_stats.select("file_name", "newest.*", "loads")

    def _current(self, *outcomes: str) -> DataFrame:
        metadata_schema = StructType.fromDDL(
            f"{_SOURCE_SCHEMA}, load int, outcome string, line_text string"
        )
        stored = self.journal.read(
            StructType([*metadata_schema, *self.schema]), *outcomes
        )
        if not self.journal.has(1):
            return stored
        reloaded = (
            self._loaded().where("loads > 1").selectExpr("file_name", "load AS _newest")
        )
        with_latest_load = Lookup(checkpoint(reloaded), ["file_name"]).attach(stored)
        return with_latest_load.where(F.col("load") == F.coalesce("_newest", "load"))


def load_multiline_csv(
    spark: SparkSession, files: str, output: str, columns: str = "loans"
) -> DataFrame:
    """Load CSV files with line breaks inside quoted fields, quarantining malformed records.

    ``columns`` is ``loans``, ``institutions``, or a DDL schema string such as
    ``id long, note string``. Returns every record with its file, first line number and line count.
    """
    table = MultilineCsvTable(
        spark,
        output.rstrip("/"),
        TABLE_SCHEMAS.get(columns) or StructType.fromDDL(columns),
    )
    table.load_from(files)
    return table.records()
