"""Incrementally load CSV lines into typed tables, quarantining malformed lines."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from loanloom.errors import ChangedFileError, HeaderError
from loanloom.functions.logic import all_not_null
from loanloom.jobs.steps import run_together
from loanloom.operators.joins import Lookup
from loanloom.operators.reshape import COLUMN_NAME
from loanloom.register import Register
from loanloom.schema import CSV_LINES_SCHEMA, TABLE_SCHEMAS
from loanloom.sources import csv_files
from loanloom.sources.csv_files import (
    ACCEPTED,
    PARSE_OUTCOMES,
    REJECTED,
    SKIPPED,
    WRONG_HEADER,
)
from loanloom.sources.folders import list_file_metadata
from loanloom.sources.journal import JournalEntry, Journal
from loanloom.workspace import checkpoint

log = logging.getLogger(__name__)

MAX_COLUMNS = 10_000

_LINE_KEY = ["file_name", "line_no"]


class _IncrementalLineLoader(ABC):
    """Loads each line of append-only files exactly once, however the lines are batched."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.journal = Journal(spark, folder)

    @abstractmethod
    def write(self, lines: DataFrame, entry: JournalEntry) -> None:
        """Parse the lines and write them to ``entry``, partitioned by parse outcome."""

    def load(self, lines: DataFrame) -> None:
        """Load lines that have not been loaded yet, keyed by file name and line number.

        If a previously loaded line has changed, the file was edited and its line numbers no longer
        identify new lines. In that case nothing is loaded and ``ChangedFileError`` is raised.
        """
        if self.journal.numbers():
            hash_schema = StructType.fromDDL(
                "file_name string, line_no long, line_hash long"
            )
            hashed = lines.select(*_LINE_KEY, csv_files.line_hash().alias("now"))
            incoming = Lookup(hashed, _LINE_KEY)
            seen = checkpoint(
                incoming.matching(self.journal.read(hash_schema, *PARSE_OUTCOMES))
            )
            if (
                changed := seen.where(F.col("now") != F.col("line_hash"))
                .sort(_LINE_KEY)
                .first()
            ):
                location = f"line {changed.line_no} of {changed.file_name}"
                raise ChangedFileError(f"{location} has changed since it was loaded")
            lines = Lookup(seen.select(_LINE_KEY), _LINE_KEY).unmatched(lines)
        with self.journal.entry() as entry:
            self.write(lines, entry)

    def load_from(self, path: str) -> None:
        """Load a line table or CSV files from ``path``, skipping unchanged files."""
        if csv_files.is_line_table(path):
            self.load(csv_files.read_lines(self.spark, path))
            return
        file_journal = Journal(self.spark, f"{self.folder}/_files")
        file_metadata, file_names = list_file_metadata(self.spark, path), None
        if file_journal.numbers():
            file_metadata = file_metadata.subtract(
                file_journal.read(file_metadata.schema, "stamps")
            )
            # Safe to collect: bounded by the file listing, which is already held on the driver.
            file_names = [row.file_name for row in file_metadata.collect()]
            if not file_names:
                return
        self.load(csv_files.read_lines(self.spark, path, file_names))
        with file_journal.entry() as entry:
            entry.write("stamps", file_metadata)

    def quarantine(self) -> DataFrame:
        """Return the file name, line number and text of each rejected line."""
        return self.journal.read(CSV_LINES_SCHEMA, REJECTED)


class CsvTable(_IncrementalLineLoader):
    """A table in ``folder``, loaded from CSV files whose columns match ``schema`` by position."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def write(self, lines: DataFrame, entry: JournalEntry) -> None:
        entry.route(csv_files.parse_lines(lines, self.schema), F.col("outcome"))
        if entry.has(WRONG_HEADER):
            log.warning(
                "headers differ from the schema: see %s in %s",
                WRONG_HEADER,
                self.folder,
            )

    def rows(self) -> DataFrame:
        """Return the accepted records."""
        return self.journal.read(self.schema, ACCEPTED)

    def wrong_headers(self) -> DataFrame:
        """Return header lines that do not list the schema's columns in order, ignoring case."""
        return self.journal.read(CSV_LINES_SCHEMA, WRONG_HEADER)

    def records(self) -> DataFrame:
        """Return all records with their source and a ``rejected`` flag; rejects have null fields."""
        stored_schema = StructType([*CSV_LINES_SCHEMA, *self.schema]).add(
            "outcome", "string"
        )
        is_rejected = (F.col("outcome") == REJECTED).alias("rejected")
        lines = self.journal.read(stored_schema, ACCEPTED, REJECTED)
        return lines.select("file_name", "line_no", is_rejected, *self.schema.names)


class HeaderCsvTable(_IncrementalLineLoader):
    """A table in ``folder`` that merges the columns of its CSV files by header name.

    Columns in ``declared_schema`` have fixed types; others are inferred as the narrowest type that
    fits all their values. A file is rejected if its header is invalid or lacks a ``required``
    column. Raw cell text is retained so the table can be recast when later lines change the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        declared_schema: StructType,
        required: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        self.declared = declared_schema
        self.required = list(required)

    def write(self, lines: DataFrame, entry: JournalEntry) -> None:
        headers = checkpoint(self._headers(lines))
        still_rejected = self.refused_files().join(headers, "file_name", "left_anti")
        rejected_files = headers.where(all_not_null("reason")).select(
            still_rejected.columns
        )
        if not entry.write("refused", rejected_files.union(still_rejected)).isEmpty():
            log.warning(
                "files were refused for their header: see refused in %s", self.folder
            )

        valid_headers = Lookup(
            headers.where(~all_not_null("reason")).drop("reason"), ["file_name"]
        )
        parsed = csv_files.parse_lines_by_header(valid_headers.matching(lines))
        entry.route(parsed, F.col("outcome"))
        accepted = entry.read(parsed.schema, ACCEPTED)

        known_columns = self._known_columns()
        cells = accepted.select(F.explode("cells").alias(COLUMN_NAME, "text"))
        type_ranks = cells.select(
            COLUMN_NAME, csv_files.infer_type_rank(F.col("text"))
        ).toDF(*known_columns.columns)
        widest_types = (
            type_ranks.union(known_columns)
            .groupBy(COLUMN_NAME)
            .agg(F.max("need").alias("need"))
        )
        schema = self._schema(entry.write("columns", widest_types))
        if self.journal.numbers() and schema == self._schema(known_columns):
            entry.write("typed", self._typed_rows(accepted, schema))
        else:
            all_accepted = self.journal.read(parsed.schema, ACCEPTED).union(accepted)
            entry.write("retyped", self._typed_rows(all_accepted, schema))

    def rows(self) -> DataFrame:
        """Return the accepted records, with nulls for columns missing from their source file."""
        stored = self._stored()
        return stored.drop(stored.columns[0])

    def cells(self) -> DataFrame:
        """Unpivot to one row per accepted line and source column, with a value column per type."""
        stored = self._stored()
        fields = stored.schema.fields[1:]
        type_names = ("integer", "double", "string")
        cells_ddl = (
            f"array<struct<{COLUMN_NAME} string, column_type string, "
            "integer_value long, double_value double, text_value string>>"
        )
        cells = []
        for index, field in enumerate(fields):
            field_type = _type_name(field.dataType)
            values = (
                F.col(f"c{index}") if type_name == field_type else F.lit(None)
                for type_name in type_names
            )
            cells.append(
                F.array(F.struct(F.lit(field.name), F.lit(field_type), *values)).cast(
                    cells_ddl
                )
            )
        return (
            stored.toDF("origin", *(f"c{index}" for index in range(len(fields))))
            .select("origin.*", F.inline(F.concat(F.array().cast(cells_ddl), *cells)))
            .where(F.array_contains("names", F.col(COLUMN_NAME)))
            .drop("names")
        )

    def refused_files(self) -> DataFrame:
        """Return the ``file_name`` and ``reason`` for each rejected file."""
        return self.journal.latest(
            StructType.fromDDL("file_name string, reason string"), "refused"
        )

    def _headers(self, lines: DataFrame) -> DataFrame:
        """Validate the header of each file in ``lines``, which may be from an earlier batch."""
        header = F.max(F.when(F.col("line_no") == 1, F.col("line_text"))).alias(
            "header"
        )
        stored_headers = self.journal.read(CSV_LINES_SCHEMA, SKIPPED).where(
            F.col("line_no") == 1
        )
        files = (
            lines.groupBy("file_name")
            .agg(header)
            .join(stored_headers, "file_name", "left")
        )
        validation_columns = csv_files.validate_header(
            F.coalesce("header", "line_text"), self.required
        )
        return files.select("file_name", *validation_columns)

    def _known_columns(self) -> DataFrame:
        return self.journal.latest(
            StructType.fromDDL(f"{COLUMN_NAME} string, need int"), "columns"
        )

    def _schema(self, columns: DataFrame) -> StructType:
        type_ranks = dict(columns.take(MAX_COLUMNS + 1))
        if len(type_ranks) > MAX_COLUMNS:
            raise HeaderError(
                f"the files name more than {MAX_COLUMNS} different columns"
            )
        extra_columns = sorted(set(type_ranks) - set(self.declared.names))
        inferred = (
            StructField(name, csv_files.TYPES_BY_RANK[type_ranks[name]])
            for name in extra_columns
        )
        declared = (
            f for f in self.declared if f.name in type_ranks or f.name in self.required
        )
        return StructType([*declared, *inferred])

    def _typed_rows(self, accepted: DataFrame, schema: StructType) -> DataFrame:
        def cast_field(field: StructField) -> Column:
            text = F.col("cells")[field.name]
            if field.name in self.declared.names:
                return csv_files.typed(text, field.dataType)
            return text.cast(field.dataType)

        source = F.struct(*_LINE_KEY, F.map_keys("cells").alias("names"))
        df = accepted.select(source, *map(cast_field, schema))
        return df.toDF(_source_column_name(schema), *schema.names)

    def _stored(self) -> DataFrame:
        """Read the typed table, with each row's source metadata as the first column."""
        schema = self._schema(self._known_columns())
        source_schema = StructType.fromDDL(
            "file_name string, line_no long, names array<string>"
        )
        stored_schema = StructType(
            [StructField(_source_column_name(schema), source_schema), *schema]
        )
        return self.journal.read(
            stored_schema, "retyped", "typed", since=self.journal.last_with("retyped")
        )


def load_by_header(
    spark: SparkSession,
    files: str,
    folder: str,
    schema: StructType,
    take_new_lines: bool = True,
) -> DataFrame:
    """Load files by header name and return the stored rows. All ``schema`` columns are required.

    Non-alphanumeric characters in the names of extra columns are replaced with underscores.
    """
    table = HeaderCsvTable(spark, folder, schema, schema.names)
    if take_new_lines or not table.journal.numbers():
        table.load_from(files)
    if rejected_file := table.refused_files().first():
        raise HeaderError(
            f"{rejected_file.file_name} cannot be loaded: {rejected_file.reason}"
        )
    df = table.rows()
    sanitized_names = [re.sub(r"\W", "_", name) for name in df.columns]
    if len(set(sanitized_names)) < len(sanitized_names):
        raise HeaderError(f"some columns differ in punctuation only: {df.columns}")
    return df.toDF(*sanitized_names)


def load_register(
    spark: SparkSession,
    loan_files: str,
    institution_files: str,
    folder: str,
    by_header: bool = False,
    take_new_lines: bool = True,
) -> Register:
    """Load both CSV sources into tables in ``folder`` and return them as a ``Register``.

    The files must have exactly the register's columns, in order, unless ``by_header`` is set. Then
    columns are matched by name and the types of extra columns are inferred. If ``take_new_lines``
    is false, a previously loaded table is reused as is.
    """

    def load_table(files: str, name: str) -> DataFrame:
        if by_header:
            return load_by_header(
                spark, files, f"{folder}/{name}", TABLE_SCHEMAS[name], take_new_lines
            )
        table = CsvTable(spark, f"{folder}/{name}", TABLE_SCHEMAS[name])
        if take_new_lines or not table.journal.numbers():
            table.load_from(files)
        return table.rows()

    sources = {"loans": loan_files, "institutions": institution_files}
    steps = {name: partial(load_table, files, name) for name, files in sources.items()}
    return Register(**run_together(spark, steps))


def _source_column_name(schema: StructType) -> str:
    name = "origin"
    while name in schema.names:
        name += "_"
    return name


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "double" if isinstance(data_type, DoubleType) else "string"
