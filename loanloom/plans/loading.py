"""Jobs that load, prepare and export the loan register."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.jobs import export, prepare
from loanloom.jobs.analysis import run_analysis
from loanloom.jobs.ingest import CsvTable, HeaderCsvTable, load_by_header, load_register
from loanloom.jobs.steps import run_together
from loanloom.register import (
    MAIN_STATES,
    REGISTER_TABLES,
    Register,
    StateFilter,
    in_states,
    is_conforming,
)
from loanloom.reports.sizes import largest_first
from loanloom.schema import INSTITUTIONS_SCHEMA, LENDER_KEY, LOAN_KEY, LOANS_SCHEMA
from loanloom.sources.csv_files import infer_types, read_lines
from loanloom.sources.json_files import json_record
from loanloom.sources.requests import JobRequest
from loanloom.sources.tables import resolve_csv_source, read_table
from loanloom.workspace import resolve_output_dir

# Columns whose types must not be inferred: keys, the loan amount, and codes with leading zeros.
DECLARED_TYPES = (
    "as_of_year int, respondent_id string, agency_code int, sequence_number long, "
    "loan_amount_000 long, respondent_zip_code string"
)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: StateFilter = MAIN_STATES,
) -> DataFrame:
    """Run the full analysis pipeline on both CSV sources and list the outputs written."""
    return run_analysis(
        spark, *_csv_sources(spark, data_dir), resolve_output_dir(spark, output), states
    )


def ingest_loans_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load the loan CSV files into a typed table, quarantining malformed lines."""
    return _ingest_csv(
        spark,
        resolve_csv_source(spark, data_dir, "loan"),
        output,
        LOANS_SCHEMA,
        by_header,
    )


def ingest_institutions_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load the institution CSV files into a typed table, quarantining malformed lines."""
    files = resolve_csv_source(spark, data_dir, "institution")
    return _ingest_csv(spark, files, output, INSTITUTIONS_SCHEMA, by_header)


def ingest_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    declared: str = DECLARED_TYPES,
) -> DataFrame:
    """Load loan and institution CSVs with varying schemas by header, returning one row per cell."""
    output_dir = resolve_output_dir(spark, output)
    declared_schema = StructType.fromDDL(declared)

    def load_source(source: str, files: str) -> DataFrame:
        table = HeaderCsvTable(
            spark, f"{output_dir}/{source}", declared_schema, required=LENDER_KEY
        )
        table.load_from(files)
        return table.cells().select(F.lit(source).alias("source"), "*")

    sources = zip(("loans", "institutions"), _csv_sources(spark, data_dir))
    cell_dfs = run_together(
        spark, {name: partial(load_source, name, files) for name, files in sources}
    )
    return cell_dfs["loans"].union(cell_dfs["institutions"])


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each loan CSV column and count its values by type."""
    return infer_types(
        read_lines(spark, resolve_csv_source(spark, data_dir, "loan")), LOANS_SCHEMA
    )


def enrich_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loans to their lenders for ad hoc analysis, without writing a table."""
    return Register.read(spark, data_dir, further_columns=True).joined()


def json_records(
    spark: SparkSession, data_dir: str, states: StateFilter = None
) -> DataFrame:
    """Return the key and JSON payload of each conforming loan, ready for a message queue."""
    register = Register.read(spark, data_dir, further_columns=True)
    loans = prepare.working_table(register, keep=is_conforming() & in_states(states))
    return loans.select(*LOAN_KEY, json_record(loans).alias("record"))


def prepare_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the working table: loans joined to their lenders and labelled by size."""
    register = Register.read(spark, data_dir, further_columns=True)
    path = f"{resolve_output_dir(spark, output)}/working_table"
    request = JobRequest.over_tables(spark, "prepare_loans", data_dir, *REGISTER_TABLES)
    return request.table(path, lambda: prepare.working_table(register))


def profile_and_clean_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the joined loans, parse their numeric string columns and write the result."""
    register = Register.read(spark, data_dir, further_columns=True)
    request = JobRequest.over_tables(
        spark, "profile_and_clean_loans", data_dir, *REGISTER_TABLES
    )
    return prepare.profile_and_clean(
        register, resolve_output_dir(spark, output), request
    )


def csv_to_json_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Ingest the raw CSVs, export conforming loans as JSON by state and read the records back."""
    output_dir = resolve_output_dir(spark, output)
    register = load_register(
        spark, *_csv_sources(spark, data_dir), output_dir, by_header
    )
    return export.export_by_state(
        register, f"{output_dir}/export", conforming=True
    ).records()


def json_export_by_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: StateFilter = None,
) -> DataFrame:
    """Export conforming loans as JSON partitioned by state, and return the manifest."""
    register = Register.read(spark, data_dir, further_columns=True)
    export_run = export.export_by_state(
        register, resolve_output_dir(spark, output), states, conforming=True
    )
    return export_run.manifest()


def json_export_selected_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: StateFilter = " va, md ,zz,VA",
    conforming: bool = False,
) -> DataFrame:
    """Normalise the given state codes, export their loans as JSON and read the records back."""
    register = Register.read(spark, data_dir, further_columns=True)
    export_run = export.export_by_state(
        register, resolve_output_dir(spark, output), states, conforming
    )
    return export_run.records()


def json_export_by_product(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: StateFilter = None,
) -> DataFrame:
    """Export loans as JSON partitioned by state and product segment, and return the manifest."""
    register = Register.read(spark, data_dir, further_columns=True)
    return export.export_by_product(
        register, resolve_output_dir(spark, output), states
    ).manifest()


def sorted_year_extract(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2014
) -> DataFrame:
    """Write selected columns of one year's loans, with row numbers by descending amount."""
    loans = read_table(spark, data_dir, "loans")
    path = f"{resolve_output_dir(spark, output)}/extract_{year}"
    request = JobRequest.over_tables(
        spark, "sorted_year_extract", data_dir, "loans", year=year
    )
    return request.table(path, lambda: largest_first(loans, year))


def _ingest_csv(
    spark: SparkSession,
    files: str,
    output: str | None,
    schema: StructType,
    by_header: bool,
) -> DataFrame:
    """Ingest CSVs and return all lines with source metadata, or only valid rows if ``by_header``."""
    if by_header:
        return load_by_header(spark, files, resolve_output_dir(spark, output), schema)
    table = CsvTable(spark, resolve_output_dir(spark, output), schema)
    table.load_from(files)
    return table.records()


def _csv_sources(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return resolve_csv_source(spark, data_dir, "loan"), resolve_csv_source(
        spark, data_dir, "institution"
    )
