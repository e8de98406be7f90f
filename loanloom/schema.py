"""Column names, types and keys of the loan register."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

YEAR = "as_of_year"
RESPONDENT = "respondent_id"
AGENCY = "agency_code"
SEQUENCE = "sequence_number"
STATE = "state"
COUNTY = "county_name"
METRO = "msa_md_description"
PURPOSE = "loan_purpose_description"
CONFORMING_FLAG = "conventional_conforming_flag"
AMOUNT = "loan_amount_000"
CONFORMING_LIMIT = "conforming_limit_000"
INCOME = "applicant_income_000"
AREA_INCOME = "ffiec_median_family_income"
OWNER_UNITS = "number_of_owner_occupied_units"
TRACT_INCOME = "tract_to_msa_md_income_pct"
LENDER_NAME = "respondent_name_ts"
LENDER_ZIP = "respondent_zip_code"
UPDATE_ID = "update_id"
BATCH_DATE = "batch_date"
FILED_AT = "filed_at"

LOAN_SIZE = "loan_amount_size"
TOTAL_VOLUME = "total_loan_volume"
TOTAL_AMOUNT = "total_loan_amount"

# Respondent IDs are not unique across agencies, so both columns are needed to identify a lender.
LENDER_ID_COLUMNS = (RESPONDENT, AGENCY)
LENDER_KEY = (YEAR, *LENDER_ID_COLUMNS)
LOAN_KEY = (*LENDER_KEY, SEQUENCE)
# County names are not unique across states, so the market key includes the state.
MARKET_KEY = (YEAR, STATE, COUNTY)
# Sort order for versions of the same row; the highest value is the latest version.
VERSION = (FILED_AT, UPDATE_ID)
# Columns that an update record has in addition to those of its target table.
UPDATE_METADATA_COLUMNS = (UPDATE_ID, BATCH_DATE, FILED_AT)

# Numeric values that lenders file as free text. They are stored as raw strings and parsed on use.
NUMERIC_STRING_COLUMNS = (INCOME, AREA_INCOME, OWNER_UNITS, TRACT_INCOME)

CONFORMING = "Y"
PURCHASE = "Purchase"
REFINANCE = "Refinance"
PURPOSE_COLUMNS = {PURCHASE: "purchase", REFINANCE: "refinance"}
REPORT_YEARS = (2012, 2013, 2014)

# Labels of the ten loan amount deciles, lowest first.
SIZE_LABELS = (
    "Small",
    "Very_Low",
    "Low",
    "medium",
    "Average",
    "Above_Average",
    "High_1",
    "High_2",
    "High_3",
    "Very_High",
)


def _build_struct_type(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_LENDER_KEY_TYPES = {
    YEAR: IntegerType(),
    RESPONDENT: StringType(),
    AGENCY: IntegerType(),
}
_INSTITUTION_TYPES = {
    **_LENDER_KEY_TYPES,
    LENDER_NAME: StringType(),
    LENDER_ZIP: StringType(),
}
_LOAN_TYPES = {
    **_LENDER_KEY_TYPES,
    SEQUENCE: LongType(),
    **dict.fromkeys((STATE, COUNTY, METRO, PURPOSE, CONFORMING_FLAG), StringType()),
    AMOUNT: LongType(),
    CONFORMING_LIMIT: DoubleType(),
    **dict.fromkeys(NUMERIC_STRING_COLUMNS, StringType()),
}
_UPDATE_METADATA_TYPES = {
    UPDATE_ID: LongType(),
    BATCH_DATE: DateType(),
    FILED_AT: TimestampNTZType(),
}

LOANS_SCHEMA = _build_struct_type(_LOAN_TYPES)
INSTITUTIONS_SCHEMA = _build_struct_type(_INSTITUTION_TYPES)
LOAN_UPDATES_SCHEMA = _build_struct_type(_UPDATE_METADATA_TYPES | _LOAN_TYPES)
INSTITUTION_UPDATES_SCHEMA = _build_struct_type(
    _UPDATE_METADATA_TYPES | _INSTITUTION_TYPES
)
CSV_LINES_SCHEMA = _build_struct_type(
    {"file_name": StringType(), "line_no": LongType(), "line_text": StringType()}
)

TABLE_SCHEMAS = {
    "loans": LOANS_SCHEMA,
    "institutions": INSTITUTIONS_SCHEMA,
    "loan_updates": LOAN_UPDATES_SCHEMA,
    "institution_updates": INSTITUTION_UPDATES_SCHEMA,
    "loan_csv_lines": CSV_LINES_SCHEMA,
    "institution_csv_lines": CSV_LINES_SCHEMA,
}


def build_result_schema(columns: Sequence[str], extra_ddl: str = "") -> StructType:
    """Build a schema from known register ``columns``, followed by the fields in ``extra_ddl``."""
    column_types = _UPDATE_METADATA_TYPES | _LOAN_TYPES | _INSTITUTION_TYPES
    fields = [StructField(name, column_types[name]) for name in columns]
    return StructType([*fields, *(StructType.fromDDL(extra_ddl) if extra_ddl else [])])
