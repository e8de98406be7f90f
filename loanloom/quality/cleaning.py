"""Cleaning rules for the string columns in lender filings, and reports of the affected values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import fill_then_parse, is_unparsable
from loanloom.functions.text import (
    is_na_marker,
    normalize_code,
    null_if_blank,
    split_commas,
    trim_whitespace,
)
from loanloom.operators.describe import text_value_counts
from loanloom.operators.distribution import VALUE, WEIGHT
from loanloom.operators.joins import Lookup
from loanloom.operators.reshape import COLUMN_NAME, unpivot_columns
from loanloom.register import JOINED_ROW_COUNT, Register
from loanloom.schema import (
    AREA_INCOME,
    COUNTY,
    CONFORMING_FLAG,
    LENDER_KEY,
    LENDER_NAME,
    LOAN_KEY,
    PURPOSE,
    STATE,
    NUMERIC_STRING_COLUMNS,
)

CODE_COLUMNS = (STATE, CONFORMING_FLAG, PURPOSE, COUNTY)


def clean_numeric_columns(loans: DataFrame) -> DataFrame:
    """Parse the four numeric string columns as doubles: missing becomes 0, unparsable becomes null.

    Area median income is never left null; its unparsable values also become 0.
    """
    cleaned = {name: fill_then_parse(F.col(name)) for name in NUMERIC_STRING_COLUMNS}
    cleaned[AREA_INCOME] = F.coalesce(cleaned[AREA_INCOME], F.lit(0.0))
    return loans.withColumns(cleaned)


def blanks_to_nulls(df: DataFrame) -> DataFrame:
    """Replace empty and whitespace-only values with null in every string column."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns(
        {name: null_if_blank(F.col(f"`{name}`")) for name in string_columns}
    )


def find_unparsable_values(loans: DataFrame) -> DataFrame:
    """Return the loan key, column and raw value wherever ``clean_numeric_columns`` cannot parse."""
    return _find_matching_cells(loans, NUMERIC_STRING_COLUMNS, is_unparsable)


def find_na_markers(register: Register) -> DataFrame:
    """Return the loan key, column and raw value of each NA marker in lender names or numeric text.

    Each marker appears once per joined row, but only rows with markers are joined, not all loans.
    """
    numeric_markers = _find_matching_cells(
        register.loans, NUMERIC_STRING_COLUMNS, is_na_marker
    )
    weighted = register.with_loans(numeric_markers).weighted_loans(
        *numeric_markers.columns
    )
    copy_index = F.explode(F.sequence(F.lit(1), JOINED_ROW_COUNT))
    exploded_markers = weighted.select(*numeric_markers.columns, copy_index).select(
        numeric_markers.columns
    )

    na_name_lenders = register.institutions.where(is_na_marker(F.col(LENDER_NAME)))
    name_markers = na_name_lenders.select(
        *LENDER_KEY, F.lit(LENDER_NAME).alias(COLUMN_NAME), LENDER_NAME
    )
    return exploded_markers.union(
        Lookup(name_markers, LENDER_KEY).matching(register.loans.select(*LOAN_KEY))
    )


def count_code_variants(
    loans: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Return each distinct raw value in the code columns with its normalized code and row count."""
    raw = F.col(VALUE)
    return text_value_counts(loans, columns).select(
        COLUMN_NAME,
        raw.alias("raw_value"),
        normalize_code(raw).alias("code"),
        F.length(trim_whitespace(raw)).alias("trimmed_length"),
        F.col(WEIGHT).alias("row_count"),
    )


def split_lender_names(institutions: DataFrame) -> DataFrame:
    """Explode each lender name into its comma-separated pieces, numbered from 1."""
    pieces = F.posexplode(split_commas(F.col(LENDER_NAME))).alias("piece_no", "piece")
    return institutions.select(*LENDER_KEY, pieces).withColumn(
        "piece_no", F.col("piece_no") + 1
    )


def _find_matching_cells(
    loans: DataFrame, columns: Sequence[str], predicate: Callable[[Column], Column]
) -> DataFrame:
    return unpivot_columns(loans, columns, "raw_value", LOAN_KEY).where(
        predicate(F.col("raw_value"))
    )
