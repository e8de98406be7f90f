"""Build, profile and clean the joined loans table."""

from pyspark.sql import Column, DataFrame

from loanloom.jobs.steps import Tables, write_tables
from loanloom.quality.cleaning import clean_numeric_columns
from loanloom.quality.profile import describe_numeric_text_column, null_counts
from loanloom.register import Register
from loanloom.reports.sizes import size_edges, with_size_label
from loanloom.schema import TRACT_INCOME
from loanloom.sources.requests import JobRequest

CLEANED_LOANS = "cleaned_loans"


def working_table(register: Register, keep: Column | None = None) -> DataFrame:
    """Return the loans joined to their lenders, with a size label.

    ``keep`` filters the loans before the join. Size boundaries are still computed from all loans.
    """
    filtered = register if keep is None else register.where(keep)
    return with_size_label(filtered.joined(), size_edges(register))


def profile_and_clean(
    register: Register, output_dir: str, request: JobRequest | None = None
) -> DataFrame:
    """Write a profile of the raw joined loans and the cleaned table, and return the cleaned table.

    Pass the ``request`` the register was read for to reject existing tables built from other input.
    """
    request = request or JobRequest.of(
        register.loans.sparkSession, "profile_and_clean", inputs={}
    )
    return write_tables(request, output_dir, profile_and_clean_tables(register))[
        CLEANED_LOANS
    ]


def profile_and_clean_tables(register: Register) -> Tables:
    """Return builders for the cleaned table and for the profile of the raw values."""
    return {
        "tract_income_profile": lambda: describe_numeric_text_column(
            register, TRACT_INCOME
        ),
        "null_counts": lambda: null_counts(register),
        CLEANED_LOANS: lambda: clean_numeric_columns(register.joined()),
    }
