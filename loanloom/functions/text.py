"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column) -> Column:
    """Trim ASCII whitespace from both ends. Other Unicode whitespace is preserved."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def null_if_blank(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values unchanged."""
    starts_with_non_space = text >= "!"
    return F.when(starts_with_non_space | (trim_whitespace(text) != ""), text)


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a code or name."""
    return F.upper(trim_whitespace(text))


def is_na_marker(text: Column) -> Column:
    """Return true for short "not available" markers such as ``NA``, `` na `` or ``NaN``."""
    return (F.length(trim_whitespace(text)) <= 3) & text.rlike("(?i)NA")


def split_commas(text: Column) -> Column:
    """Split on commas without trimming or dropping empty elements."""
    return F.split(text, ",")
