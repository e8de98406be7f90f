"""Column expressions that parse, scale and round numbers. None of them raises on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's own cast also accepts "1d", "NaN" and "inf", so text is matched against these first.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Fast path for the common case: positive and too short to overflow, so a single cast is enough.
_PLAIN_NUMBER = r"^0*[1-9]\d{0,19}(?:\.\d*)?\z"


def matches_padded(text: Column, pattern: str, padding: str = r"\s") -> Column:
    """Return true if the text fully matches ``pattern``, ignoring surrounding ``padding``."""
    return text.rlike(rf"\A{padding}*{pattern}{padding}*\z")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column, padding: str = r"\s") -> Column:
    """Parse ASCII decimal text as a double; return null if it is invalid or not finite."""
    number = text.try_cast("double")
    is_decimal = matches_padded(text, DECIMAL_PATTERN, padding)
    return F.when(text.rlike(_PLAIN_NUMBER), number).when(is_decimal, finite(number))


def parse_positive(text: Column) -> Column:
    """Like ``parse_number``, but also return null for zero and negative values."""
    return F.when(
        text.rlike(_PLAIN_NUMBER) | (parse_number(text) > 0), text.try_cast("double")
    )


def is_unparsable(text: Column) -> Column:
    """Return true for non-null text that cannot be parsed as a number."""
    return text.isNotNull() & ~text.rlike(_PLAIN_NUMBER) & parse_number(text).isNull()


def fill_then_parse(text: Column) -> Column:
    """Parse text as a number, returning 0 for null input and null for non-numeric text."""
    return F.when(text.isNull(), 0.0).otherwise(parse_number(text))


def sum_or_zero(number: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def round_percent(percent: Column) -> Column:
    """Round to two decimals as NumPy does: scale, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the number's decimal representation and give different
    results near ties, so the output would not reconcile with results computed in pandas.
    """
    return F.rint(percent * 100) / 100


def in_thousands(number: Column) -> Column:
    """Divide the number by 1000, returning a double."""
    return number / 1000


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp the number to the range ``[lower, upper]``, preserving nulls."""
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)
