"""DuckDB SQL fragments shared by the queries in this package."""

from pyspark.sql.types import StructType

from loanloom.schema import INSTITUTIONS_SCHEMA, LOANS_SCHEMA, SIZE_LABELS
from loanloom.sources.csv_files import NULL_TOKENS

LENDER_KEY = "as_of_year, respondent_id, agency_code"
LOAN_KEY = f"{LENDER_KEY}, sequence_number"
MARKET_KEY = "as_of_year, state, county_name"
LOAN_COLUMNS = ", ".join(LOANS_SCHEMA.names)
INSTITUTION_COLUMNS = ", ".join(INSTITUTIONS_SCHEMA.names)
CONFORMING = "conventional_conforming_flag = 'Y'"
AMOUNT_SUM = "coalesce(sum(loan_amount_000), 0)::BIGINT"
TOTALS = f"count(*) AS total_loan_volume, {AMOUNT_SUM} AS total_loan_amount"
NEWEST_FIRST = "filed_at DESC NULLS LAST, update_id DESC"
FINITE_LIMIT = "if(isfinite(conforming_limit_000), conforming_limit_000, NULL)"


def all_not_null(columns: str) -> str:
    """Build a predicate that is true when all of the comma-separated columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two tables on the comma-separated columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def trimmed(expr: str) -> str:
    """Build an expression that strips leading and trailing ASCII whitespace."""
    return rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def number(expr: str, padding: str = r" \t-\r") -> str:
    """Build an expression that parses ASCII decimal text as a finite double, or yields null."""
    decimal_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    padded_pattern = f"^[{padding}]*({decimal_pattern})[{padding}]*$"
    parsed = f"try_cast(regexp_extract({expr}, '{padded_pattern}', 1) AS DOUBLE)"
    return f"if(isfinite({parsed}), {parsed}, NULL)"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half to even at two decimal places."""
    return f"round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 100 * 100, 0) / 100"


def cells(table: str, columns: tuple[str, ...], id_columns: str = "") -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and a string ``cell`` value."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS cell, {id_columns} FROM {table}"
        for name in columns
    )


def iqr_fences(value: str, over: str = "") -> str:
    """Build the IQR fences as aggregates, or as window functions if given an ``OVER`` clause."""
    p25, p75 = (f"quantile_cont({value}, {q}) {over}" for q in (0.25, 0.75))
    margin = f"1.5 * ({p75} - {p25})"
    return f"{p25} - {margin} AS lower_fence, {p75} + {margin} AS upper_fence"


def outside_fences(value: str) -> str:
    """Build a predicate that is true when the value is at or beyond the IQR fences."""
    return f"coalesce({value} <= lower_fence OR {value} >= upper_fence, false)"


def flagged(table: str, value: str, partition: str = "") -> str:
    """Build a query that adds the median (``middle``) and IQR, MAD and z-score outlier flags."""
    over = f"OVER ({partition})"
    return f"""
    SELECT *, {outside_fences(value)} AS iqr_outlier,
           coalesce(mad > 0 AND abs({value} - middle) > 3 * mad, false) AS mad_outlier,
           coalesce(abs({value} - average) > 1.96 * spread, false) AS zscore_outlier
    FROM (SELECT *, median(abs({value} - middle)) {over} AS mad
          FROM (SELECT *, {iqr_fences(value, over)}, median({value}) {over} AS middle,
                       avg({value}) {over} AS average, stddev_pop({value}) {over} AS spread
                FROM {table}))
    """


def join_lenders(loans: str) -> str:
    """Build a subquery that left-joins loans to institutions for the lender name and ZIP code."""
    return f"""(
    SELECT l.*, i.respondent_name_ts, i.respondent_zip_code
    FROM {loans} l LEFT JOIN institutions i ON {same("l", "i", LENDER_KEY)})"""


JOINED = join_lenders("loans")

# Single-row subquery holding a list of the 11 decile edges of the joined loans' amounts.
DECILE_EDGES = f"""(
SELECT list_transform(range(11), lambda i:
           amounts[(n - 1) * i // 10 + 1]
           + (amounts[((n - 1) * i + 9) // 10 + 1] - amounts[(n - 1) * i // 10 + 1])
           * ((n - 1) * i % 10) / 10) AS edges
FROM (SELECT list_sort(list(loan_amount_000::DOUBLE)) AS amounts, count(loan_amount_000) AS n
      FROM {JOINED}))"""

DECILE = (
    "(1 + "
    + " + ".join(f"(edges[{i}] < loan_amount_000)::INT" for i in range(2, 11))
    + ")"
)
PREPARED = f"""(
SELECT j.*, {list(SIZE_LABELS)}[{DECILE}] AS loan_amount_size FROM {JOINED} j, {DECILE_EDGES})"""


def csv_fields(lines: str, num_columns: int) -> str:
    """Build a subquery that splits CSV lines into a ``fields`` list, with a ``rejected`` flag.

    Header and blank lines are skipped.
    """
    field_pattern = ' *("(?:[^"]|"")*"|[^,"]*),'
    return f"""(
    SELECT file_name, line_no, rejected,
           if(rejected, NULL, [if(f IN {NULL_TOKENS}, NULL, f) FOR f IN unquoted]) AS fields
    FROM (SELECT *, len(raw) > {num_columns} OR NOT regexp_full_match(closed, '(?:{field_pattern})+') AS rejected,
                 [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS unquoted
          FROM (SELECT *, line_text || ',' AS closed,
                       regexp_extract_all(closed, '{field_pattern}', 1) AS raw
                FROM {lines} WHERE line_no > 1 AND replace(line_text, ' ', '') <> '')))"""


def csv_records(lines: str, schema: StructType) -> str:
    """Build a query that parses CSV lines into the schema's columns, with a ``rejected`` flag.

    Header and blank lines are skipped.
    """

    def cast_field(expr: str, dtype: str) -> str:
        if dtype in ("int", "bigint"):
            return (
                f"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1) AS {dtype})"
            )
        return number(expr, padding=" ") if dtype == "double" else expr

    columns = ", ".join(
        f"{cast_field(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    return f"SELECT file_name, line_no, rejected, {columns} FROM {csv_fields(lines, len(schema))}"
