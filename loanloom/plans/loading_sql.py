"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.loading``.

Queries for jobs that list output directories omit the ``path`` column.
"""

from loanloom.plans import lenders_sql, market_sql, outliers_sql, quality_sql
from loanloom.plans.shared_sql import (
    AMOUNT_SUM,
    CONFORMING,
    FINITE_LIMIT,
    INSTITUTION_COLUMNS,
    JOINED,
    LOAN_COLUMNS,
    PREPARED,
    csv_fields,
    csv_records,
    number,
)
from loanloom.schema import INSTITUTIONS_SCHEMA, LOANS_SCHEMA


def _fill_and_parse_sql(column: str) -> str:
    return f"if({column} IS NULL, 0, {number(column)}) AS {column}"


INGEST_LOANS_CSV = csv_records("loan_csv_lines", LOANS_SCHEMA)
INGEST_INSTITUTIONS_CSV = csv_records("institution_csv_lines", INSTITUTIONS_SCHEMA)

_CSV_SOURCE_CTES = f"""
WITH loans AS (SELECT {LOAN_COLUMNS} FROM ({INGEST_LOANS_CSV}) WHERE NOT rejected),
institutions AS (SELECT {INSTITUTION_COLUMNS} FROM ({INGEST_INSTITUTIONS_CSV}) WHERE NOT rejected)
"""

INFER_CSV_SCHEMA = f"""
WITH kinds AS (
    SELECT {LOANS_SCHEMA.names}[place] AS column_name, fields[place] AS cell,
           CASE WHEN line_no IS NULL THEN NULL WHEN cell IS NULL THEN 'missing'
                WHEN {number("cell")} IS NULL THEN 'text'
                WHEN regexp_matches(cell, '[.eE]') THEN 'decimal' ELSE 'integer' END AS kind
    FROM range(1, 16) places(place) LEFT JOIN {csv_fields("loan_csv_lines", 15)} ON NOT rejected)
SELECT column_name,
       CASE WHEN bool_or(kind = 'text') THEN 'string'
            WHEN bool_or(kind = 'integer') AND NOT bool_or(kind = 'decimal') THEN 'integer'
            ELSE 'double' END AS inferred_type,
       count(*) FILTER (kind = 'missing') AS missing_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'text') AS text_count
FROM kinds GROUP BY column_name
"""

ENRICH_LOANS = f"SELECT * FROM {JOINED}"

PREPARE_LOANS = f"SELECT * FROM {PREPARED}"

PROFILE_AND_CLEAN_LOANS = f"""
SELECT * REPLACE (
    {_fill_and_parse_sql("applicant_income_000")},
    coalesce({number("ffiec_median_family_income")}, 0) AS ffiec_median_family_income,
    {_fill_and_parse_sql("number_of_owner_occupied_units")},
    {_fill_and_parse_sql("tract_to_msa_md_income_pct")})
FROM {JOINED}
"""

CSV_TO_JSON_EXPORT = (
    f"{_CSV_SOURCE_CTES} FROM {PREPARED} WHERE {CONFORMING} AND state IS NOT NULL"
)

JSON_EXPORT_BY_STATE = f"""
SELECT state, count(*) FILTER ({CONFORMING}) AS row_count
FROM {JOINED} WHERE state IS NOT NULL GROUP BY state
"""

JSON_EXPORT_SELECTED_STATES = f"""
SELECT * REPLACE ({FINITE_LIMIT} AS conforming_limit_000)
FROM {PREPARED} WHERE state IN ('VA', 'MD', 'ZZ')
"""

JSON_EXPORT_BY_PRODUCT = f"""
SELECT state, loan_purpose_description, coalesce({CONFORMING}, false) AS conforming,
       count(*) AS row_count, {AMOUNT_SUM} AS total_loan_amount
FROM {JOINED} WHERE state IS NOT NULL GROUP BY ALL
"""

SORTED_YEAR_EXTRACT = """
SELECT row_number() OVER (ORDER BY loan_amount_000 DESC NULLS LAST, state, county_name,
                                   respondent_id, agency_code, sequence_number) AS sort_position,
       state, county_name AS county, respondent_id AS lender_id, agency_code, sequence_number,
       loan_amount_000, loan_amount_000 / 1000 AS amount_millions
FROM loans WHERE as_of_year = 2014
"""

# The query for each output of the full analysis, run against the parsed CSV rows.
ANALYSIS_RESULTS = {
    name: f"{_CSV_SOURCE_CTES} FROM ({query})"
    for name, query in {
        "prepare_loans": PREPARE_LOANS,
        "json_export_by_state": JSON_EXPORT_BY_STATE,
        "null_counts": quality_sql.NULL_COUNTS,
        "profile_and_clean_loans": PROFILE_AND_CLEAN_LOANS,
        "loan_volume_trend": market_sql.LOAN_VOLUME_TREND,
        "loan_volume_share": market_sql.LOAN_VOLUME_SHARE,
        "loan_amount_trend": market_sql.LOAN_AMOUNT_TREND,
        "loan_amount_share": market_sql.LOAN_AMOUNT_SHARE,
        "top_lenders_by_year": lenders_sql.TOP_LENDERS_BY_YEAR,
        "top_lenders_by_purpose": lenders_sql.TOP_LENDERS_BY_PURPOSE,
        "purpose_mix": market_sql.PURPOSE_MIX,
        "county_market_metrics": market_sql.COUNTY_MARKET_METRICS,
        "metro_market_metrics": market_sql.METRO_MARKET_METRICS,
        "purpose_market_metrics": market_sql.PURPOSE_MARKET_METRICS,
        "purpose_volume_by_year": market_sql.PURPOSE_VOLUME_BY_YEAR,
        "iqr_outliers": outliers_sql.IQR_OUTLIERS,
        "mad_replace_outliers": outliers_sql.MAD_REPLACE_OUTLIERS,
        "zscore_outliers": outliers_sql.ZSCORE_OUTLIERS,
        "duplicate_loan_keys": quality_sql.DUPLICATE_LOAN_KEYS,
        "duplicate_institution_keys": quality_sql.DUPLICATE_INSTITUTION_KEYS,
    }.items()
}

FULL_ANALYSIS_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for name, query in ANALYSIS_RESULTS.items()
)
