"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.quality``."""

from loanloom.plans.shared_sql import (
    CONFORMING,
    JOINED,
    LENDER_KEY,
    LOAN_KEY,
    MARKET_KEY,
    TOTALS,
    cells,
    iqr_fences,
    all_not_null,
    number,
    outside_fences,
    percent,
    same,
    trimmed,
)
from loanloom.schema import NUMERIC_STRING_COLUMNS

_LOCATION_COLUMNS = ("state", "county_name", "msa_md_description")
_PRODUCT_COLUMNS = ("loan_purpose_description", "conventional_conforming_flag")
_LOAN_TEXT_COLUMNS = (
    "respondent_id",
    *_LOCATION_COLUMNS,
    *_PRODUCT_COLUMNS,
    *NUMERIC_STRING_COLUMNS,
)
_JOINED_TEXT_COLUMNS = (
    *_LOAN_TEXT_COLUMNS,
    "respondent_name_ts",
    "respondent_zip_code",
)
_NUMERIC_COLUMNS = ("loan_amount_000", "conforming_limit_000", *NUMERIC_STRING_COLUMNS)
_MONITORED_COLUMNS = (
    "loan_amount_000",
    "respondent_name_ts",
    "applicant_income_000",
    "ffiec_median_family_income",
    "tract_to_msa_md_income_pct",
    "respondent_zip_code",
)

DESCRIBE_NUMERIC_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {number(f"{name}::VARCHAR")} AS x FROM loans)
    """ for name in _NUMERIC_COLUMNS)

DESCRIBE_TEXT_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
           count(*) AS unique_count, first(cell ORDER BY n DESC, cell) AS top_value,
           max(n) AS top_count
    FROM (SELECT {name} AS cell, count(*) AS n FROM {JOINED} WHERE {name} IS NOT NULL GROUP BY ALL)
    """ for name in _JOINED_TEXT_COLUMNS)

NULL_COUNTS = f"""
SELECT 'conforming_limit_000' AS column_name, count(*) AS null_count FROM {JOINED}
WHERE conforming_limit_000 IS NULL OR isnan(conforming_limit_000)
""" + " ".join(
    f"UNION ALL SELECT '{c}', count(*) - count({c}) FROM {JOINED}"
    for c in _MONITORED_COLUMNS
)

DISTINCT_VALUES = f"""
SELECT DISTINCT column_name, cell AS column_value
FROM ({cells("loans", ("as_of_year", *_LOCATION_COLUMNS, "loan_purpose_description"))})
"""

UNPARSABLE_ROWS = f"""
SELECT {LOAN_KEY}, column_name, cell AS raw_value
FROM ({cells("loans", NUMERIC_STRING_COLUMNS, LOAN_KEY)})
WHERE cell IS NOT NULL AND {number("cell")} IS NULL
"""

NA_TOKEN_ROWS = f"""
SELECT {LOAN_KEY}, column_name, cell AS raw_value
FROM ({cells(JOINED, ("respondent_name_ts", *NUMERIC_STRING_COLUMNS), LOAN_KEY)})
WHERE length({trimmed("cell")}) <= 3 AND regexp_matches(cell, '[Nn][Aa]')
"""

BLANK_TO_NULL = f"""
SELECT * REPLACE ({", ".join(f"if({trimmed(c)} = '', NULL, {c}) AS {c}" for c in _LOAN_TEXT_COLUMNS)})
FROM loans
"""

NORMALIZE_CODES = f"""
SELECT column_name, cell AS raw_value, upper({trimmed("cell")}) AS code,
       length({trimmed("cell")})::INT AS trimmed_length, count(*) AS row_count
FROM ({cells("loans", ("state", "county_name", *_PRODUCT_COLUMNS))}) WHERE cell IS NOT NULL GROUP BY ALL
"""

SPLIT_DELIMITED = f"""
SELECT {LENDER_KEY}, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
FROM (SELECT *, string_split(respondent_name_ts, ',') AS pieces FROM institutions)
"""

DUPLICATE_LOAN_KEYS = f"""
SELECT {LOAN_KEY}, count(*) AS row_count FROM loans GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_INSTITUTION_KEYS = f"""
SELECT {LENDER_KEY}, count(*) AS row_count FROM institutions GROUP BY ALL HAVING count(*) > 1
"""

LENDER_JOIN_AUDIT = f"""
WITH counts AS (
    SELECT k.*, (SELECT count(*) FROM loans l WHERE {same("l", "k", LENDER_KEY)}) AS loan_rows,
           (SELECT count(*) FROM institutions i WHERE {same("i", "k", LENDER_KEY)})
               AS institution_rows
    FROM (SELECT {LENDER_KEY} FROM loans UNION SELECT {LENDER_KEY} FROM institutions) k)
SELECT *, CASE WHEN institution_rows = 0 THEN 'no_lender' WHEN loan_rows = 0 THEN 'no_loans'
               WHEN institution_rows > 1 THEN 'multiplied' END AS finding,
       if(finding = 'multiplied', loan_rows * (institution_rows - 1), 0) AS extra_rows
FROM counts WHERE finding IS NOT NULL
"""

LENDER_QUALITY_SCORECARD = f"""
WITH flaws AS (
    SELECT {LENDER_KEY}, loan_amount_000 IS NULL AS missing,
           applicant_income_000 IS NOT NULL AND {number("applicant_income_000")} IS NULL AS junk,
           count(*) OVER (PARTITION BY {LOAN_KEY}) > 1 AS repeated,
           {outside_fences("loan_amount_000")} AS outlying
    FROM loans, (SELECT {iqr_fences("loan_amount_000")} FROM loans))
SELECT {LENDER_KEY}, count(*) AS loan_rows, count(*) FILTER (missing) AS missing_amounts,
       count(*) FILTER (junk) AS unparsable_incomes, count(*) FILTER (repeated) AS duplicate_rows,
       count(*) FILTER (outlying) AS amount_outliers,
       count(*) FILTER (missing OR junk OR repeated OR outlying) AS flawed_rows,
       flawed_rows / loan_rows AS flawed_fraction
FROM flaws GROUP BY {LENDER_KEY}
"""

CONFORMING_LIMIT_AUDIT = f"""
SELECT {MARKET_KEY}, count(*) AS conforming_loans, count(*) FILTER (unchecked) AS unchecked_loans,
       count(*) FILTER (exceeds) AS over_limit_loans,
       coalesce(sum(loan_amount_000) FILTER (exceeds), 0)::BIGINT AS over_limit_amount
FROM (SELECT *, loan_amount_000 IS NULL OR coalesce(isnan(conforming_limit_000), true) AS unchecked,
             NOT unchecked AND loan_amount_000 > conforming_limit_000 AS exceeds
      FROM loans WHERE {CONFORMING} AND {all_not_null(MARKET_KEY)})
GROUP BY ALL
"""

REPORT_COVERAGE = f"""
SELECT *, {percent("total_loan_volume", "sum(total_loan_volume) OVER (PARTITION BY as_of_year)")}
              AS percent
FROM (SELECT as_of_year,
             CASE WHEN upper({trimmed("conventional_conforming_flag")}) IS DISTINCT FROM 'Y'
                      THEN 'not_conforming'
                  WHEN NOT {CONFORMING} THEN 'misspelt_flag'
                  WHEN as_of_year IS NULL THEN 'no_year'
                  WHEN state IS NULL THEN 'no_state'
                  WHEN state <> upper({trimmed("state")}) THEN 'misspelt_state'
                  WHEN respondent_name_ts IS NULL THEN 'no_lender_name'
                  ELSE 'reported' END AS coverage,
             {TOTALS}
      FROM {JOINED} GROUP BY ALL)
"""

COUNTY_AREA_CONFLICTS = f"""
WITH readable AS (
    SELECT {MARKET_KEY},
           if({trimmed("msa_md_description")} <> '', msa_md_description, NULL) msa_md_description,
           replace(try_cast({number("ffiec_median_family_income")} AS DECIMAL(18, 2))::VARCHAR,
                   '.00', '') AS ffiec_median_family_income
    FROM loans)
SELECT {MARKET_KEY}, column_name, sum(n)::BIGINT AS value_count, count(*) AS unique_count,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM (SELECT *, count(*) AS n
      FROM ({cells("readable", ("msa_md_description", "ffiec_median_family_income"), MARKET_KEY)})
      WHERE {all_not_null(f"{MARKET_KEY}, cell")} GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""
