"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.outliers``."""

from loanloom.plans.shared_sql import (
    LOAN_COLUMNS,
    LOAN_KEY,
    MARKET_KEY,
    cells,
    iqr_fences,
    flagged,
    all_not_null,
    number,
    outside_fences,
)
from loanloom.quality.profile import NUMERIC_COLUMNS

_INCOMES = f"(SELECT {LOAN_KEY}, {number('applicant_income_000')} AS income FROM loans)"
_AMOUNT_AND_INCOME_VALUES = f"""(
SELECT column_name, {number("cell")} AS x
FROM ({cells("loans", ("loan_amount_000", "applicant_income_000"))}) WHERE x IS NOT NULL)"""
_ALL_NUMERIC_VALUES = f"""(
SELECT {LOAN_KEY}, column_name, {number("cell")} AS x
FROM ({cells("loans", NUMERIC_COLUMNS, LOAN_KEY)}) WHERE x IS NOT NULL)"""

IQR_OUTLIERS = f"""
SELECT * FROM loans, (SELECT {iqr_fences("loan_amount_000")} FROM loans)
WHERE {outside_fences("loan_amount_000")}
"""

MAD_REPLACE_OUTLIERS = f"""
SELECT {LOAN_COLUMNS}, if(mad_outlier, middle, loan_amount_000) AS repaired_amount,
       mad_outlier AS replaced
FROM ({flagged("loans", "loan_amount_000")})
"""

ZSCORE_OUTLIERS = """
SELECT loans.*, (loan_amount_000 - average) / spread AS z_score
FROM loans,
     (SELECT avg(loan_amount_000) AS average, stddev_pop(loan_amount_000) AS spread FROM loans)
WHERE abs(loan_amount_000 - average) > 1.96 * spread
"""

COUNTY_IQR_OUTLIERS = f"""
SELECT {LOAN_KEY}, state, county_name, loan_amount_000,
       {iqr_fences("loan_amount_000", f"OVER (PARTITION BY {MARKET_KEY})")}
FROM loans WHERE {all_not_null(MARKET_KEY)} QUALIFY {outside_fences("loan_amount_000")}
"""

LENDER_INCOME_REPAIR = f"""
SELECT {LOAN_KEY}, income, if(mad_outlier, middle, income) AS repaired_income,
       mad_outlier AS replaced
FROM ({flagged(_INCOMES, "income", "PARTITION BY respondent_id, agency_code")})
"""

OUTLIER_RULE_COMPARISON = f"""
SELECT column_name, iqr_outlier, mad_outlier, zscore_outlier, count(*) AS value_count,
       min(x) AS min_value, max(x) AS max_value
FROM ({flagged(_AMOUNT_AND_INCOME_VALUES, "x", "PARTITION BY column_name")}) GROUP BY ALL
"""

SCREEN_COLUMNS_FOR_OUTLIERS = f"""
SELECT {LOAN_KEY}, column_name, x AS value, iqr_outlier, mad_outlier, zscore_outlier,
       if(mad_outlier, middle, x) AS repaired_value
FROM ({flagged(_ALL_NUMERIC_VALUES, "x", "PARTITION BY column_name")})
WHERE iqr_outlier OR mad_outlier OR zscore_outlier
"""

ITERATIVE_ZSCORE_TRIM = """
WITH RECURSIVE amounts AS (
    SELECT state, loan_amount_000 AS x FROM loans WHERE state IS NOT NULL AND x IS NOT NULL),
trims AS (
    SELECT state, 0 AS rounds, count(*) AS kept_count, 0::BIGINT AS removed_count,
           min(x) AS min_kept, max(x) AS max_kept, avg(x) AS mean, stddev_pop(x) AS std
    FROM amounts GROUP BY state
    UNION ALL
    SELECT state, rounds + 1, count(*), removed_count + kept_count - count(*),
           min(x), max(x), avg(x), stddev_pop(x)
    FROM trims JOIN amounts USING (state)
    WHERE x BETWEEN min_kept AND max_kept AND abs(x - mean) <= 1.96 * std
    GROUP BY state, rounds, kept_count, removed_count HAVING count(*) < kept_count)
FROM trims QUALIFY rounds = max(rounds) OVER (PARTITION BY state)
"""
