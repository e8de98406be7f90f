"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.lenders``."""

from loanloom.plans.shared_sql import (
    AMOUNT_SUM,
    CONFORMING,
    JOINED,
    LENDER_KEY,
    MARKET_KEY,
    all_not_null,
)


def _top_lender_counts_sql(pivot_column: str, order_by: str) -> str:
    return f"""(
    WITH counts AS (
        SELECT state, respondent_name_ts, {pivot_column}, count(*) AS n FROM {JOINED}
        WHERE {CONFORMING} AND {all_not_null(f"state, respondent_name_ts, {pivot_column}")} GROUP BY ALL),
    cut AS (FROM counts QUALIFY row_number() OVER (PARTITION BY state ORDER BY {order_by}) <= 10)
    FROM counts SEMI JOIN cut USING (state, respondent_name_ts))"""


_COUNTS_BY_YEAR = _top_lender_counts_sql(
    "as_of_year", "as_of_year DESC, n DESC, respondent_name_ts"
)
_COUNTS_BY_PURPOSE = _top_lender_counts_sql(
    "loan_purpose_description", "n DESC, respondent_name_ts, loan_purpose_description"
)

TOP_LENDERS_BY_YEAR = f"""
SELECT state, respondent_name_ts,
       max(n) FILTER (as_of_year = 2012) AS loans_2012,
       max(n) FILTER (as_of_year = 2013) AS loans_2013,
       max(n) FILTER (as_of_year = 2014) AS loans_2014
FROM {_COUNTS_BY_YEAR} GROUP BY ALL
"""

TOP_LENDERS_BY_PURPOSE = f"""
SELECT state, respondent_name_ts,
       max(n) FILTER (loan_purpose_description = 'Purchase') AS purchase,
       max(n) FILTER (loan_purpose_description = 'Refinance') AS refinance,
       count(*) OVER (PARTITION BY state) AS state_lenders
FROM {_COUNTS_BY_PURPOSE} GROUP BY state, respondent_name_ts
"""

STACK_OFFSETS = f"""
SELECT state, respondent_name_ts, y::INT AS as_of_year,
       nullif(count(*) FILTER (j.as_of_year = y), 0) AS loan_count,
       count(*) FILTER (j.as_of_year < y) AS stack_offset
FROM {JOINED} j, range(2012, 2015) years(y)
WHERE {CONFORMING} AND j.as_of_year BETWEEN 2012 AND 2014 AND {all_not_null("state, respondent_name_ts")}
GROUP BY state, respondent_name_ts, y
"""

COUNTY_TOP_LENDERS = f"""
SELECT {MARKET_KEY},
       row_number() OVER (PARTITION BY {MARKET_KEY} ORDER BY loan_count DESC, respondent_name_ts)::INT
           AS lender_rank,
       respondent_name_ts, loan_count, total_loan_amount,
       loan_count / sum(loan_count) OVER (PARTITION BY {MARKET_KEY}) * 100 AS volume_percent
FROM (SELECT {MARKET_KEY}, respondent_name_ts, count(*) AS loan_count, {AMOUNT_SUM} AS total_loan_amount
      FROM {JOINED} WHERE {CONFORMING} AND {all_not_null(f"{MARKET_KEY}, respondent_name_ts")} GROUP BY ALL)
QUALIFY lender_rank <= 10
"""

COUNTY_LENDER_CONCENTRATION = f"""
WITH shares AS (
    SELECT {MARKET_KEY}, count(*) AS n, n / sum(n) OVER (PARTITION BY {MARKET_KEY}) * 100 AS share,
           row_number() OVER (PARTITION BY {MARKET_KEY} ORDER BY n DESC) AS place
    FROM loans WHERE {CONFORMING} AND {all_not_null(f"{MARKET_KEY}, respondent_id, agency_code")}
    GROUP BY {MARKET_KEY}, respondent_id, agency_code)
SELECT {MARKET_KEY}, sum(n)::BIGINT AS total_loan_volume, count(*) AS lender_count,
       sum(share * share) AS concentration, sum(share) FILTER (place <= 10) AS top_ten_percent
FROM shares GROUP BY ALL
"""

APPROX_HEAVY_LENDERS = f"""
SELECT state, respondent_id, agency_code,
       (sum(count(*)) OVER (PARTITION BY state))::BIGINT AS state_loans, count(*) AS loan_estimate
FROM loans WHERE {CONFORMING} AND {all_not_null("state, respondent_id, agency_code")}
GROUP BY state, respondent_id, agency_code QUALIFY loan_estimate * 100 >= state_loans
"""

LENDER_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT state, {LENDER_KEY}, count(*) AS n,
           row_number() OVER (PARTITION BY state, as_of_year
                              ORDER BY n DESC, respondent_id, agency_code) AS place
    FROM loans WHERE {CONFORMING} AND {all_not_null("state, respondent_id, agency_code")}
    GROUP BY state, {LENDER_KEY})
SELECT state, respondent_id, agency_code, coalesce(a.n, 0) AS loans_2013,
       coalesce(b.n, 0) AS loans_2014, a.place AS rank_2013, b.place AS rank_2014,
       a.place - b.place AS rank_gain,
       CASE WHEN a.n IS NULL THEN 'entered' WHEN b.n IS NULL THEN 'left' ELSE 'stayed' END
           AS movement
FROM (FROM ranked WHERE as_of_year = 2013) a
FULL JOIN (FROM ranked WHERE as_of_year = 2014) b USING (state, respondent_id, agency_code)
"""

LENDER_CUMULATIVE_SHARE = f"""
SELECT *, row_number() OVER league AS lender_rank,
       (sum(total_loan_amount) OVER league)::BIGINT AS cumulative_amount,
       sum(total_loan_amount) OVER league
           / nullif(sum(total_loan_amount) OVER (PARTITION BY as_of_year), 0) * 100
           AS cumulative_percent
FROM (SELECT {LENDER_KEY}, {AMOUNT_SUM} AS total_loan_amount
      FROM loans WHERE {CONFORMING} AND {all_not_null(LENDER_KEY)} GROUP BY ALL)
WINDOW league AS (
    PARTITION BY as_of_year ORDER BY total_loan_amount DESC, respondent_id, agency_code)
"""

LENDER_AMOUNT_PROFILE = f"""
SELECT respondent_id, agency_code, count(*) AS loan_count, count(loan_amount_000) AS amount_count,
       avg(loan_amount_000) AS mean, stddev_samp(loan_amount_000) AS std,
       min(loan_amount_000) AS min_amount, quantile_cont(loan_amount_000, 0.25) AS p25,
       quantile_cont(loan_amount_000, 0.5) AS p50, quantile_cont(loan_amount_000, 0.75) AS p75,
       max(loan_amount_000) AS max_amount
FROM loans WHERE {CONFORMING} AND {all_not_null("respondent_id, agency_code")} GROUP BY ALL
"""
