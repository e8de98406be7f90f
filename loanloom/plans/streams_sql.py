"""DuckDB SQL queries for the final results of the jobs in ``loanloom.plans.streams``."""

from loanloom.plans.shared_sql import (
    AMOUNT_SUM,
    CONFORMING,
    FINITE_LIMIT,
    LENDER_KEY,
    LOAN_COLUMNS,
    LOAN_KEY,
    NEWEST_FIRST,
    TOTALS,
    csv_records,
    iqr_fences,
    all_not_null,
    outside_fences,
    percent,
    join_lenders,
)
from loanloom.schema import LOANS_SCHEMA

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) - count(rejected) AS skipped_lines,
       count(*) FILTER (rejected) AS rejected_lines,
       count(*) FILTER (NOT rejected) AS accepted_lines,
       {AMOUNT_SUM} AS total_loan_amount
FROM loan_csv_lines LEFT JOIN ({csv_records("loan_csv_lines", LOANS_SCHEMA)}) USING (file_name, line_no)
GROUP BY file_name
"""

STREAM_JSON_EXPORT = f"""
SELECT * EXCLUDE (batch_date, filed_at) REPLACE ({FINITE_LIMIT} AS conforming_limit_000)
FROM {join_lenders("loan_updates")} WHERE {CONFORMING} AND state IS NOT NULL
"""

STREAM_LOAN_UPSERT = f"""
SELECT {LOAN_COLUMNS}, update_id, filed_at, count(*) OVER (PARTITION BY {LOAN_KEY}) AS version_count
FROM loan_updates WHERE {all_not_null(LOAN_KEY)}
QUALIFY row_number() OVER (PARTITION BY {LOAN_KEY} ORDER BY {NEWEST_FIRST}) = 1
"""

STREAM_DUPLICATE_KEYS = f"""
SELECT {LOAN_KEY}, count(*) - count(update_id) AS stored_rows, count(update_id) AS streamed_rows,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM (FROM loan_updates UNION ALL BY NAME FROM loans)
GROUP BY ALL HAVING count(*) > 1 AND count(update_id) > 0
"""

STREAM_OUTLIER_ALERTS = f"""
FROM (SELECT update_id, u.state, loan_amount_000,
             coalesce(own.lower_fence, overall.lower_fence) AS lower_fence,
             coalesce(own.upper_fence, overall.upper_fence) AS upper_fence
      FROM (SELECT {iqr_fences("loan_amount_000")} FROM loans) overall, loan_updates u
      LEFT JOIN (SELECT state, {iqr_fences("loan_amount_000")} FROM loans GROUP BY state) own
        ON own.state = u.state)
WHERE {outside_fences("loan_amount_000")}
"""

STREAM_DAILY_FILINGS = f"""
SELECT filed_at::DATE AS filing_date, state, count(*) AS filing_count,
       count(*) - count(loan_amount_000) AS missing_amounts, {AMOUNT_SUM} AS total_loan_amount,
       count(*) FILTER (batch_date - filed_at::DATE > 7) AS late_count
FROM loan_updates WHERE {all_not_null("filed_at, state")} GROUP BY ALL
"""

STREAM_STATE_SHARES = f"""
SELECT *, {percent("total_loan_volume", "sum(total_loan_volume) OVER (PARTITION BY as_of_year)")}
              AS volume_percent
FROM (SELECT as_of_year, state, {TOTALS}
      FROM ({STREAM_LOAN_UPSERT}) WHERE {CONFORMING} AND state IS NOT NULL GROUP BY ALL)
"""

STREAM_TOP_LENDERS = f"""
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY loan_count DESC, respondent_name_ts)::INT
           AS lender_rank,
       respondent_name_ts, loan_count
FROM (SELECT state, respondent_name_ts, count(DISTINCT ({LOAN_KEY})) AS loan_count
      FROM loan_updates JOIN institutions USING ({LENDER_KEY})
      WHERE {CONFORMING} AND {all_not_null("state, sequence_number, respondent_name_ts")} GROUP BY ALL)
QUALIFY lender_rank <= 10
"""
