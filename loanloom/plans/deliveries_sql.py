"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.deliveries``."""

from loanloom.plans.shared_sql import (
    CONFORMING,
    INSTITUTION_COLUMNS,
    JOINED,
    LENDER_KEY,
    LOAN_COLUMNS,
    LOAN_KEY,
    NEWEST_FIRST,
    PREPARED,
    TOTALS,
    iqr_fences,
    flagged,
    all_not_null,
    outside_fences,
    percent,
)

_WITHDRAWN_BATCH_DATE = "DATE '2015-04-27'"


def _latest_updates_sql(updates: str, key: str) -> str:
    return f"""(
    FROM {updates} WHERE {all_not_null(key)}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {NEWEST_FIRST}) = 1)"""


def _withdrawal_sql(updates: str, key: str, columns: str, upsert_sql: str) -> str:
    return f"""
WITH affected AS (
    SELECT {key}, update_id AS withdrawn_update_id
    FROM {_latest_updates_sql(updates, key)} WHERE batch_date = {_WITHDRAWN_BATCH_DATE}),
others AS (FROM {updates} WHERE batch_date <> {_WITHDRAWN_BATCH_DATE}),
remaining AS (WITH {updates} AS (FROM others) SELECT *, true AS found FROM ({upsert_sql}))
SELECT {columns}, update_id, withdrawn_update_id,
       CASE WHEN update_id IS NOT NULL THEN 'replaced' WHEN found THEN 'restored' ELSE 'removed' END
           AS outcome
FROM affected LEFT JOIN remaining USING ({key})
"""


CHECK_LOAN_DELIVERIES = f"""
SELECT update_id, count(*) OVER (PARTITION BY {LOAN_KEY}) AS key_count,
       iqr_outlier, mad_outlier, zscore_outlier,
       key_count = 1 AND NOT (iqr_outlier OR mad_outlier OR zscore_outlier) AS accepted
FROM ({flagged("(FROM loan_updates UNION ALL BY NAME FROM loans)", "loan_amount_000")})
QUALIFY update_id IS NOT NULL
"""

CHECK_INSTITUTION_DELIVERIES = f"""
SELECT update_id, {LENDER_KEY}, count(*) OVER lender AS key_count,
       count(DISTINCT (respondent_name_ts, respondent_zip_code)) OVER lender AS version_count,
       CASE WHEN key_count = 1 THEN 'new' WHEN version_count = 1 THEN 'repeat' ELSE 'conflict' END
           AS status
FROM (FROM institution_updates UNION ALL BY NAME FROM institutions)
WINDOW lender AS (PARTITION BY {LENDER_KEY}) QUALIFY update_id IS NOT NULL
"""

DELIVERY_DRIFT = f"""
WITH pooled AS (
    SELECT batch_date, loan_amount_000 AS x, 1 AS delivered, 0 AS stored FROM loan_updates
    UNION ALL
    SELECT batch_date, loan_amount_000, 0, 1
    FROM loans, (SELECT DISTINCT batch_date FROM loan_updates)),
gaps AS (
    SELECT batch_date,
           abs(sum(delivered) OVER up_to / nullif(sum(delivered) OVER delivery, 0)
               - sum(stored) OVER up_to / nullif(sum(stored) OVER delivery, 0)) AS gap
    FROM pooled WHERE x IS NOT NULL
    WINDOW delivery AS (PARTITION BY batch_date), up_to AS (PARTITION BY batch_date ORDER BY x))
SELECT batch_date, count(*) AS row_count, count(*) - count(loan_amount_000) AS missing_amounts,
       count(*) - count(applicant_income_000) AS missing_incomes,
       median(loan_amount_000) AS median_amount,
       count(*) FILTER ({outside_fences("loan_amount_000")}) AS outlier_count,
       (SELECT max(gap) FROM gaps WHERE gaps.batch_date = u.batch_date) AS distribution_gap
FROM loan_updates u, (SELECT {iqr_fences("loan_amount_000")} FROM loans) GROUP BY batch_date
"""

DELIVERY_CORRECTIONS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
           count(*) FILTER (l.{column} IS NOT DISTINCT FROM w.{column}) AS unchanged_rows,
           count(*) FILTER (l.{column} IS NULL AND w.{column} IS NOT NULL) AS filled_rows,
           count(*) FILTER (l.{column} IS NOT NULL AND w.{column} IS NULL) AS cleared_rows,
           count(*) FILTER (l.{column} <> w.{column}) AS changed_rows
    FROM loans l JOIN {_latest_updates_sql("loan_updates", LOAN_KEY)} w USING ({LOAN_KEY}) HAVING count(*) > 0
    """ for column in LOAN_COLUMNS.removeprefix(f"{LOAN_KEY}, ").split(", "))

UPSERT_LOANS = f"""
WITH winners AS {_latest_updates_sql("loan_updates", LOAN_KEY)}
SELECT {LOAN_COLUMNS}, update_id FROM winners
UNION ALL
SELECT {LOAN_COLUMNS}, NULL FROM loans ANTI JOIN winners USING ({LOAN_KEY})
"""

UPSERT_INSTITUTIONS = f"""
WITH winners AS {_latest_updates_sql("institution_updates", LENDER_KEY)}
SELECT {INSTITUTION_COLUMNS}, update_id, 'replaced' AS merge_action
FROM winners SEMI JOIN institutions USING ({LENDER_KEY})
UNION ALL
SELECT {INSTITUTION_COLUMNS}, update_id, 'inserted'
FROM winners ANTI JOIN institutions USING ({LENDER_KEY})
UNION ALL
SELECT {INSTITUTION_COLUMNS}, NULL, 'kept' FROM institutions ANTI JOIN winners USING ({LENDER_KEY})
"""

WITHDRAW_LOAN_DELIVERY = _withdrawal_sql(
    "loan_updates", LOAN_KEY, LOAN_COLUMNS, UPSERT_LOANS
)

WITHDRAW_INSTITUTION_DELIVERY = _withdrawal_sql(
    "institution_updates", LENDER_KEY, INSTITUTION_COLUMNS, UPSERT_INSTITUTIONS
)

DEDUPLICATE_LOANS = f"""
SELECT *, count(*) OVER (PARTITION BY {LOAN_KEY}) > 1 AS key_conflict
FROM (SELECT *, count(*) AS copies FROM loans GROUP BY ALL)
"""

REFRESH_MARKET_TOTALS = f"""
WITH days AS (SELECT DISTINCT batch_date AS day FROM loan_updates),
delivered AS (FROM days JOIN loan_updates ON batch_date <= day),
winners AS {_latest_updates_sql("delivered", f"day, {LOAN_KEY}")},
register AS (
    SELECT day, {LOAN_COLUMNS} FROM winners
    UNION ALL
    SELECT day, {LOAN_COLUMNS} FROM (FROM days, loans) ANTI JOIN winners USING (day, {LOAN_KEY}))
SELECT day AS batch_date, as_of_year, state, {TOTALS}
FROM register WHERE {CONFORMING} AND {all_not_null("as_of_year, state")} GROUP BY ALL
"""

REFRESH_WORKING_TABLE = f"""
WITH merged_loans AS ({UPSERT_LOANS}), merged_roster AS ({UPSERT_INSTITUTIONS}),
refreshed AS (
    WITH loans AS (SELECT {LOAN_COLUMNS} FROM merged_loans), institutions AS (FROM merged_roster)
    FROM {PREPARED})
SELECT * EXCLUDE is_new,
       count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM {PREPARED} UNION ALL SELECT *, true FROM refreshed)
GROUP BY ALL HAVING old_copies <> new_copies
"""

LOAN_VERSION_HISTORY = f"""
WITH days AS (SELECT DISTINCT batch_date AS day FROM loan_updates),
delivered AS (FROM days JOIN loan_updates ON batch_date <= day),
winners AS (FROM {_latest_updates_sql("delivered", f"day, {LOAN_KEY}")} WHERE day = batch_date)
SELECT {LOAN_COLUMNS}, update_id, day AS valid_from,
       lead(day) OVER (PARTITION BY {LOAN_KEY} ORDER BY day) AS valid_to
FROM winners
UNION ALL
SELECT {LOAN_COLUMNS}, NULL, NULL, day
FROM loans
LEFT JOIN (SELECT {LOAN_KEY}, min(day) AS day FROM winners GROUP BY ALL) USING ({LOAN_KEY})
"""

_STAGE_COLUMNS = "as_of_year, state, conventional_conforming_flag"

CHECKED_MARKET_REPORT = f"""
WITH sound AS (FROM ({DEDUPLICATE_LOANS}) WHERE NOT key_conflict),
stages AS (
    SELECT 'reported' AS stage, {_STAGE_COLUMNS}, loan_amount_000::DOUBLE AS amount FROM {JOINED}
    UNION ALL SELECT 'filed', {_STAGE_COLUMNS}, loan_amount_000 FROM loans
    UNION ALL SELECT 'deduplicated', {_STAGE_COLUMNS}, loan_amount_000 FROM sound
    UNION ALL SELECT 'repaired', {_STAGE_COLUMNS}, if(mad_outlier, middle, loan_amount_000)
    FROM ({flagged("sound", "loan_amount_000")}))
SELECT *, {percent("total_loan_volume", "sum(total_loan_volume) OVER whole")} AS volume_percent,
       {percent("total_loan_amount", "sum(total_loan_amount) OVER whole")} AS amount_percent
FROM (SELECT stage, as_of_year, state, count(*) AS total_loan_volume,
             coalesce(sum(amount), 0) AS total_loan_amount
      FROM stages WHERE {CONFORMING} AND {all_not_null("as_of_year, state")} GROUP BY ALL)
WINDOW whole AS (PARTITION BY stage, as_of_year)
"""
