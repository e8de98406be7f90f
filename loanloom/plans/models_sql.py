"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.models`` that SQL can express."""

from loanloom.plans.shared_sql import CONFORMING, TOTALS, all_not_null, trimmed

LENDER_IDENTITY_GROUPS = f"""
WITH RECURSIVE roster AS (
    SELECT DISTINCT struct_pack(respondent_id, agency_code) AS lender,
           upper({trimmed("respondent_name_ts")}) AS name
    FROM institutions WHERE {all_not_null("respondent_id, agency_code")}),
reach AS (
    SELECT lender, lender AS member FROM roster
    UNION
    SELECT reach.lender, b.lender
    FROM reach JOIN roster a ON a.lender = member JOIN roster b ON b.name = a.name
    WHERE a.name NOT IN ('', 'NA'))
SELECT lender.respondent_id AS respondent_id, lender.agency_code AS agency_code,
       min(member).respondent_id AS group_respondent_id,
       min(member).agency_code AS group_agency_code, count(*) AS group_size
FROM reach GROUP BY lender
"""

TOP_LENDER_GROUPS = f"""
SELECT *, row_number() OVER (
              PARTITION BY state
              ORDER BY total_loan_volume DESC, group_respondent_id, group_agency_code)::INT
              AS group_rank
FROM (SELECT state, coalesce(g.group_respondent_id, respondent_id) AS group_respondent_id,
             coalesce(g.group_agency_code, agency_code) AS group_agency_code,
             count(DISTINCT (respondent_id, agency_code)) AS active_lenders, {TOTALS}
      FROM loans LEFT JOIN ({LENDER_IDENTITY_GROUPS}) g USING (respondent_id, agency_code)
      WHERE {CONFORMING} AND {all_not_null("state, respondent_id, agency_code")} GROUP BY 1, 2, 3)
QUALIFY group_rank <= 10
"""
