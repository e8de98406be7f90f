"""DuckDB SQL equivalents of the jobs in ``loanloom.plans.market``."""

from loanloom.plans.shared_sql import (
    AMOUNT_SUM,
    CONFORMING,
    DECILE,
    DECILE_EDGES,
    JOINED,
    MARKET_KEY,
    PREPARED,
    TOTALS,
    cells,
    all_not_null,
    number,
    percent,
)
from loanloom.schema import SIZE_LABELS

_STATE_TOTALS = f"""(
SELECT as_of_year, state, count(*) AS total_confirmed_loans, {AMOUNT_SUM} AS total_loan_amount
FROM {JOINED} WHERE {CONFORMING} AND {all_not_null("as_of_year, state")} GROUP BY ALL)"""


def _yearly_share_sql(measure: str) -> str:
    return percent(measure, f"sum({measure}) OVER (PARTITION BY as_of_year)")


def _market_metrics_sql(dimension: str) -> str:
    return f"""
    WITH kept AS (SELECT * FROM {JOINED} WHERE {CONFORMING} AND {dimension} IS NOT NULL),
    ranked AS (
        SELECT {dimension},
               row_number() OVER (ORDER BY count(loan_amount_000) DESC, {dimension})::INT
                   AS dim_rank
        FROM kept GROUP BY {dimension})
    SELECT *, total_loan_amount / 1000 AS amount_k, total_loan_volume / 1000 AS volume_k,
           {_yearly_share_sql("total_loan_amount")} AS amount_percent,
           {_yearly_share_sql("total_loan_volume")} AS volume_percent
    FROM (SELECT as_of_year, {dimension}, dim_rank,
                 {AMOUNT_SUM} AS total_loan_amount, count(*) AS total_loan_volume
          FROM kept JOIN ranked USING ({dimension})
          WHERE dim_rank <= 10 AND as_of_year IS NOT NULL GROUP BY ALL)
    """


LOAN_VOLUME_TREND = f"""
SELECT as_of_year,
       if(as_of_year BETWEEN 1 AND 9999, make_timestamp(as_of_year, 1, 1, 0, 0, 0), NULL)
           AS year_start,
       state, total_confirmed_loans
FROM {_STATE_TOTALS} WHERE state IN ('VA', 'MD')
"""

LOAN_VOLUME_SHARE = f"""
SELECT as_of_year, state, total_confirmed_loans,
       {_yearly_share_sql("total_confirmed_loans")} AS percent
FROM {_STATE_TOTALS}
"""

LOAN_AMOUNT_TREND = f"""
SELECT as_of_year, state, total_loan_amount FROM {_STATE_TOTALS} WHERE state IN ('VA', 'MD')
"""

LOAN_AMOUNT_SHARE = f"""
SELECT as_of_year, state, total_loan_amount, {_yearly_share_sql("total_loan_amount")} AS percent
FROM {_STATE_TOTALS}
"""

PURPOSE_MIX = f"""
SELECT as_of_year, state,
       nullif(count(*) FILTER (loan_purpose_description = 'Purchase'), 0) AS purchase,
       nullif(count(*) FILTER (loan_purpose_description = 'Refinance'), 0) AS refinance
FROM {JOINED}
WHERE {CONFORMING} AND {all_not_null("as_of_year, state, loan_purpose_description")} GROUP BY ALL
"""

PURPOSE_MIX_PREVIEW = f"""
SELECT as_of_year, row_number() OVER (PARTITION BY as_of_year ORDER BY state)::INT AS row_position,
       state, purchase, refinance
FROM ({PURPOSE_MIX}) QUALIFY row_position <= 5
"""

PURPOSE_STACK_OFFSETS = f"""
SELECT as_of_year, state, unnest(['Purchase', 'Refinance']) AS loan_purpose_description,
       unnest([purchase, refinance]) AS total_loan_volume,
       unnest([0, coalesce(purchase, 0)]) AS stack_offset
FROM ({PURPOSE_MIX})
"""

PURPOSE_VOLUME_BY_YEAR = f"""
SELECT as_of_year, loan_purpose_description, count(*) AS total_loan_volume
FROM {JOINED} WHERE {CONFORMING} AND {all_not_null("as_of_year, loan_purpose_description")} GROUP BY ALL
"""

MARKET_METRICS = _market_metrics_sql("respondent_name_ts")
COUNTY_MARKET_METRICS = _market_metrics_sql("county_name")
METRO_MARKET_METRICS = _market_metrics_sql("msa_md_description")
PURPOSE_MARKET_METRICS = _market_metrics_sql("loan_purpose_description")

COUNTY_YEAR_OVER_YEAR = f"""
WITH totals AS (
    SELECT state, county_name, as_of_year, {TOTALS}
    FROM loans WHERE {CONFORMING} AND {all_not_null(MARKET_KEY)} GROUP BY ALL)
SELECT t.*,
       (t.total_loan_volume - p.total_loan_volume) / p.total_loan_volume * 100
           AS volume_change_percent,
       (t.total_loan_amount - p.total_loan_amount) / nullif(p.total_loan_amount, 0) * 100
           AS amount_change_percent
FROM totals t LEFT JOIN totals p
  ON p.state = t.state AND p.county_name = t.county_name AND p.as_of_year = t.as_of_year::BIGINT - 1
"""

COUNTY_VOLUME_FORECAST = f"""
WITH yearly AS (
    SELECT state, county_name, loan_purpose_description, y, count(*) FILTER (as_of_year = y) AS n
    FROM loans, range(2012, 2015) years(y)
    WHERE {CONFORMING} AND as_of_year BETWEEN 2012 AND 2014
      AND {all_not_null("state, county_name, loan_purpose_description")}
    GROUP BY ALL)
SELECT state, county_name, loan_purpose_description, arg_max(n, y) AS loans_2014,
       round(regr_slope(n, y), 2) AS yearly_trend,
       round(greatest(regr_intercept(n, y - 2015), 0), 2) AS forecast_2015
FROM yearly GROUP BY ALL
"""

MARKET_ROLLUP = f"""
SELECT CASE grouping({MARKET_KEY}) WHEN 0 THEN 'county' WHEN 1 THEN 'state' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       {MARKET_KEY}, {TOTALS},
       count(DISTINCT (respondent_id, agency_code))
           FILTER ({all_not_null("respondent_id, agency_code")}) AS lender_count
FROM loans WHERE {CONFORMING} AND {all_not_null(MARKET_KEY)}
GROUP BY ROLLUP ({MARKET_KEY}) HAVING count(*) > 0
"""

LOAN_SIZE_DECILES = f"""
WITH bins AS (
    SELECT i::INT AS decile, {list(SIZE_LABELS)}[i] AS loan_amount_size,
           edges[i] AS lower_edge, edges[i + 1] AS upper_edge
    FROM {DECILE_EDGES}, range(1, 11) steps(i) WHERE edges[1] IS NOT NULL)
SELECT bins.*, count(loan_amount_000) AS loan_count, {AMOUNT_SUM} AS total_loan_amount
FROM bins LEFT JOIN {JOINED}
  ON loan_amount_000 <= upper_edge AND (loan_amount_000 > lower_edge OR decile = 1)
GROUP BY ALL
"""

LOAN_SIZE_MIX = f"""
SELECT *,
       {percent("loan_count", "sum(loan_count) OVER (PARTITION BY as_of_year, state)")} AS percent
FROM (SELECT as_of_year, state, {DECILE} AS decile, count(*) AS loan_count
      FROM {JOINED}, {DECILE_EDGES}
      WHERE {CONFORMING} AND {all_not_null("as_of_year, state, loan_amount_000")} GROUP BY ALL)
"""

TRACT_INCOME_LENDING = f"""
SELECT as_of_year, state,
       CASE WHEN tract IS NULL OR tract <= 0 THEN 'unknown' WHEN tract < 50 THEN 'low'
            WHEN tract < 80 THEN 'moderate' WHEN tract < 120 THEN 'middle' ELSE 'upper' END
           AS income_band,
       {TOTALS},
       median(loan_amount_000 / income) FILTER (loan_amount_000 > 0 AND income > 0)
           AS median_loan_to_income
FROM (SELECT *, {number("tract_to_msa_md_income_pct")} AS tract,
             {number("applicant_income_000")} AS income
      FROM loans)
WHERE {CONFORMING} AND {all_not_null("as_of_year, state")} GROUP BY ALL
"""

_REPORT_PACK_DIMENSIONS = (
    "state",
    "county_name",
    "respondent_name_ts",
    "loan_purpose_description",
    "loan_amount_size",
)


def _report_pack_share_sql(measure: str) -> str:
    state_sum = f"sum({measure}) FILTER (dimension = 'state')"
    return percent(
        measure,
        f"if(dimension = 'state', {state_sum} OVER nation, {state_sum} OVER own)",
    )


STATE_REPORT_PACK = f"""
WITH market AS (FROM {PREPARED} WHERE {CONFORMING} AND {all_not_null("as_of_year, state")})
SELECT *, {_report_pack_share_sql("total_loan_volume")} AS volume_percent,
       {_report_pack_share_sql("total_loan_amount")} AS amount_percent
FROM (SELECT state, as_of_year, column_name AS dimension, cell AS dimension_value, {TOTALS}
      FROM ({cells("market", _REPORT_PACK_DIMENSIONS, "state, as_of_year, loan_amount_000")})
      WHERE cell IS NOT NULL GROUP BY ALL)
WINDOW nation AS (PARTITION BY as_of_year), own AS (PARTITION BY as_of_year, state)
"""
