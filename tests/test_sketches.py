"""Approximate reports stay within their documented error bounds relative to exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.plans import shared_sql as sql
from loanloom.plans.lenders import approx_distinct_lenders
from loanloom.plans.market import approx_amount_deciles, approx_ratio_fences
from loanloom.reports.counties import estimate_distinct_lenders
from loanloom.schema import SIZE_LABELS
from tests.comparing import connect_duckdb
from tests.made_up import loan


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, q):
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_amount_deciles(spark, data_dir):
    amounts = (
        connect_duckdb(data_dir)
        .sql("SELECT loan_amount_000 AS x FROM loans")
        .df()
        .x.dropna()
    )
    deciles = sorted(approx_amount_deciles(spark, data_dir).collect())
    assert tuple(row.loan_amount_size for row in deciles) == SIZE_LABELS
    assert deciles[-1].upper_edge == amounts.max()
    lower_edge = -np.inf
    for row in deciles:
        assert_near_quantile(amounts, row.upper_edge, row.decile / 10)
        assert (
            row.loan_count == amounts.between(lower_edge, row.upper_edge, "right").sum()
        )
        lower_edge = row.upper_edge


def test_ratio_fences(spark, data_dir):
    ratios = connect_duckdb(data_dir).sql(f"""
        SELECT as_of_year, state, list(loan_amount_000 / income)
        FROM (SELECT *, {sql.number("applicant_income_000")} AS income FROM loans)
        WHERE loan_amount_000 > 0 AND income > 0 AND {sql.all_not_null("as_of_year, state")} GROUP BY ALL
    """)
    exact_ratios = {
        (year, state): np.array(values) for year, state, values in ratios.fetchall()
    }
    rows = approx_ratio_fences(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_ratios)
    for row in rows:
        values, iqr_margin = exact_ratios[row[:2]], 1.5 * (row.p75 - row.p25)
        assert_near_quantile(values, row.p25, 0.25)
        assert_near_quantile(values, row.p75, 0.75)
        assert (row.lower_fence, row.upper_fence) == (
            row.p25 - iqr_margin,
            row.p75 + iqr_margin,
        )
        assert row.value_count == len(values)
        assert row.outlier_count == sum(
            (values <= row.lower_fence) | (values >= row.upper_fence)
        )


def test_distinct_lenders(spark, data_dir):
    counts = connect_duckdb(data_dir).sql(f"""
        SELECT state, county_name, as_of_year,
               count(*), count(DISTINCT (respondent_id, agency_code))
        FROM loans WHERE {sql.CONFORMING} AND {sql.all_not_null(f"{sql.LENDER_KEY}, state, county_name")}
        GROUP BY state, county_name, ROLLUP (as_of_year)
    """)
    exact_counts = {row[:3]: row[3:] for row in counts.fetchall()}
    rows = approx_distinct_lenders(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        loan_count, lender_count = exact_counts[row[:3]]
        assert row.loan_count == loan_count
        assert abs(row.lender_estimate - lender_count) <= max(2, 0.05 * lender_count)


def test_distinct_lenders_at_high_cardinality(spark):
    overrides = {
        "respondent_id": F.col("id").cast("string"),
        "as_of_year": F.col("id") % 2,
    }
    loans_df = spark.range(300_000).withColumns(
        {c: F.lit(v) for c, v in loan().items()} | overrides
    )
    for row in estimate_distinct_lenders(loans_df).collect():
        assert row.lender_estimate == pytest.approx(row.loan_count, rel=0.05)


@pytest.mark.parametrize(
    "job", [approx_amount_deciles, approx_ratio_fences, approx_distinct_lenders]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
