"""Test market reports on datasets small enough to verify by hand."""

import pytest

from loanloom.plans.market import county_amount_crosstab, county_market_metrics
from loanloom.reports import counties, lenders, markets, states
from loanloom.schema import COUNTY, LENDER_NAME, LOANS_SCHEMA, YEAR
from tests.comparing import assert_rows_equal
from tests.made_up import make_df, lender, loan, make_register


@pytest.fixture(scope="module")
def small(spark):
    loans = [
        loan(2013, "001", amount=100),
        loan(2013, "002", state="MD", purpose="Refinance", amount=300),
        loan(2014, "001", amount=200),
        loan(2014, "001", purpose="Refinance", amount=100),
        loan(2014, "002", state="MD", amount=None),
        loan(2014, "009", amount=100),
        loan(2014, "002", state="DE", flag="N", amount=900),
        loan(2014, "002", state=None, amount=50),
    ]
    lender_names = {"001": "Alder Bank", "002": "Birch, Inc"}
    institutions = [
        lender(year, *pair) for year in (2013, 2014) for pair in lender_names.items()
    ]
    return make_register(spark, loans, institutions)


def make_register_from_counts(spark, *counts):
    """Build a register with `count` loans for each (year, name, purpose, count) tuple."""
    loans = [
        loan(y, name, purpose=purpose)
        for y, name, purpose, n in counts
        for _ in range(n)
    ]
    return make_register(
        spark, loans, [lender(y, name, name) for y, name in {c[:2] for c in counts}]
    )


def test_volume_and_amount_shares(small):
    assert_rows_equal(
        states.volume_share(small),
        [
            (2013, "MD", 1, 50),
            (2013, "VA", 1, 50),
            (2014, "MD", 1, 25),
            (2014, "VA", 3, 75),
        ],
    )
    assert_rows_equal(
        states.amount_share(small),
        [
            (2013, "MD", 300, 75),
            (2013, "VA", 100, 25),
            (2014, "MD", 0, 0),
            (2014, "VA", 400, 100),
        ],
    )


def test_state_filter_does_not_change_shares(small):
    assert_rows_equal(
        states.volume_share(small, " md"), [(2013, "MD", 1, 50), (2014, "MD", 1, 25)]
    )


@pytest.mark.parametrize(
    ("chosen", "rows"), [(None, 4), ("va,zz", 2), (["md"], 2), ([], 0)]
)
def test_trends_accept_states_as_string_list_or_none(small, chosen, rows):
    assert states.volume_trend(small, chosen).count() == rows
    assert states.amount_trend(small, chosen).count() == rows


def test_purpose_mix_returns_null_for_missing_purposes(small):
    assert_rows_equal(
        states.purpose_mix(small),
        [
            (2013, "MD", None, 1),
            (2013, "VA", 1, None),
            (2014, "MD", 1, None),
            (2014, "VA", 2, 1),
        ],
    )


def test_lender_reports_exclude_unmatched_loans(small):
    expected = [("VA", "Alder Bank", None, 1, 2), ("MD", "Birch, Inc", None, 1, 1)]
    assert_rows_equal(lenders.top_lenders_by_year(small), expected)
    assert_rows_equal(
        lenders.top_lenders_by_year(small, "va", years=[2014]),
        [("VA", "Alder Bank", 2)],
    )


def test_year_columns_can_be_inferred_from_data(small):
    top_lenders_df = lenders.top_lenders_by_year(small, years=None)
    assert top_lenders_df.columns[2:] == ["loans_2013", "loans_2014"]


def test_lender_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    register = make_register(
        spark, [loan(agency_code=None)], [lender(agency_code=None)] * 2
    )
    assert [row[LENDER_NAME] for row in register.joined().collect()] == [
        "Alder Bank"
    ] * 2
    assert_rows_equal(states.amount_trend(register), [(2014, "VA", 200)])


@pytest.mark.parametrize(("top", "names"), [(2, ["A"]), (3, ["A", "B"])])
def test_top_k_by_year_fills_remaining_ranks_from_earlier_years(spark, top, names):
    counts = [(2014, "A", 5), (2013, "A", 9), (2013, "B", 7), (2013, "C", 1)]
    register = make_register_from_counts(
        spark, *((year, name, "Purchase", n) for year, name, n in counts)
    )
    top_lenders_df = lenders.top_lenders_by_year(register, top=top)
    assert sorted(row[LENDER_NAME] for row in top_lenders_df.collect()) == names


def test_lender_can_rank_twice_in_top_k_by_purpose(spark):
    counts = [("A", "Refinance", 9), ("A", "Purchase", 8), ("B", "Purchase", 7)]
    register = make_register_from_counts(spark, *((2014, *count) for count in counts))
    assert_rows_equal(
        lenders.top_lenders_by_purpose(register, top=2), [("VA", "A", 8, 9, 1)]
    )


def test_markets_rank_by_non_null_amount_count_with_shares_within_top_k(spark):
    amounts = {"A": [1] * 5, "B": [1, 1, None], "C": [900, *[None] * 9]}
    register = make_register(
        spark, [loan(county=c, amount=a) for c in amounts for a in amounts[c]]
    )
    metrics_df = markets.market_metrics(register, COUNTY, top=2)
    shares_df = metrics_df.select(COUNTY, "dim_rank", "volume_percent")
    assert_rows_equal(shares_df, [("A", 1, 62.5), ("B", 2, 37.5)])


def test_market_metrics_accepts_any_dimension_column(small):
    metrics_df = markets.market_metrics(small, LENDER_NAME, top=1)
    assert_rows_equal(
        metrics_df.select(YEAR, LENDER_NAME),
        [(2013, "Alder Bank"), (2014, "Alder Bank")],
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_crosstab_matches_pivoted_metrics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metrics = county_market_metrics(spark, data_dir, top=13).collect()
    county_names = [
        name for _, name in sorted({(row.dim_rank, row[COUNTY]) for row in metrics})
    ]
    cells = {(row[YEAR], row[COUNTY]): row.amount_k for row in metrics}
    wide_df = county_amount_crosstab(spark, data_dir, top=13)
    lowercase_names = [name.lower() for name in (YEAR, *county_names)]
    labels = [
        (
            name
            if name.strip() and lowercase_names.count(name.lower()) == 1
            else f"{name} ({rank})".lstrip()
        )
        for rank, name in enumerate(county_names, 1)
    ]
    assert wide_df.columns == [YEAR, *labels]
    assert_rows_equal(
        wide_df,
        {
            (year, *(cells.get((year, name)) for name in county_names))
            for year, _ in cells
        },
    )


def test_year_over_year_compares_only_to_previous_calendar_year(spark):
    loans = [
        loan(2010),
        loan(2012, amount=0),
        loan(2013),
        loan(2013),
        loan(2014, amount=50),
    ]
    assert_rows_equal(
        counties.compute_year_over_year(make_df(spark, loans, LOANS_SCHEMA)).drop(
            "state", COUNTY
        ),
        [
            (2010, 1, 100, None, None),
            (2012, 1, 0, None, None),
            (2013, 2, 200, 100, None),
            (2014, 1, 50, -50, -75),
        ],
    )


def test_forecasts_extrapolate_trend_and_are_clipped_at_zero(spark):
    counts = {"Up": (10, 20, 30), "Down": (9, 0, 0)}
    yearly_counts = [
        (county, *pair) for county in counts for pair in enumerate(counts[county], 2012)
    ]
    loans = [
        loan(year, county=county) for county, year, n in yearly_counts for _ in range(n)
    ]
    forecast_df = counties.forecast_volume(make_df(spark, loans, LOANS_SCHEMA))
    expected = [
        ("VA", "Up", "Purchase", 30, 10, 40),
        ("VA", "Down", "Purchase", 0, -4.5, 0),
    ]
    assert_rows_equal(forecast_df, expected)
