"""Tests for reports and audits on small synthetic datasets with hand-calculated expected values."""

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanloom.jobs.prepare import profile_and_clean, working_table
from loanloom.plans.loading import sorted_year_extract
from loanloom.quality import amounts, audits, deliveries
from loanloom.reports import affordability, counties, lenders, markets, states
from loanloom.schema import (
    AREA_INCOME,
    INCOME,
    CONFORMING_LIMIT,
    LOAN_UPDATES_SCHEMA,
    LOANS_SCHEMA,
    METRO,
    TRACT_INCOME,
)
from loanloom.sources.folders import write_table
from tests.comparing import assert_rows_equal
from tests.made_up import (
    FIRST_BATCH_DATE,
    delivered,
    make_df,
    lender,
    loan,
    make_register,
    write_tables,
)

SAMPLE_MARKET = (2014, "VA", "Alder")


def make_loans_by_lender(loan_counts, **overrides):
    return [
        loan(lender=lender_id, **overrides)
        for lender_id, count in loan_counts.items()
        for _ in range(count)
    ]


def test_area_conflicts_ignore_missing_values(spark):
    dirty_values = [
        ("", "NA  "),
        ("  ", "00070000"),
        (None, "7e4"),
        ("Alder, VA", " 70000"),
    ]
    conflicting_values = [
        ("Birch, VA", "61000"),
        ("Birch, VA", "061000"),
        ("Cedar, VA", "62000.5"),
    ]
    rows = [
        loan(**{METRO: metro, AREA_INCOME: income}) for metro, income in dirty_values
    ]
    rows += [
        loan(county="B", **{METRO: m, AREA_INCOME: i})
        for m, i in conflicting_values + dirty_values[:1] * 5
    ]
    assert_rows_equal(
        audits.find_area_conflicts(make_df(spark, rows, LOANS_SCHEMA)),
        [
            (2014, "VA", "B", METRO, 3, 2, "Birch, VA", 2),
            (2014, "VA", "B", AREA_INCOME, 3, 2, "61000", 2),
        ],
    )


def test_crosstab_with_colliding_column_names_can_be_written(spark, tmp_path):
    county_names = ["Kent", "KENT", " ", "As_of_Year", "St. Mary"]
    rows = [
        loan(county=name, amount=1000)
        for n, name in enumerate(county_names)
        for _ in range(5 - n)
    ]
    crosstab_df = markets.build_market_crosstab(
        make_register(spark, rows), "county_name"
    )
    saved_df = write_table(crosstab_df, f"{tmp_path}/crosstab")
    assert saved_df.columns[1:] == [
        "Kent (1)",
        "KENT (2)",
        "(3)",
        "As_of_Year (4)",
        "St. Mary",
    ]
    assert_rows_equal(saved_df, [(2014, 5, 4, 3, 2, 1)])


def test_working_table_preserves_extra_column_named_copies(spark):
    register = make_register(
        spark, [loan(amount=n) for n in range(11)], [lender(), lender()]
    )
    result_df = working_table(
        register.with_loans(register.loans.withColumn("copies", F.lit("mine")))
    )
    assert_rows_equal(result_df.select("copies"), [("mine",)] * 22)


def test_coverage_audit_reports_first_exclusion_reason(spark):
    rows = [
        loan(flag="N", year=None),
        loan(flag=" y"),
        loan(year=None),
        loan(state=None),
    ]
    rows = [
        row | {"respondent_id": "x"} for row in (*rows, loan(state="va"), loan())
    ] + [loan()]
    coverage_df = audits.audit_report_coverage(
        make_register(spark, rows, [lender()] * 4)
    )
    exclusion_reasons = (
        "misspelt_flag",
        "no_state",
        "misspelt_state",
        "no_lender_name",
    )
    expected = [(None, reason, 1, 100, 50) for reason in ("not_conforming", "no_year")]
    expected += [(2014, reason, 1, 100, 12.5) for reason in exclusion_reasons]
    assert_rows_equal(coverage_df, [*expected, (2014, "reported", 4, 400, 50)])


def test_corrections_compare_latest_version_with_each_existing_row(spark):
    existing_df = make_df(
        spark, [loan(county=None), loan(amount=7), loan(number=2)], LOANS_SCHEMA
    )
    updates = [
        delivered(loan(state=None, amount=7), 1, filed_on=9),
        delivered(loan(amount=1), 2),
    ]
    summary_df = deliveries.summarize_corrections(
        make_df(spark, updates, LOAN_UPDATES_SCHEMA), existing_df
    )
    assert_rows_equal(
        summary_df.where("unchanged_rows < 2"),
        [
            ("state", 0, 0, 2, 0),
            ("county_name", 1, 1, 0, 0),
            ("loan_amount_000", 1, 0, 0, 1),
        ],
    )


def test_drift_metrics_for_typical_and_shifted_batches(spark):
    baseline_df = make_df(
        spark, [loan(amount=n) for n in (10, 20, 30, 40)], LOANS_SCHEMA
    )
    rows = [delivered(loan(amount=n), n) for n in (20, 40)]
    rows += [
        delivered(loan(amount=n, **{INCOME: None}), 1, week=1) for n in (54, 55, None)
    ]
    assert_rows_equal(
        deliveries.drift(make_df(spark, rows, LOAN_UPDATES_SCHEMA), baseline_df),
        [
            (FIRST_BATCH_DATE, 2, 0, 0, 30, 0, 0.25),
            (FIRST_BATCH_DATE + timedelta(weeks=1), 3, 1, 3, 54.5, 1, 1),
        ],
    )


def test_lender_ids_in_same_group_are_ranked_together(spark):
    schema_ddl = ", ".join(
        f"{prefix}respondent_id string, {prefix}agency_code int"
        for prefix in ("", "group_")
    )
    groups_df = make_df(spark, [("a", 1, "a", 1), ("b", 1, "a", 1)], schema_ddl)
    loans_df = make_df(
        spark, make_loans_by_lender({"a": 2, "b": 2, "c": 3, "d": 1}), LOANS_SCHEMA
    )
    assert_rows_equal(
        lenders.get_top_lender_groups(loans_df, groups_df, top=2),
        [("VA", "a", 1, 2, 4, 400, 1), ("VA", "c", 1, 1, 3, 300, 2)],
    )


def test_refinance_stack_offset_equals_purchase_count(spark):
    rows = [
        loan(),
        loan(),
        loan(purpose="Refinance"),
        loan(state="MD", purpose="Refinance"),
    ]
    assert_rows_equal(
        states.compute_purpose_stack_offsets(make_register(spark, rows)).drop(
            "as_of_year"
        ),
        [
            ("VA", "Purchase", 2, 0),
            ("VA", "Refinance", 1, 2),
            ("MD", "Purchase", None, 0),
            ("MD", "Refinance", 1, 0),
        ],
    )


def test_scorecard_counts_row_with_multiple_issues_once(spark):
    rows = [loan(number=n, amount=100 + n) for n in range(6)] + [
        loan(number=6, amount=None)
    ]
    rows.append(loan(number=0, amount=9000, **{INCOME: "1,200"}))
    scorecard_df = audits.build_filing_scorecard(make_df(spark, rows, LOANS_SCHEMA))
    assert_rows_equal(scorecard_df, [(2014, "001", 1, 8, 1, 1, 2, 1, 3, 3 / 8)])


def test_join_audit_lists_only_unmatched_or_duplicate_keys(spark):
    institutions = [
        lender(lender=lender_id)
        for lender_id in ("sound", "idle", "thrice", "thrice", "thrice")
    ]
    register = make_register(
        spark,
        make_loans_by_lender({"sound": 1, "unknown": 4, "thrice": 2}),
        institutions,
    )
    assert_rows_equal(
        audits.audit_lender_join(register).drop("as_of_year", "agency_code"),
        [
            ("unknown", 4, 0, "no_lender", 0),
            ("idle", 0, 1, "no_loans", 0),
            ("thrice", 2, 3, "multiplied", 4),
        ],
    )


def test_conforming_limit_is_inclusive(spark):
    rows = [
        loan(amount=417),
        loan(amount=418),
        loan(amount=None),
        loan(flag="N", amount=999),
    ]
    rows.append(loan(amount=999, **{CONFORMING_LIMIT: float("nan")}))
    assert_rows_equal(
        audits.audit_conforming_limits(make_df(spark, rows, LOANS_SCHEMA)),
        [(*SAMPLE_MARKET, 4, 2, 1, 418)],
    )


def test_concentration_of_one_large_and_ten_small_lenders(spark):
    loans_df = make_df(
        spark,
        make_loans_by_lender({"large": 10} | dict.fromkeys("abcdefghij", 1)),
        LOANS_SCHEMA,
    )
    assert_rows_equal(
        counties.compute_lender_concentration(loans_df),
        [(*SAMPLE_MARKET, 20, 11, 50**2 + 10 * 5**2, 95)],
    )


def test_rank_changes_cover_entering_exiting_and_continuing_lenders(spark):
    rows = make_loans_by_lender({"a": 3, "b": 2}, year=2013) + make_loans_by_lender(
        {"b": 1, "c": 1}
    )
    assert_rows_equal(
        lenders.compute_rank_changes(
            make_df(spark, rows, LOANS_SCHEMA), 2013, 2014
        ).drop("state", "agency_code"),
        [
            ("a", 3, 0, 1, None, None, "left"),
            ("b", 2, 1, 2, 1, 1, "stayed"),
            ("c", 0, 1, None, 2, None, "entered"),
        ],
    )


def test_lender_ranking_breaks_ties_by_id(spark):
    ranked_df = lenders.rank_lenders_by_amount(
        make_df(spark, make_loans_by_lender({"c": 2, "b": 1, "a": 1}), LOANS_SCHEMA)
    )
    assert_rows_equal(
        ranked_df.drop("as_of_year", "agency_code"),
        [("c", 200, 1, 200, 50), ("a", 100, 2, 300, 75), ("b", 100, 3, 400, 100)],
    )


def test_rollup_counts_distinct_lenders_per_subtotal(spark):
    rows = [loan(), loan(county="Birch"), loan(state="MD", lender="002", amount=None)]
    assert_rows_equal(
        counties.rollup(make_df(spark, rows, LOANS_SCHEMA))
        .where("grain <> 'county'")
        .drop("county_name"),
        [
            ("state", 2014, "VA", 2, 200, 1),
            ("state", 2014, "MD", 1, 0, 1),
            ("year", 2014, None, 3, 200, 2),
            ("all", None, None, 3, 200, 2),
        ],
    )


def test_tract_income_band_lower_bound_is_inclusive(spark):
    income_pairs = [
        ("49.9", "50"),
        ("50", "50"),
        ("79.9", "20"),
        ("120", "0"),
        ("NA ", "100"),
    ]
    rows = [
        loan(**{TRACT_INCOME: tract_income, INCOME: income})
        for tract_income, income in income_pairs
    ]
    assert_rows_equal(
        affordability.summarize_by_income_band(make_df(spark, rows, LOANS_SCHEMA)).drop(
            "as_of_year", "state"
        ),
        [
            ("low", 1, 100, 2),
            ("moderate", 2, 200, 3.5),
            ("upper", 1, 100, None),
            ("unknown", 1, 100, 1),
        ],
    )


def test_extreme_outlier_masks_smaller_outlier_under_zscore_rule(spark):
    loans_df = make_df(
        spark, [loan(amount=n) for n in (*range(10, 19), 40, 1000)], LOANS_SCHEMA
    )
    assert_rows_equal(
        amounts.compare_outlier_rules(loans_df)
        .where("column_name = 'loan_amount_000'")
        .drop("column_name"),
        [
            (False, False, False, 9, 10, 18),
            (True, True, False, 1, 40, 40),
            (True, True, True, 1, 1000, 1000),
        ],
    )


def test_heavy_hitters_include_lender_at_exactly_one_percent(spark):
    loans_df = make_df(
        spark, make_loans_by_lender({"large": 197, "edge": 2, "small": 1}), LOANS_SCHEMA
    )
    expected = [("VA", "large", 1, 200, 197), ("VA", "edge", 1, 200, 2)]
    assert_rows_equal(lenders.find_heavy_hitters(loans_df), expected)


def test_tract_income_profile_uses_raw_joined_values(spark, tmp_path):
    rows = [
        loan(lender="x", **{TRACT_INCOME: raw_value})
        for raw_value in ("40", "NA ", None)
    ]
    register = make_register(
        spark, [*rows, loan(**{TRACT_INCOME: "100"})], [lender()] * 2
    )
    profile_and_clean(register, str(tmp_path))
    summary_df = spark.read.parquet(f"{tmp_path}/tract_income_profile").select(
        "value_count",
        "unique_count",
        "top_value",
        "top_count",
        "number_count",
        "mean",
        "min_value",
    )
    assert_rows_equal(summary_df, [(4, 3, "100", 2, 3, 80, 40)])


def test_year_extract_is_sorted_across_part_files(spark, tmp_path, as_on_a_cluster):
    rows = [loan(amount=n * 37 % 200) for n in range(200)] + [loan(amount=None)]
    sorted_year_extract(
        spark, write_tables(tmp_path / "in", 3, loans=rows), f"{tmp_path}/out"
    )
    part_files = sorted((tmp_path / "out" / "extract_2014").glob("part-*"))
    written_amounts = [
        amount
        for f in part_files
        for amount in pq.read_table(f)["loan_amount_000"].to_pylist()
    ]
    assert len(part_files) > 1 and written_amounts == [*range(199, -1, -1), None]
