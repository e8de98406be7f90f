"""Test outlier rules against exact rational arithmetic and on arbitrary columns."""

import math
import random
import sys
from fractions import Fraction
from statistics import median

import pytest

from loanloom import cli
from loanloom.operators import outliers
from loanloom.operators.distribution import Distribution
from loanloom.plans import outliers as jobs
from loanloom.plans.loading import full_analysis_run
from loanloom.quality.amounts import compare_outlier_rules
from loanloom.quality.deliveries import check_loans
from loanloom.schema import INSTITUTIONS_SCHEMA, LOAN_UPDATES_SCHEMA, LOANS_SCHEMA
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.made_up import delivered, make_df, loan, make_line_rows, write_tables

# Each 107 lies exactly 1.96 population standard deviations above the mean.
BOUNDARY_VALUES = [100] * 2401 + [107] * 625
MAX_FLOAT = sys.float_info.max


def reference_outlier_flags(values):
    exact_values = sorted(map(Fraction, values))

    def quartile(q):
        position = Fraction((len(exact_values) - 1) * q, 4)
        lower = exact_values[math.floor(position)]
        upper = exact_values[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    p25, p50, p75 = map(quartile, (1, 2, 3))
    mad = median(abs(x - p50) for x in exact_values)
    mean = sum(exact_values) / len(exact_values)
    variance = sum((x - mean) ** 2 for x in exact_values) / len(exact_values)
    margin = (p75 - p25) * 3 / 2
    return {
        x: (
            not p25 - margin < x < p75 + margin,
            0 < 3 * mad < abs(x - p50),
            (x - mean) ** 2 > Fraction(196, 100) ** 2 * variance,
        )
        for x in set(exact_values)
    }


def make_edge_case_groups(data_type):
    rng = random.Random(3)
    small_groups = [
        [rng.randint(0, 12) for _ in range(rng.randint(1, 12))] for _ in range(300)
    ]
    if data_type == "long":
        bounds = [-(2**63), 2**63 - 1]
        groups = [
            [base + x for x in group] for group in small_groups for base in (0, 2**62)
        ]
        return [
            *groups,
            bounds,
            bounds[:1],
            bounds[1:],
            [2**62 + x for x in BOUNDARY_VALUES],
        ]
    extremes = [
        0.0,
        5e-324,
        -5e-324,
        1e-300,
        1.0,
        1 + 2**-52,
        2.0**53,
        1e300,
        MAX_FLOAT,
        -MAX_FLOAT,
    ]
    extreme_groups = [rng.choices(extremes, k=rng.randint(1, 9)) for _ in range(200)]
    return [
        *([x / 10 for x in group] for group in [*small_groups, BOUNDARY_VALUES]),
        *extreme_groups,
    ]


@pytest.mark.parametrize("kind", ["long", "double"])
def test_outlier_flags_match_exact_reference(spark, kind, either_scale):
    groups = make_edge_case_groups(kind)
    rows = [
        (group_id, x) for group_id, group in enumerate(groups) for x in (*group, None)
    ]
    df = make_df(spark, rows, f"g int, x {kind}")
    expected = [
        reference_outlier_flags(group) | {None: (False,) * 3} for group in groups
    ]
    flagged = outliers.add_outlier_flags(
        df, "x", Distribution.of(df, "x", ["g"])
    ).collect()
    assert len(flagged) == len(rows)
    assert [row for row in flagged if tuple(row[2:]) != expected[row.g][row.x]] == []


def test_standalone_iqr_and_mad_rules_match_exact_reference_on_doubles(
    spark, either_scale
):
    groups = make_edge_case_groups("double")
    rows = [
        (group_id, x) for group_id, group in enumerate(groups) for x in (*group, None)
    ]
    df = make_df(spark, [*rows, (len(groups), None)], "g int, x double")
    flags = [reference_outlier_flags(group) | {None: (False,) * 3} for group in groups]
    iqr_df = outliers.iqr_outliers(df, "x", ["g"])
    mad_df = outliers.replace_mad_outliers(df, "x", "repaired", ["g"]).where("replaced")
    for rule_index, outliers_df in enumerate((iqr_df, mad_df)):
        expected = sorted((g, x) for g, x in rows if flags[g][x][rule_index])
        assert sorted(map(tuple, outliers_df.select("g", "x").collect())) == expected


def test_thresholds_are_treated_as_exact_decimals(spark):
    # In double precision, 50 * 2.3 is less than 115 and 50 * 1.1 is greater than 55.
    df = make_df(spark, [-115, -50, 0, 50, 116], "x long")
    repaired_df = outliers.replace_mad_outliers(df, "x", "repaired", threshold=2.3)
    assert_rows_equal(repaired_df.where("replaced"), [(116, 0, True)])
    df = make_df(spark, [-55, 0, 25, 50, 104], "x long")
    assert outliers.iqr_outliers(df, "x", multiplier=1.1).collect() == [(-55, -55, 105)]


@pytest.mark.parametrize("values", [[], [None, None]])
def test_empty_or_all_null_column_has_no_outliers(spark, values):
    df = make_df(spark, values, "x double")
    assert outliers.iqr_outliers(df, "x").isEmpty()
    repaired_df = outliers.replace_mad_outliers(df, "x", "repaired")
    assert_rows_equal(repaired_df, [(None, None, False)] * len(values))


@pytest.mark.parametrize("partitions", range(1, 9))
def test_value_at_zscore_threshold_is_not_flagged(spark, partitions):
    rows = [loan(number=n, amount=amount) for n, amount in enumerate(BOUNDARY_VALUES)]
    loans_df = make_df(spark, rows, LOANS_SCHEMA).repartition(partitions).checkpoint()
    assert outliers.zscore_outliers(loans_df, "loan_amount_000").isEmpty()
    assert compare_outlier_rules(loans_df).where("zscore_outlier").isEmpty()
    update_df = make_df(spark, [delivered(rows[-1], 1)], LOAN_UPDATES_SCHEMA)
    assert (
        not check_loans(update_df, loans_df.where("sequence_number < 3025"))
        .first()
        .zscore_outlier
    )


def test_value_just_above_zscore_threshold_is_flagged(spark):
    df = make_df(spark, BOUNDARY_VALUES, "x long")
    assert (
        outliers.zscore_outliers(df, "x", threshold=1.9599999999999997).count() == 625
    )


def test_full_analysis_does_not_flag_values_at_zscore_threshold(spark, tmp_path):
    # The mean is 1000 and the standard deviation exactly 25, so the bounds are exactly 1000 +/- 49.
    offsets = [1, 2, 3, 4, 5, 6, 8, 22, 30, 38, 46, 49]
    lines = [
        f"2014,1,1,1,VA,A,M,Purchase,Y,{1000 + sign * offset}"
        for offset in offsets
        for sign in (1, -1)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        files=3,
        loan_csv_lines=make_line_rows("loans", [",".join(LOANS_SCHEMA.names), *lines]),
        institution_csv_lines=make_line_rows(
            "lenders", [",".join(INSTITUTIONS_SCHEMA.names)]
        ),
    )
    summary_df = full_analysis_run(spark, data_dir, f"{tmp_path}/out")
    assert summary_df.where("output_name = 'zscore_outliers'").first().row_count == 0


def test_zscore_bounds_are_pushed_down_to_parquet_scan(spark, small_dir):
    assert "PushedFilters: [Or(LessThan(loan_am" in get_physical_plan(
        jobs.zscore_outliers(spark, small_dir)
    )


@pytest.fixture
def incomes(tmp_path):
    raw_incomes = ["0010", " 11 ", "1.2e1", "13", "1000", "1,200", "NaN", None]
    rows = [
        loan(number=n, applicant_income_000=text) for n, text in enumerate(raw_incomes)
    ]
    return write_tables(tmp_path / "data", loans=rows)


def test_outlier_rules_accept_string_columns(spark, incomes):
    options = {"column": "Applicant_Income_000"}
    for job in (jobs.iqr_outliers, jobs.zscore_outliers):
        assert_rows_equal(
            job(spark, incomes, **options).select("sequence_number", "value"),
            [(4, 1000)],
        )
    repaired_df = jobs.mad_replace_outliers(spark, incomes, **options).select(
        "repaired_value"
    )
    assert_rows_equal(repaired_df, zip([10, 11, 12, 13, 12, None, None, None]))


def test_cli_writes_findings_and_repaired_loans(spark, incomes, tmp_path):
    options = "--columns", "APPLICANT_INCOME_000", "state", "--threshold", "1.5"
    cli.main(
        [
            "screen_columns_for_outliers",
            incomes,
            *options,
            "--output",
            f"{tmp_path}/out",
        ]
    )

    findings_df = spark.read.parquet(f"{tmp_path}/out/findings")
    assert_rows_equal(
        findings_df.select(findings_df.columns[3:]),
        [
            (0, "applicant_income_000", 10, False, True, False, 12),
            (4, "applicant_income_000", 1000, True, True, True, 12),
        ],
    )
    loans_df = spark.read.parquet(f"{tmp_path}/out/repaired_loans")
    assert_rows_equal(
        loans_df.select(loans_df.columns[12:14]),
        [("0010", 12), (" 11 ", 11), ("1.2e1", 12), ("13", 13), ("1000", 12)]
        + [("1,200", None), ("NaN", None), (None, None)],
    )
    assert loans_df.where("state_repaired IS NULL").count() == 8


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"columns": ["rate"]}, "rate"),
        ({"columns": []}, "at least"),
        ({"threshold": -1}, "neg"),
    ],
)
def test_invalid_options_raise_descriptive_error(spark, incomes, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        jobs.screen_columns_for_outliers(spark, incomes, **options)
