"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from loanloom.plans import lenders, market, outliers, quality
from tests.comparing import get_physical_plan


@pytest.fixture
def executed(spark, small_dir, as_on_a_cluster, configure):
    """Provide a function that runs a job and returns its executed physical plan."""
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def run_and_get_plan(job):
        result_df = job(spark, small_dir)
        result_df.collect()
        return get_physical_plan(result_df)

    return run_and_get_plan


def find_loan_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/loans.parquet" in line
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(executed):
    (scan,) = find_loan_scans(executed(market.loan_volume_trend))
    assert "EqualTo(conventional_conforming_flag,Y)" in scan
    assert "In(state, [MD,VA])" in scan
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == [
        "as_of_year",
        "respondent_id",
        "agency_code",
        "state",
        "conventional_conforming_flag",
    ]


@pytest.mark.parametrize(
    "job",
    [
        market.loan_volume_share,
        market.purpose_mix,
        lenders.stack_offsets,
        quality.null_counts,
    ],
)
def test_loans_are_aggregated_before_shuffle_or_join(executed, job):
    plan = executed(job)
    above_scan = plan[: plan.index(find_loan_scans(plan)[0])]
    assert above_scan.rindex("partial_count") > above_scan.rindex("Exchange")
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        lenders.top_lenders_by_year,
        lenders.top_lenders_by_purpose,
        lenders.county_top_lenders,
        lenders.county_lender_concentration,
        lenders.approx_heavy_lenders,
    ],
)
def test_top_k_jobs_scan_loans_once_and_limit_before_shuffle(executed, job):
    plan = executed(job)
    assert len(find_loan_scans(plan)) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        outliers.iqr_outliers,
        outliers.mad_replace_outliers,
        outliers.zscore_outliers,
        quality.unparsable_rows,
        quality.blank_to_null,
    ],
)
def test_row_level_checks_use_no_shuffle_join_or_python_udf(executed, job):
    assert not re.search("Exchange|Join|Python", executed(job))


def test_na_token_filter_is_applied_before_join(executed):
    lines = executed(quality.na_token_rows).splitlines()
    scan_indices = [n for n, line in enumerate(lines) if "FileScan" in line]
    text_scan_indices = [
        n
        for n in scan_indices
        if re.search("applicant_income|respondent_name", lines[n])
    ]
    assert text_scan_indices
    for scan_index in text_scan_indices:
        below_join = "\n".join(lines[:scan_index]).rpartition("Exchange")[2]
        assert "(?i)NA" in below_join
