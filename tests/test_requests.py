"""Stored output is reused only when the job request matches the one that produced it."""

import json
from functools import partial

import pytest

from loanloom.cli import get_available_jobs
from loanloom.errors import OtherRequestError
from loanloom.plans.market import state_report_pack
from loanloom.schema import LOANS_SCHEMA
from loanloom.sources.requests import REQUEST_FILE, JobRequest
from tests.comparing import assert_rows_equal, get_data_file_mtimes
from tests.made_up import loan, write_parquet_file, write_tables


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        loan(number=n, amount=n, state="MD" if n == 10 else "VA") for n in range(11)
    ]
    return write_tables(tmp_path / "data", loans=rows)


def test_report_pack_is_reused_only_for_equivalent_requests(spark, data_dir, tmp_path):
    run_report_pack = partial(state_report_pack, spark, data_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="no columns"):
        run_report_pack("VA", ["colour"])
    initial_rows = run_report_pack("VA", ["county_name"]).collect()
    initial_mtimes = get_data_file_mtimes(tmp_path)
    assert_rows_equal(run_report_pack([" va", "VA"], ["County_Name"]), initial_rows)

    with pytest.raises(
        OtherRequestError, match=r"states was \['VA'\] and is now \['MD'\]"
    ):
        run_report_pack("MD", ["county_name"])
    with pytest.raises(OtherRequestError, match="dimensions was"):
        run_report_pack("VA", ["loan_purpose_description"])
    assert get_data_file_mtimes(tmp_path) == initial_mtimes
    saved_request = json.loads(
        (tmp_path / "out" / "state_reports" / REQUEST_FILE).read_text()
    )
    assert saved_request.keys() == {
        "job",
        "states",
        "dimensions",
        "input loans",
        "input institutions",
    }


def test_empty_report_pack_can_be_rerun(spark, data_dir, tmp_path):
    for _ in range(2):
        assert state_report_pack(spark, data_dir, f"{tmp_path}/out", "ZZ", []).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "market_rollup",
        "prepare_loans",
        "profile_and_clean_loans",
        "screen_columns_for_outliers",
        "sorted_year_extract",
        "state_report_pack",
    ],
)
def test_resume_rejects_changed_input(spark, data_dir, tmp_path, stopped, name):
    run = partial(get_available_jobs()[name], spark, data_dir, output=f"{tmp_path}/out")
    with stopped(after_publishing=1):
        run()
    write_parquet_file(
        tmp_path / "data" / "loans.parquet" / "part-9.parquet", [loan()], LOANS_SCHEMA
    )
    with pytest.raises(OtherRequestError, match="input loans was 1 files"):
        run()


def test_full_analysis_resume_rejects_changed_states(
    spark, data_dir, tmp_path, stopped
):
    run = partial(
        get_available_jobs()["full_analysis_run"], spark, data_dir, f"{tmp_path}/out"
    )
    with stopped(after_publishing=1):
        run("VA")
    with pytest.raises(OtherRequestError, match="states was"):
        run("MD")


def test_rejects_output_dir_without_request_metadata(spark, tmp_path):
    with pytest.raises(OtherRequestError, match="does not say"):
        JobRequest.of(spark, "counting", {}).table(
            str(tmp_path), partial(spark.range, 3)
        )
