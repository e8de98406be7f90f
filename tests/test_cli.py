"""Tests for the command-line interface."""

import csv

import pytest

from loanloom import cli
from loanloom.plans.lenders import top_lenders_by_year
from tests.comparing import assert_rows_equal
from tests.made_up import lender, loan, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_available_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "top_lenders_by_year",
            small_dir,
            "--states",
            "md",
            "--top",
            "3",
            "--save",
            output_path,
        ]
    )
    assert capsys.readouterr().out.count("|MD") == 3
    assert_rows_equal(
        spark.read.parquet(output_path),
        top_lenders_by_year(spark, small_dir, "MD", 3).collect(),
    )


def run_and_read_result(spark, tmp_path, *args):
    cli.main([*args, "--save", f"{tmp_path}/result"])
    return spark.read.parquet(f"{tmp_path}/result")


@pytest.fixture
def eleven_loans(tmp_path):
    rows = [loan(amount=n, state="DE" if n == 10 else "VA") for n in range(11)]
    return write_tables(tmp_path / "data", loans=rows)


def test_loan_amount_trend_supports_all_states(spark, tmp_path, eleven_loans):
    trend = run_and_read_result(
        spark, tmp_path, "loan_amount_trend", eleven_loans, "--states", "all"
    )
    assert_rows_equal(trend, [(2014, "VA", 45), (2014, "DE", 10)])


def test_loan_amount_size_dimension_is_case_insensitive(spark, tmp_path, eleven_loans):
    options = "--dimension", "Loan_Amount_Size", "--top", "1"
    metrics = run_and_read_result(
        spark, tmp_path, "market_metrics", eleven_loans, *options
    )
    assert_rows_equal(
        metrics.select("loan_amount_size", "total_loan_volume"), [("Small", 2)]
    )


def test_report_pack_state_partition_is_independently_readable(
    spark, tmp_path, eleven_loans
):
    options = "--dimensions", "Agency_Code", "--output", f"{tmp_path}/out"
    cli.main(["state_report_pack", eleven_loans, *options])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/state_reports/state_part=DE"),
        [
            ("DE", 2014, "state", "DE", 1, 10, 9.09, 18.18),
            ("DE", 2014, "agency_code", "1", 1, 10, 100, 100),
        ],
    )


def test_ingests_csv_with_extra_and_reordered_columns_by_header(spark, tmp_path):
    (tmp_path / "institution_csv").mkdir()
    header = "Assets,Respondent_ZIP_Code,Respondent_Name_TS,Agency_Code,Respondent_ID,As_of_Year"
    (tmp_path / "institution_csv" / "a.csv").write_text(
        f"{header}\n70,01234,Oak,1,007,2014\n"
    )
    result = run_and_read_result(
        spark, tmp_path, "ingest_institutions_csv", str(tmp_path), "--by-header"
    )
    assert_rows_equal(result, [(2014, "007", 1, "Oak", "01234", 70)])


def test_analyzes_csv_files_with_extra_and_reordered_columns(spark, tmp_path):
    sources = {
        "loans.csv": [
            loan(number=n, amount=n) | {"Lien Status": "First"} for n in range(30)
        ],
        "lenders.csv": [lender() | {"Parent.Name": "Oak, Inc"}],
    }
    for name, rows in sources.items():
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, sorted(rows[0]))
            writer.writeheader()
            writer.writerows(rows)

    paths = [str(tmp_path / name) for name in (*sources, "out")]
    cli.main(["analyze_csv_files", *paths, "--by-header"])
    prepared_loans = spark.read.parquet(str(tmp_path / "out" / "prepare_loans"))
    assert_rows_equal(
        prepared_loans.select(
            "respondent_id", "loan_amount_000", "lien_status", "parent_name"
        ),
        [("001", n, "First", "Oak, Inc") for n in range(30)],
    )
