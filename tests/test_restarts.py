"""Batch jobs produce the same tables across restarts, reruns and incremental loads."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from loanloom.jobs.history import VersionHistory
from loanloom.jobs.intake import validate_and_append, store_deduplicated
from loanloom.jobs.totals import refresh_totals
from loanloom.plans import deliveries_sql, loading_sql
from loanloom.plans.loading import full_analysis_run
from loanloom.quality.deliveries import check_institutions, check_loans
from loanloom.schema import (
    INSTITUTION_UPDATES_SCHEMA,
    INSTITUTIONS_SCHEMA,
    LOAN_KEY,
    LOAN_UPDATES_SCHEMA,
    LOANS_SCHEMA,
    UPDATE_ID,
)
from loanloom.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_file_mtimes,
)
from tests.made_up import (
    FIRST_BATCH_DATE,
    delivered,
    get_batch_dates,
    make_df,
    lender,
    loan,
    filter_by_weeks,
)


@pytest.fixture
def loans(spark, odd_dir):
    return read_table(spark, odd_dir, "loans")


@pytest.fixture
def updates(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_updates")


def test_full_analysis_from_csv_resumes_after_interruption(
    spark, odd_dir, tmp_path, stopped
):
    for folder in ("loan_csv", "institution_csv"):
        (tmp_path / folder).mkdir()
        files_sql = f"SELECT file_name, list(line_text ORDER BY line_no) FROM {folder}_lines GROUP BY 1"
        for name, lines in connect_duckdb(odd_dir).sql(files_sql).fetchall():
            (tmp_path / folder / name).write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
    run = partial(full_analysis_run, spark, str(tmp_path), output=str(tmp_path / "out"))

    with stopped(after_publishing=12):
        run()
    partial_run_mtimes = get_data_file_mtimes(tmp_path / "out")
    summary_df = run()

    assert partial_run_mtimes.items() < get_data_file_mtimes(tmp_path / "out").items()
    assert_matches_sql(summary_df.drop("path"), loading_sql.FULL_ANALYSIS_RUN, odd_dir)
    for name, _, path in summary_df.collect():
        output_df = spark.read.parquet(path).drop("path")
        assert_matches_sql(output_df, loading_sql.ANALYSIS_RESULTS[name], odd_dir)

    full_run_mtimes = get_data_file_mtimes(tmp_path / "out")
    run()
    assert get_data_file_mtimes(tmp_path / "out") == full_run_mtimes


@pytest.mark.parametrize("arrivals", [[(0,), (0, 1, 2)], [(0, 2), (0, 2, 3)], [(3,)]])
def test_totals_refresh_incrementally_without_rewriting_files(
    odd_dir, loans, updates, tmp_path, arrivals
):
    for weeks in arrivals:
        refresh_totals(loans, filter_by_weeks(updates, *weeks), str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    refresh_totals(loans, updates, str(tmp_path))
    mtimes_after = get_data_file_mtimes(tmp_path)
    totals_df = refresh_totals(loans, updates, str(tmp_path))

    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_data_file_mtimes(tmp_path).items()
    )
    assert_matches_sql(totals_df, deliveries_sql.REFRESH_MARKET_TOTALS, odd_dir)


def test_totals_include_late_row_for_processed_batch_date(spark, tmp_path):
    existing_df = make_df(spark, [loan()], LOANS_SCHEMA)
    initial_rows = [delivered(loan(number=2, amount=10), 1)]
    late_rows = [delivered(loan(number=3, amount=1000), 2)]
    late_rows += [delivered(loan(number=3, amount=1000, state="MD"), 3, week=1)]
    for rows in (initial_rows, late_rows):
        totals_df = refresh_totals(
            existing_df, make_df(spark, rows, LOAN_UPDATES_SCHEMA), str(tmp_path)
        )
    first_date = FIRST_BATCH_DATE
    second_date = FIRST_BATCH_DATE + timedelta(weeks=1)
    expected = [
        (first_date, "VA", 3, 1110),
        (second_date, "VA", 2, 110),
        (second_date, "MD", 1, 1000),
    ]
    assert_rows_equal(totals_df.drop("as_of_year"), expected)


def test_totals_and_version_history_are_independent_of_batching(
    spark, odd_dir, loans, updates, tmp_path
):
    history = VersionHistory(spark, f"{tmp_path}/history", LOANS_SCHEMA, LOAN_KEY)
    for batch_filter in ("update_id % 3 = 0", "update_id % 3 > 0 OR update_id % 2 = 0"):
        totals_df = refresh_totals(
            loans, updates.where(batch_filter), f"{tmp_path}/totals"
        )
        history.create(loans)
        history.update(updates.where(batch_filter))
    assert_matches_sql(totals_df, deliveries_sql.REFRESH_MARKET_TOTALS, odd_dir)
    assert_matches_sql(history.read(), deliveries_sql.LOAN_VERSION_HISTORY, odd_dir)

    as_of_date = FIRST_BATCH_DATE + timedelta(weeks=1)
    updates_subquery = f"(FROM loan_updates WHERE batch_date <= DATE '{as_of_date}')"
    snapshot_df = history.read_as_of(as_of_date).select(*LOANS_SCHEMA.names, UPDATE_ID)
    assert_matches_sql(
        snapshot_df,
        deliveries_sql.UPSERT_LOANS.replace("loan_updates", updates_subquery),
        odd_dir,
    )


def select_validity_ranges(versions_df):
    return versions_df.select("sequence_number", UPDATE_ID, "valid_from", "valid_to")


def test_late_batch_updates_valid_to_of_all_initial_rows_for_key(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path), LOANS_SCHEMA, LOAN_KEY)
    history.create(
        make_df(spark, [loan(number=n) for n in (1, 1, 2, None)], LOANS_SCHEMA)
    )
    on_time_rows = [
        delivered(loan(number=key), n, 1, filed_on=9)
        for n, key in enumerate([1, 3, None])
    ]
    for rows in (on_time_rows, [], [delivered(loan(number=1), 7, week=0)]):
        history.update(make_df(spark, rows, LOAN_UPDATES_SCHEMA))

    first_date, second_date = get_batch_dates(0, 1)
    expected = [(1, None, None, first_date)] * 2 + [
        (1, 7, first_date, second_date),
        (1, 0, second_date, None),
        (3, 1, second_date, None),
    ]
    assert_rows_equal(
        select_validity_ranges(history.read()),
        expected + [(key, None, None, None) for key in (2, None)],
    )


def test_history_does_not_duplicate_restated_initial_rows(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path), LOANS_SCHEMA, LOAN_KEY)
    history.create(make_df(spark, [loan()], LOANS_SCHEMA))
    rows = [
        loan(valid_to=FIRST_BATCH_DATE),
        loan(update_id=5, valid_from=FIRST_BATCH_DATE),
    ]
    versions_df = make_df(spark, rows, history.read().schema)
    with history.journal.entry() as entry:
        entry.write("restated", versions_df.withColumn("revision", F.lit(entry.number)))
    assert_rows_equal(history.read(), versions_df.collect())


def test_appends_only_valid_loans_idempotently(spark, tmp_path):
    existing_df = make_df(
        spark, [loan(number=n, amount=100 + n) for n in range(20)], LOANS_SCHEMA
    )
    rows = [
        loan(number=50, amount=110),
        loan(number=1, amount=110),
        loan(number=51, amount=9000),
    ]
    rows += [loan(number=52, amount=None), loan(number=51, amount=110)]
    updates_df = make_df(
        spark, [delivered(row, n) for n, row in enumerate(rows)], LOAN_UPDATES_SCHEMA
    )
    for update_count in (3, 5, 5):
        batch_df = updates_df.where(F.col(UPDATE_ID) < update_count)
        result = validate_and_append(existing_df, batch_df, check_loans, str(tmp_path))

    assert_rows_equal(
        result.table.select("sequence_number"), [(n,) for n in (*range(20), 50, 52)]
    )
    reasons_df = result.quarantine.select(UPDATE_ID, "key_count", "zscore_outlier")
    assert_rows_equal(reasons_df, [(1, 2, False), (2, 2, True), (4, 2, False)])


def test_appends_only_new_lenders(spark, tmp_path):
    existing_df = make_df(
        spark, [lender(lender="same"), lender(lender="other")], INSTITUTIONS_SCHEMA
    )
    rows = [
        lender(lender="new"),
        lender(lender="same"),
        lender(lender="other", name=None),
    ]
    updates_df = make_df(
        spark,
        [delivered(row, n) for n, row in enumerate(rows)],
        INSTITUTION_UPDATES_SCHEMA,
    )
    for _ in range(2):
        result = validate_and_append(
            existing_df, updates_df, check_institutions, str(tmp_path)
        )

    assert_rows_equal(
        result.table.select("respondent_id"), [("same",), ("other",), ("new",)]
    )
    assert_rows_equal(
        result.quarantine.select(UPDATE_ID, "status"), [(1, "repeat"), (2, "conflict")]
    )


def test_conflicting_update_quarantines_previously_accepted_row(spark, tmp_path):
    existing_df = make_df(spark, [], INSTITUTIONS_SCHEMA)
    for update_id, name in enumerate(["Alder Bank", "Birch Bank"]):
        batch_df = make_df(
            spark, [delivered(lender(name=name), update_id)], INSTITUTION_UPDATES_SCHEMA
        )
        result = validate_and_append(
            existing_df, batch_df, check_institutions, str(tmp_path)
        )
    assert result.table.count() == 0
    assert_rows_equal(
        result.quarantine.select("key_count", "status"), [(2, "conflict")] * 2
    )


def test_deduplicated_table_has_unique_keys(spark, tmp_path):
    rows = [loan(number=1)] * 2 + [
        loan(number=2),
        loan(number=None),
        loan(number=None, amount=5),
    ]
    for _ in range(2):
        result = store_deduplicated(
            make_df(spark, rows, LOANS_SCHEMA), LOAN_KEY, str(tmp_path)
        )
    assert_rows_equal(result.table.select("sequence_number"), [(1,), (2,)])
    assert_rows_equal(
        result.quarantine.select("loan_amount_000", "copies"), [(100, 1), (5, 1)]
    )
