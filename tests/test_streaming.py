"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import os
import random
from itertools import count

import pytest

from loanloom.errors import OtherRequestError
from loanloom.plans import streams, streams_sql
from loanloom.schema import (
    CSV_LINES_SCHEMA,
    INSTITUTIONS_SCHEMA,
    LOAN_KEY,
    LOAN_UPDATES_SCHEMA,
    LOANS_SCHEMA,
    TABLE_SCHEMAS,
)
from loanloom.sources.tables import read_table
from loanloom.streaming.arrivals import read_csv_stream, read_parquet_stream
from loanloom.streaming.loading import (
    CsvIngest,
    HeaderedCsvIngest,
    JsonExport,
    LoanUpsert,
)
from loanloom.streaming.monitors import DailyFilings, DuplicateKeys, OutlierAlerts
from loanloom.streaming.reports import StateShares, TopLenders
from tests.comparing import assert_matches_sql, assert_rows_equal, get_data_file_mtimes
from tests.made_up import (
    delivered,
    make_df,
    lender,
    loan,
    generate_dirty_tables,
    write_parquet_file,
)

STREAM_CASES = [
    (CsvIngest, "loan_csv_lines", [], streams_sql.STREAM_CSV_INGEST),
    (JsonExport, "loan_updates", ["institutions"], streams_sql.STREAM_JSON_EXPORT),
    (LoanUpsert, "loan_updates", [], streams_sql.STREAM_LOAN_UPSERT),
    (DuplicateKeys, "loan_updates", ["loans"], streams_sql.STREAM_DUPLICATE_KEYS),
    (OutlierAlerts, "loan_updates", ["loans"], streams_sql.STREAM_OUTLIER_ALERTS),
    (DailyFilings, "loan_updates", [], streams_sql.STREAM_DAILY_FILINGS),
    (StateShares, "loan_updates", [], streams_sql.STREAM_STATE_SHARES),
    (TopLenders, "loan_updates", ["institutions"], streams_sql.STREAM_TOP_LENDERS),
]


@pytest.mark.parametrize(
    ("kind", "table", "static", "statement"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_result_is_independent_of_batching_and_restarts(
    spark, odd_dir, tmp_path, stopped, kind, table, static, statement
):
    rows = generate_dirty_tables()[table]
    random.Random(9).shuffle(rows)

    def write_and_process(*parts):
        for part in parts:
            write_parquet_file(
                tmp_path / "inbox" / f"{part}.parquet",
                rows[part::5],
                TABLE_SCHEMAS[table],
            )
        job = kind(
            spark,
            str(tmp_path / "job"),
            *(read_table(spark, odd_dir, t) for t in static),
        )
        return job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "inbox"), TABLE_SCHEMAS[table], 1)
        )

    write_and_process(0)
    with stopped(after_publishing=0):
        write_and_process(1, 2)
    with stopped(after_publishing=1):
        write_and_process(3)
    assert_matches_sql(write_and_process(4), statement, odd_dir)
    assert_matches_sql(write_and_process(), statement, odd_dir)


def test_running_stream_applies_corrections_and_ignores_stale_updates(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = StateShares(spark, str(tmp_path / "job"))
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), LOAN_UPDATES_SCHEMA)
    steps = [
        (delivered(loan(state="VA"), 1, filed_on=10), [(2014, "VA", 1, 100, 100)]),
        (
            delivered(loan(state="MD", amount=7), 2, filed_on=20),
            [(2014, "MD", 1, 7, 100)],
        ),
        (delivered(loan(state="DE"), 3, filed_on=None), [(2014, "MD", 1, 7, 100)]),
        (delivered(loan(flag="N"), 4, filed_on=20), []),
    ]
    query = job.start(stream_df, every="100 milliseconds")
    try:
        for index, (row, expected) in enumerate(steps):
            write_parquet_file(tmp_path / "next.parquet", [row], LOAN_UPDATES_SCHEMA)
            (tmp_path / "next.parquet").rename(tmp_path / "inbox" / f"{index}.parquet")
            query.processAllAvailable()
            assert_rows_equal(job.result(), expected)
    finally:
        query.stop()


@pytest.fixture
def rank_lenders(spark, tmp_path):
    """Return a function that writes N loans per lender ID and runs TopLenders with the given names."""
    id_counter = count()

    def run_ranking(lender_names, top=10, **loan_counts):
        loan_keys = [
            (key, next(id_counter))
            for key, loan_count in loan_counts.items()
            for _ in range(loan_count)
        ]
        if rows := [delivered(loan(lender=key, number=n), n) for key, n in loan_keys]:
            write_parquet_file(
                tmp_path / "inbox" / f"{next(id_counter)}.parquet",
                rows,
                LOAN_UPDATES_SCHEMA,
            )
        institutions_df = make_df(
            spark,
            [lender(lender=key, name=name) for key, name in lender_names],
            INSTITUTIONS_SCHEMA,
        )
        job = TopLenders(spark, str(tmp_path / "job"), institutions_df, top)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), LOAN_UPDATES_SCHEMA
        )
        return job.catch_up(stream_df).drop("state")

    return run_ranking


def test_existing_loans_are_reranked_when_institutions_or_top_n_change(
    rank_lenders, tmp_path
):
    lender_names = [("a", "Alder"), ("b", "Birch")]
    assert_rows_equal(
        rank_lenders(lender_names, top=1, a=4, b=3, c=2), [(1, "Alder", 4)]
    )
    count_mtimes = get_data_file_mtimes(tmp_path / "job" / "tables")
    assert_rows_equal(rank_lenders(lender_names), [(1, "Alder", 4), (2, "Birch", 3)])

    lender_names += [("c", "Birch")] * 2
    assert_rows_equal(rank_lenders(lender_names), [(1, "Birch", 5), (2, "Alder", 4)])
    ranking_mtimes = get_data_file_mtimes(tmp_path / "job" / "rankings")
    rank_lenders(lender_names[::-1])
    assert get_data_file_mtimes(tmp_path / "job" / "rankings") == ranking_mtimes
    assert get_data_file_mtimes(tmp_path / "job" / "tables") == count_mtimes

    assert_rows_equal(rank_lenders([("a", "Aspen")], a=2), [(1, "Aspen", 6)])


def test_recovers_from_interruption_between_counts_and_ranking(rank_lenders, stopped):
    lender_names = [("a", "Alder")]
    with stopped(after_publishing=1):
        rank_lenders(lender_names, a=2)
    assert_rows_equal(rank_lenders(lender_names), [(1, "Alder", 2)])


def test_resume_rejects_counts_keyed_by_lender_name(rank_lenders, tmp_path):
    (tmp_path / "job" / "tables" / "entry=00000000" / "table=counts").mkdir(
        parents=True
    )
    with pytest.raises(OtherRequestError, match="counts by name"):
        rank_lenders([], a=1)


def test_processes_late_file_with_old_mtime(spark, tmp_path):
    job = DailyFilings(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    write_parquet_file(
        input_dir / "new.parquet", [delivered(loan(), 1)], LOAN_UPDATES_SCHEMA
    )
    job.catch_up(read_parquet_stream(spark, str(input_dir), LOAN_UPDATES_SCHEMA))
    write_parquet_file(
        input_dir / "old.parquet", [delivered(loan(), 2)], LOAN_UPDATES_SCHEMA
    )
    os.utime(input_dir / "old.parquet", (0, 0))
    assert (
        job.catch_up(read_parquet_stream(spark, str(input_dir), LOAN_UPDATES_SCHEMA))
        .first()
        .filing_count
        == 2
    )


def test_rows_with_null_key_columns_are_quarantined(spark, odd_dir, tmp_path):
    job = LoanUpsert(spark, str(tmp_path))
    job.catch_up(
        read_parquet_stream(
            spark, f"{odd_dir}/loan_updates.parquet", LOAN_UPDATES_SCHEMA
        )
    )
    updates_df = read_table(spark, odd_dir, "loan_updates")
    assert_rows_equal(
        job.quarantine(),
        updates_df.exceptAll(updates_df.dropna(subset=LOAN_KEY)).collect(),
    )


def test_csv_files_are_loaded_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CsvIngest(spark, str(tmp_path / "job"))
    # The line with the unclosed quote is a synthetic malformed record.
    (input_dir / "a.csv").write_text('header\n2014,001,1,1,VA,,,,Y,100\n\n2014,"open\n')
    job.catch_up(read_csv_stream(spark, str(input_dir)))
    (input_dir / "b.csv").write_text(
        "header\n2014,002,1,1,MD,,,,Y,7\n2014,002,1,2,MD,,,,Y,NA\n"
    )
    summary_df = job.catch_up(read_csv_stream(spark, str(input_dir)))

    uri_a, uri_b = (f"file:{input_dir}/{name}.csv" for name in "ab")
    assert_rows_equal(summary_df, [(uri_a, 2, 1, 1, 100), (uri_b, 1, 0, 2, 7)])
    assert_rows_equal(job.table.rows().select("state"), [("VA",), ("MD",), ("MD",)])
    assert_rows_equal(job.table.quarantine(), [(uri_a, 4, '2014,"open')])


def make_header(*leading_columns):
    """Build a CSV header with `leading_columns` followed by the remaining loan columns."""
    return ",".join(dict.fromkeys([*leading_columns, *LOANS_SCHEMA.names]))


def test_csv_stream_maps_extra_and_reordered_columns_by_header(spark, tmp_path):
    input_dir = tmp_path / "loan_csv"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    # The line with the unclosed quote is a synthetic malformed record.
    (input_dir / "a.csv").write_text(
        f'{make_header("lien", "loan_amount_000")}\n2,100\n"open\n'
    )
    (input_dir / "b.csv").write_text(
        f"{make_header('loan_amount_000', 'state')}\n7,MD\n\n"
    )
    summary_df = streams.stream_csv_ingest(
        spark, str(tmp_path), output_dir, by_header=True
    )

    uri_a, uri_b = (f"file:{input_dir}/{name}.csv" for name in "ab")
    assert_rows_equal(summary_df, [(uri_a, 1, 1, 1, 100), (uri_b, 2, 0, 1, 7)])
    loans_df = HeaderedCsvIngest(spark, output_dir).table.rows()
    assert_rows_equal(
        loans_df.select("state", "loan_amount_000", "lien"),
        [(None, 100, 2), ("MD", 7, None)],
    )


def test_lines_are_buffered_across_restarts_until_header_arrives(
    spark, tmp_path, stopped
):
    job = HeaderedCsvIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"

    def write_lines(file_name, lines):
        write_parquet_file(
            input_dir / file_name,
            [dict(zip(CSV_LINES_SCHEMA.names, line)) for line in lines],
            CSV_LINES_SCHEMA,
        )

    def process_available():
        return job.catch_up(
            read_parquet_stream(spark, str(input_dir), CSV_LINES_SCHEMA)
        )

    missing_column_lines = [("narrow", 1, "state"), ("narrow", 2, "VA")]
    headerless_line = ("late", 2, "5")
    write_lines("0.parquet", [*missing_column_lines, headerless_line])
    assert_rows_equal(process_available(), [])
    assert_rows_equal(job.held_lines(), [*missing_column_lines, headerless_line])

    write_lines(
        "1.parquet", [("late", 1, make_header("loan_amount_000")), ("late", 3, "6")]
    )
    with stopped(after_publishing=1):
        process_available()
    assert_rows_equal(process_available(), [("late", 1, 0, 2, 11)])
    assert_rows_equal(job.table.rows().select("loan_amount_000"), [(5,), (6,)])
    assert_rows_equal(job.held_lines(), missing_column_lines)
