"""Test loading of multiline CSV records. The malformed files are synthetic test data."""

import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom import cli
from loanloom.jobs.multiline import MultilineCsvTable, load_multiline_csv
from loanloom.sources.csv_records import read_text
from tests.comparing import assert_rows_equal, get_data_file_mtimes
from tests.sequential_csv import parse_csv_sequentially


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def table(spark, tmp_path):
    return MultilineCsvTable(
        spark, f"{tmp_path}/out", StructType.fromDDL("id int, note string")
    )


def test_preserves_line_breaks_and_quarantines_one_line_per_unclosed_quote(
    table, inbox
):
    lines = [
        "Id,Note\r\n",
        '1,"one\r\n\r\n""two""\rthree\n"\n',
        "  \n",
        '2,"never closed\n',
        "3,plain\r",
        '4,"too\nmany",fields\n',
        '"5\n",x\n',
        '6,"open at the end',
    ]
    (inbox / "a.csv").write_bytes("".join(lines).encode())
    table.load_from(str(inbox))

    assert_rows_equal(
        table.records().drop("file_name"),
        [
            (2, 5, False, 1, 'one\r\n\r\n"two"\rthree\n'),
            (8, 1, True, None, None),
            (9, 1, False, 3, "plain"),
            (10, 2, True, None, None),
            (12, 2, False, None, "x"),
            (14, 1, True, None, None),
        ],
    )
    quarantined = [
        (8, '2,"never closed'),
        (10, '4,"too\nmany",fields'),
        (14, '6,"open at the end'),
    ]
    assert_rows_equal(table.quarantine().drop("file_name"), quarantined)
    assert table.rows().count() == 3 and table.wrong_headers().isEmpty()


@pytest.mark.parametrize("lines_per_chunk", [1, 3, 10_000])
def test_split_files_match_sequential_parser(
    spark, inbox, tmp_path, configure, lines_per_chunk
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_chunk})
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ',"', '",', " ", "é", "NA", "\r", "\r\n"]
    texts = {
        f"{n}.csv": "".join(rng.choices(tokens + ["\n"] * n, k=3000))
        for n in (2, 5, 12)
    }
    texts["quotes.csv"] = '"\n' * 1000
    texts["long.csv"] = (
        'a,b\n1,"' + "a line of text\n" * 300 + '"\n2,"' + "no end, none\n" * 300
    )
    for name, text in texts.items():
        (inbox / name).write_bytes(text.encode())

    assert (
        read_text(spark, str(inbox / "long.csv")).select("block").distinct().count() > 3
    )
    records_df = load_multiline_csv(
        spark, str(inbox), f"{tmp_path}/out", "a string, b string"
    )
    expected = [
        (name, *record)
        for name in texts
        for record in parse_csv_sequentially(texts[name], 2)
    ]
    assert_rows_equal(
        records_df.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        expected,
    )


def test_reloading_appended_file_recovers_quarantined_record(
    table, inbox, tmp_path, as_on_a_cluster
):
    (inbox / "a.csv").write_text('id,note\n1,a\n2,"cut')
    (inbox / "b.csv.gz").write_bytes(gzip.compress(b'no,match\n3,"b\nc"\n'))
    (inbox / "empty.csv").touch()
    table.load_from(str(inbox))
    (inbox / "a.csv").write_text('id,note\n1,a\n2,"cut\nshort"\n')
    table.load_from(str(inbox))
    mtimes_before = get_data_file_mtimes(tmp_path / "out")
    table.load_from(str(inbox))

    assert get_data_file_mtimes(tmp_path / "out") == mtimes_before
    assert_rows_equal(table.rows(), [(1, "a"), (2, "cut\nshort"), (3, "b\nc")])
    assert table.quarantine().isEmpty()
    assert_rows_equal(table.wrong_headers().select("line_text"), [("no,match",)])


def test_cli_loads_lender_files(spark, inbox, tmp_path):
    (inbox / "a.csv").write_text('header\n2014,007,1,"Oak Bank,\nN.A.",01234\n')
    options = "--columns", "institutions", "--save", f"{tmp_path}/result"
    cli.main(["load_multiline_csv", str(inbox), f"{tmp_path}/out", *options])
    records_df = spark.read.parquet(f"{tmp_path}/result").drop("file_name")
    assert_rows_equal(
        records_df, [(2, 2, False, 2014, "007", 1, "Oak Bank,\nN.A.", "01234")]
    )


def test_empty_directory_produces_empty_table(table, inbox):
    table.load_from(str(inbox))
    assert table.records().isEmpty()
