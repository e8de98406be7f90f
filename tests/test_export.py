"""Test JSON exports by parsing them with the standard library JSON parser."""

import json
import re
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanloom import Register
from loanloom.jobs.prepare import working_table
from loanloom.plans import shared_sql as sql
from loanloom.plans.loading import json_records
from loanloom.schema import CONFORMING_LIMIT, LOAN_KEY
from tests.comparing import connect_duckdb
from tests.made_up import lender, loan, make_register

STATES = ("VA", "va", "VA ", "", "07", "7", "a/b=c%", "_x", "😀" * 300)


@pytest.fixture(scope="module")
def market(spark):
    loans = [
        loan(state=state, amount=10 * n)
        for n, state in enumerate((*STATES, "VA", None))
    ]
    loans += [loan(state="DE", flag="N", amount=500, conforming_limit_000=float("nan"))]
    loans += [
        loan(purpose=purpose, amount=None)
        for purpose in (None, "", "PURCHASE", "no-value")
    ]
    return make_register(
        spark, loans, [lender(name='"Å"\\\n', respondent_zip_code=None)]
    )


def read_json_records(directory):
    assert Path(directory).is_dir()
    files = Path(directory).glob("*.json")
    lines = (line for file in files for line in file.read_bytes().splitlines())
    return [json.loads(line) for line in lines]


def test_working_table_preserves_extra_columns(market):
    extended_register = Register(
        market.loans.withColumns({"note": F.lit("loan"), "Lien.Status": F.lit(1)}),
        market.institutions.withColumns(
            {"note": F.lit("lender"), "Parent.Name": F.lit("Oak")}
        ),
    )
    row = working_table(extended_register).first()
    assert (row.note_x, row.note_y, row["Lien.Status"], row["Parent.Name"]) == (
        ("loan", "lender", 1, "Oak")
    )


def test_json_records_match_conforming_rows_of_working_table(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(f"""
        SELECT * REPLACE ({sql.FINITE_LIMIT} AS {CONFORMING_LIMIT}) FROM {sql.PREPARED} WHERE {sql.CONFORMING}
    """)
    rows = json_records(spark, odd_dir).collect()
    records = [json.loads(row.record) for row in rows]
    assert [row[:4] for row in rows] == [
        itemgetter(*LOAN_KEY)(record) for record in records
    ]
    assert {tuple(record) for record in records} == {tuple(sorted(expected.columns))}
    assert Counter(map(itemgetter(*expected.columns), records)) == Counter(
        expected.fetchall()
    )
