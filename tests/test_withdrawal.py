"""Tests for rolling back update batches from a merged table."""

import pytest
from loanloom.errors import MissingTableError
from loanloom.jobs.withdrawal import withdraw_deliveries
from loanloom.schema import LOAN_KEY, UPDATE_ID
from loanloom.sources.tables import read_table
from tests.made_up import delivered, get_batch_dates, loan

BAD_BATCH_DATE = str(*get_batch_dates(1))
UPDATES = [
    delivered(loan(number=2, amount=21), 1, week=0, filed_on=1),
    delivered(loan(number=4, amount=41), 2, week=0, filed_on=9),
    *(
        delivered(loan(number=n, amount=9000), 10 + n, week=1, filed_on=5)
        for n in range(1, 6)
    ),
    delivered(loan(number=5, amount=51), 20, week=2, filed_on=None),
]
# (loan number, amount, update ID, withdrawn update ID, outcome). Loan 4 already had a newer version.
EXPECTED_AFFECTED = [
    (1, 10, None, 11, "restored"),
    (1, 10, None, 11, "restored"),
    (2, 21, 1, 12, "replaced"),
    (3, None, None, 13, "removed"),
    (5, 51, 20, 15, "replaced"),
]
EXPECTED_REMAINING = [(1, 10), (1, 10), (2, 21), (4, 41), (5, 51)]


def amounts(df):
    return df.select("sequence_number", "loan_amount_000")


def select_outcomes(df):
    return df.select("sequence_number", "loan_amount_000", UPDATE_ID, *df.columns[-2:])


def test_withdrawal_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        withdraw_deliveries(spark, str(tmp_path), [BAD_BATCH_DATE])
