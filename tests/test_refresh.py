"""Test incremental refresh of the working table and its export, however updates are batched."""

import json

import pytest
from pyspark.sql import functions as F

from loanloom import Register
from loanloom.jobs.prepare import working_table
from loanloom.operators.duplicates import repeat_rows
from loanloom.schema import (
    INSTITUTION_UPDATES_SCHEMA,
    LENDER_KEY,
    LOAN_KEY,
    LOAN_UPDATES_SCHEMA,
)
from loanloom.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.made_up import make_df, lender, loan, make_register


def read_updates(spark, data_dir, predicate="true"):
    table_names = "loan_updates", "institution_updates"
    return Register(
        *(read_table(spark, data_dir, name).where(predicate) for name in table_names)
    )


def make_updates(spark, loans=(), lenders=()):
    return Register(
        make_df(spark, loans, LOAN_UPDATES_SCHEMA),
        make_df(spark, lenders, INSTITUTION_UPDATES_SCHEMA),
    )


@pytest.fixture
def steady(spark):
    """Build a multi-lender register with many tied amounts, so no single row shifts a bin edge."""
    rows = [
        loan(
            lender=f"{n % 40:03d}",
            number=n,
            amount=n // 30 * 10,
            state=("VA", "MD", "DE")[n % 3],
        )
        for n in range(330)
    ]
    return make_register(
        spark, rows, [lender(lender=f"{n:03d}", name=f"Bank {n}") for n in range(40)]
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, as_on_a_cluster):
    counts_df = make_df(
        spark, [("none", 0), ("few", 20), ("mass", 101)], "name string, copies long"
    )
    repeated_df = (
        repeat_rows(counts_df, "copies")
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    assert_rows_equal(repeated_df.groupBy("name").count(), [("few", 20), ("mass", 101)])
    assert repeated_df.where("name = 'mass'").select("task").distinct().count() > 1
