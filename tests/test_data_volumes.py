"""Tests that tables too large to broadcast give the same rows with low shuffle, memory and I/O."""

import gzip
import json
from pathlib import Path

import pytest

from loanloom.cli import get_available_jobs
from loanloom.operators import joins
from loanloom.operators.duplicates import duplicate_keys
from loanloom.plans import loading_sql
from loanloom.settings import BROADCAST_BYTES
from loanloom.sources import folders
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import delivered, make_df, lender, loan, write_tables

LOAN_COUNT = 3000


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write skewed synthetic loans: three lenders hold 90%, and a few are duplicated or updated."""
    loans = [
        loan(
            lender=f"{n % 3 if n % 10 else n // 30:03d}",
            number=n,
            amount=n % 50,
            purpose=("Purchase", "Refinance")[n % 7 > 2],
        )
        for n in range(LOAN_COUNT - 60)
    ]
    lenders = [lender(lender=f"{n:03d}", name=f"Bank {n}") for n in range(1, 95)]
    updates = [
        delivered(row | {"state": "MD"}, n, 8) for n, row in enumerate(loans[::50])
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        loans=loans + loans[:30] + [row | {"state": "DE"} for row in loans[30:60]],
        institutions=lenders,
        loan_updates=updates,
        institution_updates=[delivered(lender(lender="050", name="Birch Bank"), 1)],
    )


@pytest.fixture
def outgrown(configure):
    """Lower the size thresholds so the institutions table, update keys and exports exceed them."""
    configure(
        {
            BROADCAST_BYTES.name: "3000",
            "spark.loanloom.plainJsonRecords": "500",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def run(spark, market_dir, outgrown, tmp_path):
    """Provide a function that runs a job and returns its result and stage metrics."""
    sc = spark.sparkContext

    def run_job(name):
        sc.addJobTag(tag := tmp_path.name)
        try:
            result = get_available_jobs()[name](spark, market_dir).checkpoint()
        finally:
            sc.removeJobTag(tag)
        jvm_context = sc._jsc.sc()
        tracker = sc.statusTracker()
        jvm_context.listenerBus().waitUntilEmpty()
        job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
        stage_ids = {
            stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds
        }
        # Long sessions evict skipped stages first; those never ran, so they have no metrics.
        retained_ids = filter(tracker.getStageInfo, stage_ids)
        return result, [
            jvm_context.statusStore().lastStageAttempt(stage) for stage in retained_ids
        ]

    return run_job


def count_full_shuffles(stages):
    """Count the stages whose shuffle write exceeds half the loan count."""
    return sum(stage.shuffleWriteRecords() > LOAN_COUNT / 2 for stage in stages)


def passes(stages):
    """Count full scans of the loans, from either the source or a materialized copy."""
    return sum(stage.inputRecords() // LOAN_COUNT for stage in stages)


def assert_compressed(manifest):
    rows = manifest.collect()
    assert sum(row.row_count for row in rows) == LOAN_COUNT
    for row in rows:
        files = list(Path(row.path.removeprefix("file:")).glob("part-*"))
        assert {file.suffix for file in files} == {".gz"}
        lines_per_file = [
            gzip.decompress(file.read_bytes()).splitlines() for file in files
        ]
        assert max(map(len, lines_per_file)) <= 500
        states = [
            json.loads(line)["state"] for lines in lines_per_file for line in lines
        ]
        assert states == [row.state] * row.row_count


def assert_matches_nested_loop_join(spark, lookup_cls):
    left = list(enumerate([None, None, *range(400), *[7] * 200, *[8] * 200, *[9] * 50]))
    right = list(enumerate([None, *range(0, 600, 2), *[8] * 50, 7]))
    df = make_df(spark, left, "row int, key int")
    lookup = lookup_cls(make_df(spark, right, "entry int, key long"), ["key"])
    matched = [
        (row, key, entry)
        for row, key in left
        for entry, right_key in right
        if key == right_key
    ]
    unmatched = [
        (row, key)
        for row, key in left
        if all(key != right_key for _, right_key in right)
    ]
    assert_rows_equal(lookup.matching(df), matched)
    assert_rows_equal(lookup.unmatched(df), unmatched)
    assert_rows_equal(lookup.attach(df), matched + [(*row, None) for row in unmatched])


def test_skewed_lookup_matches_nested_loop_join(spark, outgrown):
    assert_matches_nested_loop_join(spark, joins.SkewedLookup)


def test_unsorted_writes_restores_session_config(spark, configure):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with folders.unsorted_writes(spark):
        with folders.unsorted_writes(spark):
            pass
        assert int(spark.conf.get(config_key)) > 0
    assert spark.conf.get(config_key, None) is None
    configure({config_key: "3"})
    with folders.unsorted_writes(spark):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == "3"


def test_product_export_is_compressed_and_avoids_full_shuffle(run):
    manifest, stages = run("json_export_by_product")
    assert_compressed(manifest)
    assert count_full_shuffles(stages) == 0


def test_sparse_lookup_matches_nested_loop_join(spark, outgrown):
    assert_matches_nested_loop_join(spark, joins.SparseLookup)


def test_sparse_lookup_matches_nan_and_signed_zero(spark, outgrown):
    lookup_df = make_df(spark, [float("nan"), *map(float, range(200))], "key double")
    df = make_df(spark, [float("nan"), -0.0, 0.5, None], "key double")
    assert_rows_equal(
        joins.SparseLookup(lookup_df, ["key"]).unmatched(df), [(0.5,), (None,)]
    )


def test_selected_states_export_round_trips_through_compressed_files(run, market_dir):
    records, stages = run("json_export_selected_states")
    assert_matches_sql(records, loading_sql.JSON_EXPORT_SELECTED_STATES, market_dir)
    assert 0 < sum(stage.outputBytes() for stage in stages) < 100 * LOAN_COUNT


def test_state_export_is_compressed_and_avoids_full_shuffle(run):
    manifest, stages = run("json_export_by_state")
    assert_compressed(manifest)
    assert count_full_shuffles(stages) == 0


def test_enrich_loans_avoids_full_shuffle(run, market_dir):
    loans, stages = run("enrich_loans")
    assert_matches_sql(loans, loading_sql.ENRICH_LOANS, market_dir)
    assert count_full_shuffles(stages) == 0


@pytest.mark.parametrize(("size", "broadcast"), [(0, True), (62, True), (63, False)])
def test_materialized_lookup_chooses_same_join_strategy(
    spark, outgrown, size, broadcast
):
    lookup_df = make_df(spark, [None, *range(100)][:size], "key int")
    materialized = joins.Lookup.stored(lookup_df, ["key"])
    baseline = joins.Lookup(lookup_df, ["key"])
    assert materialized._fits_broadcast == baseline._fits_broadcast == broadcast
    df = make_df(spark, [None, 3, 3, 200], "key int")
    assert_rows_equal(materialized.unmatched(df), baseline.unmatched(df).collect())


def test_duplicate_keys_counts_skewed_keys_after_repartitioning(spark, configure):
    configure({"spark.loanloom.keyRowsPerTask": "100"})
    keys = make_df(spark, [None, None, 3, *range(500), *[7] * 400], "key int")
    assert_rows_equal(duplicate_keys(keys, ["key"]), [(None, 2), (3, 2), (7, 401)])


def test_profile_and_clean_loans_avoids_full_shuffle(run, market_dir):
    loans, stages = run("profile_and_clean_loans")
    assert_matches_sql(loans, loading_sql.PROFILE_AND_CLEAN_LOANS, market_dir)
    assert count_full_shuffles(stages) == 0


def test_prepare_loans_avoids_full_shuffle(run, market_dir):
    loans, stages = run("prepare_loans")
    assert_matches_sql(loans, loading_sql.PREPARE_LOANS, market_dir)
    assert count_full_shuffles(stages) == 0


def test_prepare_loans_computes_lender_counts_once(run, market_dir):
    loans, stages = run("prepare_loans")
    assert_matches_sql(loans, loading_sql.PREPARE_LOANS, market_dir)
    # Five scans: counts by lender, counts by amount, two for the split join, and the read-back.
    assert passes(stages) == 5


def test_skew_profile_from_key_counts_matches_profile_from_rows(spark, outgrown):
    df = make_df(spark, [*range(400), *[None] * 300, *[7] * 200, *[8] * 200], "key int")
    lookup_df = make_df(spark, [*range(0, 600, 2), *[None] * 80, *[8] * 80], "key long")
    buckets = joins._Buckets.between(df, lookup_df, ["key"])
    hot_hashes, residual_profile = joins.SkewedLookup(
        lookup_df, ["key"]
    )._popular_hashes(df, buckets.key_hash())
    shuffled_df = df.join(
        hot_hashes, buckets.key_hash() == hot_hashes["_key_hash"], "anti"
    )
    assert 0 < shuffled_df.count() < df.count()
    assert (
        residual_profile.parts(buckets)
        == joins.SkewProfile(shuffled_df).parts(buckets)
        != {}
    )


def test_loan_purpose_error_aggregation_scales_task_count_with_input(run, configure):
    configure({"spark.loanloom.keyRowsPerTask": "100"})
    predictions, stages = run("predict_loan_purpose")
    assert (
        predictions.where("purchase_probability BETWEEN 0.01 AND 0.99").count()
        == LOAN_COUNT
    )
    reduce_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > LOAN_COUNT / 2
    ]
    assert [stage.numTasks() for stage in reduce_stages] == [LOAN_COUNT // 100]
