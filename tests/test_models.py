"""Test the models against brute-force reference fits and on held-out rows."""

import random
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.errors import ConvergenceError
from loanloom.models.amounts import predict_loan_amounts
from loanloom.models.income import estimate_incomes
from loanloom.models.lenders import segment_lenders, resolve_lender_identities
from loanloom.models.purpose import estimate_purposes
from loanloom.operators import clustering
from loanloom.operators.components import connected_components
from loanloom.plans import models
from loanloom.plans import shared_sql as sql
from loanloom.schema import (
    INCOME,
    INSTITUTIONS_SCHEMA,
    LENDER_ID_COLUMNS,
    LOANS_SCHEMA,
    PURPOSE,
    SEQUENCE,
    YEAR,
)
from loanloom.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.made_up import make_df, lender, loan

FEATURES = ["purchase_fraction", "conforming_fraction", "mean_log_amount"]


@pytest.fixture(params=["small_dir", "medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_row_role_sql(label_col):
    return f"""CASE WHEN {label_col} IS NULL THEN 'impute' WHEN sequence_number % 5 = 0 THEN 'test'
               ELSE 'train' END AS row_role"""


def test_expected_amounts_match_numpy_least_squares(spark, data_dir):
    rows = connect_duckdb(data_dir).sql(f"""
        SELECT {sql.LOAN_KEY}, loan_amount_000, {sql.number("applicant_income_000")} AS a,
               {sql.number("ffiec_median_family_income")} AS b,
               {sql.number("tract_to_msa_md_income_pct")} AS c
        FROM loans WHERE loan_amount_000 > 0 AND a > 0 AND b > 0 AND c > 0
    """).fetchall()
    log_values = np.log([row[4:] for row in rows])
    design_matrix = np.column_stack([np.ones(len(rows)), log_values[:, 1:]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 0])[0]
    residuals = log_values[:, 0] - fitted
    is_outlier = np.abs(residuals) > 1.96 * residuals.std()
    expected = [
        (*row[:5], np.exp(fit), flag)
        for row, fit, flag in zip(rows, fitted, is_outlier)
    ]
    assert_rows_equal(models.expected_amount_outliers(spark, data_dir), expected)


def test_perfect_fit_on_constant_and_collinear_incomes_has_no_outliers(spark):
    loans = [
        loan(
            amount=3 * n,
            applicant_income_000=str(n),
            tract_to_msa_md_income_pct=str(2 * n),
        )
        for n in range(1, 200)
    ]
    for row in predict_loan_amounts(make_df(spark, loans, LOANS_SCHEMA)).collect():
        assert (row.expected_amount, row.outlier) == (
            pytest.approx(row.loan_amount_000),
            False,
        )


def test_income_model_matches_or_beats_amount_baseline(spark, data_dir, tmp_path):
    result_df = models.impute_applicant_income(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT {sql.LOAN_KEY}, loan_amount_000, if(income > 0, income, NULL) AS reported_income,
               {build_row_role_sql("reported_income")}
        FROM (SELECT *, {sql.number(INCOME)} AS income FROM loans) WHERE loan_amount_000 > 0
    """
    assert_matches_sql(result_df.drop("predicted_income"), expected_sql, data_dir)

    pdf = result_df.toPandas()
    assert np.isfinite(np.log(pdf.predicted_income)).all()
    train = pdf[pdf.row_role == "train"]
    test = pdf[pdf.row_role == "test"]
    coefficients = np.polyfit(
        np.log(train.loan_amount_000), np.log(train.reported_income), 1
    )
    y_true = np.log(test.reported_income)
    baseline_mae = np.abs(
        np.polyval(coefficients, np.log(test.loan_amount_000)) - y_true
    ).mean()
    model_mae = np.abs(np.log(test.predicted_income) - y_true).mean()
    assert model_mae <= 1.01 * baseline_mae

    report = spark.read.parquet(str(tmp_path)).toPandas().set_index("model")
    assert report.test_error["amount_baseline"] == pytest.approx(baseline_mae)
    assert report.test_error[report.chosen].item() == pytest.approx(model_mae)


def test_purpose_model_beats_year_and_lender_baselines(spark, data_dir, tmp_path):
    result_df = models.predict_loan_purpose(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT {sql.LOAN_KEY}, {PURPOSE}, {build_row_role_sql(PURPOSE)}
        FROM loans WHERE coalesce({PURPOSE} IN ('Purchase', 'Refinance'), true)
    """
    assert_matches_sql(result_df.drop("purchase_probability"), expected_sql, data_dir)

    pdf = result_df.fillna(-1).fillna("?").toPandas()
    assert pdf.purchase_probability.between(0, 1, "neither").all()
    is_train = pdf.row_role == "train"
    is_test = pdf.row_role == "test"
    is_purchase = pdf[PURPOSE] == "Purchase"
    weights = 1 / pdf[is_test].groupby(
        [YEAR, *LENDER_ID_COLUMNS, SEQUENCE]
    ).row_role.transform("size")

    def log_loss(probability):
        losses = -np.log(np.where(is_purchase, probability, 1 - probability))
        return np.average(losses[is_test], weights=weights)

    def smoothed_rate(keys):
        groups = [pdf[key] for key in keys]
        purchase_counts, loan_counts = (
            x.groupby(groups).transform("sum")
            for x in (is_train & is_purchase, is_train)
        )
        return (purchase_counts + 1) / (loan_counts + 2)

    baselines = {
        "year_baseline": log_loss(smoothed_rate([YEAR])),
        "lender_baseline": log_loss(smoothed_rate(LENDER_ID_COLUMNS)),
    }
    report = spark.read.parquet(str(tmp_path)).toPandas().set_index("model")
    assert report.test_error[list(baselines)].to_dict() == pytest.approx(baselines)
    assert report.test_error[report.chosen].item() == pytest.approx(
        log_loss(pdf.purchase_probability)
    )
    if is_test.sum() >= 500:
        assert log_loss(pdf.purchase_probability) < min(baselines.values())


@pytest.mark.parametrize(
    ("estimate", "label", "other_answer"),
    [(estimate_incomes, INCOME, "777"), (estimate_purposes, PURPOSE, "Purchase")],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, small_dir, estimate, label, other_answer
):
    loans_df = read_table(spark, small_dir, "loans")
    loans_df = loans_df.where(F.col(PURPOSE).isin("Purchase", "Refinance"))
    altered_label = F.when(F.col(SEQUENCE) % 5 == 0, other_answer).otherwise(
        F.col(label)
    )
    before_df = estimate(loans_df).rows
    after_df = estimate(loans_df.withColumn(label, altered_label)).rows
    compared_cols = [*LENDER_ID_COLUMNS, SEQUENCE, before_df.columns[-1]]
    assert_rows_equal(
        after_df.select(compared_cols), before_df.select(compared_cols).collect()
    )


@pytest.mark.parametrize("lenders", [1, 40])
@pytest.mark.parametrize("noise", [0.0, 0.5])
def test_purpose_model_does_not_overfit_deterministic_or_random_labels(
    spark, lenders, noise
):
    rng = random.Random(6)
    lender_ids = [rng.randrange(lenders) for _ in range(3000)]
    is_purchase = np.array(
        [(lender_id % 2 == 0) != (rng.random() < noise) for lender_id in lender_ids]
    )
    loans = [
        loan(
            lender=str(lender_id),
            number=n,
            purpose="Purchase" if is_purchase[n] else "Refinance",
        )
        for n, lender_id in enumerate(lender_ids)
    ]
    errors = estimate_purposes(make_df(spark, loans, LOANS_SCHEMA)).errors.collect()
    best_baseline = min(
        row.test_error for row in errors if row.model.endswith("baseline")
    )
    assert next(row.test_error for row in errors if row.chosen) <= 1.01 * best_baseline


def test_empty_training_set_predicts_null_income_and_uniform_purpose_probability(spark):
    loans_df = make_df(spark, [loan(number=5)], LOANS_SCHEMA)
    assert estimate_incomes(loans_df).rows.first().predicted_income is None
    assert estimate_purposes(loans_df).rows.first().purchase_probability == 0.5


def assert_valid_segments(pdf):
    stddevs = pdf[FEATURES].std(ddof=0)
    points = (pdf[FEATURES] / stddevs).loc[:, stddevs > 1e-12]

    def inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(pdf.segment).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    amount_quartiles = (pdf.mean_log_amount.rank(method="first") - 1) * 4 // len(pdf)
    assert inertia(pdf.segment) <= 1.05 * inertia(amount_quartiles) + 1e-12


def test_segments_converge_and_match_or_beat_amount_quartile_inertia(spark, data_dir):
    result_df = models.lender_segments(spark, data_dir)
    profiles_sql = f"""
        SELECT respondent_id, agency_code,
               count(*) FILTER ({PURPOSE} = 'Purchase') / count(*) AS purchase_fraction,
               count(*) FILTER ({sql.CONFORMING}) / count(*) AS conforming_fraction,
               avg(ln(loan_amount_000)) AS mean_log_amount
        FROM loans WHERE loan_amount_000 > 0 AND {sql.all_not_null("respondent_id, agency_code")}
        GROUP BY ALL
    """
    assert_matches_sql(result_df.drop("segment"), profiles_sql, data_dir)
    assert_valid_segments(result_df.toPandas())


@pytest.mark.parametrize(
    "amounts", [[100] * 60 + [101, 500, 9000], list(range(100, 140))]
)
def test_all_segments_are_used_when_only_amounts_differ(spark, amounts):
    loans = [loan(lender=str(n), amount=amount) for n, amount in enumerate(amounts)]
    assert_valid_segments(
        segment_lenders(make_df(spark, loans, LOANS_SCHEMA)).toPandas()
    )


def test_identical_lenders_share_a_segment(spark):
    loans = [loan(lender=str(n)) for n in range(9)]
    assert (
        segment_lenders(make_df(spark, loans, LOANS_SCHEMA))
        .select("segment")
        .distinct()
        .count()
        == 1
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1500)]
    edges_df = make_df(
        spark, [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_rows_equal(
        components_df.drop("component"), [(0, 501), (1000, 500), (2000, 2)]
    )


def test_takeovers_link_lenders_but_placeholder_names_do_not(spark):
    institutions = [
        lender(2012, "c", "Große Bank"),
        lender(2013, "b", " GROSSE BANK\t"),
        lender(2014, "b", "Oak"),
        lender(2014, "d", "oak"),
        *(
            lender(2014, lender_id, name)
            for lender_id in "ae"
            for name in ("na ", " ", None)
        ),
        lender(2014, None, "Oak"),
    ]
    groups_df = resolve_lender_identities(
        make_df(spark, institutions, INSTITUTIONS_SCHEMA)
    )
    assert_rows_equal(
        groups_df.select("respondent_id", "group_respondent_id", "group_size"),
        [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("e", "e", 1)],
    )


@pytest.mark.parametrize(
    "job",
    [
        models.impute_applicant_income,
        models.predict_loan_purpose,
        models.expected_amount_outliers,
        models.lender_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_oscillating_centroids_raise_convergence_error(spark, monkeypatch):
    centroids = cycle([{1: {"x": 0.0}, 2: {"x": 1.0}}, {1: {"x": 1.0}, 2: {"x": 0.0}}])
    monkeypatch.setattr(clustering, "_step", lambda *_: (next(centroids), 1.0))
    with pytest.raises(ConvergenceError):
        clustering.refine_clusters(
            spark.range(2).toDF("x"), {"x": 1.0}, start=None, k=2
        )
