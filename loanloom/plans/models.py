"""Jobs that fit models to the loan register."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models import amounts, income, lenders, purpose
from loanloom.models.holdout import ModelResult
from loanloom.reports import lenders as reports
from loanloom.sources.journal import Journal
from loanloom.sources.tables import read_table
from loanloom.workspace import resolve_output_dir


def impute_applicant_income(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing incomes from other loan features, as an alternative to filling with zero."""
    model_result = income.estimate_incomes(read_table(spark, data_dir, "loans"))
    return _append_error_metrics(model_result, resolve_output_dir(spark, output))


def predict_loan_purpose(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict whether loans with a missing purpose are purchases, so reports can include them."""
    model_result = purpose.estimate_purposes(read_table(spark, data_dir, "loans"))
    return _append_error_metrics(model_result, resolve_output_dir(spark, output))


def expected_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans whose amount is an outlier given the applicant's income and neighbourhood."""
    return amounts.predict_loan_amounts(read_table(spark, data_dir, "loans"))


def lender_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster lenders into business segments by purpose mix, conforming share and loan size."""
    return lenders.segment_lenders(read_table(spark, data_dir, "loans"), segments)


def lender_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lender IDs linked by shared names into entities, across renames and acquisitions."""
    return lenders.resolve_lender_identities(
        read_table(spark, data_dir, "institutions")
    )


def top_lender_groups(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each state's top lenders, counting renamed and merged lenders as one entity."""
    groups = lender_identity_groups(spark, data_dir)
    return reports.get_top_lender_groups(
        read_table(spark, data_dir, "loans"), groups, top
    )


def _append_error_metrics(model_result: ModelResult, output_dir: str) -> DataFrame:
    """Append model and baseline test errors to the ``errors`` table and return the predictions."""
    with Journal(model_result.rows.sparkSession, output_dir).entry() as entry:
        entry.write("errors", model_result.errors)
    return model_result.rows
