"""Predict whether a loan is a purchase or a refinance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import clamp
from loanloom.models.holdout import (
    ROLE,
    ModelResult,
    select_best_model,
    indicator,
    is_train,
    row_role,
)
from loanloom.operators.duplicates import aggregate_per_key
from loanloom.operators.joins import SkewedLookup, join_group_statistics
from loanloom.operators.regression import LinearModel, fit_logistic_regression
from loanloom.register import is_conforming
from loanloom.reports.affordability import loan_to_income
from loanloom.schema import (
    LENDER_ID_COLUMNS,
    LOAN_KEY,
    PURCHASE,
    PURPOSE,
    REFINANCE,
    YEAR,
)
from loanloom.workspace import scratch_table

# Pseudo-count for smoothing a lender's purchase rate toward the rate for the year.
_PRIOR_LOANS = 8
# Loan-to-income ratios outside this range are mostly filing errors and are clipped to it.
_LOAN_TO_INCOME_BOUNDS = (0.5, 10.0)


def estimate_purposes(loans: DataFrame) -> ModelResult:
    """Predict the purchase probability of loans whose purpose is purchase, refinance or null.

    A logistic regression combines the purchase rates of the loan's year and lender with its
    conforming flag and loan-to-income ratio. Each rate alone serves as a baseline. Errors are mean
    log losses, averaged per loan key first so that duplicates carry no extra weight.
    """
    purpose = F.col(PURPOSE)
    df = loans.where(purpose.isNull() | purpose.isin(PURCHASE, REFINANCE)).select(
        *LOAN_KEY,
        PURPOSE,
        row_role(purpose).alias(ROLE),
        indicator(purpose == PURCHASE).alias("purchase"),
        indicator(is_conforming()).alias("conforming"),
        loan_to_income().alias("leverage"),
    )
    train_df = df.where(is_train())
    df = _add_leave_one_out_counts(df, train_df, "year", [YEAR])
    df = _add_leave_one_out_counts(df, train_df, "lender", LENDER_ID_COLUMNS)
    year_rate = _smoothed_rate("year", prior=F.lit(0.5), prior_loans=2)
    features = {
        "year_odds": _log_odds(year_rate),
        "lender_odds": _log_odds(
            _smoothed_rate("lender", prior=F.lit(0.5), prior_loans=2)
        ),
        "blended_odds": _log_odds(_smoothed_rate("lender", year_rate, _PRIOR_LOANS)),
        "conforming": F.col("conforming"),
        "leverage": F.zeroifnull(
            F.log(clamp(F.col("leverage"), *_LOAN_TO_INCOME_BOUNDS))
        ),
        "no_leverage": indicator(F.col("leverage").isNull()),
    }
    output_cols = [*LOAN_KEY, PURPOSE, ROLE]
    df = scratch_table(
        df.withColumns(features).select(*output_cols, "purchase", *features)
    )

    initial_model = LinearModel(slopes={"blended_odds": 1.0})
    combined_model = fit_logistic_regression(
        df.where(is_train()), list(features), df.purchase, initial_model
    )
    models = {
        "year_baseline": LinearModel(slopes={"year_odds": 1.0}),
        "lender_baseline": LinearModel(slopes={"lender_odds": 1.0}),
        "combined": combined_model,
    }
    mean_losses = (
        F.avg(_log_loss(model.probability())).alias(name)
        for name, model in models.items()
    )
    key_losses_df = aggregate_per_key(df, [*LOAN_KEY, ROLE], *mean_losses)
    losses = {name: F.col(name) for name in models}
    best_name, errors_df = select_best_model(
        key_losses_df, losses, parameters={"combined": len(features)}
    )
    probability = models[best_name].probability().alias("purchase_probability")
    return ModelResult(df.select(*output_cols, probability), errors_df)


def _add_leave_one_out_counts(
    df: DataFrame, train_df: DataFrame, prefix: str, keys: Sequence[str]
) -> DataFrame:
    """Add the loan and purchase counts of the training rows in each row's group.

    A training row is excluded from its own counts to prevent target leakage.
    """
    row_values = {
        f"{prefix}_loans": F.lit(1.0),
        f"{prefix}_purchases": F.col("purchase"),
    }
    counts_df = train_df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in row_values.items())
    )
    loo_counts = {
        name: F.zeroifnull(name) - value * indicator(is_train())
        for name, value in row_values.items()
    }
    return join_group_statistics(df, counts_df, keys, SkewedLookup).withColumns(
        loo_counts
    )


def _smoothed_rate(prefix: str, prior: Column, prior_loans: int) -> Column:
    purchase_count = F.col(f"{prefix}_purchases")
    loan_count = F.col(f"{prefix}_loans")
    return (purchase_count + prior * prior_loans) / (loan_count + prior_loans)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _log_loss(probability: Column) -> Column:
    return -F.log(F.abs(1 - F.col("purchase") - probability))
