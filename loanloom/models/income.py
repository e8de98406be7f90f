"""Impute missing or unparseable applicant incomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import clamp, parse_number, parse_positive
from loanloom.models.holdout import (
    ROLE,
    ModelResult,
    select_best_model,
    indicator,
    is_train,
    row_role,
)
from loanloom.operators.regression import fit_least_squares, fit_huber_regression
from loanloom.register import is_conforming
from loanloom.schema import (
    AMOUNT,
    AREA_INCOME,
    INCOME,
    LOAN_KEY,
    PURCHASE,
    PURPOSE,
    TRACT_INCOME,
)
from loanloom.workspace import scratch_table

# Prevents exp() from overflowing or underflowing to zero in double precision.
_MAX_LOG_INCOME = 700.0


def estimate_incomes(loans: DataFrame) -> ModelResult:
    """Predict the applicant income for each loan with a positive amount.

    Log income is regressed on the amount, the area and tract incomes, the purpose and the
    conforming flag. The baseline is a linear regression on log amount alone. Errors are mean
    absolute log ratios.
    """
    numeric_features = {
        "amount": F.log(AMOUNT),
        "area": F.log(parse_number(F.col(AREA_INCOME))),
        "tract": F.log(parse_number(F.col(TRACT_INCOME))),
    }
    binary_features = {
        "purchase": indicator(F.col(PURPOSE) == PURCHASE),
        "conforming": indicator(is_conforming()),
    }
    output_cols = [*LOAN_KEY, AMOUNT, "reported_income", ROLE]
    df = scratch_table(
        loans.where(F.col(AMOUNT) > 0)
        .withColumns(
            {
                "reported_income": parse_positive(F.col(INCOME)),
                **numeric_features,
                **binary_features,
            }
        )
        .withColumn(ROLE, row_role(F.col("reported_income")))
        .select(*output_cols, *numeric_features, *binary_features)
    )
    df = _winsorize_and_impute(
        df.withColumn("log_amount", F.col("amount")), list(numeric_features)
    )

    target = F.log("reported_income")
    train_df = df.where(is_train())
    models = {
        "amount_baseline": fit_least_squares(train_df, ["log_amount"], target),
        "loan_and_area": fit_huber_regression(
            train_df, [*numeric_features, *binary_features], target
        ),
    }
    best_name, errors_df = select_best_model(
        df,
        losses={
            name: F.abs(model.predict() - target) for name, model in models.items()
        },
        parameters={name: len(model.slopes) for name, model in models.items()},
    )
    model = models[best_name]
    estimate = F.exp(clamp(model.predict(), -_MAX_LOG_INCOME, _MAX_LOG_INCOME))
    is_trained = F.lit(bool(model.slopes))
    prediction = F.when(is_trained, estimate).alias("predicted_income")
    return ModelResult(df.select(*output_cols, prediction), errors_df)


def _winsorize_and_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    """Clip each column to the central 99% of its training values and fill nulls with the median.

    Sentinel values such as an amount of 99999 would otherwise bias the fit and produce extreme
    predictions.
    """
    percentiles = (
        F.percentile_approx(name, [0.005, 0.5, 0.995], 1000) for name in columns
    )
    winsorized = {}
    for name, quantiles in zip(
        columns, df.where(is_train()).agg(*percentiles).first(), strict=True
    ):
        lower, median, upper = quantiles or (0.0, 0.0, 0.0)
        winsorized[name] = clamp(F.coalesce(name, F.lit(median)), lower, upper)
    return df.withColumns(winsorized)
