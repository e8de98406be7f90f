"""Predict loan amounts from applicant, area and tract incomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import parse_number
from loanloom.operators.outliers import Z_THRESHOLD
from loanloom.operators.regression import fit_least_squares
from loanloom.schema import AMOUNT, AREA_INCOME, INCOME, LOAN_KEY, TRACT_INCOME

PREDICTORS = (INCOME, AREA_INCOME, TRACT_INCOME)

# Smaller residuals are floating-point noise, which occurs even with a perfect fit.
_MIN_RESIDUAL = 1e-6


def predict_loan_amounts(loans: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Return each loan's ``expected_amount`` from a log-log regression and an ``outlier`` flag.

    A loan is an outlier if its residual exceeds ``threshold`` standard deviations. Only loans with
    a positive amount and positive applicant, area and tract incomes are included.
    """
    log_features = F.struct(
        *(F.log(parse_number(F.col(name))).alias(name) for name in PREDICTORS)
    )
    # The generator blocks predicate pushdown, so the filter does not parse the values again.
    parsed_df = loans.where(F.col(AMOUNT) > 0).select(
        *LOAN_KEY, AMOUNT, F.inline(F.array(log_features))
    )
    valid_df = parsed_df.where(all_not_null(*PREDICTORS))
    model = fit_least_squares(valid_df, PREDICTORS, F.log(AMOUNT))
    max_residual = max(threshold * model.residual_std, _MIN_RESIDUAL)
    return valid_df.select(
        *LOAN_KEY,
        AMOUNT,
        F.exp(model.predict()).alias("expected_amount"),
        (F.abs(F.log(AMOUNT) - model.predict()) > max_residual).alias("outlier"),
    )
