"""Shared helpers for imputation models: train/test split, features and model selection."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import holds
from loanloom.schema import SEQUENCE

ROLE = "row_role"
TRAIN, TEST, IMPUTE = "train", "test", "impute"


@dataclass(frozen=True)
class ModelResult:
    """Per-loan predictions (``rows``) and error metrics for the model and its baselines."""

    rows: DataFrame
    errors: DataFrame


def row_role(label: Column) -> Column:
    """Assign ``impute`` if unlabeled, ``test`` for every fifth sequence number, else ``train``."""
    return (
        F.when(label.isNull(), IMPUTE)
        .when(F.col(SEQUENCE) % 5 == 0, TEST)
        .otherwise(TRAIN)
    )


def is_train() -> Column:
    """Return a predicate that selects the training rows."""
    return F.col(ROLE) == TRAIN


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, otherwise 0.0."""
    return holds(condition).cast("double")


def select_best_model(
    df: DataFrame, losses: Mapping[str, Column], parameters: Mapping[str, int]
) -> tuple[str, DataFrame]:
    """Return the best model's name and a report of each model's train and test error.

    Selection uses only the mean training loss, penalized by the number of ``parameters`` per
    training row so that a complex model cannot win by overfitting a small dataset.
    """
    mean_losses = (
        F.avg(F.when(F.col(ROLE) == role, loss)).alias(f"{role}_{name}")
        for name, loss in losses.items()
        for role in (TRAIN, TEST)
    )
    metrics = df.agg(F.count_if(is_train()).alias("rows"), *mean_losses).first()

    def penalized_loss(name: str) -> float:
        penalty = 2 * parameters.get(name, 0) / max(metrics.rows, 1)
        return (metrics[f"{TRAIN}_{name}"] or 0.0) * (1 + penalty)

    best_name = min(losses, key=penalized_loss)
    report = (
        F.struct(
            F.lit(name).alias("model"),
            F.lit(name == best_name).alias("chosen"),
            F.lit(metrics[f"{TRAIN}_{name}"]).cast("double").alias("train_error"),
            F.lit(metrics[f"{TEST}_{name}"]).cast("double").alias("test_error"),
        )
        for name in losses
    )
    return best_name, df.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*report))
    )
