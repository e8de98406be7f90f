"""Data quality checks that compare incoming batches with existing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.numbers import sum_or_zero
from loanloom.operators import outliers
from loanloom.operators.distribution import (
    VALUE,
    WEIGHT,
    Distribution,
    median,
    value_counts,
)
from loanloom.operators.duplicates import newest_per_key
from loanloom.operators.joins import Lookup, join_group_statistics
from loanloom.operators.reshape import COLUMN_NAME, unpivot_columns
from loanloom.schema import (
    AMOUNT,
    BATCH_DATE,
    INCOME,
    LENDER_KEY,
    LENDER_NAME,
    LENDER_ZIP,
    LOAN_KEY,
    VERSION,
)
from loanloom.workspace import checkpoint


def check_loans(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``key_count``, a flag per outlier rule and ``accepted`` to incoming loans.

    Key counts and outlier bounds are computed over the union of existing and incoming loans. A loan
    is accepted if its key is unique in that union and no rule flags its amount as an outlier.
    """
    combined = _union_with_source_flag(delivered, known, *LOAN_KEY, AMOUNT)
    key_counts = combined.groupBy(*LOAN_KEY).agg(
        F.count("*").alias("key_count"), F.max("delivered").alias("delivered")
    )
    with_counts = _join_key_counts(delivered, key_counts, LOAN_KEY)
    flagged = outliers.add_outlier_flags(
        with_counts, AMOUNT, Distribution.of(combined, AMOUNT)
    )
    return flagged.withColumn(
        "accepted",
        (F.col("key_count") == 1) & ~F.greatest(*outliers.OUTLIER_FLAG_COLUMNS),
    )


def check_institutions(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``key_count``, ``version_count``, ``status`` and ``accepted`` to incoming institutions.

    A row is ``new``, and accepted, if its key is unique across existing and incoming rows. A
    duplicate key would fan out the join to loans, so it is rejected: as a ``repeat`` if all rows
    with that key have the same name and ZIP code, otherwise as a ``conflict``.
    """
    compared_columns = (*LENDER_KEY, LENDER_NAME, LENDER_ZIP)
    versions = (
        _union_with_source_flag(delivered, known, *compared_columns)
        .groupBy(*compared_columns)
        .agg(F.count("*").alias("rows"), F.max("delivered").alias("delivered"))
    )
    key_counts = versions.groupBy(*LENDER_KEY).agg(
        F.sum("rows").alias("key_count"),
        F.count("*").alias("version_count"),
        F.max("delivered").alias("delivered"),
    )
    is_new = F.col("key_count") == 1
    status = (
        F.when(is_new, "new")
        .when(F.col("version_count") == 1, "repeat")
        .otherwise("conflict")
    )
    with_counts = _join_key_counts(delivered, key_counts, LENDER_KEY)
    return with_counts.withColumns({"status": status, "accepted": is_new})


def drift(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute null counts, median amount, outlier count and distribution drift per batch.

    ``distribution_gap`` is the Kolmogorov-Smirnov distance between the batch and stored amounts.
    The maximum occurs at, or just below, an amount in the batch, so the stored CDF is only
    evaluated at those amounts.
    """
    batch_distribution = Distribution.from_counts(
        delivered.groupBy(BATCH_DATE, F.col(AMOUNT).alias(VALUE)).agg(
            F.count(AMOUNT).alias(WEIGHT),
            F.count("*").alias("rows"),
            F.count_if(F.col(INCOME).isNull()).alias("no_income"),
        ),
        [BATCH_DATE],
    )
    eval_points = batch_distribution.counts.where(all_not_null(VALUE)).select(
        VALUE, F.lit(0)
    )
    baseline = Distribution.of(
        value_counts(stored, AMOUNT).union(eval_points), VALUE, weight=WEIGHT
    )

    cdf = F.try_divide("running_weight", "overall_weight")
    cdf_below = F.try_divide(
        F.col("running_weight") - F.col(WEIGHT), F.col("overall_weight")
    )
    baseline_cdf = baseline.cumulative().select(
        VALUE, cdf.alias("up_to"), cdf_below.alias("below")
    )
    cdf_diff = F.greatest(
        F.abs(cdf - F.col("up_to")), F.abs(cdf_below - F.col("below"))
    )
    with_baseline = batch_distribution.cumulative().join(baseline_cdf, VALUE, "left")
    outlier_weight = F.when(outliers.is_iqr_outlier(F.col(VALUE)), F.col(WEIGHT))
    return (
        join_group_statistics(
            with_baseline, outliers.compute_iqr_fences(baseline), keys=()
        )
        .groupBy(BATCH_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col(WEIGHT)).alias("missing_amounts"),
            F.sum("no_income").alias("missing_incomes"),
            median().alias("median_amount"),
            sum_or_zero(outlier_weight).alias("outlier_count"),
            F.max(cdf_diff).alias("distribution_gap"),
        )
    )


def summarize_corrections(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Count, per column, how upserting the incoming batches would change matching stored rows.

    A value is ``filled`` if it was null, ``cleared`` if it becomes null, and otherwise ``changed``
    or ``unchanged``. A column that is cleared far more often than filled suggests a faulty
    resubmission. The result is empty if no stored rows would be replaced.
    """
    columns = stored.drop(*LOAN_KEY).columns
    latest = newest_per_key(delivered.where(all_not_null(*LOAN_KEY)), LOAN_KEY, VERSION)
    updates = checkpoint(latest.select(*LOAN_KEY, F.struct(*columns).alias("new")))

    def classify_change(name: str) -> Column:
        old, new = F.col(name), F.col("new")[name]
        return (
            F.when(old.eqNullSafe(new), "unchanged")
            .when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("changed")
            .alias(name)
        )

    changes = (
        Lookup(updates, LOAN_KEY)
        .matching(stored)
        .select(*map(classify_change, columns))
    )
    change_types = ("unchanged", "filled", "cleared", "changed")
    return (
        unpivot_columns(changes, columns, "effect")
        .groupBy(COLUMN_NAME)
        .agg(
            *(
                F.count_if(F.col("effect") == change).alias(f"{change}_rows")
                for change in change_types
            )
        )
    )


def _union_with_source_flag(
    delivered: DataFrame, known: DataFrame, *columns: str
) -> DataFrame:
    return delivered.select(*columns, F.lit(True).alias("delivered")).union(
        known.select(*columns, F.lit(False))
    )


def _join_key_counts(
    delivered: DataFrame, key_counts: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Add per-key counts. Most keys are unique, so join only duplicates and default the rest to 1."""
    duplicate_keys = key_counts.where(
        F.col("delivered") & (F.col("key_count") > 1)
    ).drop("delivered")
    return join_group_statistics(delivered, duplicate_keys, keys).fillna(
        1, duplicate_keys.drop(*keys).columns
    )
