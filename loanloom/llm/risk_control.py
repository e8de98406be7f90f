"""Calibrate rejection cutoffs with a guaranteed bound on the false rejection rate per stratum.

Implements "Learn then Test" (Angelopoulos et al., 2021). The training split of the labelled rows
yields a sequence of candidate cutoffs, from lenient to strict. On the holdout split, each candidate
gets an exact binomial (Clopper-Pearson) upper bound on the fraction of a stratum's good rows that
the combined rules reject. The significance level is divided among the strata (Bonferroni). Within
a stratum the candidates are nested, so fixed-sequence testing applies with no further correction.
"""

import math
import statistics
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.rows import with_struct_fields
from loanloom.operators.joins import Lookup
from loanloom.workspace import scratch_table, ship_package

# Cutoffs are multiples of 1 / GRID_STEPS.
GRID_STEPS = 200

# Bad rows that a stricter candidate must reject per good row rejected, applied in this order.
TRADEOFF_RATIOS = (300, 100, 30, 10, 3, 1)

Signals = Mapping[str, Column]


@dataclass(frozen=True)
class Thresholds:
    """Rejection rules and their certified cutoffs. Create instances with ``calibrate``.

    ``table`` has one row per ``stratum`` in which a candidate passed, with its ``cutoffs`` by rule
    and the holdout metrics ``n_good``, ``n_good_rejected``, ``n_bad_rejected`` and ``risk_bound``.
    """

    signals: Signals
    table: DataFrame

    def apply(self, df: DataFrame, stratum: Column) -> DataFrame:
        """Add ``failed_rules``, the rules whose signal exceeds the cutoff for the row's stratum."""
        steps = F.struct(
            *(_step(signal).alias(name) for name, signal in self.signals.items())
        )
        packed_df = df.select(F.struct("*"), stratum, steps).toDF(
            "row", "stratum", "steps"
        )
        joined_df = Lookup(self.table.select("stratum", "cutoffs"), ["stratum"]).attach(
            packed_df
        )
        rule_checks = (
            F.when(
                F.col("steps")[name] > F.round(F.col("cutoffs")[name] * GRID_STEPS),
                name,
            )
            for name in self.signals
        )
        failed_rules = F.array_compact(F.array(*rule_checks)).alias("failed_rules")
        return with_struct_fields(joined_df, F.struct(failed_rules), "row.*")


def calibrate(
    labelled_df: DataFrame, signals: Signals, risk: float, confidence: float
) -> Thresholds:
    """Find cutoffs that, with ``confidence``, reject at most ``risk`` of good rows per stratum.

    ``labelled_df`` must have independent rows with a ``stratum``, the booleans ``good`` and
    ``holdout``, and the columns that ``signals`` reference. Signals range from 0 to 1, and higher
    is worse. Each stratum uses the certified candidate with the fewest errors, breaking ties by
    the most lenient. A stratum with too few labels to certify any candidate gets no cutoffs.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    ship_package(labelled_df.sparkSession)
    candidates = []
    for index, cutoffs in enumerate(
        _build_cutoff_sequence(labelled_df.where(~F.col("holdout")), signals)
    ):
        cutoff_struct = F.struct(
            *(F.lit(cutoffs[name] / GRID_STEPS).alias(name) for name in signals)
        )
        exceeds_cutoffs = _exceeds_cutoffs(signals, cutoffs).alias("out")
        candidates.append(
            F.struct(
                F.lit(index).alias("rung"),
                cutoff_struct.alias("cutoffs"),
                exceeds_cutoffs,
            )
        )

    holdout_df = labelled_df.where("holdout")
    is_good = F.col("good")
    is_rejected = F.col("out")
    alpha = (1 - confidence) / max(1, holdout_df.select("stratum").distinct().count())

    @F.arrow_udf("double")
    def compute_risk_bound(failures: pa.Array, trials: pa.Array) -> pa.Array:
        counts = zip(failures.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(k, n, alpha) for k, n in counts], pa.float64()
        )

    metrics_df = (
        holdout_df.select("stratum", "good", F.inline(F.array(*candidates)))
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_good_rejected"),
            F.count_if(~is_good & is_rejected).alias("n_bad_rejected"),
        )
        .withColumn(
            "risk_bound",
            compute_risk_bound.asNondeterministic()("n_good_rejected", "n_good"),
        )
    )
    sort_key = F.struct(F.col("n_good_rejected") - F.col("n_bad_rejected"), "rung")
    best_candidate = F.min_by(F.struct(*metrics_df.columns), sort_key).alias("best")
    selected_df = (
        metrics_df.where(F.col("risk_bound") <= risk)
        .groupBy("stratum")
        .agg(best_candidate)
    )
    return Thresholds(signals, scratch_table(selected_df.select("best.*")))


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate.

    This is the rate at which at most ``failures`` in ``trials`` have probability ``alpha``.
    """
    if failures >= trials:
        return 1.0
    # Terms below this range are negligible in double precision.
    counts = np.arange(max(0, failures - 50 - 10 * math.isqrt(failures)), failures + 1)
    log_factorial = np.vectorize(lambda n: math.lgamma(n + 1))
    log_coefficients = (
        log_factorial(trials) - log_factorial(counts) - log_factorial(trials - counts)
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_terms = (
            log_coefficients
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_terms).sum() > alpha else (low, rate)
    return high


def _step(signal: Column) -> Column:
    """Round the signal up to a grid step. Null maps to 0, so it never exceeds a cutoff."""
    return F.least(F.greatest(F.ceil(signal * GRID_STEPS), F.lit(0)), F.lit(GRID_STEPS))


def _build_cutoff_sequence(
    train_df: DataFrame, signals: Signals
) -> list[dict[str, int]]:
    """Greedily build the sequence of candidate cutoffs, in grid steps.

    The first candidate rejects nothing, and each subsequent one tightens a single rule. Rules are
    scored on the rows that still pass, so they get no credit for rows that are already rejected.
    A pseudocount of one good row is added to the cost to avoid overfitting to mislabelled rows.
    """
    candidates = [dict.fromkeys(signals, GRID_STEPS)]
    bad_rejected, good_rejected = _count_rejections(train_df, signals)
    for ratio in TRADEOFF_RATIOS:
        while (gains := bad_rejected - ratio * (good_rejected + 1)).max() > 0:
            rule_index = gains.max(axis=1).argmax()
            tied_steps = np.flatnonzero(gains[rule_index] == gains.max()).tolist()
            candidates.append(
                candidates[-1]
                | {list(signals)[rule_index]: statistics.median_high(tied_steps)}
            )
            bad_rejected, good_rejected = _count_rejections(
                train_df.where(~_exceeds_cutoffs(signals, candidates[-1])), signals
            )
    return candidates


def _exceeds_cutoffs(signals: Signals, cutoffs: Mapping[str, int]) -> Column:
    return reduce(
        or_, (_step(signal) > cutoffs[name] for name, signal in signals.items())
    )


def _count_rejections(df: DataFrame, signals: Signals) -> np.ndarray:
    """Count the bad and the good rows that each rule would reject at each cutoff."""
    steps = F.posexplode(F.array(*map(_step, signals.values()))).alias("rule", "step")
    histogram = df.select("good", steps).groupBy("good", "rule", "step").count()
    counts = np.zeros((2, len(signals), GRID_STEPS + 1), np.int64)
    for is_good, rule_index, step, count in histogram.collect():
        counts[int(is_good), rule_index, step] = count
    return counts.sum(axis=2, keepdims=True) - counts.cumsum(axis=2)
