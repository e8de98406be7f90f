"""Measure the overlap between corpus filters and what each removes under every filter ordering.

A late filter can look ineffective even if it would catch as much as an earlier one, and false
positives are attributed to whichever filter runs first. The audit exposes both effects. Texts are
scanned once to compute a bitmask of failed filters. Spark counts the masks per ``part``, and a
decision diagram built from those counts evaluates every ordering.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.functions.logic import holds
from loanloom.llm.decision_diagrams import DecisionDiagram
from loanloom.operators.joins import Lookup
from loanloom.workspace import scratch_table, ship_package

# Eight filters already give 40,320 orderings, and the report has one row per ordering and step.
MAX_FILTERS = 8

STANDARD_FILTERS = ("A", "B", "C", "D", "E")


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | str,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``failures`` maps each filter name to a predicate for the rows it removes. ``filter_order`` is
    the filter names joined by ``separator``. The other columns are row counts within the part:

    - ``kept``: rows remaining after the step.
    - ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the step's filter but were removed by an earlier step.
    - ``unique_fails``: rows that fail only this filter.
    - One column per entry in ``losses``: rows removed by the step that match its predicate.
    - ``shapley``: the filter's removals summed over all orderings. Divide by the number of
      orderings to get its Shapley value.

    Null predicates are treated as false, and a null part becomes an empty string. Duplicate rows
    are counted individually, extra columns are ignored, and empty input gives empty output. Each
    task shuffles one row per part and mask, so large parts do not cause skew.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"an audit of every order takes 1 to {MAX_FILTERS} filters")
    ship_package(df.sparkSession)
    losses = losses or {}
    part_key = F.coalesce(
        (F.col(part) if isinstance(part, str) else part).cast("string"), F.lit("")
    )
    mask = sum(
        holds(fails).cast("int") * 2**bit for bit, fails in enumerate(failures.values())
    )
    weights = F.array(F.count("*"), *map(F.count_if, losses.values()))
    masks = df.groupBy(part_key, mask).agg(weights).toDF("part", "mask", "weights")

    count_cols = "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    key_fields = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
    schema = pa.schema(key_fields | dict.fromkeys(count_cols, pa.int64()))
    generate_rows = partial(_generate_audit_rows, list(failures), separator)

    def audit_part(part_masks: pa.Table) -> pa.Table:
        return pa.table(list(zip(*generate_rows(part_masks))), schema=schema)

    return masks.groupBy("part").applyInArrow(audit_part, from_arrow_schema(schema))


def audit_standard_filters(
    docs: DataFrame, labels: DataFrame, part: str = "source"
) -> DataFrame:
    """Run ``audit_filters`` with five common filters, splitting words on ASCII whitespace.

    - A: the text has fewer than 50 words.
    - B: fewer than 65% of its words are distinct (case-sensitive).
    - C: more than 5% of its characters are uppercase A-Z.
    - D: it contains any of ``#$%&*|``.
    - E: it exactly duplicates a document with a smaller ``doc_id`` in any part, even a removed one.

    ``good_lost`` and ``toxic_lost`` count removed documents that have any row in ``labels`` with
    ``quality`` 1 or ``toxic`` 1, respectively. Null text is treated as empty. Null IDs match no
    label and sort last, and rows that share an ID are not duplicates of each other. Each text is
    evaluated in a single task without truncation, and only its SHA-256 digest is shuffled.
    """
    flags = scratch_table(_evaluate_text_filters(docs, part))
    digests = flags.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = Lookup(
        scratch_table(digests.where(F.col("n") > 1).drop("n")), ["digest"]
    )
    is_duplicate = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(
        F.col("doc_id")
    )

    loss_rules = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    positives = labels.where(
        F.col("doc_id").isNotNull() & F.greatest(*loss_rules.values())
    )
    doc_labels = positives.groupBy("doc_id").agg(
        *(F.max(rule).alias(n) for n, rule in loss_rules.items())
    )
    joined = Lookup(scratch_table(doc_labels), ["doc_id"]).attach(
        duplicates.attach(flags)
    )
    failures, losses = (
        {n: F.col(n) for n in names} for names in (STANDARD_FILTERS, loss_rules)
    )
    return audit_filters(joined.withColumn("E", is_duplicate), failures, "part", losses)


def _evaluate_text_filters(docs: DataFrame, part: str) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    filled = docs.select("doc_id", part, F.coalesce(text.cast("string"), F.lit("")))
    tokenized = filled.toDF("doc_id", "part", "text").withColumn(
        "words", F.array_remove(F.split(text, r"\s+"), "")
    )
    n_words, n_distinct = (
        F.array_size(w).cast("long") for w in (words, F.array_distinct(words))
    )
    n_uppercase = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[A-Z]+", "")
    )
    return tokenized.select(
        "doc_id",
        "part",
        (n_words < 50).alias("A"),
        (100 * n_distinct < 65 * n_words).alias("B"),
        (100 * n_uppercase.cast("long") > 5 * F.length(text).cast("long")).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def _generate_audit_rows(
    names: Sequence[str], separator: str, masks: pa.Table
) -> Iterator[tuple]:
    """Yield the audit rows for one part. The first weight of each mask is its row count."""
    part = masks["part"][0].as_py()
    weights = dict(
        zip(masks["mask"].to_pylist(), map(tuple, masks["weights"].to_pylist()))
    )
    orderings = list(DecisionDiagram(weights, len(names)).steps_of_every_order())
    fail_counts = {
        first_step.filter: first_step.removed[0] for first_step, *_ in orderings
    }
    shapley = [0] * len(names)
    for step in chain.from_iterable(orderings):
        shapley[step.filter] += step.removed[0]

    for steps in orderings:
        order = separator.join(names[step.filter] for step in steps)
        for step_num, (filter_idx, kept, (removed, *losses), unique) in enumerate(
            steps, 1
        ):
            redundant = fail_counts[filter_idx] - removed
            yield part, order, step_num, kept[0], removed, redundant, unique[
                0
            ], *losses, shapley[filter_idx]
