"""URL allowlists and blocklists of any size, where the longest matching rule takes precedence."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.rows import with_struct_fields
from loanloom.operators.joins import Lookup, typed_literal
from loanloom.workspace import ScratchSpace, scratch_table

# Up to this many rules are inlined as literals and evaluated per row. Larger lists use a join.
MAX_INLINE_RULES = 32

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


class UrlRule(NamedTuple):
    """A rule that allows or blocks URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


# A sequence of rules, or a DataFrame with one column per UrlRule field.
Rules = Sequence[UrlRule] | DataFrame


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the following ``path``.

    Both are empty if the URL is null or has no ``://``. The host includes any port or user info.
    """
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (F.regexp_extract(text, _HOST_AND_PATH, group) for group in (1, 2))
    return _ascii_lower(host).alias("host"), path.alias("path")


def apply_rules(
    pages: DataFrame, rules: Rules, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` matching ``url``, and that rule's ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Block rules win ties in length. A rule's
    host is case-insensitive, a null path is treated as empty, and a null host never matches.
    """
    if not isinstance(rules, DataFrame):
        schema = pa.schema(dict.fromkeys(UrlRule._fields, pa.string()))
        rules_table = pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
        rules = pages.sparkSession.createDataFrame(rules_table)
    if invalid_rules := rules.where("(verdict IN ('allow', 'block')) IS NOT TRUE").take(
        3
    ):
        raise ValueError(f"a rule must allow or block: {invalid_rules}")
    ranked_rules = _rank_rules(rules)

    urls = pages.select(F.struct("*"), *parse_host_and_path(F.col("url"))).toDF(
        "row", *_URL_KEY
    )
    if len(rule_rows := ranked_rules.take(max_inline_rules + 1)) <= max_inline_rules:
        literals = (
            typed_literal(row.best, ranked_rules.schema["best"].dataType)
            for row in rule_rows
        )
        matches = (F.when(_matches_rule(rule), rule) for rule in literals)
        null_rule = F.lit(None).cast(ranked_rules.schema["best"].dataType)
        urls = urls.withColumn("best", F.array_min(F.array(null_rule, *matches)))
    else:
        urls = Lookup(
            _find_best_rules(urls.select(_URL_KEY), ranked_rules), _URL_KEY
        ).attach(urls)
    rule_columns = F.concat("best.suffix", "best.prefix").alias("rule"), "best.verdict"
    return with_struct_fields(urls, F.struct(*_URL_KEY, *rule_columns), "row.*")


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Convert each rule to a ``best`` struct that sorts the highest-priority rule first."""
    suffix = _ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    fields = {
        "shortness": -F.length(F.concat(suffix, prefix)),
        "allows": F.col("verdict") == "allow",
        "suffix": suffix,
        "prefix": prefix,
        "verdict": F.col("verdict"),
    }
    rule_struct = F.struct(
        *(field.alias(name) for name, field in fields.items())
    ).alias("best")
    return rules.where(F.col("host").isNotNull()).select(rule_struct)


def _matches_rule(rule: Column) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(
        F.concat(F.lit("."), rule["suffix"])
    )
    return host_matches & F.col("path").startswith(rule["prefix"])


def _find_best_rules(urls: DataFrame, ranked_rules: DataFrame) -> DataFrame:
    """Find the ``best`` matching rule, if any, per distinct host and path using only equi-joins.

    Each host suffix is joined to the distinct path lengths of its rules, and the URL's path is
    truncated to each length to form a join key. The fan-out is therefore bounded by the longest
    path, even for a site with a million rules.
    """
    with ScratchSpace(urls.sparkSession) as scratch:
        rules = scratch.table(
            ranked_rules.groupBy("best.suffix", "best.prefix").agg(
                F.min("best").alias("best")
            )
        )
        max_depth = rules.agg(F.max(_count_host_labels("suffix"))).first()[0]
        depths = F.sequence(
            F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth))
        )
        suffixes = urls.withColumn("depth", F.explode(depths))
        suffixes = suffixes.withColumn(
            "suffix", F.expr("substring_index(host, '.', -depth)")
        )

        prefix_lengths = rules.groupBy("suffix").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
        host_matches = Lookup(scratch.table(prefix_lengths), ["suffix"]).matching(
            suffixes
        )
        candidates = host_matches.withColumn("length", F.explode("lengths")).where(
            "length <= length(path)"
        )
        prefixes = candidates.select(
            *_URL_KEY, "suffix", F.left("path", "length").alias("prefix")
        )
        rule_matches = Lookup(rules, ["suffix", "prefix"]).matching(prefixes)
        return scratch_table(
            rule_matches.groupBy(_URL_KEY).agg(F.min("best").alias("best"))
        )


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit("[.]")) + 1


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
