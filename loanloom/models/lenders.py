"""Entity resolution and segmentation of lenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import all_not_null
from loanloom.functions.text import normalize_code
from loanloom.models.holdout import indicator
from loanloom.operators.clustering import refine_clusters
from loanloom.operators.components import connected_components
from loanloom.operators.joins import Lookup, join_group_statistics
from loanloom.operators.ranking import OrderedGroups
from loanloom.register import is_conforming
from loanloom.schema import AMOUNT, LENDER_ID_COLUMNS, LENDER_NAME, PURCHASE, PURPOSE
from loanloom.workspace import checkpoint

# Normalized names that do not identify a lender.
PLACEHOLDER_NAMES = ("", "NA")

# A feature with a smaller standard deviation across lenders varies only by rounding error.
_MIN_STDDEV = 1e-12


def resolve_lender_identities(institutions: DataFrame) -> DataFrame:
    """Return each lender with the smallest lender id in its group and the group size.

    Lenders that ever shared a name, ignoring case and padding, belong to the same group. Matching
    is transitive, so groups extend across name changes and acquisitions.
    """
    names_df = institutions.where(all_not_null(*LENDER_ID_COLUMNS)).select(
        F.struct(*LENDER_ID_COLUMNS).alias("node"),
        normalize_code(F.col(LENDER_NAME)).alias("name"),
    )
    names_df = checkpoint(names_df.distinct())
    # Link each lender to the smallest id with the same name to avoid generating all pairs.
    shared_names_df = (
        names_df.where(~F.col("name").isin(*PLACEHOLDER_NAMES))
        .groupBy("name")
        .agg(F.min("node").alias("first"), F.count("*").alias("bearers"))
        .where(F.col("bearers") > 1)
    )
    edges_df = (
        Lookup(checkpoint(shared_names_df), ["name"])
        .matching(names_df)
        .select("node", "first")
    )

    components_df = connected_components(edges_df)
    group_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    linked_df = join_group_statistics(components_df, group_stats_df, ["component"])
    canonical_id = F.coalesce("smallest", "node")
    return (
        names_df.select("node")
        .distinct()
        .join(linked_df, "node", "left")
        .select(
            "node.*",
            *(canonical_id[name].alias(f"group_{name}") for name in LENDER_ID_COLUMNS),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def segment_lenders(loans: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each lender's purchase share, conforming share, loan size and k-means ``segment``.

    Features are scaled by their standard deviation across lenders. Clusters are initialized as
    equal-sized groups ordered by loan size, so segment numbers are deterministic.
    """
    features = {
        "purchase_fraction": indicator(F.col(PURPOSE) == PURCHASE),
        "conforming_fraction": indicator(is_conforming()),
        "mean_log_amount": F.log(AMOUNT),
    }
    profiles_df = (
        loans.where(all_not_null(*LENDER_ID_COLUMNS) & (F.col(AMOUNT) > 0))
        .groupBy(*LENDER_ID_COLUMNS)
        .agg(*(F.avg(feature).alias(name) for name, feature in features.items()))
    )
    ordered_by_size = OrderedGroups.of(
        profiles_df, (), ["mean_log_amount", *LENDER_ID_COLUMNS]
    )
    lenders_df = checkpoint(ordered_by_size.running_sums(lenders=F.lit(1)))
    stddevs = lenders_df.agg(
        *(F.zeroifnull(F.stddev_pop(name)) for name in features)
    ).first()
    scales = {
        name: stddev
        for name, stddev in zip(features, stddevs, strict=True)
        if stddev > _MIN_STDDEV
    }
    initial_segment = F.ceil(
        F.col("running_lenders") * num_segments / F.col("overall_lenders")
    ).cast("int")
    segment = refine_clusters(lenders_df, scales, initial_segment, num_segments)
    return lenders_df.select(*profiles_df.columns, segment.alias("segment"))
