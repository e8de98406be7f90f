"""Connected components by iterative graph contraction.

In each iteration, every node is labeled with the lowest-hash node among itself and its neighbors,
and nodes with the same label are merged. Hashing eliminates a constant fraction of the nodes per
iteration regardless of graph shape, so even a long chain needs only a logarithmic number of
iterations. Fully contracted components drop out of later iterations.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import Lookup
from loanloom.workspace import ScratchSpace, scratch_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to another node to its ``component``.

    ``input_edges`` must have two non-null columns of the same orderable type. The component id is
    one of its nodes, not necessarily the smallest.
    """
    with ScratchSpace(input_edges.sparkSession) as scratch:
        edges = scratch.table(_symmetrize_edges(input_edges.toDF("node", "neighbour")))
        label_history: list[DataFrame] = []
        while not label_history or not edges.isEmpty():
            labels = scratch.table(
                _label_by_min_neighbour(edges, seed=len(label_history))
            )
            label_history.append(labels)
            edges = scratch.table(_contract_edges(edges, Lookup(labels, ["node"])))

        components = label_history.pop()
        while label_history:
            label_lookup = Lookup(components.toDF("component", "final"), ["component"])
            final_label = F.coalesce("final", "component").alias("component")
            components = label_lookup.attach(label_history.pop()).select(
                "node", final_label
            )
            if label_history:
                components = scratch.table(components)
        return scratch_table(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    both_directions = F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    return edges.where(F.col("node") != F.col("neighbour")).select(both_directions)


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("name")
        )
        for column in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(*endpoints)).getField("name").alias("component")
    )


def _contract_edges(edges: DataFrame, label_lookup: Lookup) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges.

    Each pass relabels one endpoint and reverses the edge.
    """
    for _ in range(2):
        edges = (
            label_lookup.attach(edges)
            .select("neighbour", "component")
            .toDF("node", "neighbour")
        )
    return edges.where(F.col("node") != F.col("neighbour")).distinct()
