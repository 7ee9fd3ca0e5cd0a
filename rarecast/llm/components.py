"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.frames import left_join_lookup
from rarecast.session import broadcast_bytes, checkpoint_to_parquet

EDGE_BYTES = 64


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges (node, smaller) to one edge from each node to its component's minimum node.

    The minimum nodes have no output row. Neighbourhoods are only aggregated to their minimum,
    never collected, so a component may contain any fraction of the nodes.
    """
    while True:
        edges_df = checkpoint_to_parquet(
            edges_df.filter(F.col("node") != F.col("smaller")).distinct(), "links"
        )
        num_nodes, num_unconverged = _convergence_counts(edges_df)
        if not num_unconverged:
            return edges_df
        can_broadcast = num_nodes * EDGE_BYTES <= broadcast_bytes(edges_df.sparkSession)
        edges_df = _small_star(_large_star(edges_df, can_broadcast), can_broadcast)


def _convergence_counts(edges_df: DataFrame) -> tuple[int, int]:
    """Count all nodes, and the unconverged nodes that are neither a star's centre nor its leaf."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("smaller", "node")).alias("is_larger", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("all"), F.sum("is_larger").alias("down")
    )
    return degrees_df.agg(
        F.count("*"), F.count_if((F.col("down") > 0) & (F.col("all") > 1))
    ).first()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("smaller").alias("lowest"))


def _large_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbors_df = _min_neighbours(edges_df).withColumnRenamed("node", "smaller")
    joined_df = left_join_lookup(
        edges_df, min_neighbors_df, "smaller", F.col("node"), can_broadcast
    )
    return joined_df.select("node", F.coalesce("lowest", "smaller").alias("smaller"))


def _small_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = left_join_lookup(
        edges_df, _min_neighbours(edges_df), "node", F.col("smaller"), can_broadcast
    )
    source_node = F.when(F.col("smaller") == F.col("lowest"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("smaller"))
