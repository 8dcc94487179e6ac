"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected and the number
of edges never increases.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.workspace import materialize_to_parquet

EDGES_PER_TASK = 500_000


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges_df.toDF("a", "b").select(F.inline(F.array(*directed_edges)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the minimum reachable node ID. Component roots are omitted.

    `edges_df` has two integer columns. Edge direction, duplicates and self-loops are ignored.
    """
    cols = edges_df.columns
    edges_df = materialize_to_parquet(
        edges_df.select(
            F.greatest(*cols).alias("node"), F.least(*cols).alias("component")
        )
    )
    # Size partitions by edge count, since the session's shuffle partition count is tuned for much larger inputs.
    num_partitions = max(math.ceil(edges_df.count() / EDGES_PER_TASK), 1)

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize_to_parquet(df.coalesce(num_partitions))

    while True:
        edges_df = checkpoint(edges_df.filter("node > component").distinct())
        neighbours_df = _symmetrize_edges(edges_df)
        stats_df = checkpoint(
            neighbours_df.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            )
        )
        if not stats_df.filter("least < node AND degree > 1").count():
            return edges_df

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        joined_df = neighbours_df.filter("other > node").join(stats_df, "node")
        edges_df = checkpoint(
            joined_df.select(
                F.col("other").alias("node"),
                F.least("node", "least").alias("component"),
            )
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        joined_df = edges_df.join(
            edges_df.groupBy("node").agg(F.min("component").alias("least")), "node"
        )
        src_node = F.when(
            F.col("component") == F.col("least"), F.col("node")
        ).otherwise(F.col("component"))
        edges_df = joined_df.select(
            src_node.alias("node"), F.col("least").alias("component")
        )
