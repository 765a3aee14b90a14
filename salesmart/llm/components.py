"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import materialize
from salesmart.operators.joins import balanced_lookup


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    `input_edges` must have two non-null columns of the same type. Each iteration is materialized in
    the checkpoint directory, so losing an executor only requires rerunning that executor's tasks.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = input_edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.distinct())
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.where("moved").isEmpty():
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its current root points to, if any."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("onward")
    )
    keyed_edges = edges.select("node", F.col("root").alias("via"))
    return balanced_lookup(keyed_edges, min_roots, "via").select(
        "node",
        F.coalesce("onward", "via").alias("root"),
        F.isnotnull("onward").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    is_min_root = F.col("root") == F.col("smallest")
    return (
        edges.join(min_roots, "node")
        .select(
            F.when(is_min_root, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("smallest").alias("root"),
            (F.col("moved") | ~is_min_root).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
