"""Connected components by randomised contraction, implemented with DataFrame operations.

Each iteration ranks the nodes randomly and merges each into the lowest-ranked of itself and its neighbours.
Any graph shrinks by a constant fraction, so the number of iterations is logarithmic even
for long chains. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from winnowfit.llm.groups import salted_left_join, aggregate_with_salt, salt_column
from winnowfit.session import checkpoint

# Reuse each random ordering for this many iterations, so the small, star-like components that make
# up most graphs collapse into their lowest-ranked node before the ordering changes.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected edges ``a, b``. Each component's id is one of its nodes.

    Duplicate edges, self-loops and edges with a null endpoint are ignored; nodes with no other edge
    are omitted. Every join is salted to handle skew from high-degree nodes.
    """
    edges, merge_history = _normalize_edges(edges), []
    while not edges.isEmpty():
        targets = _merge_targets(edges, seed=len(merge_history) // _STEPS_PER_ORDER)
        merge_history.append(targets.select("node", "component").distinct())
        edges = _normalize_edges(_contract_edges(edges, targets))

    if not merge_history:
        return edges.toDF("node", "component")
    labels = merge_history.pop()
    for previous_labels in reversed(merge_history):
        joined = salted_left_join(
            previous_labels, labels.toDF("component", "merged"), "component", "node"
        )
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return checkpoint(
        valid_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target as ``node, salt, component``, with one row per neighbour salt."""
    bidirectional = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranked = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
        for name in bidirectional.columns
    ]
    salted = bidirectional.withColumn("salt", salt_column(edges, "neighbour"))
    lowest_ranked = aggregate_with_salt(salted, ["node"], first=(F.min, least(*ranked)))
    return checkpoint(
        lowest_ranked.select("node", "salt", col("first.id").alias("component"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.withColumns(
            {"a_salt": salt_column(edges, "b"), "b_salt": salt_column(edges, "a")}
        )
        .join(targets.toDF("a", "a_salt", "new_a"), ["a", "a_salt"])
        .join(targets.toDF("b", "b_salt", "new_b"), ["b", "b_salt"])
        .select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
