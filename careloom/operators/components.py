"""Distributed connected components for graphs of any size.

Uses iterative graph contraction, as in Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Each vertex is relabelled with its leader, the highest-ranking vertex
among itself and its neighbours, and the resulting self-loops are dropped. Vertices are ranked by
degree, so a star collapses in one iteration, and then by hash, so a path halves in length. The
number of iterations is therefore logarithmic in the length of the longest path, and each iteration
processes only the graph left by the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.operators.skew import HotKeys, find_hot_keys, salted_join
from careloom.storage.scratch import materialize


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge ``(a, b)`` in both directions, without self-loops or duplicates."""
    return (
        edges_df.where("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return ``degree``, ``component`` and ``component_size`` for each ``vertex`` with an edge.

    ``raw_edges_df`` has the vertex ID columns ``a`` and ``b``. Edge direction, duplicates and
    self-loops are ignored. Each component is identified by its smallest vertex.
    """
    levels: list[DataFrame] = []
    edges_df = materialize(symmetrize_edges(raw_edges_df), "edges")
    while not levels or not edges_df.isEmpty():
        hot_keys = find_hot_keys(edges_df, "a")
        levels.append(
            materialize(
                _choose_leaders(edges_df, hot_keys, seed=len(levels)), "leaders"
            )
        )
        edges_df = materialize(_contract_edges(edges_df, hot_keys, levels[-1]), "edges")

    labels_df = levels.pop()
    while levels:
        final_leaders_df = labels_df.selectExpr(
            "vertex AS leader", "leader AS final_leader"
        )
        labels_df = salted_join(
            levels.pop(), final_leaders_df, "leader", how="left"
        ).selectExpr("vertex", "degree", "coalesce(final_leader, leader) AS leader")
    labels_df = materialize(labels_df, "components")
    components_df = labels_df.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels_df, components_df, "leader").drop("leader")


def _choose_leaders(edges_df: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    def rank_key(vertex_col: str) -> Column:
        return F.expr(
            f"struct(degree, xxhash64({vertex_col}, {seed}) AS draw, {vertex_col} AS id)"
        )

    degrees_df = edges_df.groupBy("b").agg(F.count("*").alias("degree"))
    neighbourhoods_df = (
        salted_join(edges_df, degrees_df, "b", hot_keys)
        .groupBy(F.expr("a AS vertex"))
        .agg(F.max(rank_key("b")).alias("best_neighbour"), F.count("*").alias("degree"))
    )
    leader = F.greatest("best_neighbour", rank_key("vertex"))["id"]
    return neighbourhoods_df.select("vertex", "degree", leader.alias("leader"))


def _contract_edges(
    edges_df: DataFrame, hot_keys: HotKeys, leaders_df: DataFrame
) -> DataFrame:
    for endpoint in ("a", "b"):
        mapping_df = leaders_df.selectExpr(
            f"vertex AS {endpoint}", f"leader AS new_{endpoint}"
        )
        edges_df = salted_join(edges_df, mapping_df, endpoint, hot_keys)
    return (
        edges_df.where("new_a <> new_b")
        .selectExpr("new_a AS a", "new_b AS b")
        .distinct()
    )
