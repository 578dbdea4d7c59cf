"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.edges import add_reverse_edges
from botsieve.sources.scratch import ScratchTable, compact_partitions, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``vertex`` of a ``(src, dst)`` edge list with a ``component``, the id of one member.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each vertex merges into the vertex with
    the smallest hash among itself and its neighbours. Each iteration removes a constant fraction of vertices
    in expectation, so even a long chain converges in O(log n) iterations over a shrinking graph.
    """
    contractions: list[tuple[DataFrame, SkewAwareGrouping]] = []
    edge_table = ScratchTable(_deduplicate_edges(edges_df), size="count(*)")
    while edge_count := edge_table.figures["size"]:
        bidirectional_df = add_reverse_edges(edge_table.rows)
        grouping = SkewAwareGrouping.of(bidirectional_df, "src", at_most=edge_count)
        hashed_src, hashed_dst = (
            f"struct(xxhash64({len(contractions)}, {endpoint}) AS draw, {endpoint} AS vertex)"
            for endpoint in ("src", "dst")
        )
        targets_df = bidirectional_df.groupBy("src").agg(
            *aliased_columns(target=f"min(least({hashed_src}, {hashed_dst})).vertex")
        )
        mapping_df = materialize(compact_partitions(targets_df, 2 * edge_count))
        contractions.append((mapping_df, grouping))

        contracted_df = edge_table.rows
        for _ in ("src", "dst"):
            contracted_df = grouping.join(contracted_df, mapping_df).selectExpr(
                "dst AS src", "target AS dst"
            )
        previous_table = edge_table
        edge_table = ScratchTable(
            compact_partitions(_deduplicate_edges(contracted_df), edge_count),
            size="count(*)",
        )
        previous_table.discard()

    labels_df = edge_table.rows.selectExpr("src", "dst AS component")
    for mapping_df, grouping in reversed(contractions):
        labels_df = grouping.join(
            mapping_df.selectExpr("src AS vertex", "target AS src"), labels_df, "left"
        ).selectExpr("vertex AS src", "coalesce(component, src) AS component")
    return labels_df.withColumnRenamed("src", "vertex")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
