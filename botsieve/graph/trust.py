"""TrustRank: propagate trust from known humans along follow edges (Gyongyi, Garcia-Molina and Pedersen, 2004).

In each iteration some trust teleports back to the seeds. Collecting that total would trigger a Spark job per
iteration, so a virtual pool vertex holds it instead. The pool's edges encode where the seeds would propagate
that trust. Each iteration is then a single join and aggregation, and several iterations run in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import double, aliased_columns, explode_records
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.edges import Adjacency, follow_edges
from botsieve.operators.scoring import IS_HUMAN, aggregate_account_labels
from botsieve.sources.scratch import ScratchTable, materialize

_ITERATIONS_PER_JOB = 5

# Account vertex ids are prefixed so they cannot collide with the pool vertex id.
_POOL_VERTEX = "'pool'"
_ACCOUNT_VERTEX_TEMPLATE = "'@' || {}"


def trust_rank(
    follows: DataFrame, accounts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the TrustRank score of each account in the graph after the given number of iterations.

    Seeds are the accounts labelled human and never bot, or all accounts if there are none. In each iteration
    an account distributes a ``damping`` fraction of its trust to its followees; the rest teleports to the seeds.
    """
    if iterations < 1:
        raise ValueError("Trust must be passed on at least once")
    edges = materialize(follow_edges(follows))
    vertices = _build_vertices(edges, accounts)
    with Adjacency(materialize(_build_transitions(edges, vertices, damping))) as graph:
        # All trust starts in the pool, so its outgoing edge weights are the result of the first iteration.
        ranks = graph.edges.filter(f"src = {_POOL_VERTEX}").selectExpr(
            "dst AS user_id", "share AS amount"
        )
        for iteration in range(2, iterations + 1):
            ranks = (
                graph.send(ranks)
                .groupBy("user_id")
                .agg(*aliased_columns(amount="sum(amount * share)"))
            )
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                ranks = materialize(ranks)

    teleport_mass = (
        ranks.filter(f"user_id = {_POOL_VERTEX}").selectExpr("sum(amount)").first()[0]
    )
    account_ranks = ranks.filter(f"user_id <> {_POOL_VERTEX}").selectExpr(
        "substr(user_id, 2) AS user_id", "amount"
    )
    return vertices.join(account_ranks, "user_id", "left").selectExpr(
        "user_id",
        "seed_share > 0 AS is_seed",
        f"coalesce(amount, 0) + {double(teleport_mass)} * seed_share AS trust",
    )


def _build_vertices(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account in the graph with its out-degree (``following``) and teleport weight (``seed_share``)."""
    endpoints_expr = explode_records(
        [{"user_id": "src", "follows": 1}, {"user_id": "dst", "follows": 0}]
    )
    vertices = ScratchTable(
        edges.selectExpr(endpoints_expr)
        .groupBy("user_id")
        .agg(*aliased_columns(following="sum(follows)"))
        .join(aggregate_account_labels(accounts), "user_id", "left"),
        size="count(*)",
        humans=f"count_if({IS_HUMAN})",
    )
    is_seed = IS_HUMAN if vertices.figures["humans"] else "true"
    seed_count = vertices.figures["humans"] or vertices.figures["size"] or 1
    return vertices.rows.selectExpr(
        "user_id",
        "following",
        f"IF({is_seed}, {double(1 / seed_count)}, 0) AS seed_share",
    )


def _build_transitions(
    edges: DataFrame, vertices: DataFrame, damping: float
) -> DataFrame:
    """Build the transition edges, where ``share`` is the fraction of trust ``src`` passes to ``dst`` per iteration."""
    src_vertices = vertices.withColumnRenamed("user_id", "src")
    to_followees = (
        SkewAwareGrouping.of(edges, "src")
        .join(edges, src_vertices)
        .selectExpr(
            "src",
            "seed_share",
            f"{_ACCOUNT_VERTEX_TEMPLATE.format('dst')} AS dst",
            f"{double(damping)} / following AS share",
        )
    )
    to_pool = src_vertices.selectExpr(
        "src",
        "seed_share",
        _POOL_VERTEX,
        f"IF(following > 0, 1 - {double(damping)}, 1)",
    )
    from_accounts = to_followees.union(to_pool)
    from_pool = (
        from_accounts.filter("seed_share > 0")
        .groupBy("dst")
        .agg(*aliased_columns(src=_POOL_VERTEX, share="sum(seed_share * share)"))
    )
    return from_accounts.selectExpr(
        f"{_ACCOUNT_VERTEX_TEMPLATE.format('src')} AS src", "dst", "share"
    ).unionByName(from_pool)
