"""Infer labels from conflicting verdicts, weighting each source by estimated reliability (Dawid and Skene, 1979).

The sources are the snapshot and each reviewer. Expectation maximisation alternates between estimating each
source's confusion matrix and each account's bot probability. Accounts with identical votes have the same
probability, so the iterations run over distinct vote patterns rather than individual accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import IS_BOT, IS_HUMAN, ensure_label_column
from botsieve.operators.verdicts import NORMALIZED_VERDICT, IS_DECISIVE
from botsieve.sources.scratch import ScratchTable, materialize

# The class prior is estimated alongside the sources by modelling it as an extra source that votes on every account.
_PRIOR_VOTE = "struct(struct('prior' AS kind, string(NULL) AS reviewer) AS source, boolean(NULL) AS says_bot)"
_LOG_ODDS = """ln(CASE
    WHEN says_bot THEN on_bot / on_human
    WHEN NOT says_bot THEN (1 - on_bot) / (1 - on_human)
    ELSE prior_odds END)"""


def estimate_consensus(
    verdicts: DataFrame, raw: DataFrame, iterations: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Return each reviewed account's ``vote_count`` and ``bot_probability``, and each source's vote count and reliability.

    A reviewer's vote is their latest bot or human verdict on the account. Verdicts with a null reviewer count
    as one source. Each distinct snapshot label of a reviewed account adds one vote. Estimates use Laplace
    smoothing with one pseudo-count per outcome, so no source is treated as perfectly reliable.
    """
    if iterations < 1:
        raise ValueError("It takes at least one iteration")
    account_votes = (
        _build_votes(verdicts, raw)
        .groupBy("user_id")
        .agg(*aliased_columns(votes="sort_array(collect_list(vote))"))
    )
    accounts = materialize(
        with_columns(account_votes, pattern="unhex(sha2(to_json(votes), 256))")
    )
    patterns = accounts.groupBy("pattern").agg(
        *aliased_columns(accounts="count(*)", votes="first(votes)")
    )
    initial_estimates = with_columns(
        patterns,
        p="size(filter(votes, vote -> vote.says_bot)) / size(votes)",
        votes=f"array_append(votes, {_PRIOR_VOTE})",
    )
    state = ScratchTable(initial_estimates, size="count(*)")
    by_source = SkewAwareGrouping.of(
        state.rows.selectExpr("inline(votes)"), "source", at_most=state.figures["size"]
    )
    for iteration in range(1, iterations + 1):
        exploded_votes = state.rows.selectExpr(
            "pattern", "accounts", "p", "inline(votes)"
        )
        reliability = _estimate_reliability(exploded_votes)
        posterior = aliased_columns(
            votes="collect_list(struct(source, says_bot))",
            p=f"1 / (1 + exp(-sum({_LOG_ODDS})))",
        )
        updated = (
            by_source.join(exploded_votes, reliability)
            .groupBy("pattern", "accounts")
            .agg(*posterior)
        )
        previous_state = state
        state = ScratchTable(updated)
        if iteration < iterations:
            previous_state.discard()

    account_posteriors = SkewAwareGrouping.of(accounts, "pattern").join(
        accounts, state.rows.select("pattern", "p")
    )
    return (
        account_posteriors.selectExpr(
            "user_id", "bigint(size(votes)) AS vote_count", "p AS bot_probability"
        ),
        reliability.filter("source.kind <> 'prior'").selectExpr(
            "source.*",
            "vote_count",
            "on_bot AS bot_vote_on_bot",
            "on_human AS bot_vote_on_human",
        ),
    )


def _build_votes(verdicts: DataFrame, raw: DataFrame) -> DataFrame:
    reviewer_votes = (
        with_columns(verdicts, finding=NORMALIZED_VERDICT)
        .filter(IS_DECISIVE)
        .groupBy("user_id", "reviewer")
        .agg(
            *aliased_columns(
                kind="'desk'",
                says_bot="max_by(finding = 'bot', struct(decided_at, verdict_id))",
            )
        )
    )
    snapshot_votes = (
        ensure_label_column(raw)
        .filter(f"{IS_BOT} OR {IS_HUMAN}")
        .select(
            "user_id",
            *aliased_columns(
                reviewer="string(NULL)", kind="'snapshot'", says_bot=IS_BOT
            ),
        )
        .distinct()
        .join(reviewer_votes, "user_id", "left_semi")
    )
    vote_expr = "struct(struct(kind, reviewer) AS source, says_bot) AS vote"
    return reviewer_votes.unionByName(snapshot_votes).selectExpr("user_id", vote_expr)


def _estimate_reliability(exploded_votes: DataFrame) -> DataFrame:
    """Estimate each source's true-positive and false-positive rates from each pattern's bot probability ``p``."""
    expected_bots = "accounts * p"
    expected_humans = "accounts * (1 - p)"
    return exploded_votes.groupBy("source").agg(
        *aliased_columns(
            vote_count="sum(accounts)",
            on_bot=f"(sum(IF(says_bot, {expected_bots}, 0)) + 1) / (sum({expected_bots}) + 2)",
            on_human=f"(sum(IF(says_bot, {expected_humans}, 0)) + 1) / (sum({expected_humans}) + 2)",
            prior_odds=f"(sum({expected_bots}) + 1) / (sum({expected_humans}) + 1)",
        )
    )
