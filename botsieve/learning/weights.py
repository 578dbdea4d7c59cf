"""Fit signal weights and calibrate rule scores to probabilities using labelled data."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    create_local_df,
    with_columns,
)
from botsieve.operators.scoring import (
    IS_BOT,
    IS_HUMAN,
    count_signal_patterns,
    ensure_label_column,
)
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.scratch import ScratchTable

INTERCEPT = "intercept"

# Twenty flags give about a million combinations, the most the solver should hold in memory.
_MAX_SIGNALS = 20
_MAX_NEWTON_STEPS = 200


def fit_signal_weights(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on the signal flags, penalised by ``l2_penalty`` times their squared coefficients.

    The loss depends only on the bot and human counts for each combination of flags. A single
    aggregation collects those counts, so the table is scanned only once.
    """
    if len(rules.signals) > _MAX_SIGNALS:
        raise ValueError(f"Weights can be fitted for at most {_MAX_SIGNALS} signals")
    patterns = count_signal_patterns(scored, rules).toArrow()
    bots = patterns["bots"].to_numpy()
    humans = patterns["humans"].to_numpy()
    terms = {**{rule.signal: rule.weight for rule in rules}, INTERCEPT: None}
    coefficients = [None] * len(terms)
    if bots.any() and humans.any():
        flags = (
            patterns["flags"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(patterns), -1)
        )
        coefficients = _minimise_log_loss(flags, bots, humans, l2_penalty).tolist()
    num_training_rows = int(bots.sum() + humans.sum())
    return create_local_df(
        scored.sparkSession,
        [
            (*term, coefficient, num_training_rows)
            for term, coefficient in zip(terms.items(), coefficients, strict=True)
        ],
        "term string, current_weight int, coefficient double, training_rows bigint",
    )


def apply_signal_weights(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Append ``bot_probability`` using ``weights``, the output of :func:`fit_signal_weights` (one row per term)."""
    rows = weights.take(_MAX_SIGNALS + 2)
    if len(rows) > _MAX_SIGNALS + 1:
        raise ValueError(
            f"Weights can be applied for at most {_MAX_SIGNALS} signals and the intercept"
        )
    terms = (
        double(row.coefficient) + ("" if row.term == INTERCEPT else f" * {row.term}")
        for row in rows
    )
    return with_columns(
        scored, bot_probability=f"1 / (1 + exp(-({' + '.join(terms)})))"
    )


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Return the observed bot rate and its isotonic regression fit for each score among labelled rows."""
    rates = ScratchTable(
        ensure_label_column(scored)
        .filter(f"{IS_BOT} OR {IS_HUMAN}")
        .groupBy("raw_score", "risk_score")
        .agg(
            *aliased_columns(
                labelled_count="count(*)",
                bot_count=f"count_if({IS_BOT})",
                observed_rate=f"count_if({IS_BOT}) / count(*)",
                position="double(raw_score)",
            )
        ),
        size="count(*)",
    )
    if not rates.figures["size"]:
        return rates.rows.withColumnRenamed("position", "bot_probability")
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="observed_rate",
        weightCol="labelled_count",
        predictionCol="bot_probability",
    )
    return (
        regression.fit(rates.rows)
        .transform(rates.rows)
        .drop("position")
        .orderBy("raw_score")
    )


def _minimise_log_loss(
    flags: np.ndarray, bots: np.ndarray, humans: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise log loss by Newton's method with step halving. The last coefficient is the unpenalised intercept."""
    design = np.column_stack([flags, np.ones(len(flags))])
    ridge = np.append(np.full(flags.shape[1], l2_penalty), 0)
    total = bots.sum() + humans.sum()
    bot_fraction = bots / total
    row_fraction = (bots + humans) / total

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            row_fraction @ np.logaddexp(0, log_odds)
            - bot_fraction @ log_odds
            + ridge @ coefficients**2
        )

    beta = np.append(np.zeros(flags.shape[1]), np.log(bots.sum() / humans.sum()))
    for _ in range(_MAX_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = (
            design.T @ (row_fraction * probability - bot_fraction) + 2 * ridge * beta
        )
        hessian = (
            design.T * row_fraction * probability * (1 - probability)
        ) @ design + np.diag(2 * ridge)
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(beta - step) > loss(beta):
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-10:
            return beta
    raise ValueError(
        f"The weights have not settled after {_MAX_NEWTON_STEPS} steps; use a greater penalty"
    )
