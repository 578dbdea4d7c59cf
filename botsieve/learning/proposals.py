"""Learn interpretable threshold rules for labelled bots that the High tier misses.

Rules are learned by sequential covering (Clark and Niblett, 1989): each is fitted on the rows that earlier
rules leave uncovered. Each rule is grown by beam search, with a single aggregation scoring all candidate
conditions for the whole beam. Thresholds have two significant digits for readability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from botsieve.functions.expressions import (
    aliased_columns,
    posexplode_columns,
    create_local_df,
)
from botsieve.operators.scoring import IS_BOT, IS_HIGH, IS_HUMAN, ensure_label_column
from botsieve.rules import Condition
from botsieve.sources.schemas import (
    CLEAN_METRIC_COLUMNS,
    LABEL_COLUMN,
    SIGNAL_RULES,
    to_ddl,
)
from botsieve.sources.scratch import ScratchTable

_BEAM_WIDTH = 4
# Minimum fraction of missed bots a rule must cover, and minimum relative improvement for an extra condition.
_MIN_IMPROVEMENT = 0.02
_MIN_BOTS = 5
# With equal weights, matching one of four rules is enough to reach the Medium tier in a backtest.
_PROPOSED_RULE_WEIGHT = 25

_EVIDENCE_SCHEMA = (
    "rule_text string, training_bots bigint, training_humans bigint, held_out_bots bigint, held_out_humans bigint,"
    " held_out_precision double, held_out_recall double, cumulative_recall double"
)


@dataclass(frozen=True)
class _CandidateRule:
    """A conjunction of conditions, with counts of the bots and humans it matches among the uncovered rows."""

    conditions: tuple[Condition, ...]
    bots: int
    humans: int

    @property
    def sql(self) -> str:
        return (
            "("
            + " AND ".join(["true", *(condition.sql for condition in self.conditions)])
            + ") IS TRUE"
        )

    @property
    def precision(self) -> float:
        return self.bots / (self.bots + self.humans)


def propose_rules(
    scored: DataFrame,
    rule_set: str = "learned",
    max_rules: int = 4,
    max_conditions: int = 3,
    false_positive_cost: float = 6,
) -> DataFrame:
    """Return one row per proposed rule, with the rule table's columns followed by evaluation metrics.

    Each false positive offsets ``false_positive_cost`` true positives. A quarter of the accounts is held
    out to evaluate each rule; recall is relative to the held-out bots that the High tier misses.
    """
    missed = ScratchTable(
        ensure_label_column(scored)
        .filter(f"NOT {IS_HIGH} AND ({IS_BOT} OR {IS_HUMAN})")
        .selectExpr(
            LABEL_COLUMN,
            *CLEAN_METRIC_COLUMNS,
            "pmod(xxhash64(user_id), 4) = 0 AS is_held_out",
        ),
        bots=f"count_if({IS_BOT} AND NOT is_held_out)",
        humans=f"count_if({IS_HUMAN} AND NOT is_held_out)",
    )
    uncovered = missed.rows.filter("NOT is_held_out")
    baseline = _CandidateRule((), **missed.figures)
    min_bots = max(_MIN_BOTS, _MIN_IMPROVEMENT * baseline.bots)
    rules: list[_CandidateRule] = []
    while len(rules) < max_rules and baseline.bots >= min_bots:
        rule = _find_best_rule(
            uncovered, baseline, max_conditions, min_bots, false_positive_cost
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered = uncovered.filter(f"NOT {rule.sql}")
        baseline = _CandidateRule(
            (), baseline.bots - rule.bots, baseline.humans - rule.humans
        )
    return _with_evidence(missed.rows, rules, rule_set)


def _find_best_rule(
    df: DataFrame,
    baseline: _CandidateRule,
    max_conditions: int,
    min_bots: float,
    false_positive_cost: float,
) -> _CandidateRule | None:
    def utility(candidate: _CandidateRule | None) -> float:
        return (
            candidate.bots - false_positive_cost * candidate.humans if candidate else 0
        )

    def foil_gain(candidate: _CandidateRule) -> float:
        return candidate.bots * math.log(candidate.precision / baseline.precision)

    best_rule, beam = None, [baseline]
    for _ in range(max_conditions):
        candidates = [
            candidate
            for candidate in _expand_beam(df, beam)
            if candidate.bots >= min_bots
        ]
        if not candidates:
            break
        top_candidate = max(candidates, key=utility)
        if utility(top_candidate) > (1 + _MIN_IMPROVEMENT) * utility(best_rule):
            best_rule = top_candidate
        # Keep one candidate per set of measures, or the beam would fill up with near-identical thresholds.
        best_by_measures = {
            frozenset(c.measure for c in candidate.conditions): candidate
            for candidate in sorted(candidates, key=foil_gain)
        }
        beam = [
            top_candidate,
            *sorted(best_by_measures.values(), key=foil_gain, reverse=True)[
                : _BEAM_WIDTH - 1
            ],
        ]
    return best_rule


def _expand_beam(
    df: DataFrame, beam: Sequence[_CandidateRule]
) -> Iterator[_CandidateRule]:
    """Yield every single-condition refinement of each candidate in the beam.

    Values are binned by their two leading digits, giving 90 bins per measure and order of magnitude.
    """
    match_flags = {f"in_{index}": candidate.sql for index, candidate in enumerate(beam)}
    histogram = (
        df.select("*", *aliased_columns(**match_flags))
        .filter(" OR ".join(match_flags))
        .selectExpr(
            LABEL_COLUMN, *match_flags, posexplode_columns(CLEAN_METRIC_COLUMNS)
        )
        .filter("abs(value) < double('inf')")
        .selectExpr(
            "*", "coalesce(greatest(floor(log10(abs(value))) - 1, -6), -6) AS exponent"
        )
        .groupBy(
            "series",
            "exponent",
            *aliased_columns(digits="floor(value / pow(10, exponent) + 1e-9)"),
        )
        .agg(
            *aliased_columns(
                bots=f"array({', '.join(f'count_if({name} AND {IS_BOT})' for name in match_flags)})",
                humans=f"array({', '.join(f'count_if({name} AND {IS_HUMAN})' for name in match_flags)})",
            )
        )
    )
    sorted_bins = sorted(
        (row.series, float(f"{row.digits}e{row.exponent}"), row)
        for row in histogram.collect()
    )
    for index, candidate in enumerate(beam):
        for measure_index, measure_bins in groupby(sorted_bins, key=itemgetter(0)):
            bins = [
                (edge, row.bots[index], row.humans[index])
                for _, edge, row in measure_bins
            ]
            yield from _generate_splits(
                candidate, CLEAN_METRIC_COLUMNS[measure_index], bins
            )


def _generate_splits(
    candidate: _CandidateRule, measure: str, bins: Sequence[tuple[float, int, int]]
) -> Iterator[_CandidateRule]:
    """Yield ``<`` and ``>=`` refinements at each bin edge. Each bin is (lower edge, bot count, human count)."""
    bots_above = sum(bin_stats[1] for bin_stats in bins)
    humans_above = sum(bin_stats[2] for bin_stats in bins)
    bots_below = humans_below = 0
    for edge, bots, humans in bins:
        if bots_below + humans_below and bots + humans:
            yield _add_condition(
                candidate, Condition(measure, "<", edge), bots_below, humans_below
            )
            yield _add_condition(
                candidate, Condition(measure, ">=", edge), bots_above, humans_above
            )
        bots_below = bots_below + bots
        humans_below = humans_below + humans
        bots_above = bots_above - bots
        humans_above = humans_above - humans


def _add_condition(
    candidate: _CandidateRule, condition: Condition, bots: int, humans: int
) -> _CandidateRule:
    """Return the candidate with ``condition`` added, replacing a looser one with the same measure and comparator."""
    other_conditions = (
        c
        for c in candidate.conditions
        if (c.measure, c.comparator) != (condition.measure, condition.comparator)
    )
    return _CandidateRule((*other_conditions, condition), bots, humans)


def _with_evidence(
    missed: DataFrame, rules: Sequence[_CandidateRule], rule_set: str
) -> DataFrame:
    hits_expr = f"array({', '.join(rule.sql for rule in rules)})"
    groups = (
        missed.groupBy("is_held_out", *aliased_columns(is_bot=IS_BOT, hits=hits_expr))
        .agg(*aliased_columns(size="count(*)"))
        .collect()
    )

    def count_matches(rule_slice: slice, is_held_out: bool, is_bot: bool) -> int:
        return sum(
            g.size
            for g in groups
            if (g.is_held_out, g.is_bot) == (is_held_out, is_bot)
            and any(g.hits[rule_slice])
        )

    def safe_divide(numerator: int, denominator: int) -> float | None:
        return numerator / denominator if denominator else None

    held_out_bots = sum(
        group.size for group in groups if group.is_held_out and group.is_bot
    )
    proposals = []
    for rule_number, rule in enumerate(rules, start=1):
        current_slice = slice(rule_number - 1, rule_number)
        true_positives = count_matches(current_slice, True, True)
        false_positives = count_matches(current_slice, True, False)
        proposals.append(
            (
                rule_number,
                rule_set,
                f"{rule_set}_{rule_number}",
                _PROPOSED_RULE_WEIGHT,
                [
                    (condition.measure, condition.comparator, condition.threshold)
                    for condition in rule.conditions
                ],
                " AND ".join(map(str, rule.conditions)),
                count_matches(current_slice, False, True),
                count_matches(current_slice, False, False),
                true_positives,
                false_positives,
                safe_divide(true_positives, true_positives + false_positives),
                safe_divide(true_positives, held_out_bots),
                safe_divide(
                    count_matches(slice(rule_number), True, True), held_out_bots
                ),
            )
        )
    return create_local_df(
        missed.sparkSession, proposals, f"{to_ddl(SIGNAL_RULES)}, {_EVIDENCE_SCHEMA}"
    )
