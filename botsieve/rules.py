"""Weighted fraud rules, and the SQL expressions that derive a risk score and tier from their flags."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from botsieve.functions.expressions import double, numeric_literal
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS, scored_accounts

TIERS = ("Low", "Medium", "High")
COMPARATORS = ("<", "<=", ">", ">=")


@dataclass(frozen=True)
class Condition:
    """A comparison between a cleaned metric column and a threshold."""

    measure: str
    comparator: str
    threshold: float

    def __post_init__(self) -> None:
        if self.measure not in CLEAN_METRIC_COLUMNS:
            raise ValueError(f"Unknown measure {self.measure!r}")
        if self.comparator not in COMPARATORS:
            raise ValueError(f"Unknown comparator {self.comparator!r}")
        if math.isnan(self.threshold):
            raise ValueError("A threshold must be a number")

    def __str__(self) -> str:
        return f"{self.measure} {self.comparator} {self.threshold:.15g}"

    @property
    def sql(self) -> str:
        return f"{self.measure} {self.comparator} {numeric_literal(self.threshold)}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.measure,)


@dataclass(frozen=True)
class Predicate:
    """An arbitrary Spark SQL predicate on a cleaned account, with the metric columns it references."""

    sql: str
    reads: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.sql


@dataclass(frozen=True)
class Rule:
    """A signal that adds its weight to an account's score when all of its conditions hold."""

    signal: str
    weight: int
    conditions: tuple[Condition | Predicate, ...]
    description: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.signal):
            raise ValueError(
                f"Signal name {self.signal!r} cannot serve as a column name"
            )
        if not isinstance(self.weight, int) or self.weight < 0:
            raise ValueError(
                f"The weight of {self.signal} must be a whole number and not negative"
            )
        if not self.conditions:
            raise ValueError(f"Rule {self.signal} has no conditions")
        if not self.description:
            object.__setattr__(
                self, "description", " AND ".join(map(str, self.conditions))
            )

    @property
    def sql(self) -> str:
        return " AND ".join(f"({condition.sql})" for condition in self.conditions)


@dataclass(frozen=True)
class RuleSet:
    """An ordered set of rules, with the minimum scores for the Medium and High tiers."""

    rules: tuple[Rule, ...]
    medium_from: float = 25
    high_from: float = 55

    def __post_init__(self) -> None:
        columns = [*scored_accounts([]), *(signal.lower() for signal in self.signals)]
        if len(set(columns)) < len(columns):
            raise ValueError(
                "Signal names must differ from each other and from the account columns"
            )
        if self.total_weight <= 0:
            raise ValueError("A rule set needs a rule with a positive weight")
        if not 0 < self.medium_from <= self.high_from:
            raise ValueError("Tier cuts must be positive, with Medium not above High")

    def __iter__(self):
        return iter(self.rules)

    def __getitem__(self, signal: str) -> Rule:
        return {rule.signal: rule for rule in self}[signal]

    @classmethod
    def from_settings(cls, settings: Mapping) -> RuleSet:
        """Return the standard rules with any ``rules``, ``weights``, ``medium_from`` and ``high_from`` overrides.

        Each entry in ``rules`` has the fields of :class:`Rule`. A condition is either a
        ``[measure, comparator, threshold]`` list or a Spark SQL predicate.
        """
        overrides = dict(settings)
        weights = overrides.pop("weights", {})
        if "rules" in overrides:
            overrides["rules"] = tuple(map(_rule_from_settings, overrides["rules"]))
        return replace(STANDARD_RULES, **overrides).with_weights(weights)

    def as_settings(self) -> dict:
        """Return the rule set as a JSON-serializable dict accepted by :meth:`from_settings`."""
        tier_thresholds = {
            "medium_from": float(self.medium_from),
            "high_from": float(self.high_from),
        }
        return {"rules": [_rule_to_settings(rule) for rule in self], **tier_thresholds}

    @property
    def signals(self) -> tuple[str, ...]:
        return tuple(rule.signal for rule in self)

    @property
    def total_weight(self) -> int:
        return sum(rule.weight for rule in self)

    def with_weights(self, weights: Mapping[str, int]) -> RuleSet:
        """Return a copy of the rule set with the given signal weights overridden."""
        if unknown_signals := set(weights) - set(self.signals):
            raise ValueError(f"Unknown signals: {', '.join(sorted(unknown_signals))}")
        return replace(
            self,
            rules=tuple(
                replace(r, weight=weights.get(r.signal, r.weight)) for r in self
            ),
        )

    def risk_score(self, raw_score: str) -> str:
        """Return SQL for the raw score as a percentage of the total weight, rounded half-even to one decimal."""
        return f"rint(1000D * ({raw_score}) / {self.total_weight}) / 10"

    def tier(self, risk_score: str) -> str:
        """Return SQL that maps a risk score to its tier, or to null if the score is null."""
        return (
            f"CASE WHEN {risk_score} < {double(self.medium_from)} THEN 'Low'"
            f" WHEN {risk_score} < {double(self.high_from)} THEN 'Medium'"
            f" WHEN {risk_score} IS NOT NULL THEN 'High' END"
        )

    def is_high(self, risk_score: str) -> str:
        """Return SQL that checks whether a risk score is in the High tier."""
        return f"{risk_score} >= {double(self.high_from)}"


def _rule_to_settings(rule: Rule) -> dict:
    conditions = [
        (
            c.sql
            if isinstance(c, Predicate)
            else [c.measure, c.comparator, float(c.threshold)]
        )
        for c in rule.conditions
    ]
    return {
        "signal": rule.signal,
        "weight": rule.weight,
        "conditions": conditions,
        "description": rule.description,
    }


def _rule_from_settings(entry: Mapping) -> Rule:
    conditions = tuple(
        Predicate(c) if isinstance(c, str) else Condition(*c)
        for c in entry["conditions"]
    )
    return Rule(**{**entry, "conditions": conditions})


# Thresholds for the standard signals, shared with reports and monitors.
FREQUENT_LOGINS = Condition("logins_per_day", ">", 10)
NEW_ACCOUNT = Condition("account_age_days", "<", 60)
FREQUENT_POSTING = Condition("posts_per_day", ">", 20)
EXTREME_POSTING = Condition("posts_per_day", ">", 100)
LOW_FOLLOWER_RATIO = Condition("ff_ratio", "<", 0.1)
FREQUENT_LOCATION_CHANGES = Condition("location_changes", ">", 5)
FREQUENT_FAILED_LOGINS = Condition("failed_logins", ">", 5)
FREQUENTLY_REPORTED = Condition("reports", ">=", 3)
INCOMPLETE_PROFILE = Condition("profile_completeness", "<", 0.4)

# The standard signals in column order, with their weights (140 in total) and published descriptions.
STANDARD_RULES = RuleSet(
    (
        Rule("high_login_freq", 20, (FREQUENT_LOGINS,), "logins/day > 10"),
        Rule(
            "new_high_activity",
            20,
            (NEW_ACCOUNT, FREQUENT_POSTING),
            "account <60d AND posts >20/day",
        ),
        Rule("extreme_posts", 25, (EXTREME_POSTING,), "posts/day > 100"),
        Rule("low_ff_ratio", 15, (LOW_FOLLOWER_RATIO,), "followers/following < 0.1"),
        Rule(
            "location_hopping",
            15,
            (FREQUENT_LOCATION_CHANGES,),
            "location_changes > 5 in 30d",
        ),
        Rule(
            "failed_login_flag",
            15,
            (FREQUENT_FAILED_LOGINS,),
            "failed_logins > 5 in 7d",
        ),
        Rule("community_reported", 20, (FREQUENTLY_REPORTED,), "reports >= 3"),
        Rule(
            "incomplete_profile",
            10,
            (INCOMPLETE_PROFILE,),
            "profile_completeness < 0.40",
        ),
    )
)
