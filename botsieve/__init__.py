"""Explainable risk analytics for social-platform accounts, on Apache Spark."""

from botsieve.operators.cleaning import clean_accounts
from botsieve.operators.scoring import review_queue, score_accounts
from botsieve.rules import STANDARD_RULES, Condition, Predicate, Rule, RuleSet

__all__ = [
    "STANDARD_RULES",
    "Condition",
    "Predicate",
    "Rule",
    "RuleSet",
    "clean_accounts",
    "review_queue",
    "score_accounts",
]
