from __future__ import annotations

import math

import pytest

from botsieve import STANDARD_RULES, Condition, Predicate, Rule, RuleSet, review_queue
from botsieve.operators.scoring import add_scores, explain_scores
from tests.support import (
    BOUNDARY_ACCOUNTS,
    bot,
    collect_by_key,
    collect_dicts,
    scored,
    collect_tuples,
)

SIGNALS = STANDARD_RULES.signals


def test_rule_and_tier_boundaries(spark):
    actual = {
        user_id: (
            "".join(str(row[s]) for s in SIGNALS),
            row["raw_score"],
            row["risk_score"],
            row["risk_tier"],
        )
        for user_id, row in collect_by_key(scored(spark, BOUNDARY_ACCOUNTS)).items()
    }
    assert actual == {
        "every rule just misses": ("00000000", 0, 0.0, "Low"),
        "every rule just fires": ("11111111", 140, 100.0, "High"),
        "highest Low": ("10000001", 30, 21.4, "Low"),
        "on the Medium cut": ("10001000", 35, 25.0, "Medium"),
        "missed bot": ("11001010", 75, 53.6, "Medium"),
        "false alarm": ("11001101", 80, 57.1, "High"),
        "ratio rounds up": ("00000000", 0, 0.0, "Low"),
        "low ratio": ("00010000", 15, 10.7, "Low"),
    }


def test_rule_does_not_trigger_on_missing_value(spark):
    (row,) = collect_dicts(
        scored(spark, [bot("a", posts_per_day=math.nan, following=-1, reports=None)])
    )
    untriggered_signals = [signal for signal in SIGNALS if not row[signal]]
    assert untriggered_signals == [
        "new_high_activity",
        "extreme_posts",
        "low_ff_ratio",
        "community_reported",
    ]


def test_setting_flag_never_lowers_score(spark):
    flag_exprs = (
        f"int(getbit(id, {bit})) AS {signal}" for bit, signal in enumerate(SIGNALS)
    )
    rows = collect_by_key(
        add_scores(spark.range(256).selectExpr("id", *flag_exprs)), "id"
    )
    for bitmask, row in rows.items():
        assert row["signals_triggered"] == bitmask.bit_count()
        assert row["risk_score"] == round(100 * row["raw_score"] / 140, 1)
        assert all(
            0 <= row["risk_score"] <= rows[bitmask | 1 << bit]["risk_score"] <= 100
            for bit in range(8)
        )


def test_custom_rules_weights_and_thresholds(spark):
    rules = RuleSet(
        (
            Rule("reported", 1, (Condition("reports", ">", 0),)),
            Rule(
                "posts_without_logins",
                15,
                (Predicate("posts_per_day > 10 * logins_per_day"),),
            ),
        ),
        medium_from=6.2,
        high_from=95,
    )
    scored_df = scored(
        spark,
        [
            bot("a"),
            bot("b", logins_per_day=1.0),
            bot("c", logins_per_day=1.0, reports=0),
        ],
        rules,
    )
    assert collect_tuples(scored_df, "risk_score", "risk_tier") == [
        (6.2, "Medium"),
        (100, "High"),
        (93.8, "Medium"),
    ]


def test_settings_override_standard_rules():
    assert (
        RuleSet.from_settings({})
        == RuleSet.from_settings(STANDARD_RULES.as_settings())
        == STANDARD_RULES
    )
    custom_rules = RuleSet.from_settings(
        {"weights": {"extreme_posts": 45}, "high_from": 60}
    )
    assert (
        custom_rules.total_weight,
        custom_rules.medium_from,
        custom_rules.high_from,
    ) == (160, 25, 60)

    rule_config = {
        "signal": "idle",
        "weight": 3,
        "conditions": [["posts_per_day", "<=", 0], "ip_address IS NULL"],
    }
    assert (
        RuleSet.from_settings({"rules": [rule_config]})["idle"].description
        == "posts_per_day <= 0 AND ip_address IS NULL"
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"rules": []},
        {"weights": {"unknown": 1}},
        {"weights": {"extreme_posts": -1}},
        {"medium_from": 70},
        {"rules": [{"signal": "a", "weight": 1, "conditions": []}]},
        {"rules": [{"signal": "a b", "weight": 1, "conditions": ["true"]}]},
        {"rules": [{"signal": "Reports", "weight": 1, "conditions": ["true"]}]},
        {"rules": [{"signal": "a", "weight": 1, "conditions": [["likes", ">", 1]]}]},
        {"rules": [{"signal": "a", "weight": 1, "conditions": [["reports", "~", 1]]}]},
        {
            "rules": [
                {"signal": "a", "weight": 1, "conditions": [["reports", ">", math.nan]]}
            ]
        },
    ],
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError):
        RuleSet.from_settings(settings)


def test_review_queue_sorts_by_score_then_user_id_in_code_point_order(spark):
    accounts = [
        bot("U9999"),
        bot("U0001", reports=0),
        bot("U10000"),
        *BOUNDARY_ACCOUNTS[2:5],
    ]
    assert collect_tuples(review_queue(scored(spark, accounts)), "user_id") == [
        ("U10000",),
        ("U9999",),
        ("U0001",),
    ]


def test_explanations_sort_reasons_by_descending_weight(spark):
    explanations = collect_by_key(explain_scores(scored(spark, BOUNDARY_ACCOUNTS)))

    assert (
        explanations["missed bot"]["reasons"]
        == "high_login_freq,new_high_activity,community_reported,location_hopping"
    )
    assert {
        user_id: (row["top_reason"], row["signals_to_lower_tier"])
        for user_id, row in explanations.items()
    } == {
        "every rule just fires": ("extreme_posts", 3),
        "on the Medium cut": ("high_login_freq", 1),
        "missed bot": ("high_login_freq", 3),
        "false alarm": ("high_login_freq", 1),
    }
