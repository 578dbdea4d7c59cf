"""URL classification by site rules, falling back to association rules mined from labelled URLs.

FP-growth finds the itemsets of URL tokens that are frequent among blocked URLs. Those with enough support and
confidence become rules. An inverted index keys each rule by its rarest token, so a URL is joined only to the rules
that it could match. Everything uses the DataFrame API and runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    union_all,
    text,
    with_columns,
)
from botsieve.llm.tasks import with_struct_fields
from botsieve.sources.scratch import ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to URLs whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower_sql(sql: str) -> str:
    return (
        f"translate({sql}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _url_part_sql(group_index: int) -> str:
    return f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', {group_index})"


def _url_tokens_sql(prefix: str, group_index: int) -> str:
    word_pattern = text(r"[\p{L}\p{N}]+")
    return f"transform(regexp_extract_all({_ascii_lower_sql(_url_part_sql(group_index))}, {word_pattern}, 0), word -> '{prefix}:' || word)"


_HOST = _ascii_lower_sql(_url_part_sql(1))
_PATH = _url_part_sql(2)
_TOKENS = f"array_distinct({_url_tokens_sql('host', 1)} || {_url_tokens_sql('path', 2)} || {_url_tokens_sql('query', 3)})"
_CONFIDENCE = "support / (support + misses)"


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.8,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules that predict the boolean ``blocked`` from the tokens of ``url``.

    A rule must match at least a ``min_support`` fraction of the blocked URLs, and at least ``min_count`` of them.
    Its confidence, the fraction of matching labelled URLs that are blocked, must reach ``min_confidence`` and
    exceed that of every rule on a proper subset of its tokens. Returns the materialized inverted index:
    ``token, rule_tokens, support, confidence``. Rows with a null are dropped, duplicate rows count once, and
    empty input yields no rules. A rule may have any number of tokens.

    FP-growth enumerates every subset of a frequent basket, which is intractable for even one long, common URL
    pattern. It therefore receives only each URL's ``basket_tokens`` most predictive tokens, and the itemsets in
    longer baskets are also mined level-wise, one token at a time. The rules do not depend on ``basket_tokens``.
    """
    distinct_df = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = ScratchTable(
        with_columns(distinct_df, tokens=_TOKENS), blocked="count_if(blocked)"
    )
    min_support_count = max(
        min_count, math.ceil(min_support * examples.figures["blocked"]), 1
    )
    url_tokens = examples.rows.selectExpr("url", "blocked", "explode(tokens) AS token")
    token_counts = url_tokens.groupBy("token").agg(
        *aliased_columns(seen="count(*)", support="count_if(blocked)")
    )
    frequent_tokens = materialize(
        token_counts.filter(f"support >= {min_support_count}")
    )
    baskets = ScratchTable(
        url_tokens.join(frequent_tokens, "token")
        .groupBy("url", "blocked")
        .agg(
            *aliased_columns(
                tokens="sort_array(collect_list(struct(-support / seen, token))).token"
            )
        )
        .drop("url"),
        blocked="count_if(blocked)",
        allowed="count_if(NOT blocked)",
        long=f"count_if(blocked AND size(tokens) > {basket_tokens})",
    )
    basket_counts = materialize(
        baskets.rows.groupBy("tokens").agg(
            *aliased_columns(seen="count(*)", hits="count_if(blocked)")
        )
    )
    count_support = partial(
        _count_itemset_support, basket_counts, frequent_tokens, min_support_count
    )

    # Subtract 0.5 so that FP-growth cannot overshoot by one when it rounds the fraction back up to a count.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5)
        / max(baskets.figures["blocked"], min_support_count)
    )
    model = fp_growth.fit(
        baskets.rows.filter("blocked").selectExpr(
            f"slice(tokens, 1, {basket_tokens}) AS items"
        )
    )
    itemset_dfs = [
        count_support(model.freqItemsets.selectExpr("sort_array(items) AS rule_tokens"))
    ]
    if baskets.figures["long"]:
        long_baskets = basket_counts.filter(
            f"hits > 0 AND size(tokens) > {basket_tokens}"
        ).select("tokens")
        itemset_dfs += _grow_itemsets(
            long_baskets, baskets.figures["allowed"], count_support
        )
    rules = materialize(
        union_all(itemset_dfs)
        .select(
            "token", "rule_tokens", "support", *aliased_columns(confidence=_CONFIDENCE)
        )
        .filter(f"confidence >= {double(min_confidence)}")
        .distinct()
    )
    redundant_rules = (
        _match_rules(
            rules.selectExpr("rule_tokens AS tokens", "confidence AS own_confidence"),
            rules,
        )
        .filter("size(rule_tokens) < size(tokens) AND confidence >= own_confidence")
        .selectExpr("tokens AS rule_tokens")
    )
    return materialize(
        rules.join(redundant_rules, "rule_tokens", "left_anti").select(*rules.columns)
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Append the ``host`` and ``path`` of each row's ``url``, and a ``verdict`` of allow or block.

    The longest matching site rule takes precedence, with block winning ties, and is reported in ``rule``.
    Otherwise the URL is blocked if it matches a rule from :func:`mine_rules`; ``rule_tokens`` and ``confidence``
    describe the highest-confidence match. These replace columns of the same names. A URL that is null or has no
    ``://`` has an empty host and path, and is allowed. Duplicate rows are preserved.
    """
    best_rule_agg = aliased_columns(
        surest="max(struct(confidence, support, rule_tokens))"
    )
    urls = with_columns(pages.select("url").distinct(), tokens=_TOKENS)
    matched_urls = materialize(
        _match_rules(urls, mined_rules).groupBy("url").agg(*best_rule_agg)
    )

    parsed_df = pages.select(
        "url", struct("*").alias("row"), *aliased_columns(host=_HOST, path=_PATH)
    )
    joined_df = with_columns(parsed_df, site=_first_matching_rule_sql(site_rules)).join(
        matched_urls, "url", "left"
    )
    verdict = f"coalesce(site.verdict, IF(surest IS NULL, '{ALLOW}', '{BLOCK}'))"
    result_struct = struct(
        "host",
        "path",
        "site.rule",
        *aliased_columns(verdict=verdict),
        "surest.rule_tokens",
        "surest.confidence",
    )
    return with_struct_fields(joined_df, result_struct, beside="row.*")


def _count_itemset_support(
    kinds: DataFrame, frequent: DataFrame, needed: int, combinations: DataFrame
) -> DataFrame:
    """Return the itemsets whose ``support`` is at least ``needed``, keyed by their rarest ``token``.

    ``kinds`` holds the distinct baskets with their counts. ``misses`` counts the allowed URLs an itemset matches.
    """
    index = materialize(
        combinations.selectExpr("rule_tokens", "explode(rule_tokens) AS token")
        .join(frequent, "token")
        .groupBy("rule_tokens")
        .agg(*aliased_columns(token="min(struct(seen, token)).token"))
    )
    aggregates = aliased_columns(support="sum(hits)", misses="sum(seen - hits)")
    return (
        _match_rules(kinds, index)
        .groupBy("token", "rule_tokens")
        .agg(*aggregates)
        .filter(f"support >= {needed}")
    )


def _grow_itemsets(
    baskets: DataFrame,
    allowed_count: int,
    count_support: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the itemsets in the baskets that could be rules, with their counts, by increasing size as in Apriori.

    An itemset is extended only if it still matches an allowed URL, and each of its tokens excludes at least one.
    Otherwise no superset could have higher confidence than a rule with fewer tokens. An itemset whose confidence
    is no higher than a subset's may still be extended, but is not a rule itself.
    """
    tokens = baskets.selectExpr("explode(tokens) AS token").distinct()
    singleton_columns = aliased_columns(
        rule_tokens="array(token)",
        former_misses=f"{allowed_count}L",
        former_confidence="0D",
    )
    candidates = materialize(tokens.select(*singleton_columns))
    while not candidates.isEmpty():
        support_counts = count_support(candidates)
        candidate_stats = materialize(support_counts.join(candidates, "rule_tokens"))
        yield candidate_stats.filter(f"{_CONFIDENCE} > former_confidence").select(
            *support_counts.columns
        )
        extendable = candidate_stats.filter("misses > 0 AND misses < former_misses")
        extendable = with_columns(
            extendable, surest=f"greatest({_CONFIDENCE}, former_confidence)"
        )
        candidates = materialize(
            _match_rules(baskets, extendable)
            .select(
                "misses",
                "surest",
                *aliased_columns(
                    part="rule_tokens",
                    extra="explode(array_except(tokens, rule_tokens))",
                ),
            )
            .distinct()
            .groupBy(
                *aliased_columns(rule_tokens="sort_array(array_append(part, extra))")
            )
            .agg(
                *aliased_columns(
                    former_misses="min(misses)",
                    former_confidence="max(surest)",
                    growing_parts="count(*)",
                )
            )
            .filter("growing_parts = size(rule_tokens)")
        )


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every rule in the inverted index whose tokens are a subset of the row's ``tokens``."""
    exploded_df = df.withColumn("token", explode("tokens"))
    return exploded_df.join(index, "token").filter(
        "size(array_except(rule_tokens, tokens)) = 0"
    )


def _first_matching_rule_sql(site_rules: Sequence[SiteRule]) -> str:
    cases = []
    for rule in sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {rule.verdict!r}"
            )
        host = rule.host.encode().lower().decode()
        condition = f"endswith('.' || host, {text('.' + host)}) AND startswith(path, {text(rule.path)})"
        cases.append(
            f"IF({condition}, struct({text(host + rule.path)} AS rule, '{rule.verdict}' AS verdict), NULL)"
        )
    return f"coalesce({', '.join([*cases, 'CAST(NULL AS struct<rule: string, verdict: string>)'])})"
