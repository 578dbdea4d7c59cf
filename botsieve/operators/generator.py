"""Generate synthetic labelled account tables of any size for load testing and rule evaluation.

Every random value is derived from a hash of the seed, the account number and the field. The output is
therefore deterministic regardless of partitioning or task retries, and generation needs no shuffle.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import with_columns_no_pushdown, text, with_columns
from botsieve.operators.scoring import IS_BOT
from botsieve.sources.schemas import LABEL_COLUMN, RAW_ACCOUNTS_SCHEMA

DEFAULT_SEED = 42
DEFAULT_BOT_SHARE = 0.3


class MeasureDistribution(NamedTuple):
    """A metric's inclusive uniform sampling ranges for bots and humans, and its number of decimal places."""

    bot: tuple[float, float]
    human: tuple[float, float]
    decimals: int = 0


# Sampling ranges of each metric for synthetic bots and humans.
MEASURE_DISTRIBUTIONS = {
    "account_age_days": MeasureDistribution(bot=(1, 44), human=(30, 1999)),
    "posts_per_day": MeasureDistribution(bot=(20, 150), human=(0, 10), decimals=1),
    "logins_per_day": MeasureDistribution(bot=(8, 30), human=(0.5, 5), decimals=1),
    "location_changes": MeasureDistribution(bot=(3, 19), human=(0, 3)),
    "failed_logins": MeasureDistribution(bot=(3, 19), human=(0, 2)),
    "followers": MeasureDistribution(bot=(0, 199), human=(50, 9999)),
    "following": MeasureDistribution(bot=(500, 4999), human=(10, 1999)),
    "reports": MeasureDistribution(bot=(1, 9), human=(0, 1)),
    "profile_completeness": MeasureDistribution(
        bot=(0.05, 0.38), human=(0.40, 1.00), decimals=2
    ),
}

# The metrics most often missing from real snapshots.
NULL_INJECTION_COLUMNS = ("posts_per_day", "failed_logins", "profile_completeness")

_PROBABILITY_RESOLUTION = 1_000_000
_SHUFFLE_ROUNDS = 16


def generate_accounts(
    spark: SparkSession,
    count: int,
    bot_share: float = DEFAULT_BOT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``count`` raw account rows, including missing values, as input for the cleaning job."""
    accounts = generate_ip_addresses(
        generate_measures(generate_labels(spark, count, bot_share, seed), seed), seed
    )
    return inject_missing_values(accounts, seed).select(*RAW_ACCOUNTS_SCHEMA)


def generate_labels(
    spark: SparkSession,
    count: int,
    bot_share: float = DEFAULT_BOT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate accounts 1 to ``count`` and label exactly ``floor(count * bot_share)`` of them as bots.

    Each row computes its position independently with a swap-or-not shuffle (Hoang, Morris and Rogaway,
    2012), which permutes any range without sorting it. The lowest positions are labelled as bots.
    """
    if count < 0 or not 0 <= bot_share <= 1:
        raise ValueError(
            "The count must not be negative, and the bot share must lie between 0 and 1"
        )
    permutation = spark.range(count).selectExpr("id", "id AS place")
    for round_index in range(_SHUFFLE_ROUNDS):
        pivot = f"xxhash64({seed}L, {round_index}) DIV 2"
        partner = f"pmod({pivot} - place, {max(count, 1)})"
        should_swap = f"xxhash64({pivot}, greatest(place, {partner})) < 0"
        permutation = permutation.selectExpr(
            "id", f"IF({should_swap}, {partner}, place) AS place"
        )
    return with_columns_no_pushdown(
        permutation, is_bot=f"place < {int(count * Fraction(str(bot_share)))}"
    ).selectExpr(
        "concat('U', lpad(string(id + 1), greatest(4, length(string(id + 1))), '0')) AS user_id",
        f"int(is_bot) AS {LABEL_COLUMN}",
    )


def generate_measures(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the nine metric columns, sampled from the distributions for each account's label."""

    def uniform_sql(name: str, bounds: tuple[float, float]) -> str:
        scale = 10 ** MEASURE_DISTRIBUTIONS[name].decimals
        return f"{_random_int_sql(seed, name, *(round(bound * scale) for bound in bounds))} / {scale}"

    metric_exprs = {
        name: f"CAST(IF({IS_BOT}, {uniform_sql(name, distribution.bot)}, {uniform_sql(name, distribution.human)}) AS {RAW_ACCOUNTS_SCHEMA[name]})"
        for name, distribution in MEASURE_DISTRIBUTIONS.items()
    }
    return with_columns(labelled, **metric_exprs)


def generate_ip_addresses(
    labelled: DataFrame,
    seed: int = DEFAULT_SEED,
    pool_size: int = 15,
    pooled_share: float = 0.5,
) -> DataFrame:
    """Assign each account an IPv4 address. A fraction of the bots use addresses from a small shared pool."""
    pool_key = (
        f"concat('pool ', string({_random_int_sql(seed, 'pool slot', 1, pool_size)}))"
    )
    keyed_accounts = with_columns(
        labelled,
        owner=f"IF({IS_BOT} AND {_bernoulli_sql(seed, 'pooled', pooled_share)}, {pool_key}, user_id)",
    )
    octets = (
        f"string({_random_int_sql(seed, f'octet {index}', low, high, 'owner')})"
        for index, (low, high) in enumerate([(1, 254), (0, 255), (0, 255), (1, 254)])
    )
    return with_columns(
        keyed_accounts, ip_address=f"concat_ws('.', {', '.join(octets)})"
    ).drop("owner")


def inject_missing_values(
    accounts: DataFrame, seed: int = DEFAULT_SEED, null_rate: float = 0.03
) -> DataFrame:
    """Set each value in ``NULL_INJECTION_COLUMNS`` to null independently with probability ``null_rate``."""
    null_exprs = {
        name: f"IF({_bernoulli_sql(seed, f'no {name}', null_rate)}, NULL, {name})"
        for name in NULL_INJECTION_COLUMNS
    }
    return with_columns(accounts, **null_exprs)


def _random_int_sql(
    seed: int, field: str, low: int, high: int, key_column: str = "user_id"
) -> str:
    return f"({low} + pmod(xxhash64({seed}L, {text(field)}, {key_column}), {high - low + 1}))"


def _bernoulli_sql(seed: int, field: str, probability: float) -> str:
    return f"{_random_int_sql(seed, field, 1, _PROBABILITY_RESOLUTION)} <= {round(probability * _PROBABILITY_RESOLUTION)}"
