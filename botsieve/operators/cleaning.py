"""Clean a raw account snapshot: deduplicate rows, impute missing values and cap outliers.

The order of the steps matters: medians are computed after deduplication and before capping, and the
follower ratio uses the capped, truncated counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from botsieve.functions.expressions import double, posexplode_columns, with_columns
from botsieve.functions.quantiles import exact_quantiles
from botsieve.functions.sketches import sketch_columns, quantiles_from_sketches
from botsieve.sources.schemas import COUNT_METRIC_COLUMNS, METRIC_COLUMNS
from botsieve.sources.scratch import materialize

Medians = Mapping[str, float | None]
Caps = Mapping[str, float]

# Upper bound per metric. Larger values are recording errors or add no information about the account.
STANDARD_CAPS: Caps = {
    "posts_per_day": 500,
    "logins_per_day": 100,
    "location_changes": 60,
    "failed_logins": 100,
    "followers": 1_000_000,
    "following": 50_000,
    "reports": 50,
}


def caps_to_settings(caps: Caps) -> dict[str, float]:
    """Return the caps in canonical form, for checking whether a stored result used the same caps."""
    return {name: float(caps[name]) for name in sorted(caps)}


def normalize_missing_values(accounts: DataFrame) -> DataFrame:
    """Replace NaN metrics and empty IP addresses with null."""
    fractional_columns = [
        name
        for name in METRIC_COLUMNS
        if isinstance(accounts.schema[name].dataType, FractionalType)
    ]
    return with_columns(
        accounts,
        ip_address="IF(ip_address = '', NULL, ip_address)",
        **{name: f"nanvl({name}, NULL)" for name in fractional_columns},
    )


def deduplicate_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Normalize missing values and drop exact duplicate rows. Distinct rows of the same account are all kept."""
    return normalize_missing_values(raw_accounts).distinct()


def compute_exact_medians(
    deduplicated: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> Medians:
    """Compute the exact median of each given metric. Unrequested metrics and those with no values map to ``None``."""
    quantiles = (
        exact_quantiles(deduplicated.selectExpr(posexplode_columns(metrics)), [0.5])
        if metrics
        else {}
    )
    medians = {
        metrics[series]: median
        for series, (median,) in quantiles.items()
        if not math.isnan(median)
    }
    return {name: medians.get(name) for name in METRIC_COLUMNS}


def compute_imputation_medians(deduplicated: DataFrame) -> Medians:
    """Compute medians only for metrics that have nulls in this table, since the others need no imputation."""
    has_nulls = deduplicated.selectExpr(
        *(f"any({name} IS NULL)" for name in METRIC_COLUMNS)
    ).collect()[0]
    return compute_exact_medians(
        deduplicated, list(compress(METRIC_COLUMNS, has_nulls))
    )


def compute_approximate_medians(deduplicated: DataFrame) -> Medians:
    """Estimate each metric's median to within 0.1% rank error, always in a single pass."""
    quantile_rows = quantiles_from_sketches(
        sketch_columns(deduplicated, METRIC_COLUMNS), [0.5]
    ).collect()
    return dict.fromkeys(METRIC_COLUMNS) | {
        row.column_name: row.quantiles[0] for row in quantile_rows
    }


def fill_missing(
    accounts: DataFrame, medians: Medians, keep_types: bool = False
) -> DataFrame:
    """Impute each metric's nulls with its median. Metrics become doubles, since a median can be fractional.

    If counts are truncated afterwards, ``keep_types`` gives the same result without losing precision on large counts.
    """
    dtypes = dict(accounts.dtypes) if keep_types else dict.fromkeys(medians, "double")
    fill_exprs = {
        name: f"coalesce({name}, try_cast({double(median)} AS {dtypes[name]}))"
        for name, median in medians.items()
    }
    return with_columns(accounts, **fill_exprs)


def cap_outliers(accounts: DataFrame, caps: Caps = STANDARD_CAPS) -> DataFrame:
    """Clip values to their column's cap. Nulls are preserved, and caps for missing columns are ignored."""
    dtypes = dict(accounts.dtypes)
    cap_exprs = {
        name: f"IF({name} > {double(cap)}, try_cast({double(cap)} AS {dtypes[name]}), {name})"
        for name, cap in caps.items()
        if name in dtypes
    }
    return with_columns(accounts, **cap_exprs)


def clamp_completeness(accounts: DataFrame) -> DataFrame:
    """Clamp ``profile_completeness`` to the range [0, 1]."""
    return with_columns(
        accounts,
        profile_completeness="CASE WHEN profile_completeness < 0 THEN 0 WHEN profile_completeness > 1 THEN 1"
        " ELSE profile_completeness END",
    )


def truncate_counts(accounts: DataFrame) -> DataFrame:
    """Cast ages and counts to BIGINT, truncating toward zero. Out-of-range values become null."""
    return with_columns(
        accounts,
        **{name: f"try_cast({name} AS BIGINT)" for name in COUNT_METRIC_COLUMNS},
    )


def add_follower_ratio(accounts: DataFrame) -> DataFrame:
    """Add ``ff_ratio``, computed as ``followers / (following + 1)`` and rounded to four decimal places."""
    return with_columns(
        accounts, ff_ratio="rint(try_divide(followers, following + 1D) * 10000) / 10000"
    )


def clean_with_medians(
    accounts: DataFrame, medians: Medians, caps: Caps = STANDARD_CAPS
) -> DataFrame:
    """Clean each row independently using precomputed medians. Needs no shuffle and supports streaming DataFrames."""
    imputed = fill_missing(normalize_missing_values(accounts), medians, keep_types=True)
    return add_follower_ratio(
        truncate_counts(clamp_completeness(cap_outliers(imputed, caps)))
    )


def clean_accounts(raw_accounts: DataFrame, caps: Caps = STANDARD_CAPS) -> DataFrame:
    """Deduplicate a snapshot and clean it using the exact medians of the deduplicated rows."""
    deduplicated = materialize(deduplicate_accounts(raw_accounts))
    return clean_with_medians(
        deduplicated, compute_imputation_medians(deduplicated), caps
    )
