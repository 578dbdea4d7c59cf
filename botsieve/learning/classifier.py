"""A random forest trained on the cleaned metrics as a challenger model to the rules.

Labelled accounts are split into folds by a hash of their id, and each fold is scored by a forest trained on the
other folds. A final forest, trained on all labelled accounts, is saved and scores the unlabelled accounts.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from botsieve.functions.concurrency import map_concurrently
from botsieve.functions.expressions import (
    double,
    name_at,
    aliased_columns,
    posexplode_columns,
    union_all,
    with_columns,
)
from botsieve.functions.ordered import with_window_columns, running_sum
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.learning.behaviour import account_behaviour
from botsieve.learning.forests import fit_forests
from botsieve.operators.scoring import IS_BOT, IS_HUMAN
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS, LABEL_COLUMN
from botsieve.sources.scratch import ScratchTable, materialize

_OUTPUT_COLUMNS = ("user_id", LABEL_COLUMN, "risk_score", "bot_probability")
_FOREST_PARAMS = {"numTrees": 16, "maxDepth": 8, "minInstancesPerNode": 5, "seed": 0}
# MLlib caches about 300 MB of objects for this many labelled accounts. Above this limit the forests share packed rows.
_MOST_ACCOUNTS_UNPACKED = 500_000


def cross_fitted_probabilities(
    scored: DataFrame, model_path: str, num_folds: int = 3
) -> DataFrame:
    """Return an out-of-fold ``bot_probability`` per account, so its own label never leaks into its prediction.

    If a training set has only one class, that label is used as the probability; if it is empty, 0.5 is
    used. No model is saved when either applies to the full set of labelled accounts.
    """
    fold_expr = (
        f"IF({LABEL_COLUMN} IS NULL, {num_folds}, pmod(xxhash64(user_id), {num_folds}))"
    )
    # Unlabelled accounts form an extra fold, whose training set is therefore every labelled account.
    train_filters = {
        fold: f"{LABEL_COLUMN} IS NOT NULL AND fold <> {fold}"
        for fold in range(num_folds + 1)
    }
    accounts = ScratchTable(
        with_columns(account_behaviour(scored, CLEAN_METRIC_COLUMNS), fold=fold_expr),
        labelled=f"count({LABEL_COLUMN})",
        bot_share=f"avg({LABEL_COLUMN})",
        **{
            f"bot_share_{fold}": f"avg(IF({predicate}, {LABEL_COLUMN}, NULL))"
            for fold, predicate in train_filters.items()
        },
    )
    if accounts.figures["bot_share"] in (None, 0, 1):
        return _predict_constant(accounts.rows, accounts.figures["bot_share"])

    two_class_filters = {
        fold: predicate
        for fold, predicate in train_filters.items()
        if accounts.figures[f"bot_share_{fold}"] not in (None, 0, 1)
    }
    forests = dict(
        zip(
            two_class_filters,
            _fit(
                accounts.rows,
                list(two_class_filters.values()),
                accounts.figures["labelled"],
            ),
            strict=True,
        )
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = accounts.rows.filter(f"fold = {fold}")
        if (forest := forests.get(fold)) is None:
            return _predict_constant(held_out, accounts.figures[f"bot_share_{fold}"])
        if fold == num_folds:
            forest.write().overwrite().save(model_path)
            forest = RandomForestClassificationModel.load(model_path)
        return _predict(forest, held_out)

    return materialize(
        union_all(map_concurrently(scored.sparkSession, score_fold, train_filters))
    )


def classify(scored: DataFrame, model_path: str) -> DataFrame:
    """Predict each account's ``bot_probability`` with a saved model."""
    return _predict(
        RandomForestClassificationModel.load(model_path),
        account_behaviour(scored, CLEAN_METRIC_COLUMNS),
    )


def compare_with_rules(
    probabilities: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute exact AUC, detection rate and false-positive rate for the classifier and rules on labelled accounts."""
    score_columns = {"classifier": "bot_probability", "rules": "risk_score"}
    counts = materialize(
        probabilities.filter(f"{LABEL_COLUMN} IS NOT NULL")
        .selectExpr(LABEL_COLUMN, posexplode_columns(score_columns.values()))
        .groupBy("series", "value")
        .agg(
            *aliased_columns(bots=f"count_if({IS_BOT})", humans=f"count_if({IS_HUMAN})")
        )
    )
    is_flagged = f"IF(series = 0, value >= 0.5, {rules.is_high('value')})"
    return (
        with_window_columns(
            counts,
            SkewAwareGrouping.of(counts, "series"),
            ["value"],
            humans_up_to=running_sum("humans"),
        )
        .groupBy("series")
        .agg(
            *aliased_columns(
                scorer=name_at(score_columns, "series"),
                auc="try_divide(sum(bots * (humans_up_to - humans / 2)), double(sum(bots)) * sum(humans))",
                detection_rate=f"try_divide(sum(IF({is_flagged}, bots, 0)), sum(bots))",
                false_positive_rate=f"try_divide(sum(IF({is_flagged}, humans, 0)), sum(humans))",
            )
        )
        .drop("series")
    )


def _fit(
    accounts: DataFrame, train_filters: list[str], labelled: int
) -> list[RandomForestClassificationModel]:
    def fit_single_forest(predicate: str) -> RandomForestClassificationModel:
        return RandomForestClassifier(labelCol=LABEL_COLUMN, **_FOREST_PARAMS).fit(
            _assemble_features(accounts.filter(predicate))
        )

    if labelled <= _MOST_ACCOUNTS_UNPACKED:
        return map_concurrently(accounts.sparkSession, fit_single_forest, train_filters)
    return fit_forests(
        RandomForestClassifier(labelCol=LABEL_COLUMN, **_FOREST_PARAMS),
        accounts,
        CLEAN_METRIC_COLUMNS,
        train_filters,
    )


def _assemble_features(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn(
        "features", array_to_vector(array(*CLEAN_METRIC_COLUMNS))
    )


def _predict(forest: RandomForestClassificationModel, accounts: DataFrame) -> DataFrame:
    predictions = forest.transform(_assemble_features(accounts))
    return predictions.withColumn(
        "bot_probability", vector_to_array(col("probability"))[1]
    ).select(*_OUTPUT_COLUMNS)


def _predict_constant(accounts: DataFrame, bot_share: float | None) -> DataFrame:
    return with_columns(
        accounts, bot_probability=double(0.5 if bot_share is None else bot_share)
    ).select(*_OUTPUT_COLUMNS)
