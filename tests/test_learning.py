"""Tests that compare the models with NumPy reference implementations on the same accounts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler

from botsieve import STANDARD_RULES
from botsieve.learning import classifier, precedents, weights
from botsieve.learning.behaviour import (
    BehaviourSpace,
    account_behaviour,
    standardised_behaviour,
)
from botsieve.learning.classifier import classify, cross_fitted_probabilities
from botsieve.learning.clusters import cluster_accounts
from botsieve.learning.forests import fit_forests
from botsieve.learning.precedents import nearest_known_bots, nearest_points
from botsieve.learning.weights import apply_signal_weights, fit_signal_weights
from botsieve.plans import models
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.schemas import METRIC_COLUMNS
from botsieve.sources.scratch import materialize
from tests.support import (
    bot,
    human,
    collect_dicts,
    scored,
    create_platform_df,
    collect_tuples,
)


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("user_id").sort_index()


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    bot_count = (labels == 1).sum()
    human_count = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - bot_count * (bot_count + 1) / 2) / (
        bot_count * human_count
    )


def compute_squared_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ other_points.T
        + (other_points**2).sum(axis=1)
    ).clip(0)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return PlatformTables(spark, str(data_dir / "sf0.01")).stored_scores.rows


@pytest.fixture(scope="module")
def vectors(sample) -> pd.DataFrame:
    features_pdf = (
        np.log1p(
            to_indexed_pandas(sample)[list(METRIC_COLUMNS)].fillna(0).clip(lower=0)
        )
        .groupby("user_id")
        .mean()
    )
    return (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)


@pytest.fixture(scope="module")
def trained(sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classifier")
    return output_dir, to_indexed_pandas(
        models.run_classifier_training(sample, str(output_dir))
    )


@pytest.fixture(scope="module")
def chance_difference(sample, trained, tmp_path_factory) -> float:
    """Return the mean absolute change in MLlib's probabilities caused only by reordering the input rows."""
    reordered_pdf = to_indexed_pandas(
        cross_fitted_probabilities(
            sample.repartition(5), str(tmp_path_factory.mktemp("other") / "m")
        )
    )
    return (reordered_pdf.bot_probability - trained[1].bot_probability).abs().mean()


@pytest.fixture
def packed_forests(monkeypatch):
    """Force the large-table training path and fail the test if MLlib's trainer is called."""
    monkeypatch.setattr(classifier, "_MOST_ACCOUNTS_UNPACKED", 0)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("A forest was fitted on its own"),
    )


def test_regularised_loss_gradient_is_zero_at_fitted_weights(sample, tmp_path):
    weights_df = models.run_weight_fitting(sample, str(tmp_path / "weights"))
    labelled_pdf = to_indexed_pandas(apply_signal_weights(sample, weights_df)).dropna(
        subset="is_bot_label"
    )
    residuals = labelled_pdf.bot_probability - labelled_pdf.is_bot_label
    coefficients = dict(collect_tuples(weights_df, "term", "coefficient"))

    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    for signal in STANDARD_RULES.signals:
        assert (residuals * labelled_pdf[signal]).mean() + 2 * 0.0005 * coefficients[
            signal
        ] == pytest.approx(0, abs=1e-9)
    assert set(collect_tuples(weights_df, "training_rows")) == {(len(labelled_pdf),)}


def test_weights_are_finite_for_separable_data_and_null_for_single_class(spark):
    coefficients = dict(
        collect_tuples(
            fit_signal_weights(scored(spark, [bot("a"), human("b")])),
            "term",
            "coefficient",
        )
    )
    assert 0 < coefficients["extreme_posts"] < 5
    assert coefficients["intercept"] == pytest.approx(
        -4 * coefficients["extreme_posts"]
    )
    assert set(
        collect_tuples(
            fit_signal_weights(scored(spark, [bot("a")])),
            "coefficient",
            "training_rows",
        )
    ) == {(None, 1)}


def test_signal_weights_raise_on_too_many_terms_or_non_convergence(
    spark, sample, monkeypatch
):
    with pytest.raises(ValueError, match="at most 20 signals"):
        apply_signal_weights(
            sample,
            spark.range(22).selectExpr("'extreme_posts' AS term", "1D AS coefficient"),
        )
    monkeypatch.setattr(weights, "_MAX_NEWTON_STEPS", 2)
    with pytest.raises(ValueError, match="not settled"):
        fit_signal_weights(sample)


def test_classifier_outperforms_rules_on_held_out_accounts(spark, sample, trained):
    output_dir, predictions_pdf = trained
    labelled_pdf = predictions_pdf.dropna(subset="is_bot_label")
    auc_by_scorer = {
        "classifier": compute_auc(
            labelled_pdf.bot_probability, labelled_pdf.is_bot_label
        ),
        "rules": compute_auc(labelled_pdf.risk_score, labelled_pdf.is_bot_label),
    }

    assert (
        predictions_pdf.index.is_unique
        and predictions_pdf.bot_probability.between(0, 1).all()
    )
    assert auc_by_scorer["classifier"] > auc_by_scorer["rules"] + 0.01
    assert labelled_pdf.bot_probability.mean() == pytest.approx(
        labelled_pdf.is_bot_label.mean(), abs=0.01
    )
    assert dict(
        collect_tuples(spark.read.parquet(str(output_dir / "quality")), "scorer", "auc")
    ) == pytest.approx(auc_by_scorer)

    is_unlabelled = predictions_pdf.is_bot_label.isna()
    reloaded_pdf = to_indexed_pandas(classify(sample, str(output_dir / "model")))
    assert np.allclose(
        reloaded_pdf.bot_probability[is_unlabelled],
        predictions_pdf.bot_probability[is_unlabelled],
    )


def test_cross_fitting_does_not_leak_labels(sample, tmp_path):
    random_labels_df = (
        sample.limit(600)
        .drop("is_bot_label")
        .selectExpr("*", "int(crc32(user_id) % 2) AS is_bot_label")
    )
    predictions_pdf = to_indexed_pandas(
        cross_fitted_probabilities(random_labels_df, str(tmp_path / "model"))
    )
    assert (
        compute_auc(predictions_pdf.bot_probability, predictions_pdf.is_bot_label)
        < 0.57
    )


@pytest.mark.parametrize(("label", "probability"), [(1, 1), (0, 0), (None, 0.5)])
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, tmp_path, label, probability
):
    accounts_df = scored(
        spark, [bot("a", is_bot_label=label), human("b", is_bot_label=None)]
    )
    assert (
        collect_tuples(
            cross_fitted_probabilities(accounts_df, str(tmp_path / "m")),
            "bot_probability",
        )
        == [(probability,)] * 2
    )


def test_fit_forests_matches_mllib_without_random_sampling(spark):
    feature_cols = ["even", "skewed", "few", "constant"]
    training_filters = ["id % 3 > 0", "id < 2500"]
    feature_exprs = (
        "rand(1) AS even",
        "floor(exp(2 * randn(2))) AS skewed",
        "id % 5 AS few",
        "1D AS constant",
    )
    label_expr = "int(even + few / 8 + log1p(skewed) / 4 + randn(3) / 4 > 1) AS label"
    training_df = materialize(
        spark.range(3000, numPartitions=3)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(training_df)
    estimator = RandomForestClassifier(
        numTrees=2,
        maxDepth=8,
        minInstancesPerNode=5,
        bootstrap=False,
        featureSubsetStrategy="all",
        seed=0,
    )

    for condition, actual in zip(
        training_filters,
        fit_forests(estimator, training_df, feature_cols, training_filters),
        strict=True,
    ):
        expected = estimator.fit(assembled_df.where(condition))
        assert actual.totalNumNodes == expected.totalNumNodes > 100
        assert (
            actual.toDebugString.splitlines()[1:]
            == expected.toDebugString.splitlines()[1:]
        )
        assert (
            actual.transform(assembled_df).orderBy("id").collect()
            == expected.transform(assembled_df).orderBy("id").collect()
        )


def test_packed_forests_train_on_all_labelled_accounts_and_match_mllib_quality(
    sample, trained, chance_difference, packed_forests, tmp_path
):
    actual_pdf = to_indexed_pandas(
        models.run_classifier_training(sample, str(tmp_path))
    )
    expected_pdf = trained[1]
    labels = actual_pdf.is_bot_label.dropna()
    auc_scores = [
        compute_auc(pdf.bot_probability[labels.index], labels)
        for pdf in (actual_pdf, expected_pdf)
    ]

    assert actual_pdf.drop(columns="bot_probability").equals(
        expected_pdf.drop(columns="bot_probability")
    )
    assert (
        actual_pdf.bot_probability - expected_pdf.bot_probability
    ).abs().mean() < 1.25 * chance_difference
    assert auc_scores[0] == pytest.approx(auc_scores[1], abs=0.003)

    forest = RandomForestClassificationModel.load(str(tmp_path / "model"))
    assert [tree.depth for tree in forest.trees] == [8] * 16
    root_nodes_df = sample.sparkSession.read.parquet(
        str(tmp_path / "model" / "data")
    ).where("nodeData.id = 0")
    bootstrap_sizes = [root.nodeData.rawCount for root in root_nodes_df.collect()]
    assert len(set(bootstrap_sizes)) > 8 and bootstrap_sizes == pytest.approx(
        [len(labels)] * 16, rel=0.04
    )
    is_unlabelled = actual_pdf.is_bot_label.isna()
    reloaded_pdf = to_indexed_pandas(classify(sample, str(tmp_path / "model")))
    assert reloaded_pdf.bot_probability[is_unlabelled].equals(
        actual_pdf.bot_probability[is_unlabelled]
    )


def test_packed_forests_do_not_leak_labels(sample, packed_forests, tmp_path):
    random_labels_df = (
        sample.limit(600)
        .drop("is_bot_label")
        .selectExpr("*", "int(crc32(user_id) % 2) AS is_bot_label")
    )
    predictions_pdf = to_indexed_pandas(
        cross_fitted_probabilities(random_labels_df, str(tmp_path / "model"))
    )
    assert (
        compute_auc(predictions_pdf.bot_probability, predictions_pdf.is_bot_label)
        < 0.57
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(
    spark, sample, vectors, tmp_path
):
    scores_pdf = to_indexed_pandas(
        models.run_anomaly_scoring(sample, str(tmp_path / "space"))
    )
    expected = (
        (vectors @ np.linalg.pinv(vectors.cov(ddof=0))).to_numpy() * vectors
    ).sum(axis=1)
    assert np.allclose(scores_pdf.anomaly_score, expected, rtol=1e-9)

    feature_space = BehaviourSpace.load(spark, str(tmp_path / "space"))
    single_account_df = sample.where(sample.user_id == scores_pdf.index[0])
    rescored_df = feature_space.anomaly_scores(
        feature_space.standardise(account_behaviour(single_account_df))
    )
    assert rescored_df.first().anomaly_score == pytest.approx(expected.iloc[0])


def test_anomaly_scores_ignore_constant_and_duplicate_features(spark, tmp_path):
    accounts = [
        human(str(n), reports=n % 7, location_changes=n % 7, followers=n)
        for n in range(50)
    ]
    scores_pdf = to_indexed_pandas(
        models.run_anomaly_scoring(
            scored(spark, accounts + accounts[:1] * 2), str(tmp_path / "space")
        )
    )
    assert scores_pdf.anomaly_score.mean() == pytest.approx(2)


def test_clustering_converges_with_inertia_near_best_of_ten_kmeans_runs(
    spark, sample, vectors, tmp_path
):
    assignments_pdf = to_indexed_pandas(models.run_clustering(sample, str(tmp_path)))
    points = vectors.to_numpy()
    cluster_means = vectors.groupby(assignments_pdf.cluster_no).mean().to_numpy()

    def compute_kmeans_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
        previous_centroids = None
        while not np.array_equal(previous_centroids, centroids):
            squared_distances = compute_squared_distances(points, centroids)
            previous_centroids = centroids
            centroids = (
                vectors.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    assert np.allclose(
        assignments_pdf.distance,
        np.linalg.norm(points - cluster_means[assignments_pdf.cluster_no], axis=1),
    )
    assert (
        compute_squared_distances(points, cluster_means).argmin(axis=1)
        == assignments_pdf.cluster_no
    ).mean() >= 0.99
    assert (assignments_pdf.distance**2).sum() <= 1.03 * min(
        map(compute_kmeans_inertia, range(10))
    )
    for cluster in collect_dicts(spark.read.parquet(str(tmp_path / "clusters"))):
        members_pdf = assignments_pdf[
            assignments_pdf.cluster_no == cluster["cluster_no"]
        ]
        assert (
            set(members_pdf.cluster_size)
            == {len(members_pdf)}
            == {cluster["cluster_size"]}
        )
        assert cluster["high_risk_count"] == (members_pdf.risk_score >= 55).sum()


def test_clustering_inertia_is_near_ground_truth_on_large_table(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(
        np.arange(8), [60_000, 40_000, 30_000, 10_000, 8_000, 1_500, 400, 100]
    )
    true_centroids = rng.normal(0, 6, (8, len(METRIC_COLUMNS)))
    points_pdf = pd.DataFrame(
        rng.normal(true_centroids[true_labels]), columns=METRIC_COLUMNS
    )
    accounts_pdf = points_pdf.assign(
        user_id=[f"{index:06}" for index in points_pdf.index], risk_score=0.0
    )
    assignments_pdf = to_indexed_pandas(
        cluster_accounts(materialize(spark.createDataFrame(pa.table(accounts_pdf))))[0]
    )

    cluster_means = (
        points_pdf.groupby(assignments_pdf.cluster_no.to_numpy()).mean().to_numpy()
    )
    assert (
        compute_squared_distances(points_pdf.to_numpy(), cluster_means).argmin(axis=1)
        == assignments_pdf.cluster_no
    ).mean() >= 0.99
    assert (assignments_pdf.distance**2).sum() <= 1.03 * (
        (points_pdf - true_centroids[true_labels]) ** 2
    ).to_numpy().sum()


def test_clustering_runs_share_spark_jobs(spark, request):
    feature_exprs = (
        f"id % 8 * 10 + rand({seed}) AS {name}"
        for seed, name in enumerate(METRIC_COLUMNS)
    )
    standardised_df = materialize(
        spark.range(4_000).selectExpr(
            "string(id) AS user_id", "0D AS risk_score", *feature_exprs
        )
    )

    def count_spark_jobs(runs: int) -> int:
        spark.sparkContext.setJobGroup(job_group := f"{request.node.name} {runs}", "")
        assert (
            collect_tuples(
                cluster_accounts(standardised_df, runs=runs)[1], "cluster_size"
            )
            == [(500,)] * 8
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(8) < 1.5 * count_spark_jobs(1)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    accounts_df = scored(spark, [*map(bot, "abc"), *map(human, "de")])
    assignments_pdf = to_indexed_pandas(
        models.run_clustering(accounts_df, str(tmp_path))
    )
    assert assignments_pdf.cluster_size.tolist() == [3, 3, 3, 2, 2] and np.allclose(
        assignments_pdf.distance, 0
    )


def test_clustering_assigns_rare_points_to_unused_clusters(spark):
    feature_exprs = (
        f"double(IF(id < 4, id / 100, id % 2 * 2 - 1)) AS {name}"
        for name in METRIC_COLUMNS
    )
    standardised_df = spark.range(100_000).selectExpr(
        "string(id) AS user_id", "0D AS risk_score", *feature_exprs
    )
    cluster_sizes = [
        size
        for (size,) in collect_tuples(
            cluster_accounts(standardised_df)[1], "cluster_size"
        )
    ]
    assert sorted(cluster_sizes) == [1, 1, 1, 1, 49_998, 49_998]


@pytest.mark.parametrize(
    ("slack", "bots_per_cell"), [(1.09, 8_192), (1.09, 1_500), (1, 40)]
)
def test_nearest_known_bots_are_within_approximation_factor(
    sample, vectors, hot_keys, slack, bots_per_cell
):
    neighbours_pdf = to_indexed_pandas(
        nearest_known_bots(standardised_behaviour(sample)[0], slack, bots_per_cell)
    )
    labels = to_indexed_pandas(sample).groupby("user_id").is_bot_label.max()
    query_vectors = vectors[labels.isna()]
    bot_vectors = vectors[labels == 1]

    assert neighbours_pdf.index.equals(query_vectors.index)
    assert np.allclose(
        neighbours_pdf.distance,
        np.linalg.norm(
            query_vectors - bot_vectors.loc[neighbours_pdf.bot_user_id].to_numpy(),
            axis=1,
        ),
    )
    min_distances = np.sqrt(
        compute_squared_distances(query_vectors.to_numpy(), bot_vectors.to_numpy()).min(
            axis=1
        )
    )
    assert (neighbours_pdf.distance <= slack * min_distances + 1e-6).all()


def test_nearest_known_bots_bounds_query_batch_size(sample, monkeypatch):
    def search_with_size_limit(queries, *args):
        if len(queries) > 150:
            raise MemoryError(f"{len(queries)} accounts in one lane")
        return nearest_points(queries, *args)

    standardised_df, _ = standardised_behaviour(sample)
    expected_pdf = to_indexed_pandas(nearest_known_bots(standardised_df))
    monkeypatch.setattr(precedents, "nearest_points", search_with_size_limit)
    assert to_indexed_pandas(
        nearest_known_bots(standardised_df, accounts_per_lane=100)
    ).equals(expected_pdf)


def test_nearest_points_is_exact_on_lattice_with_ties():
    rng = np.random.default_rng(0)
    points = rng.choice([0.0, 0, 0, 0, 1, 2], (5_000, 6))
    queries = rng.normal(0.5, 2, (700, 6))
    assert np.allclose(
        nearest_points(queries, points, slack=1)[1] ** 2,
        compute_squared_distances(queries, points).min(axis=1),
    )


@pytest.mark.parametrize(
    ("bots", "expected"), [([], (None, None)), (["z", "y"], ("y", 0))]
)
def test_nearest_known_bots_handles_no_bots_and_identical_bots(spark, bots, expected):
    accounts_df = scored(
        spark, [*map(bot, bots), human("h"), bot("unknown", is_bot_label=None)]
    )
    assert collect_tuples(
        nearest_known_bots(standardised_behaviour(accounts_df)[0])
    ) == [("unknown", *expected)]


def test_rule_learning_recovers_ground_truth_rule(spark, tmp_path):
    grid = [
        (following, age)
        for following in range(100, 3_000, 100)
        for age in range(100, 1_000, 20)
    ]
    accounts = [
        human(
            f"{following}-{age}",
            following=following,
            account_age_days=age,
            is_bot_label=int(following >= 2_000 and age < 400),
        )
        for following, age in grid
    ]
    (proposal,) = collect_dicts(
        models.run_rule_learning(scored(spark, accounts), str(tmp_path / "rules"))
    )

    assert set(proposal["rule_text"].split(" AND ")) == {
        "following >= 2000",
        "account_age_days < 400",
    }
    assert (proposal["held_out_precision"], proposal["held_out_recall"]) == (1, 1)


def test_proposed_rules_approach_forest_recall_at_same_false_positive_cost(
    spark, sample, trained, tmp_path
):
    false_negatives_pdf = trained[1].query("is_bot_label == 1 and risk_score < 55")
    # By default, one false positive offsets six true positives, so the break-even odds for flagging are 6 to 1.
    target_recall = 0.95 * (false_negatives_pdf.bot_probability > 6 / 7).mean()

    proposals = collect_dicts(models.run_rule_learning(sample, str(tmp_path / "rules")))
    assert all(
        proposal["held_out_precision"] > 0.8 and len(proposal["conditions"]) <= 3
        for proposal in proposals
    )
    assert proposals[-1]["cumulative_recall"] > target_recall > 0.5

    rules_df = spark.read.parquet(str(tmp_path / "rules"))
    backtest = models.run_backtest(sample, rules_df, str(tmp_path / "invalid"))
    lower_tiers_pdf = (
        backtest.tiers.where("standard_tier <> 'High'").toArrow().to_pandas()
    )
    assert backtest.invalid_rules.isEmpty()
    assert (
        lower_tiers_pdf[lower_tiers_pdf.candidate_tier != "Low"].bot_count.sum()
        > target_recall * lower_tiers_pdf.bot_count.sum()
    )


def test_backtest_reports_every_invalid_rule(spark, tmp_path, caplog):
    invalid_cases = {
        "weight is not positive": (0, [("reports", ">", 1.0)]),
        "no conditions": (5, []),
        "unknown measure": (5, [("likes", ">", 1.0)]),
        "unknown comparator": (5, [("reports", "=", 1.0)]),
        "threshold is not a number": (5, [("reports", ">", None)]),
    }
    rules = [
        {
            "rule_id": rule_id,
            "rule_set": "new",
            "weight": weight,
            "conditions": conditions,
        }
        for rule_id, (weight, conditions) in enumerate(
            [*invalid_cases.values()] * 30 + [(5, [("reports", ">", 1.0)])]
        )
    ]
    backtest = models.run_backtest(
        scored(spark, [bot("a")]),
        create_platform_df(spark, "signal_rules", rules),
        str(tmp_path),
    )

    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path)), "rule_id", "problem")
    ) == list(enumerate([*invalid_cases] * 30))
    assert (
        backtest.invalid_rules.count() == 150
        and "Ignoring 150 invalid rules" in caplog.text
    )
    assert collect_tuples(backtest.tiers) == [("new", "High", "High", 1, 1, 0)]
