"""Tests for the five classifiers on a small synthetic dataset unrelated to the passenger data."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, format_string, lit, pmod, when

from casewright.functions.hashing import hash_bucket
from casewright.models.catalog import ModelCatalog
from casewright.models.classifier import predict_outcomes, train, train_many
from casewright.models.cross_validation import cross_validate_depths
from casewright.models.experiment import Experiment
from casewright.models.inspection import predictor_importance, tree_rules
from casewright.models.settings import (
    ALGORITHMS,
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    SUPPORT_VECTORS,
    Settings,
    load_settings,
    store_settings,
)
from casewright.models.training_set import Problem
from casewright.operators.evaluation import accuracy
from casewright.operators.impute import Fills
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows, collect_sorted

SCHEMA = (
    "id long, `leaf.size` double, age int, soil string, shaded boolean, kind string"
)
PREDICTORS = ["leaf.size", "age", "soil", "shaded"]
PLANTS = Problem("id", "kind", PREDICTORS, ["moss", "fern", "reed"])
SETTINGS_BY_ALGORITHM = {algorithm: Settings(algorithm) for algorithm in ALGORITHMS}


def make_plants(spark, n_rows, seed):
    """Generate plants: reed in mud, else fern or moss by leaf size. Age and shade are noise."""
    rng, rows = random.Random(seed), []
    for plant_id in range(n_rows):
        leaf_size = rng.uniform(1_000, 1_010)
        soil = rng.choice(["mud", "clay", "sand"])
        kind = "reed" if soil == "mud" else "fern" if leaf_size > 1_005 else "moss"
        rows.append(
            (
                plant_id,
                leaf_size,
                rng.choice([None, 1, 2, 9]),
                soil,
                rng.random() < 0.5,
                kind,
            )
        )
    return create_local_df(spark, rows, SCHEMA)


def accuracy_by_model(models, df):
    return {
        row.model_name: row.accuracy
        for row in accuracy(predict_outcomes(models, df)).collect()
    }


@pytest.fixture(scope="module")
def models(spark):
    return train_many(make_plants(spark, 900, seed=1), PLANTS, SETTINGS_BY_ALGORITHM)


def test_every_algorithm_learns_three_string_classes(spark, models):
    accuracies = accuracy_by_model(models, make_plants(spark, 600, seed=2))
    assert accuracies.keys() == set(ALGORITHMS) and min(accuracies.values()) > 0.93


def test_every_algorithm_learns_without_automatic_preparation(spark):
    def make_rounded_plants(seed):
        return make_plants(spark, 600, seed).withColumn(
            "leaf.size", ceil("`leaf.size`")
        )

    settings = {
        algorithm: Settings(algorithm, auto_prepare=False) for algorithm in ALGORITHMS
    }
    assert (
        min(
            accuracy_by_model(
                train_many(make_rounded_plants(1), PLANTS, settings),
                make_rounded_plants(2),
            ).values()
        )
        > 0.93
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_edge_case_scores_are_unchanged_after_save_and_load(
    spark, workspace, models, algorithm
):
    edge_rows = [(None,) * 6, (1, float("nan"), -99, "unseen", None, None)]
    edge_rows += [(2, 1e300, 1, "mud", True, None)] * 2
    df = create_local_df(spark, edge_rows, SCHEMA).drop("kind")
    catalog = ModelCatalog(workspace)
    catalog.store({"a/../model": models[algorithm]})
    scores = collect_sorted(models[algorithm].apply(df))
    assert collect_sorted(catalog.load("a/../model").apply(df)) == scores
    assert [prediction for _, prediction, *_ in scores].count("fern") == len(edge_rows)
    assert all(0 <= prob <= 1 and cost == 1 - prob for _, _, prob, cost, _ in scores)
    assert sum(prob for _, _, prob, _, _ in scores) == pytest.approx(len(edge_rows))
    assert sum(is_likeliest for *_, is_likeliest in scores) == len(edge_rows)


def test_nulls_are_imputed_before_scoring(spark, models):
    nulls_df = create_local_df(spark, [(1, None, None, None, None, None)], SCHEMA)
    for model in models.values():
        imputed_df = model.preparation.fills.apply(nulls_df)
        assert collect_sorted(model.apply(nulls_df)) == collect_sorted(
            model.apply(imputed_df)
        )


def test_forest_is_independent_of_row_order_and_partitioning(spark, models):
    shuffled_df = (
        make_plants(spark, 900, seed=1)
        .repartition(7)
        .sortWithinPartitions(desc("soil"))
    )
    retrained = train(shuffled_df, PLANTS, Settings(RANDOM_FOREST))
    test_df = make_plants(spark, 100, seed=3)
    assert_rows(
        retrained.apply(test_df), collect_sorted(models[RANDOM_FOREST].apply(test_df))
    )


def test_deduplicated_rows_are_weighted_by_count(spark):
    label = when(col("id") % 10 < 8, -1).otherwise(1).cast("smallint")
    df = spark.range(50_000).select("id", lit("same").alias("x"), label.alias("y"))
    for model in train_many(
        df, Problem.infer(df, "id", "y"), SETTINGS_BY_ALGORITHM
    ).values():
        scored_df = model.predict(df.limit(1))
        assert dict(scored_df.dtypes)["predicted_value"] == "smallint"
        assert scored_df.first()[-2:] == (-1, pytest.approx(0.8, abs=0.01))
        assert model.n_trained == 50_000


def test_trains_with_single_class_and_all_null_predictors(spark):
    df = create_local_df(
        spark, [(1, None, None, 1)] * 3, "id long, x double, s string, y int"
    )
    for model in train_many(
        df, Problem("id", "y", ["x", "s"], [0, 1]), SETTINGS_BY_ALGORITHM
    ).values():
        assert model.predict(df).first()[-2:] == (1, pytest.approx(1))


def test_tie_resolves_to_smallest_class_label(spark):
    df = create_local_df(
        spark, [(1, "a", True), (2, "a", False)], "id long, x string, y boolean"
    )
    model = train(df, Problem.infer(df, "id", "y"), Settings(NAIVE_BAYES))
    assert model.predict(df).first()[-2:] == (False, 0.5)


@pytest.mark.parametrize("n_codes", [1_023, 1_024, 5_000])
def test_learns_alternating_labels_from_high_cardinality_predictor(spark, n_codes):
    code = col("id") % n_codes
    df = spark.range(4 * n_codes).select(
        "id",
        format_string("c%04d", code).alias("x"),
        pmod(F.hash("id"), lit(3)).alias("noise"),
        (code % 2).cast("int").alias("y"),
    )
    algorithms = ALGORITHMS if n_codes == 1_024 else (DECISION_TREE, RANDOM_FOREST)
    trained_models = train_many(
        df, Problem.infer(df, "id", "y"), {a: Settings(a) for a in algorithms}
    )
    assert min(accuracy_by_model(trained_models, df).values()) > 0.95
    (root,) = (
        tree_rules(trained_models[DECISION_TREE], df).where("node_path = 'T'").collect()
    )
    assert json.loads(root.left_values) == [f"c{n:04d}" for n in range(0, n_codes, 2)]
    assert root.threshold is None


def test_solver_reports_non_convergence_and_enforces_coefficient_limit(spark, caplog):
    df = make_plants(spark, 200, seed=8).where("kind <> 'reed'")
    problem = Problem("id", "kind", PREDICTORS, ["moss", "fern"])
    train(df, problem, Settings(SUPPORT_VECTORS))
    assert "did not converge" not in caplog.text
    train(df, problem, Settings(SUPPORT_VECTORS, max_iterations=2))
    assert "did not converge in 2 steps" in caplog.text
    with pytest.raises(ValueError, match="max_coefficients"):
        train(df, problem, Settings(SUPPORT_VECTORS, max_coefficients=3))


@pytest.mark.parametrize("max_cases, expected", [(None, 30_000), (3_000, 3_000)])
def test_tree_trains_on_all_rows_unless_max_cases_is_set(spark, max_cases, expected):
    df = spark.range(30_000).select(
        "id", lit(1).alias("x"), (col("id") % 4 == 0).alias("y")
    )
    tree = train(
        df, Problem.infer(df, "id", "y"), Settings(DECISION_TREE, max_cases=max_cases)
    )
    sample_size = tree.scorer.model._call_java("rootNode").impurityStats().count()
    assert sample_size == pytest.approx(expected, abs=200 if max_cases else 0)
    assert tree.predict(df).first().probability == pytest.approx(0.75, abs=0.03)


def test_importance_separates_signal_from_noise(spark, models):
    ranking = predictor_importance(
        models[RANDOM_FOREST], make_plants(spark, 900, seed=1)
    ).collect()
    assert {row.predictor for row in ranking[:2]} == {"leaf.size", "soil"}
    assert all(row.accuracy_loss > 0.2 for row in ranking[:2])
    assert all(abs(row.accuracy_loss) < 0.03 for row in ranking[2:])


def test_truncating_deep_tree_matches_training_shallow_tree(spark):
    noisy_label = when(col("id") % 7 == 0, "moss").otherwise(col("kind"))
    df = make_plants(spark, 700, seed=4).withColumn("kind", noisy_label)
    expected = []
    settings = {
        str(d): Settings(DECISION_TREE, impurity="entropy", max_depth=d)
        for d in (1, 2, 3)
    }
    for fold in (0, 1):
        is_holdout = hash_bucket(col("id"), 2) == fold
        fold_models = train_many(df.where(~is_holdout), PLANTS, settings)
        for depth, *metrics in accuracy(
            predict_outcomes(fold_models, df.where(is_holdout))
        ).collect():
            expected.append((int(depth), fold, fold_models[depth].n_trained, *metrics))
    assert_rows(cross_validate_depths(df, PLANTS, (1, 2, 3), n_folds=2), expected)


def test_holdout_does_not_leak_into_training(spark, workspace):
    df = make_plants(spark, 500, seed=5)
    test_df = make_plants(spark, 50, seed=6)
    is_train = hash_bucket(col("id"), 100) <= 60
    corrupted_df = df.withColumns(
        {
            "age": when(is_train, col("age")).otherwise(1_000),
            "soil": when(is_train, col("soil")).otherwise("ash"),
            "kind": when(is_train, col("kind")).otherwise("moss"),
        }
    )
    baseline, retrained = (
        Experiment(input_df, PLANTS, workspace).compare(SETTINGS_BY_ALGORITHM)
        for input_df in (df, corrupted_df)
    )
    for name in ALGORITHMS:
        assert_rows(
            retrained[name].apply(test_df),
            collect_sorted(baseline[name].apply(test_df)),
        )


def test_refit_is_recorded_separately_and_excluded_from_model_selection(
    spark, workspace
):
    experiment = Experiment(make_plants(spark, 300, seed=7), PLANTS, workspace)
    stump = {"ALGO_NAME": "ALGO_DECISION_TREE", "TREE_TERM_MAX_DEPTH": "1"}
    store_settings(
        workspace, {"stump": stump, "tree": {"ALGO_NAME": "ALGO_DECISION_TREE"}}
    )
    experiment.compare(load_settings(workspace, "stump", "tree"))
    assert experiment.refit("tree", "a_refit").n_trained == 300
    assert experiment.ledger.best_model() == "tree"
    entries = experiment.ledger.read().select("model_name", "in_sample", "refit_of")
    assert_rows(
        entries,
        [("a_refit", True, "tree"), ("stump", False, None), ("tree", False, None)],
    )
    assert Fills.load(workspace, "build") != Fills.load(workspace, "full")
    for name in ("stump", "a_refit"):
        report = experiment.report(name).collect()
        assert [row.actual for row in report] == ["fern", "moss", "reed", "TOTAL"]
        assert report[-1].total == experiment.holdout.count()


def test_best_model_ignores_dropped_and_outdated_models(spark, workspace):
    experiment = Experiment(make_plants(spark, 300, seed=7), PLANTS, workspace)
    tree = Settings(DECISION_TREE)
    stump = Settings(DECISION_TREE, max_depth=1)
    experiment.compare({"a": tree, "b": tree, "c": tree, "d": tree})
    assert experiment.ledger.best_model() == "a"
    experiment.catalog.drop("a")
    experiment.compare({"b": stump})
    experiment.train_final("c", stump)
    assert experiment.ledger.best_model() == "d"


def test_challenger_is_promoted_only_if_more_accurate(spark, workspace):
    df = make_plants(spark, 400, seed=9)
    store_settings(workspace, {"m": {"ALGO_NAME": "ALGO_DECISION_TREE"}})
    no_reeds_df = df.where("soil <> 'mud'")
    Experiment(no_reeds_df, PLANTS, workspace).compare(load_settings(workspace, "m"))
    experiment = Experiment(df, PLANTS, workspace)
    for promoted in (True, False):
        incumbent, challenger = experiment.challenge("m")
        assert (incumbent.kept, challenger.kept) == (not promoted, promoted)
        assert experiment.catalog.load("m").n_trained == experiment.build.count()
        assert experiment.ledger.best_model() == "m"


def test_replaced_and_dropped_models_can_no_longer_be_loaded(workspace, models):
    catalog = ModelCatalog(workspace)
    catalog.drop("absent")
    catalog.store({"m": models[DECISION_TREE], "M": models[DECISION_TREE]})
    catalog.store({"m": models[NAIVE_BAYES]})
    assert catalog.load("m").settings.algorithm == catalog.algorithm("m") == NAIVE_BAYES
    catalog.drop("m")
    with pytest.raises(LookupError):
        catalog.load("m")
    assert "M" in catalog and catalog.algorithm("m") is None
    assert_rows(catalog.entries(), [("M", DECISION_TREE, 900)])


def test_invalid_problems_and_settings_are_rejected_before_training(spark, workspace):
    with pytest.raises(ValueError, match="classes"):
        Problem("id", "y", ["x"], [1, 1])
    with pytest.raises(ValueError, match="target"):
        Problem("id", "y", ["x", "Y"], [0, 1])
    with pytest.raises(ValueError, match="at most 100 classes"):
        Problem.infer(make_plants(spark, 200, seed=1), "kind", "id")
    store_settings(workspace, {"m": {"ALGO_NAME": "ALGO_NAIVE_BAYES", "DEPTH": "3"}})
    with pytest.raises(ValueError, match="unknown_setting"):
        load_settings(workspace, "m")
