"""Tests for model training jobs, using holdout accuracy and reference results from pandas."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql.functions import avg, col

from casewright.models.catalog import ModelCatalog
from casewright.models.deployment import Export, export_predictions
from casewright.operators.impute import Fills
from casewright.plans import inspection, scoring, training, workflow
from casewright.plans.loading_sql import LOADED_LABELLED, LOADED_UNLABELLED
from casewright.plans.passengers import SPLIT, SURVIVAL
from casewright.plans.passengers_sql import (
    BUCKET,
    NUMERIC_PREDICTORS,
    TEXT_PREDICTORS,
    filled,
)
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace
from tests.helpers import assert_rows, connect_duckdb, collect_sorted


def query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


@pytest.fixture(scope="module")
def labelled(sample_dir):
    """Return passengers labelled 0 or 1, with their hash buckets and imputed predictors."""
    columns = ", ".join(
        f"{filled(n)} AS {n}" for n in NUMERIC_PREDICTORS + TEXT_PREDICTORS
    )
    sql = f"SELECT survived, {BUCKET} AS bucket, {columns} FROM passengers WHERE survived IN (0, 1)"
    return query_duckdb(sample_dir, sql).astype({"bucket": float})


@pytest.fixture(scope="module")
def holdout(labelled):
    return labelled[labelled.bucket > 60]


def baseline_accuracy(pdf):
    """Return the accuracy of predicting that women survive and nobody else does."""
    return ((pdf.sex == "female") == (pdf.survived == 1)).mean()


def entropy(labels):
    proportions = labels.value_counts(normalize=True)
    return -(proportions * np.log2(proportions)).sum() * len(labels)


def large_groups(train_pdf, new_pdf, results_pdf):
    """Return (training survival rate, scored rows) for each large group by sex and class."""
    keys = ["sex", "pclass"]
    unique_pdf = new_pdf.dropna(subset=["passengerid", *keys]).drop_duplicates(
        "passengerid", keep=False
    )
    train_labels = train_pdf[train_pdf.survived.isin([0, 1])].groupby(keys).survived
    groups = [
        (train_labels.mean()[group], pdf)
        for group, pdf in unique_pdf.merge(results_pdf, on="passengerid").groupby(keys)
        if len(pdf) >= 0.05 * len(new_pdf)
        and train_labels.size()[group] >= 0.05 * len(train_pdf)
    ]
    assert len(groups) >= 4
    return groups


def assert_groups_predict_majority_label(groups):
    imbalanced = [(rate, pdf) for rate, pdf in groups if not 0.2 <= rate <= 0.8]
    assert imbalanced and all(
        (pdf.survived == round(rate)).mean() >= 0.8 for rate, pdf in imbalanced
    )


@pytest.mark.parametrize(
    "job, name, lead, tolerance",
    [
        (training.decision_tree_holdout, "DT_MODEL", 0.06, 0.1),
        (training.random_forest_holdout, "RF_MODEL", 0.06, 0.15),
        (training.logistic_regression_holdout, "GLR_MODEL", 0.06, 0.1),
        (training.naive_bayes_holdout, "NB_MODEL", 0.04, 0.15),
        (training.support_vector_holdout, "SVM_MODEL", 0.06, 0.1),
    ],
)
def test_holdout_job_beats_baseline_and_persists_results(
    spark, sample_dir, workspace, holdout, job, name, lead, tolerance
):
    predictions = job(spark, sample_dir, workspace.root)
    with connect_duckdb(sample_dir) as connection:
        sql = f"SELECT passengerid, survived FROM passengers WHERE {BUCKET} > 60"
        assert_rows(
            predictions.select("passengerid", "survived"),
            connection.sql(sql).fetchall(),
        )
    scored = spark.table(f"{name}_holdout").toPandas()
    assert scored.probability.between(0.5, 1).all()
    if name == "DT_MODEL":
        assert len(scored.value_counts(["predicted_value", "probability"])) <= 16
    scored = scored[scored.survived.isin([0, 1])]
    accuracy = (scored.predicted_value == scored.survived).mean()
    assert accuracy >= baseline_accuracy(holdout) + lead
    assert scored.probability.mean() == pytest.approx(accuracy, abs=tolerance)

    assert_rows(
        workspace.read("ledger").select("model_name", "accuracy"),
        [(name, float(accuracy))],
    )
    counts = scored.value_counts(["survived", "predicted_value"])
    expected = [
        (name, int(actual), int(pred), int(n)) for (actual, pred), n in counts.items()
    ]
    assert_rows(workspace.read("holdout_matrices"), expected)
    total = workspace.read("holdout_reports").where("actual = 'TOTAL'").first()
    assert (total.pred_1, total.total) == (scored.predicted_value.sum(), len(scored))
    assert ModelCatalog(workspace).load(name).preparation.fills == Fills.load(
        workspace, "build"
    )


def test_forest_matches_mllib_accuracy_with_many_duplicate_rows(
    spark, sample_dir, tmp_path
):
    # Two large synthetic groups of identical passengers, separable only by their high fares.
    duplicates_df = spark.range(-60_000, 0).selectExpr(
        "id AS passengerid",
        "int(pmod(id, 2)) AS survived",
        "150D + 250 * survived AS fare",
        "inline(array(struct(1 AS pclass, 'male' AS sex, 40D AS age)))",
    )
    df = read_table(spark, sample_dir, "passengers").unionByName(
        duplicates_df, allowMissingColumns=True
    )
    df.where("survived IN (0, 1)").write.parquet(str(tmp_path / "passengers.parquet"))
    actual_df = training.random_forest_holdout(spark, str(tmp_path))

    df = read_table(spark, str(tmp_path), "passengers")
    df = df.fillna(30, NUMERIC_PREDICTORS)
    stages = [
        StringIndexer(inputCol="sex", outputCol="sex_index", handleInvalid="keep"),
        VectorAssembler(
            inputCols=[*NUMERIC_PREDICTORS, "sex_index"], outputCol="features"
        ),
        RandomForestClassifier(
            labelCol="survived", predictionCol="predicted_value", seed=1
        ),
    ]
    mllib_df = Pipeline(stages=stages).fit(SPLIT.build(df)).transform(SPLIT.holdout(df))
    accuracy = avg((col("predicted_value") == col("survived")).cast("int"))
    assert actual_df.agg(accuracy).first()[0] > max(
        0.9, mllib_df.agg(accuracy).first()[0] - 0.01
    )


def test_retraining_evaluates_both_forests_on_expanded_holdout(
    spark, sample_dir, workspace
):
    results = training.retrain_and_promote_model(
        spark, sample_dir, workspace.root
    ).collect()
    union_sql = f"(FROM passengers UNION ALL ({LOADED_LABELLED}))"
    tables = [
        query_duckdb(sample_dir, f"SELECT *, {BUCKET} AS b FROM {t}")
        for t in ("passengers", union_sql)
    ]
    holdout_pdf = tables[1].dropna(subset="b").query("b > 60 and survived in (0, 1)")
    for row, pdf in zip(results, tables):
        train_pdf = pdf.dropna(subset="b").query("b <= 60")
        assert (row.n_trained, row.n_cases) == (
            train_pdf.survived.isin([0, 1]).sum(),
            len(holdout_pdf),
        )
        assert row.age_fill == pytest.approx(train_pdf.age.mean())
        assert (
            row.accuracy
            == row.n_correct / row.n_cases
            >= baseline_accuracy(holdout_pdf) + 0.06
        )
    incumbent, challenger = results
    assert (
        challenger.kept
        == (challenger.n_correct > incumbent.n_correct)
        != incumbent.kept
    )
    champion = challenger if challenger.kept else incumbent
    assert (
        ModelCatalog(workspace).load("RF_MODEL").preparation.fills.means["age"]
        == champion.age_fill
    )


def test_five_classifiers_are_ranked_on_same_holdout(spark, sample_dir, holdout):
    ranking = (
        training.compare_five_classifiers(spark, sample_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(ranking.place) == [1, 2, 3, 4, 5] and ranking.algo_name.is_unique
    assert (
        ranking.accuracy.is_monotonic_decreasing
        and (ranking.n_cases == len(holdout)).all()
    )
    assert ranking.accuracy.min() >= baseline_accuracy(holdout) + 0.04


def test_best_holdout_model_is_refitted_on_all_rows(
    spark, sample_dir, labelled, holdout
):
    ledger = training.refit_best_by_holdout(spark, sample_dir).toPandas()
    out_of_sample, (refit,) = (
        ledger[~ledger.in_sample],
        ledger[ledger.in_sample].itertuples(),
    )
    best = out_of_sample.sort_values(
        ["accuracy", "model_name"], ascending=[False, True]
    ).iloc[0]
    assert (refit.model_name, refit.refit_of) == ("BEST_MODEL_FULL", best.model_name)
    assert refit.n_trained == len(labelled)
    assert list(out_of_sample.n_trained) == [(labelled.bucket <= 60).sum()] * 5
    assert ledger.accuracy.min() >= baseline_accuracy(holdout) + 0.04


def test_refitted_forest_confusion_matrix_has_consistent_totals(
    spark, sample_dir, labelled, holdout
):
    died, survived, total = training.refit_forest_on_all_rows(
        spark, sample_dir
    ).collect()
    assert (died.actual, survived.actual, total.actual) == ("0", "1", "TOTAL")
    assert [a + b for a, b in zip(died[1:4], survived[1:4])] == list(total[1:4])
    assert (total.total, total.n_trained) == (len(holdout), len(labelled))
    assert (died.pred_0 + survived.pred_1) / total.total >= baseline_accuracy(
        holdout
    ) + 0.06


def test_trains_one_model_per_valid_settings_table(
    spark, sample_dir, workspace, holdout
):
    validation_df = training.validate_model_settings(spark, sample_dir)
    valid_settings = {
        row.settings_name: row
        for row in validation_df.where("verdict = 'ok'").collect()
    }
    ledger = training.train_from_settings_table(
        spark, sample_dir, workspace.root
    ).collect()
    assert sorted(row.settings_name for row in ledger) == sorted(valid_settings)
    assert workspace.read("refused_settings").count() == validation_df.count() - len(
        valid_settings
    )
    for row in ledger:
        settings = valid_settings[row.settings_name]
        assert (
            row.algo_name == settings.algo_name
            and row.accuracy >= baseline_accuracy(holdout) + 0.04
        )
        if settings.n_trees or settings.max_depth:
            model = ModelCatalog(workspace).load(row.settings_name).scorer.model
            assert model.getMaxDepth() == (settings.max_depth or 5)
            assert not settings.n_trees or model.getNumTrees == settings.n_trees


def test_cross_validation_holds_out_each_row_once_per_depth(
    spark, sample_dir, labelled
):
    pdf = labelled.dropna(subset="bucket")
    folds = training.cross_validate_by_hash_folds(spark, sample_dir).toPandas()
    assert len(folds) == 15 and (folds.n_trained + folds.n_cases == len(pdf)).all()
    assert (folds.n_cases == folds.fold.map((pdf.bucket % 5).value_counts())).all()
    pooled_accuracy = folds.groupby("max_depth").n_correct.sum() / len(pdf)
    assert pooled_accuracy.min() >= baseline_accuracy(pdf) + 0.04


def test_passenger_class_model_beats_majority_baseline(spark, sample_dir):
    scored = training.classify_three_class_target(spark, sample_dir).toPandas()
    probabilities = scored[["p_first", "p_second", "p_third"]]
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.idxmax(axis=1) == "p_" + scored.predicted_class).all()
    majority_baseline = scored.actual_class.value_counts(normalize=True).max()
    assert (
        scored.predicted_class == scored.actual_class
    ).mean() >= majority_baseline + 0.1


def test_logistic_regression_loss_matches_newtons_method(spark, sample_dir, labelled):
    terms = inspection.logistic_coefficients(spark, sample_dir).collect()
    assert len(terms) == 6 + labelled[TEXT_PREDICTORS].nunique().sum()
    pdf = labelled.assign(intercept=1.0)
    columns = [
        pdf[t.term] if t.category is None else pdf[t.term] == t.category for t in terms
    ]
    design = np.column_stack(columns).astype(float)
    labels = pdf.survived.to_numpy()

    def log_loss(coefficients):
        logits = design @ coefficients
        return (np.logaddexp(0, logits) - labels * logits).mean()

    optimum = np.zeros(len(terms))
    for _ in range(15):
        probability = 1 / (1 + np.exp(-design @ optimum))
        hessian = design.T @ (design * (probability * (1 - probability))[:, None])
        optimum += np.linalg.lstsq(
            hessian, design.T @ (labels - probability), rcond=1e-12
        )[0]
    assert log_loss([t.coefficient for t in terms]) == pytest.approx(
        log_loss(optimum), abs=1e-4
    )


def test_tree_rules_reproduce_node_counts(spark, sample_dir, labelled):
    rules = inspection.decision_tree_nodes(spark, sample_dir).collect()
    unvisited = {rule.node_path: rule for rule in rules}
    correct_counts = []

    def check_subtree(path, pdf):
        rule = unvisited.pop(path)
        assert (rule.n_0, rule.n_1) == ((pdf.survived == 0).sum(), pdf.survived.sum())
        assert rule.predicted_value == int(rule.n_1 > rule.n_0) and len(path) <= 5
        if rule.split_column is None:
            correct_counts.append(max(rule.n_0, rule.n_1))
            return
        values = pdf[rule.split_column]
        if rule.left_values is None:
            left_mask = values <= rule.threshold
        else:
            left_mask = values.isin(json.loads(rule.left_values))
        labels = pdf.survived
        assert entropy(labels[left_mask]) + entropy(labels[~left_mask]) < entropy(
            labels
        )
        check_subtree(path + "L", pdf[left_mask])
        check_subtree(path + "R", pdf[~left_mask])

    check_subtree("T", labelled)
    assert not unvisited
    assert sum(correct_counts) / len(labelled) >= baseline_accuracy(labelled) + 0.06

    def information_gain(n_0, n_1):
        child_counts = np.array([[n_0, n_1], [root.n_0 - n_0, root.n_1 - n_1]]) + 1e-12
        neg_entropy = (
            child_counts
            * np.log2(child_counts / child_counts.sum(axis=1, keepdims=True))
        ).sum(axis=(0, 1))
        return entropy(labelled.survived) + neg_entropy

    root, left_child = sorted(rules)[:2]
    for name in NUMERIC_PREDICTORS + TEXT_PREDICTORS:
        counts = (
            labelled.groupby(name).survived.agg(["size", "sum", "mean"]).astype(float)
        )
        counts = (
            counts.sort_values("mean") if name in TEXT_PREDICTORS else counts
        ).cumsum()
        best_gain = information_gain(
            counts["size"] - counts["sum"], counts["sum"]
        ).max()
        assert information_gain(left_child.n_0, left_child.n_1) >= 0.9 * best_gain


def test_forest_importance_ranks_class_and_sex_above_port(spark, sample_dir):
    ranking = inspection.forest_predictor_importance(spark, sample_dir).toPandas()
    assert list(ranking.place) == list(range(1, 8))
    assert ranking.importance.sum() == pytest.approx(1)
    metrics = ranking.set_index("predictor")[["importance", "accuracy_loss"]]
    assert (metrics.loc[["pclass", "sex"]] > metrics.loc["embarked"]).all(axis=None)


def test_per_class_scores_match_survival_rates_of_large_groups(
    spark, sample_dir, labelled
):
    scores = scoring.apply_model_per_class(spark, sample_dir).toPandas()
    new_pdf = query_duckdb(
        sample_dir, "SELECT passengerid, sex, pclass FROM new_passengers"
    )
    assert list(scores.prediction.value_counts()) == [len(new_pdf)] * 2
    assert np.allclose(scores.probability + scores.cost, 1)
    unique_pdf = new_pdf.dropna().drop_duplicates("passengerid", keep=False)
    groups = (
        unique_pdf.merge(scores[scores.prediction == 1])
        .groupby(["sex", "pclass"])
        .probability
    )
    rates = labelled.groupby(["sex", "pclass"]).survived.mean()
    for group, probability in groups.mean()[
        groups.size() > 0.05 * len(new_pdf)
    ].items():
        assert probability == pytest.approx(rates[group], abs=0.15)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_export_contains_exactly_the_rows_with_predictions(
    spark, request, workspace, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = scoring.score_and_export_predictions(spark, data_dir, workspace.root)
    new_df = spark.read.parquet(f"{data_dir}/new_passengers.parquet")
    assert collect_sorted(predictions.select("passengerid")) == collect_sorted(
        new_df.select("passengerid")
    )
    classified_rows = collect_sorted(predictions.dropna(subset="survived"))
    assert len(classified_rows) >= 0.99 * new_df.count()
    assert collect_sorted(spark.table("kept_predictions")) == classified_rows

    records = []
    for file in Path(workspace.location("predictions")).glob("*.csv"):
        header, *lines = file.read_text().splitlines()
        assert header == "PassengerId,Survived"
        records += lines
    expected = [
        f"{'' if case_id is None else case_id},{label}"
        for case_id, label in classified_rows
    ]
    assert sorted(records) == sorted(expected)
    null_id_counts = new_df.where("passengerid IS NULL").groupBy("passengerid").count()
    assert collect_sorted(workspace.read("unscored")) == collect_sorted(null_id_counts)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_reloaded_model_scores_match_original(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    scored = scoring.score_with_reloaded_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert len(scored) == len(query_duckdb(data_dir, "SELECT 1 FROM new_passengers"))
    assert (scored.probability_before == scored.probability_after).all()
    assert (scored.predicted_value == (scored.probability_after > 0.5)).all()
    assert "GLR_MODEL_FULL" in ModelCatalog(Workspace(spark, str(tmp_path)))


def test_scoring_jobs_match_survival_rates_of_large_groups(spark, sample_dir):
    train_pdf, new_pdf = (
        query_duckdb(sample_dir, f"FROM {table}")
        for table in ("passengers", "new_passengers")
    )
    predictions = scoring.score_and_export_predictions(spark, sample_dir).toPandas()
    assert_groups_predict_majority_label(large_groups(train_pdf, new_pdf, predictions))
    reloaded_scores = scoring.score_with_reloaded_model(spark, sample_dir).toPandas()
    for rate, pdf in large_groups(train_pdf, new_pdf, reloaded_scores):
        assert pdf.probability_after.mean() == pytest.approx(rate, abs=0.15)


def test_file_classification_predicts_majority_label_of_large_groups(spark, sample_dir):
    train_pdf, new_pdf = (
        query_duckdb(sample_dir, sql) for sql in (LOADED_LABELLED, LOADED_UNLABELLED)
    )
    predictions = workflow.classify_files_end_to_end(spark, sample_dir).toPandas()
    assert_groups_predict_majority_label(large_groups(train_pdf, new_pdf, predictions))


def test_unscored_report_is_sorted_and_lists_only_ids_without_predictions(
    spark, workspace, caplog
):
    scores = spark.range(0, 9_000, numPartitions=5).selectExpr(
        "nullifzero(id % 6000) AS passengerid",
        "1 AS prediction",
        "if(id < 6000, 0.6D, 0.9D) AS probability",
        "true AS is_likeliest",
    )
    workspace.replace("scores", scores)
    export_predictions(SURVIVAL, workspace)
    assert "lack a prediction" not in caplog.text
    export_predictions(SURVIVAL, workspace, Export(threshold=0.6))
    assert "3000 id(s) lack a prediction" in caplog.text
    assert [row[0] for row in workspace.read("unscored").collect()] == [
        *range(3_000, 6_000),
        None,
    ]
