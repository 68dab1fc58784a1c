"""Test the evaluation reports on five cases against hand-calculated expected values."""

import random

import pytest

from casewright.operators import evaluation
from casewright.operators.roc import roc_curves
from casewright.operators.scores import check_scores
from casewright.operators.validation import check_case_ids
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows

PREDICTIONS_SCHEMA = (
    "model_name string, id long, predicted_value int, probability double"
)


@pytest.fixture(scope="module")
def inputs(spark):
    """Case 1 is duplicated. Model a is correct on cases 1, 1, 3 and 4, and model b only on case 2."""
    cases = [(1, 1), (1, 1), (2, 1), (3, 0), (4, 0), (5, None), (None, 1)]
    predictions = [
        ("a", 1, 1, 0.95),
        ("a", 1, 0, 0.55),
        ("a", 2, 0, 0.65),
        ("a", 3, 0, 0.65),
    ]
    predictions += [("a", 4, 0, 0.85), ("a", 5, 1, 0.9), ("a", 9, 1, 0.9)]
    predictions += [
        ("b", 1, 1, 0.5),
        ("b", 1, 0, 0.5),
        ("b", 2, 1, 0.75),
        ("b", 3, 1, 0.75),
    ]
    labels = create_local_df(spark, cases, "id long, y int")
    return create_local_df(spark, predictions, PREDICTIONS_SCHEMA), labels, "id", "y"


@pytest.fixture(scope="module")
def outcomes(inputs):
    return evaluation.join_labels(*inputs)


def test_leaderboard(spark, outcomes):
    catalog = create_local_df(
        spark, [("a", "TREE")], "model_name string, algorithm string"
    )
    expected = [("a", "TREE", 0.8, 0.6, True, 1), ("b", None, 0.25, 0.75, False, 2)]
    assert_rows(
        evaluation.leaderboard(evaluation.confusion_matrix(outcomes), catalog), expected
    )


def test_precision_and_recall(outcomes):
    expected = [("a", 0, 2, 3, 2, 2 / 3, 1.0), ("a", 1, 3, 2, 2, 1.0, 2 / 3)]
    expected += [("b", 0, 1, 2, 0, 0.0, 0.0), ("b", 1, 3, 2, 1, 0.5, 1 / 3)]
    assert_rows(
        evaluation.precision_recall(evaluation.confusion_matrix(outcomes)), expected
    )


def test_model_agreement(inputs):
    assert_rows(evaluation.model_agreement(*inputs), [("a", "b", 4, 0, 3, 1)])


def test_threshold_sweep_uses_exclusive_thresholds(outcomes):
    expected = [("a", 50, 5, 0, 4, 0.8), ("a", 75, 3, 2, 3, 1.0)]
    expected += [("b", 50, 2, 2, 1, 0.5), ("b", 75, 0, 4, 0, None)]
    assert_rows(evaluation.threshold_sweep(outcomes, [50, 75]), expected)


def test_calibration(outcomes):
    expected = [("a", 6, 2, 0.65, 0.5, 0.15), ("a", 8, 1, 0.85, 1.0, -0.15)]
    expected += [("a", 9, 2, 0.95, 1.0, -0.05)]
    expected += [("b", 5, 2, 0.5, 0.0, 0.5), ("b", 7, 2, 0.75, 0.5, 0.25)]
    assert_rows(evaluation.calibration(outcomes), expected)


def test_roc_curves(outcomes):
    a_points = [(1, 0.95, 2, 0), (2, 0.35, 3, 1), (3, 0.15, 3, 2)]
    b_points = [(1, 0.75, 1, 1), (2, 0.5, 3, 1)]
    expected = [("a", *point, 5.5 / 6) for point in a_points] + [
        ("b", *point, 0.5 / 3) for point in b_points
    ]
    assert_rows(roc_curves(outcomes), expected)
    assert {row.auc for row in roc_curves(outcomes.where("id < 3")).collect()} == {None}


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = random.Random(1)
    scored = [(i, rng.randrange(2), 0.5 + rng.randrange(300) / 1e6) for i in range(400)]
    predictions = create_local_df(
        spark, [("m", i, 1, score) for i, _, score in scored], PREDICTIONS_SCHEMA
    )
    cases = create_local_df(spark, scored, "id long, y int, score double")
    positives, negatives = (
        [score for _, y, score in scored if y == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    actual = roc_curves(evaluation.join_labels(predictions, cases, "id", "y"))
    assert_rows(
        actual.select("auc").distinct(),
        [(u_statistic / len(positives) / len(negatives),)],
    )


def test_check_scores_reports_each_violation(spark):
    scores = [
        (1, 0, 0.3),
        (1, 1, 0.7),
        (3, 0, 0.5),
        (3, 0, 0.5),
        (4, 0, 0.6),
        (4, 1, 0.6),
    ]
    scores += [
        (5, 0, -0.5),
        (5, 1, 1.5),
        (6, 0, 1.0),
        (6, 1, None),
        (9, 1, 1.0),
        (None, 0, 0.1),
    ]
    scores_df = create_local_df(
        spark, scores, "id long, prediction int, probability double"
    )
    cases = create_local_df(spark, zip([1, 1, 2, 3, 4, 5, 6, None]), "id long")
    expected = [(2, "no_scores", 0), (3, "bad_classes", 2), (9, "unknown_case", 1)]
    expected += [(case_id, "bad_probability", 2) for case_id in (4, 5, 6)]
    assert_rows(check_scores(scores_df, cases, "id", [0, 1]), expected)


def test_check_case_ids_reports_duplicate_overlapping_and_null_ids(spark):
    labelled_rows = [
        (1, 0, "a"),
        (2, 0, "b"),
        (2, 0, "b"),
        (3, 0, "c"),
        (3, 1, "c"),
        (4, 1, "d"),
    ]
    labelled_df = create_local_df(
        spark, [*labelled_rows, (None, 1, "e")], "id long, y int, x string"
    )
    unlabelled_df = create_local_df(spark, [(4, "d"), (5, "f")], "id long, x string")
    expected = [(2, 2, 0, 1, False), (3, 2, 0, 2, True), (4, 1, 1, 2, False)]
    expected += [(None, 1, 0, 1, False)]
    assert_rows(check_case_ids(labelled_df, unlabelled_df, "id", "y"), expected)
