"""The quality and toxicity models on held-out texts. The insults are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from casewright.llm.features import SparseRows
from casewright.llm.minimise import minimise
from casewright.llm.ordinal import (
    OrdinalModel,
    cumulative_link_loss,
    sample_rated_examples,
)
from casewright.llm.quality_classifier import (
    fit_quality_model,
    grade_quality,
    quality_ratings,
    select_by_quality,
)
from casewright.llm.toxicity import (
    fit_severity_model,
    fit_severity_model_on_flags,
    grade_toxicity,
)
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

STEMS = ["grobnik", "Snarfle", "dweezle", "plonkard", "yuckwit"]
INSULTS = [f"{stem}{ending}!" for stem in STEMS for ending in "aeiouyrst"]
RATINGS_SCHEMA = "doc_id long, grade int"


def generate_corrupted_text(rng, fraction, corrupt_word):
    tokens = generate_prose(rng, rng.randint(80, 300)).split(" ")
    for i in rng.sample(range(len(tokens)), round(fraction * len(tokens))):
        tokens[i] = corrupt_word(tokens[i])
    return " ".join(tokens)


def make_graded_corpus(spark, fractions, corrupt_word):
    """Generate texts with a per-grade fraction of corrupted words, and ratings for two thirds of them."""
    rng = random.Random(1)
    grades = rng.choices(list(fractions), k=900)
    texts = [
        generate_corrupted_text(
            rng, fractions[grade], lambda word: corrupt_word(rng, word)
        )
        for grade in grades
    ]
    return (
        documents(spark, texts),
        create_local_df(spark, enumerate(grades[:600]), RATINGS_SCHEMA),
        grades,
    )


def held_out(graded_df):
    return graded_df.where("doc_id >= 600").orderBy("doc_id").toPandas()


@pytest.fixture(scope="module")
def abusive(spark):
    fractions = {0: 0, 1: 0.03, 2: 0.15, 3: 0.4}
    return make_graded_corpus(spark, fractions, lambda rng, _: rng.choice(INSULTS))


@pytest.fixture(scope="module")
def severity_model(abusive):
    return fit_severity_model(*abusive[:2])


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    true_params = np.array([-1.0, 0.2, 2.0, 1.5, -0.7])
    x = rng.normal(size=(20_000, 2))
    ranks = np.searchsorted(
        true_params[:3], x @ true_params[3:] + rng.logistic(size=len(x))
    )
    indices = np.indices((5_000, 2)).reshape(2, -1)
    matrices = [SparseRows(*indices, batch.ravel(), 5_000) for batch in np.split(x, 4)]
    loss = cumulative_link_loss(list(zip(matrices, np.split(ranks, 4))), 3, penalty=0.5)
    numerical_grad = [
        (loss(true_params + step)[0] - loss(true_params - step)[0]) / 2e-5
        for step in 1e-5 * np.eye(5)
    ]
    assert loss(true_params)[1] == pytest.approx(numerical_grad, rel=1e-4)
    assert minimise(loss, np.array([0, 1, 2, 0, 0])) == pytest.approx(
        true_params, abs=0.06
    )


def test_predicts_holdout_quality_on_arbitrary_grade_scale(spark):
    fractions = {1: 0.8, 2: 0.35, 4: 0.1, 5: 0}
    docs, ratings, grades = make_graded_corpus(
        spark, fractions, lambda _, word: f"{word}###"
    )
    model = fit_quality_model(docs, ratings)
    assert model.grades == (1, 2, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    holdout = held_out(grade_quality(docs, model, min_grade=4))
    assert (holdout.grade == grades[600:]).mean() > 0.95
    assert (holdout.expected_grade - grades[600:]).abs().mean() < 0.1
    assert (holdout.kept == (np.array(grades[600:]) >= 4)).mean() > 0.98
    selected = select_by_quality(docs, model, min_grade=4).where("doc_id >= 600")
    assert_rows(selected.select("doc_id"), zip(holdout.doc_id[holdout.kept]))


def test_predicts_holdout_severity(abusive, severity_model):
    docs, _, grades = abusive
    holdout = held_out(grade_toxicity(docs, severity_model))
    assert (holdout.severity == grades[600:]).mean() > 0.95
    assert (holdout.expected_severity - grades[600:]).abs().mean() < 0.1
    assert (holdout.toxic == (np.array(grades[600:]) > 0)).mean() > 0.99


def test_learns_ordinal_severity_from_binary_flags(abusive):
    docs, ratings, grades = abusive
    flags = ratings.select("doc_id", (col("grade") > 0).cast("int").alias("toxic"))
    model = fit_severity_model_on_flags(docs, flags, sustained_words=10)
    holdout = held_out(grade_toxicity(docs, model))
    n_distinct_insults = holdout.text.map(
        lambda text: len(set(text.split()) & set(INSULTS))
    )
    assert (holdout.severity == np.digitize(n_distinct_insults, [1, 10])).mean() > 0.9
    assert (holdout.toxic == (np.array(grades[600:]) > 0)).mean() > 0.99


def test_detects_toxicity_at_end_of_long_text(spark, severity_model):
    clean_text = generate_prose(random.Random(2), 30_000)
    docs = documents(spark, [clean_text, " ".join([clean_text, *INSULTS * 25])])
    graded_df = grade_toxicity(docs, severity_model)
    assert_rows(graded_df.select("doc_id", "toxic"), [(0, False), (1, True)])


def test_grades_edge_case_and_duplicate_rows_and_preserves_columns(
    spark, severity_model
):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "grobnik", None)
    ] * 2
    docs = with_conflicting_columns(table(spark, rows))
    actual = collect_sorted(
        grade_toxicity(docs, severity_model).select("doc_id", "expected_severity")
    )
    assert len(actual) == len(rows) and all(
        0 <= severity <= 3 for _, severity in actual
    )
    assert (
        actual[0][1] == actual[1][1] == actual[2][1] < 0.5 and actual[-1] == actual[-2]
    )
    selected = select_by_quality(docs, severity_model, min_grade=0)
    assert selected.schema.names == docs.schema.names and selected.first().kept == {
        "mine": "kept"
    }
    assert selected.count() == len(rows)


def test_score_equal_to_threshold_gets_higher_grade(spark):
    graded_df = grade_quality(documents(spark, [""]), OrdinalModel((0, 1), (0.0,)))
    assert graded_df.first()[-4:] == (1, 0.5, 0.5, True)


def test_model_save_load_round_trip(spark, workspace, severity_model):
    severity_model.save(workspace, "toxicity")
    assert OrdinalModel.load(workspace, "toxicity") == severity_model


def test_sampling_respects_limit_and_handles_duplicate_null_and_unmatched_ratings(
    spark,
):
    texts = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "a")]
    grades = [(1, 2), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (9, 1)]
    docs = create_local_df(spark, texts, "doc_id long, text string")
    ratings = create_local_df(spark, grades, RATINGS_SCHEMA)
    assert_rows(
        sample_rated_examples(docs, ratings, 100).select("text", "grade"),
        [("a", 1), ("", 0)],
    )
    assert sample_rated_examples(docs, ratings, 1).count() <= 1


def test_labels_map_to_three_grades(spark):
    labels = [(0, 0, 1), (1, 1, 1), (2, 1, 0), (3, 1, None), (4, None, 0)]
    ratings = quality_ratings(
        create_local_df(spark, labels, "doc_id long, quality int, toxic int")
    )
    assert_rows(ratings, enumerate([0, 1, 2, 2, None]))


def test_empty_ratings_reject_nothing_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["a"])
    empty_ratings = create_local_df(spark, [], RATINGS_SCHEMA)
    quality_model = fit_quality_model(docs, empty_ratings)
    toxicity_model = fit_severity_model_on_flags(
        docs, empty_ratings.toDF("doc_id", "toxic")
    )
    assert grade_quality(docs, quality_model).first().kept
    assert not grade_toxicity(docs, toxicity_model).first().toxic
    assert (
        grade_toxicity(
            grade_quality(documents(spark, []), quality_model), toxicity_model
        ).collect()
        == []
    )
