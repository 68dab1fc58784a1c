"""Test source weights and document sampling for temperature-based mixing."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from casewright.llm.mixing import Mixture, MixtureTarget
from tests.helpers import assert_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

SOURCE_SIZES = {"web": 3_000, "books": 600, "code": 120, None: 30}
MAX_DOC_LENGTH = 40


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return table(
        spark,
        [(i, "w " * rng.randint(1, MAX_DOC_LENGTH), s) for i, s in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return Mixture(docs, MixtureTarget(entropy_bits=1.6, max_epochs=100))


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    sources = mixture.weights.collect()
    norm = sum(source.share**mixture.exponent for source in sources)
    assert all(
        s.weight == pytest.approx(s.share**mixture.exponent / norm) for s in sources
    )
    assert -sum(s.weight * math.log2(s.weight) for s in sources) == pytest.approx(1.6)


def test_each_source_meets_token_budget_and_samples_documents_evenly(mixture):
    samples = mixture.draws().fillna("none", "source").toPandas()
    assert not samples.duplicated(["doc_id", "epoch"]).any()
    for source in mixture.weights.fillna("none", "source").collect():
        source_samples = samples[samples.source == source.source]
        assert (
            abs(source_samples.n_tokens.sum() - source.target_tokens)
            <= MAX_DOC_LENGTH / 2
        )
        assert ((source_samples.doc_id.value_counts() - source.epochs).abs() < 1).all()
        assert source_samples.position.between(0, 1).all()
        assert (source_samples.position < 0.5).mean() == pytest.approx(0.5, abs=0.15)


def test_max_epochs_limits_upsampling(docs):
    mixture = Mixture(docs, MixtureTarget(evenness=1, max_epochs=2, budget=50_000))
    max_epochs, total_tokens = mixture.weights.agg(
        F.max("epochs"), F.sum("target_tokens")
    ).first()
    assert (max_epochs, total_tokens) == (
        pytest.approx(2),
        pytest.approx(50_000, abs=2),
    )
    assert mixture.draws().agg(F.max("epoch")).first()[0] == 1


def test_sampling_is_independent_of_partitioning_and_join_strategy(
    docs, mixture, as_if_large
):
    repartitioned_df = with_conflicting_columns(docs.repartition(5, "text"))
    sampled_df = Mixture(
        repartitioned_df, MixtureTarget(entropy_bits=1.6, max_epochs=100)
    ).documents()
    assert sampled_df.columns == repartitioned_df.columns
    assert collect_sorted(sampled_df.select("doc_id")) == collect_sorted(
        mixture.draws().select("doc_id")
    )


def test_keeps_all_rows_of_single_source_and_drops_zero_token_source(spark):
    rows = [(i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", "a")
    ] * 2
    assert_rows(Mixture(table(spark, [*rows, (99, " ", "blank")])).documents(), rows)


def test_accepts_custom_token_count_column(spark):
    docs = table(spark, [(i, None, "big" if i < 30 else "small") for i in range(40)])
    sampled_df = Mixture(docs, MixtureTarget(evenness=1), tokens=lit(7)).draws()
    assert_rows(sampled_df.groupBy("source").count(), [("big", 20), ("small", 20)])


def test_rejects_out_of_range_target():
    with pytest.raises(ValueError):
        MixtureTarget(evenness=2)
