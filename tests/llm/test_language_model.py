"""Test the hidden Markov model against brute force, and the language model built on it."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from casewright.llm import hmm
from casewright.llm.hmm import HiddenMarkovModel
from casewright.llm.language_model import LanguageModel, Settings, fit_language_model
from tests.helpers import assert_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    table,
    with_conflicting_columns,
    words,
)

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 2, 3], [2, 0, 2]]
SETTINGS = Settings(states=4, iterations=3, own_share=0.002, common_share=0.001)


def enumerate_state_paths(model, symbols):
    """Yield the transitions and joint probability of every state path from the start state."""
    for states in product(range(model.states), repeat=len(symbols)):
        transitions = list(zip([model.states, *states], states))
        factors = [model.transitions[transition] for transition in transitions] + [
            *model.emissions[symbols, states]
        ]
        yield transitions, math.prod(factors)


def tokens(text):
    return [*words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), ""]


def generate_bilingual_corpus(seed, n_texts):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 301)]
    vocabularies = [WORDS[:300], WORDS[300:600]]
    texts = (
        rng.choices(vocabularies[n % 2], weights, k=rng.randint(1, 80))
        for n in range(n_texts)
    )
    return list(map(" ".join, texts))


@pytest.fixture(scope="module")
def training_texts():
    return [
        *generate_bilingual_corpus(1, 400),
        None,
        "ÉA Éa éa",
        "y" * 500 + " " + "y" * 500,
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(
        with_conflicting_columns(documents(spark, training_texts)), SETTINGS
    )


@pytest.mark.parametrize("cells", [1_000, 10])
def test_likelihoods_and_expected_counts_match_brute_force(monkeypatch, cells):
    monkeypatch.setattr(hmm, "_CELLS_PER_GROUP", cells)
    rng = np.random.default_rng(1)
    small_hmm = HiddenMarkovModel(
        rng.dirichlet(np.ones(3), 4), rng.dirichlet(np.ones(4), 3).T
    )
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in SEQUENCES:
        likelihoods.append(sum(p for _, p in enumerate_state_paths(small_hmm, symbols)))
        for transitions, p in enumerate_state_paths(small_hmm, symbols):
            for transition, symbol in zip(transitions, symbols):
                counts[[transition[0], 4 + symbol], transition[1]] += (
                    p / likelihoods[-1]
                )
    batch = np.concatenate(SEQUENCES), np.array([len(symbols) for symbols in SEQUENCES])
    assert small_hmm.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert small_hmm.expected_counts(*batch) == pytest.approx(counts)


def test_counts_and_unigram_score_are_exact_on_edge_case_rows(
    spark, model, training_texts
):
    counts = Counter(token for text in training_texts for token in tokens(text))
    texts = [*generate_bilingual_corpus(2, 30), *EDGE_CASE_TEXTS, *training_texts[-2:]]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(None, "ÉA", None)] * 2
    expected = []
    for doc_id, text, _ in rows:
        frequencies = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(c > 0 for c in frequencies),
                counts.total(),
                base_score,
            )
        )
    scores_df = model.score(with_conflicting_columns(table(spark, rows)))
    assert_rows(scores_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_word_probabilities_sum_to_one_per_symbol(model):
    vocabulary = model.vocabulary.toArrow()
    symbols, _ = model.lexicon.look_up(vocabulary["word"].combine_chunks())
    smoothed_counts = np.bincount(
        symbols, vocabulary["count"].to_numpy() + 1, len(model.masses)
    )
    n_suffixes = len(model.masses) - model.lexicon.n_own
    assert (model.masses - smoothed_counts).tolist() == [1] * n_suffixes + [
        0
    ] * model.lexicon.n_own


def test_score_is_log_of_probability_summed_over_all_paths(spark, model):
    vocabulary = model.vocabulary.toArrow()
    known_words = vocabulary["word"].combine_chunks()
    symbol_by_word = dict(
        zip(known_words.to_pylist(), model.lexicon.look_up(known_words)[0])
    )
    count_by_word = dict(zip(known_words.to_pylist(), vocabulary["count"].to_pylist()))
    text = f"{WORDS[0]} éa {WORDS[310]}"
    symbols = [symbol_by_word[token] for token in tokens(text)]
    word_probs = [
        (count_by_word[token] + 1) / model.masses[symbol_by_word[token]]
        for token in tokens(text)
    ]
    expected = sum(p for _, p in enumerate_state_paths(model.hmm, symbols)) * math.prod(
        word_probs
    )
    (row,) = model.score(documents(spark, [text])).collect()
    assert row.score == pytest.approx(math.log10(expected))


def test_hmm_beats_unigram_baseline_on_bilingual_holdout(spark, model):
    scores = model.score(documents(spark, generate_bilingual_corpus(3, 100))).toPandas()
    bits_saved = (
        (scores.score - scores.base_score).sum() / scores.n_tokens.sum() / math.log10(2)
    )
    assert bits_saved > 0.6


def test_scores_are_independent_of_partitioning_persistence_and_join_strategy(
    spark, model, training_texts, workspace, as_if_large
):
    docs = documents(spark, training_texts)
    settings = Settings(states=4, iterations=3, own_share=0.002, common_share=0)
    fit_language_model(docs.repartition(5, "text"), settings).save(workspace, "model")
    assert_rows(
        LanguageModel.load(workspace, "model").score(docs),
        collect_sorted(model.score(docs)),
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = fit_language_model(documents(spark, []), SETTINGS)
    (row,) = empty_model.score(documents(spark, ["two words"])).collect()
    assert row[:5] == (0, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert empty_model.score(documents(spark, [])).collect() == []
