"""Test rule metrics against a Python reference, and policies and ablations against failure bitmasks."""

import random
import re
from collections import Counter

import pytest

from casewright.llm.quality_rules import (
    BASE,
    POLICIES,
    RULES,
    STANDARD,
    STRICT,
    ablate_rules,
    apply_policy,
    evaluate_rules,
)
from casewright.sources.workspace import stage
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)

CLEAN_TEXT = generate_prose(random.Random(1), 100)
EXPECTED_VIOLATIONS = {
    CLEAN_TEXT: set(),
    generate_prose(random.Random(2), 19): {"too_few_words"},
    f"{CLEAN_TEXT} {CLEAN_TEXT[:200]}": {"repeated_passages"},
    CLEAN_TEXT.replace(" ", "# "): {"many_symbols"},
    CLEAN_TEXT.upper(): {"shouting"},
    CLEAN_TEXT + "\nYes." * 7: {"repeated_lines"},
    CLEAN_TEXT.replace(".", ""): {"unfinished_lines"},
    CLEAN_TEXT.replace(".", " 10 20 30 40"): {
        "unfinished_lines",
        "words_without_letters",
    },
}


def reference_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def decode_failed_rules(bitmask):
    return {rule for bit, rule in enumerate(RULES) if bitmask >> bit & 1}


def passes(policy, failed_rules):
    fatal_failures = failed_rules & {*policy.fatal, *BASE.fatal}
    return (
        not fatal_failures and len(failed_rules & set(policy.minor)) <= policy.tolerated
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return stage(evaluate_rules(documents(spark, EXPECTED_VIOLATIONS)))


def test_metrics_match_reference_on_edge_case_duplicate_and_repetitive_texts(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "a\n", "# ", "\n", "b\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "w " * 8, "w " * 9]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, "twice", None)
    ] * 2
    actual = evaluate_rules(with_conflicting_columns(table(spark, rows)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows]
    assert_rows(actual.select(actual.columns[:6]), expected)


def test_each_violation_sets_its_failure_bit(ledger):
    actual = [
        decode_failed_rules(row.failure_bits)
        for row in ledger.orderBy("doc_id").collect()
    ]
    assert actual == list(EXPECTED_VIOLATIONS.values())


@pytest.mark.parametrize(
    "policy, kept", [(BASE, [0, 3, 4, 5, 6, 7]), (STANDARD, [0, 5, 6]), (STRICT, [0])]
)
def test_each_policy_version_applies_to_same_rule_results(ledger, policy, kept):
    actual = apply_policy(ledger, policy)
    assert_rows(actual.where("kept").select("doc_id"), zip(kept))
    assert_rows(actual.where("base_failed").select("doc_id"), [(1,), (2,)])


def test_ablation_matches_applying_policy_without_rule(ledger):
    violations = list(EXPECTED_VIOLATIONS.values())
    expected = []
    for policy in POLICIES:
        n_kept = sum(passes(policy, failed_rules) for failed_rules in violations)
        for rule in RULES:
            n_kept_without_rule = sum(
                passes(policy, failed_rules - {rule}) for failed_rules in violations
            )
            n_failed = sum(rule in failed_rules for failed_rules in violations)
            expected.append(
                (policy.version, rule, n_kept, n_failed, n_kept_without_rule - n_kept)
            )
    actual = ablate_rules(ledger)
    assert_rows(
        actual.select("policy_version", "rule", "n_kept", "n_failed", "n_rescued"),
        expected,
    )
    implied_bits = actual.where("rule = 'words_without_letters'").first().implied_bits
    assert decode_failed_rules(implied_bits) == {
        "words_without_letters",
        "unfinished_lines",
    }


def test_rule_evaluation_uses_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(evaluate_rules(stage(documents(spark, ["a"]))))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    ledger = evaluate_rules(documents(spark, []))
    assert apply_policy(ledger).collect() == ablate_rules(ledger).collect() == []
