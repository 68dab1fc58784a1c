"""Text quality rules evaluated into a failure bitmask, using only built-in Spark functions.

The text is scanned once to produce per-document metrics and one bit per failed rule. Policies and
ablations are then bitwise operations on those results and never rescan the text.
"""

import functools
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casewright.llm.texts import WHITESPACE, clean_text, extract_words

WINDOW_WORDS = 8

_SENTENCE_END_PATTERN = rf"""[.!?…。！？"'”»][{WHITESPACE}]*+\z"""
_LETTERLESS_WORD_PATTERN = (
    rf"(?<![^{WHITESPACE}])[^{WHITESPACE}\p{{L}}]++(?![^{WHITESPACE}])"
)

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position is its bit
# index, and persisted bitmasks depend on that order: add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "words_without_letters": "100 * n_letterless_words > 20 * n_words",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}


@dataclass(frozen=True)
class Policy:
    """A document passes if it fails no ``fatal`` rule and at most ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def passes(self, bits: Column) -> Column:
        n_minor = bit_count(bits.bitwiseAND(rule_bitmask(self.minor)))
        return (bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE = Policy("v1", fatal=("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "v2",
    fatal=(*BASE.fatal, "many_symbols", "shouting"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "words_without_letters",
        "unfinished_lines",
        "too_many_words",
    ),
    tolerated=1,
)
STRICT = Policy("v3", fatal=STANDARD.fatal + STANDARD.minor)
POLICIES = (BASE, STANDARD, STRICT)


def rule_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return doc_id, quality metrics and ``failure_bits`` for every row, including duplicates.

    - n_words and word_chars count the words and the code points in them.
    - n_symbols counts the characters ``# * $ % & | < >``.
    - n_lines counts non-blank lines, n_dup_lines those that duplicate an earlier line, and
      n_finished_lines those that end in terminal punctuation.
    - n_repeat_words counts the words covered by repeated 8-grams, including the first occurrence.
    - n_letters, n_capitals and n_letterless_words are based on Unicode categories.

    Empty text gets 0 for every metric and fails too_few_words. Persist the result before using it.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    finished_lines = F.filter("lines", lambda line: line.rlike(_SENTENCE_END_PATTERN))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _bind(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_finished_lines": size(finished_lines),
        "n_letters": length("letters"),
        "n_capitals": length(regexp_replace("letters", r"\P{Lu}+", "")),
        "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD_PATTERN)),
    }
    letters = regexp_replace(text, r"\P{L}+", "")
    failure_masks = (
        expr(predicate).cast("long") * rule_bitmask([rule])
        for rule, predicate in RULES.items()
    )
    return (
        docs.select("doc_id", clean_text().alias("text"))
        .withColumns({"words": extract_words(text), "lines": lines, "letters": letters})
        .select(
            "doc_id",
            *(value.cast("long").alias(name) for name, value in metrics.items()),
        )
        .withColumn("failure_bits", functools.reduce(operator.add, failure_masks))
    )


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add base_failed, kept and policy_version. Rows that fail the base policy are never kept."""
    bits = col("failure_bits")
    return rule_results.withColumns(
        {
            "base_failed": ~BASE.passes(bits),
            "kept": _passes_policy(policy, bits),
            "policy_version": lit(policy.version),
        }
    )


def ablate_rules(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure each rule's impact under each policy, from a single aggregation by failure bitmask.

    Per policy_version and rule, report n_kept by the policy, n_failed by the rule, and n_rescued
    and words_rescued if the rule were disabled. ``implied_bits`` is the mask of rules that fail
    whenever this one does, or null if it never fails.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    bits = col("failure_bits")
    mask = expr("shiftleft(1L, bit)")
    policy_results = (
        struct(
            lit(policy.version).alias("policy_version"),
            _passes_policy(policy, bits).alias("kept"),
            _passes_policy(policy, bits.bitwiseAND(bitwise_not(mask))).alias(
                "kept_without"
            ),
        )
        for policy in policies
    )
    is_failed = bits.bitwiseAND(mask) != 0
    is_rescued = col("kept_without") & ~col("kept")

    def sum_where(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .select("*", inline(array(*policy_results)))
        .groupBy("policy_version", "rule", "bit")
        .agg(
            sum_where(col("kept"), "n_docs").alias("n_kept"),
            sum_where(is_failed, "n_docs").alias("n_failed"),
            sum_where(is_rescued, "n_docs").alias("n_rescued"),
            sum_where(is_rescued, "n_words").alias("words_rescued"),
            bit_and(when(is_failed, bits)).alias("implied_bits"),
        )
    )


def _passes_policy(policy: Policy, bits: Column) -> Column:
    return BASE.passes(bits) & policy.passes(bits)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate hashes and skip the sort."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_window(start: Column) -> Column:
        window_text = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(window_text.alias("words"), start.alias("at"))

    repeated_starts = _bind(
        sort_array(transform(starts, build_window)), _repeated_window_starts
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(_bind(repeated_starts, _count_covered_words))
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            get(windows, i - 1)["words"], get(windows, i + 1)["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given ascending start positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, n: acc + n)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would inline it into every lambda."""
    return transform(array(value), body)[0]
