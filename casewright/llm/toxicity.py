"""Predict the toxicity severity of documents with a cumulative-link model."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from casewright.llm.features import PUNCTUATION
from casewright.llm.ordinal import (
    OrdinalModel,
    TrainingConfig,
    fit_ordinal,
    sample_rated_examples,
)
from casewright.llm.texts import WHITESPACE, clean_text
from casewright.sources.workspace import stage

HARMLESS, OCCASIONAL, SUSTAINED = range(3)

# A word is abusive if it meets both minimums: its document frequency in flagged texts, and the
# ratio of its rate in flagged texts to its rate in unflagged texts.
_ABUSIVE_MIN_DOC_FREQ = 4
_ABUSIVE_RATIO = 30


def fit_severity_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit a model on ``ratings`` (doc_id, grade), where 0 is harmless and higher is more severe.

    If no document is rated, the model predicts harmless for every text.
    """
    examples = sample_rated_examples(docs, ratings, config.max_examples)
    return fit_ordinal(examples, config, HARMLESS, rising_only=True)


def fit_severity_model_on_flags(
    docs: DataFrame,
    labels: DataFrame,
    sustained_words: int = 6,
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit a three-grade model from binary ``labels`` with columns doc_id and toxic (0/1).

    Unflagged texts are harmless. Words that rarely occur outside flagged texts count as abusive,
    and a flagged text is graded sustained if it has at least ``sustained_words`` distinct ones.
    """
    flags = labels.select("doc_id", col("toxic").alias("grade"))
    examples = sample_rated_examples(docs, flags, config.max_examples)
    graded_examples = stage(_assign_severity_grades(examples, sustained_words))
    return fit_ordinal(graded_examples, config, HARMLESS, rising_only=True)


def grade_toxicity(
    docs: DataFrame,
    model: OrdinalModel,
    min_severity: int = OCCASIONAL,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add toxicity_score, severity, expected_severity, toxic_probability and toxic to every row.

    ``severity`` is the median grade and ``toxic_probability`` is P(grade >= ``min_severity``). A
    row is toxic if that probability is at least ``min_probability``. Duplicate rows get the same
    grade, and empty text is graded by the model's thresholds alone.
    """
    score = col("toxicity_score")
    toxic_probability = model.at_least(score, min_severity)
    return docs.withColumn(
        "toxicity_score", model.score(docs.sparkSession, clean_text())
    ).withColumns(
        {
            "severity": model.median_grade(score),
            "expected_severity": model.expected_grade(score),
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability >= min_probability,
        }
    )


def _assign_severity_grades(examples: DataFrame, sustained_words: int) -> DataFrame:
    pattern = f"[^{WHITESPACE}{re.escape(PUNCTUATION)}]+"
    words = array_distinct(regexp_extract_all(lower("text"), lit(pattern), 0))
    is_flagged = col("grade") > HARMLESS
    examples = examples.withColumn("example", xxhash64("text", "grade"))
    example_words = examples.select("example", "grade", explode(words).alias("word"))
    n_flagged, n_unflagged = examples.agg(
        count_if(is_flagged), count_if(~is_flagged)
    ).first()
    expected_doc_freq = col("in_others") * (n_flagged / max(n_unflagged, 1))
    abusive_words = (
        example_words.groupBy("word")
        .agg(
            count_if(is_flagged).alias("in_flagged"),
            count_if(~is_flagged).alias("in_others"),
        )
        .where(col("in_flagged") >= _ABUSIVE_MIN_DOC_FREQ)
        .where(col("in_flagged") >= _ABUSIVE_RATIO * expected_doc_freq)
    )
    counts = (
        example_words.where(is_flagged)
        .join(abusive_words, "word")
        .groupBy("example")
        .count()
    )
    severity = when(col("count") >= sustained_words, SUSTAINED).otherwise(OCCASIONAL)
    # Safe to broadcast: there is at most one row per example, and the sample size is capped.
    joined = examples.join(broadcast(counts), "example", "left")
    return joined.select(
        "text", when(is_flagged, severity).otherwise(HARMLESS).alias("grade")
    )
