"""Document quality scoring and filtering with a cumulative-link model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from casewright.llm.ordinal import (
    OrdinalModel,
    TrainingConfig,
    fit_ordinal,
    sample_rated_examples,
)
from casewright.llm.texts import clean_text
from casewright.operators.joins import temp_column_name

JUNK, ABUSIVE_PROSE, CLEAN_PROSE = range(3)


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Map the binary labels ``quality`` and ``toxic`` to three-level ratings (doc_id, grade).

    A missing quality label gives a null grade. Prose with no toxic label is treated as clean.
    """
    prose_grade = when(col("toxic") == 1, ABUSIVE_PROSE).otherwise(CLEAN_PROSE)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit a model to ``ratings`` (doc_id, grade) on any integer scale where higher is better.

    If no documents are rated, the model grades every text as clean prose and so rejects nothing.
    """
    return fit_ordinal(
        sample_rated_examples(docs, ratings, config.max_examples), config, CLEAN_PROSE
    )


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = ABUSIVE_PROSE,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add quality_score, grade, expected_grade, tail_probability and kept to every row.

    ``grade`` is the median grade, and ``tail_probability`` is the probability of ``min_grade`` or
    higher. A row is kept if that probability is at least ``min_probability``. Duplicate rows get
    the same grade, and the grade of an empty text depends only on the thresholds.
    """
    score = col("quality_score")
    tail_probability = model.at_least(score, min_grade)
    return docs.withColumn(
        "quality_score", model.score(docs.sparkSession, clean_text())
    ).withColumns(
        {
            "grade": model.median_grade(score),
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def select_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = ABUSIVE_PROSE,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows kept by ``grade_quality``, with the input schema."""
    row_col = temp_column_name()
    packed = docs.select(struct("*").alias(row_col), "text")
    return (
        grade_quality(packed, model, min_grade, min_probability)
        .where("kept")
        .select(f"{row_col}.*")
    )
