"""Cumulative-link ordinal regression on hashed text features (McCullagh, 1980).

A single weight vector maps a text to a score s, and ordered thresholds divide scores into grades:
P(grade >= k) = sigmoid(s - threshold k). The tail probabilities are therefore monotonic in k.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    get,
    inline,
    lit,
    try_divide,
    var_pop,
    xxhash64,
)

from casewright.llm.features import (
    FEATURE_BITS,
    REPEATED_WORD,
    SparseRows,
    hashed_features,
)
from casewright.llm.minimise import minimise
from casewright.llm.tasks import (
    BatchFunction,
    to_list_array,
    to_struct_array,
    release_memory,
    sliced_udf,
    iter_slices,
)
from casewright.llm.texts import clean_text
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import Workspace, stage

# Minimum z-scores for a feature's association with the grade. The second uses a robust standard
# error to also exclude features whose association comes from only one or two texts.
_SCREEN_Z = 3
_SCREEN_ROBUST_Z = 1.5
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization for training.

    At most ``max_examples`` rated documents are sampled by a hash of the id. Spark screens their
    features and keeps the ``max_features`` most informative, which bounds the size of the solver's
    feature matrix. ``penalty`` is the L2 penalty on the weights.
    """

    max_examples: int = 20_000
    max_features: int = 2_048
    penalty: float = 0.003


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model. ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()

    def save(self, workspace: Workspace, name: str) -> None:
        with workspace.publishing(name) as model_dir:
            FileSystemClient(workspace.spark, model_dir).write_json(
                f"{model_dir}/model.json", asdict(self)
            )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "OrdinalModel":
        model_dir = workspace.location(name)
        fields = FileSystemClient(workspace.spark, model_dir).read_json(
            f"{model_dir}/model.json"
        )
        return cls(**{field: tuple(values) for field, values in fields.items()})

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the latent score of the full text. An empty text scores zero."""

        def make_scorer() -> BatchFunction:
            weights = np.zeros(1 << FEATURE_BITS)
            weights[list(self.features)] = self.weights
            return lambda texts: pa.array(hashed_features(texts).times(weights))

        return sliced_udf(spark, "double", make_scorer)(text)

    def at_least(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher."""
        cutpoints = [-np.inf, *self.thresholds, np.inf]
        return 1 / (1 + exp(cutpoints[np.searchsorted(self.grades, grade)] - score))

    def expected_grade(self, score: Column) -> Column:
        adjacent_grades = zip(self.grades, self.grades[1:])
        increments = (
            (high - low) * self.at_least(score, high) for low, high in adjacent_grades
        )
        return sum(increments, lit(float(self.grades[0])))

    def median_grade(self, score: Column) -> Column:
        grade_index = sum(
            ((score >= threshold).cast("int") for threshold in self.thresholds), lit(0)
        )
        return get(lit(list(self.grades)), grade_index)


def sample_rated_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Return a materialized sample (text, grade) of at most ``max_examples`` rated documents.

    ``ratings`` has doc_id and an integer grade; rows missing either are ignored. An id with
    multiple ratings uses the lowest grade, and one with multiple texts uses the first in code point
    order. Duplicate (text, grade) rows are removed.
    """
    sampled_ratings = (
        ratings.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", clean_text().alias("text")).join(
        broadcast(sampled_ratings), "doc_id"
    )
    examples = (
        rated_docs.groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
    return stage(examples.distinct().sortWithinPartitions("text"))


def fit_ordinal(
    examples: DataFrame,
    config: TrainingConfig,
    default_grade: int,
    rising_only: bool = False,
) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood on the output of ``sample_rated_examples``.

    ``rising_only`` selects only features positively correlated with the grade, so the absence of
    common words alone cannot raise a text's grade.

    If all examples have the same grade, the model always predicts it. With no examples, it predicts
    ``default_grade``.
    """
    grades = sorted(row.grade for row in examples.select("grade").distinct().collect())
    if len(grades) < 2:
        return OrdinalModel(tuple(grades or [default_grade]), ())
    features = _screen_features(examples, config.max_features, rising_only)
    n_thresholds = len(grades) - 1
    loss_fn = cumulative_link_loss(
        _build_feature_blocks(examples, features, grades), n_thresholds, config.penalty
    )
    params = minimise(
        loss_fn, np.r_[np.arange(n_thresholds), np.zeros(len(features))]
    ).tolist()
    return OrdinalModel(
        tuple(grades),
        tuple(params[:n_thresholds]),
        tuple(features.tolist()),
        tuple(params[n_thresholds:]),
    )


def cumulative_link_loss(
    blocks: list[tuple[SparseRows, np.ndarray]], n_thresholds: int, penalty: float
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Build a function computing the penalized negative log-likelihood and its gradient.

    The function takes the concatenated (thresholds, weights). Each block holds the features and
    grade ranks for a batch of examples. The loss diverges as two thresholds approach each other,
    which keeps them ordered.
    """
    matrices = [matrix for matrix, _ in blocks]
    ranks = np.concatenate([ranks for _, ranks in blocks])
    block_ends = np.cumsum([matrix.n_rows for matrix in matrices])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints = np.r_[-np.inf, params[:n_thresholds], np.inf]
        weights = params[n_thresholds:]
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = np.concatenate([matrix.times(weights) for matrix in matrices])
        lower = cutpoints[ranks] - scores
        upper = cutpoints[ranks + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * gap
        gap = -np.expm1(lower - upper)
        nll = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
        grad_lower = np.exp(-np.logaddexp(0, -lower)) + (1 / gap - 1)
        grad_upper = -np.exp(-np.logaddexp(0, upper)) - (1 / gap - 1)
        grad_thresholds = np.bincount(
            np.r_[ranks, ranks + 1], np.r_[grad_lower, grad_upper], len(cutpoints)
        )[1:-1]
        grad_weights = penalty * weights
        for matrix, neg_grad_scores in zip(
            matrices, np.split(grad_lower + grad_upper, block_ends)
        ):
            grad_weights -= matrix.transposed_times(neg_grad_scores, len(weights))
        return (
            nll + penalty / 2 * weights @ weights,
            np.r_[grad_thresholds, grad_weights],
        )

    return compute_loss_and_grad


def _build_feature_blocks(
    examples: DataFrame, features: np.ndarray, grades: list[int]
) -> list[tuple[SparseRows, np.ndarray]]:
    """Collect the examples' selected features into small sparse blocks with compact index dtypes."""
    entries = _sparse_features_udf(examples.sparkSession, features)(col("text")).alias(
        "entries"
    )
    batches = examples.select("grade", entries).toArrow().to_batches()
    blocks = []
    while batches:
        for block in iter_slices(batches.pop(), _BLOCK_BYTES):
            rows = block["entries"]
            feature_ids, values = (
                field.to_numpy() for field in rows.flatten().flatten()
            )
            (
                row_indices,
                col_indices,
            ) = rows.value_parent_indices().to_numpy(), features.searchsorted(
                feature_ids
            )
            compact_indices = (
                a.astype(np.min_scalar_type(a.max(initial=0)))
                for a in (row_indices, col_indices)
            )
            ranks = np.searchsorted(grades, block["grade"].to_numpy())
            blocks.append(
                (SparseRows(*compact_indices, values.copy(), len(rows)), ranks)
            )
        release_memory()
    return blocks


def _screen_features(
    examples: DataFrame, max_features: int, rising_only: bool
) -> np.ndarray:
    """Return the sorted ids of the features most associated with the grade under a score test."""
    n, mean, variance = examples.agg(count("*"), avg("grade"), var_pop("grade")).first()
    entries = _sparse_features_udf(examples.sparkSession)(col("text")).alias("entries")
    x = col("value").cast("double")
    residual = col("grade") - mean
    covariance = F.sum(x * residual)
    x_mean = F.sum(x) / n
    model_var = (F.sum(x * x) - n * x_mean**2) * variance
    robust_var = (
        F.sum((x * residual) ** 2)
        - 2 * x_mean * F.sum(x * residual**2)
        + x_mean**2 * n * variance
    )
    association = covariance * (F.abs(covariance) if rising_only else covariance)
    top_features = (
        examples.select("grade", entries)
        .select("grade", inline("entries"))
        .groupBy("feature")
        .agg(
            association.alias("link"),
            model_var.alias("plain"),
            robust_var.alias("robust"),
        )
        .where(
            f"link > {_SCREEN_Z**2} * plain AND link > {_SCREEN_ROBUST_Z**2} * robust"
        )
        .orderBy(try_divide("link", "plain").cast("float").desc(), "feature")
        .limit(max_features)
    )
    # Always include REPEATED_WORD, even if repetition is rare, since no other feature captures it.
    return np.union1d(top_features.toArrow()["feature"].to_numpy(), [REPEATED_WORD])


def _sparse_features_udf(
    spark: SparkSession, feature_ids: np.ndarray | None = None
) -> Callable[[Column], Column]:
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, values, n_rows = hashed_features(texts)
        selected = slice(None) if feature_ids is None else np.isin(columns, feature_ids)
        entries = to_struct_array(
            feature=columns[selected].astype(np.int32), value=values[selected]
        )
        return to_list_array(entries, np.bincount(rows[selected], minlength=n_rows))

    return sliced_udf(
        spark, "array<struct<feature: int, value: float>>", lambda: extract_features
    )
