"""An algorithm-independent interface for training classifiers and scoring raw rows."""

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    posexplode_outer,
    zeroifnull,
)

from casewright.functions.columns import column
from casewright.models.bayes import BayesScorer
from casewright.models.cells import with_bin_representatives
from casewright.models.linear import LinearScorer
from casewright.models.preparation import Preparation
from casewright.models.settings import (
    DECISION_TREE,
    LINEAR_MODEL,
    NAIVE_BAYES,
    RANDOM_FOREST,
    SUPPORT_VECTORS,
    Settings,
)
from casewright.models.training_set import (
    WEIGHT,
    Problem,
    TrainingSet,
    collapse_to_weighted_rows,
    training_set,
    stage_uncollapsed_rows,
)
from casewright.models.trees import ForestScorer, TreeScorer, can_skip_collapse
from casewright.operators.evaluation import as_outcomes
from casewright.session import map_concurrently
from casewright.sources.files import FileSystemClient
from casewright.sources.tables import repartition_small_table
from casewright.sources.workspace import stage

_SCORERS = {
    DECISION_TREE: TreeScorer,
    RANDOM_FOREST: ForestScorer,
    LINEAR_MODEL: LinearScorer,
    SUPPORT_VECTORS: LinearScorer,
    NAIVE_BAYES: BayesScorer,
}


@dataclass(frozen=True)
class Classifier:
    """A trained model with its imputation values, preprocessing and class labels.

    Scoring requires only the raw predictor columns. It preserves every row, scores each row
    independently, and supports both batch and streaming DataFrames.
    """

    problem: Problem
    label_type: str
    settings: Settings
    n_trained: int
    scorer: TreeScorer | ForestScorer | LinearScorer | BayesScorer

    @classmethod
    def fit(cls, data: TrainingSet, settings: Settings) -> "Classifier":
        scorer = _SCORERS[settings.algorithm].fit(data, settings)
        return cls(data.problem, data.label_type, settings, data.n_rows, scorer)

    @property
    def preparation(self) -> Preparation:
        return self.scorer.preparation

    def labels(self) -> Column:
        """Return the class labels as an array literal, cast to the target's original type."""
        return lit(list(self.problem.classes)).cast(f"array<{self.label_type}>")

    def probabilities(
        self, df: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add an array column of class probabilities, in class order."""
        return self.scorer.probabilities(df, output_col).select(
            *map(column, df.columns), output_col
        )

    def likeliest(self, probabilities_col: str) -> Column:
        """Return the class with the highest probability, breaking ties by the smallest label."""
        return get(self.labels(), _argmax(probabilities_col))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted_value``, along with its ``probability``."""
        return self.probabilities(df, "_shares").select(
            *map(column, df.columns),
            self.likeliest("_shares").alias("predicted_value"),
            array_max("_shares").alias("probability"),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the id and ``prediction, probability, cost`` for each input row and class.

        ``is_likeliest`` flags exactly one score per input row, so row counts and predictions can be
        derived from the scores even when ids are duplicated or null.
        """
        return self.class_scores(self.probabilities(df, "_shares"), "_shares")

    def class_scores(self, scored_df: DataFrame, probabilities_col: str) -> DataFrame:
        """Explode an existing probability array into the per-class scores returned by ``apply``."""
        per_class_df = scored_df.select(
            column(self.problem.id_col),
            _argmax(probabilities_col).alias("_top"),
            posexplode_outer(probabilities_col).alias("_index", "probability"),
        )
        return per_class_df.select(
            column(self.problem.id_col),
            get(self.labels(), "_index").alias("prediction"),
            "probability",
            (1 - col("probability")).alias("cost"),
            (col("_index") == zeroifnull("_top")).alias("is_likeliest"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write all artifacts required for scoring to an empty directory."""
        map_concurrently(
            spark,
            lambda component: component.save(spark, model_dir),
            [self.preparation, self.scorer],
        )
        metadata = {
            "problem": asdict(self.problem),
            "label_type": self.label_type,
            "settings": asdict(self.settings),
            "n_trained": self.n_trained,
        }
        FileSystemClient(spark, model_dir).write_json(
            f"{model_dir}/classifier.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        metadata = FileSystemClient(spark, model_dir).read_json(
            f"{model_dir}/classifier.json"
        )
        problem = Problem(**metadata["problem"])
        settings = Settings(**metadata["settings"])
        scorer = _SCORERS[settings.algorithm].load(
            spark, model_dir, Preparation.load(spark, model_dir)
        )
        return cls(
            problem, metadata["label_type"], settings, metadata["n_trained"], scorer
        )


def train(df: DataFrame, problem: Problem, settings: Settings) -> Classifier:
    """Fit imputation and preprocessing on ``df``, then train a model on its labelled rows."""
    with _open_training_set(df, problem, [settings]) as data:
        return Classifier.fit(data, settings)


def train_many(
    df: DataFrame, problem: Problem, settings: Mapping[str, Settings]
) -> dict[str, Classifier]:
    """Train several models concurrently, reading and preprocessing the input only once."""
    with _open_training_set(df, problem, settings.values()) as data:
        models = map_concurrently(
            df.sparkSession, partial(Classifier.fit, data), settings.values()
        )
    return dict(zip(settings, models))


def predict_outcomes(models: Mapping[str, Classifier], df: DataFrame) -> DataFrame:
    """Return each model's predictions for the labelled rows. All models must share one problem.

    Labels stay on their rows, so no join is needed and duplicate ids count once per row. Each model
    is scored in a separate union branch: chaining them in one projection would generate code too
    large for the JVM to compile, which is several times slower. For trees and forests, rows that no
    split distinguishes are collapsed and scored once, with their count in ``n_cases``.
    """
    problem = next(iter(models.values())).problem
    df = problem.labelled(df).select(
        *map(column, [*problem.predictors, problem.target])
    )
    tree_models = {
        name: m for name, m in models.items() if isinstance(m.scorer, TreeScorer)
    }
    other_models = {name: m for name, m in models.items() if name not in tree_models}
    if len(other_models) > 1:
        df = stage(df)
    outcome_dfs = [
        as_outcomes(m.predict(df), name, problem.target)
        for name, m in other_models.items()
    ]
    if tree_models:
        thresholds = [m.scorer.thresholds() for m in tree_models.values()]
        weighted_df = repartition_small_table(
            collapse_to_weighted_rows(with_bin_representatives(df, thresholds), problem)
        )
        for name, model in tree_models.items():
            outcome_dfs.append(
                as_outcomes(model.predict(weighted_df), name, problem.target, WEIGHT)
            )
    return reduce(DataFrame.union, outcome_dfs)


def _open_training_set(
    df: DataFrame, problem: Problem, settings: Iterable[Settings]
) -> AbstractContextManager[TrainingSet]:
    """Open a collapsed or uncollapsed training set, whichever is cheaper. Both give the same models."""
    if can_skip_collapse(df, problem, settings):
        return training_set(
            stage_uncollapsed_rows(df, problem), problem, sum_values=True
        )
    return training_set(collapse_to_weighted_rows(df, problem), problem)


def _argmax(probabilities_col: str) -> Column:
    return (array_position(probabilities_col, array_max(probabilities_col)) - 1).cast(
        "int"
    )
