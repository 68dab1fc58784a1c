"""Decision trees and random forests, as MLlib models trained on the full training set.

Categorical predictors are target-encoded as per-category class proportions. For binary targets, the
optimal subset of categories is always a contiguous range of that proportion (Breiman et al., 1984),
so the same encoding works at any cardinality.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from casewright.functions.arithmetic import sum_if
from casewright.functions.literals import collection_literal
from casewright.models.cells import (
    Thresholds,
    count_cells,
    find_thresholds,
    find_thresholds_from_stacked,
)
from casewright.models.growing import grow_trees
from casewright.models.preparation import Preparation
from casewright.models.settings import DECISION_TREE, RANDOM_FOREST, Settings
from casewright.models.tally import Tally
from casewright.models.training_set import (
    LABEL,
    WEIGHT,
    Problem,
    TrainingSet,
    is_large_and_mostly_distinct,
    expand_weighted_rows,
)
from casewright.models.tree_files import write_trees
from casewright.operators.counts import with_column_names
from casewright.operators.lookup import Lookup
from casewright.session import cached
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import new_scratch_path, stage

SEED = 42

# MLlib keeps a count per case and tree, and scans them all at every level. Larger training sets are
# pre-aggregated into cells (binned counts), and trees are grown from those with the same rules.
MAX_UNCOUNTED_CASES = 500_000


def can_skip_collapse(
    df: DataFrame, problem: Problem, settings: Iterable[Settings]
) -> bool:
    """Return whether all models train on unsampled cells and the cases are mostly distinct.

    Binning into cells already aggregates cases, so deduplicating them first would waste a shuffle.
    """
    all_unsampled_trees = all(
        config.algorithm in (DECISION_TREE, RANDOM_FOREST) and config.max_cases is None
        for config in settings
    )
    return all_unsampled_trees and is_large_and_mostly_distinct(
        df, problem, MAX_UNCOUNTED_CASES
    )


@dataclass(frozen=True)
class TreeInputs:
    """Tree model features: imputed numeric values followed by target-encoded categories.

    Categories unseen during training fall back to the class priors in ``overall``.
    """

    preparation: Preparation
    shares: Lookup
    overall: Sequence[float]

    @classmethod
    def learn(cls, data: TrainingSet) -> "TreeInputs":
        preparation = data.preparation
        classes = range(len(data.class_counts))
        modes = collection_literal(
            [stats.mode for stats in preparation.texts.values()], "array<string>"
        )
        imputed_df = data.tally.texts.withColumn(
            "value", coalesce("value", modes[col("position")])
        )
        proportions = [
            sum_if(col(LABEL) == index, "n_rows") / F.sum("n_rows") for index in classes
        ]
        encodings_df = (
            with_column_names(imputed_df, data.tally.text_names)
            .dropna()
            .groupBy("column_name", col("value").alias("key"))
            .agg(array(proportions).alias("value"), F.sum("n_rows").alias("n_rows"))
        )
        class_priors = [count / data.n_rows for count in data.class_counts]
        return cls(preparation, Lookup(stage(encodings_df)), class_priors)

    @property
    def features(self) -> list[tuple[str, int | None]]:
        """The predictor name and encoded class index (None if numeric) of each feature."""
        classes = [1] if len(self.overall) == 2 else range(len(self.overall))
        numeric_features = [(name, None) for name in self.preparation.numbers]
        return numeric_features + [
            (name, index) for name in self.preparation.texts for index in classes
        ]

    @property
    def columns(self) -> list[str]:
        return [f"_feature_{position}" for position in range(len(self.features))]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the features to raw rows as double columns named by ``columns``."""
        preparation = self.preparation
        temp_cols = {
            name: f"_shares_{position}"
            for position, name in enumerate(preparation.texts)
        }
        lookups = {
            temp_cols[name]: (name, preparation.fills.filled(name))
            for name in temp_cols
        }
        values = [
            (
                preparation.number(name)
                if index is None
                else coalesce(col(temp_cols[name])[index], lit(self.overall[index]))
            )
            for name, index in self.features
        ]
        return self.shares.attach(df, lookups).withColumns(
            dict(zip(self.columns, values))
        )

    def values(self, tally: Tally) -> DataFrame:
        """Return the training features ``attach`` produces, as weighted ``feature, value`` rows."""
        numeric_stats = self.preparation.numbers
        text_stats = self.preparation.texts
        means = collection_literal(
            [stats.mean or 0.0 for stats in numeric_stats.values()], "array<double>"
        )
        imputed = coalesce("value", means[col("position")])
        predictors = [name for name, _ in self.features]
        offsets = collection_literal(
            {name: predictors.index(name) for name in text_stats}, "map<string,int>"
        )
        proportions = F.slice("value", 2, 1) if len(self.overall) == 2 else col("value")
        encodings_df = self.shares.entries.select(
            "column_name", "n_rows", posexplode(proportions)
        )
        return (
            tally.numbers.select("position", imputed, "n_rows")
            .union(
                encodings_df.select(
                    offsets[col("column_name")] + col("pos"), "col", "n_rows"
                )
            )
            .toDF("feature", "value", WEIGHT)
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Assemble the feature columns into the ``_features`` vector."""
        return VectorAssembler(inputCols=self.columns, outputCol="_features").transform(
            df
        )


@dataclass(frozen=True)
class TreeScorer:
    inputs: TreeInputs
    model: DecisionTreeClassificationModel | RandomForestClassificationModel

    model_class: ClassVar[type] = DecisionTreeClassificationModel

    @classmethod
    def fit(cls, data: TrainingSet, settings: Settings) -> Self:
        """MLlib draws rows for its bootstrap and its thresholds, so it gets one row per case."""
        label, _ = data.label_and_weight()
        inputs = data.shared.once("tree inputs", lambda: TreeInputs.learn(data))
        estimator = cls._learner(
            settings,
            featuresCol="_features",
            labelCol=LABEL,
            predictionCol="_prediction",
            probabilityCol="_probability",
            rawPredictionCol="_votes",
            impurity=settings.impurity,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=SEED,
        )
        weighted_df = inputs.attach(data.undealt).select(*inputs.columns, LABEL, WEIGHT)
        cases_df = expand_weighted_rows(weighted_df, data.n_rows, settings.max_cases)
        n_cases = min(data.n_rows, settings.max_cases or data.n_rows)
        if n_cases <= MAX_UNCOUNTED_CASES:
            with cached(cases_df):
                return cls(
                    inputs,
                    estimator.fit(inputs.assemble(cases_df).select("_features", label)),
                )

        def build_cells() -> tuple[Thresholds, DataFrame]:
            if n_cases == data.n_rows:
                train_df = weighted_df
                values_df = inputs.values(data.tally)
                splits = find_thresholds_from_stacked(
                    values_df, inputs.columns, settings.max_bins
                )
            else:
                train_df = cases_df.withColumn(WEIGHT, lit(1))
                splits = find_thresholds(train_df, inputs.columns, settings.max_bins)
            return splits, data.shared.enter_context(
                cached(count_cells(train_df, splits))
            )

        thresholds, cells_df = data.shared.once(
            ("cells", settings.max_bins, n_cases), build_cells
        )
        roots = grow_trees(cells_df, len(data.class_counts), settings, SEED)
        spark = cells_df.sparkSession
        folder = new_scratch_path(cells_df.sparkSession)
        write_trees(spark, folder, roots, list(thresholds.values()), estimator)
        FileSystemClient(spark, folder).remove_at_exit(folder)
        return cls(inputs, cls.model_class.read().session(spark).load(folder))

    @property
    def preparation(self) -> Preparation:
        return self.inputs.preparation

    def thresholds(self) -> dict[str, set[float]]:
        """Return the split thresholds the model uses for each numeric predictor."""
        features = self.inputs.features
        splits = {name: set() for name in self.preparation.numbers}
        # The debug string takes one JVM call, whereas traversing the tree takes several per node.
        for position, value in re.findall(
            r"\(feature (\d+) <= (.+)\)", self.model.toDebugString
        ):
            name, class_index = features[int(position)]
            if class_index is None:
                splits[name].add(float(value))
        return splits

    def probabilities(self, df: DataFrame, output: str) -> DataFrame:
        scored_df = self.model.transform(self.inputs.assemble(self.inputs.attach(df)))
        return scored_df.withColumn(output, vector_to_array(col("_probability")))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().session(spark).save(f"{folder}/trees")
        self.inputs.shares.save(f"{folder}/shares")
        FileSystemClient(spark, folder).write_json(
            f"{folder}/overall.json", self.inputs.overall
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, preparation: Preparation) -> Self:
        class_priors = FileSystemClient(spark, folder).read_json(
            f"{folder}/overall.json"
        )
        inputs = TreeInputs(
            preparation, Lookup.load(spark, f"{folder}/shares"), class_priors
        )
        return cls(
            inputs, cls.model_class.read().session(spark).load(f"{folder}/trees")
        )

    @staticmethod
    def _learner(settings: Settings, **parameters) -> DecisionTreeClassifier:
        return DecisionTreeClassifier(**parameters)


class ForestScorer(TreeScorer):
    model_class = RandomForestClassificationModel

    @staticmethod
    def _learner(settings: Settings, **parameters) -> RandomForestClassifier:
        return RandomForestClassifier(numTrees=settings.n_trees, **parameters)
