"""Naive Bayes over categorical and binned numeric features, with Laplace (add-one) smoothing.

MLlib's variants assume word counts or Gaussian features, and neither suits a mix of categorical
and continuous data. This implementation trains with a single grouped count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, ln, zeroifnull

from casewright.functions.arithmetic import sum_if
from casewright.functions.literals import collection_literal
from casewright.models.preparation import Preparation
from casewright.models.settings import Settings
from casewright.models.softmax import with_softmax
from casewright.models.training_set import LABEL, WEIGHT, TrainingSet
from casewright.operators.counts import unpivot
from casewright.operators.lookup import Lookup
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import stage

_COUNTS_SCHEMA = "predictor string, predictor_value string, n_rows array<long>"


@dataclass(frozen=True)
class BayesScorer:
    """A fitted Naive Bayes model.

    ``counts`` has one row per predictor and training value, with ``n_rows`` indexed by class.
    ``n_values`` maps each predictor to its number of distinct training values.
    """

    preparation: Preparation
    counts: DataFrame
    binned: bool
    class_counts: Sequence[int]
    n_values: Mapping[str, int]

    @classmethod
    def fit(cls, data: TrainingSet, settings: Settings) -> "BayesScorer":
        values = _predictor_values(data.preparation, settings.auto_prepare)
        string_values = {name: value.cast("string") for name, value in values.items()}
        class_count_aggs = [
            sum_if(col(LABEL) == i, WEIGHT) for i in range(len(data.class_counts))
        ]
        counts = stage(
            unpivot(data.rows, string_values, keep=[LABEL, WEIGHT])
            .toDF(LABEL, WEIGHT, "predictor", "predictor_value")
            .where(col("predictor_value").isNotNull())
            .groupBy("predictor", "predictor_value")
            .agg(array(class_count_aggs).alias("n_rows"))
        )
        n_values = dict(counts.groupBy("predictor").count().collect())
        return cls(
            data.preparation, counts, settings.auto_prepare, data.class_counts, n_values
        )

    def likelihood(self, class_index: Column | int) -> Column:
        """Return the smoothed P(value | class) as a column expression over ``counts``."""
        class_count = collection_literal(self.class_counts, "array<long>")[class_index]
        n_values = collection_literal(self.n_values, "map<string,long>")[
            col("predictor")
        ]
        return (col("n_rows")[class_index] + 1) / (class_count + n_values)

    def probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add class probabilities, ignoring unseen values. All are null if trained on no rows."""
        if not any(self.class_counts):
            null_probability = lit(None).cast("double")
            return df.withColumn(
                output_col, array([null_probability] * len(self.class_counts))
            )
        values = _predictor_values(self.preparation, self.binned)
        lookups = {
            f"_evidence_{position}": item
            for position, item in enumerate(values.items())
        }
        log_weights = []
        for index, class_count in enumerate(self.class_counts):
            log_prior = lit(math.log(class_count) if class_count else -math.inf)
            log_weights.append(
                sum((zeroifnull(col(name)[index]) for name in lookups), log_prior)
            )
        return with_softmax(self._evidence.attach(df, lookups), log_weights, output_col)

    def save(self, spark: SparkSession, path: str) -> None:
        self.counts.write.parquet(f"{path}/counts")
        metadata = {
            name: getattr(self, name) for name in ("binned", "class_counts", "n_values")
        }
        FileSystemClient(spark, path).write_json(f"{path}/bayes.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: Preparation
    ) -> "BayesScorer":
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        return cls(
            preparation,
            counts,
            **FileSystemClient(spark, path).read_json(f"{path}/bayes.json"),
        )

    @cached_property
    def _evidence(self) -> Lookup:
        log_likelihoods = array(
            [ln(self.likelihood(i)) for i in range(len(self.class_counts))]
        )
        n_rows = sum(col("n_rows")[i] for i in range(len(self.class_counts)))
        entries = self.counts.select(
            "predictor", "predictor_value", log_likelihoods, n_rows
        )
        return Lookup(entries.toDF("column_name", "key", "value", "n_rows"))


def _predictor_values(preparation: Preparation, binned: bool) -> dict[str, Column]:
    """Return the model input for each predictor: its category, bin or unbinned numeric value."""
    values = {name: preparation.fills.filled(name) for name in preparation.predictors}
    for name in preparation.numbers:
        # Adding zero normalizes -0.0 to 0.0; otherwise they would be counted as different strings.
        values[name] = preparation.bin(name) if binned else values[name] + 0.0
    return values
