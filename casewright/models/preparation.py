"""Feature preprocessing that is fitted before training and applied unchanged at scoring time.

All algorithms use imputed values, and categories can be encoded as indexes. Linear models also
need z-scores and one-hot encoding, and naive Bayes needs binned numeric values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    greatest,
    lit,
    repeat,
    rpad,
    sqrt,
    when,
)

from casewright.functions.binning import equal_width_bin
from casewright.functions.columns import column
from casewright.functions.literals import collection_literal
from casewright.models.tally import Tally
from casewright.operators.counts import most_frequent, with_column_names
from casewright.operators.impute import Fills
from casewright.operators.lookup import INLINE_ENTRIES, Lookup
from casewright.operators.ordering import with_row_number
from casewright.session import run_concurrently
from casewright.sources.files import FileSystemClient
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import stage

BAYES_BINS = 10

_CATEGORIES_SCHEMA = "column_name string, key string, value int, n_rows long"


@dataclass(frozen=True)
class NumericStats:
    """``std`` is the sample standard deviation after imputation, or 0 if the values do not vary."""

    mean: float | None
    std: float
    low: float | None
    high: float | None


@dataclass(frozen=True)
class TextStats:
    mode: str | None
    n_categories: int


@dataclass(frozen=True)
class Preparation:
    """Predictor statistics and zero-based category indexes, assigned in code point order.

    The methods build expressions over raw rows and impute missing values first.
    """

    numbers: Mapping[str, NumericStats]
    texts: Mapping[str, TextStats]
    categories: Lookup

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        weight: str | None = None,
        inline_entries: int = INLINE_ENTRIES,
    ) -> "Preparation":
        """Fit on all rows of ``df``. ``weight`` optionally names a column of frequency weights."""
        return cls.from_tally(Tally.of(df, predictors, weight), inline_entries)

    @classmethod
    def from_tally(
        cls, tally: Tally, inline_entries: int = INLINE_ENTRIES
    ) -> "Preparation":
        """Fit from per-predictor value counts."""
        numeric_stats, (text_stats, categories_df) = run_concurrently(
            tally.numbers.sparkSession,
            lambda: _compute_numeric_stats(tally.numbers, tally.number_names),
            lambda: _fit_category_index(tally.texts, tally.text_names, inline_entries),
        )
        return cls(numeric_stats, text_stats, Lookup(categories_df, inline_entries))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.categories.save(f"{folder}/categories")
        metadata = {
            "numbers": {name: asdict(stats) for name, stats in self.numbers.items()},
            "texts": {name: asdict(stats) for name, stats in self.texts.items()},
        }
        FileSystemClient(spark, folder).write_json(
            f"{folder}/preparation.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        metadata = FileSystemClient(spark, folder).read_json(
            f"{folder}/preparation.json"
        )
        return cls(
            {
                name: NumericStats(**stats)
                for name, stats in metadata["numbers"].items()
            },
            {name: TextStats(**stats) for name, stats in metadata["texts"].items()},
            Lookup.load(spark, f"{folder}/categories"),
        )

    @property
    def predictors(self) -> list[str]:
        """Predictor names in feature vector order: numeric first, then text."""
        return [*self.numbers, *self.texts]

    @cached_property
    def fills(self) -> Fills:
        return Fills(
            {name: stats.mean for name, stats in self.numbers.items()},
            {name: stats.mode for name, stats in self.texts.items()},
        )

    def number(self, name: str) -> Column:
        """Return the imputed value, or a constant 0 if the predictor had no training values."""
        return lit(0.0) if self.numbers[name].mean is None else self.fills.filled(name)

    def z_score(self, name: str) -> Column:
        """Return the standardized value, or 0 for a zero-variance predictor."""
        stats = self.numbers[name]
        return (
            (self.fills.filled(name) - stats.mean) / stats.std
            if stats.std
            else lit(0.0)
        )

    def bin(self, name: str) -> Column:
        """Assign one of ten equal-width bins (outer bins unbounded); null without training values."""
        stats = self.numbers[name]
        if stats.mean is None:
            return lit(None).cast("int")
        return equal_width_bin(
            self.fills.filled(name), stats.low, stats.high, BAYES_BINS
        )

    def index_categories(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with helper columns, and a category index expression per text predictor.

        Unseen values get the index after the last category, so no rows are dropped.
        """
        helper_cols = {
            name: f"_category_{position}" for position, name in enumerate(self.texts)
        }
        lookup_keys = {
            helper_col: (name, self.fills.filled(name))
            for name, helper_col in helper_cols.items()
        }
        indexes = {
            name: coalesce(helper_col, lit(self.texts[name].n_categories))
            for name, helper_col in helper_cols.items()
        }
        return self.categories.attach(df, lookup_keys), indexes

    def n_indexes(self, name: str) -> int:
        """Return the category count plus one for unseen values. MLlib requires at least two."""
        return max(self.texts[name].n_categories + 1, 2)

    def for_trees(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the ID and a ``<predictor>_index`` column for each text predictor."""
        df, indexes = self.index_categories(df)
        index_cols = [index.alias(f"{name}_index") for name, index in indexes.items()]
        return df.select(column(id_col), *index_cols)

    def for_linear(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the ID, ``<predictor>_z`` z-scores and ``<predictor>_onehot`` bit strings."""
        df, indexes = self.index_categories(df)
        z_score_cols = [self.z_score(name).alias(f"{name}_z") for name in self.numbers]
        one_hot_cols = []
        for name, index in indexes.items():
            n_categories = self.texts[name].n_categories
            prefix = when(
                index < n_categories, concat(repeat(lit("0"), index), lit("1"))
            )
            one_hot_cols.append(
                rpad(prefix.otherwise(""), n_categories, "0").alias(f"{name}_onehot")
            )
        return df.select(column(id_col), *z_score_cols, *one_hot_cols)

    def for_bayes(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the ID and a ``<predictor>_bin`` column for each numeric predictor."""
        return df.select(
            column(id_col), *(self.bin(n).alias(f"{n}_bin") for n in self.numbers)
        )


def _compute_numeric_stats(
    values_df: DataFrame, names: Sequence[str]
) -> dict[str, NumericStats]:
    if not names:
        return {}
    weight, value = col("n_rows"), col("value")
    mean = F.sum(weight * value) / F.sum(when(value.isNotNull(), weight))
    # Covariances give the weighted sum of squared deviations in one pass, avoiding the cancellation
    # error of subtracting large squares. Imputed values equal the mean, so they only add to the count.
    mean_sq_dev = covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    variance = greatest(count(value) * mean_sq_dev, lit(0.0)) / (F.sum(weight) - 1)
    std = when(F.min(value) < F.max(value), sqrt(variance)).otherwise(0.0)
    stats_rows = (
        values_df.groupBy("position")
        .agg(mean, std, F.min(value), F.max(value))
        .collect()
    )
    stats = dict.fromkeys(names, NumericStats(None, 0.0, None, None))
    stats.update(
        (names[position], NumericStats(*aggregates))
        for position, *aggregates in stats_rows
    )
    return stats


def _fit_category_index(
    values_df: DataFrame, names: Sequence[str], inline_entries: int
) -> tuple[dict[str, TextStats], DataFrame]:
    grouped = values_df.dropna(subset="value").groupBy("position", "value")
    counts_df = with_column_names(grouped.agg(F.sum("n_rows").alias("n_rows")), names)
    count_rows = counts_df.limit(inline_entries + 1).collect()
    if len(count_rows) <= inline_entries:
        return _index_categories_local(values_df.sparkSession, count_rows, names)
    return _index_categories_distributed(stage(counts_df), names)


def _index_categories_local(
    spark: SparkSession, count_rows: list[Row], names: Sequence[str]
) -> tuple[dict[str, TextStats], DataFrame]:
    stats, entries = {}, []
    for name in names:
        counts = dict(
            sorted(
                (row.value, row.n_rows) for row in count_rows if row.column_name == name
            )
        )
        stats[name] = TextStats(max(counts, key=counts.get, default=None), len(counts))
        entries += [
            (name, category, index, counts[category])
            for index, category in enumerate(counts)
        ]
    return stats, create_local_df(spark, entries, _CATEGORIES_SCHEMA)


def _index_categories_distributed(
    counts_df: DataFrame, names: Sequence[str]
) -> tuple[dict[str, TextStats], DataFrame]:
    """Index categories with a distributed sort when there are too many to collect to the driver."""
    stats_rows = (
        counts_df.groupBy("column_name").agg(most_frequent(), count("*")).collect()
    )
    stats = dict.fromkeys(names, TextStats(None, 0))
    stats.update(
        (name, TextStats(mode, n_categories)) for name, mode, n_categories in stats_rows
    )
    sizes = (stats[name].n_categories for name in sorted(names))
    offsets = collection_literal(
        dict(zip(sorted(names), accumulate(sizes, initial=1))), "map<string,long>"
    )
    numbered_df = with_row_number(counts_df, ["column_name", "value"])
    index = (col("row_no") - offsets[col("column_name")]).cast("int")
    entries_df = numbered_df.select("column_name", "value", index, "n_rows")
    return stats, stage(entries_df.toDF("column_name", "key", "value", "n_rows"))
