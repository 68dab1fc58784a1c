"""Per-predictor value counts, used to derive imputation values, proportions and split thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from casewright.functions.columns import (
    NUMERIC,
    OTHER,
    TEXT,
    as_number,
    as_text,
    column,
    columns_of_kind,
)
from casewright.session import map_concurrently
from casewright.sources.workspace import stage


@dataclass(frozen=True)
class Tally:
    """Long-format ``position, value, n_rows`` DataFrames for the numeric and text predictors.

    ``position`` is an index into the corresponding list of names. Missing values are null.
    """

    number_names: Sequence[str]
    text_names: Sequence[str]
    numbers: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        weight: str | None = None,
        keep: Sequence[Column] = (),
    ) -> "Tally":
        """Unpivot the predictors, retaining the ``keep`` columns. Every action rescans ``df``."""
        predictors_df = df.select([column(name) for name in predictors])
        if unsupported_cols := columns_of_kind(predictors_df, OTHER):
            raise TypeError(
                f"predictors must be numbers or text: {', '.join(unsupported_cols)}"
            )
        numeric_cols = columns_of_kind(predictors_df, NUMERIC)
        text_cols = columns_of_kind(predictors_df, TEXT)
        row_weight = (col(weight) if weight else lit(1)).alias("n_rows")

        def unpivot(values: list[Column], value_type: str) -> DataFrame:
            exploded = posexplode(array(values).cast(f"array<{value_type}>"))
            return df.select(*keep, row_weight, exploded.alias("position", "value"))

        return cls(
            numeric_cols,
            text_cols,
            unpivot([as_number(name) for name in numeric_cols], "double"),
            unpivot([as_text(name) for name in text_cols], "string"),
        )

    def summed(self) -> "Tally":
        """Aggregate and stage the counts, so later reads scan only the distinct values."""

        def sum_counts(values_df: DataFrame) -> DataFrame:
            grouped = values_df.groupBy(values_df.drop("n_rows").columns)
            return stage(grouped.agg(F.sum("n_rows").alias("n_rows")))

        numeric_df, text_df = map_concurrently(
            self.numbers.sparkSession, sum_counts, [self.numbers, self.texts]
        )
        return replace(self, numbers=numeric_df, texts=text_df)

    def where(self, condition: Column) -> "Tally":
        numeric_df = self.numbers.where(condition)
        text_df = self.texts.where(condition)
        return replace(self, numbers=numeric_df, texts=text_df)
