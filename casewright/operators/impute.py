"""Impute missing values with the mean for numeric columns and the mode for text columns."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit

from casewright.functions.columns import (
    NUMERIC,
    TEXT,
    as_number,
    as_text,
    columns_of_kind,
    is_numeric,
    as_number_or_text,
)
from casewright.operators.counts import most_frequent, unpivot, value_counts
from casewright.operators.profile import text_profile
from casewright.session import run_concurrently
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import Workspace


def numeric_fills(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return each numeric column's mean (null if all missing) as ``column_name, fill_value``."""
    columns = columns_of_kind(rows, NUMERIC, exclude)
    means_df = rows.agg(
        array([avg(as_number(name)) for name in columns]).alias("means")
    )
    fills_df = unpivot(
        means_df, {name: col("means")[index] for index, name in enumerate(columns)}
    )
    return fills_df.select(
        "column_name", col("value").cast("double").alias("fill_value")
    )


def text_fills(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return each text column's mode and its count as ``column_name, fill_value, freq``."""
    profile_df = text_profile(rows, columns_of_kind(rows, TEXT, exclude))
    return profile_df.select("column_name", col("top").alias("fill_value"), "freq")


def fill_table_name(dataset_name: str, kind: str) -> str:
    """Return the table name for the numeric or text fill values learned from ``dataset_name``."""
    return f"{dataset_name}_{kind}_fills"


@dataclass(frozen=True)
class Fills:
    """Learned fill values by column. The value is None for a column that was entirely missing."""

    means: Mapping[str, float | None]
    modes: Mapping[str, str | None]

    @classmethod
    def learn(cls, rows: DataFrame, exclude: Collection[str] = ()) -> "Fills":
        return cls._from_tables(numeric_fills(rows, exclude), text_fills(rows, exclude))

    @classmethod
    def load(cls, workspace: Workspace, dataset_name: str) -> "Fills":
        fill_dfs = [
            workspace.read(fill_table_name(dataset_name, kind))
            for kind in (NUMERIC, TEXT)
        ]
        return cls._from_tables(*fill_dfs)

    @classmethod
    def _from_tables(cls, numeric_df: DataFrame, text_df: DataFrame) -> "Fills":
        collect_fns = [
            df.select("column_name", "fill_value").collect
            for df in (numeric_df, text_df)
        ]
        return cls(*map(dict, run_concurrently(numeric_df.sparkSession, *collect_fns)))

    def store(self, workspace: Workspace, dataset_name: str) -> None:
        """Overwrite the numeric and text fill tables for ``dataset_name``."""

        def write_fills(kind: str, values: Mapping, value_type: str) -> None:
            schema = f"column_name string, fill_value {value_type}"
            fills_df = create_local_df(workspace.spark, values.items(), schema)
            workspace.replace(fill_table_name(dataset_name, kind), fills_df)

        run_concurrently(
            workspace.spark,
            lambda: write_fills(NUMERIC, self.means, "double"),
            lambda: write_fills(TEXT, self.modes, "string"),
        )

    def filled(self, name: str) -> Column:
        """Return the imputed column. Numbers are cast to double so the mean is not truncated."""
        if name in self.means:
            return coalesce(as_number(name), lit(self.means[name]))
        return coalesce(as_text(name), lit(self.modes[name]))

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: self.filled(name) for name in (*self.means, *self.modes)}
        )


def impute(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in each of ``columns`` with that column's mean or mode.

    The statistics are scalar subqueries, so the result is a lazy view and no row is shuffled.
    """
    imputed = {
        name: coalesce(as_number_or_text(rows, name), fill_value_subquery(rows, name))
        for name in columns
    }
    return rows.withColumns(imputed)


def fill_value_subquery(rows: DataFrame, name: str) -> Column:
    """Return the mean or mode of a column as a scalar subquery."""
    if is_numeric(rows, name):
        return rows.agg(avg(as_number(name))).scalar()
    return value_counts(rows, [name]).agg(most_frequent()).scalar()
