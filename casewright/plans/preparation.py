"""Jobs that split the labelled cases, and fit and apply model preprocessing."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from casewright.functions.columns import NUMERIC, TEXT
from casewright.models.preparation import Preparation
from casewright.operators.impute import (
    Fills,
    fill_table_name,
    numeric_fills,
    text_fills,
)
from casewright.operators.split import BUILD, FULL, HOLDOUT, summarize_split_balance
from casewright.plans.passengers import (
    CLASSES,
    ID,
    PREDICTORS,
    SPLIT,
    SURVIVAL,
    TARGET,
    survival_rate,
)
from casewright.session import map_concurrently
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace

log = logging.getLogger(__name__)


def split_build_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the cases by ID and create the temp views ``full_cases, build_cases, holdout_cases``.

    Writes their row counts to ``split_counts``. Returns the cases with a non-null ID, along with
    their bucket and split name.
    """
    cases = _cases(spark, data_dir)
    splits = {FULL: cases, BUILD: SPLIT.build(cases), HOLDOUT: SPLIT.holdout(cases)}
    for name, df in splits.items():
        df.createOrReplaceTempView(f"{name}_cases")
    assigned = SPLIT.assign(cases)
    count_exprs = [
        count_if(col("split_name") == name).alias(name) for name in (BUILD, HOLDOUT)
    ]
    counts = assigned.agg(count("*").alias(FULL), *count_exprs)
    stored_counts = Workspace(spark, output).replace("split_counts", counts)
    log.info("rows per set: %s", stored_counts.first().asDict())
    return assigned.where(col(ID).isNotNull())


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split sizes and statistics, to check that the splits are complete and balanced."""
    report = summarize_split_balance(
        _cases(spark, data_dir), SPLIT, TARGET, CLASSES, ["age", "fare"]
    )
    *leading_cols, mean_age, mean_fare = report.columns
    return report.select(
        *leading_cols, survival_rate().alias("share_1"), mean_age, mean_fare
    )


def fit_numeric_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean of each numeric predictor, for both the build set and the full dataset."""
    return _fit_fill_values(
        _cases(spark, data_dir), NUMERIC, numeric_fills, Workspace(spark, output)
    )


def fit_categorical_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mode of each text predictor, for both the build set and the full dataset."""
    return _fit_fill_values(
        _cases(spark, data_dir), TEXT, text_fills, Workspace(spark, output)
    )


def apply_stored_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store fill values on the build set, then impute the predictors of new passengers."""
    workspace = Workspace(spark, output)
    Fills.learn(SPLIT.build(_cases(spark, data_dir)), exclude=[ID, TARGET]).store(
        workspace, BUILD
    )
    return Fills.load(workspace, BUILD).apply(_read_new_cases(spark, data_dir))


def auto_prepare_for_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit category indices on the labelled passengers and use them to encode new passengers."""
    return _stored_preparation(spark, data_dir, output).for_trees(
        _read_new_cases(spark, data_dir), ID
    )


def auto_prepare_for_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply z-score scaling and one-hot encoding fitted on labelled data to new passengers."""
    return _stored_preparation(spark, data_dir, output).for_linear(
        _read_new_cases(spark, data_dir), ID
    )


def auto_prepare_for_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bin new passengers' numeric predictors using ten equal-width bins fitted on labelled data."""
    return _stored_preparation(spark, data_dir, output).for_bayes(
        _read_new_cases(spark, data_dir), ID
    )


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return SURVIVAL.view(read_table(spark, data_dir, "passengers"))


def _read_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_passengers").select(ID, *PREDICTORS)


def _fit_fill_values(
    cases: DataFrame, kind: str, fit_fn: Callable, workspace: Workspace
) -> DataFrame:
    splits = {BUILD: SPLIT.build(cases), FULL: cases}

    def fit_and_store(split_name: str) -> DataFrame:
        fill_values = fit_fn(splits[split_name], exclude=[ID, TARGET])
        stored_values = workspace.replace(
            fill_table_name(split_name, kind), fill_values
        )
        return stored_values.select(lit(split_name).alias("basis"), "*")

    return reduce(
        DataFrame.union, map_concurrently(workspace.spark, fit_and_store, splits)
    )


def _stored_preparation(
    spark: SparkSession, data_dir: str, output: str | None
) -> Preparation:
    preparation = Preparation.learn(_cases(spark, data_dir), PREDICTORS)
    with Workspace(spark, output).publishing("preparation") as output_dir:
        preparation.save(spark, output_dir)
    return preparation
