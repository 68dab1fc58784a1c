"""Jobs that profile and validate tables before modelling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from casewright.functions.columns import NUMERIC, columns_of_kind
from casewright.operators.impute import Fills
from casewright.operators.long_text import long_text_profile
from casewright.operators.profile import (
    compare_profiles,
    null_report,
    numeric_profile,
    store_full_profile,
    store_profiles,
)
from casewright.operators.sketches import sketch_text_profile
from casewright.operators.validation import check_case_ids, find_unseen_categories
from casewright.plans.exploration import prepare_exploration_view
from casewright.plans.passengers import ID, PREDICTORS, TARGET
from casewright.session import map_concurrently, run_concurrently
from casewright.sources.tables import read_table_ignore_case, read_table
from casewright.sources.workspace import Workspace

MONITORED_TABLES = (
    "passengers",
    "new_passengers",
    "past_predictions",
    "past_scores",
    "events",
    "embeddings",
)
PROFILED_TABLES = ("ORDERS", "Events", "embeddings", "new_passengers")


def profile_labelled_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each passenger column by type and write ``num_stats`` and ``char_stats``."""
    return store_profiles(
        read_table(spark, data_dir, "passengers"), Workspace(spark, output)
    )


def null_report_labelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the count and percentage of missing values for each passenger column that has any."""
    report = null_report(read_table(spark, data_dir, "passengers")).drop("n_rows")
    return Workspace(spark, output).replace("null_ct", report)


def reprofile_prepared_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the exploration view and report any nulls that remain after cleaning.

    Overwrites the ``num_stats`` and ``char_stats`` tables.
    """
    workspace = Workspace(spark, output)
    view = prepare_exploration_view(spark, data_dir)
    profile, null_counts = run_concurrently(
        spark,
        lambda: store_profiles(view, workspace),
        lambda: workspace.replace(
            "exploration_null_ct", null_report(view).drop("n_rows")
        ),
    )
    return profile.join(null_counts, "column_name", "left")


def profile_numeric_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile the numeric columns of any table, with exact quartiles."""
    return numeric_profile(read_table_ignore_case(spark, data_dir, table))


def profile_text_any_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Profile the text columns of any table, regardless of string length."""
    return long_text_profile(read_table_ignore_case(spark, data_dir, table))


def null_report_many_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = MONITORED_TABLES
) -> DataFrame:
    """Report missing values across multiple tables with arbitrary schemas."""

    def build_report(name: str) -> DataFrame:
        null_counts = null_report(read_table_ignore_case(spark, data_dir, name))
        return null_counts.select(lit(name.lower()).alias("table_name"), "*")

    return reduce(DataFrame.union, map_concurrently(spark, build_report, tables))


def profile_tables_by_name(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = PROFILED_TABLES,
) -> DataFrame:
    """Profile every column of the given tables, regardless of type, and store the reports.

    Overwrites ``<table>_num_stats``, ``<table>_char_stats`` and ``<table>_null_ct`` for each table.
    """
    workspace = Workspace(spark, output)

    def profile_table(name: str) -> DataFrame:
        profile = store_full_profile(
            read_table_ignore_case(spark, data_dir, name), workspace, f"{name}_"
        )
        return profile.select(lit(name).alias("table_name"), "*")

    unique_names = dict.fromkeys(name.lower() for name in tables)
    return reduce(DataFrame.union, map_concurrently(spark, profile_table, unique_names))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric passenger columns cheaply using approximate quartiles (0.1% rank error)."""
    passengers = read_table(spark, data_dir, "passengers")
    return numeric_profile(passengers, rank_error=0.001).drop("mean", "std")


def approx_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the passengers' text columns in one scan, estimating distinct counts and modes."""
    return sketch_text_profile(read_table(spark, data_dir, "passengers"))


def compare_labelled_and_new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profiles of labelled and new passengers to check for data drift."""
    labelled, unlabelled = _read_passenger_tables(spark, data_dir)
    return compare_profiles({"labelled": labelled, "new": unlabelled})


def fill_effect_on_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric predictor before and after mean imputation."""
    predictors = read_table(spark, data_dir, "passengers").select(*PREDICTORS)
    numeric_predictors = predictors.select(columns_of_kind(predictors, NUMERIC))
    imputer = Fills.learn(numeric_predictors)
    raw_and_imputed = numeric_predictors.select(
        *(col(name).alias(f"{name}:before") for name in numeric_predictors.columns),
        *(
            imputer.filled(name).alias(f"{name}:after")
            for name in numeric_predictors.columns
        ),
    )
    name, stage = (split("column_name", ":")[i] for i in (0, 1))
    statistics = ["n_values", "mean", "std", "p25", "p50", "p75"]
    profile = numeric_profile(raw_and_imputed)
    return profile.select(name.alias("column_name"), stage.alias("stage"), *statistics)


def case_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate IDs, conflicting rows, and IDs present in both passenger tables."""
    return check_case_ids(*_read_passenger_tables(spark, data_dir), ID, TARGET)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categorical values that appear in the new passengers but not in the labelled data."""
    return find_unseen_categories(
        *_read_passenger_tables(spark, data_dir), ["sex", "embarked", "cabin", "ticket"]
    )


def _read_passenger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "passengers"), read_table(
        spark, data_dir, "new_passengers"
    )
