"""Prebuilt streaming jobs over a directory of passenger tables.

Each job processes all available files and returns its stored result. When rerun with the same
``output``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casewright.functions.columns import NUMERIC, columns_of_kind, composite_label
from casewright.operators.crosstab import crosstab
from casewright.operators.loading import REJECT_COLUMNS, record_fields
from casewright.plans.passengers import (
    CLASSES,
    FINAL_FOREST,
    FOREST,
    ID,
    LABELLED_SCHEMA,
    PREDICTORS,
    TARGET,
    UNLABELLED_SCHEMA,
)
from casewright.plans.training import train_final_model, create_survival_experiment
from casewright.sources.delimited import LOADED, REJECTED, parse_records
from casewright.sources.tables import read_table, stream_table
from casewright.sources.workspace import Workspace
from casewright.streaming.confusion import IncrementalConfusionMatrix
from casewright.streaming.sinks import (
    append_to_table,
    await_queries,
    overwrite_table_per_batch,
    create_aggregation_session,
)
from casewright.streaming.summaries import daily_load_log, running_profile


def stream_load_labelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream labelled lines into a table, quarantining invalid records.

    A single query parses each line once and partitions its output by status, so valid and rejected
    records commit together. The views ``streamed_labelled`` and ``streamed_labelled_rejects``
    expose them.
    """
    workspace = Workspace(spark, output)
    status = col("status")
    parsed_df = parse_records(
        stream_table(spark, data_dir, "labelled_lines"), LABELLED_SCHEMA
    )
    rejected_line = when(status == REJECTED, col("line")).alias("line")
    records_df = parsed_df.where(status.isin(LOADED, REJECTED)).select(
        *record_fields(LABELLED_SCHEMA),
        "file_name",
        "line_no",
        rejected_line,
        "reason",
        status,
    )
    await_queries(
        append_to_table(
            records_df, workspace, "streamed_records", folders_by=["status"]
        )
    )
    for view_name, view_status, columns in (
        ("streamed_labelled", LOADED, LABELLED_SCHEMA.names),
        ("streamed_labelled_rejects", REJECTED, REJECT_COLUMNS),
    ):
        if not workspace.exists(view_name):
            source_sql = f"{{streamed_records}} WHERE status = '{view_status}'"
            workspace.define_view(
                view_name, f"SELECT {', '.join(columns)} FROM {source_sql}"
            )
    return workspace.read("streamed_labelled")


def stream_daily_load_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily load log of unlabelled files. Late files count towards their write date."""
    lines_df = stream_table(
        create_aggregation_session(spark), data_dir, "unlabelled_lines"
    )
    parsed_df = parse_records(lines_df, UNLABELLED_SCHEMA)
    return _materialize_summary(
        daily_load_log(parsed_df), Workspace(spark, output), "daily_load_log"
    )


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the profile and null counts of the numeric predictors as new cases arrive."""
    cases_df = stream_table(
        create_aggregation_session(spark), data_dir, "new_passengers"
    ).select(*PREDICTORS)
    profile_df = running_profile(cases_df, columns_of_kind(cases_df, NUMERIC))
    return _materialize_summary(
        profile_df, Workspace(spark, output), "running_num_stats"
    )


def stream_outcome_crosstab(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update outcome counts per combination of class and sex as labelled passengers arrive."""
    label = composite_label("pclass", "sex").alias("cls_sex")
    passengers_df = stream_table(
        create_aggregation_session(spark), data_dir, "passengers"
    )
    counts_df = crosstab(passengers_df, label, TARGET, CLASSES)
    return _materialize_summary(
        counts_df.drop("n_rows"), Workspace(spark, output), "running_outcomes"
    )


def stream_score_new_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new passengers as they arrive, using the stored final forest model.

    The model is trained only if the workspace has none, so a resumed stream uses the same model.
    """
    experiment = create_survival_experiment(spark, data_dir, output)
    if FINAL_FOREST not in experiment.catalog:
        train_final_model(experiment, FOREST)
    model = experiment.catalog.load(FINAL_FOREST)
    scored_df = model.predict(stream_table(spark, data_dir, "new_passengers"))
    predictions_df = scored_df.select(ID, "predicted_value", "probability")
    await_queries(
        append_to_table(predictions_df, experiment.workspace, "streamed_predictions")
    )
    return experiment.workspace.read("streamed_predictions")


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's confusion matrix as new and revised predictions arrive."""
    passengers_df = read_table(spark, data_dir, "passengers")
    evaluator = IncrementalConfusionMatrix(
        passengers_df, ID, TARGET, Workspace(spark, output)
    )
    await_queries(evaluator.start(stream_table(spark, data_dir, "past_predictions")))
    return evaluator.matrices()


def _materialize_summary(
    summary_df: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    await_queries(overwrite_table_per_batch(summary_df, workspace, name))
    return workspace.read(name)
