"""Jobs that ingest input files and inspect, sort and export stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, upper

from casewright.operators.loading import (
    build_load_log,
    load_table,
    quarantine_rejects,
    rejected_records,
)
from casewright.operators.ordering import with_row_number, preview
from casewright.operators.profile import (
    column_statistics,
    describe_columns,
    store_profiles,
)
from casewright.plans.passengers import ID, LABELLED_SCHEMA, UNLABELLED_SCHEMA
from casewright.session import map_concurrently, run_concurrently
from casewright.sources.delimited import (
    get_declared_widths,
    export_csv,
    parse_records,
    read_export,
)
from casewright.sources.tables import read_table, repartition_small_table
from casewright.sources.workspace import Workspace

SCHEMAS = {"labelled": LABELLED_SCHEMA, "unlabelled": UNLABELLED_SCHEMA}


def read_input_lines(spark: SparkSession, data_dir: str, input_name: str) -> DataFrame:
    """Read the raw lines of the 'labelled' or 'unlabelled' input files."""
    return repartition_small_table(read_table(spark, data_dir, f"{input_name}_lines"))


def load_input(data_dir: str, input_name: str, workspace: Workspace) -> DataFrame:
    """Parse an input's raw lines and load them into the table named ``input_name``."""
    lines = read_input_lines(workspace.spark, data_dir, input_name)
    return load_table(lines, SCHEMAS[input_name], workspace, input_name)


def load_labelled_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the labelled files into the typed table ``labelled``, quarantining invalid records."""
    return load_input(data_dir, "labelled", Workspace(spark, output))


def load_unlabelled_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the unlabelled files into the table ``unlabelled``, quarantining invalid records."""
    return load_input(data_dir, "unlabelled", Workspace(spark, output))


def load_and_profile_unlabelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the unlabelled files, then write and return the profile of every loaded column."""
    workspace = Workspace(spark, output)
    cases = load_input(data_dir, "unlabelled", workspace)
    return store_profiles(cases, workspace, "unlabelled_")


def csv_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rejected records from both inputs, each with its file, line and reason."""
    workspace = Workspace(spark, output)

    def quarantine_input_rejects(input_name: str) -> DataFrame:
        rejected_df = rejected_records(_parse_input(spark, data_dir, input_name))
        quarantined_df = quarantine_rejects(rejected_df, workspace, input_name)
        return quarantined_df.select(lit(input_name).alias("input_name"), "*")

    return reduce(
        DataFrame.union, map_concurrently(spark, quarantine_input_rejects, SCHEMAS)
    )


def csv_load_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the number of records read, loaded, rejected and skipped for each input file."""
    logs = [
        build_load_log(_parse_input(spark, data_dir, name)).select(
            lit(name).alias("input_name"), "*"
        )
        for name in SCHEMAS
    ]
    return Workspace(spark, output).replace("load_log", reduce(DataFrame.union, logs))


def append_delivery_refresh_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the labelled files to a copy of the passengers table and refresh its statistics."""
    workspace = Workspace(spark, output)
    _, incoming_df = run_concurrently(
        spark,
        lambda: workspace.replace("cases", read_table(spark, data_dir, "passengers")),
        lambda: load_input(data_dir, "labelled", workspace),
    )
    workspace.append("cases", incoming_df)
    return workspace.replace(
        "column_stats", column_statistics(workspace.read("cases")).drop("top")
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the passengers table to CSV and return the rows read back from the export."""
    passengers = read_table(spark, data_dir, "passengers")
    export_dir = export_csv(passengers, Workspace(spark, output), "passengers_export")
    return read_export(spark, export_dir, passengers.schema)


def describe_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's kind, declared width and maximum length for both passenger tables."""
    widths = get_declared_widths(LABELLED_SCHEMA)
    descriptions = [
        describe_columns(read_table(spark, data_dir, name), widths)
        .select(lit(name.upper()).alias("table_name"), "*")
        .withColumn("column_name", upper("column_name"))
        for name in ("passengers", "new_passengers")
    ]
    return reduce(DataFrame.union, descriptions)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passengers with the lowest IDs."""
    return preview(read_table(spark, data_dir, "passengers"), ID)


def sort_cases_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every case with its row number, ordered by ticket, fare (descending) and ID."""
    cases = read_table(spark, data_dir, "passengers").select("ticket", "fare", ID)
    numbered = with_row_number(cases, ["ticket", "fare", ID], falling=["fare"])
    return Workspace(spark, output).replace("sorted_cases", numbered)


def _parse_input(spark: SparkSession, data_dir: str, input_name: str) -> DataFrame:
    return parse_records(
        read_input_lines(spark, data_dir, input_name), SCHEMAS[input_name]
    )
