"""Classify or score comma-separated files, profile tables, run a job, or query stored results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from casewright.models.deployment import PREDICTIONS, Export, score_delivery
from casewright.models.training_set import Problem
from casewright.operators.scores import THRESHOLD
from casewright.plans import (
    evaluation,
    exploration,
    inspection,
    loading,
    preparation,
    profiling,
    scoring,
    training,
    views,
    workflow,
)
from casewright.session import build_session
from casewright.sources.delimited import parse_schema_ddl, read_lines
from casewright.sources.workspace import Workspace
from casewright.streaming import jobs as streaming

_JOB_MODULES = (
    workflow,
    loading,
    profiling,
    exploration,
    preparation,
    training,
    inspection,
    scoring,
    evaluation,
    views,
    streaming,
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            is_public_member = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_member and required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        job_params = inspect.signature(available_jobs()[args.job]).parameters
        if args.output and "output" not in job_params:
            parser.error(f"{args.job} stores nothing, so it takes no --output")
        for option in _get_job_options(args).keys() - job_params.keys():
            parser.error(f"{args.job} takes no --{option}")
    if args.command == "classify":
        schema_args = [args.schema, args.id, args.target]
        if any([*schema_args, args.predictors, args.classes]) and not all(schema_args):
            parser.error(
                "other files than passenger lists need --schema, --id and --target"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casewright").setLevel(logging.INFO)
    args.action(build_session(args.local, args.memory), args)


def _get_job_options(args: argparse.Namespace) -> dict:
    options = vars(args)
    return {
        name: options[name]
        for name in ("output", "table", "tables")
        if options.get(name)
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    available_jobs()[args.job](spark, args.data, **_get_job_options(args)).show(
        args.show, truncate=60
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    config = workflow.PASSENGER_WORKFLOW_CONFIG
    workspace = Workspace(spark, args.output)
    schema = parse_schema_ddl(args.schema) if args.schema else config.unlabelled_schema
    header = None if args.schema else config.export.header
    export_config = Export(header, args.threshold, args.single_file)
    score_delivery(args.files, schema, workspace, args.model, export_config)
    print(workspace.location(PREDICTIONS))


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    config = (
        _build_custom_study(args) if args.schema else workflow.PASSENGER_WORKFLOW_CONFIG
    )
    export_config = replace(
        config.export, threshold=args.threshold, single_file=args.single_file
    )
    workspace = Workspace(spark, args.output)
    labelled_df = read_lines(spark, args.labelled)
    unlabelled_df = read_lines(spark, args.unlabelled)
    workflow.classify(
        labelled_df, unlabelled_df, replace(config, export=export_config), workspace
    )
    print(workspace.location(PREDICTIONS))


def _build_custom_study(args: argparse.Namespace) -> workflow.Study:
    schema = parse_schema_ddl(args.schema)
    default_predictors = [
        name for name in schema.names if name not in (args.id, args.target)
    ]
    classes = args.classes or ["0", "1"]
    if isinstance(schema[args.target].dataType, IntegralType):
        classes = [int(label) for label in classes]
    return workflow.Study(
        schema,
        Problem(args.id, args.target, args.predictors or default_predictors, classes),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Workspace(spark, args.output).register_views()
    spark.sql(args.query).show(args.show, truncate=60)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Workspace(spark, args.output).superseded():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casewright", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--memory", default="4g", help="memory for a local run (default: 4g)"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", help="run one job and show its result")
    run.add_argument("job", choices=list(available_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument(
        "--output", help="workspace for what the job stores (default: scratch)"
    )
    run.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    run.add_argument("--table", help="for a job that works on any one table")
    run.add_argument(
        "--tables", nargs="+", help="for a job that works on any list of tables"
    )
    run.set_defaults(action=_run)

    profile = commands.add_parser(
        "profile", help="profile tables by name and store the reports"
    )
    profile.add_argument("tables", nargs="+", metavar="TABLE")
    profile.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    profile.add_argument(
        "--output", help="workspace for the reports (default: scratch)"
    )
    profile.add_argument(
        "--show", type=int, default=200, metavar="ROWS", help="rows to print"
    )
    profile.set_defaults(action=_run, job=profiling.profile_tables_by_name.__name__)

    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="probability to exceed (default: 0.5)",
    )
    export_parser.add_argument(
        "--single-file", action="store_true", help="for a small export only"
    )

    score = commands.add_parser(
        "score",
        parents=[export_parser],
        help="take new files to an export with a stored model",
    )
    score.add_argument("model", help="the model's name, such as RF_MODEL_FULL")
    score.add_argument("files", help="file, folder or pattern")
    score.add_argument(
        "--output", required=True, help="the workspace that holds the model"
    )
    score.add_argument(
        "--schema", help="a record, for other files than passenger lists"
    )
    score.set_defaults(action=_score)

    classify = commands.add_parser(
        "classify",
        parents=[export_parser],
        help="take delivered files to exported predictions",
    )
    classify.add_argument("--labelled", required=True, help="file, folder or pattern")
    classify.add_argument("--unlabelled", required=True, help="file, folder or pattern")
    classify.add_argument("--output", required=True, help="workspace for all results")
    schema_group = classify.add_argument_group("for other files than passenger lists")
    schema_group.add_argument(
        "--schema", help="a labelled record: 'id bigint, plan varchar(8), ...'"
    )
    schema_group.add_argument("--id", help="the field that identifies a case")
    schema_group.add_argument(
        "--target", help="the field to predict, which unlabelled records lack"
    )
    schema_group.add_argument(
        "--predictors", nargs="+", help="(default: all other fields)"
    )
    schema_group.add_argument(
        "--classes", nargs="+", help="the labels to learn (default: 0 1)"
    )
    classify.set_defaults(action=_classify)

    sql = commands.add_parser(
        "sql", help="query the tables and views of a workspace by name"
    )
    sql.add_argument("query", help="Spark SQL, such as 'SHOW TABLES'")
    sql.add_argument("--output", required=True, help="the workspace")
    sql.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    sql.set_defaults(action=_sql)

    superseded = commands.add_parser(
        "superseded", help="list a workspace's outdated folders"
    )
    superseded.add_argument("--output", required=True, help="the workspace")
    superseded.set_defaults(action=_superseded)
    return parser
