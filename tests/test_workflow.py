"""End-to-end tests for workflows and the CLI."""

import gzip
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from casewright.cli import available_jobs, main
from casewright.plans import loading_sql, profiling, workflow
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted


def write_input_files(data_dir, input_name, target_dir):
    """Reconstruct the source files from a table of raw lines and return their directory."""
    target_dir.mkdir()
    lines = pd.read_parquet(f"{data_dir}/{input_name}_lines.parquet").sort_values(
        "line_no"
    )
    for name, file_lines in lines.groupby("file_name"):
        (target_dir / name).write_text(
            "\n".join(file_lines.line) + "\n", encoding="utf-8"
        )
    return str(target_dir)


def read_exported_lines(workspace):
    files = Path(workspace.location("predictions")).glob("*.csv")
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def test_classifies_files_and_rerun_replaces_all_outputs(
    spark, small_dir, tmp_path, workspace, capsys
):
    predictions_df = workflow.classify_files_end_to_end(
        spark, small_dir, workspace.root
    )
    ids_sql = f"SELECT passengerid FROM ({loading_sql.LOADED_UNLABELLED})"
    assert_matches_sql(predictions_df.select("passengerid"), ids_sql, small_dir)
    assert {row.survived for row in predictions_df.collect()} == {0, 1}
    first_export = read_exported_lines(workspace)
    assert len(first_export) == predictions_df.count()
    names = [path.name for path in Path(workspace.root).iterdir()]
    first_run_paths = {workspace.location(name) for name in names}

    args = ["classify", "--output", workspace.root]
    for input_name in ("labelled", "unlabelled"):
        input_dir = write_input_files(small_dir, input_name, tmp_path / input_name)
        args += [f"--{input_name}", input_dir]
    main(args)

    assert capsys.readouterr().out.strip() == workspace.location("predictions")
    assert first_run_paths <= set(workspace.superseded())
    assert read_exported_lines(workspace) == first_export
    assert_matches_sql(
        workspace.read("labelled"), loading_sql.LOADED_LABELLED, small_dir
    )
    for table in ("ledger", "model_catalog"):
        assert workspace.read(table).count() == 6
    assert workspace.read("holdout_matrices").count() == 6 * 4


def test_cli_classifies_and_queries_files_with_custom_schema(
    spark, tmp_path, workspace, capsys
):
    def get_size_label(weight):
        return ["small", "medium", "large"][weight // 30]

    records = [f"p{n},{get_size_label(n % 90)},{n % 90},box" for n in range(400)] + [
        "p400,small,1,too wide"
    ]
    (tmp_path / "known.csv").write_text("\n".join(["code,size,weight,wrap", *records]))
    (tmp_path / "new.csv").write_text("code,weight,wrap\nq1,5,bag\nq2,45,\nq3,85,box\n")
    main(
        ["classify", "--output", workspace.root, "--threshold", "0", "--single-file"]
        + [
            "--labelled",
            str(tmp_path / "known.csv"),
            "--unlabelled",
            str(tmp_path / "new.csv"),
        ]
        + ["--schema", "code string, size string, weight int, wrap varchar(3)"]
        + ["--id", "code", "--target", "size", "--classes", "small", "medium", "large"]
    )
    assert read_exported_lines(workspace) == ["q1,small", "q2,medium", "q3,large"]
    main(
        [
            "sql",
            "--output",
            workspace.root,
            "SELECT line_no, reason FROM labelled_rejects",
        ]
    )
    assert "402| width" in capsys.readouterr().out

    workspace.drop("labelled")
    (tmp_path / "later.csv.gz").write_bytes(
        gzip.compress(b"code,weight,wrap\nr1,80,box\nr2,?,\n")
    )
    command = [
        sys.executable,
        "-m",
        "casewright",
        "--local",
        "2",
        "score",
        "RF_MODEL_FULL",
    ]
    command += [
        str(tmp_path / "later.csv.gz"),
        "--output",
        workspace.root,
        "--threshold",
        "0",
    ]
    command += ["--schema", "code string, weight int, wrap varchar(3)"]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=300)
    assert read_exported_lines(workspace) == ["r1,large"]
    assert_rows(
        workspace.read("delivery_rejects").select("line_no", "reason"), [(3, "number")]
    )
    main(["sql", "--output", workspace.root, "SELECT * FROM kept_predictions"])
    assert "r1|large" in capsys.readouterr().out


def test_profiling_view_overwrites_previous_profile(spark, small_dir, workspace):
    profiling.profile_labelled_table(spark, small_dir, workspace.root)
    profiling.reprofile_prepared_view(spark, small_dir, workspace.root)
    text_columns_df = workspace.read("char_stats").select("column_name")
    assert_rows(text_columns_df, zip(["age_bin", "embarked", "sex"]))
    assert workspace.read("num_stats").where("column_name = 'age'").isEmpty()


def test_rerun_after_failure_matches_clean_run(
    spark, odd_dir, tmp_path, workspace, caplog
):
    workflow.rerun_after_stop(spark, odd_dir, workspace.root)
    assert "step 'fill the ledger' stopped the run" in caplog.text
    (partial_ledger_path,) = [
        path for path in workspace.superseded() if "/ledger/" in path
    ]
    assert spark.read.parquet(partial_ledger_path).count() == 1

    clean_workspace = Workspace(spark, str(tmp_path / "clean"))
    names = ("passengers", "past_predictions", "model_catalog")
    workflow.refresh_reports(
        *(read_table(spark, odd_dir, name) for name in names), clean_workspace
    )
    for table in workflow.REPORT_TABLES:
        assert_rows(workspace.read(table), collect_sorted(clean_workspace.read(table)))
    assert_rows(
        clean_workspace.read("uncatalogued_models"), zip(["A", "b ", "uncatalogued"])
    )


def test_cli_lists_and_runs_jobs(spark, small_dir, workspace, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(available_jobs())
    for _ in range(2):
        main(
            [
                "run",
                "null_report_labelled",
                "--data",
                small_dir,
                "--output",
                workspace.root,
            ]
        )
    assert "cabin" in capsys.readouterr().out
    main(["superseded", "--output", workspace.root])
    assert capsys.readouterr().out.strip() == f"{workspace.root}/null_ct/v000001"


def test_cli_rejects_output_option_for_read_only_job(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "preview_rows", "--data", small_dir, "--output", "anywhere"])
    assert "stores nothing" in capsys.readouterr().err


def test_cli_profiles_named_tables_into_separate_reports(odd_dir, workspace, capsys):
    path_args = ["--data", odd_dir, "--output", workspace.root]
    main(["profile", "EVENTS", "Orders", *path_args])
    main(["profile", "orders", *path_args])
    assert all("/orders_" in path for path in workspace.superseded())
    null_columns_df = workspace.read("events_null_ct").select("column_name")
    assert_rows(null_columns_df, zip(["ts", "value", "user_id", "event_type"]))
    main(
        [
            "run",
            "profile_numeric_any_table",
            "--data",
            odd_dir,
            "--table",
            "Past_Scores",
        ]
    )
    assert "probability" in capsys.readouterr().out
