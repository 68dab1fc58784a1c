"""Tests for workspace tables: replace, append, drop and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, nullifzero, raise_error

from casewright.session import map_concurrently
from casewright.sources.tables import collect_at_most, create_local_df
from casewright.sources.workspace import Workspace, new_scratch_path, stage
from tests.helpers import assert_rows


def test_replaced_table_is_visible_to_new_workspace_instance(spark, workspace):
    workspace.replace("t", spark.range(3))
    workspace.replace("t", workspace.read("t").select((col("id") * 2).alias("doubled")))
    reloaded_df = Workspace(spark, workspace.root).read("t")
    assert reloaded_df.columns == ["doubled"]
    assert_rows(reloaded_df, [(0,), (2,), (4,)])


def test_failed_replace_preserves_previous_version(spark, workspace):
    workspace.replace("t", spark.range(2))
    with pytest.raises(Exception, match="spoiled"):
        workspace.replace(
            "t", spark.range(5).select(raise_error("spoiled").cast("long"))
        )
    assert_rows(workspace.read("t"), [(0,), (1,)])
    workspace.replace("t", spark.range(1))
    assert_rows(workspace.read("t"), [(0,)])


def test_appending_matches_columns_by_name(spark, workspace):
    workspace.replace("t", create_local_df(spark, [(1, "a")], "n long, s string"))
    workspace.append("t", create_local_df(spark, [("b", 2)], "s string, n int"))
    workspace.append("t", create_local_df(spark, [(3,)], "n long"))
    assert_rows(workspace.read("t"), [(1, "a"), (2, "b"), (3, None)])
    with pytest.raises(ValueError, match="no column other"):
        workspace.append("t", create_local_df(spark, [(1,)], "other long"))


def test_drop_removes_table_and_ignores_missing_table(spark, workspace):
    workspace.drop("t")
    workspace.replace("t", spark.range(2))
    workspace.drop("t")
    assert not workspace.exists("t")
    with pytest.raises(LookupError):
        workspace.read("t")
    workspace.create("t", spark.range(1).schema)
    assert workspace.read("t").isEmpty()


def test_replace_where_preserves_non_matching_rows(spark, workspace):
    schema = "k string, v int"
    workspace.replace(
        "t", create_local_df(spark, [("a", 1), ("b", 1), (None, 1)], schema)
    )
    updated_df = workspace.replace_where(
        "t", col("k") == "a", create_local_df(spark, [("a", 2)], schema)
    )
    assert_rows(updated_df, [("a", 2), ("b", 1), (None, 1)])


def test_superseded_versions_are_listed_and_no_files_are_deleted(spark, workspace):
    unrelated_file = Path(workspace.root, "t", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    workspace.replace("t", spark.range(1))
    first_version_path = workspace.location("t")
    workspace.replace("t", spark.range(2))
    assert workspace.superseded() == [first_version_path]
    assert (
        unrelated_file.exists() and spark.read.parquet(first_version_path).count() == 1
    )


@pytest.mark.parametrize("name", ["../outside", "a/b", "*", "", "x" * 4000])
def test_unsafe_table_names_resolve_inside_workspace(spark, workspace, name):
    workspace.replace(name, spark.range(1))
    assert Path(workspace.location(name)).resolve().parent.parent == Path(
        workspace.root
    )
    assert workspace.read(name).count() == 1


@pytest.mark.parametrize("pointer", ["", "1", "99"])
def test_recovers_from_corrupt_or_stale_version_pointer(spark, workspace, pointer):
    for size in (1, 2, 3):
        workspace.replace("t", spark.range(size))
    Path(workspace.root, "t", "_LATEST").write_text(pointer)
    assert workspace.read("t").count() == 3
    workspace.replace("t", spark.range(4))
    assert workspace.location("t").endswith("v000004")


def test_multi_file_report_is_read_in_sort_order(spark, workspace):
    df = spark.range(0, 50_000, numPartitions=7).select(nullifzero("id").alias("id"))
    workspace.replace("report", df, order=["id"])
    assert workspace.read("report").toArrow()["id"].to_pylist() == [
        *range(1, 50_000),
        None,
    ]


def test_view_reads_latest_table_version_in_new_session(spark, workspace):
    workspace.replace("t", spark.range(4))
    workspace.define_view("even", "SELECT * FROM {t} WHERE id % 2 = 0")
    workspace.define_view("total", "SELECT sum(id) FROM {even}")
    workspace.replace("t", spark.range(7))
    new_workspace = Workspace(spark.newSession(), workspace.root)
    assert new_workspace.register_views() == ["even", "t", "total"]
    assert_rows(new_workspace.spark.sql("SELECT * FROM total"), [(12,)])
    with pytest.raises(ValueError, match="itself"):
        workspace.define_view("even", "SELECT * FROM {total}")


def test_staging_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = stage(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
