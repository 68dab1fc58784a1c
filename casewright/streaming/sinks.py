"""Streaming sinks that write to workspace tables with exactly-once semantics.

Each query stores its checkpoint in the workspace next to its table, so restarting it on the same
workspace resumes it. Without a trigger ``interval`` such as '1 minute', a query processes all
available data and then stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casewright.sources.workspace import Workspace


def create_aggregation_session(
    spark: SparkSession, state_partitions: int = 4
) -> SparkSession:
    """Create a separate session for a low-cardinality streaming aggregation.

    Rows are pre-aggregated map-side, so the state needs only ``state_partitions`` partitions
    regardless of cluster size. All other settings are copied from ``spark``, which is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def append_to_table(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    interval: str | None = None,
    folders_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log hides uncommitted files.

    The query owns the table: its first run replaces any existing table of that name.
    """
    if not workspace.exists(_checkpoint_name(name)):
        workspace.create(name, df.schema)
    writer = df.writeStream.format("parquet").option("path", workspace.location(name))
    return _start_query(writer.partitionBy(*folders_by), workspace, name, interval)


def overwrite_table_per_batch(
    summary_df: DataFrame, workspace: Workspace, name: str, interval: str | None = None
) -> StreamingQuery:
    """Idempotently overwrite a table with a streaming aggregate after every micro-batch.

    Intended for low-cardinality aggregates, ideally read via ``create_aggregation_session``.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        workspace.replace(name, batch_df)

    if not workspace.exists(_checkpoint_name(name)):
        workspace.create(name, summary_df.schema)
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start_query(writer, workspace, name, interval)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id. A restart may replay the last batch."""
    return _start_query(df.writeStream.foreachBatch(handler), workspace, name, interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpoint_name(name: str) -> str:
    return f"{name}_checkpoint"


def _start_query(
    writer: DataStreamWriter, workspace: Workspace, name: str, interval: str | None
) -> StreamingQuery:
    checkpoint = _checkpoint_name(name)
    if not workspace.exists(checkpoint):
        workspace.create(checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=workspace.location(checkpoint)
    )
