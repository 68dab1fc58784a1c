"""Load job: parse input file lines into a typed table, quarantined rejects and a load log."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull
from pyspark.sql.types import StringType, StructField, StructType

from casewright.operators.joins import attach
from casewright.session import run_concurrently
from casewright.sources.delimited import (
    HEADER,
    LOADED,
    REJECTED,
    SKIPPED,
    parse_records,
)
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import Workspace, stage

log = logging.getLogger(__name__)

# Optional column of a loaded table that holds each record's source file name.
SOURCE_FILE = "_file"
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")

_SPLIT_KEYS = [SOURCE_FILE, "_split"]
_LOAD_STATUSES = (LOADED, REJECTED, SKIPPED)
_COUNT_COLUMNS = ("n_read", *(f"n_{status}" for status in _LOAD_STATUSES))


class LoadError(RuntimeError):
    """Raised when a load fails validation. The existing table is left unchanged."""


def record_fields(schema: StructType) -> list[Column]:
    """Return the typed columns of parsed lines, with width metadata. They are null unless loaded."""
    is_loaded = col("status") == LOADED
    record = col("record")
    return [
        when(is_loaded, record[f.name]).alias(f.name, metadata=f.metadata)
        for f in schema
    ]


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    rejects_df = parsed_df.where(col("status") == REJECTED)
    return rejects_df.select(*REJECT_COLUMNS)


def load_count_aggregates(status_col: str = "status") -> list[Column]:
    """Return aggregates that count the read, loaded, rejected and skipped records in parsed lines."""
    status = col(status_col)
    status_counts = [count_if(status == s).alias(f"n_{s}") for s in _LOAD_STATUSES]
    return [count_if(status != HEADER).alias("n_read"), *status_counts]


def build_load_log(parsed_df: DataFrame) -> DataFrame:
    """Compute ``load_count_aggregates`` for each file."""
    return parsed_df.groupBy("file_name").agg(*load_count_aggregates())


def quarantine_rejects(
    rejects_df: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    """Write the output of ``rejected_records`` to quarantine and return the stored table.

    ``<name>_rejects`` is a table with source locations and reasons. ``<name>_bad_records`` holds
    the same lines as plain text, so they can be corrected and resubmitted.
    """
    rejects_df = workspace.replace(f"{name}_rejects", rejects_df.hint("rebalance"))
    with workspace.publishing(f"{name}_bad_records") as output_dir:
        rejects_df.select("line").write.mode("append").text(output_dir)
    return rejects_df


def load_table(
    lines_df: DataFrame,
    schema: StructType,
    workspace: Workspace,
    name: str,
    reject_limit: int | None = None,
    with_source_file: bool = False,
) -> DataFrame:
    """Load lines into the table ``name`` and return the stored table.

    ``lines_df`` has ``file_name, line_no, line`` columns or comes from ``read_lines``. Lines are
    read, parsed and written once, partitioned by status, and the loaded partition is the table.
    Rejects go to ``quarantine_rejects`` and per-file counts to ``<name>_load_log``. Skipped records
    keep only their source location. Rejects fail the load only if they exceed ``reject_limit``.
    """
    spark = lines_df.sparkSession
    has_line_numbers = "line_no" in lines_df.columns
    if has_line_numbers:
        lines_df = lines_df.withColumns(
            {"split_start": lit(0), "serial": col("line_no")}
        )
    else:
        # The header (the line with its file's lowest serial) can only be identified after the scan.
        lines_df = lines_df.withColumn("line_no", lit(None).cast("long"))
    parsed_df = parse_records(lines_df, schema).select(
        *record_fields(schema),
        col("file_name").alias(SOURCE_FILE),
        col("split_start").alias("_split"),
        col("serial").alias("_serial"),
        when(col("status") == REJECTED, col("line")).alias("_line"),
        col("reason").alias("_reason"),
        col("status").alias("_status"),
    )
    if with_source_file:
        schema = StructType([*schema, StructField(SOURCE_FILE, StringType())])

    metadata = {"subfolder": f"_status={LOADED}"}
    with workspace.publishing(name, schema, metadata) as output_dir:
        parsed_df.write.partitionBy("_status").parquet(output_dir, mode="append")
        FileSystemClient(spark, output_dir).make_folder(
            f"{output_dir}/{metadata['subfolder']}"
        )
        written_df = spark.read.schema(parsed_df.schema).parquet(output_dir)
        splits_df = stage(_summarise_splits(written_df, has_line_numbers))
        line_no = col("_serial") + col("_offset")
        with_offsets_df = attach(
            written_df,
            splits_df.select(*_SPLIT_KEYS, "_offset", "_size"),
            _SPLIT_KEYS,
            "_size",
        )
        records_df = with_offsets_df.where(line_no > 1)
        rejects_df = records_df.where(col("_status") == REJECTED)
        rejects_df = rejects_df.select(SOURCE_FILE, line_no, "_line", "_reason")
        sum_exprs = [
            zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in _COUNT_COLUMNS
        ]
        load_log_df = splits_df.groupBy(col(SOURCE_FILE).alias("file_name")).agg(
            *sum_exprs
        )
        totals, *_ = run_concurrently(
            spark,
            splits_df.agg(
                *sum_exprs, count_if(col("_header") == LOADED).alias("n_misread")
            ).first,
            lambda: workspace.replace(f"{name}_load_log", load_log_df),
            lambda: quarantine_rejects(
                rejects_df.toDF(*REJECT_COLUMNS), workspace, name
            ),
        )
        log.info(
            "load of %s: %s",
            name,
            {count_col: totals[count_col] for count_col in _COUNT_COLUMNS},
        )
        if reject_limit is not None and totals.n_rejected > reject_limit:
            raise LoadError(
                f"{name}: {totals.n_rejected} rejects, limit {reject_limit}"
            )
        if totals.n_misread:
            # A rewrite is needed only when headers parse as valid records, e.g. if all fields are text.
            metadata["subfolder"] = "without_headers"
            valid_df = records_df.where(col("_status") == LOADED).to(schema)
            valid_df.write.parquet(f"{output_dir}/{metadata['subfolder']}")
        stored_df = spark.read.schema(schema).parquet(
            f"{output_dir}/{metadata['subfolder']}"
        )
        if (n_stored := stored_df.count()) != totals.n_loaded:
            raise LoadError(
                f"{name}: {totals.n_loaded} records loaded, {n_stored} stored"
            )
    return stored_df


def _summarise_splits(written_df: DataFrame, has_line_numbers: bool) -> DataFrame:
    """Return each split's load counts and the ``_offset`` that converts a serial to a line number."""
    status, size = col("_status"), col("_size")
    splits_df = written_df.groupBy(_SPLIT_KEYS).agg(
        count("*").alias("_size"),
        F.min("_serial").alias("_first"),
        *(F.min(when(status == s, col("_serial"))).alias(s) for s in _LOAD_STATUSES),
        *load_count_aggregates("_status"),
    )
    if has_line_numbers:
        return splits_df.withColumns({"_offset": lit(0), "_header": lit(HEADER)})
    n_preceding = (
        F.sum(size).over(Window.partitionBy(SOURCE_FILE).orderBy("_split")) - size
    )
    header_candidates = [
        when((n_preceding == 0) & (col(s) == col("_first")), s) for s in _LOAD_STATUSES
    ]
    header_status = col("_header")
    header_flags = [
        header_status.isNotNull(),
        *(header_status.eqNullSafe(s) for s in _LOAD_STATUSES),
    ]
    return splits_df.withColumns(
        {
            "_offset": n_preceding + 1 - col("_first"),
            "_header": coalesce(*header_candidates),
        }
    ).withColumns(
        {
            c: col(c) - has_header.cast("long")
            for c, has_header in zip(_COUNT_COLUMNS, header_flags)
        }
    )
