"""Audit reports for the values that ``impute`` changes.

Both reports use unpivoted *cells*: one row per input row and audited column, with ``column_name``
and the value in either ``number`` or ``text``. The value is missing if both are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from casewright.functions.columns import (
    as_number,
    as_text,
    column,
    is_numeric,
    as_number_or_text,
)
from casewright.operators.copies import repeat_rows
from casewright.operators.counts import unpivot
from casewright.operators.impute import fill_value_subquery
from casewright.sources.workspace import stage

VALUES_PER_BLOCK = 256
_SALT_BUCKETS = 256


def get_imputed_values(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per imputed value, with ``column_name``, the id and ``new_number, new_text``."""
    cells_df = _unpivot_cells(df, columns, keep=[id_col])
    missing_df = cells_df.where(col("number").isNull() & col("text").isNull())
    return missing_df.select(
        "column_name", column(id_col), *_imputed_value_columns(df, columns)
    )


def audit_imputation(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compare original and imputed values for every id with a missing value in ``columns``.

    This is equivalent to joining the table to its imputed view on the id, so an id with k rows
    produces k * k. Prefer ``get_imputed_values`` when ids are heavily duplicated.

    Only distinct values are joined, and their counts are multiplied. An id with many distinct
    values is split into blocks to spread the join across tasks.
    """
    join_keys = ["column_name", "_id"]
    cells_df = stage(_get_cells_for_incomplete_ids(df, id_col, columns))
    blocks_df = cells_df.groupBy(join_keys).agg(
        ceil(count("*") / values_per_block).alias("blocks")
    )
    audited_df = cells_df.join(
        blocks_df.where(col("blocks") > 1), join_keys, "left"
    ).fillna(1, "blocks")
    old_df = audited_df.select(
        *join_keys,
        pmod(xxhash64("number", "text"), col("blocks")).alias("block"),
        col("number").alias("old_number"),
        col("text").alias("old_text"),
        col("copies").alias("old_copies"),
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    new_df = audited_df.select(*join_keys, all_blocks, "number", "text", "copies")
    new_number, new_text = _imputed_value_columns(df, columns)
    joined_df = old_df.join(new_df, [*join_keys, "block"]).select(
        "column_name",
        col("_id").alias(id_col),
        "old_number",
        new_number,
        "old_text",
        new_text,
        (col("old_copies") * col("copies")).alias("_copies"),
    )
    return repeat_rows(joined_df, "_copies")


def _unpivot_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    cells = {}
    for name in columns:
        if is_numeric(df, name):
            number = as_number(name)
            text = lit(None).cast("string")
        else:
            number = lit(None).cast("double")
            text = as_text(name)
        cells[name] = struct(number.alias("number"), text.alias("text"))
    return unpivot(df, cells, keep).select(*map(column, keep), "column_name", "value.*")


def _get_cells_for_incomplete_ids(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return distinct cells and their ``copies`` for each id and column with a missing value.

    The join is salted with a hash of the values. Each id is replicated only across the salt range
    of its rows, so the typical single-row id is not replicated.
    """
    values = [column(name) for name in columns]
    salt = pmod(xxhash64(*values), lit(_SALT_BUCKETS))
    df = df.select(column(id_col).alias("_id"), *values).where(col("_id").isNotNull())
    incomplete_cols = [
        when(count(as_number_or_text(df, name)) < count("*"), name) for name in columns
    ]
    incomplete_ids_df = (
        df.groupBy("_id")
        .agg(
            array(incomplete_cols).alias("_gaps"),
            F.min(salt).alias("first"),
            F.max(salt).alias("last"),
        )
        .where(array_max("_gaps").isNotNull())
        .select("_id", "_gaps", explode(sequence("first", "last")).alias("_salt"))
    )
    row_counts_df = df.groupBy("_id", *values).agg(count("*").alias("_copies"))
    audited_df = row_counts_df.withColumn("_salt", salt).join(
        incomplete_ids_df, ["_id", "_salt"]
    )
    return (
        _unpivot_cells(audited_df, columns, keep=["_id", "_gaps", "_copies"])
        .where(array_contains("_gaps", col("column_name")))
        .groupBy("column_name", "_id", "number", "text")
        .agg(F.sum("_copies").alias("copies"))
    )


def _imputed_value_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build the ``new_number`` and ``new_text`` columns holding a cell's value after imputation."""
    candidates = {"number": [col("number")], "text": [col("text")]}
    for name in columns:
        kind = "number" if is_numeric(df, name) else "text"
        candidates[kind].append(
            when(col("column_name") == name, fill_value_subquery(df, name))
        )
    return [coalesce(*exprs).alias(f"new_{kind}") for kind, exprs in candidates.items()]
