"""Compute value counts for multiple columns in one scan.

The columns are unpivoted and grouped once. Map-side aggregation means that a frequent value costs
no more to shuffle than a rare one.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, when

from casewright.functions.columns import as_text, column
from casewright.functions.literals import collection_literal
from casewright.sources.tables import create_local_df


def unpivot(
    df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into ``column_name, value`` rows, retaining the ``keep`` columns."""
    if not exprs:
        return unpivot(df, {"": lit("")}, keep).where(lit(False))
    cells = [
        struct(lit(n).alias("column_name"), v.alias("value")) for n, v in exprs.items()
    ]
    return df.select(*map(column, keep), inline(array(cells)))


def count_by_position(
    df: DataFrame, exprs: Sequence[Column], weight_col: str | None = None
) -> DataFrame:
    """Return ``position, value, n_rows`` for each distinct non-null value of each expression.

    The expressions must share a type. Positions are cheaper to hash, sort and shuffle than names.
    If ``weight_col`` is set, counts are weighted by that column.
    """
    values_array = array(list(exprs) or [lit(None).cast("string")])
    weight = col(weight_col) if weight_col else lit(1)
    return (
        df.select(
            weight.alias("n_rows"), posexplode(values_array).alias("position", "value")
        )
        .where(col("value").isNotNull() if exprs else lit(False))
        .groupBy("position", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with the corresponding ``column_name``."""
    name = collection_literal(list(columns), "array<string>")[col("position")]
    return df.select(name.alias("column_name"), "*").drop("position")


def value_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return ``column_name, value, n_rows`` for each distinct non-missing value, cast to string."""
    counts_df = count_by_position(df, [as_text(name) for name in columns], weight_col)
    return with_column_names(counts_df, columns)


def most_frequent() -> Column:
    """Build an aggregate that selects the mode from value counts. Ties go to the smallest value."""
    sort_key = struct((-col("n_rows")).alias("rarity"), "value")
    return F.min(when(col("value").isNotNull(), sort_key))["value"]


def pad_groups(df: DataFrame, key: str, groups: Iterable) -> DataFrame:
    """Add a row of nulls for each group so that empty groups still appear after aggregation."""
    schema = f"{key} {df.schema[key].dataType.simpleString()}"
    padding_df = create_local_df(
        df.sparkSession, [(group,) for group in groups], schema
    )
    return df.unionByName(padding_df, allowMissingColumns=True)
