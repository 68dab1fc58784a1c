"""Data quality checks that compare a labelled and an unlabelled table before modelling.

Each check unions the two tables and aggregates instead of joining them. Partial aggregation then
combines rows with the same key before the shuffle, so skewed keys cost no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from casewright.functions.arithmetic import sum_if
from casewright.functions.columns import as_text, column
from casewright.operators.counts import unpivot


def check_case_ids(
    labelled: DataFrame, unlabelled: DataFrame, id_col: str, target: str
) -> DataFrame:
    """Return IDs duplicated within or across the two tables, plus a row for null IDs if any exist.

    ``n_labelled`` and ``n_unlabelled`` count an ID's rows in each table, ``n_versions`` counts its
    distinct rows, and ``label_conflict`` flags conflicting target values.
    """
    df = _union_with_labelled_flag(labelled, unlabelled)
    row_counts = df.groupBy([column(name) for name in df.columns]).agg(
        count("*").alias("_n")
    )
    is_labelled = col("_labelled")
    label = column(target)
    per_id = row_counts.groupBy(column(id_col)).agg(
        sum_if(is_labelled, "_n").alias("n_labelled"),
        sum_if(~is_labelled, "_n").alias("n_unlabelled"),
        count("*").alias("n_versions"),
        (~F.min(label).eqNullSafe(F.max(label))).alias("label_conflict"),
    )
    return per_id.where(
        column(id_col).isNull() | (col("n_labelled") + col("n_unlabelled") > 1)
    )


def find_unseen_categories(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``column_name, category, n_rows`` for values found only in the unlabelled table."""
    text_exprs = {name: as_text(name) for name in columns}
    long_df = unpivot(
        _union_with_labelled_flag(labelled, unlabelled), text_exprs, keep=["_labelled"]
    ).dropna()
    return (
        long_df.groupBy("column_name", col("value").alias("category"))
        .agg(count("*").alias("n_rows"), bool_or("_labelled").alias("seen"))
        .where(~col("seen"))
        .drop("seen")
    )


def _union_with_labelled_flag(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    return labelled.withColumn("_labelled", lit(True)).unionByName(
        unlabelled.withColumn("_labelled", lit(False)), allowMissingColumns=True
    )
