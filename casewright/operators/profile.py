"""Column profiling for any table or view.

Columns are selected from the schema at run time. Pass ``columns`` to override the selection, e.g.
to profile a numeric code as a category. The number of scans does not grow with the column count.
Profiles and null reports use lowercase column names.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    length,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from casewright.functions.arithmetic import scaled_ratio
from casewright.functions.columns import (
    NUMERIC,
    TEXT,
    as_number,
    as_text,
    column,
    columns_of_kind,
    is_missing,
    get_type_kind,
)
from casewright.operators.counts import (
    count_by_position,
    most_frequent,
    with_column_names,
    pad_groups,
)
from casewright.operators.quantiles import compute_distributions
from casewright.session import map_concurrently, run_concurrently
from casewright.sources.delimited import get_declared_widths
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import Workspace, stage

QUARTILES = (0.25, 0.5, 0.75)

_NUMERIC_PROFILE_SCHEMA = (
    "column_name string, n_values long, mean double, std double, min_value double,"
    " p25 double, p50 double, p75 double, max_value double"
)
_union_all = partial(DataFrame.unionByName, allowMissingColumns=True)


def numeric_profile(
    rows: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0
) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and quartiles per numeric column.

    Quartiles are exact by default. ``rank_error`` allows their ranks to be off by that fraction of
    the value count. With an error of 0.001, a single scan is usually enough.
    """
    columns = columns_of_kind(rows, NUMERIC) if columns is None else columns
    distributions = compute_distributions(rows, columns, QUARTILES, rank_error)
    profile_rows = [
        (name.lower(), d.count, d.mean, d.std, d.low, *d.quantiles, d.high)
        for name, d in distributions.items()
    ]
    return create_local_df(rows.sparkSession, profile_rows, _NUMERIC_PROFILE_SCHEMA)


def text_profile(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact count, distinct count, mode and mode frequency of each text column.

    For long values, ``long_text_profile`` gives the same result and shuffles far less data.
    """
    columns = columns_of_kind(rows, TEXT) if columns is None else columns
    mode = most_frequent().alias("top")
    mode_freq = zeroifnull(F.max("n_rows")).alias("freq")
    return _aggregate_value_counts(
        rows, {name: as_text(name) for name in columns}, mode, mode_freq
    )


def store_profiles(
    rows: DataFrame, workspace: Workspace, prefix: str = ""
) -> DataFrame:
    """Overwrite ``<prefix>num_stats`` and ``<prefix>char_stats`` with the profiles of ``rows``.

    Returns the union of both stored tables, with a ``kind`` column.
    """
    numeric_df, text_df = run_concurrently(
        rows.sparkSession,
        lambda: workspace.replace(f"{prefix}num_stats", numeric_profile(rows)),
        lambda: workspace.replace(f"{prefix}char_stats", text_profile(rows)),
    )
    tagged_dfs = [
        profile_df.select(
            "column_name", lit(kind).alias("kind"), *profile_df.columns[1:]
        )
        for kind, profile_df in ((NUMERIC, numeric_df), (TEXT, text_df))
    ]
    return _union_all(*tagged_dfs)


def store_full_profile(rows: DataFrame, workspace: Workspace, prefix: str) -> DataFrame:
    """Overwrite both profile tables and the null report ``<prefix>null_ct``.

    Returns one row per column of any type, where ``n_values`` counts all non-missing values.
    """
    profiles_df, null_counts_df = run_concurrently(
        rows.sparkSession,
        lambda: store_profiles(rows, workspace, prefix),
        lambda: stage(missing_values(rows)),
    )
    workspace.replace(
        f"{prefix}null_ct", null_counts_df.where("null_ct > 0").drop("kind", "n_rows")
    )
    n_values = (col("n_rows") - col("null_ct")).alias("n_values")
    summary_df = null_counts_df.select(
        "column_name", "kind", n_values, "null_ct", "pct_null"
    )
    return summary_df.join(profiles_df.drop("kind", "n_values"), "column_name", "left")


def column_statistics(rows: DataFrame) -> DataFrame:
    """Return exact non-missing, missing and distinct counts for each numeric and text column.

    Numeric columns also get ``mean, min_value, max_value``, and text columns get ``top``. Numbers
    are compared in their original type, so ids that exceed double precision stay distinct.
    """
    columns_by_type: dict[str, dict[str, Column]] = defaultdict(dict, double={})
    for name in columns_of_kind(rows, NUMERIC):
        finite_value = when(as_number(name).isNotNull(), column(name))
        columns_by_type[rows.schema[name].dataType.simpleString()][name] = finite_value
    value = col("value").cast("double")
    n_rows = col("n_rows")
    numeric_aggs = [
        (F.sum(value * n_rows) / F.sum(n_rows)).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    numeric_dfs = [
        _aggregate_value_counts(rows, exprs, *numeric_aggs)
        for exprs in columns_by_type.values()
    ]
    summary_df = reduce(_union_all, [*numeric_dfs, text_profile(rows).drop("freq")])
    null_ct = (rows.agg(count("*")).scalar() - col("n_values")).alias("null_ct")
    return summary_df.select(
        "column_name", "n_values", null_ct, *summary_df.columns[2:]
    )


def compare_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare null rate, distinct count, mean, median and mode of the columns common to all tables.

    Returns one row per column, with a ``<table>_<statistic>`` column for each table and statistic.
    """
    first_df = next(iter(tables.values()))
    spark = first_df.sparkSession
    common_cols = [
        name
        for name in first_df.columns
        if all(name in t.columns for t in tables.values())
    ]

    def profile_table(table_name: str) -> DataFrame:
        df = tables[table_name].select([column(name) for name in common_cols])
        distributions = compute_distributions(df, columns_of_kind(df, NUMERIC), [0.5])
        medians = [(name, *d.quantiles) for name, d in distributions.items()]
        n_rows = col("n_values") + col("null_ct")
        return _union_all(
            column_statistics(df).withColumn(
                "null_share", try_divide("null_ct", n_rows)
            ),
            create_local_df(spark, medians, "column_name string, median double"),
        ).withColumn("side", lit(table_name))

    profile_dfs = map_concurrently(spark, profile_table, tables)
    pivot_aggs = [
        F.max(when(col("side") == table_name, col(statistic))).alias(
            f"{table_name}_{statistic}"
        )
        for statistic in ("null_share", "n_unique", "mean", "median", "top")
        for table_name in tables
    ]
    return reduce(_union_all, profile_dfs).groupBy("column_name").agg(*pivot_aggs)


def null_report(rows: DataFrame) -> DataFrame:
    """Return ``column_name, n_rows, null_ct, pct_null`` for columns of any type with missing values.

    The percentage is an integer, so a very low null rate is reported as 0.
    """
    return missing_values(rows).where("null_ct > 0").drop("kind")


def missing_values(rows: DataFrame) -> DataFrame:
    """Return missing-value statistics and ``kind`` for every column. An empty table reports 0%."""
    column_stats = [
        struct(
            lit(field.name.lower()).alias("column_name"),
            lit(get_type_kind(field.dataType)).alias("kind"),
            count("*").alias("n_rows"),
            count_if(is_missing(field)).alias("null_ct"),
        )
        for field in rows.schema
    ]
    pct_null = scaled_ratio(col("null_ct"), greatest("n_rows", lit(1)), 100)
    null_counts_df = rows.agg(array(column_stats).alias("columns")).select(
        inline_outer("columns")
    )
    return null_counts_df.withColumn("pct_null", pct_null)


def describe_columns(
    rows: DataFrame, widths: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each column's position and kind, plus declared width and maximum length for text.

    Tables written by the load job store their widths in metadata. For others, pass ``widths``.
    """
    text_cols = columns_of_kind(rows, TEXT)
    widths = get_declared_widths(rows.schema) if widths is None else widths
    widths = {name: widths[name] for name in text_cols if name in widths}
    max_width = max(widths.values(), default=None)
    column_stats = []
    for position, field in enumerate(rows.schema, start=1):
        width = widths.get(field.name)
        max_length = (
            F.max(length(as_text(field.name))) if field.name in text_cols else lit(None)
        )
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(get_type_kind(field.dataType)).alias("kind"),
                lit(width).cast("int").alias("declared_width"),
                lit(width is not None and width == max_width).alias("is_widest"),
                max_length.cast("int").alias("longest"),
            )
        )
    return rows.agg(array(column_stats).alias("columns")).select(
        inline_outer("columns")
    )


def _aggregate_value_counts(
    rows: DataFrame, exprs: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-column value counts to ``column_name, n_values, n_unique`` and ``extra_aggs``."""
    counts_df = count_by_position(rows, list(exprs.values()))
    n_values = zeroifnull(F.sum("n_rows"))
    n_unique = count("value")
    summary_df = (
        pad_groups(counts_df, "position", range(len(exprs)))
        .groupBy("position")
        .agg(n_values.alias("n_values"), n_unique.alias("n_unique"), *extra_aggs)
    )
    return with_column_names(summary_df, [name.lower() for name in exprs])
