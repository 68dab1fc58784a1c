"""Contingency tables and chi-square independence tests between features and the target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from casewright.functions.arithmetic import chi_square_p_value
from casewright.functions.columns import as_number, as_text, column
from casewright.operators.counts import unpivot, pad_groups
from casewright.operators.quantiles import compute_distributions
from casewright.sources.tables import create_local_df


def outcome_counts(
    target: str, classes: Sequence, zero_fill: bool = False
) -> list[Column]:
    """Build a ``<target>_<class>`` count per class. Zero counts are null unless ``zero_fill``."""
    counts = {
        f"{target}_{label}": count_if(column(target) == label) for label in classes
    }
    return [
        (n if zero_fill else nullifzero(n)).alias(name) for name, n in counts.items()
    ]


def crosstab(
    df: DataFrame,
    feature: str | Column,
    target: str,
    classes: Sequence,
    zero_fill: bool = False,
) -> DataFrame:
    """Return ``outcome_counts`` and ``n_rows`` for each value of a feature, including null.

    Unlike ``pivot``, this is a single aggregation and also supports streaming DataFrames.
    """
    key = column(feature) if isinstance(feature, str) else feature
    counts = outcome_counts(target, classes, zero_fill)
    return df.groupBy(key).agg(*counts, count("*").alias("n_rows"))


def crosstabs(
    df: DataFrame, features: Mapping[str, Column], target: str, classes: Sequence
) -> DataFrame:
    """Return ``outcome_counts`` by ``feature, feature_value`` for multiple features in one scan."""
    string_exprs = {name: value.cast("string") for name, value in features.items()}
    unpivoted_df = unpivot(df, string_exprs, keep=[target]).toDF(
        target, "feature", "feature_value"
    )
    return unpivoted_df.groupBy("feature", "feature_value").agg(
        *outcome_counts(target, classes)
    )


def crosstab_by_quantile(
    df: DataFrame, feature: str, n_bins: int, target: str, classes: Sequence
) -> DataFrame:
    """Return outcome counts and the min and max value for each quantile bin of a numeric feature.

    ``band`` is the 1-based bin index, or null for a missing value. A value on a boundary falls in
    the lower bin, so many ties can leave a bin empty.
    """
    distribution = compute_distributions(
        df, [feature], [i / n_bins for i in range(1, n_bins)]
    )[feature]
    value = as_number(feature)
    bin_index = sum(
        ((value > edge).cast("int") for edge in distribution.quantiles), lit(1)
    )
    return df.groupBy(bin_index.alias("band")).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *outcome_counts(target, classes, zero_fill=True),
    )


def crosstab_with_subtotals(
    df: DataFrame, features: Sequence[str], target: str, classes: Sequence
) -> DataFrame:
    """Return outcome counts per combination of feature values, with subtotals and a grand total.

    ``row_kind`` is 'detail', 'subtotal' or 'total', and distinguishes source nulls from rollup
    nulls. Only rows labelled with one of ``classes`` are counted. The total row is always present.
    """
    keys = [column(name) for name in features]
    details_df = (
        df.where(column(target).isin(list(classes)))
        .groupBy(keys)
        .agg(*outcome_counts(target, classes, zero_fill=True))
    )
    count_cols = details_df.columns[len(features) :]
    # A rollup of empty input has no total, so add a placeholder row and filter it out afterwards.
    placeholder_df = create_local_df(df.sparkSession, [(True,)], "_seed boolean")
    level = grouping_id()
    top_level = 2 ** len(keys) - 1
    kind = (
        when(level == 0, "detail")
        .when(level == top_level, "total")
        .otherwise("subtotal")
    )
    return (
        details_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(keys)
        .agg(
            kind.alias("row_kind"),
            *(F.sum(column(name)).alias(name) for name in count_cols),
        )
        .where(column(count_cols[0]).isNotNull() | (col("row_kind") == "total"))
        .select(
            "row_kind",
            *keys,
            *(zeroifnull(column(name)).alias(name) for name in count_cols),
        )
    )


def chi_square_tests(
    df: DataFrame, features: Sequence[str], target: str, classes: Sequence
) -> DataFrame:
    """Run Pearson's test of independence between the target and each feature in one scan.

    Returns ``feature, n_rows, chi_square, dof, p_value``. Each test uses the rows with a label in
    ``classes`` and a non-missing feature value. Every distinct value is treated as a category,
    regardless of cardinality.
    """
    labelled_df = df.where(column(target).isin(list(classes))).withColumn(
        "_label", column(target)
    )
    unpivoted_df = unpivot(
        labelled_df, {name: as_text(name) for name in features}, keep=["_label"]
    ).dropna()
    observed_cols = [f"observed_{index}" for index in range(len(classes))]
    margin_cols = [f"margin_{index}" for index in range(len(classes))]
    contingency_df = unpivoted_df.groupBy(
        col("column_name").alias("feature"), "value"
    ).agg(
        *(
            count_if(col("_label") == label).alias(n)
            for label, n in zip(classes, observed_cols)
        )
    )
    margins_df = contingency_df.groupBy("feature").agg(
        *(
            F.sum(observed).alias(margin)
            for observed, margin in zip(observed_cols, margin_cols)
        )
    )

    n_rows = sum(map(col, margin_cols))
    category_total = sum(map(col, observed_cols))
    terms = []
    for observed, margin in zip(observed_cols, margin_cols):
        expected = category_total.cast("double") * col(margin) / n_rows
        terms.append(zeroifnull(try_divide((col(observed) - expected) ** 2, expected)))
    n_labels = sum((col(margin) > 0).cast("long") for margin in margin_cols)
    contributions_df = contingency_df.join(broadcast(margins_df), "feature").select(
        "feature",
        category_total.alias("n_rows"),
        sum(terms).alias("term"),
        n_labels.alias("n_labels"),
    )

    dof = zeroifnull((count("term") - 1) * (F.max("n_labels") - 1))
    return (
        pad_groups(contributions_df, "feature", features)
        .groupBy("feature")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            when(dof > 0, F.sum("term")).otherwise(0.0).alias("chi_square"),
            dof.alias("dof"),
        )
        .withColumn("p_value", chi_square_p_value(col("chi_square"), col("dof")))
    )
