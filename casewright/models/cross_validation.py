"""K-fold cross-validation of decision tree depth, with folds assigned by hashing the case id."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from casewright.functions.columns import column
from casewright.functions.hashing import hash_bucket
from casewright.models.classifier import Classifier
from casewright.models.inspection import ancestor_path, with_leaf_path
from casewright.models.settings import DECISION_TREE, Settings
from casewright.models.training_set import (
    WEIGHT,
    Problem,
    collapse_to_weighted_rows,
    training_set,
)
from casewright.session import map_concurrently
from casewright.sources.tables import create_local_df


def cross_validate_depths(
    cases: DataFrame,
    problem: Problem,
    depths: Sequence[int],
    n_folds: int = 5,
    impurity: str = "entropy",
) -> DataFrame:
    """Return a tree's ``n_trained, n_cases, n_correct, accuracy`` per ``max_depth`` and ``fold``.

    Each fold's imputation values and tree are fitted on the other folds only. Cases without an id
    or a class label are excluded.

    Trees are grown greedily, so a shallow tree is a truncation of a deeper one. Only the deepest
    tree is trained per fold, and every depth is evaluated from its leaf counts. The input is read
    once.
    """
    spark, folds = cases.sparkSession, range(n_folds)
    case_id = column(problem.id_col)
    labelled_df = problem.labelled(cases).where(case_id.isNotNull())
    weighted_df = collapse_to_weighted_rows(
        labelled_df, problem, keep=[hash_bucket(case_id, n_folds).alias("_fold")]
    )
    max_depth_settings = Settings(
        DECISION_TREE, impurity=impurity, max_depth=max(depths)
    )

    def compute_leaf_counts(fold: int) -> DataFrame:
        is_holdout = col("_fold") == fold
        with training_set(weighted_df.where(~is_holdout), problem) as data:
            tree = Classifier.fit(data, max_depth_settings)
        return with_leaf_path(tree, weighted_df, "_path").select(
            lit(fold).alias("fold"),
            col("_path").alias("path"),
            problem.class_index().alias("class_index"),
            when(~is_holdout, col(WEIGHT)).alias("n_trained"),
            when(is_holdout, col(WEIGHT)).alias("n_cases"),
        )

    count_aggs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("n_trained", "n_cases")
    ]
    majority_sort_key = struct("n_trained", -col("class_index"))
    node_counts_df = (
        reduce(DataFrame.union, map_concurrently(spark, compute_leaf_counts, folds))
        .groupBy("fold", "path", "class_index")
        .agg(*count_aggs)
        .withColumn("max_depth", explode(lit(list(depths))))
        .withColumn("node", ancestor_path(col("path"), col("max_depth")))
        .groupBy("max_depth", "fold", "node", "class_index")
        .agg(*count_aggs)
        .groupBy("max_depth", "fold", "node")
        .agg(*count_aggs, max_by("n_cases", majority_sort_key).alias("n_correct"))
    )
    grid_df = create_local_df(spark, product(depths, folds), "max_depth int, fold int")
    return (
        node_counts_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("max_depth", "fold")
        .agg(*count_aggs, zeroifnull(F.sum("n_correct")).alias("n_correct"))
        .withColumn("accuracy", try_divide("n_correct", "n_cases"))
    )
