"""Model inspection: tree rules, coefficients, likelihoods and feature importance."""

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    isnull,
    left,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from casewright.functions.arithmetic import sum_if
from casewright.functions.columns import column
from casewright.functions.literals import collection_literal
from casewright.models.cells import with_bin_representatives
from casewright.models.classifier import Classifier
from casewright.models.training_set import WEIGHT, collapse_to_weighted_rows
from casewright.operators.counts import value_counts
from casewright.sources.tables import create_local_df

ROOT_PATH = "T"


class Node(NamedTuple):
    """A tree node. Its path is 'T' (the root) followed by an 'L' or 'R' for each level.

    Rows go left if the input at index ``feature`` is at most ``threshold``. That input is the value
    of ``split_column`` if numeric, or otherwise the proportion of class ``share_of`` within the
    row's category. All split fields are None for a leaf.
    """

    node_path: str
    feature: int | None = None
    split_column: str | None = None
    share_of: int | None = None
    threshold: float | None = None


_NODES_SCHEMA = (
    "node_path string, feature int, split_column string, share_of int, threshold double"
)
_STEPS_SCHEMA = "array<struct<feature int, threshold double, left int, right int>>"


def list_nodes(tree: Classifier) -> list[Node]:
    """Return the nodes of a decision tree in preorder (parent, left, right)."""
    features = tree.scorer.inputs.features

    def walk(node: Any, path: str) -> Iterator[Node]:
        if node.getClass().getSimpleName() == "LeafNode":
            yield Node(path)
            return
        split = node.split()
        yield Node(
            path,
            split.featureIndex(),
            *features[split.featureIndex()],
            split.threshold(),
        )
        yield from walk(node.leftChild(), path + "L")
        yield from walk(node.rightChild(), path + "R")

    # PySpark has no wrapper for the nodes, so they are read from the JVM model.
    return list(walk(tree.scorer.model._call_java("rootNode"), ROOT_PATH))


def with_leaf_path(tree: Classifier, df: DataFrame, output_col: str) -> DataFrame:
    """Add a column with the path of the decision tree leaf that each row reaches.

    The tree is encoded as an array literal, and each projection moves rows down one level. This is
    many times faster than MLlib's leaf column, and the query plan grows only with tree depth.
    """
    nodes = list_nodes(tree)
    inputs = tree.scorer.inputs
    index_by_path = {node.node_path: index for index, node in enumerate(nodes)}
    routing_table = [
        {
            "feature": node.feature or 0,
            "threshold": node.threshold,
            "left": index_by_path.get(node.node_path + "L", index),
            "right": index_by_path.get(node.node_path + "R", index),
        }
        for index, node in enumerate(nodes)
    ]
    current_node = collection_literal(routing_table, _STEPS_SCHEMA)[col("_node")]
    feature_value = col("_values")[current_node["feature"]]
    child_index = when(
        feature_value <= current_node["threshold"], current_node["left"]
    ).otherwise(current_node["right"])

    initial_cols = {"_values": array(inputs.columns), "_node": lit(0)}
    routed_df = inputs.attach(df).withColumns(initial_cols)
    for _ in range(max(map(len, index_by_path)) - len(ROOT_PATH)):
        routed_df = routed_df.withColumn("_node", child_index)
    leaf_path = collection_literal(list(index_by_path), "array<string>")[col("_node")]
    return routed_df.select(*map(column, df.columns), leaf_path.alias(output_col))


def ancestor_path(path: Column, depth: Column) -> Column:
    """Return the path of the ancestor at ``depth``, or ``path`` itself if the node is shallower."""
    return left(path, depth + len(ROOT_PATH))


def tree_rules(tree: Classifier, df: DataFrame) -> DataFrame:
    """Describe each decision tree node, with class counts of the labelled rows that reach it.

    Returns the node's split (``left_values`` is a JSON array of categories), ``n_<class>`` for each
    class, and the majority class as ``predicted_value``.
    """
    problem = tree.problem
    splits_df = create_local_df(df.sparkSession, list_nodes(tree), _NODES_SCHEMA)
    left_values_df = (
        tree.scorer.inputs.shares.entries.withColumnRenamed(
            "column_name", "split_column"
        )
        .join(broadcast(splits_df), "split_column")
        .where(col("value")[col("share_of")] <= col("threshold"))
        .groupBy("node_path")
        .agg(to_json(sort_array(collect_list("key"))).alias("left_values"))
    )

    count_cols = [f"n_{label}" for label in problem.classes]
    count_aggs = [
        sum_if(col("class_index") == i, "count").alias(name)
        for i, name in enumerate(count_cols)
    ]
    counts_df = (
        with_leaf_path(tree, problem.labelled(df), "_path")
        .groupBy("_path", problem.class_index().alias("class_index"))
        .count()
        .withColumn(
            "depth", explode(sequence(lit(0), length("_path") - len(ROOT_PATH)))
        )
        .groupBy(ancestor_path(col("_path"), col("depth")).alias("node_path"))
        .agg(*count_aggs)
    )
    return (
        splits_df.withColumn("threshold", when(isnull("share_of"), col("threshold")))
        .drop("feature", "share_of")
        .join(left_values_df, "node_path", "left")
        .join(counts_df, "node_path", "left")
        .withColumns({name: zeroifnull(column(name)) for name in count_cols})
        .withColumn("_counts", array([column(name) for name in count_cols]))
        .withColumn("predicted_value", tree.likeliest("_counts"))
        .drop("_counts")
    )


def log_odds_coefficients(model: Classifier, df: DataFrame) -> DataFrame:
    """Return ``term, category, coefficient`` for a binary linear model, in unscaled predictor units.

    A row's log odds of the higher class label are the intercept, plus each numeric value times its
    coefficient, plus the coefficients of its categories. Only categories present in the labelled
    rows of ``df`` are listed, since the model was not trained on any others.
    """
    if len(model.problem.classes) != 2:
        raise ValueError("log odds need exactly two classes")
    intercept, numeric_coefs, categorical_coefs = model.scorer.terms(1)
    numeric_terms = [
        ("intercept", None, intercept),
        *((name, None, coef) for name, coef in numeric_coefs.items()),
    ]
    schema = "term string, category string, coefficient double"
    terms_df = create_local_df(df.sparkSession, numeric_terms, schema)

    imputed_df = model.preparation.fills.apply(model.problem.labelled(df))
    seen_categories_df = value_counts(
        imputed_df, list(categorical_coefs)
    ).withColumnRenamed("value", "key")
    category_indices_df = model.preparation.categories.entries.join(
        seen_categories_df, ["column_name", "key"], "left_semi"
    )
    column_coefs = collection_literal(categorical_coefs, "map<string,array<double>>")[
        col("column_name")
    ]
    return terms_df.union(
        category_indices_df.select("column_name", "key", column_coefs[col("value")])
    )


def bayes_likelihoods(model: Classifier) -> DataFrame:
    """Return a naive Bayes model's counts and likelihoods per predictor, value and class."""
    class_index = col("class_index")
    exploded_labels = posexplode(model.labels()).alias("class_index", "class_value")
    return model.scorer.counts.select("*", exploded_labels).select(
        "predictor",
        "predictor_value",
        "class_value",
        col("n_rows")[class_index].alias("n_rows"),
        collection_literal(model.scorer.class_counts, "array<long>")[class_index].alias(
            "n_class"
        ),
        model.scorer.likelihood(class_index).alias("likelihood"),
    )


def predictor_importance(forest: Classifier, df: DataFrame) -> DataFrame:
    """Rank a forest's predictors by feature importance.

    ``importance`` is a predictor's fraction of the total impurity decrease, and determines its rank
    (``place``). It is biased towards high-cardinality predictors, so ``accuracy_loss`` adds an
    ablation metric: the drop in accuracy on the labelled rows of ``df`` when the predictor is
    replaced by its imputed value in every row. A predictor that is low on both can be dropped.

    Rows that no split distinguishes are collapsed and scored once, weighted by their count.
    """
    problem = forest.problem
    predictors = forest.preparation.predictors
    weighted_df = collapse_to_weighted_rows(
        with_bin_representatives(problem.labelled(df), [forest.scorer.thresholds()]),
        problem,
    )
    ablation_df = weighted_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).withColumn("_withheld", explode(lit([None, *predictors])))
    masked_cols = {
        name: when(~col("_withheld").eqNullSafe(name), column(name))
        for name in predictors
    }
    is_correct = col("predicted_value") == column(problem.target)
    accuracy_df = (
        forest.predict(ablation_df.withColumns(masked_cols))
        .groupBy(col("_withheld").alias("predictor"))
        .agg((sum_if(is_correct, WEIGHT) / F.sum(WEIGHT)).alias("accuracy"))
    )
    baseline_accuracy = F.max(when(col("predictor").isNull(), col("accuracy")))
    accuracy_loss = baseline_accuracy.over(Window.partitionBy()) - col("accuracy")
    accuracy_loss_df = accuracy_df.select(
        "predictor", accuracy_loss.alias("accuracy_loss")
    )

    scorer = forest.scorer
    importances = dict.fromkeys(predictors, 0.0)
    for (name, _), importance in zip(
        scorer.inputs.features, scorer.model.featureImportances.toArray()
    ):
        importances[name] += float(importance)
    sorted_importances = sorted(
        importances.items(), key=lambda item: (-item[1], item[0])
    )
    ranked_rows = [
        (name, rank, importance)
        for rank, (name, importance) in enumerate(sorted_importances, start=1)
    ]
    importance_df = create_local_df(
        df.sparkSession, ranked_rows, "predictor string, place int, importance double"
    )
    return importance_df.join(accuracy_loss_df, "predictor", "left").orderBy("place")
