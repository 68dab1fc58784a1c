"""Serialize trained trees in MLlib's saved model format so that MLlib can load them for scoring."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import SparkSession

from casewright.models.growing import Branch
from casewright.sources.files import FileSystemClient
from casewright.sources.tables import create_local_df

_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
_TREES_SCHEMA = "_1 int, _2 string, _3 double"


def write_trees(
    spark: SparkSession,
    folder: str,
    roots: Sequence[Branch],
    thresholds: Sequence[Sequence[float]],
    estimator: DecisionTreeClassifier | RandomForestClassifier,
) -> None:
    """Write a model with the parameters of ``estimator`` and splits on the original feature scale."""

    def build_metadata(model_type: str, params: dict) -> dict:
        return {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": len(thresholds),
            "numClasses": len(roots[0].counts),
            "numTrees": len(roots),
        }

    is_forest = isinstance(estimator, RandomForestClassifier)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = build_metadata("RandomForest" if is_forest else "DecisionTree", params)
    FileSystemClient(spark, folder).write_json(
        f"{folder}/metadata/part-00000", metadata
    )
    node_records = [
        (tree_id, record)
        for tree_id, root in enumerate(roots)
        for record in _iter_node_records(root, thresholds, estimator.getImpurity())
    ]
    nodes_df = create_local_df(spark, node_records, _NODES_SCHEMA)
    (nodes_df if is_forest else nodes_df.select("nodeData.*")).write.parquet(
        f"{folder}/data"
    )
    if is_forest:
        tree_metadata = json.dumps(build_metadata("DecisionTree", {}))
        tree_records = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(roots))]
        create_local_df(spark, tree_records, _TREES_SCHEMA).write.parquet(
            f"{folder}/treesMetadata"
        )


def _iter_node_records(
    root: Branch, thresholds: Sequence[Sequence[float]], impurity_metric: str
) -> Iterator[tuple]:
    for node_id, (node, left_child_id) in enumerate(root.numbered()):
        total = sum(node.counts)
        class_probs = np.array([count / total for count in node.counts if count])
        impurity = float(
            class_probs
            @ (1 - class_probs if impurity_metric == "gini" else -np.log2(class_probs))
        )
        common_fields = (
            node_id,
            float(node.majority),
            impurity,
            list(map(float, node.counts)),
            total,
        )
        if left_child_id:
            split = node.feature, [thresholds[node.feature][node.bin]], -1
            yield *common_fields, node.gain, left_child_id, left_child_id + 1, split
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
