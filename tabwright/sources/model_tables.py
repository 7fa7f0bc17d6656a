"""Load models exported as plain tables into the same bundle format that training produces.

``saved_features`` lists each model's features with their role, scaling and imputation value.
``saved_forest`` has one row per node, where node ``k`` of a tree is the parent of ``2k`` and ``2k + 1``.
``saved_weights`` has one row per logistic regression weight.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import ModelNotFoundError, SizeLimitError
from tabwright.features.encoding import FeatureEncoderModel
from tabwright.features.scaling import StandardiserModel
from tabwright.functions.values import map_lookup, index_of
from tabwright.learners.forest import ForestModel
from tabwright.learners.logistic_model import (
    INTERCEPT,
    Head,
    LogisticModel,
    NumericTerm,
)
from tabwright.learners.nodes import (
    CROWN,
    NO_BATCH,
    TREE_CHUNK_SCHEMA,
    Nodes,
    TreeChunk,
)
from tabwright.operators.requests import CATEGORICAL
from tabwright.operators.routing import LEAF
from tabwright.operators.selection import feature_importances
from tabwright.runtime import bounds, storage
from tabwright.sources.bundles import Bundle
from tabwright.sources.tables import table_path

MAX_EXPORTED_NODES = 10_000_000

_SCHEMAS = {
    "saved_features": "model_name string, feature_no int, feature string, feature_role string,"
    " center double, spread double, fill_number double, fill_text string",
    "saved_forest": "tree_no int, node_no int, feature string, threshold double, negatives int, positives int",
    "saved_weights": "model_name string, class_label string, feature string, category string, weight double",
}


def load_exported_forest(
    spark: SparkSession, export_dir: str, model_name: str
) -> Bundle:
    """Load the exported binary classification forest and its feature scaling as a bundle."""
    features = _load_features(spark, export_dir, [model_name])[model_name]
    feature_names = [row.feature for row in features]
    node_table = (
        _read_model_table(spark, export_dir, "saved_forest")
        .withColumn("feature", index_of(F.col("feature"), feature_names))
        .limit(MAX_EXPORTED_NODES + 1)
        .toArrow()
    )
    if len(node_table) > MAX_EXPORTED_NODES:
        raise SizeLimitError(
            f"A forest of over {MAX_EXPORTED_NODES} nodes must be saved as a bundle."
        )
    if not len(node_table):
        raise ModelNotFoundError(table_path(export_dir, "saved_forest"))
    node_table = node_table.take(
        pc.sort_indices(
            node_table, [("tree_no", "ascending"), ("node_no", "ascending")]
        )
    )
    forest_chunk = _link_tree_nodes(
        *(values.to_numpy() for values in node_table.columns)
    )
    stages = [
        StandardiserModel(
            centers={row.feature: row.center for row in features},
            spreads={row.feature: row.spread for row in features},
        ),
        FeatureEncoderModel(numericCols=feature_names, width=len(feature_names)),
        ForestModel(
            classes=[0, 1],
            labelType="int",
            width=len(feature_names),
            numTrees=len(forest_chunk.roots),
            numNodes=len(node_table),
            classWeights=[1.0, 1.0],
            pieces=bounds.local_table(
                spark, [list(forest_chunk.as_row().values())], TREE_CHUNK_SCHEMA
            ),
        ),
    ]
    roles = {row.feature: row.feature_role for row in features}
    return Bundle(PipelineModel(stages), {"model_name": model_name, "roles": roles})


def load_exported_roles(
    spark: SparkSession, export_dir: str, model_name: str
) -> dict[str, str]:
    """Return the role of each of the model's features, in input order."""
    return {
        row.feature: row.feature_role
        for row in _load_features(spark, export_dir, [model_name])[model_name]
    }


def compute_exported_importances(
    spark: SparkSession, export_dir: str, model_name: str
) -> DataFrame:
    """Rank the exported forest's features by importance, computed directly from its node table."""
    feature_names = list(load_exported_roles(spark, export_dir, model_name))
    # Add each node's weighted impurity (mass) to its split and subtract it from its parent's to get gains in one groupBy.
    gains_df = (
        _read_model_table(spark, export_dir, "saved_forest")
        .withColumn(
            "mass",
            F.expr("double(negatives) * positives / (double(negatives) + positives)"),
        )
        .selectExpr(
            "tree_no",
            "stack(2, node_no, feature, mass, shiftright(node_no, 1), '', -mass) AS (node_no, feature, mass)",
        )
        .groupBy("tree_no", "node_no")
        .agg(
            F.max("feature").alias("feature"),
            F.expr("if(abs(sum(mass)) < 1e-12 * max(mass), 0D, sum(mass))").alias(
                "gain"
            ),
        )
        .filter("feature != ''")
    )
    return feature_importances(gains_df, feature_names)


def load_exported_logistic(
    spark: SparkSession, export_dir: str, targets: Sequence[str]
) -> Bundle:
    """Load the exported one-vs-rest models for ``targets`` as a single multi-target model."""
    features = _load_features(spark, export_dir, targets)
    roles = {
        row.feature: row.feature_role for rows in features.values() for row in rows
    }
    weights_df = _read_model_table(spark, export_dir, "saved_weights").filter(
        F.col("model_name").isin(list(targets))
    )
    is_categorical = F.col("feature").isin(
        [name for name, role in roles.items() if role == CATEGORICAL]
    )
    numeric_rows = bounds.collect_bounded(
        weights_df.filter(~is_categorical), bounds.MAX_REPORT_ROWS, "numeric weights"
    )
    heads = [
        _build_head(
            target,
            features[target],
            [row for row in numeric_rows if row.model_name == target],
        )
        for target in targets
    ]
    if not all(head.classes for head in heads):
        raise ModelNotFoundError(table_path(export_dir, "saved_weights"))

    class_no = F.coalesce(
        *[
            F.when(
                F.col("model_name") == head.target,
                index_of(F.col("class_label"), head.classes),
            )
            for head in heads
        ]
    )
    class_counts = {head.target: len(head.classes) for head in heads}
    class_sums_expr = ", ".join(
        f"sum(if(class_no = {k}, weight, 0D))"
        for k in range(max(class_counts.values()))
    )
    category_weights_df = (
        weights_df.filter(is_categorical)
        .withColumn("class_no", class_no)
        .groupBy(F.col("model_name").alias("target"), "feature", "category")
        .agg(F.expr(f"array({class_sums_expr})").alias("weights"))
        .withColumn(
            "weights",
            F.slice("weights", 1, map_lookup(F.col("target"), class_counts, "int")),
        )
    )
    return Bundle(
        PipelineModel([LogisticModel.of(heads, category_weights_df)]), {"roles": roles}
    )


def _read_model_table(
    spark: SparkSession, export_dir: str, table_name: str
) -> DataFrame:
    if not storage.exists(spark, table_path(export_dir, table_name)):
        raise ModelNotFoundError(export_dir)
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        table_path(export_dir, table_name)
    )


def _load_features(
    spark: SparkSession, export_dir: str, model_names: Sequence[str]
) -> dict[str, list[Row]]:
    """Return each model's feature rows in input order."""
    features_df = _read_model_table(spark, export_dir, "saved_features").filter(
        F.col("model_name").isin(list(model_names))
    )
    rows = sorted(
        bounds.collect_bounded(features_df, bounds.MAX_REPORT_ROWS, "features"),
        key=lambda row: row.feature_no,
    )
    features = {
        model_name: [row for row in rows if row.model_name == model_name]
        for model_name in model_names
    }
    if not all(features.values()):
        raise ModelNotFoundError(table_path(export_dir, "saved_features"))
    return features


def _link_tree_nodes(
    tree_no: np.ndarray,
    node_no: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    negatives: np.ndarray,
    positives: np.ndarray,
) -> TreeChunk:
    """Link nodes to their children. Input must be sorted by tree and node number so that siblings are adjacent."""
    tree_index = np.unique(tree_no, return_inverse=True)[1]
    node_key = tree_index << 33 | node_no
    left_child = np.where(
        feature == LEAF, NO_BATCH, np.searchsorted(node_key, node_key + node_no)
    )
    counts = np.column_stack([negatives, positives]).astype(np.int64)
    nodes = Nodes(
        tree_index,
        np.log2(node_no).astype(int),
        feature,
        threshold,
        left_child,
        counts.sum(axis=1),
        counts,
    )
    return TreeChunk(0, CROWN, np.flatnonzero(node_no == 1), nodes)


def _build_head(target: str, features: list[Row], weight_rows: list[Row]) -> Head:
    weights = {(row.feature, row.class_label): row.weight for row in weight_rows}
    classes = sorted({row.class_label for row in weight_rows})
    return Head(
        target=target,
        classes=classes,
        label_type="string",
        intercepts=[weights[INTERCEPT, label] for label in classes],
        numeric={
            row.feature: NumericTerm(
                row.fill_number,
                row.center,
                row.spread,
                [weights[row.feature, c] for c in classes],
            )
            for row in features
            if row.feature_role != CATEGORICAL
        },
        category_fills={
            row.feature: row.fill_text
            for row in features
            if row.feature_role == CATEGORICAL
        },
    )
