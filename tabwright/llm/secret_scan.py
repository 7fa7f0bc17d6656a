"""Find and redact credentials. High-recall patterns generate candidates, and a random forest filters out false positives.

The forest is trained with MLlib and then exported to NumPy arrays, so that detection, classification
and redaction run in a single pass over the documents, with no shuffle.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.secret_features import DICTIONARY, find_candidate_spans, features
from tabwright.llm.support.frames import configure_executors, text_or_empty
from tabwright.runtime import storage

REDACTION_PLACEHOLDER = "[SECRET]"

_SCAN_SCHEMA = "n_candidates long, findings array<struct<start: long, end: long, probability: double>>, redacted string"
_FINDING_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_CANDIDATES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as parallel node arrays. A leaf is its own child, and ``share`` is its fraction of secrets."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray
    dictionary: tuple[str, ...]

    def scan(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        text_col: str = "text",
        path: str | None = None,
        output_col: str = "secrets",
    ) -> DataFrame:
        """Add a struct column with ``n_candidates``, the ``findings`` at or above ``threshold``, and the ``redacted`` text.

        A finding has ``start``, ``end`` (0-based code point offsets) and ``probability``. ``redacted``
        replaces each finding with ``REDACTION_PLACEHOLDER``, and is null if there are none. Null texts and
        paths are treated as empty. Rows are processed independently, so duplicate rows and empty tables
        are supported. Existing columns are preserved, except ``output_col``, which is overwritten.
        """
        configure_executors(docs.sparkSession)

        @F.arrow_udf(_SCAN_SCHEMA)
        def scan_texts(texts: pa.Array, paths: pa.Array) -> pa.Array:
            return self._scan_batch(texts.to_pylist(), paths.to_pylist(), threshold)

        return docs.withColumn(
            output_col,
            scan_texts(
                text_or_empty(text_col), text_or_empty(path) if path else F.lit("")
            ),
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability that each row is a secret by averaging its leaf probabilities across all trees."""
        node = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[node] != node).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[node], axis=1)
                <= self.threshold[node]
            )
            node = np.where(goes_left, self.left[node], self.right[node])
        return self.share[node].mean(axis=1)

    def _scan_batch(
        self, texts: list[str], paths: list[str], threshold: float
    ) -> pa.StructArray:
        n_candidates = np.zeros(len(texts), np.int64)
        findings = [[] for _ in texts]
        spans = (
            (row, start, end)
            for row, text in enumerate(texts)
            for start, end in find_candidate_spans(text)
        )
        for batch in itertools.batched(spans, _CANDIDATES_PER_BATCH):
            feature_rows = [
                features(texts[row], start, end, paths[row], self.dictionary)
                for row, start, end in batch
            ]
            probabilities = self.probabilities(
                np.array(
                    [list(feature_row.values()) for feature_row in feature_rows], float
                )
            )
            for (row, start, end), probability in zip(batch, probabilities.tolist()):
                n_candidates[row] += 1
                if probability >= threshold:
                    findings[row].append((start, end, probability))
        redacted = [
            _redact_text(text, doc_findings) if doc_findings else None
            for text, doc_findings in zip(texts, findings)
        ]
        fields = [
            n_candidates,
            pa.array(findings, pa.list_(_FINDING_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_candidates", "findings", "redacted"]
        )


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 40,
    max_depth: int = 12,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on all labelled ``findings``: ``text``, ``path``, ``start``, ``end``, ``is_secret``.

    Spans are 0-based code point offsets. Rows without a label, or whose span is null, empty or out of
    bounds, are ignored; raises ``ValueError`` if no rows remain. A null path is treated as empty.
    The forest has fewer than ``n_trees * 2 ** (max_depth + 1)`` nodes.
    """
    spark, dictionary = findings.sparkSession, tuple(dictionary)
    configure_executors(spark)
    valid_df = findings.select(
        text_or_empty("text").alias("text"),
        "start",
        "end",
        text_or_empty("path").alias("path"),
        F.col("is_secret").cast("double").alias("label"),
    ).filter("label IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)")
    if valid_df.isEmpty():
        raise ValueError("There is no labelled finding to train on.")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_rows = [
                features(**row, dictionary=dictionary)
                for row in batch.drop_columns("label").to_pylist()
            ]
            vectors = pa.array(
                [
                    list(map(float, feature_row.values()))
                    for feature_row in feature_rows
                ],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({"features": vectors, "label": batch["label"]})

    training_df = storage.materialise(
        valid_df.mapInArrow(extract_features, "features array<double>, label double")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return _extract_forest_arrays(
        spark,
        classifier.fit(training_df.withColumn("features", array_to_vector("features"))),
        dictionary,
    )


def _extract_forest_arrays(
    spark: SparkSession, model: RandomForestClassificationModel, dictionary: tuple
) -> SecretForest:
    """Save the model and read its nodes back as arrays, since MLlib only exposes them to Python in the saved table."""
    folder = storage.unique_folder_path(spark, "secret-forest")
    model.save(folder)
    model_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        "if(leftChild < 0, id, leftChild)",
        "if(leftChild < 0, id, rightChild)",
        "coalesce(try_divide(get(impurityStats, 1), impurityStats[0] + get(impurityStats, 1)), 0D)",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_id, node_id, feature, threshold, left, right, probability = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return SecretForest(
        roots,
        feature,
        threshold,
        roots[tree_id] + left,
        roots[tree_id] + right,
        probability,
        dictionary,
    )


def _redact_text(text: str, findings: list[tuple[int, int, float]]) -> str:
    boundaries = [
        0,
        *(offset for start, end, _ in findings for offset in (start, end)),
        len(text),
    ]
    return REDACTION_PLACEHOLDER.join(
        text[start:end] for start, end in itertools.batched(boundaries, 2)
    )
