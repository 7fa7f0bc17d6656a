"""Base classes for the tree ensembles: shared params, training data preparation and output columns."""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabwright.features.stage import NamedParam, PersistableStage
from tabwright.functions.values import column, value_at
from tabwright.learners.blocks import Blocks
from tabwright.runtime import bounds
from tabwright.runtime.arrays import to_columns, to_lists
from tabwright.runtime.session import ship_package
from tabwright.runtime.storage import materialise


class Examples(NamedTuple):
    """A block of training data: an (n_features, n_rows) matrix, plus each row's class index and random seed."""

    columns: np.ndarray
    labels: np.ndarray
    seeds: np.ndarray
    # Bin indices of the feature values, for learners that use binning.
    codes: np.ndarray | None = None

    @staticmethod
    def joined(blocks: Iterable["Examples"]) -> "Examples":
        return Examples(
            *(
                None if arrays[0] is None else np.concatenate(arrays, axis=-1)
                for arrays in zip(*blocks)
            )
        )


@dataclass(frozen=True)
class TrainingSet:
    blocks: Blocks
    class_rows: np.ndarray
    width: int
    model_settings: dict


class Classifier(PersistableStage, Estimator):
    """Base estimator that trains on a vector or array of finite features. Labels may be numeric or strings."""

    featuresCol = NamedParam("the feature vector column", "features")
    labelCol = NamedParam("the label column; rows without a label are ignored", "label")
    keyCol = NamedParam(
        "a unique column that makes random draws independent of row order"
    )

    @contextmanager
    def _training_set(
        self, dataset: DataFrame, rows_per_task: int
    ) -> Iterator[TrainingSet]:
        settings = self.settings
        row_id = (
            column(settings.keyCol)
            if settings.keyCol
            else F.monotonically_increasing_id()
        )
        train_df = dataset.select(
            feature_array(dataset, settings.featuresCol).alias("features"),
            column(settings.labelCol).alias("label"),
            F.xxhash64(row_id).alias("seed"),
        ).dropna(subset="label")
        if not settings.keyCol:
            # Generated row IDs can change when a lost task is retried, so materialise them before any shuffle.
            train_df = materialise(train_df)
        stats_df = train_df.groupBy("label").agg(
            F.count("*"), F.max(F.size("features"))
        )
        class_stats = sorted(
            bounds.collect_bounded(
                stats_df, bounds.MAX_CLASSES, f"classes in {settings.labelCol}"
            )
        )
        if not class_stats:
            raise ValueError("There are no labelled rows to train on.")
        classes, class_counts, vector_sizes = map(list, zip(*class_stats))
        n_features = max(vector_sizes)

        def to_examples(table: pa.Table) -> Examples:
            features = to_columns(table["features"], n_features)
            if not np.isfinite(features).all():
                raise ValueError(
                    "Training features must be finite: fill or set aside other rows first."
                )
            labels = np.searchsorted(
                np.array(classes), table["label"].to_numpy()
            ).astype(np.int16)
            return Examples(features, labels, table["seed"].to_numpy().view(np.uint64))

        model_settings = {
            "featuresCol": settings.featuresCol,
            "classes": classes,
            "labelType": train_df.schema["label"].dataType.simpleString(),
            "width": n_features,
        }
        with Blocks.packed(
            train_df, sum(class_counts), to_examples, rows_per_task, n_features
        ) as blocks:
            yield TrainingSet(
                blocks, np.array(class_counts), n_features, model_settings
            )

    def _variants(
        self, param_maps: Sequence[dict], free: Sequence[str]
    ) -> list[tuple["Classifier", dict]]:
        """Group param maps that differ only in the ``free`` params so they can share passes over the data.

        Each group pairs an estimator holding the common params with its members' settings, keyed by param map index.
        """
        groups: dict[tuple, tuple[Classifier, dict[int, SimpleNamespace]]] = {}
        for index, overrides in enumerate(param_maps):
            estimator = self.copy(overrides)
            group_key = tuple(
                value
                for name, value in vars(estimator.settings).items()
                if name not in free
            )
            groups.setdefault(group_key, (estimator, {}))[1][index] = estimator.settings
        return list(groups.values())


class ClassifierModel(PersistableStage, Model):
    """Adds ``probability`` (a vector in class order) and ``prediction`` (the most probable label)."""

    featuresCol = NamedParam("the feature vector column", "features")
    classes = NamedParam("the labels in sorted order", ())
    labelType = NamedParam("the labels' SQL type", "double")
    width = NamedParam("the number of features", 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        probs = F.col("_shares")
        output_cols = {
            "probability": array_to_vector(probs),
            "prediction": self.likeliest(probs),
        }
        return self._with_shares(dataset).withColumns(output_cols).drop("_shares")

    def likeliest(self, probs: Column) -> Column:
        """Return the label with the highest probability, choosing the smallest label on ties."""
        best_index = F.array_position(probs, F.array_max(probs)).cast("int") - 1
        return value_at(self.settings.classes, best_index, self.settings.labelType)

    def _with_shares(self, dataset: DataFrame) -> DataFrame:
        """Add class probabilities as ``_shares``. Avoids a shuffle so it also works on streaming DataFrames."""
        scorer = dataset.sparkSession.sparkContext.broadcast(self._scorer())
        n_features = self.settings.width

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            return to_lists(scorer.value(to_columns(features, n_features)))

        # Marked nondeterministic only so that a downstream filter does not make Spark evaluate the UDF twice.
        probs = predict_proba.asNondeterministic()(
            feature_array(dataset, self.settings.featuresCol)
        )
        return dataset.withColumn("_shares", probs)

    @abstractmethod
    def _scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a picklable function mapping features (n_features, n_rows) to probabilities (n_rows, n_classes)."""


def feature_array(dataset: DataFrame, name: str) -> Column:
    if isinstance(dataset.schema[name].dataType, ArrayType):
        return column(name).cast("array<double>")
    return vector_to_array(column(name))
