"""One-hot encoding and feature vector assembly for categorical columns of any cardinality."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.stage import NamedParam, PersistableStage
from tabwright.functions import sql
from tabwright.functions.values import column, map_lookup
from tabwright.operators.joins import lookup_join
from tabwright.operators.profile import value_counts
from tabwright.operators.ranking import numbered
from tabwright.runtime import bounds
from tabwright.runtime.arrays import to_matrix
from tabwright.runtime.session import ship_package
from tabwright.runtime.storage import materialise

# Vectors with more slots than this are sparse.
DENSE_SLOTS = 48


def slot_column(feature: str) -> str:
    return f"{feature}_slot"


class FeatureEncoder(PersistableStage, Estimator):
    """Assigns a vector index (slot) to each numeric column, then to each category seen in training.

    Each column's categories are sorted by code point, nulls last, and no category is dropped. Unlike
    ``StringIndexer``, which collects its labels to the driver, this keeps the vocabulary in a DataFrame.
    """

    numericCols = NamedParam("the columns that take the first slots as they are", ())
    categoricalCols = NamedParam("the columns to one-hot encode", ())
    outputCol = NamedParam(
        "the vector column to add; null for only the slot columns", "features"
    )
    nullSlot = NamedParam("whether null is a category too", True)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        numeric = self.settings.numericCols
        categorical = self.settings.categoricalCols
        col_params = {
            "numericCols": numeric,
            "categoricalCols": categorical,
            "outputCol": self.settings.outputCol,
        }
        if not categorical:
            return FeatureEncoderModel(**col_params, width=len(numeric))
        vocab_df = value_counts(dataset, categorical).selectExpr(
            "column_name AS feature", "value AS category"
        )
        vocab_df = materialise(
            vocab_df if self.settings.nullSlot else vocab_df.dropna()
        )
        vocab_sizes = dict.fromkeys(categorical, 0)
        vocab_bytes = dict.fromkeys(categorical, 0)
        stats_df = vocab_df.groupBy("feature").agg(
            F.count("*"), F.sum(bounds.row_bytes(vocab_df.schema))
        )
        for feature, cardinality, size_in_bytes in stats_df.collect():
            vocab_sizes[feature], vocab_bytes[feature] = cardinality, size_in_bytes

        *offsets, width = itertools.accumulate(
            vocab_sizes.values(), initial=len(numeric)
        )
        ranked_df = numbered(
            vocab_df,
            ["feature"],
            [F.asc_nulls_last("category")],
            "slot",
            0,
            max(vocab_sizes.values()),
        )
        slot = F.col("slot") + map_lookup(
            F.col("feature"), dict(zip(categorical, offsets)), "bigint"
        )
        return FeatureEncoderModel(
            **col_params,
            width=width,
            vocabularyBytes=vocab_bytes,
            vocabulary=materialise(ranked_df.withColumn("slot", slot.cast("int"))),
        )


class FeatureEncoderModel(PersistableStage, Model):
    """Adds the ``<column>_slot`` index columns (null for unseen categories) and the assembled feature vector."""

    numericCols = NamedParam("the columns that take the first slots as they are", ())
    categoricalCols = NamedParam("the one-hot encoded columns", ())
    outputCol = NamedParam(
        "the vector column to add; null for only the slot columns", "features"
    )
    width = NamedParam("the number of slots", 0)
    vocabularyBytes = NamedParam("the measured size of each column's vocabulary", {})
    tables = ("vocabulary",)

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature`` and ``category`` for each ``slot``."""
        numeric_rows = [
            (name, None, slot) for slot, name in enumerate(self.settings.numericCols)
        ]
        numeric_df = bounds.local_table(
            spark, numeric_rows, "feature string, category string, slot int"
        )
        return (
            numeric_df
            if self.vocabulary is None
            else numeric_df.unionByName(self.vocabulary)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings, encoded_df = self.settings, dataset
        for name in settings.categoricalCols:
            category = column(name).cast("string").alias("_category")
            lookup_df = self.vocabulary.filter(F.col("feature") == name).select(
                F.col("category").alias("_category"),
                F.col("slot").alias(slot_column(name)),
            )
            encoded_df = lookup_join(
                encoded_df.select("*", category),
                lookup_df,
                "_category",
                settings.vocabularyBytes[name],
                keys=dataset.select(category),
            ).drop("_category")
        if not settings.outputCol:
            return encoded_df
        return encoded_df.withColumn(
            settings.outputCol, self._vector(dataset.sparkSession)
        )

    def _vector(self, spark: SparkSession) -> Column:
        settings = self.settings
        numeric_exprs = [
            f"coalesce(double({sql.quote_identifier(name)}), double('NaN'))"
            for name in settings.numericCols
        ]
        slots = [
            sql.quote_identifier(slot_column(name)) for name in settings.categoricalCols
        ]
        if settings.width <= DENSE_SLOTS:
            one_hot_exprs = [
                f"if({i} IN ({', '.join(slots)}), 1D, 0D)"
                for i in range(len(numeric_exprs), settings.width)
            ]
            return array_to_vector(
                F.expr(f"array({', '.join(numeric_exprs + one_hot_exprs)})")
            )

        ship_package(spark)
        n_numeric = len(numeric_exprs)
        width = settings.width

        # Spark SQL has no sparse vector constructor, so build the VectorUDT struct in Arrow.
        @F.arrow_udf(VectorUDT())
        def to_sparse_vector(numeric: pa.Array, *slots: pa.Array) -> pa.Array:
            n_rows = len(numeric)
            indices = np.column_stack(
                [
                    np.tile(np.arange(n_numeric), (n_rows, 1)),
                    *(s.fill_null(-1) for s in slots),
                ]
            )
            values = np.hstack(
                [to_matrix(numeric, n_numeric), np.ones((n_rows, len(slots)))]
            )
            is_set = indices >= 0
            offsets = np.append(0, is_set.sum(axis=1).cumsum()).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, a[is_set])
                for a in (indices.astype(np.int32), values)
            ]
            fields = [
                np.zeros(n_rows, dtype=np.int8),
                np.full(n_rows, width, dtype=np.int32),
                *list_arrays,
            ]
            return pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )

        return to_sparse_vector(
            F.expr(f"cast(array({', '.join(numeric_exprs)}) AS array<double>)"),
            *map(F.expr, slots),
        )
