"""Impute missing values in place with the median or mode of the training data."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.stage import NamedParam, PersistableStage
from tabwright.functions import sql
from tabwright.functions.values import column
from tabwright.operators.profile import value_counts
from tabwright.operators.quantiles import approx_quantiles, exact_quantiles


class MedianImputer(PersistableStage, Estimator):
    """Computes the median of each column's finite values."""

    inputCols = NamedParam("the numeric columns to fill", ())
    exact = NamedParam(
        "whether to find exact medians in two passes rather than close ones in one",
        True,
    )

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        quantile_fn = exact_quantiles if self.settings.exact else approx_quantiles
        medians = quantile_fn(dataset, self.settings.inputCols, [0.5])
        return MedianImputerModel(
            fills={name: median for name, (median,) in medians.items()}
        )


class MedianImputerModel(PersistableStage, Model):
    """Casts columns to double and replaces null, NaN and infinite values with the fitted median."""

    fills = NamedParam("each column's median; null if it had no values", {})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.expr(f"coalesce({sql.finite(name)}, {sql.double(fill_value)})")
                for name, fill_value in self.settings.fills.items()
            }
        )


class ModeImputer(PersistableStage, Estimator):
    """Computes each column's mode, breaking ties by ascending code point order.

    Values are counted with a group-by because Spark's ``mode`` holds all of them in a single task.
    """

    inputCols = NamedParam("the categorical columns to fill", ())

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        modes = dict.fromkeys(self.settings.inputCols)
        if modes:
            counts_df = value_counts(dataset, list(modes)).filter("value IS NOT NULL")
            modes.update(
                counts_df.groupBy("column_name")
                .agg(F.expr("min((-n_rows, value)).value"))
                .collect()
            )
        return ModeImputerModel(fills=modes)


class ModeImputerModel(PersistableStage, Model):
    """Replaces nulls with the fitted mode and leaves other values unchanged."""

    fills = NamedParam(
        "each column's most frequent value as text; null if it had no values", {}
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.coalesce(
                    column(name), F.lit(fill_value).cast(dataset.schema[name].dataType)
                )
                for name, fill_value in self.settings.fills.items()
            }
        )
