"""Standardise numeric columns in place."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.stage import NamedParam, PersistableStage
from tabwright.functions import sql
from tabwright.runtime.bounds import local_table


class Standardiser(PersistableStage, Estimator):
    """Computes the mean and population standard deviation of each column's finite values.

    Spark's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values.
    """

    inputCols = NamedParam("the columns to standardise", ())

    def _fit(self, dataset: DataFrame) -> "StandardiserModel":
        input_cols = self.settings.inputCols
        # Detect constant columns with min = max, since floating-point error can make their stddev nonzero.
        agg_exprs = [
            F.expr(
                f"if(min({x}) = max({x}), array(min({x}), 1D), array(avg({x}), stddev_pop({x})))"
            )
            for x in map(sql.finite, input_cols)
        ]
        stats = (
            dict(zip(input_cols, dataset.agg(*agg_exprs).first())) if input_cols else {}
        )
        return StandardiserModel(
            centers={name: mean for name, (mean, _) in stats.items()},
            spreads={name: stddev for name, (_, stddev) in stats.items()},
        )


class StandardiserModel(PersistableStage, Model):
    """Scales each value to ``(value - mean) / stddev``. Non-finite values become null."""

    centers = NamedParam("each column's mean; null if it had no values", {})
    spreads = NamedParam(
        "each column's standard deviation, or 1 if it was constant", {}
    )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted mean and standard deviation, one row per column."""
        rows = [
            (name, mean, self.settings.spreads[name])
            for name, mean in self.settings.centers.items()
        ]
        return local_table(
            spark, rows, "column_name string, mean double, deviation double"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.settings.centers
        stddevs = self.settings.spreads
        return dataset.withColumns(
            {
                name: F.expr(
                    f"({sql.finite(name)} - {sql.double(mean)}) / {sql.double(stddevs[name])}"
                )
                for name, mean in means.items()
            }
        )
