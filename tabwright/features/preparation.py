"""Feature column roles and the preprocessing pipeline built from them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from tabwright.features.encoding import FeatureEncoder
from tabwright.features.imputers import MedianImputer, ModeImputer
from tabwright.features.scaling import Standardiser
from tabwright.features.stage import NamedParam, PersistableStage
from tabwright.runtime.threads import parallel_map


@dataclass(frozen=True)
class FeatureRoles:
    """Feature columns grouped by type. ``flags`` are numeric 0/1 columns that are not scaled."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    flags: Collection[str] = ()

    @classmethod
    def from_types(
        cls, schema: StructType, ignore: Collection[str] = ()
    ) -> "FeatureRoles":
        """Infer roles from the schema. All non-numeric columns, including booleans, are categorical."""
        fields = [field for field in schema if field.name not in ignore]
        numeric = tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric, tuple(field.name for field in fields if field.name not in numeric)
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def continuous(self) -> list[str]:
        return [name for name in self.numeric if name not in self.flags]


class Preprocessor(PersistableStage, Estimator):
    """Standardises numeric columns, one-hot encodes categorical columns and assembles a feature vector.

    The fitted pipeline contains the numeric stages followed by the categorical stages.
    """

    numericCols = NamedParam("the numeric feature columns", ())
    categoricalCols = NamedParam("the categorical feature columns", ())
    flagCols = NamedParam("the numeric columns that keep their 0/1 scale", ())
    fill = NamedParam(
        "whether missing numbers first take the median, and categories the mode", False
    )
    outputCol = NamedParam(
        "the vector column to add; null for only the slot columns", "features"
    )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        settings = self.settings
        roles = FeatureRoles(
            settings.numericCols, settings.categoricalCols, settings.flagCols
        )
        numeric_stages = [Standardiser(inputCols=roles.continuous)]
        # After imputation, nulls remain only in all-null columns, so null is not encoded as a category.
        col_params = {
            "numericCols": roles.numeric,
            "categoricalCols": roles.categorical,
            "outputCol": settings.outputCol,
        }
        categorical_stages = [FeatureEncoder(**col_params, nullSlot=not settings.fill)]
        if settings.fill:
            numeric_stages.insert(0, MedianImputer(inputCols=roles.numeric))
            categorical_stages.insert(0, ModeImputer(inputCols=roles.categorical))
        # The two pipelines read different columns, so they can be fitted in parallel.
        pipelines = [
            Pipeline(stages=numeric_stages),
            Pipeline(stages=categorical_stages),
        ]
        models = parallel_map(
            dataset.sparkSession, lambda pipeline: pipeline.fit(dataset), pipelines
        )
        return PipelineModel([stage for model in models for stage in model.stages])


def build_preprocessor(roles: FeatureRoles, **settings) -> Preprocessor:
    """Build a ``Preprocessor`` for the columns in ``roles``."""
    return Preprocessor(
        numericCols=roles.numeric,
        categoricalCols=roles.categorical,
        flagCols=roles.flags,
        **settings
    )
