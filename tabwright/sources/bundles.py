"""Save and load model bundles: the fitted pipeline and metadata needed for scoring.

A bundle is a directory containing ``bundle.json`` and one subdirectory per stage in Spark ML
format. Nothing is pickled.
"""

import json
import pkgutil
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from tabwright.errors import ModelNotFoundError
from tabwright.runtime import storage
from tabwright.runtime.threads import parallel_map

_MANIFEST = "bundle.json"


@dataclass(frozen=True)
class Bundle:
    """A fitted pipeline with JSON metadata in ``details``, such as its name, features, settings and metrics."""

    model: PipelineModel
    details: dict


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Save ``bundle`` to ``path``, replacing any existing bundle only after the write completes."""
    stages = {
        f"{index}_{type(stage).__name__}": stage
        for index, stage in enumerate(bundle.model.stages)
    }
    class_names = {
        subdir: f"{type(stage).__module__}:{type(stage).__qualname__}"
        for subdir, stage in stages.items()
    }
    manifest = json.dumps(
        {"stages": class_names, "details": bundle.details}, indent=2, default=str
    )
    with storage.replacing(spark, path) as staging_path:
        parallel_map(
            spark,
            lambda subdir: stages[subdir].save(f"{staging_path}/{subdir}"),
            stages,
        )
        storage.write_file(spark, f"{staging_path}/{_MANIFEST}", manifest)


def is_bundle(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/{_MANIFEST}")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    if not is_bundle(spark, path):
        raise ModelNotFoundError(path)
    manifest = json.loads(storage.read_text(spark, f"{path}/{_MANIFEST}"))

    def load_stage(subdir: str) -> Transformer:
        return pkgutil.resolve_name(manifest["stages"][subdir]).load(f"{path}/{subdir}")

    return Bundle(
        PipelineModel(parallel_map(spark, load_stage, manifest["stages"])),
        manifest["details"],
    )
