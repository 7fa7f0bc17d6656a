"""Base classes for this library's Spark ML stages, with declarative params and pickle-free persistence."""

import json
import time
from collections.abc import Iterable
from types import SimpleNamespace

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from tabwright.runtime import storage


class NamedParam(Param):
    """A ``Param`` that takes its name from the class attribute and stores its default value."""

    def __init__(self, doc: str, default: object = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class PersistableStage(Params, MLReadable, MLWritable):
    """A stage configured with keyword arguments that can be saved in a ``Pipeline`` or ``PipelineModel``.

    Params are stored as JSON. State that grows with the data is held in the DataFrame
    attributes listed in ``tables`` and stored as Parquet.
    """

    tables: Iterable[str] = ()

    def __init__(self, **values):
        super().__init__()
        for name in self.tables:
            setattr(self, name, values.pop(name, None))
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**values)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every param, by name."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        table_names = [
            name for name in stage.tables if getattr(stage, name) is not None
        ]
        for name in table_names:
            getattr(stage, name).write.parquet(f"{path}/{name}")
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": vars(stage.settings),
            "defaultParamMap": {},
            "tables": table_names,
        }
        storage.write_file(
            self.sparkSession, f"{path}/metadata/part-00000", json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[PersistableStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> PersistableStage:
        metadata = json.loads(
            storage.read_text(self.sparkSession, f"{path}/metadata/part-00000")
        )
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self.stage_class(**metadata["paramMap"], **tables)._resetUid(
            metadata["uid"]
        )
