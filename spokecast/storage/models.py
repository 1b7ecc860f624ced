"""Versioned model storage. Each version bundles the encoding, feature order and regressor."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from spokecast.ml.features import with_encoding
from spokecast.storage.commits import CommitLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedModel:
    name: str
    version: int
    pipeline: PipelineModel
    settings: Mapping[str, object]


class ModelStore:
    """A model store with a single serving model. Partially saved models are never served.

    The path may also point to an externally saved `PipelineModel` folder. That model is read-only
    and is served as version 0 under the name "external", with an encoder stage prepended if it
    has none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def publish(self, name: str, pipeline: PipelineModel, **settings: object) -> None:
        """Save a fitted pipeline and promote it to serving once the write completes."""
        if self._is_external():
            raise FileExistsError(
                f"{self._log.folder.path} holds a model that was saved elsewhere"
            )
        state = self._log.current()
        subfolder = self._log.new_subfolder(state)
        pipeline.save(self._log.folder.path_of(subfolder))
        self._log.commit(state, {"serving": subfolder}, name=name, settings=settings)
        log.info(
            "version %d at %s is a %s model",
            state.version + 1,
            self._log.folder.path,
            name,
        )

    def serving_version(self) -> int:
        """Return the latest published version, or 0 if none. Cheap enough to call per batch."""
        return self._log.current().version

    def load(self) -> SavedModel:
        """Load the serving model. It needs no training data and does no fitting when scoring."""
        state = self._log.current()
        if self._is_external():
            return SavedModel(
                "external", 0, with_encoding(self._spark, self._read("")), {}
            )
        if not state.version:
            raise FileNotFoundError(
                f"no model has been published to {self._log.folder.path}"
            )
        pipeline = self._read(state.parts["serving"])
        return SavedModel(
            state.notes["name"], state.version, pipeline, state.notes["settings"]
        )

    def _is_external(self) -> bool:
        return self._log.folder.has("metadata")

    def _read(self, subfolder: str) -> PipelineModel:
        return (
            PipelineModel.read()
            .session(self._spark)
            .load(self._log.folder.path_of(subfolder))
        )
