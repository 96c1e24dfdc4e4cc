"""Save and load trained models by name."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from hoopledger.models.boosting import BoostedModel
from hoopledger.models.linear import LinearModel
from hoopledger.sources import files

Model = LinearModel | BoostedModel


@dataclass(frozen=True)
class ModelStore:
    """Persists each model in its own directory under ``root``, as JSON metadata plus any trees in MLlib's format."""

    spark: SparkSession
    root: str

    def __contains__(self, name: str) -> bool:
        return files.read_text_or_empty(self.spark, self._description(name)).endswith(
            "}"
        )

    def save(self, name: str, model: Model) -> None:
        """Save or overwrite a model. Metadata is written last, so a partially written model is treated as missing."""
        files.write_note(self.spark, self._description(name), "")
        metadata = dict(vars(model))
        if metadata.get("ensemble"):
            metadata["ensemble"] = "trees"
            model.ensemble.write().overwrite().save(
                f"{self.root}/{name}/{metadata['ensemble']}"
            )
        files.write_note(self.spark, self._description(name), json.dumps(metadata))

    def load(self, name: str) -> Model:
        if name not in self:
            raise KeyError(f"No model named {name!r} in {self.root}.")
        metadata = json.loads(
            files.read_text_or_empty(self.spark, self._description(name))
        )
        if "weights" in metadata:
            return LinearModel(**metadata)
        if metadata["ensemble"]:
            metadata["ensemble"] = GBTRegressionModel.load(
                f"{self.root}/{name}/{metadata['ensemble']}"
            )
        return BoostedModel(**metadata)

    def _description(self, name: str) -> str:
        return f"{self.root}/{name}/model.json"
