"""Versioned storage for trained models in the warehouse folder."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel

from annalake.sources.folders import RecordLog
from annalake.sources.tables import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version. Earlier versions are retained, and an incomplete save is never loaded."""
    model_dir = f"_models/{name}/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root.url}/{model_dir}")
    versions = _version_log(warehouse, name)
    versions.put(len(versions) + 1, {"folder": model_dir})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    version = _version_log(warehouse, name).latest()
    if version is None:
        raise LookupError(
            f"no model called {name} has been saved in {warehouse.root.url}"
        )
    return PipelineModel.load(f"{warehouse.root.url}/{version['folder']}")


def _version_log(warehouse: Warehouse, name: str) -> RecordLog:
    return RecordLog(warehouse.root, f"_models/{name}/_versions")
