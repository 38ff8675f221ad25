"""Saving and loading the fitted sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save ``model`` at ``path``.

    An existing model there is an error unless ``overwrite`` is set; callers set it only
    for paths they created themselves in the same run.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
