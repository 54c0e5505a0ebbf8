"""Batch functions with expensive set-up, and per-model hooks.

``map_batches`` runs a factory once per Python worker task, then feeds it
pandas batches of at most ``batch_size`` rows; this is how models or detectors
are loaded once and reused. ``ModelSpec`` bundles a model's preprocessing,
prediction and postprocessing so scoring code is independent of the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import ship_package


def map_batches(df: DataFrame, factory: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                schema: T.StructType | str, batch_size: int = 16) -> DataFrame:
    """Apply ``factory()`` (built once per task) to batches of ``batch_size`` rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                yield fn(pdf.iloc[start:start + batch_size])
    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class ModelSpec:
    """A served model: turn request rows into inputs, inputs into outputs,
    outputs into results. Each hook takes and returns a DataFrame."""
    name: str
    preprocess: Callable[[DataFrame], DataFrame]
    predict: Callable[[DataFrame], DataFrame]
    postprocess: Callable[[DataFrame], DataFrame]

    def apply(self, requests: DataFrame) -> DataFrame:
        return requests.transform(self.preprocess).transform(self.predict).transform(self.postprocess)


@dataclass(frozen=True)
class Architecture:
    """A trainable architecture: its registry name and the trainer to call."""
    name: str
    trainer: Callable[[DataFrame], DataFrame]


_ARCHITECTURES: dict[str, Architecture] = {}


def register_architecture(name: str, trainer: Callable[[DataFrame], DataFrame]) -> Architecture:
    arch = Architecture(name, trainer)
    _ARCHITECTURES[name] = arch
    return arch


def architecture(name: str) -> Architecture | None:
    return _ARCHITECTURES.get(name)


def registered_architectures() -> list[str]:
    """Names with a registered trainer, sorted."""
    import importlib
    # The training module registers the built-in trainers when it is loaded.
    importlib.import_module("tessera.operators.training")
    return sorted(_ARCHITECTURES)
