"""Base classes for all preprocessing steps and learners.

Stages are Spark ML estimators and transformers written as dataclasses. Their fields hold the parameters or the
fitted state, and are serialized by `save` and restored by `load`.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from abc import abstractmethod
from collections.abc import Hashable, Sequence
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import run_concurrently, create_local_df

FitTask = tuple[Estimator, DataFrame]

stage = dataclasses.dataclass(eq=False)


class Stage(Params, MLWritable, MLReadable):
    """A dataclass that supports Spark ML persistence."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def settings(self) -> dict[str, Any]:
        return {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class Step(Stage, Model):
    """A stateless or fitted transformer."""

    # True if computing the output requires joins or Python execution, so a pipeline should materialize it for reuse.
    costly: ClassVar[bool] = False


class Learner(Stage, Estimator):
    """An estimator that is fitted on training data to produce a `Step`."""

    @classmethod
    def fit_together(cls, fits: Sequence[FitTask]) -> list[Transformer]:
        """Fit several learners of this type."""
        return _fit_concurrently(fits)

    def training_rows(self, model: Transformer, df: DataFrame) -> DataFrame:
        """Transform this learner's training data into the input for the next learner in a pipeline."""
        return model.transform(df)


class BatchLearner(Learner):
    """A learner that shares scans across a batch of fits. A single fit runs as a batch of one."""

    @classmethod
    @abstractmethod
    def fit_together(cls, fits: Sequence[FitTask]) -> list[Transformer]: ...

    def _fit(self, df: DataFrame) -> Transformer:
        return self.fit_together([(self, df)])[0]


class Resampler(Stage):
    """A stage that resamples the training data and is skipped during scoring."""

    @abstractmethod
    def resample(self, df: DataFrame) -> DataFrame: ...


def _fit_concurrently(fits: Sequence[FitTask]) -> list[Transformer]:
    return run_concurrently(
        fits[0][1].sparkSession, lambda task: task[0].fit(task[1]), fits
    )


def signature(value: object) -> Hashable:
    """Return a hashable key for deduplicating stages or (stage, DataFrame) pairs.

    Settings are compared by value. DataFrames, arrays and Spark ML objects are compared by identity, so callers
    must hold a reference to the object for as long as they use its signature.
    """
    if isinstance(value, Stage):
        return type(value), signature(value.settings())
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(signature, value.items() if isinstance(value, dict) else value)
        )
    return type(value), (
        value if value is None or isinstance(value, (str, int, float)) else id(value)
    )


def fit_all(fits: Sequence[FitTask]) -> list[Transformer]:
    """Fit every (estimator, DataFrame) pair. Duplicates are fitted once; pairs sharing a `fit_together` are batched."""
    if not fits:
        return []
    tasks_by_method: dict[object, dict[Hashable, FitTask]] = {}
    for task in fits:
        fit_method = (
            task[0].fit_together.__func__ if isinstance(task[0], Learner) else None
        )
        tasks_by_method.setdefault(fit_method, {})[signature(task)] = task

    def fit_group(
        tasks_by_signature: dict[Hashable, FitTask],
    ) -> dict[Hashable, Transformer]:
        group = list(tasks_by_signature.values())
        return dict(
            zip(
                tasks_by_signature,
                getattr(group[0][0], "fit_together", _fit_concurrently)(group),
            )
        )

    models_by_signature: dict[Hashable, Transformer] = {}
    for models in run_concurrently(
        fits[0][1].sparkSession, fit_group, tasks_by_method.values()
    ):
        models_by_signature.update(models)
    return [models_by_signature[signature(task)] for task in fits]


def load_stage(spark: SparkSession, path: str) -> Stage:
    """Load any saved stage, fitted or not."""
    return Stage.read().session(spark).load(path)


def _class_name(value: object) -> str:
    return f"{type(value).__module__}:{type(value).__qualname__}"


def _resolve_loadable_class(name: str) -> type:
    module, _, attribute = name.partition(":")
    stage_class = getattr(importlib.import_module(module), attribute)
    if not (isinstance(stage_class, type) and issubclass(stage_class, MLReadable)):
        raise TypeError(f"{name} is not a pipeline stage")
    return stage_class


class _StageWriter(MLWriter):
    """Serializes a tree of stages to one JSON document, saving their DataFrames and Spark ML models alongside it."""

    def __init__(self, root: Stage) -> None:
        super().__init__()
        self.root = root

    def saveImpl(self, path: str) -> None:
        parts: list[DataFrame | MLWritable] = []

        def encode(value: Any) -> Any:
            if isinstance(value, Stage):
                return {
                    "stage": _class_name(value),
                    "fields": {k: encode(v) for k, v in value.settings().items()},
                }
            if isinstance(value, (DataFrame, MLWritable)):
                parts.append(value)
                return {
                    "part": len(parts) - 1,
                    "model": (
                        None if isinstance(value, DataFrame) else _class_name(value)
                    ),
                }
            if isinstance(value, np.ndarray):
                return {
                    "array": value.ravel().tolist(),
                    "shape": value.shape,
                    "dtype": value.dtype.name,
                }
            if isinstance(value, dict):
                return {"items": {key: encode(item) for key, item in value.items()}}
            if isinstance(value, (list, tuple)):
                return [encode(item) for item in value]
            return value.item() if isinstance(value, np.generic) else value

        def write_part(index: int) -> None:
            part = parts[index]
            part_path = f"{path}/parts/{index}"
            if isinstance(part, DataFrame):
                part.write.parquet(part_path)
            else:
                part.write().session(self.sparkSession).save(part_path)

        document = json.dumps(encode(self.root))
        run_concurrently(self.sparkSession, write_part, range(len(parts)))
        create_local_df(self.sparkSession, [(document,)], "value string").write.text(
            f"{path}/definition"
        )


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        spark = self.sparkSession

        def decode(value: Any) -> Any:
            if isinstance(value, list):
                return [decode(item) for item in value]
            if not isinstance(value, dict):
                return value
            if "stage" in value:
                return _resolve_loadable_class(value["stage"])(
                    **{k: decode(v) for k, v in value["fields"].items()}
                )
            if "array" in value:
                return np.array(value["array"], dtype=value["dtype"]).reshape(
                    value["shape"]
                )
            if "items" in value:
                return {key: decode(item) for key, item in value["items"].items()}
            part_path = f"{path}/parts/{value['part']}"
            if value["model"] is None:
                return spark.read.parquet(part_path)
            return (
                _resolve_loadable_class(value["model"])
                .read()
                .session(spark)
                .load(part_path)
            )

        return decode(json.loads(spark.read.text(f"{path}/definition").first()[0]))
