"""Pipelines of named stages that apply resampling and cross-fitting to the training data only."""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tablewright.functions.vectors import KEY, LABEL
from tablewright.operators.shape import require_columns
from tablewright.runtime import run_concurrently, materialize
from tablewright.stages import (
    BatchLearner,
    FitTask,
    Learner,
    Resampler,
    Step,
    fit_all,
    signature,
    stage,
)

PipelineStage = Estimator | Transformer | Resampler
Task = tuple[PipelineStage, DataFrame]


@stage
class FittedPipeline(Step):
    """Fitted steps keyed by name. Transforming raises an error if an input column used in training is missing."""

    steps: dict[str, Transformer]
    input_columns: Sequence[str] = ()

    def __getitem__(self, name: str) -> Transformer:
        return self.steps[name]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.input_columns)
        for step in self.steps.values():
            df = step.transform(df)
        return df


@stage
class Pipeline(BatchLearner):
    """A sequence of named stages, fitted in order. Also accepts Spark ML estimators and transformers."""

    steps: dict[str, PipelineStage]

    def then(self, **steps: PipelineStage) -> Pipeline:
        """Return a copy with the given stages appended. Reusing an existing name replaces that stage."""
        return Pipeline({**self.steps, **steps})

    def with_settings(self, settings: Mapping[str, object]) -> Pipeline:
        """Return a copy with stage parameters overridden. Keys are dotted paths such as "smote.k"."""
        steps = dict(self.steps)
        for path, value in settings.items():
            name, field = path.split(".")
            steps[name] = dataclasses.replace(steps[name], **{field: value})
        return Pipeline(steps)

    @classmethod
    def fit_together(cls, fits: Sequence[FitTask]) -> list[FittedPipeline]:
        return PipelineRunner().fit(fits)


class PipelineRunner:
    """Fits and applies multiple pipelines, memoizing the work they share.

    Pipelines run one stage at a time. Equal stages on the same input produce the same fitted step and the
    same output, so candidates that differ only in their later stages reuse all the earlier results.
    """

    def __init__(self) -> None:
        self._done: dict[Hashable, tuple[object, object]] = {}

    def _once(
        self,
        operation: str,
        tasks: Sequence[Task],
        compute: Callable[[list[Task]], Sequence],
    ) -> list:
        """Return the memoized result of each task, computing all cache misses in one batch."""
        cache_keys = [(operation, signature(task)) for task in tasks]
        pending = {
            key: task for key, task in zip(cache_keys, tasks) if key not in self._done
        }
        if pending:
            self._done.update(
                zip(pending, zip(pending.values(), compute(list(pending.values()))))
            )
        return [self._done[key][1] for key in cache_keys]

    def _fitted(self, tasks: Sequence[Task]) -> list[Transformer | Resampler]:
        """Fit each stage on its input. Stages that are not estimators are returned unchanged."""

        def fit_stages(pending: list[Task]) -> list[Transformer | Resampler]:
            models = iter(
                fit_all([task for task in pending if isinstance(task[0], Estimator)])
            )
            return [
                next(models) if isinstance(step, Estimator) else step
                for step, _ in pending
            ]

        return self._once("fit", tasks, fit_stages)

    def _advance(self, tasks: Sequence[Task]) -> list[DataFrame]:
        """Return the training DataFrame that each stage passes to the next."""

        def fit_and_apply(pending: list[Task]) -> list[DataFrame]:
            fitted_tasks = [
                (*task, model) for task, model in zip(pending, self._fitted(pending))
            ]
            return run_concurrently(
                pending[0][1].sparkSession,
                lambda task: _apply_stage(*task),
                fitted_tasks,
            )

        return self._once("advance", tasks, fit_and_apply)

    def _apply(self, tasks: Sequence[Task]) -> list[DataFrame]:
        """Apply each fitted step, materializing expensive outputs that are shared by multiple pipelines."""
        usage_counts = Counter(map(signature, tasks))

        def apply_step(task: Task) -> DataFrame:
            step, df = task
            return (
                _materialize_if_costly(step, step.transform(df))
                if usage_counts[signature(task)] > 1
                else step.transform(df)
            )

        return self._once(
            "apply",
            tasks,
            lambda pending: run_concurrently(
                pending[0][1].sparkSession, apply_step, pending
            ),
        )

    def fit(self, fits: Sequence[tuple[Pipeline, DataFrame]]) -> list[FittedPipeline]:
        """Fit each pipeline on its training data. All final stages are fitted together so they can share scans."""
        stage_lists = [list(pipeline.steps.values()) for pipeline, _ in fits]
        inputs = _run_stages(
            [stages[:-1] for stages in stage_lists],
            [df for _, df in fits],
            self._advance,
        )
        models = iter(
            self._fitted(
                [
                    task
                    for stages, dfs in zip(stage_lists, inputs)
                    for task in zip(stages, dfs)
                ]
            )
        )
        fitted = []
        for pipeline, df in fits:
            steps = {
                name: model
                for name, model in zip(pipeline.steps, models)
                if not isinstance(model, Resampler)
            }
            fitted.append(
                FittedPipeline(
                    steps, [name for name in df.columns if name not in (KEY, LABEL)]
                )
            )
        return fitted

    def transform(
        self, tasks: Sequence[tuple[FittedPipeline, DataFrame]]
    ) -> list[DataFrame]:
        """Apply each fitted pipeline to its input DataFrame."""
        stage_lists = [list(model.steps.values()) for model, _ in tasks]
        return [
            dfs[-1]
            for dfs in _run_stages(stage_lists, [df for _, df in tasks], self._apply)
        ]


def _run_stages(
    stage_lists: Sequence[Sequence[PipelineStage]],
    inputs: Sequence[DataFrame],
    run: Callable[[list[Task]], list[DataFrame]],
) -> list[list[DataFrame]]:
    """Run all pipelines in lockstep and return, for each, its input followed by the output of every stage."""
    results = [[df] for df in inputs]
    for depth in range(max(map(len, stage_lists))):
        active = [
            (stages[depth], dfs)
            for stages, dfs in zip(stage_lists, results)
            if depth < len(stages)
        ]
        for (_, dfs), df in zip(active, run([(step, dfs[-1]) for step, dfs in active])):
            dfs.append(df)
    return results


def _apply_stage(
    step: PipelineStage, df: DataFrame, fitted: Transformer | Resampler
) -> DataFrame:
    if isinstance(step, Resampler):
        return materialize(step.resample(df))
    output_df = (
        step.training_rows(fitted, df)
        if isinstance(step, Learner)
        else fitted.transform(df)
    )
    return _materialize_if_costly(fitted, output_df)


def _materialize_if_costly(step: Transformer, df: DataFrame) -> DataFrame:
    return materialize(df) if getattr(step, "costly", False) else df
