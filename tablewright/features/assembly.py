"""Feature vector assembly, polynomial expansion and kernel feature maps."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    concat,
    expr,
    first,
    get,
)

from tablewright.errors import InvalidTrainingDataError
from tablewright.features.encoders import ACTIVE, OneHotEncoder, OneHotModel
from tablewright.functions.draws import DEFAULT_SEED, random_exponential
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    LABEL,
    constant_vector,
    map_vectors,
    to_matrix,
    to_vector,
)
from tablewright.operators.geometry import Metric
from tablewright.operators.moments import vector_moments
from tablewright.operators.sampling import bottom_k_sample
from tablewright.operators.shape import numeric_columns
from tablewright.stages import Learner, Step, stage


@stage
class AssembleFeatures(Step):
    """Assembles `columns` into a feature vector and drops them. With `append`, extends the existing vector."""

    columns: Sequence[str]
    append: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        vector = to_vector(self.columns)
        return df.withColumn(
            FEATURES, concat(FEATURES, vector) if self.append else vector
        ).drop(*self.columns)


@stage
class NumericAssembler(Learner):
    """Assembles all numeric columns present at fit time, excluding the key and label."""

    def _fit(self, df: DataFrame) -> AssembleFeatures:
        return AssembleFeatures(numeric_columns(df, [KEY, LABEL]))


@stage
class SelectFeatures(Step):
    """Selects the features at the given positions, preserving their original order."""

    positions: Sequence[int]

    def _transform(self, df: DataFrame) -> DataFrame:
        mask = constant_vector(np.bincount(np.array(self.positions, dtype=int)))
        return df.withColumn(
            FEATURES, F.filter(FEATURES, lambda _, i: get(mask, i) > 0)
        )


@stage
class DenseOneHotModel(Step):
    """Appends one-hot indicators to the feature vector as dense 0/1 values."""

    indicators: OneHotModel

    costly = True

    def names(self) -> list[str]:
        return [
            f"{feature}={level}"
            for _, feature, level in sorted(self.indicators.legend().collect())
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        flags = [
            array_contains(ACTIVE, i).cast("double")
            for i in range(self.indicators.width)
        ]
        return (
            self.indicators.transform(df)
            .withColumn(FEATURES, concat(FEATURES, array(*flags)))
            .drop(ACTIVE)
        )


@stage
class DenseOneHotEncoder(OneHotEncoder):
    """A `OneHotEncoder` for low-cardinality columns that appends its output to the dense feature vector."""

    def _fit(self, df: DataFrame) -> DenseOneHotModel:
        return DenseOneHotModel(super()._fit(df))


@stage
class SparseAssemblerModel(Step):
    """Combines the dense features and the `active` one-hot indices into a single sparse vector.

    `dense` and `indicators` are the sizes of the two parts.
    """

    dense: int
    indicators: int

    def _transform(self, df: DataFrame) -> DataFrame:
        dense_vector = array_to_vector(FEATURES).alias(
            "_dense", metadata={"ml_attr": {"num_attrs": self.dense}}
        )
        df = df.select("*", dense_vector).drop(FEATURES)
        input_cols = ["_dense"]
        if self.indicators:
            vectorizer = CountVectorizerModel.from_vocabulary(
                list(map(str, range(self.indicators))), ACTIVE, "_sparse"
            )
            df = vectorizer.transform(
                df.withColumn(ACTIVE, col(ACTIVE).cast("array<string>"))
            )
            input_cols.append("_sparse")
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
            .transform(df)
            .drop(ACTIVE, *input_cols)
        )


@stage
class SparseAssembler(Learner):
    """Infers the sizes for `SparseAssemblerModel`. Assumes every indicator is active in at least one training row."""

    def _fit(self, df: DataFrame) -> SparseAssemblerModel:
        dense_size, max_index = df.agg(
            first(F.size(FEATURES)), F.max(array_max(ACTIVE))
        ).first()
        return SparseAssemblerModel(
            dense_size or 0, 0 if max_index is None else max_index + 1
        )


def _monomials(num_features: int, degree: int) -> list[tuple[int, ...]]:
    return [
        term
        for size in range(degree + 1)
        for term in combinations_with_replacement(range(num_features), size)
    ]


@stage
class PolynomialFeatures(Step):
    """Expands `width` features into all monomials up to `degree`, ordered as 1, x1, x2, ..., x1x1, x1x2, ..."""

    width: int
    degree: int = 2

    def names(self, input_names: Sequence[str]) -> list[str]:
        return [
            "*".join(input_names[i] for i in term) or "1"
            for term in _monomials(self.width, self.degree)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = (
            " * ".join(f"{FEATURES}[{i}]" for i in term) or "1D"
            for term in _monomials(self.width, self.degree)
        )
        return df.withColumn(FEATURES, expr(f"array({', '.join(terms)})"))


class KernelExpansion(NamedTuple):
    """A kernel feature map that applies `terms` to a matrix of rows, then projects onto `basis` if provided."""

    terms: Callable[[np.ndarray], np.ndarray]
    basis: np.ndarray | None = None

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.terms(rows) if self.basis is None else self.terms(rows) @ self.basis


@stage
class PolynomialKernelMap(Step):
    """Explicit feature map for the polynomial kernel (dot(x, y) / num_features + offset)^degree.

    A linear model fitted on these features is a kernel machine that needs no pairwise kernel matrix.
    """

    degree: int = 3
    offset: float = 1.0

    def expansion(self) -> KernelExpansion:
        degree, offset = self.degree, self.offset

        def expand(rows: np.ndarray) -> np.ndarray:
            factors = np.column_stack(
                [np.full(len(rows), math.sqrt(offset)), rows / math.sqrt(rows.shape[1])]
            )
            terms = list(combinations_with_replacement(range(factors.shape[1]), degree))
            denominators = [
                math.prod(map(math.factorial, Counter(term).values())) for term in terms
            ]
            expanded = np.tile(
                np.sqrt(math.factorial(degree) / np.array(denominators))[:, None],
                len(rows),
            )
            for factor_indices in np.transpose(terms):
                expanded *= np.ascontiguousarray(factors.T)[factor_indices]
            return expanded.T

        return KernelExpansion(expand)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FEATURES, map_vectors(self.expansion(), "array<double>"))


def _rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * Metric().score_matrix(left, right)[0])


@stage
class RBFFeatures(Step):
    """Replaces features with their RBF kernel values at the landmarks, in the landmarks' orthonormal `basis`."""

    landmarks: np.ndarray
    basis: np.ndarray
    gamma: float

    def expansion(self) -> KernelExpansion:
        landmarks, gamma = self.landmarks, self.gamma
        return KernelExpansion(
            lambda rows: _rbf_kernel(rows, landmarks, gamma), self.basis
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FEATURES, map_vectors(self.expansion(), "array<double>"))


@stage
class RBFKernelMap(Learner):
    """Approximate feature map for the RBF kernel, with gamma = 1 / (num_features * variance of all values).

    Uses the Nystroem method: the kernel is exact at the `landmarks`, a fixed-size random sample of training rows.
    A linear model fitted on the full dataset is then a kernel machine that needs no pairwise kernel matrix.
    """

    landmarks: int = 512
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> RBFFeatures:
        moments = vector_moments(df)
        if not len(moments.n):
            raise InvalidTrainingDataError("there are no training rows or no features")
        gamma = 1 / (
            len(moments.n) * (moments.variance.mean() + moments.mean.var()) or 1.0
        )
        sample = bottom_k_sample(
            df,
            random_exponential("landmarks", KEY, seed=self.seed),
            self.landmarks,
            moments.n[0],
        )
        landmarks = to_matrix(sample.select(FEATURES).toArrow()[FEATURES])
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
        return RBFFeatures(
            landmarks,
            eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
            float(gamma),
        )
