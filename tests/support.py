"""Shared test helpers for building small DataFrames, running jobs concurrently and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.vectors import FEATURES, KEY, LABEL, from_matrix
from tablewright.plans import all_jobs
from tablewright.sources.outputs import OUTPUT_SETTING


def collect_to_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order_by), ignore_index=True) if order_by else pdf


def make_df(spark: SparkSession, **columns: object) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_points_df(
    spark: SparkSession, matrix: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    """Create a DataFrame with one feature vector per matrix row, keyed by row index."""
    label_column = {} if labels is None else {LABEL: np.asarray(labels, dtype=float)}
    features = from_matrix(np.asarray(matrix, dtype=float))
    return make_df(
        spark, **{KEY: np.arange(len(matrix)), **label_column, FEATURES: features}
    )


def collect_features(df: DataFrame) -> np.ndarray:
    return np.stack(collect_to_pandas(df.select(KEY, FEATURES), KEY)[FEATURES])


class JobRuns:
    """Run jobs on a data directory and expose their results, input tables and output files.

    Jobs run concurrently because Spark scheduling overhead dominates their runtime on small tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        jobs: Mapping[str, Callable],
        data_dir: str,
        output_dir: Path,
    ) -> None:
        self.data_dir = data_dir
        self.output_dir = output_dir
        spark.conf.set(OUTPUT_SETTING, str(output_dir))
        with ThreadPoolExecutor(6) as pool:
            self._runs = {
                name: pool.submit(
                    lambda job: collect_to_pandas(job(spark, data_dir)), jobs[name]
                )
                for name in jobs
            }

    def __getitem__(self, job: str) -> pd.DataFrame:
        return self._runs[job].result()

    def table(self, name: str) -> pd.DataFrame:
        """Read an input table, replace infinite values with NaN, then deduplicate, index and sort by ID."""
        pdf = pd.read_parquet(f"{self.data_dir}/{name}.parquet")
        float_values = pdf.select_dtypes("float")
        pdf[float_values.columns] = float_values.where(np.isfinite(float_values))
        return (
            pdf.drop_duplicates(pdf.columns[0]).set_index(pdf.columns[0]).sort_index()
        )

    def output(self, job: str, name: str) -> Path:
        return max((self.output_dir / job / name).iterdir())

    def written(self, job: str, name: str) -> pd.DataFrame:
        output_path = self.output(job, name)
        csv_files = sorted(output_path.glob("*.csv"))
        return (
            pd.concat(map(pd.read_csv, csv_files))
            if csv_files
            else pd.read_parquet(output_path)
        )


def get_jobs_by_name(names: Iterable[str]) -> dict[str, Callable]:
    return {name: all_jobs()[name] for name in names}


def run_sql(statement: str, data_dir: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return pa.table(connection.sql(statement)).to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within the tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    array_columns = [
        name
        for name in expected
        if len(expected) and isinstance(expected[name].iloc[0], np.ndarray)
    ]
    sort_columns = [
        name
        for name in expected
        if name not in array_columns and expected[name].dtype.kind != "f"
    ]
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    for name in array_columns:
        assert list(map(len, actual[name])) == list(map(len, expected[name])), name
        flattened = (
            pd.Series(np.concatenate(pdf.pop(name).to_list()))
            for pdf in (actual, expected)
        )
        pd.testing.assert_series_equal(
            *flattened, check_dtype=False, rtol=tolerance, atol=tolerance, obj=name
        )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def nearest_by_brute_force(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    power: float = 2,
    others: bool = False,
):
    """Return the indices and distances of each query's k nearest neighbors, breaking ties by lowest index."""
    distances = np.array(
        [np.linalg.norm(points - query, ord=power, axis=1) for query in queries]
    )
    if others:
        np.fill_diagonal(distances, np.inf)
    indices = np.argsort(
        (distances**2 if power == 2 else distances).round(6), axis=1, kind="stable"
    )[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def balanced_accuracy(predictions: pd.DataFrame) -> float:
    labeled = predictions.dropna(subset="actual")
    return (labeled.actual == labeled.predicted).groupby(labeled.actual).mean().mean()


def standardized(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def yeo_johnson(values: np.ndarray, exponent: float) -> np.ndarray:
    power = np.where(values >= 0, exponent, 2 - exponent)
    return np.sign(values) * np.expm1(power * np.log1p(np.abs(values))) / power


def yeo_johnson_exponent(values: np.ndarray) -> float:
    """Find the maximum-likelihood exponent in [-5, 5] using ternary search in extended precision."""
    values = np.asarray(values, dtype=np.longdouble)
    mean_signed_log = (np.sign(values) * np.log1p(np.abs(values))).mean()
    low, high = -5.0, 5.0
    while high - low > 1e-8:
        left, right = low + 0.45 * (high - low), high - 0.45 * (high - low)
        left_loglik, right_loglik = (
            exponent * mean_signed_log - np.log(yeo_johnson(values, exponent).var()) / 2
            for exponent in (left, right)
        )
        low, high = (low, right) if left_loglik > right_loglik else (left, high)
    return low


def logistic_gradient(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray, intercept: float
) -> np.ndarray:
    """Compute the gradient of the class-balanced, L2-regularized log loss. The gradient is zero at the optimum."""
    weights = len(labels) / (2 * np.bincount(labels.astype(int))[labels.astype(int)])
    errors = weights * (1 / (1 + np.exp(-features @ coefficients - intercept)) - labels)
    return np.append(errors @ features + coefficients, errors.sum())
