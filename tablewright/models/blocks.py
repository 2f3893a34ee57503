"""Pack training rows into matrix blocks once, for reuse by iterative learners.

The training sets of multiple fits (folds, hyperparameter settings, ensemble members) share one DataFrame of
blocks, so a single scan serves all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tablewright.errors import InvalidTrainingDataError
from tablewright.functions.draws import random_bits
from tablewright.functions.vectors import FEATURES, KEY, LABEL, to_matrix
from tablewright.operators.partials import pack, unpack
from tablewright.operators.shape import union_by_name
from tablewright.runtime import materialize, task_count, max_rows_per_task

BLOCK_SCHEMA = (
    "dataset bigint, draws binary, labels binary, features binary, state binary"
)

# Bounds on rows per task, counting each row once per fit that uses it.
MIN_TASK_ROWS = 8_000
MAX_TASK_ROWS = 2_000_000


def max_rows_per_tree_task(spark: SparkSession) -> int:
    """Return the row limit for training trees within a single task, which needs more memory than a scan."""
    return max_rows_per_task(spark) // 4


def features_per_split(strategy: str | float, num_features: int) -> int:
    """Return the number of candidate features per split for 'all', 'sqrt', 'log2' or a fraction."""
    counts_by_strategy = {
        "all": num_features,
        "sqrt": math.sqrt(num_features),
        "log2": math.log2(num_features),
    }
    return max(
        1,
        int(
            counts_by_strategy[strategy]
            if isinstance(strategy, str)
            else strategy * num_features
        ),
    )


def random_multipliers(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate random odd multipliers. Multiplying each row's random bits by one gives a new random value per row."""
    return rng.integers(2**63, size=count, dtype=np.uint64) * np.uint64(
        2
    ) + np.uint64(1)


def subsample_mask(
    block: dict[str, np.ndarray], multiplier: np.uint64, fraction: float
) -> np.ndarray:
    """Return a mask sampling `fraction` of the block's rows, seeded by `multiplier`. `fraction` must be below 1."""
    return block["draws"].view(np.uint64) * multiplier < np.uint64(fraction * 2**64)


def split_by_dataset(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Split a batch by dataset ID, in ascending order. Datasets may have different numbers of features."""
    dataset_ids = batch["dataset"].to_numpy()
    return (
        (dataset_id, batch.filter(dataset_ids == dataset_id))
        for dataset_id in np.unique(dataset_ids)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `min_bytes`. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def serialize_block(dataset_id: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize a block as a single row of `BLOCK_SCHEMA`."""
    return pa.record_batch(
        {
            "dataset": [int(dataset_id)],
            **{name: [pack(array)] for name, array in arrays.items()},
        }
    )


def read_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Yield the dataset ID and deserialized arrays of each block."""
    for row in range(batch.num_rows):
        yield batch["dataset"][row].as_py(), {
            name: unpack(batch[name][row].as_py()) for name in batch.schema.names[1:]
        }


class TrainingSets:
    """The distinct training DataFrames of a batch of fits, with their dataset IDs, row counts and mean labels."""

    def __init__(self, dfs: Sequence[DataFrame]) -> None:
        distinct_dfs = {id(df): df for df in dfs}
        self.number_of_fit = [list(distinct_dfs).index(id(df)) for df in dfs]
        self.frames = list(distinct_dfs.values())
        self.rows = union_by_name(
            [
                df.selectExpr(f"{i} AS dataset", KEY, LABEL, FEATURES)
                for i, df in enumerate(self.frames)
            ]
        )
        summary = sorted(
            self.rows.groupBy("dataset").agg(F.count("*"), avg(LABEL)).collect()
        )
        if len(summary) < len(distinct_dfs):
            raise InvalidTrainingDataError("there are no training rows")
        _, self.sizes, self.mean_labels = zip(*summary)
        total_rows = sum(self.sizes[dataset_id] for dataset_id in self.number_of_fit)
        self.tasks = task_count(
            self.rows.sparkSession, total_rows, MIN_TASK_ROWS, MAX_TASK_ROWS
        )
        self.rows = self.rows.coalesce(self.tasks)

    def pack(
        self, encode: Callable[[int, np.ndarray], np.ndarray], min_bytes: int = 0
    ) -> DataFrame:
        """Pack the rows into materialized blocks, encoding features with `encode(dataset_id, matrix)`.

        `draws` holds 64 random bits per row, and `state` is reserved for the learner. Input batches are
        coalesced until they reach `min_bytes`.
        """

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, min_bytes):
                for dataset_id, dataset_rows in split_by_dataset(batch):
                    draws = dataset_rows["draws"].to_numpy()
                    labels = dataset_rows[LABEL].to_numpy()
                    encoded = encode(dataset_id, to_matrix(dataset_rows[FEATURES]))
                    yield serialize_block(
                        dataset_id,
                        draws=draws,
                        labels=labels,
                        features=encoded,
                        state=np.zeros(0),
                    )

        df = self.rows.withColumn("draws", random_bits("training", KEY))
        if df.rdd.getNumPartitions() < self.tasks:
            df = df.repartition(self.tasks, KEY)
        return materialize(df.mapInArrow(to_blocks, BLOCK_SCHEMA))
