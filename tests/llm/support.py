"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.runtime import create_local_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key hash block size rank group words tokens lines version digest place kept position n_lines".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "ÉTÉ été İ ẞ 😀 x y\x00z \x1f",
    "a" * 70_000,
]


def split_words(text: str | None, fold: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWERCASE_MAP) if fold else text or "",
    )


def random_text(seed: object, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random lowercase words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans(string.digits, "aeioubcdfg"))
        for word_id in word_ids
    )


def make_partitioned_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
    )


def sample_documents(data_dir: str) -> list[tuple[int, str]]:
    return list(
        pd.read_parquet(f"{data_dir}/documents.parquet")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
