"""Loading and column selection for subscriber accounts, which have hundreds of mostly sparse, anonymized attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profile import null_shares
from tablewright.operators.shape import text_columns
from tablewright.sources.tables import is_binary, read_table

# Maximum null fraction per column and maximum null count per training row.
MAX_NULL_FRACTION = 0.3
MAX_NULLS_PER_ROW = 10


def attribute_null_shares(accounts: DataFrame) -> dict[str, float]:
    """Return the null fraction of each column except the ID and label."""
    return null_shares(
        accounts, [name for name in accounts.columns if name not in ("account_id", "y")]
    )


def dense_attributes(training: DataFrame) -> list[str]:
    """Return the attributes whose null fraction in the training set is at most `MAX_NULL_FRACTION`."""
    return [
        name
        for name, fraction in attribute_null_shares(training).items()
        if fraction <= MAX_NULL_FRACTION
    ]


def read_dense_numeric_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return all accounts and the names of the numeric attributes within the null threshold on labelled rows."""
    accounts = read_table(spark, data_dir, "churn_accounts")
    return accounts, dense_attributes(
        accounts.filter(is_binary("y")).drop(*text_columns(accounts))
    )
