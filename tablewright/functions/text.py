"""Text expressions. Text is compared exactly and never trimmed."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, split, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Operators on hundreds of columns pass SQL strings to Spark, which takes one call instead of a dozen per column.
    """
    return "`" + name.replace("`", "``") + "`"


def split_part(text: Column, separator: str, index: int, pieces: int = -1) -> Column:
    """Split the text and return the part at the zero-based `index`, or null if there is none.

    If `pieces` is set, it limits the number of parts and the last part contains the remainder.
    """
    return get(split(text, re.escape(separator), pieces), index)


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace the values listed in `replacements` and leave all others unchanged."""
    return coalesce(
        *[when(text == old, new) for old, new in replacements.items()], text
    )


def binary_label(text: Column, positive: str, negative: str) -> Column:
    """Encode `positive` as 1, `negative` as 0 and anything else as null."""
    return when(text == positive, 1).when(text == negative, 0)


def yes_or_no(condition: Column) -> Column:
    """Format a boolean as 'Yes' or 'No', preserving nulls."""
    return when(condition, "Yes").when(~condition, "No")
