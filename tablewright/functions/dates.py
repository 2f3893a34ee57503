"""Strict date parsing and Fourier terms for seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, regexp_replace, sin, unix_date, when


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict dd/MM/yyyy format, returning null if it is malformed or invalid."""
    pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    return when(
        text.rlike(pattern), parse_iso_date(regexp_replace(text, pattern, "$3-$2-$1"))
    )


def fourier_terms(date: Column, period: float, order: int) -> dict[str, Column]:
    """Return Fourier terms (sin1, cos1, sin2, ...) for a seasonality of `period` days, measured from 1970-01-01."""
    terms = {}
    for harmonic in range(1, order + 1):
        angle = unix_date(date) * (2 * math.pi * harmonic) / period
        terms[f"sin{harmonic}"] = sin(angle)
        terms[f"cos{harmonic}"] = cos(angle)
    return terms
