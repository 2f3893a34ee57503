import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.functions.dates import parse_day_first_date, parse_iso_date
from tablewright.functions.draws import random_uniform
from tablewright.functions.numeric import clip, interval_label, relative_error, row_mean
from tablewright.functions.text import split_part, replace_values
from tablewright.functions.vectors import constant_vector
from tablewright.operators.shape import count_missing, nullify_non_finite, melt
from tests.support import collect_to_pandas, make_df


def evaluate(spark, expression, **columns):
    return [row[0] for row in make_df(spark, **columns).select(expression).collect()]


def test_parse_iso_date_rejects_invalid_and_malformed_dates(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        " 2020-02-09",
        "2020-02-09\n",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_iso_date(col("x")), x=texts)
        == [date(2020, 2, 29)] + [None] * 7
    )


def test_parse_day_first_date_rejects_invalid_and_malformed_dates(spark):
    texts = [
        "03/04/1985",
        "01/01/0001",
        "31/04/1985",
        "3/4/1985",
        "1985-04-03",
        "٠٣/٠٤/١٩٨٥",
        None,
    ]
    assert (
        evaluate(spark, parse_day_first_date(col("x")), x=texts)
        == [date(1985, 4, 3), date(1, 1, 1)] + [None] * 5
    )


def test_split_part_preserves_empty_parts_and_remainder(spark):
    assert evaluate(spark, split_part(col("x"), ".", 1), x=["a..b", "a", None]) == [
        "",
        None,
        None,
    ]
    assert evaluate(spark, split_part(col("x"), " ", 1, pieces=2), x=["a b c"]) == [
        "b c"
    ]


def test_replace_values_requires_exact_match(spark):
    assert evaluate(
        spark, replace_values(col("x"), {"LF": "Low"}), x=["LF", "lf", None]
    ) == ["Low", "lf", None]


def test_numeric_functions_handle_nulls_and_division_by_zero(spark):
    x, y = col("x"), col("y")
    assert evaluate(spark, clip(x, 0.0, 1.0), x=[-1.0, 0.5, 2.0, None]) == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(
        spark, relative_error(x, y), x=[3.0, 9.0, 1.0], y=[2.0, 2.0, 0.0]
    ) == [0.5, 1, None]
    assert evaluate(
        spark, row_mean([x, y]), x=[1.0, None, None], y=[3.0, 4.0, None]
    ) == [2, 4, None]


def test_intervals_are_closed_on_the_right(spark):
    labels = evaluate(spark, interval_label(col("x"), [0, 18, 80]), x=[0, 18, 19, 81])
    assert labels == [None, "(0, 18]", "(18, 80]", None]


def test_constant_vector_preserves_precision(spark):
    values = [0.1 + 0.2, -1e-300, math.inf]
    assert evaluate(spark, constant_vector([*values, math.nan]), x=[1]) == [
        [*values, None]
    ]


def test_handles_special_characters_in_column_names_and_non_finite_values(spark):
    df = nullify_non_finite(
        make_df(spark, **{"a.b": [math.nan, 1.0], "c`d": [math.inf, -math.inf]})
    )
    assert [row[0] for row in df.select(count_missing(df.columns)).collect()] == [2, 1]
    assert melt(df, df.columns).dropna().select("feature", "value").collect() == [
        ("a.b", 1.0)
    ]


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    samples = collect_to_pandas(
        spark.range(20_000).select(
            *[random_uniform(name, "id").alias(name) for name in "ab"]
        )
    )
    assert np.histogram(samples.a, bins=10, range=(0, 1))[0] == pytest.approx(
        2000, abs=200
    )
    assert abs(samples.a.corr(samples.b)) < 0.03
