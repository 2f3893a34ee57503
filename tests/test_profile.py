import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.operators import profile
from tablewright.operators.correlation import correlations
from tests.support import collect_to_pandas, make_df, standardized


@pytest.fixture(scope="module")
def odd_columns(spark):
    return make_df(
        spark,
        empty=pa.array([None] * 4, pa.float64()),
        constant=[0.1, 0.1, 0.1, None],
        single=[None, None, 5.0, None],
        whole=[10, 9, 10, 9],
        text=["b", "", "B", None],
        blank=pa.array([None] * 4, pa.string()),
    )


def test_describe_handles_columns_with_too_few_values(odd_columns):
    stats = {
        row.feature: row
        for row in profile.describe(
            odd_columns, ["empty", "constant", "single"]
        ).collect()
    }
    assert stats["empty"][1:] == (0, 0.0) + (None,) * 9
    assert (stats["constant"].mean, stats["constant"].std, stats["constant"].skew) == (
        0.1,
        0.0,
        None,
    )
    assert (stats["single"].median, stats["single"].std) == (5.0, None)


def test_profile_breaks_ties_by_value_and_by_code_point(odd_columns):
    stats = {
        row.column_name: row for row in profile.table_profile(odd_columns).collect()
    }
    assert (
        stats["whole"].top_value,
        stats["whole"].top_count,
        stats["whole"].mean,
    ) == ("9", 2, 9.5)
    assert (
        stats["text"].top_value,
        stats["text"].n_distinct,
        stats["text"].n_zero,
    ) == ("", 3, None)
    assert (
        stats["empty"].top_value,
        stats["empty"].top_count,
        stats["empty"].null_share,
    ) == (None, 0, 1)


def test_profiles_include_all_null_columns(odd_columns):
    stats = {row.feature: row for row in profile.sketch_profile(odd_columns).collect()}
    assert stats["empty"][1:] == stats["blank"][1:] == (0, 1.0, 0, None, None, None)
    assert profile.preview_categories(odd_columns, ["blank"], "whole").collect() == [
        ("blank", 0, [])
    ]


def test_histograms_use_unit_range_for_constant_column_and_skip_all_null_column(
    odd_columns,
):
    result = collect_to_pandas(
        profile.histograms(odd_columns, ["empty", "constant"], bins=2), "bin"
    )
    assert result.n.to_list() == [0, 3]
    assert result.bin_start.to_list() == pytest.approx([-0.4, 0.1])
    assert profile.density_curves(odd_columns, ["empty", "constant"]).isEmpty()


def test_correlations_are_pairwise_complete_and_shift_invariant(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (60, 4)).astype(float), columns=list("abcd")
    ).mask(rng.random((60, 4)) < 0.4)
    pdf["flat_beside_a"] = np.where(pdf.a.notna(), 0.1, rng.random(60))
    pdf["far_beside_a"] = np.where(pdf.a.notna(), 1e9 + rng.integers(0, 9, 60), 0)
    pdf["empty"] = np.nan
    result = correlations(make_df(spark, **pdf.assign(b=pdf.b + 1e12)), list(pdf))
    expected = pdf.corr(
        lambda x, y: (
            np.corrcoef(x - x[0], y - y[0])[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
        )
    )
    np.testing.assert_allclose(np.triu(result.r, 1), np.triu(expected, 1), atol=1e-10)
    np.testing.assert_array_equal(result.n, pdf.notna().T @ pdf.notna().astype(int))


def test_profiling_empty_table_returns_one_row_per_column(odd_columns):
    empty_df = odd_columns.limit(0)
    assert profile.describe(empty_df, ["whole"]).collect() == [
        ("whole", 0, 0.0, *[None] * 9)
    ]
    assert profile.sketch_profile(empty_df).collect() == [
        (name, 0, None, 0, None, None, None) for name in empty_df.columns
    ]
    counts_df = profile.table_profile(empty_df).select(
        "column_name", "n_null", "n_distinct", "top_count", "mean"
    )
    assert sorted(counts_df.collect()) == sorted(
        (name, 0, 0, 0, None) for name in empty_df.columns
    )


def test_describe_computes_quartiles_across_slices_without_map_in_arrow(
    either_spark, monkeypatch
):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "shop": np.repeat([0, 1, 2, 3], [700, 80, 1, 39]),
            "amount": rng.normal(size=820).round(2),
        }
    )
    df = make_df(either_spark, shop=pdf.shop.to_numpy(), amount=pdf.amount.to_numpy())
    monkeypatch.setattr(type(df), "mapInArrow", None)
    result = collect_to_pandas(profile.describe(df, ["amount"], ["shop"]), "shop")
    summary = result[
        ["n", "mean", "std", "min_value", "q25", "median", "q75", "max_value"]
    ]
    np.testing.assert_allclose(
        summary, pdf.groupby("shop").amount.describe(), rtol=0, atol=1e-12
    )


def test_describe_does_not_accumulate_rounding_errors(spark):
    cents = np.arange(1, 5001) ** 2 % 99991
    df = make_df(spark, price=cents / 100, huge=np.full(len(cents), 2.0**200))
    totals = {
        row.feature: row.total
        for row in profile.describe(df, ["price", "huge"]).collect()
    }
    assert totals == {"price": cents.sum() / 100, "huge": len(cents) * 2.0**200}
