import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.features.assembly import PolynomialKernelMap
from tablewright.features.encoders import (
    CrossFittedTargetEncoder,
    OneHotEncoder,
    SmoothedTargetEncoder,
)
from tablewright.features.imputers import (
    NUMERIC_STRATEGIES,
    TextImputer,
    compute_fill_values,
    require_no_nulls,
)
from tablewright.features.scalers import RobustScaler, StandardScaler, YeoJohnson
from tablewright.functions.vectors import FEATURES, KEY, LABEL
from tests.support import (
    assert_same_rows,
    collect_to_pandas,
    collect_features,
    make_df,
    make_points_df,
    yeo_johnson,
    yeo_johnson_exponent,
)


@pytest.fixture(scope="module")
def categories() -> pd.DataFrame:
    rng = np.random.default_rng(8)
    levels = np.array(["a", "A", "", " a", None])
    columns = {
        f"c{i}": rng.choice(levels, 90, p=[0.6, 0.1, 0.1, 0.1, 0.1]) for i in range(5)
    }
    return pd.DataFrame({KEY: np.arange(90), LABEL: rng.normal(size=90), **columns})


def test_dictionary_lookup_and_salted_join_encodings_match(
    spark, tight_spark, categories
):
    def encode(session):
        df = make_df(
            session,
            **categories.assign(c0=categories.c0.where(categories[KEY] < 85, "unseen")),
        )
        return collect_to_pandas(
            SmoothedTargetEncoder().fit(df.where(f"{KEY} < 80")).transform(df), KEY
        )

    actual = encode(spark)
    assert_same_rows(actual, encode(tight_spark))
    assert actual.c0.iloc[-1] == pytest.approx(categories[LABEL][:80].mean())


def test_cross_fitted_encoding_is_unchanged_when_column_exceeds_size_limit(
    spark, tight_spark, categories
):
    def encode(session):
        df = make_df(session, **categories)
        encoder = CrossFittedTargetEncoder(["c1"])
        return collect_to_pandas(
            encoder.training_rows(encoder.fit(df), df).select(KEY, "c1")
        )

    assert_same_rows(encode(spark), encode(tight_spark))


def test_cross_fitting_prevents_target_leakage(spark, categories):
    def encode(labels):
        df = make_df(spark, **categories.assign(**{LABEL: labels}))
        encoder = CrossFittedTargetEncoder()
        return collect_to_pandas(encoder.training_rows(encoder.fit(df), df), KEY).drop(
            columns=LABEL
        )

    before = encode(categories[LABEL])
    after = encode(categories[LABEL].mask(categories[KEY] == 0, 1e9))
    pd.testing.assert_series_equal(before.iloc[0], after.iloc[0], check_exact=True)
    assert not before.equals(after)


@pytest.mark.parametrize(
    "encoder",
    [SmoothedTargetEncoder(), CrossFittedTargetEncoder()],
    ids=["smoothed", "cross"],
)
def test_target_encodings_are_null_without_training_rows(spark, encoder):
    df = make_df(spark, **{KEY: [1], LABEL: pa.array([None], pa.float64()), "c": ["a"]})
    assert encoder.training_rows(encoder.fit(df), df).first().c is None


def test_one_hot_encoder_skips_nulls_unseen_levels_and_first_binary_level(spark):
    df = make_df(
        spark,
        **{
            KEY: [0, 1, 2, 3],
            "two": ["n", "y", "y", "new"],
            "three": ["b", "a", "B", None],
        },
    )
    model = OneHotEncoder().fit(df.where(f"{KEY} < 3"))
    assert sorted(model.legend().collect()) == [
        (0, "two", "y"),
        (1, "three", "B"),
        (2, "three", "a"),
        (3, "three", "b"),
    ]
    assert sorted(model.transform(df).collect()) == [
        (0, [3]),
        (1, [0, 2]),
        (2, [0, 1]),
        (3, []),
    ]


def test_imputation_strategies(spark):
    df = make_df(
        spark,
        calm=[0.0, 1.0, 2.0, 3.0, 5.0, None],
        wild=[1, 2, 3, 4, 90, None],
        text=[*"baab", None, None],
    )
    assert compute_fill_values(df, ["calm", "wild"], NUMERIC_STRATEGIES) == {
        "mean": {"calm": 2.2, "wild": 20},
        "median": {"calm": 2, "wild": 3},
        "spread": {"calm": 2.2, "wild": 3},
        "zero": {"calm": 0, "wild": 20},
    }
    assert TextImputer().fit(df).values == {"text": "a"}
    with pytest.raises(ValueError, match="calm"):
        require_no_nulls(df, ["calm"])


@pytest.mark.parametrize(
    "scaler, last",
    [(StandardScaler(), 1.5**0.5), (RobustScaler(), 1)],
    ids=["standard", "robust"],
)
def test_scalers_map_constant_features_to_zero_and_preserve_nulls(spark, scaler, last):
    df = make_df(
        spark,
        **{
            KEY: [0, 1, 2],
            FEATURES: [[1.0, 0.1, None], [2.0, 0.1, None], [3.0, 0.1, None]],
        },
    )
    np.testing.assert_allclose(
        collect_features(scaler.fit(df).transform(df))[-1], [last, 0, np.nan]
    )


def test_power_transform_matches_direct_likelihood_search(spark):
    rng = np.random.default_rng(9)
    skewed_columns = [
        rng.lognormal(3, 2, 5000),
        rng.normal(1, 3, 5000) ** 3,
        -2 - rng.gamma(2, 5, 5000),
        rng.poisson(0.1, 5000),
    ]
    values = np.column_stack([*skewed_columns, np.full(5000, 7.0)])
    unseen = np.array([[-4.0, 0.0, 3.0, -1.0, 9.0]])
    model = YeoJohnson().fit(make_points_df(spark, values))
    actual = collect_features(
        model.transform(make_points_df(spark, np.vstack([values, unseen])))
    )
    for i, column in enumerate(skewed_columns):
        assert model.exponent[i] == pytest.approx(
            yeo_johnson_exponent(column), abs=1e-6
        )
        unscaled = yeo_johnson(np.append(column, unseen[0, i]), model.exponent[i])
        np.testing.assert_allclose(
            actual[:, i],
            (unscaled - unscaled[:-1].mean()) / unscaled[:-1].std(),
            atol=1e-7,
        )
    assert not actual[:, -1].any()


def test_power_transform_is_numerically_stable_for_large_values(spark):
    points_df = make_points_df(
        spark, 1e6 + np.random.default_rng(10).gamma(2, 5, (500, 1))
    )
    model = YeoJohnson().fit(points_df)
    actual = collect_features(model.transform(points_df))
    assert (model.exponent[0], actual.mean(), actual.std()) == pytest.approx(
        (-5, 0, 1), abs=1e-6
    )


def test_feature_map_inner_products_match_polynomial_kernel(spark):
    values = np.random.default_rng(11).normal(size=(6, 4))
    mapped = collect_features(
        PolynomialKernelMap(degree=3, offset=0.5).transform(
            make_points_df(spark, values)
        )
    )
    np.testing.assert_allclose(mapped @ mapped.T, (values @ values.T / 4 + 0.5) ** 3)
