import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, floor, spark_partition_id

from tablewright.operators import ordering, sampling
from tablewright.operators.groups import (
    apply_to_group_chunks,
    apply_to_whole_groups,
    fit_group_curves,
)
from tablewright.operators.joins import concat_by_key, lookup_join
from tablewright.operators.ordering import (
    allocate_proportionally,
    exact_quantiles,
    rank_by_value,
    running_totals,
)
from tablewright.operators.partials import FAN_IN, sum_partials
from tests.support import assert_same_rows, collect_to_pandas, make_df


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with about 50% of rows on one hot key, 20% null keys and many tied values."""
    rng = np.random.default_rng(0)
    groups = rng.choice(
        np.array(["hot", None, "a", "b", ""]), 600, p=[0.5, 0.2, 0.1, 0.1, 0.1]
    )
    return pd.DataFrame(
        {"id": np.arange(600), "g": groups, "x": rng.integers(0, 9, 600).astype(float)}
    )


def test_lookup_join_does_not_drop_or_duplicate_rows(either_spark, skewed):
    values = {"hot": 1, None: 2, "a": 3, "unused": 4}
    lookup_df = make_df(either_spark, g=list(values), value=list(values.values()))
    joined_df = lookup_join(make_df(either_spark, **skewed), lookup_df, ["g"])
    assert_same_rows(
        collect_to_pandas(joined_df),
        skewed.assign(value=[values.get(g, np.nan) for g in skewed.g]),
    )


@pytest.mark.parametrize("distinct_rows", [800, 1])
def test_lookup_join_spreads_hot_key_across_partitions(tight_spark, distinct_rows):
    df = make_df(tight_spark, x=np.arange(800) % distinct_rows, g=np.ones(800, int))
    joined_df = lookup_join(df, make_df(tight_spark, g=[1], value=[7]), ["g"])
    result = collect_to_pandas(joined_df.withColumn("task", spark_partition_id()))
    assert (result.value == 7).all() and result.task.value_counts().max() < 500


def test_running_totals_accumulate_across_slices(either_spark, skewed):
    result = running_totals(
        make_df(either_spark, **skewed), ["id"], {"total": col("x")}, ["g"]
    )
    groups = skewed.groupby("g", dropna=False).x
    assert_same_rows(
        collect_to_pandas(result),
        skewed.assign(total=groups.cumsum(), total_all=groups.transform("sum")),
    )


def test_rank_by_value_does_not_reshuffle_sorted_rows(spark, skewed):
    plan = (
        rank_by_value(make_df(spark, **skewed), "x", "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Only the last row of each slice is still shuffled, before being broadcast.
    assert (
        plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition")
        == 2
    )
    assert plan.count("BroadcastExchange") == 2 and plan.index(
        "BroadcastExchange"
    ) < plan.index(" Exchange")


def test_percentile_rank_averages_ties(tight_spark, skewed):
    result = collect_to_pandas(
        rank_by_value(make_df(tight_spark, **skewed), "x", "id"), "id"
    )
    assert (
        result.place.to_list()
        == skewed.x.rank(method="first", ascending=False).to_list()
    )
    np.testing.assert_allclose(result.pct_rank, skewed.x.rank(pct=True))


def test_quantiles_are_exact(tight_spark, skewed):
    pdf = skewed.assign(
        x=skewed.x.where(skewed.id % 3 > 0, skewed.id / 7).mask(skewed.id % 11 == 0)
    ).dropna(subset="g")
    df = make_df(tight_spark, **pdf)
    result = collect_to_pandas(exact_quantiles(df, "x", {"q": 0.83}, ["g"]), "g")
    np.testing.assert_allclose(result.q, pdf.groupby("g").x.quantile(0.83))


def test_proportional_allocations_sum_to_total(spark):
    shares = collect_to_pandas(
        allocate_proportionally(spark.range(1, 8), ["id"], col("id"), 100, "share")
    )
    assert shares.share.sum() == 100
    assert (abs(shares.share - shares.id * 100 / 28) < 1).all()


def test_sum_partials_tree_aggregates_when_partitions_exceed_fan_in(spark):
    df = spark.range(0, 1000, 1, FAN_IN + 3)
    sums = sum_partials(
        df,
        lambda batch: [(7, np.array([batch.num_rows, batch["id"].to_numpy().sum()]))],
    )
    assert sums[7].tolist() == [1000, 499_500]


@pytest.mark.parametrize("size", [0, 1, 70_001, 120_000])
def test_exact_sample_has_requested_size(spark, size):
    df = spark.range(120_000)
    assert (
        df.where(
            sampling.exact_sample_condition(df, "id", size, 120_000, "test")
        ).count()
        == size
    )


def test_stratified_folds_are_balanced_and_independent_of_partitioning(
    spark, tight_spark
):
    def assign_folds(session, num_partitions):
        df = session.range(0, 503, 1, num_partitions).withColumn(
            "y", col("id") % 9 == 0
        )
        return collect_to_pandas(sampling.stratified_folds(df, "id", "y"), "id")

    result = assign_folds(spark, 1)
    pd.testing.assert_frame_equal(result, assign_folds(tight_spark, 7))
    sizes = pd.crosstab(result.fold, result.y, margins=True).drop("All")
    assert (sizes.max() - sizes.min()).max() == 1


def test_contiguous_folds_assign_remainder_to_first_folds(spark):
    assert collect_to_pandas(
        sampling.contiguous_folds(spark.range(7), "id", 3), "id"
    ).fold.to_list() == [0, 0, 0, 1, 1, 2, 2]


def test_apply_to_group_chunks_passes_group_aggregates_to_udf(spark, skewed):
    def filter_above_mean(pdf):
        return pdf.loc[pdf.x > pdf.mean_x, ["id"]]

    result = apply_to_group_chunks(
        make_df(spark, **skewed),
        ["g"],
        {"mean_x": avg("x")},
        filter_above_mean,
        "id bigint",
    )
    assert set(collect_to_pandas(result).id) == set(
        skewed.id[skewed.x > skewed.groupby("g").x.transform("mean")]
    )


def test_apply_to_whole_groups_handles_groups_spanning_partitions(spark, skewed):
    def subtract_mean(pdf):
        return pdf.assign(x=pdf.x - pdf.x.mean())[["id", "x"]]

    result = apply_to_whole_groups(
        make_df(spark, **skewed).repartition(7),
        ["g"],
        subtract_mean,
        "id bigint, x double",
    )
    expected = skewed.assign(
        x=skewed.x - skewed.groupby("g").x.transform("mean")
    ).dropna()
    assert_same_rows(collect_to_pandas(result), expected[["id", "x"]])


def test_fit_group_curves_requires_enough_distinct_x_values(spark):
    x = [1.0, 1.0, 1.0, 2.0, 2.0, 1000.0, 1001.0, 1002.0, 1004.0]
    y = [1.0, 2.0, 5.0, 5.0, 5.0, *(3 + 2 * value - value**2 for value in x[5:])]
    single_x_fit, linear_fit, quadratic_fit = (
        fit_group_curves(make_df(spark, g=list("aabbbcccc"), x=x, y=y), ["g"], "x", "y")
        .orderBy("g")
        .collect()
    )
    assert single_x_fit[2:] == (None,) * 6
    assert linear_fit[2:] == (5, 0, None, None, None, None)
    assert (quadratic_fit.c0, quadratic_fit.c1, quadratic_fit.c2) == pytest.approx(
        (3, 2, -1), abs=1e-6
    )


def test_concat_by_key_outer_joins_tables(spark):
    tables = {
        "left": make_df(spark, id=[1, 2], a=[10, 20]),
        "right": make_df(spark, id=[3, 2], b=["x", "y"]),
    }
    expected = [(1, "left", 10, None), (2, "all", 20, "y"), (3, "right", None, "x")]
    assert sorted(concat_by_key(tables, "id").collect()) == expected


def test_running_totals_process_large_partitions_in_bounded_slices(
    tight_spark, monkeypatch
):
    original_summed_within = ordering._summed_within

    def sum_with_row_limit(rows, scopes):
        if rows.num_rows > 40:
            raise MemoryError(f"{rows.num_rows} rows at once")
        return original_summed_within(rows, scopes)

    monkeypatch.setattr(ordering, "_summed_within", sum_with_row_limit)
    df = tight_spark.range(1000).withColumn("value", floor(col("id") / 130))
    result = rank_by_value(df, "value", "id").orderBy("place").toPandas()
    assert result.place.to_list() == list(range(1, 1001))
    assert result.running_total.to_list() == result.value.cumsum().to_list()
    assert result.pct_rank.to_list() == pytest.approx(
        result.value.rank(pct=True).to_list()
    )
