"""Reshaping jobs: pivots, derived columns, grouped transforms and global ranking."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    log1p,
    month,
    try_divide,
    when,
)

from tablewright.functions.dates import parse_day_first_date
from tablewright.functions.numeric import count_true, floor_to, interval_label, row_mean
from tablewright.functions.text import binary_label, split_part
from tablewright.operators.groups import apply_to_whole_groups, with_group_summary
from tablewright.operators.ordering import exact_quantiles, rank_by_value
from tablewright.operators.shape import columns_between, melt, pivot_table
from tablewright.sources.tables import SALES, has_sales, read_labelled_sales, read_table

DECADES = range(1970, 2020, 10)


def binned_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate by marital status and age band, pivoted on call duration and channel."""
    calls_df = read_table(spark, data_dir, "bank_calls")
    median = exact_quantiles(calls_df, "duration", {"median": 0.5}).first()["median"]
    duration_prefix = when(col("duration") <= lit(median), "short_").when(
        col("duration").isNotNull(), "long_"
    )
    pivot_values = ["short_mobile", "short_landline", "long_mobile", "long_landline"]
    binned_df = calls_df.select(
        "marital",
        interval_label(col("age"), [0, 18, 80]).alias("age_band"),
        concat(duration_prefix, "contact").alias("cell"),
        binary_label(col("y"), "yes", "no").alias("accepted"),
    )
    rate_aggs = [
        avg(when(col("cell") == value, col("accepted"))).alias(value)
        for value in pivot_values
    ]
    valid_df = binned_df.dropna().where(col("cell").isin(pivot_values))
    return valid_df.groupBy("marital", "age_band").agg(
        count("*").alias("n_calls"), *rate_aggs
    )


def decade_totals_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by item type, pivoted on the decade in which the outlet opened."""
    year = col("outlet_establishment_year")
    sales_df = read_table(spark, data_dir, "outlet_sales").where(
        col("item_type").isNotNull() & year.isNotNull()
    )
    decade = floor_to(year, 10)
    pivot_column = when(
        decade.isin(*DECADES), format_string("sales_%ds", decade)
    ).otherwise("sales_other")
    pivot_values = [*(f"sales_{start}s" for start in DECADES), "sales_other"]
    return pivot_table(
        sales_df, ["item_type"], pivot_column, pivot_values, F.sum(SALES)
    ).fillna(0.0)


def melt_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the concrete tests to one row per mix and measurement, keeping nulls."""
    mixes_df = read_table(spark, data_dir, "concrete_mixes")
    melted_df = melt(
        mixes_df,
        columns_between(mixes_df, "cement", "compressive_strength"),
        ["mix_id"],
    )
    return melted_df.select("mix_id", "feature", col("value").alias("amount"))


def derived_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratios, logs, row-wise statistics, string features, group means and frequencies for each sales row."""
    sales_df = read_table(spark, data_dir, "outlet_sales")
    num_rows_with_outlet = sales_df.where(col("outlet_identifier").isNotNull()).count()
    outlet_aggs = {
        "outlet_mean_price": avg("item_mrp"),
        "outlet_share": count("*") / num_rows_with_outlet,
    }
    measures = [col(name) for name in ("item_weight", "item_visibility", "item_mrp")]
    return with_group_summary(sales_df, ["outlet_identifier"], outlet_aggs).select(
        "row_id",
        try_divide("item_mrp", "item_weight").alias("price_per_weight"),
        log1p(SALES).alias("log_sales"),
        count_true(measure > 0 for measure in measures).alias("n_positive"),
        row_mean(measures).alias("row_mean"),
        split_part(col("outlet_type"), " ", 0, pieces=2).alias("outlet_family"),
        split_part(col("outlet_type"), " ", 1, pieces=2).alias("outlet_level"),
        concat("item_type", lit("_"), "outlet_size").alias("type_and_size"),
        *outlet_aggs,
    )


def group_center_and_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre price and sales within each outlet, and divide each price by the outlet's total sales.

    Use `operators.groups.apply_to_group_chunks` to apply custom per-group functions in the same way.
    """
    sales_df = read_table(spark, data_dir, "outlet_sales").select(
        "row_id", "outlet_identifier", "item_mrp", SALES
    )
    outlet_aggs = {
        "mean_price": avg("item_mrp"),
        "mean_sales": avg(SALES),
        "total_sales": F.sum(SALES),
    }
    return with_group_summary(sales_df, ["outlet_identifier"], outlet_aggs).select(
        "row_id",
        (col("item_mrp") - col("mean_price")).alias("centered_price"),
        (col(SALES) - col("mean_sales")).alias("centered_sales"),
        try_divide("item_mrp", "total_sales").alias("price_over_sales"),
    )


def _drop_outliers_and_center(outlet: pd.DataFrame) -> pd.DataFrame:
    q1, q3 = outlet[SALES].quantile([0.25, 0.75])
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    inliers_pdf = outlet[outlet[SALES].between(q1 - iqr_margin, q3 + iqr_margin)]
    return inliers_pdf[["row_id", "outlet_identifier"]].assign(
        n_group=len(outlet),
        n_kept=len(inliers_pdf),
        centered_sales=inliers_pdf[SALES] - inliers_pdf[SALES].mean(),
        price_over_sales=inliers_pdf.item_mrp
        / (inliers_pdf[SALES].sum() or float("nan")),
    )


def outlet_whole_group_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a pandas function to each full outlet group to drop sales outside its IQR bounds and centre the rest."""
    sales_df = read_table(spark, data_dir, "outlet_sales").select(
        "row_id", "outlet_identifier", "item_mrp", SALES
    )
    schema = """
        row_id bigint, outlet_identifier string, n_group bigint, n_kept bigint,
        centered_sales double, price_over_sales double
    """
    return apply_to_whole_groups(
        sales_df, ["outlet_identifier"], _drop_outliers_and_center, schema
    )


def global_rank_and_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales in descending order, adding percentile ranks, running totals and a top-ten flag."""
    sales_df = read_labelled_sales(spark, data_dir).select("row_id", SALES)
    return (
        rank_by_value(sales_df, SALES, "row_id")
        .drop(SALES)
        .withColumn("in_top_ten", col("place") <= 10)
    )


def staff_text_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first birth dates and split phone numbers; malformed values become null."""
    staff_df = read_table(spark, data_dir, "staff_records")
    staff_df = staff_df.withColumn(
        "birth_date", parse_day_first_date(col("date_of_birth"))
    )
    phone_parts = enumerate(("phone_area", "phone_exchange", "phone_line"))
    return staff_df.select(
        "staff_id",
        "birth_date",
        F.year("birth_date").alias("birth_year"),
        month("birth_date").alias("birth_month"),
        concat(floor_to(F.year("birth_date"), 10).cast("string"), lit("s")).alias(
            "birth_decade"
        ),
        *[
            split_part(col("phone_number"), "-", position).alias(name)
            for position, name in phone_parts
        ],
    )


def distinct_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of item attributes with their training and scoring row counts."""
    attributes = ["item_identifier", "item_type", "item_fat_content", "item_weight"]
    return (
        read_table(spark, data_dir, "outlet_sales")
        .groupBy(*attributes)
        .agg(
            F.min("row_id").alias("first_row_id"),
            count_if(has_sales()).alias("n_train"),
            count_if(~has_sales()).alias("n_score"),
        )
        .select("first_row_id", *attributes, "n_train", "n_score")
    )
