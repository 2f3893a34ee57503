"""Data cleaning jobs: sparse column removal, imputation and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from tablewright.features.imputers import (
    MISSING_TEXT,
    NUMERIC_STRATEGIES,
    ImputerModel,
    TextImputer,
    compute_fill_values,
    require_no_nulls,
)
from tablewright.functions.vectors import KEY
from tablewright.operators import outliers
from tablewright.operators.ordering import number_rows
from tablewright.operators.shape import (
    columns_between,
    count_missing,
    melt,
    numeric_columns,
    points,
    text_columns,
)
from tablewright.runtime import create_local_df, materialize
from tablewright.sources.accounts import (
    MAX_NULLS_PER_ROW,
    MAX_NULL_FRACTION,
    attribute_null_shares,
    read_dense_numeric_accounts,
)
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import (
    NUM_TISSUE_FEATURES,
    has_sales,
    is_binary,
    read_table,
    read_recipe_points,
    read_tissue_points,
)

HEAVY_TAILED_BLOCK_COLUMNS = ["ave_rooms", "ave_bedrms", "ave_occup", "population"]
# Samples with more than this fraction of extreme features are treated as noise, not biological variation.
MAX_EXTREME_FRACTION = 0.2


def sparse_column_and_row_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop mostly null account columns, then drop training rows that still have too many nulls."""
    accounts_df = read_table(spark, data_dir, "churn_accounts")
    null_fractions = attribute_null_shares(accounts_df.filter(is_binary("y")))
    dense_columns = [
        name
        for name, fraction in null_fractions.items()
        if fraction <= MAX_NULL_FRACTION
    ]
    dropped_columns = [
        (name, fraction)
        for name, fraction in null_fractions.items()
        if name not in dense_columns
    ]

    outputs = Outputs.of(spark, "sparse_column_and_row_pruning", output_dir)
    outputs.table(
        "dropped_columns",
        create_local_df(spark, dropped_columns, "feature string, null_share double"),
    )
    filtered_df = accounts_df.select("account_id", *dense_columns, "y").filter(
        ~is_binary("y") | (count_missing(dense_columns) <= MAX_NULLS_PER_ROW)
    )
    pruned_df = outputs.table("accounts", filtered_df)
    return pruned_df.select(
        "account_id",
        is_binary("y").alias("is_training"),
        lit(len(numeric_columns(pruned_df, ["account_id", "y"]))).alias("n_numeric"),
        lit(len(text_columns(pruned_df))).alias("n_text"),
        count_missing(dense_columns).alias("n_missing"),
    ).withColumn("is_complete", col("n_missing") == 0)


def numeric_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fill values for each numeric null under four strategies, and write the mean-imputed accounts table."""
    accounts_df, columns = read_dense_numeric_accounts(spark, data_dir)
    fill_values = compute_fill_values(
        accounts_df.filter(is_binary("y")), columns, NUMERIC_STRATEGIES
    )
    outputs = Outputs.of(spark, "numeric_imputation", output_dir)
    imputed_df = outputs.table(
        "accounts", ImputerModel(fill_values["mean"]).transform(accounts_df)
    )
    require_no_nulls(imputed_df, columns)

    fill_values_df = create_local_df(
        spark,
        [
            (name, *(fill_values[strategy][name] for strategy in NUMERIC_STRATEGIES))
            for name in columns
        ],
        "feature string, by_mean double, by_median double, by_spread double, by_zero double",
    )
    missing_df = melt(accounts_df, columns, ["account_id"]).filter(
        col("value").isNull()
    )
    return missing_df.join(broadcast(fill_values_df), "feature").select(
        "account_id", *fill_values_df.columns
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical columns with their training mode and identifier columns with a placeholder."""
    sales_df = read_table(spark, data_dir, "outlet_sales")
    columns = text_columns(sales_df, ["outlet_location_type"])
    id_columns = ["item_identifier", "outlet_identifier"]
    imputed_df = sales_df.withColumn("n_gaps", count_missing(columns))
    categorical_columns = [name for name in columns if name not in id_columns]
    for imputer in (
        TextImputer(MISSING_TEXT, id_columns),
        TextImputer(columns=categorical_columns),
    ):
        imputed_df = imputer.fit(sales_df.filter(has_sales())).transform(imputed_df)
    return imputed_df.select(
        "row_id", *columns, (col("n_gaps") - count_missing(columns)).alias("n_filled")
    )


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tissue samples with an extreme z-score in any feature, or in more than 20% of features."""
    return outliers.with_extreme_counts(read_tissue_points(spark, data_dir)).select(
        col(KEY).alias("sample_id"),
        "max_abs_z",
        "n_extreme",
        (col("n_extreme") > 0).alias("drop_any"),
        (col("n_extreme") / NUM_TISSUE_FEATURES > MAX_EXTREME_FRACTION).alias(
            "drop_share"
        ),
    )


def iqr_outlier_treatment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag housing block values outside the IQR bounds and replace high outliers with the median."""
    blocks_df = read_table(spark, data_dir, "housing_blocks")
    iqr_bounds = outliers.compute_iqr_bounds(blocks_df, HEAVY_TAILED_BLOCK_COLUMNS)
    outputs = Outputs.of(spark, "iqr_outlier_treatment", output_dir)
    outputs.table("blocks_inside", outliers.filter_within_bounds(blocks_df, iqr_bounds))
    return outliers.flag_and_impute_outliers(blocks_df, "block_id", iqr_bounds)


def isolation_forest_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score census blocks with an isolation forest and flag the top 10% by anomaly score."""
    blocks_df = read_table(spark, data_dir, "housing_blocks")
    scored_df = outliers.isolation_scores(
        points(
            blocks_df, "block_id", columns_between(blocks_df, "med_inc", "longitude")
        )
    )
    anomaly_scores_df = materialize(
        scored_df.select(col(KEY).alias("block_id"), "score")
    )
    ranked_df = number_rows(anomaly_scores_df, [desc("score"), "block_id"])
    flags_df = ranked_df.withColumn(
        "is_outlier", col("place") <= anomaly_scores_df.count() // 10
    ).drop("place")
    inliers_df = blocks_df.join(
        flags_df.filter(~col("is_outlier")), "block_id", "left_semi"
    )
    Outputs.of(spark, "isolation_forest_outliers", output_dir).table(
        "ordinary_blocks", inliers_df
    )
    return flags_df


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlying concrete recipes using the local outlier factor (LOF) with 20 nearest neighbours."""
    lof_df = outliers.local_outlier_factors(read_recipe_points(spark, data_dir), k=20)
    return lof_df.withColumnRenamed(KEY, "mix_id").withColumn(
        "is_outlier", col("factor") > 1.5
    )
