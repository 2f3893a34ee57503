"""Scaling, binning and encoding jobs that fit on labelled rows and transform all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, lit, struct, try_divide

from tablewright.features.assembly import AssembleFeatures, PolynomialFeatures
from tablewright.features.binning import Binner, Truncate, bin_indicators
from tablewright.features.encoders import (
    ACTIVE,
    CrossFittedTargetEncoder,
    WeightOfEvidenceEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    SmoothedTargetEncoder,
)
from tablewright.features.group_means import GroupMeans
from tablewright.features.imputers import NumericImputer
from tablewright.features.scalers import (
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
    L2Normalizer,
    YeoJohnson,
)
from tablewright.functions.numeric import zero_to_null
from tablewright.functions.text import binary_label
from tablewright.functions.vectors import (
    FEATURES,
    KEY,
    constant_vector,
    explode_features,
)
from tablewright.models.pipeline import Pipeline
from tablewright.models.recipes import filled_numbers
from tablewright.operators.moments import rescale_features
from tablewright.operators.shape import (
    columns_between,
    to_examples,
    filter_labelled,
    melt,
    name_at,
    points,
    text_columns,
)
from tablewright.runtime import run_concurrently, create_local_df
from tablewright.sources.accounts import read_dense_numeric_accounts
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import SALES, binary, has_sales, read_table
from tablewright.stages import fit_all

SALES_CODE_COLUMNS = {
    "item_identifier": "item_code",
    "item_type": "item_type_code",
    "outlet_identifier": "outlet_code",
    "outlet_size": "outlet_size_code",
}
# Account attributes whose cardinality is too high to treat as categorical without binning.
WIDE_RANGE_COLUMNS = ("var28", "var38")


def standard_and_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard (mean/stddev) and robust (median/IQR) scaling to weight, visibility and price."""
    aliases = {
        "item_weight": "weight",
        "item_visibility": "visibility",
        "item_mrp": "price",
    }
    sales_df = read_table(spark, data_dir, "outlet_sales")
    examples_df = AssembleFeatures(list(aliases)).transform(
        to_examples(sales_df, "row_id", list(aliases), SALES)
    )
    scalers = {"standard": StandardScaler(), "robust": RobustScaler()}
    models = run_concurrently(
        spark, lambda scaler: scaler.fit(filter_labelled(examples_df)), scalers.values()
    )
    scaled_df = examples_df.withColumns(
        {
            strategy: rescale_features(model.centre, model.scale)
            for strategy, model in zip(scalers, models)
        }
    )
    scaled_columns = [
        col(strategy)[i].alias(f"{name}_{strategy}")
        for strategy in scalers
        for i, name in enumerate(aliases.values())
    ]
    return scaled_df.select(col(KEY).alias("row_id"), *scaled_columns)


def minmax_and_unit_length_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each dense numeric attribute using its training range, and L2-normalize each account."""
    accounts_df, columns = read_dense_numeric_accounts(spark, data_dir)
    examples_df = to_examples(accounts_df, "account_id", columns, binary("y"))
    imputed_df = (
        filled_numbers().fit(filter_labelled(examples_df)).transform(examples_df)
    )
    minmax_model = MinMaxScaler().fit(filter_labelled(imputed_df))
    scaled_df = L2Normalizer().transform(
        imputed_df.withColumn(
            "minmax", rescale_features(minmax_model.centre, minmax_model.scale)
        )
    )
    return explode_features(scaled_df, KEY, "minmax").select(
        col(KEY).alias("account_id"),
        name_at(columns, col("position")).alias("feature"),
        get("minmax", "position").alias("minmax"),
        col("value").alias("unit"),
    )


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a per-column Yeo-Johnson transform to make dense numeric account attributes approximately normal."""
    accounts_df, columns = read_dense_numeric_accounts(spark, data_dir)
    examples_df = AssembleFeatures(columns).transform(
        to_examples(accounts_df, "account_id", columns, binary("y"))
    )
    model = YeoJohnson().fit(filter_labelled(examples_df))
    position = col("position")
    return (
        explode_features(model.transform(examples_df), KEY)
        .filter(
            col("value").isNotNull() & (constant_vector(model.varies)[position] == 1)
        )
        .select(
            col(KEY).alias("account_id"),
            name_at(columns, position).alias("feature"),
            constant_vector(model.exponent)[position].alias("exponent"),
            col("value").alias("transformed"),
        )
    )


def one_hot_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the accounts' string columns, which have thousands of categories, in sparse form."""
    accounts_df = read_table(spark, data_dir, "churn_accounts")
    examples_df = to_examples(
        accounts_df, "account_id", text_columns(accounts_df), binary("y")
    )
    model = OneHotEncoder().fit(filter_labelled(examples_df))
    Outputs.of(spark, "one_hot_encoding", output_dir).table(
        "indicators", model.legend()
    )
    return model.transform(examples_df).select(
        col(KEY).alias("account_id"), lit(model.width).alias("width"), ACTIVE
    )


def _read_sales_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_examples(
        read_table(spark, data_dir, "outlet_sales"),
        "row_id",
        list(SALES_CODE_COLUMNS),
        SALES,
    )


def _select_sales_codes(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(KEY, *SALES_CODE_COLUMNS).withColumnsRenamed(
        {KEY: "row_id", **SALES_CODE_COLUMNS}
    )


def smoothed_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode items and outlets with mean sales, smoothing rare categories towards the global mean."""
    examples_df = _read_sales_categories(spark, data_dir)
    return _select_sales_codes(
        SmoothedTargetEncoder().fit(examples_df).transform(examples_df)
    )


def cross_fitted_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode items and outlets with out-of-fold mean sales to prevent target leakage."""
    examples_df = _read_sales_categories(spark, data_dir)
    encoder = CrossFittedTargetEncoder(shuffle=False)
    return _select_sales_codes(
        encoder.training_rows(encoder.fit(examples_df), examples_df)
    )


def weight_of_evidence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical call feature as its weight of evidence (WoE) for offer acceptance."""
    calls_df = read_table(spark, data_dir, "bank_calls")
    columns = text_columns(calls_df, ["y"])
    examples_df = to_examples(
        calls_df, "call_id", columns, binary_label(col("y"), "yes", "no")
    )
    melted_df = melt(
        WeightOfEvidenceEncoder().fit(examples_df).transform(examples_df),
        columns,
        [KEY],
    )
    return melted_df.select(
        col(KEY).alias("call_id"), "feature", col("value").alias("woe")
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode items and item types by sort order (training rows) and by first appearance (all rows)."""
    source_columns = {"item": col("item_identifier"), "type": col("item_type")}
    input_columns = {
        f"{name}_{order}": column
        for order in ("sorted", "first")
        for name, column in source_columns.items()
    }
    examples_df = to_examples(
        read_table(spark, data_dir, "outlet_sales").withColumns(input_columns),
        "row_id",
        list(input_columns),
        SALES,
    )
    encoders = fit_all(
        [
            (
                OrdinalEncoder(["item_sorted", "type_sorted"]),
                filter_labelled(examples_df),
            ),
            (
                OrdinalEncoder(["item_first", "type_first"], by_appearance=True),
                examples_df,
            ),
        ]
    )
    for encoder in encoders:
        examples_df = encoder.transform(examples_df)
    return examples_df.select(
        col(KEY).alias("row_id"), *[col(name).cast("long") for name in input_columns]
    )


def numeric_binning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretize listing age, fee and photo count into five equal-width and five equal-frequency bins."""
    listings_df = read_table(spark, data_dir, "pet_listings")
    columns = ["age", "fee", "photo_amt"]
    strategies = ["uniform", "quantile"]
    num_bins = 5
    train_df = listings_df.filter(col("adoption_speed").isNotNull())
    models = dict(
        zip(
            strategies,
            fit_all(
                [
                    (Binner(columns, strategy, num_bins), train_df)
                    for strategy in strategies
                ]
            ),
        )
    )
    bin_structs = [
        struct(
            lit(name).alias("feature"),
            *[
                models[strategy].bin_of(name).alias(f"{strategy}_bin")
                for strategy in strategies
            ],
        )
        for name in columns
    ]
    binned_df = listings_df.select("pet_id", inline(array(*bin_structs)))

    edges = [
        (name, strategy, models[strategy].edges[name])
        for name in columns
        for strategy in strategies
    ]
    labels = {
        f"{strategy}_label": col(f"{strategy}_bin").cast("string")
        for strategy in strategies
    }
    indicators = {
        f"{strategy}_indicators": bin_indicators(col(f"{strategy}_bin"), num_bins)
        for strategy in strategies
    }
    Outputs.of(spark, "numeric_binning", output_dir).tables(
        edges=create_local_df(
            spark, edges, "feature string, strategy string, edges array<double>"
        ),
        encoded_bins=binned_df.withColumns(labels | indicators),
    )
    return binned_df


def polynomial_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the eight housing block features into all polynomial terms up to degree two."""
    blocks_df = read_table(spark, data_dir, "housing_blocks")
    columns = columns_between(blocks_df, "med_inc", "longitude")
    expansion = PolynomialFeatures(len(columns))
    terms_df = create_local_df(
        spark, enumerate(expansion.names(columns)), "position int, term string"
    )
    Outputs.of(spark, "polynomial_features", output_dir).table("terms", terms_df)
    expanded_df = expansion.transform(points(blocks_df, "block_id", columns))
    return expanded_df.withColumnsRenamed({KEY: "block_id", FEATURES: "terms"})


def range_routed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize numeric attributes (bin wide-range columns, truncate the rest) and target-encode them."""
    accounts_df, columns = read_dense_numeric_accounts(spark, data_dir)
    examples_df = to_examples(accounts_df, "account_id", columns, binary("y"))
    binner = Binner(
        [name for name in columns if name in WIDE_RANGE_COLUMNS],
        decimals=None,
        slack=1e-6,
    )
    discretizer = Pipeline(
        {"fill": NumericImputer(), "bin": binner, "truncate": Truncate(columns)}
    )
    examples_df = discretizer.fit(filter_labelled(examples_df)).transform(examples_df)
    encoded_df = (
        SmoothedTargetEncoder(columns)
        .fit(examples_df)
        .transform(examples_df.withColumn("categories", array(*columns)))
    )
    return melt(encoded_df, columns, [KEY, "categories"]).select(
        col(KEY).alias("account_id"),
        "feature",
        col("categories")[col("position")].cast("long").alias("category"),
        col("value").alias("encoded"),
    )


def visibility_ratio_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Look up training group means for rows without sales. If `strict` is set, unseen groups raise an error."""
    sales_df = read_table(spark, data_dir, "outlet_sales")
    sales_df = sales_df.withColumn("item_visibility", zero_to_null("item_visibility"))
    group_means = GroupMeans(
        ["item_type", "outlet_type"], ["item_visibility", SALES], strict
    ).fit(sales_df.filter(has_sales()))
    Outputs.of(spark, "visibility_ratio_lookup", output_dir).model(
        "group_means", group_means
    )
    return group_means.transform(sales_df.filter(~has_sales())).select(
        "row_id",
        "group_seen",
        col("mean_item_visibility").alias("group_visibility"),
        col(f"mean_{SALES}").alias("group_sales"),
        try_divide("item_visibility", "mean_item_visibility").alias("visibility_ratio"),
    )
