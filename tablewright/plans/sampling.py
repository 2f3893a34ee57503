"""Train/test splits, stratified folds and class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.text import binary_label
from tablewright.functions.vectors import FEATURES, KEY, LABEL
from tablewright.operators import resampling, sampling
from tablewright.operators.ordering import number_rows
from tablewright.operators.resampling import ClassBalance
from tablewright.operators.shape import filter_labelled
from tablewright.runtime import run_concurrently, materialize
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import is_binary, read_patient_points, read_table


def holdout_split_and_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag sales rows for a 20% test set, a 75% sample and a 10-row preview, each of exact size."""
    sales = read_table(spark, data_dir, "outlet_sales")
    n = sales.count()
    sizes = {
        "is_test": (n + 4) // 5,
        "in_sample": (3 * n + 2) // 4,
        "in_preview": min(10, n),
    }
    conditions = run_concurrently(
        spark,
        lambda name: sampling.exact_sample_condition(
            sales, "row_id", sizes[name], n, name
        ),
        sizes,
    )
    sample_flags = dict(zip(sizes, conditions))
    outputs = Outputs.of(spark, "holdout_split_and_sample", output_dir)
    outputs.tables(
        training=sales.filter(~sample_flags["is_test"]),
        test=sales.filter(sample_flags["is_test"]),
    )
    return sales.select("row_id").withColumns(sample_flags)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to five shuffled folds, stratified by label."""
    accounts = (
        read_table(spark, data_dir, "churn_accounts")
        .filter(is_binary("y"))
        .select("account_id", "y")
    )
    return sampling.stratified_folds(accounts, "account_id", "y")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the listings so that each adoption speed contributes equally to training."""
    listings = read_table(spark, data_dir, "pet_listings").filter(
        col("adoption_speed").isNotNull()
    )
    return resampling.with_class_weights(
        listings.select("pet_id", "adoption_speed"), "adoption_speed"
    )


def _to_patient_schema(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {"patient_id": col(KEY), "outcome": col(LABEL).cast("int")}
    ).select(*columns)


def _write_oversampled(
    balance: ClassBalance, synthetic: DataFrame, outputs: Outputs, extra_col: str
) -> DataFrame:
    """Write the balanced table and return the numbered synthetic samples with their parent and neighbour IDs."""
    synthetic = materialize(synthetic.drop("parent", "neighbor"))
    outputs.table("balanced", resampling.union_synthetic(balance.points, synthetic))
    numbered = number_rows(synthetic, [KEY], "point_no")
    return _to_patient_schema(
        numbered, "point_no", extra_col, "parent_id", "neighbor_id", "gap", FEATURES
    )


def smote_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the screenings with SMOTE, interpolating between minority-class nearest neighbours."""
    balance = ClassBalance.of(read_patient_points(spark, data_dir))
    outputs = Outputs.of(spark, "smote_oversampling", output_dir)
    return _write_oversampled(
        balance, resampling.smote(balance, k=15), outputs, "outcome"
    )


def borderline_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the screenings with Borderline-SMOTE, generating samples only near the class boundary."""
    balance = ClassBalance.of(read_patient_points(spark, data_dir))
    outputs = Outputs.of(spark, "borderline_oversampling", output_dir)
    return _write_oversampled(
        balance, resampling.borderline_smote(balance), outputs, "n_borderline"
    )


def adaptive_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the screenings with ADASYN, generating more samples where majority-class neighbours dominate."""
    balance = ClassBalance.of(read_patient_points(spark, data_dir))
    outputs = Outputs.of(spark, "adaptive_oversampling", output_dir)
    return _write_oversampled(balance, resampling.adasyn(balance), outputs, "outcome")


def cluster_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the screenings with k-means SMOTE, only in clusters where the minority class is well represented."""
    balance = ClassBalance.of(read_patient_points(spark, data_dir))
    outputs = Outputs.of(spark, "cluster_oversampling", output_dir)
    return _write_oversampled(
        balance, resampling.kmeans_smote(balance), outputs, "outcome"
    )


def random_undersampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the calls by randomly undersampling the majority class to the size of the minority class."""
    calls = read_table(spark, data_dir, "bank_calls")
    labelled = filter_labelled(
        calls.withColumns(
            {KEY: col("call_id"), LABEL: binary_label(col("y"), "yes", "no")}
        )
    )
    is_sampled = resampling.random_undersample(ClassBalance.of(labelled))
    Outputs.of(spark, "random_undersampling", output_dir).table(
        "calls", labelled.filter(is_sampled).select(*calls.columns)
    )
    return labelled.select("call_id", "y", is_sampled.alias("kept"))


def near_miss_undersampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the screenings with NearMiss, keeping the majority-class patients closest to the minority class."""
    undersampled = resampling.near_miss(
        ClassBalance.of(read_patient_points(spark, data_dir))
    )
    return _to_patient_schema(undersampled, "patient_id", "outcome", "mean_distance")


def tomek_link_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove majority-class patients in Tomek links (mutual nearest neighbours from opposite classes)."""
    links = resampling.tomek_links(
        ClassBalance.of(read_patient_points(spark, data_dir))
    )
    decisions = _to_patient_schema(
        links, "patient_id", "outcome", "nearest_id", "in_link", "kept"
    )
    cleaned = read_table(spark, data_dir, "patient_screenings").join(
        decisions.filter("kept"), "patient_id", "left_semi"
    )
    Outputs.of(spark, "tomek_link_cleaning", output_dir).table("patients", cleaned)
    return decisions


def cluster_centroid_undersampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the screenings by replacing the majority class with as many centroids as there are minority rows."""
    balance = ClassBalance.of(read_patient_points(spark, data_dir))
    centroids = materialize(resampling.cluster_centroids(balance)).withColumn(
        LABEL, lit(1.0 - balance.minority_label)
    )
    numbered = number_rows(balance.minority, [KEY], "point_no").unionByName(
        number_rows(centroids, [FEATURES], "point_no"), allowMissingColumns=True
    )
    return _to_patient_schema(numbered, "outcome", "point_no", "patient_id", FEATURES)
