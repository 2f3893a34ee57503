"""Classifiers for diabetes screenings and tissue samples."""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, exp, lit, pmod

from tablewright.errors import InvalidTrainingDataError
from tablewright.features.resamplers import (
    NearMiss,
    RandomUndersampler,
    Smote,
    TomekCleaner,
)
from tablewright.features.scalers import StandardScaler
from tablewright.features.selection import PrincipalComponents
from tablewright.functions.numeric import zero_to_null
from tablewright.functions.vectors import FEATURES, KEY, LABEL, PROBABILITY
from tablewright.models.bayes import GaussianBayes
from tablewright.models.boosting import NO_SPLIT, AdaBoost, Boosting
from tablewright.models.linear import Logistic
from tablewright.models.mllib import DecisionTree, tree_splits
from tablewright.models.outputs import importance_table
from tablewright.models.pipeline import Pipeline
from tablewright.models.recipes import balanced_logistic, filled_numbers
from tablewright.models.validation import fit_and_score
from tablewright.operators.metrics import binary_scores
from tablewright.operators.ordering import report_row_number
from tablewright.operators.outliers import with_extreme_counts
from tablewright.operators.resampling import ClassBalance
from tablewright.operators.sampling import modulo_holdout
from tablewright.operators.shape import (
    to_examples,
    select_predictions,
    union_model_predictions,
    union_with_source,
)
from tablewright.plans.cleaning import MAX_EXTREME_FRACTION
from tablewright.runtime import create_local_df, materialize
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import (
    PATIENT_FEATURES,
    NUM_TISSUE_FEATURES,
    is_binary,
    read_patient_points,
    read_table,
    read_tissue_points,
)
from tablewright.stages import fit_all

# Columns that encode a missing measurement as 0.
ZERO_AS_MISSING_COLUMNS = (
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
)


def _read_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    screenings = read_table(spark, data_dir, "patient_screenings").filter(
        is_binary("outcome")
    )
    cleaned = screenings.withColumns(
        {name: zero_to_null(name) for name in ZERO_AS_MISSING_COLUMNS}
    )
    return to_examples(cleaned, "patient_id", PATIENT_FEATURES, "outcome")


def diabetes_tree_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score holdout patients with an unpruned decision tree and a shallow tree trained on SMOTE-balanced data."""
    examples, is_holdout = _read_screenings(spark, data_dir), pmod(KEY, 10) < 3
    examples = filled_numbers().fit(examples.filter(~is_holdout)).transform(examples)
    training = examples.filter(~is_holdout)
    oversampled = materialize(Smote(k=15).resample(training))
    deep_tree, shallow_tree = fit_all(
        [(DecisionTree(), training), (DecisionTree(depth=5), oversampled)]
    )
    models = {"deep": deep_tree, "balanced": shallow_tree}
    scored = {
        name: tree.transform(examples.filter(is_holdout))
        for name, tree in models.items()
    }

    outputs = Outputs.of(spark, "diabetes_tree_screening", output_dir)
    predictions = outputs.table(
        "predictions", union_model_predictions(scored, "patient_id")
    )
    class_aggs = [
        F.count("*").alias("n"),
        (1 - avg(LABEL)).alias("share_healthy"),
        avg(LABEL).alias("share_ill"),
    ]
    outputs.tables(
        class_shares=union_with_source(
            {"before": training, "after": oversampled}, "stage"
        )
        .groupBy("stage")
        .agg(*class_aggs),
        scores=binary_scores(predictions, ["model"]),
        splits=tree_splits(
            spark, outputs.model("shallow_tree", shallow_tree.model), PATIENT_FEATURES
        ),
        importances=importance_table(spark, PATIENT_FEATURES, shallow_tree.importances),
    )
    return predictions


def balanced_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of a class-balanced logistic regression on standardized features."""
    examples = _read_screenings(spark, data_dir)
    terms = {}
    if ClassBalance.of(examples).n_minority:
        model = balanced_logistic().fit(examples)["model"]
        terms = dict(zip(PATIENT_FEATURES, model.coefficients)) | {
            "intercept": model.intercept
        }
    coefficients = create_local_df(
        spark, terms.items(), "term string, coefficient double"
    )
    return coefficients.withColumn("odds_ratio", exp("coefficient"))


def gaussian_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 20% holdout set of patients with Gaussian naive Bayes."""
    patients = read_patient_points(spark, data_dir)
    is_holdout = modulo_holdout(KEY, 5)
    try:
        model = GaussianBayes().fit(patients.filter(~is_holdout))
    except InvalidTrainingDataError:
        return create_local_df(
            spark,
            [],
            "patient_id bigint, actual int, probability double, predicted int",
        )
    return select_predictions(
        model.transform(patients.filter(is_holdout)), "patient_id", "int", PROBABILITY
    )


def screening_balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank class-balancing methods by the balanced accuracy of a logistic regression on a 20% holdout set."""
    base_pipeline = Pipeline({"scale": StandardScaler()})
    resamplers = {
        "smote": Smote(),
        "undersample": RandomUndersampler(),
        "near_miss": NearMiss(),
        "tomek": TomekCleaner(),
    }
    candidates = {
        "none": base_pipeline.then(model=Logistic()),
        "class_weights": base_pipeline.then(model=Logistic(balanced=True)),
        **{
            name: base_pipeline.then(balance=resampler, model=Logistic())
            for name, resampler in resamplers.items()
        },
    }
    _, scored = fit_and_score(
        candidates, read_patient_points(spark, data_dir), modulo_holdout(KEY, 5)
    )
    predictions = union_with_source(
        {name: select_predictions(df, "patient_id") for name, df in scored.items()},
        "method",
    )
    rank = report_row_number(desc("balanced_accuracy"), "method")
    return binary_scores(predictions, ["method"]).withColumn("place", rank)


def adaboost_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to 50 AdaBoost stumps on the screenings and report each round's split, weight and training error."""
    patients = read_patient_points(spark, data_dir)
    rows = []
    if not patients.isEmpty():
        model = AdaBoost().fit(patients)
        stumps = zip(
            model.feature[:, 0],
            model.cut[:, 0],
            model.value,
            model.staged_errors(patients),
        )
        for round_no, (feature_idx, split_bin, (left, right), train_error) in enumerate(
            stumps, start=1
        ):
            threshold = (
                sys.float_info.max
                if split_bin == NO_SPLIT
                else model.edges[feature_idx][split_bin]
            )
            alpha = abs(left)
            split = (
                PATIENT_FEATURES[feature_idx],
                threshold,
                int(left > 0),
                int(right > 0),
            )
            is_perfect_fit = alpha == 1 and round_no == len(model.value)
            rows.append(
                (
                    round_no,
                    *split,
                    0.0 if is_perfect_fit else 1 / (1 + math.exp(alpha)),
                    alpha,
                    train_error,
                )
            )
    schema = """
        round_no int, feature string, threshold double, left_class int, right_class int,
        weighted_error double, alpha double, train_error double
    """
    return create_local_df(spark, rows, schema)


def tumor_pca_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict malignancy with two boosted models: one on all features, one on the top principal components."""
    samples = with_extreme_counts(read_tissue_points(spark, data_dir))
    valid_samples = samples.filter(
        (col("n_extreme") / NUM_TISSUE_FEATURES <= MAX_EXTREME_FRACTION)
        & is_binary("malignant")
    )
    examples = materialize(to_examples(valid_samples, KEY, [FEATURES], "malignant"))
    base_pipeline = Pipeline({"scale": StandardScaler()})
    candidates = {
        "full": base_pipeline.then(model=Boosting()),
        "reduced": base_pipeline.then(pca=PrincipalComponents(0.85), model=Boosting()),
    }
    models, scored = fit_and_score(candidates, examples, modulo_holdout(KEY, 5))
    feature_counts = {
        name: lit(len(model["model"].importances)).alias("n_features")
        for name, model in models.items()
    }
    combined = union_with_source(
        {
            name: select_predictions(scored[name], "sample_id", "int", count)
            for name, count in feature_counts.items()
        }
    )

    outputs = Outputs.of(spark, "tumor_pca_boosting", output_dir)
    predictions = outputs.table(
        "predictions",
        combined.select("model", "sample_id", "n_features", "actual", "predicted"),
    )
    feature_names = [f"measure_{i}" for i in range(1, NUM_TISSUE_FEATURES + 1)]
    outputs.tables(
        scores=binary_scores(predictions, ["model"]),
        importances=importance_table(
            spark, feature_names, models["full"]["model"].importances
        ),
    )
    return predictions
