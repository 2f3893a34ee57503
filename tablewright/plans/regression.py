"""Regression jobs for house values, concrete strength and salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, lit, try_divide

from tablewright.features.assembly import PolynomialFeatures
from tablewright.features.scalers import StandardScaler, YeoJohnson
from tablewright.functions.draws import fingerprint
from tablewright.functions.numeric import clip, relative_error
from tablewright.functions.vectors import FEATURES, KEY, LABEL, PREDICTION, to_vector
from tablewright.models.linear import LeastSquares
from tablewright.models.nearest import NearestNeighbors
from tablewright.models.pipeline import Pipeline
from tablewright.models.recipes import filled_numbers
from tablewright.models.validation import Experiment, fit_and_score, fold_splits
from tablewright.operators.metrics import regression_scores
from tablewright.operators.outliers import with_extreme_counts
from tablewright.operators.sampling import FOLD, contiguous_folds, modulo_holdout
from tablewright.operators.shape import (
    columns_between,
    to_examples,
    filter_labelled,
    select_predictions,
    points,
    union_with_source,
)
from tablewright.plans.cleaning import HEAVY_TAILED_BLOCK_COLUMNS
from tablewright.runtime import create_local_df, materialize
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import read_table


def house_value_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop blocks with nulls or outliers, fit linear and quadratic price models, and score a 20% holdout set."""
    blocks_df = read_table(
        spark, data_dir, "housing_blocks", col("med_house_val").isNotNull()
    ).dropna()
    columns = columns_between(blocks_df, "med_inc", "longitude", ["ave_rooms"])
    outlier_counts_df = with_extreme_counts(
        blocks_df.withColumn(FEATURES, to_vector(HEAVY_TAILED_BLOCK_COLUMNS))
    )
    inliers_df = outlier_counts_df.filter(col("n_extreme") == 0)
    examples_df = materialize(points(inliers_df, "block_id", columns, "med_house_val"))
    is_holdout = modulo_holdout(KEY, 5)

    preprocessing = Pipeline({"scale": StandardScaler()})
    expansion = PolynomialFeatures(len(columns))
    candidates = {
        "linear": preprocessing.then(model=LeastSquares()),
        "quadratic": preprocessing.then(terms=expansion, model=LeastSquares()),
    }
    models, scored_by_model = fit_and_score(candidates, examples_df, is_holdout)
    min_label, max_label = (
        examples_df.filter(~is_holdout).agg(F.min(LABEL), F.max(LABEL)).first()
    )
    clipped_prediction = clip(col(PREDICTION), min_label, max_label)
    predictions_by_model, coefficients = {}, []
    for name, terms in {
        "linear": columns,
        "quadratic": expansion.names(columns),
    }.items():
        model = models[name]["model"]
        coefficients.append((name, "intercept", model.intercept))
        coefficients += [
            (name, term, value)
            for term, value in zip(terms, model.coefficients)
            if term != "1"
        ]
        predictions_by_model[name] = (
            select_predictions(
                scored_by_model[name].withColumn(PREDICTION, clipped_prediction),
                "block_id",
                "double",
            )
            .withColumn("rel_error", relative_error(col("predicted"), col("actual")))
            .withColumn("train_r2", lit(model.r2).cast("double"))
        )

    predictions_df = union_with_source(predictions_by_model)
    Outputs.of(spark, "house_value_regression", output_dir).tables(
        coefficients=create_local_df(
            spark, coefficients, "model string, term string, coefficient double"
        ),
        scores=regression_scores(predictions_df, ["model"]),
    )
    return predictions_df


def cross_validated_regression(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate a concrete strength regression on contiguous folds, refitting the imputer for each fold."""
    mixes_df = read_table(spark, data_dir, "concrete_mixes")
    examples_df = filter_labelled(
        to_examples(
            mixes_df,
            "mix_id",
            columns_between(mixes_df, "cement", "age"),
            "compressive_strength",
        )
    )
    num_rows = examples_df.count()
    if num_rows < folds:
        schema = "fold int, n_train bigint, n_test bigint, rmse double, mae double, mean_rmse double"
        return create_local_df(spark, [], schema)
    pipeline = filled_numbers().then(model=LeastSquares())
    cv_result = Experiment(
        fold_splits(contiguous_folds(examples_df, KEY, folds), folds)
    ).run({"least_squares": pipeline})
    return regression_scores(cv_result.predictions, [FOLD]).select(
        FOLD,
        (num_rows - col("n")).alias("n_train"),
        col("n").alias("n_test"),
        "rmse",
        "mae",
        avg("rmse").over(Window.partitionBy()).alias("mean_rmse"),
    )


def salary_neighbor_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries in the validation file with k-NN regression (k=20) fitted on the training file."""
    categorical_columns = ["university", "job_role", "cert"]
    columns = ["source_file", "experience", *categorical_columns]
    staff_df = to_examples(
        read_table(spark, data_dir, "staff_records"), "staff_id", columns, "salary"
    ).dropna()
    staff_df = staff_df.withColumn(FEATURES, array("experience"))
    is_train = col("source_file") == "train"
    # Comparing category hashes ranks neighbours the same way as one-hot encoding, regardless of cardinality.
    encoded_features = concat(FEATURES, array(*map(fingerprint, categorical_columns)))
    staff_df = (
        YeoJohnson()
        .fit(staff_df.filter(is_train))
        .transform(staff_df)
        .withColumn(FEATURES, encoded_features)
    )

    estimator = NearestNeighbors(
        20,
        classifies=False,
        metric="manhattan",
        decimals=9,
        categories=len(categorical_columns),
    )
    scored_df = estimator.fit(staff_df.filter(is_train)).transform(
        staff_df.filter(col("source_file") == "valid")
    )
    predictions_df = select_predictions(scored_df, "staff_id", "double").withColumns(
        {
            "actual": col("actual").cast("int"),
            "pct_error": F.abs(try_divide(col("predicted") - col("actual"), "actual")),
        }
    )
    outputs = Outputs.of(spark, "salary_neighbor_estimate", output_dir)
    predictions_df = outputs.table("estimates", predictions_df)
    outputs.table("scores", regression_scores(predictions_df))
    return predictions_df
