"""Classification jobs for offer acceptance, pet adoption and employee attrition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, pmod, stddev_pop

from tablewright.features.assembly import NumericAssembler, PolynomialKernelMap
from tablewright.features.binning import Binner
from tablewright.features.encoders import WeightOfEvidenceEncoder, SmoothedTargetEncoder
from tablewright.features.imputers import NumericImputer
from tablewright.features.resamplers import MODEL_RECALL, Smote
from tablewright.features.scalers import StandardScaler, YeoJohnson
from tablewright.functions.text import binary_label
from tablewright.functions.vectors import KEY, LABEL, PROBABILITY
from tablewright.models.bayes import GaussianBayes
from tablewright.models.boosting import AdaBoost, Boosting
from tablewright.models.deep_forest import DeepForest
from tablewright.models.ensembles import Bagging, Stacking, Voting
from tablewright.models.linear import MARGIN, CalibratedSVM, Logistic
from tablewright.models.nearest import NearestNeighbors
from tablewright.models.pipeline import FittedPipeline, Pipeline
from tablewright.models.tree_growth import GREATEST_DEPTH
from tablewright.models.validation import fit_and_score
from tablewright.operators.metrics import (
    binary_scores,
    confusion_counts,
    confusion_matrix,
)
from tablewright.operators.ordering import report_row_number
from tablewright.operators.sampling import modulo_holdout
from tablewright.operators.shape import (
    columns_between,
    to_examples,
    filter_labelled,
    select_predictions,
    union_model_predictions,
)
from tablewright.sources.outputs import Outputs
from tablewright.sources.tables import binary, read_table

# Call duration leaks the target, and the two economic indicators are redundant with euribor3m.
UNUSED_CALL_COLUMNS = ("duration", "emp_var_rate", "cons_price_idx")


def deposit_response_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float | None = MODEL_RECALL,
) -> DataFrame:
    """Predict deposit offer acceptance with k-NN and naive Bayes classifiers trained on SMOTE-balanced data.

    The k-NN classifier uses exact search; `recall` is the minimum recall of SMOTE's neighbour search.
    """
    calls_df = read_table(spark, data_dir, "bank_calls")
    mean, stddev = calls_df.agg(avg("campaign"), stddev_pop("campaign")).first()
    inliers_df = calls_df.filter(F.abs(col("campaign") - lit(mean)) < 2 * lit(stddev))
    columns = columns_between(calls_df, "age", "euribor3m", UNUSED_CALL_COLUMNS)
    examples_df = filter_labelled(
        to_examples(inliers_df, "call_id", columns, binary_label(col("y"), "yes", "no"))
    )
    preprocessing = Pipeline(
        {
            "fill": NumericImputer(),
            "encode": WeightOfEvidenceEncoder(),
            "assemble": NumericAssembler(),
            "power": YeoJohnson(),
            "smote": Smote(k=50, recall=recall),
        }
    )
    candidates = {
        "neighbors": preprocessing.then(model=NearestNeighbors(7)),
        "bayes": preprocessing.then(model=GaussianBayes()),
    }
    _, scored_by_model = fit_and_score(candidates, examples_df, modulo_holdout(KEY, 5))

    outputs = Outputs.of(spark, "deposit_response_models", output_dir)
    predictions_df = outputs.table(
        "predictions", union_model_predictions(scored_by_model, "call_id")
    )
    outputs.tables(
        scores=binary_scores(predictions_df, ["model"]),
        confusion_matrix=confusion_counts(predictions_df, ["model"]),
    )
    return predictions_df


def _listing_examples(listings_df: DataFrame) -> DataFrame:
    """Convert listings to examples with label 1 for adopted. New listings may omit `adoption_speed`."""
    is_adopted = (
        col("adoption_speed") != 4
        if "adoption_speed" in listings_df.columns
        else lit(None)
    )
    columns = columns_between(listings_df, "pet_type", "photo_amt", ["description"])
    return to_examples(
        listings_df.withColumn("fee", col("fee") != 0), "pet_id", columns, is_adopted
    )


def score_listings(model: FittedPipeline, listings_df: DataFrame) -> DataFrame:
    """Score listings with a fitted adoption model, returning the margin, prediction and adoption probability."""
    scored_df = select_predictions(
        model.transform(_listing_examples(listings_df)),
        "pet_id",
        "int",
        MARGIN,
        PROBABILITY,
    )
    return scored_df.select("pet_id", "actual", MARGIN, "predicted", PROBABILITY)


def pet_adoption_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate adoption probability using a calibrated SVM with a degree-3 polynomial kernel."""
    listings_df = read_table(spark, data_dir, "pet_listings")
    should_score = col("adoption_speed").isNull() | modulo_holdout("pet_id", 5)
    train_df = _listing_examples(listings_df.filter(~should_score))
    model = Pipeline(
        {
            "bin": Binner(["age", "photo_amt"]),
            "encode": SmoothedTargetEncoder(train_df.drop(KEY, LABEL).columns),
            "assemble": NumericAssembler(),
            "scale": StandardScaler(),
            "model": CalibratedSVM(
                c=0.02, balanced=True, kernel=PolynomialKernelMap(degree=3)
            ),
        }
    ).fit(train_df)

    outputs = Outputs.of(spark, "pet_adoption_svm", output_dir)
    outputs.model("model", model)
    predictions_df = outputs.table(
        "predictions", score_listings(model, listings_df.filter(should_score))
    )
    labelled_df = predictions_df.filter(col("actual").isNotNull())
    outputs.tables(
        scores=binary_scores(labelled_df),
        confusion_matrix=confusion_matrix(labelled_df, [0, 1]),
    )
    return predictions_df


def attrition_model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = GREATEST_DEPTH,
) -> DataFrame:
    """Train seven individual and ensemble attrition classifiers and rank them by holdout F1 score."""
    staff_df = read_table(spark, data_dir, "staff_records")
    latest_year = staff_df.agg(F.max("joining_year")).first()[0]
    derived_features = {
        "payment_tier": col("payment_tier").cast("string"),
        "tenure": lit(latest_year) - col("joining_year"),
    }
    columns = [
        "experience",
        "qualification",
        "job_role",
        "city",
        "ever_benched",
        *derived_features,
    ]
    examples_df = to_examples(
        staff_df.withColumns(derived_features),
        "staff_id",
        columns,
        binary("leave_or_not"),
    ).dropna()

    preprocessing = Pipeline(
        {
            "encode": SmoothedTargetEncoder(),
            "assemble": NumericAssembler(),
            "scale": StandardScaler(),
            "smote": Smote(),
        }
    )
    base_estimators = [Logistic(), NearestNeighbors(5), GaussianBayes()]
    candidates = {
        "logistic": preprocessing.then(model=Logistic()),
        "forest": preprocessing.then(model=DeepForest(depth=depth)),
        "bagging": preprocessing.then(model=Bagging(NearestNeighbors(5))),
        "adaboost": preprocessing.then(model=AdaBoost()),
        "boosting": preprocessing.then(
            model=Boosting(rate=0.3, row_share=0.75, features="sqrt")
        ),
        "voting": preprocessing.then(model=Voting(base_estimators)),
        "stacking": preprocessing.then(
            members=Stacking(base_estimators), model=Boosting()
        ),
    }
    _, scored_by_model = fit_and_score(candidates, examples_df, pmod(KEY, 100) < 33)

    outputs = Outputs.of(spark, "attrition_model_leaderboard", output_dir)
    predictions_df = outputs.table(
        "predictions", union_model_predictions(scored_by_model, "staff_id")
    )
    leaderboard_df = binary_scores(predictions_df, ["model"]).selectExpr(
        "model",
        "tp + fp + fn + tn AS n_test",
        "tp + fn AS n_positive",
        "tp",
        "fp",
        "f1",
    )
    return outputs.table(
        "leaderboard",
        leaderboard_df.withColumn("place", report_row_number(desc("f1"), "model")),
    )
