"""Model evaluation metrics. Inputs have `actual` and `predicted` columns; `by` evaluates several models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    sqrt,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.numeric import count_true, ratio_or_zero, row_mean
from tablewright.operators.joins import null_safe_left_join
from tablewright.operators.ordering import exact_quantiles, report_row_number
from tablewright.operators.shape import crosstab
from tablewright.runtime import create_local_df

# Prevents floating-point noise from pushing a boundary value to the wrong side of a threshold or bin edge.
TOLERANCE = 1e-9


def regression_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, MAE, MAPE (over non-zero actuals), MSE, RMSE and R-squared (null if `actual` is constant)."""
    actual = col("actual").cast("double")
    error = col("predicted") - actual
    mse = avg(error**2)
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        avg(F.abs(error)).alias("mae"),
        avg(F.abs(try_divide(error, actual))).alias("mape"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    )


def median_errors(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median absolute error as `medae`."""
    errors_df = df.select(*by, F.abs(col("predicted") - col("actual")).alias("error"))
    return exact_quantiles(errors_df, "error", {"medae": 0.5}, by).select(*by, "medae")


def regression_leaderboard(df: DataFrame, model_col: str = "model") -> DataFrame:
    """Compute all regression metrics per model, with `place` ranking models by ascending RMSE."""
    scores_df = regression_scores(df, [model_col]).join(
        median_errors(df, [model_col]), model_col
    )
    rank = report_row_number(F.round("rmse", 9), model_col).alias("place")
    return scores_df.select(
        model_col, "n", "mae", "medae", "mape", "mse", "rmse", "r2", rank
    )


def confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count `n` for each observed pair of actual and predicted classes."""
    return df.groupBy(*by, "actual", "predicted").agg(count("*").alias("n"))


def confusion_matrix(df: DataFrame, classes: Sequence) -> DataFrame:
    """Build a zero-filled matrix with a row per actual class and a `predicted_<class>` column per predicted class."""
    label_type = df.schema["actual"].dataType.simpleString()
    classes_df = create_local_df(
        df.sparkSession, [(label,) for label in classes], f"actual {label_type}"
    )
    counts_df = crosstab(df, "actual", "predicted", classes)
    return classes_df.join(counts_df, "actual", "left").fillna(0, counts_df.columns[1:])


def binary_scores(
    df: DataFrame, by: Sequence[str] = (), pos_label: object = 1
) -> DataFrame:
    """Compute confusion counts, accuracy, balanced accuracy, precision, recall and F1.

    Balanced accuracy is the mean recall of the observed classes. Streaming DataFrames are supported.
    """
    y_true = col("actual") == pos_label
    y_pred = col("predicted") == pos_label
    outcomes = {
        "tp": y_true & y_pred,
        "fp": ~y_true & y_pred,
        "fn": y_true & ~y_pred,
        "tn": ~y_true & ~y_pred,
    }
    counts_df = df.groupBy(*by).agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    tp, fp, fn, tn = map(col, outcomes)
    return counts_df.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
            "balanced_accuracy": row_mean(
                [try_divide(tp, tp + fn), try_divide(tn, tn + fp)]
            ),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def class_report(df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each actual class.

    The report also includes 'macro' and 'weighted' average rows, and overall accuracy and balanced accuracy.
    """
    n, zero = col("n"), lit(0).cast("long")
    n_correct = when(col("actual") == col("predicted"), n).otherwise(zero)

    def pack_counts(
        label_col: str, support: Column, n_predicted: Column, tp: Column
    ) -> Column:
        fields = {
            "row_name": col(label_col).cast("string"),
            "support": support,
            "called": n_predicted,
            "hits": tp,
        }
        return struct(*[expr.alias(field) for field, expr in fields.items()])

    support = F.sum("support")
    n_predicted = F.sum("called")
    tp = F.sum("hits")
    scores = {
        "precision_score": ratio_or_zero(tp, n_predicted),
        "recall_score": ratio_or_zero(tp, support),
        "f1_score": ratio_or_zero(2 * tp, n_predicted + support),
    }
    per_class_df = (
        confusion_counts(df)
        .select(
            inline(
                array(
                    pack_counts("actual", n, zero, n_correct),
                    pack_counts("predicted", zero, n, zero),
                )
            )
        )
        .groupBy("row_name")
        .agg(
            support.alias("support"),
            *[expr.alias(name) for name, expr in scores.items()],
        )
        .filter(col("support") > 0)
    )
    # Each class contributes to its own row, the macro average (weight 1) and the weighted average (by support).
    report_rows = stack(
        lit(3),
        "row_name",
        lit(1.0),
        lit("macro"),
        lit(1.0),
        lit("weighted"),
        col("support").cast("double"),
    )
    report_df = (
        per_class_df.select(report_rows.alias("line", "weight"), "support", *scores)
        .groupBy(col("line").alias("row_name"))
        .agg(
            support.alias("support"),
            *[F.expr(f"sum({s} * weight) / sum(weight)").alias(s) for s in scores],
        )
    )

    def get_recall(row_name: str) -> Column:
        return F.max(when(col("row_name") == row_name, col("recall_score"))).over(
            Window.partitionBy()
        )

    return report_df.withColumns(
        {"accuracy": get_recall("weighted"), "balanced_accuracy": get_recall("macro")}
    )


def threshold_histogram(
    df: DataFrame,
    pos_label: str,
    neg_label: str,
    threshold: float = 0.5,
    bins: int = 20,
) -> DataFrame:
    """Count correct and incorrect predictions at `threshold` for each actual class and `probability` bin."""
    probability = col("probability")
    correct = (probability > threshold) == (col("actual") == pos_label)
    bin_idx = least(floor(probability * bins + TOLERANCE), lit(bins - 1)).alias("bin")
    counts_df = df.groupBy("actual", bin_idx).agg(
        count_if(correct).alias("n_right"), count_if(~correct).alias("n_wrong")
    )
    bin_rows = [
        (actual, index, index / bins)
        for actual in (pos_label, neg_label)
        for index in range(bins)
    ]
    bins_df = create_local_df(
        df.sparkSession, bin_rows, "actual string, bin int, bin_start double"
    )
    return null_safe_left_join(bins_df, counts_df, ["actual", "bin"]).fillna(
        0, ["n_right", "n_wrong"]
    )


def ensemble_vote(probabilities: Sequence[Column]) -> Mapping[str, Column]:
    """Combine member probabilities into `n_members`, `soft_probability` and boolean `soft_vote` and `hard_vote`.

    Members without a probability in [0, 1] are ignored, and ties resolve to false. With no valid members, the
    probability and both votes are null.
    """
    valid_probs = [when(prob.between(0, 1), prob) for prob in probabilities]
    n_members = count_true(prob.isNotNull() for prob in valid_probs)
    mean = row_mean(valid_probs)
    return {
        "n_members": n_members,
        "soft_probability": mean,
        "soft_vote": mean - 0.5 > TOLERANCE,
        "hard_vote": when(
            n_members > 0,
            2 * count_true(prob > 0.5 for prob in valid_probs) > n_members,
        ),
    }
