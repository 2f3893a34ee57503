import pytest
from pyspark.sql.functions import col

from tablewright.operators import metrics
from tests.support import make_df


def test_regression_leaderboard(spark):
    df = make_df(
        spark,
        model=list("aaaab"),
        actual=[0.0, 2.0, 4.0, 6.0, 5.0],
        predicted=[1.0, 2.0, 6.0, 3.0, 5.0],
    )
    first, second = metrics.regression_leaderboard(df).orderBy("place").collect()
    assert first == ("b", 1, 0, 0, 0, 0, 0, None, 1)
    assert second[1:] == pytest.approx((4, 1.5, 1.5, 1 / 3, 3.5, 3.5**0.5, 0.3, 2))


def test_class_report_scores_a_class_that_is_never_predicted(spark):
    df = make_df(spark, actual=[0, 0, 0, 1], predicted=[0, 0, 7, 0])
    report = {row.row_name: row[1:] for row in metrics.class_report(df).collect()}
    assert set(report) == {"0", "1", "macro", "weighted"}
    assert report["1"] == pytest.approx((1, 0, 0, 0, 0.5, 1 / 3))
    assert report["macro"][:4] == pytest.approx((4, 1 / 3, 1 / 3, 1 / 3))
    assert report["weighted"][:4] == pytest.approx((4, 0.5, 0.5, 0.5))
    assert sorted(metrics.confusion_matrix(df, [0, 1, 7]).collect()) == [
        (0, 2, 0, 1),
        (1, 1, 0, 0),
        (7, 0, 0, 0),
    ]


def test_balanced_accuracy_ignores_absent_classes(spark):
    scores = metrics.binary_scores(
        make_df(spark, actual=[0, 0, 0, 0], predicted=[0, 0, 0, 1])
    ).first()
    assert (scores.balanced_accuracy, scores.recall, scores.f1) == (0.75, 0, 0)


def test_ensemble_vote_ignores_invalid_probabilities_and_predicts_negative_on_ties(
    spark,
):
    df = make_df(spark, a=[0.9, 0.9, None], b=[0.4, 1.5, float("nan")])
    votes = df.select(*metrics.ensemble_vote([col("a"), col("b")]).values()).collect()
    assert votes == [
        (2, 0.65, True, False),
        (1, 0.9, True, True),
        (0, None, None, None),
    ]


def test_probability_equal_to_threshold_predicts_negative(spark):
    df = make_df(spark, actual=["Yes", "Yes", "No"], probability=[0.5, 1.0, 0.5])
    result = sorted(metrics.threshold_histogram(df, "Yes", "No", bins=2).collect())
    assert result == [
        ("No", 0, 0, 0, 0),
        ("No", 1, 0.5, 1, 0),
        ("Yes", 0, 0, 0, 0),
        ("Yes", 1, 0.5, 1, 1),
    ]
