"""Evaluation metrics for classifiers.

Inputs are test profiles with classifier predictions, each weighted by its ``reports`` count.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    try_divide,
    try_element_at,
    when,
)

from atalaya.functions.measures import rolled_up
from atalaya.models.classification import TIE, Classifier
from atalaya.operators.grouping import dense_crosstab
from atalaya.operators.ranking import add_exclusive_prefix_sum
from atalaya.runtime import checkpoint


def score_models(
    models: Mapping[str, Classifier], test_profiles: DataFrame
) -> DataFrame:
    """Score the test profiles with each classifier and union the results, tagged by ``model``."""
    output_cols = ("label", "reports", "predicted", "probabilities")
    predictions = [
        model.predict(test_profiles).select(lit(name).alias("model"), *output_cols)
        for name, model in models.items()
    ]
    return checkpoint(reduce(DataFrame.union, predictions))


def compute_confusion_matrix(
    predictions: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Count reports by model, label and prediction, with per-label totals in ``label_rows``."""
    axes = {"label": classes, "predicted": classes}
    matrix = dense_crosstab(predictions, axes, rolled_up("reports"), ["model"])
    label_window = Window.partitionBy("model", "label")
    return matrix.withColumn("label_rows", F.sum("reports").over(label_window))


def _class_probability(class_name: Column) -> Column:
    return coalesce(try_element_at("probabilities", class_name), lit(0.0))


def _one_vs_rest_counts(class_name: Column) -> list[Column]:
    """Count a profile's reports as ``positives`` if its label matches, else as ``negatives``."""
    positives = when(col("label") == class_name, col("reports")).otherwise(0)
    return [
        positives.alias("positives"),
        (col("reports") - positives).alias("negatives"),
    ]


def compute_roc_auc(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ``auc`` for each model and label.

    AUC is the probability that a positive report scores higher than a negative one, with ties
    counted as half. It is null if there are no positives or no negatives.
    """
    keys, target = ["model", "label"], col("target")
    counts_by_score = (
        predictions.withColumn("target", explode(lit(list(classes))))
        .select(
            "model",
            target.alias("label"),
            _class_probability(target).alias("chance"),
            *_one_vs_rest_counts(target)
        )
        .groupBy(*keys, "chance")
        .agg(*rolled_up("positives", "negatives"))
    )
    positives = col("positives").cast("double")
    negatives = col("negatives")
    u_statistic = F.sum(positives * (col("outscored") + negatives / 2))
    ranked = add_exclusive_prefix_sum(
        counts_by_score, "negatives", "outscored", ["chance"], keys
    )
    return ranked.groupBy(*keys).agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc")
    )


def compute_class_metrics(confusion_matrix: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each class in the test set, plus overall accuracy.

    Expects the output of ``compute_confusion_matrix``.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    model_window = Window.partitionBy("model")
    prediction_window = Window.partitionBy("model", "predicted")
    reports = col("reports")
    support = col("label_rows")
    predicted_count = col("predicted_rows")
    return (
        confusion_matrix.withColumn(
            "predicted_rows", F.sum(reports).over(prediction_window)
        )
        .filter((col("label") == col("predicted")) & (support > 0))
        .select(
            "model",
            "label",
            support.alias("test_rows"),
            predicted_count,
            reports.alias("hits"),
            safe_divide(reports, predicted_count).alias("precision"),
            safe_divide(reports, support).alias("recall"),
            safe_divide(2 * reports, predicted_count + support).alias("f1"),
            safe_divide(
                F.sum(reports).over(model_window), F.sum(support).over(model_window)
            ).alias("accuracy"),
        )
    )


def compute_threshold_curve(
    predictions: DataFrame, target: str, step: int = 5
) -> DataFrame:
    """Compute the target's precision, recall and false positive rate at thresholds ``step`` % apart."""
    class_name = lit(target)
    score_percent = least(floor((_class_probability(class_name) + TIE) * 100), lit(99))
    thresholds = predictions.sparkSession.range(0, 100, step, numPartitions=1).toDF(
        "percent"
    )
    bucket_counts = (
        predictions.select(
            (score_percent - score_percent % step).alias("percent"),
            *_one_vs_rest_counts(class_name)
        )
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("percent")
        .agg(*rolled_up("positives", "negatives"))
    )
    cumulative_window = Window.orderBy(desc("percent"))
    global_window = Window.partitionBy()
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    return bucket_counts.select(
        col("percent").cast("int"),
        (tp + fp).alias("flagged"),
        tp.alias("hits"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, F.sum("positives").over(global_window)).alias("recall"),
        try_divide(fp, F.sum("negatives").over(global_window)).alias(
            "false_alarm_rate"
        ),
    )
