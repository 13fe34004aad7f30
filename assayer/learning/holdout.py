"""Train/test splitting of the catalog and evaluation metrics for the test set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def with_split(catalog: DataFrame, label: Column, test_every: int = 5) -> DataFrame:
    """Add ``label`` and ``split`` columns. The split is train, test or unlabelled (null label).

    Split by table to avoid data leakage. A table's columns share a steward and a vocabulary, so
    having them in both the training and test sets would inflate the metrics.
    """
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("table_id") % test_every == 0, "test")
        .otherwise("train")
    )
    return catalog.withColumn("label", label).withColumn("split", split)


def class_report(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Compute the row count, precision and recall for each label in the test set."""
    confusion_matrix = (
        predictions.filter(IS_TEST).groupBy("label", prediction_col).count()
    )
    true_positives = f"if(label <=> {prediction_col}, count, 0)"
    label_counts = explode_rows(
        [
            {
                "label": "label",
                "actual": "count",
                "claimed": "0L",
                "correct": true_positives,
            },
            {
                "label": prediction_col,
                "actual": "0L",
                "claimed": "count",
                "correct": "0L",
            },
        ]
    )
    return (
        confusion_matrix.select(label_counts)
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.sum("actual").alias("test_rows"),
            F.try_divide(F.sum("correct"), F.sum("claimed")).alias("precision"),
            F.try_divide(F.sum("correct"), F.sum("actual")).alias("recall"),
        )
    )


def accuracy_report(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Return a single row with the test set's row count, prediction coverage and accuracy."""
    return predictions.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        f"try_divide(count({prediction_col}), count(*)) AS coverage",
        f"try_divide(count_if(label = {prediction_col}), count(*)) AS accuracy",
    )
