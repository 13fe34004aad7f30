"""Train and save the label models, and record their metrics on held-out tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayer.frames import create_small_df
from assayer.learning import classifier
from assayer.learning.classifier import LabelModel, LabelTask
from assayer.learning.glossary import suggest_terms
from assayer.learning.holdout import accuracy_report, class_report
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse
from assayer.sources.scratch import make_unique_name

TERM_SUGGESTIONS = "glossary_term_suggestions"
TERM_REPORT = "glossary_term_report"


def train_label_model(
    lakehouse: Lakehouse, catalog_df: DataFrame, task: LabelTask
) -> DataFrame:
    """Train and save the model for a task, and return its prediction for every catalog row.

    Per-class precision and recall are written to the audit table ``<task>_report``. Each model is
    saved to a unique directory, and ``<task>_model`` points to it only after the save completes.
    """
    audit = lakehouse.audit
    model = classifier.fit(catalog_df, task)
    predictions_df = classifier.predict(catalog_df, task, model)

    def save_model() -> None:
        path = f"{audit.location}/_models/{make_unique_name(task.name)}"
        model.save(path)
        model_path_df = create_small_df(lakehouse.spark, [(path,)], "model_path string")
        audit.replace(
            f"{task.name}_model", model_path_df, "Where the current model is stored."
        )

    def write_report() -> None:
        report_df = class_report(predictions_df, task.verdict)
        audit.replace(
            f"{task.name}_report", report_df, "The current model on held-out tables."
        )

    run_concurrently(lakehouse.spark, [save_model, write_report])
    return predictions_df


def predict_labels(
    lakehouse: Lakehouse, extract_df: DataFrame, task: LabelTask
) -> DataFrame:
    """Score a new extract with the latest model saved by ``train_label_model``."""
    path = lakehouse.audit.read(f"{task.name}_model").first().model_path
    return classifier.predict(extract_df, task, LabelModel.load(lakehouse.spark, path))


def train_term_model(lakehouse: Lakehouse, catalog_df: DataFrame) -> DataFrame:
    """Write and return a suggested glossary term per catalog row, and record holdout accuracy."""
    audit = lakehouse.audit
    audit.replace(
        TERM_SUGGESTIONS, suggest_terms(catalog_df), "A glossary term for every column."
    )
    suggestions_df = audit.read(TERM_SUGGESTIONS)
    report_df = accuracy_report(suggestions_df, "suggested_term")
    audit.replace(TERM_REPORT, report_df, "The term suggestions on held-out tables.")
    return suggestions_df
