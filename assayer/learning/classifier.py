"""Text classification of catalog rows for low-cardinality labels such as the PII flag.

A logistic regression on hashed tokens generalizes across columns. A fixed number of weights cannot
memorize every name in a large catalog, so a lookup table stores correction factors: the ratio of
observed to expected label counts for each column name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.frames import create_small_df
from assayer.functions.text import folded, words
from assayer.learning.holdout import IS_TRAIN, with_split
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory, materialize
from assayer.standards.catalog import SECURITY_CLASSES

# Use about one hash bucket per training row, bounded by these powers of two.
_FEWEST_BITS, _MOST_BITS = 12, 20

# L2 regularization strength, in training rows. Prevents overfitting to tokens seen only once.
_PRIOR_ROWS = 4.0

# Training stops when the loss converges to this tolerance. The iteration limit is only a safeguard.
_TOLERANCE = 1e-2
_MAX_ITERATIONS = 1000

# Each task shuffles a full gradient (up to 8 MB per class) on every iteration, so keep the task
# count low until each task has more rows than the gradient has features.
_MIN_ROWS_PER_TASK = 10_000
_FULL_ROWS_PER_TASK = 2 << _MOST_BITS
_FEW_TASKS, _MAX_TASKS = 3, 20_000

# For multiclass models, Spark also allocates and aggregates a full gradient per block of rows.
_BLOCK_MB = 16.0

# Smoothing weight, in training rows, of the regression relative to a name's observed labels.
_NAME_PRIOR_ROWS = 1.0
_NAMES_SCHEMA = "name string, factors array<double>"


@dataclass(frozen=True)
class LabelTask:
    """A classification task: a steward-assigned label, its input text columns and its outputs.

    ``outputs`` are SQL expressions over ``predicted`` (a string) and its ``confidence``. Both are
    null if there was no training data. ``verdict`` names the output to compare with the label.
    """

    name: str
    label: Callable[[], Column]
    texts: tuple[str, ...]
    outputs: tuple[str, ...]
    verdict: str


@dataclass(frozen=True)
class LabelModel:
    """A fitted pipeline and a lookup table of probability correction ``factors`` by ``name``."""

    pipeline: PipelineModel
    names: DataFrame

    def save(self, path: str) -> None:
        self.pipeline.save(f"{path}/pipeline")
        self.names.write.parquet(f"{path}/names")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        return cls(
            PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/names")
        )


def _pii_label() -> Column:
    flag = folded(F.col("pii_flag").cast("string"))
    return F.when(flag == "true", 1).when(flag == "false", 0)


def _security_label() -> Column:
    classification = folded("security_classification")
    return F.when(classification.isin(*SECURITY_CLASSES), classification)


_PII_PROBABILITY = "coalesce(if(predicted = '1', confidence, 1 - confidence), 0)"

PII_FLAG = LabelTask(
    name="pii_flag",
    label=_pii_label,
    texts=("column_name", "column_desc", "term_name", "table_name"),
    outputs=(
        f"{_PII_PROBABILITY} AS pii_probability",
        f"int({_PII_PROBABILITY} >= 0.5) AS predicted_pii",
    ),
    verdict="predicted_pii",
)

SECURITY_CLASS = LabelTask(
    name="security_class",
    label=_security_label,
    texts=("column_name", "column_desc", "term_name", "pii_flag"),
    outputs=("predicted AS predicted_class", "confidence"),
    verdict="predicted_class",
)


def fit(catalog: DataFrame, task: LabelTask) -> LabelModel:
    """Fit the logistic regression and per-name correction factors on the training split.

    Duplicates are first aggregated into weighted rows. With no training data, the model is empty.
    """
    spark = catalog.sparkSession
    train_df = with_split(catalog, task.label()).filter(IS_TRAIN)
    train_df = train_df.withColumn("label", F.col("label").cast("string"))
    class_counts = dict(train_df.groupBy("label").count().collect())
    if not class_counts:
        return LabelModel(PipelineModel([]), create_small_df(spark, [], _NAMES_SCHEMA))

    classes = sorted(class_counts)
    train_size = sum(class_counts.values())
    class_index = F.array_position(F.lit(classes), F.col("label")) - 1
    bits = min(max(train_size.bit_length(), _FEWEST_BITS), _MOST_BITS)
    hasher = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=2**bits, binary=True
    )
    lr = LogisticRegression(
        labelCol="_class",
        weightCol="count",
        regParam=_PRIOR_ROWS / train_size,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        maxBlockSizeInMB=_BLOCK_MB,
    )

    weighted_df = train_df.groupBy(
        *task.texts, _name(), class_index.alias("_class")
    ).count()
    # Materialize the features: training scans its input repeatedly and tokenization is expensive.
    tokenized_df = weighted_df.select("name", "_class", "count", _tokens(task.texts))
    with ScratchDirectory(spark, "examples") as scratch:
        examples, num_rows, _ = scratch.keep_counted(
            hasher.transform(tokenized_df).drop("_tokens")
        )
        lr_model = lr.fit(examples.coalesce(_num_training_tasks(num_rows)))
        # The training summary references the session, which Spark 4.1 cannot serialize to executors
        # once it has observed metrics. Clear the summary, or scoring would fail.
        lr_model._java_obj.setSummary(spark._jvm.scala.Option.empty())
        name_factors = materialize(
            _compute_name_factors(lr_model.transform(examples), len(classes)), "names"
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    return LabelModel(PipelineModel([hasher, lr_model, label_decoder]), name_factors)


def predict(catalog: DataFrame, task: LabelTask, model: LabelModel) -> DataFrame:
    """Score each catalog row and return its ID, name, label and split with the task's outputs."""
    base_cols = ("column_id", "column_name", "label", "split")
    df = with_split(catalog, task.label()).select(
        *base_cols, _name(), _tokens(task.texts)
    )
    if not model.pipeline.stages:
        unscored_df = df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
        return unscored_df.selectExpr(*base_cols, *task.outputs)

    hasher, lr_model, label_decoder = model.pipeline.stages
    num_classes = len(label_decoder.getLabels())
    hashed_df = hasher.transform(df)
    scored_df = lr_model.transform(hashed_df).select(
        *base_cols, "name", _class_probabilities(num_classes)
    )
    odds = "coalesce(zip_with(chances, factors, (chance, factor) -> chance * factor), chances)"
    corrected_df = (
        salted_join(scored_df, model.names, "name", "left")
        .selectExpr(*base_cols, f"{odds} AS odds")
        .selectExpr(
            *base_cols,
            "array_position(odds, array_max(odds)) - 1D AS prediction",
            # Round because further digits depend on the gradient aggregation order during training.
            "round(array_max(odds) / aggregate(odds, 0D, (sum, x) -> sum + x), 6) AS confidence",
        )
    )
    return label_decoder.transform(corrected_df).selectExpr(*base_cols, *task.outputs)


def _num_training_tasks(num_rows: int) -> int:
    min_tasks = min(num_rows // _MIN_ROWS_PER_TASK + 1, _FEW_TASKS)
    return min(max(min_tasks, num_rows // _FULL_ROWS_PER_TASK + 1), _MAX_TASKS)


def _compute_name_factors(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Compute the observed-to-expected count ratio per name and class, smoothed towards 1."""

    def build_factor_sql(index: int) -> str:
        observed = f"sum(if(_class = {index}, count, 0))"
        expected = f"sum(count * chances[{index}])"
        prior = f"{_NAME_PRIOR_ROWS}D"
        return (
            f"({observed} * sum(count) / {expected} + {prior}) / (sum(count) + {prior})"
        )

    factors = F.expr(
        f"array({', '.join(map(build_factor_sql, range(num_classes)))}) AS factors"
    )
    counts_df = scored_df.select(
        "name",
        "_class",
        F.col("count").cast("double"),
        _class_probabilities(num_classes),
    )
    return counts_df.groupBy("name").agg(factors)


def _class_probabilities(num_classes: int) -> Column:
    """Return the predicted class probabilities, adding a small epsilon to avoid zeros."""
    probabilities = F.slice(vector_to_array(F.col("probability")), 1, num_classes)
    return F.transform(probabilities, lambda p: p + 1e-9).alias("chances")


def _name() -> Column:
    return F.coalesce(folded("column_name"), F.lit("")).alias("name")


def _tokens(text_cols: Sequence[str]) -> Column:
    """Tokenize the text columns and append one ``column=value`` token per column."""
    values = {column: F.col(column).cast("string") for column in text_cols}
    value_tokens = (
        F.concat_ws("=", F.lit(column), folded(text)) for column, text in values.items()
    )
    return F.concat(
        words(F.concat_ws(" ", *values.values())), F.array(*value_tokens)
    ).alias("_tokens")
