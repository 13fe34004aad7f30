"""Five-stage pipeline that builds a training mix from raw documents.

Each stage reads the previous stage's output and is checkpointed before the next one starts, so
losing an executor only recomputes part of one stage. ``sf_dir`` is the corpus directory containing
the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage treats null text as empty, identifies rows by the composite key of id and text (so ids
may be null or duplicated), passes extra columns through, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.decontamination import drop_contaminated
from assayer.llm.mixing import mix_documents
from assayer.llm.pii import redact_pii
from assayer.llm.queries import DEFAULT_MIX_CONFIG, read_table
from assayer.llm.simhash import drop_near_duplicates
from assayer.llm.toxicity import drop_toxic, fit_toxicity_model
from assayer.session import build_session
from assayer.sources.scratch import ScratchDirectory, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop the documents it flags."""
    corpus, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return _recompute_char_counts(redact_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default mix: one row per document and ``epoch``, with word count in ``taken``."""
    return _recompute_char_counts(mix_documents(docs, DEFAULT_MIX_CONFIG))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is kept in the shared checkpoint directory until the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDirectory(spark, name)
        docs = stage_dir.keep(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has changed."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )


def main() -> None:
    """Write the training mix of a corpus folder, and remove all working data afterwards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args, spark = parser.parse_args(), build_session()
    with workspace(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
