"""Scratch directories on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assayer.functions.sql_text import quoted
from assayer.session import overridden
from assayer.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORKSPACE_SETTING = "spark.assayer.workspace"
_LOCAL_ROOT_LOCK = threading.Lock()


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and the row counts observed while writing it."""

    rows: DataFrame
    size: int
    matching: int


def get_shared_root(spark: SparkSession) -> str:
    """Return the active workspace directory, or else the cluster's shared checkpoint directory.

    Only local sessions fall back to a temporary directory, since other nodes could not read it.
    The temporary directory is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_roots = (
        spark.conf.get(key, None) for key in (_WORKSPACE_SETTING, CHECKPOINT_SETTING)
    )
    if root := next(filter(None, configured_roots), None) or sc.getCheckpointDir():
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    with _LOCAL_ROOT_LOCK:
        return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="assayer-", ignore_cleanup_errors=True)


def make_unique_name(prefix: str) -> str:
    """Generate a directory or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class ScratchDirectory:
    """A unique directory under ``parent``, which defaults to ``get_shared_root``.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained
    for lazily evaluated DataFrames that still read from it.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self.path = f"{(parent or get_shared_root(spark)).rstrip('/')}/{make_unique_name(prefix)}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory and all its contents."""
        HadoopPath(self._spark, self.path).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back to truncate its lineage.

        Unlike a checkpoint, Parquet gives later steps column pruning and accurate size statistics.
        """
        output_path = f"{self.path}/{make_unique_name('step')}"
        df.write.parquet(output_path)
        return self._spark.read.schema(df.schema).parquet(output_path)

    def keep_bucketed(self, df: DataFrame, num_buckets: int, key: str) -> DataFrame:
        """Like ``keep``, but bucket the data by ``key``.

        The result needs no shuffle to combine with data in ``num_buckets`` partitions by that key.
        """
        # Bucketed writes require a table. It is external, so dropping it preserves the files.
        temp_name = make_unique_name("step")
        writer = df.withColumnRenamed(key, temp_name).write.bucketBy(
            num_buckets, temp_name
        )
        writer.saveAsTable(temp_name, "parquet", path=f"{self.path}/{temp_name}")
        try:
            # Renaming the key removes its table qualifier, which would prevent a union from
            # recognizing the bucketing.
            return self._spark.table(temp_name).withColumnRenamed(temp_name, key)
        finally:
            self._spark.sql(f"DROP TABLE {temp_name}")

    def keep_counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> MaterializedResult:
        """Like ``keep``, but count all rows and those matching ``condition`` during the write."""
        observation = Observation()
        matching_count = F.count("*") if condition is None else F.count_if(condition)
        materialized_df = self.keep(
            df.observe(
                observation,
                F.count("*").alias("size"),
                matching_count.alias("matching"),
            )
        )
        return MaterializedResult(materialized_df, **observation.get)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame in its own scratch directory, which is retained for later reads."""
    return ScratchDirectory(df.sparkSession, prefix).keep(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up all scratch data and temporary schemas created in the block when it exits.

    DataFrames are lazy and may depend on that data, so write or collect them inside the block.
    The workspace applies to the entire session while it is active.
    """
    scratch = ScratchDirectory(spark, "workspace")
    with scratch, overridden(spark, {_WORKSPACE_SETTING: scratch.path}):
        try:
            yield
        finally:
            workspace_name = scratch.path.rpartition("/")[2]
            for schema in spark.catalog.listDatabases():
                if workspace_name in schema.locationUri.split("/"):
                    spark.sql(f"DROP SCHEMA {quoted(schema.name)} CASCADE")
