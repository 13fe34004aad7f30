"""Tables that are written incrementally in segments."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from assayer.frames import conform_to_schema
from assayer.model import DerivedTable
from assayer.sources.filesystem import HadoopPath
from assayer.sources.layers import (
    BATCH_MARKER,
    SEGMENTED_SUFFIX,
    Layer,
    find_committed_folder,
)

SEGMENT_COLUMN = "storage_segment"

# The _SUCCESS marker records when the table last switched to the segmented directory, so segment
# writes must not update it.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def build_writer_without_string_stats(df: DataFrame) -> DataFrameWriter:
    """Build a writer with Parquet statistics disabled for string columns.

    They cost two comparisons per value, and since rows are ordered by key, string min/max values
    would rarely allow a file to be skipped.
    """
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    stats_options = {
        f"parquet.column.statistics.enabled#{name}": "false" for name in string_columns
    }
    return df.write.options(**stats_options).option(
        "parquet.size.statistics.enabled", "false"
    )


@dataclass(frozen=True)
class SegmentedTable:
    """A Parquet table whose segments (subdirectories) can be overwritten independently.

    Writes are partitioned by ``SEGMENT_COLUMN``. The table is registered in the catalog without
    that column, so readers see the same schema as after a full rebuild.
    """

    layer: Layer
    table: DerivedTable
    schema: StructType

    @property
    def folder(self) -> str:
        return self.layer.path(self.table.name) + SEGMENTED_SUFFIX

    def exists(self) -> bool:
        """Check whether the table exists, segmented or not."""
        return self.layer.has(self.table.name) or self._at(self.folder).exists()

    def is_live(self) -> bool:
        """Check that the table still points at the segments and that its schema matches."""
        if not self.layer.has(self.table.name):
            return self._at(self.folder).exists()
        is_segmented = self.layer.live_folder(self.table.name).endswith(
            SEGMENTED_SUFFIX
        )
        return is_segmented and self.layer.has_columns(self.table.name, self.schema)

    def replaced_since(self, reference_path: str) -> bool:
        """Check whether another job replaced the table after ``reference_path`` was committed."""
        latest_path = find_committed_folder(
            self.layer.spark, self.layer.path(self.table.name)
        )
        if latest_path in (None, self.folder):
            return False
        latest_mtimes, reference_mtimes = (
            self._at(path).entries(BATCH_MARKER)
            for path in (latest_path, reference_path)
        )
        return latest_mtimes.get(BATCH_MARKER, 0) > reference_mtimes[BATCH_MARKER]

    def make_live(self) -> None:
        """Point the catalog table at the segmented directory, even if it has no segments yet."""
        self._at(f"{self.folder}/{BATCH_MARKER}").touch()
        table = self.table
        self.layer.switch(
            table.name, self.folder, self.schema, table.comment, table.properties
        )

    def open(self) -> None:
        """Prepare the table for appends, migrating any unsegmented data into a single segment."""
        if self.layer.has(self.table.name):
            if self.is_live():
                return
            if self.layer.live_folder(self.table.name).endswith(SEGMENTED_SUFFIX):
                raise ValueError(
                    f"{self.table.name} exists with other columns than this job's"
                )
            existing_df = conform_to_schema(
                self.layer.read(self.table.name), self.schema
            )
            self.replace_all(existing_df.withColumn(SEGMENT_COLUMN, F.lit(0)))
        self.make_live()

    def read(self, segments: Collection[int] | None = None) -> DataFrame:
        """Read the given segments (default: all), including ``SEGMENT_COLUMN``.

        File listing is limited to the requested segments.
        """
        schema = StructType(
            [*self.schema.toNullable(), StructField(SEGMENT_COLUMN, LongType())]
        )
        requested_paths = (
            [self.folder] if segments is None else map(self._segment_folder, segments)
        )
        existing_paths = [path for path in requested_paths if self._at(path).exists()]
        reader = self.layer.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*existing_paths)

    def replace_one(self, segment: int, df: DataFrame) -> None:
        """Overwrite one segment with ``df``, which must not contain ``SEGMENT_COLUMN``."""
        df.write.parquet(self._segment_folder(segment), mode="overwrite")

    def replace(self, df: DataFrame, segments: Collection[int] = ()) -> None:
        """Overwrite the segments present in ``df`` and truncate any others in ``segments``."""
        observation = Observation()
        self._write(
            df.observe(observation, F.collect_set(SEGMENT_COLUMN).alias("written")),
            "dynamic",
        )
        for segment in set(segments) - set(observation.get["written"]):
            self.replace_one(segment, df.drop(SEGMENT_COLUMN).limit(0))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite all segments, deleting those not present in ``df``."""
        self._write(df, "static")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = build_writer_without_string_stats(df).options(
            partitionOverwriteMode=overwrite_mode, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=SEGMENT_COLUMN)

    def _segment_folder(self, segment: int) -> str:
        return f"{self.folder}/{SEGMENT_COLUMN}={segment:d}"

    def _at(self, path: str) -> HadoopPath:
        return HadoopPath(self.layer.spark, path)
