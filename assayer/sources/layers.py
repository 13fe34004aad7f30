"""Lakehouse layers: Parquet tables registered in the Spark catalog, with one schema per layer."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.sql_text import literal, quoted
from assayer.model import DerivedTable
from assayer.sources.filesystem import HadoopPath

logger = logging.getLogger(__name__)

# Full overwrites alternate between blue/green directories, and merges use a third. These are
# siblings of the table's default directory, which the catalog deletes on dropping a managed table.
_SLOTS = (".blue", ".green")
SEGMENTED_SUFFIX = ".segments"

# Commit markers that Spark creates in the output directory of batch and streaming writes.
BATCH_MARKER = "_SUCCESS"
_STREAM_MARKER = "_spark_metadata"

# Read files from all subdirectories, with partition discovery disabled.
_RECURSIVE_LOOKUP_OPTIONS = "('recursiveFileLookup' = 'true')"


@dataclass(frozen=True)
class Layer:
    """A catalog schema whose tables are stored in directories under ``location``.

    A table is either fully rebuilt with ``replace``, or created with ``declare`` and then
    written incrementally.
    """

    spark: SparkSession
    schema: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, schema: str, location: str | None = None
    ) -> Layer:
        """Create the schema if it is missing, and register existing tables at its location.

        This lets a layer persist across sessions even without a persistent metastore.
        ``location`` is optional if the schema already exists.
        """
        location = location or spark.catalog.getDatabase(quoted(schema)).locationUri
        layer_dir = HadoopPath(spark, location)
        layer = cls(spark, schema, layer_dir.qualified())
        if not spark.catalog.databaseExists(quoted(schema)):
            table_names = {name.partition(".")[0] for name in layer_dir.entries()}
            location_literal = literal(layer.location)
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location_literal}"
            )
            for table in table_names:
                if table.isidentifier() and not table.startswith("_"):
                    layer._adopt(table)
        return layer

    def name(self, table: str) -> str:
        """Return the table's qualified name, quoted for use in SQL."""
        return f"{quoted(self.schema)}.{quoted(table)}"

    def path(self, table: str) -> str:
        """Return the table's path. The name must be an identifier to prevent path traversal."""
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a valid table name")
        return f"{self.location}/{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def tables(self) -> list[str]:
        """Return the sorted names of the layer's tables."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.schema)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table so that writes from other sessions and streams are visible."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def annotations(self, table: str) -> tuple[str | None, dict[str, str]]:
        """Return the table's comment and properties."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return self.spark.catalog.getTable(self.name(table)).description, dict(
            properties
        )

    def has_columns(self, table: str, schema: StructType) -> bool:
        """Check whether the table's column names, order and types exactly match the schema."""
        return (
            self.spark.table(self.name(table)).schema.simpleString()
            == schema.simpleString()
        )

    def live_folder(self, table: str) -> str:
        """Return the table's current location in the catalog, or '' if it has none."""
        return self._details(table).get("location", "").rstrip("/")

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        options = (
            f"OPTIONS {_RECURSIVE_LOOKUP_OPTIONS}"
            if path.endswith(SEGMENTED_SUFFIX)
            else ""
        )
        source_clause = f"USING parquet {options} LOCATION {literal(path)}"
        self.spark.sql(f"CREATE TABLE {self.name(table)} {source_clause}")
        if not options and _has_partitions(HadoopPath(self.spark, path)):
            self.spark.catalog.recoverPartitions(self.name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create or overwrite the table with ``df``, regardless of how it was originally created.

        Data is written to the inactive blue/green directory before the catalog is updated, so
        readers still see the previous data during a long write or after a failed one.
        """
        current_location = self.live_folder(table)
        target_location = self.path(table) + next(
            slot for slot in _SLOTS if not current_location.endswith(slot)
        )
        observation = Observation()
        observed_df = (
            df.observe(observation, F.count("*").alias("rows"))
            if current_location
            else df
        )
        observed_df.write.parquet(target_location, mode="overwrite")
        self.switch(table, target_location, df.schema, comment, properties)
        if current_location and self.read(table).count() != observation.get.get(
            "rows", 0
        ):
            raise RuntimeError(
                f"{self.name(table)} does not read back the rows in {target_location}"
            )

    def switch(
        self,
        table: str,
        location: str,
        schema: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Point the table at a Parquet directory and replace its comment and properties.

        An unpartitioned, unbucketed Parquet table with the same schema is altered in place, so it
        stays available to readers. Any other table or view must be dropped and recreated.
        """
        metadata = self._details(table)
        name = self.name(table)
        partitioned_or_bucketed = {
            "partition_columns",
            "bucket_columns",
        } & metadata.keys()
        is_plain_parquet = (
            metadata.get("provider", "").lower() == "parquet"
            and not partitioned_or_bucketed
        )
        if not (is_plain_parquet and self.has_columns(table, schema)):
            if metadata:
                self.spark.sql(
                    f"DROP {'VIEW' if metadata['type'] == 'VIEW' else 'TABLE'} {name}"
                )
            self._create(table, location, schema, comment, properties)
            return

        alter_clauses = [f"SET LOCATION {literal(location)}"]
        if location.endswith(SEGMENTED_SUFFIX):
            alter_clauses.insert(0, f"SET SERDEPROPERTIES {_RECURSIVE_LOOKUP_OPTIONS}")
        current_properties = {
            **metadata.get("table_properties", {}),
            "comment": metadata.get("comment"),
        }
        target_properties = {**(properties or {}), "comment": comment}
        for key in current_properties | target_properties:
            if (
                target_properties.get(key) is None
                and current_properties.get(key) is not None
            ):
                alter_clauses.append(f"UNSET TBLPROPERTIES IF EXISTS ({literal(key)})")
            elif target_properties.get(key) != current_properties.get(key):
                alter_clauses.append(
                    f"SET TBLPROPERTIES ({literal(key)} = {literal(target_properties[key])})"
                )
        for clause in alter_clauses:
            self.spark.sql(f"ALTER TABLE {name} {clause}")

    def publish(self, table: DerivedTable, upstream_df: DataFrame) -> None:
        """Rebuild a derived table from its upstream DataFrame."""
        self.replace(
            table.name, table.derive(upstream_df), table.comment, table.properties
        )

    def declare(
        self,
        table: str,
        schema: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create a table for incremental writes if it is missing, preserving any existing data."""
        if self.has(table):
            if set(self.read(table).columns) != set(schema.names):
                raise ValueError(
                    f"{self.name(table)} exists with other columns than this job's"
                )
            return
        table_dir = HadoopPath(self.spark, self.path(table))
        table_dir.make_folder()
        self._create(table, self.path(table), schema, comment, properties, partition_by)
        if _has_partitions(table_dir):
            self.spark.catalog.recoverPartitions(self.name(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a declared, unpartitioned table."""
        df.write.parquet(self.path(table), mode="append")

    def replace_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions of a declared table that are present in ``df``."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_column)
        self.spark.catalog.recoverPartitions(self.name(table))

    def _details(self, table: str) -> dict:
        """Return the table's catalog metadata, or an empty dict if the table does not exist."""
        if not self.has(table):
            return {}
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name(table)} AS JSON"
        ).first()
        return json.loads(metadata_json)

    def _create(
        self,
        table: str,
        location: str,
        schema: StructType,
        comment: str | None,
        properties: Mapping[str, str] | None,
        partition_by: str | None = None,
    ) -> None:
        clauses = [
            f"({schema.toNullable().toDDL()}) USING parquet LOCATION {literal(location)}"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({quoted(partition_by)})")
        if location.endswith(SEGMENTED_SUFFIX):
            clauses.append(f"OPTIONS {_RECURSIVE_LOOKUP_OPTIONS}")
        if comment:
            clauses.append(f"COMMENT {literal(comment)}")
        if properties:
            pairs = (
                f"{literal(key)} = {literal(value)}"
                for key, value in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        self.spark.sql(f"CREATE TABLE {self.name(table)} {' '.join(clauses)}")

    def _adopt(self, table: str) -> None:
        location = find_committed_folder(self.spark, self.path(table))
        if not location:
            return
        try:
            self.attach(table, location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            logger.info("%s holds no data yet and is left to its job", location)


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers, plus an audit schema for job run metadata."""

    bronze: Layer
    silver: Layer
    gold: Layer
    audit: Layer

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Lakehouse:
        """Open or create a ``<prefix><layer>`` schema for each layer, stored under ``root``."""
        names = ("bronze", "silver", "gold", "audit")
        return cls(
            *(Layer.open(spark, prefix + name, f"{root}/{name}") for name in names)
        )

    @property
    def spark(self) -> SparkSession:
        return self.bronze.spark

    @property
    def data_layers(self) -> dict[str, Layer]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}


def find_committed_folder(spark: SparkSession, table_path: str) -> str | None:
    """Find the directory of a table's latest committed write, using only the file system."""
    parent, table = table_path.rsplit("/", 1)
    existing_entries = HadoopPath(spark, parent).entries(f"{table}*")
    commits = [
        (commit_time, table_path + suffix)
        for suffix in ("", *_SLOTS, SEGMENTED_SUFFIX)
        if table + suffix in existing_entries
        for commit_time in HadoopPath(spark, table_path + suffix)
        .entries(BATCH_MARKER)
        .values()
    ]
    if commits:
        return max(commits)[1]
    table_dir = HadoopPath(spark, table_path)
    has_output = table in existing_entries and (
        table_dir.entries(_STREAM_MARKER) or _has_partitions(table_dir)
    )
    return table_path if has_output else None


def _has_partitions(table_dir: HadoopPath) -> bool:
    return bool(table_dir.entries("*=*"))
