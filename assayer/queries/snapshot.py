"""Input tables, as-of timestamp and scratch storage for named queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from assayer.frames import union_with_label
from assayer.model import Entity, RunClock
from assayer.operators.cleansing import cleanse, prune_columns
from assayer.operators.compliance import assess_metadata
from assayer.session import run_concurrently
from assayer.sources.filesystem import HadoopPath
from assayer.sources.landing import unpack_as_delivered, unpack_source
from assayer.sources.layers import Lakehouse, find_committed_folder
from assayer.sources.scratch import ScratchDirectory, make_unique_name
from assayer.sources.segments import SEGMENT_COLUMN
from assayer.standards.catalog import BRONZE_CATALOG
from assayer.standards.deliveries import LAYOUTS
from assayer.standards.entities import ENTITIES
from assayer.streaming.runner import read_parquet_stream

T = TypeVar("T")

AS_OF_SETTING = "spark.assayer.asOf"
DEFAULT_AS_OF = "2025-01-01 00:00:00"

BRONZE_TABLES = (*(entity.bronze_table for entity in ENTITIES), BRONZE_CATALOG)
PRIOR_CATALOG = "prior_metadata"
LANDING_TABLE = "landing_records"


def clock(spark: SparkSession) -> RunClock:
    """Return the run clock for ``spark.assayer.asOf``. The default is fixed for reproducibility."""
    return RunClock.at(
        datetime.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))
    )


class Snapshot:
    """Access to the tables in a data directory and the silver rows derived from them.

    The directory can hold ``<table>.parquet`` files or directories, be a single layer, or be the
    lakehouse root. With layers, the audits check the silver and gold tables as they are stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        folder = HadoopPath(spark, str(data_dir))
        self._spark = spark
        self._folder = folder.qualified()
        self._layers = [
            f"{self._folder}/{name}" for name in folder.entries("{bronze,silver,gold}")
        ]
        self._clock = clock(spark)
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        folders = (f"{layer}/{table}" for layer in self._layers or [self._folder])
        committed_paths = (
            find_committed_folder(self._spark, folder) for folder in folders
        )
        return next(filter(None, committed_paths), f"{self._folder}/{table}.parquet")

    def has(self, table: str) -> bool:
        return HadoopPath(self._spark, self.path(table)).exists()

    def stored(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read a derived table if it exists, otherwise compute it with ``fallback``."""
        return self.read(table) if self.has(table) else fallback()

    def read(self, table: str) -> DataFrame:
        """Read a table. The DataFrame is memoized so that its files are listed only once."""
        if table not in self._tables:
            self._tables[table] = self._spark.read.parquet(self.path(table)).drop(
                SEGMENT_COLUMN
            )
        return self._tables[table]

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. Spark needs a glob pattern to stream a single file."""
        parent, name = self.path(table).rsplit("/", 1)
        return read_parquet_stream(self._spark, f"{parent}/{{{name}}}").drop(
            SEGMENT_COLUMN
        )

    def bronze(self, entity: Entity) -> DataFrame:
        return self.read(entity.bronze_table)

    def silver(self, entity: Entity) -> DataFrame:
        """Compute an entity's silver rows on the fly."""
        return cleanse(self.bronze(entity), entity, self._clock)

    def slim_silver(self, entity: Entity, *columns: str) -> DataFrame:
        """Compute silver rows more cheaply by pruning to the validated columns and ``columns``."""
        return cleanse(
            prune_columns(self.bronze(entity), entity, *columns), entity, self._clock
        )

    def catalog(self, table: str = BRONZE_CATALOG) -> DataFrame:
        """Compute the silver rows of a catalog extract on the fly."""
        return assess_metadata(self.read(table), self._clock.loaded_at)

    def lakehouse(self, *bronze_tables: str) -> Lakehouse:
        """Create an empty lakehouse and attach the given tables as bronze without copying them."""
        root = ScratchDirectory(self._spark, "lakehouse").path
        lakehouse = Lakehouse.open(
            self._spark, root, prefix=make_unique_name("run") + "_"
        )
        attach = lakehouse.bronze.attach
        run_concurrently(
            self._spark, (partial(attach, t, self.path(t)) for t in bronze_tables)
        )
        return lakehouse

    @contextmanager
    def delivery(
        self,
        sources: Iterable[str] = LAYOUTS,
        by_header: bool = False,
        landing: DataFrame | None = None,
    ) -> Iterator[dict[str, str]]:
        """Unpack landing records into temporary CSV files and yield each source's directory.

        With ``by_header``, the files use the delivered headers instead of the standard ones.
        """
        landing = self.read(LANDING_TABLE) if landing is None else landing
        unpack = partial(unpack_as_delivered if by_header else unpack_source, landing)
        with ScratchDirectory(self._spark, "delivery") as root:
            paths = {source: f"{root.path}/{source}" for source in sources}
            run_concurrently(
                self._spark, (partial(unpack, s, LAYOUTS[s], paths[s]) for s in paths)
            )
            yield paths

    def per_entity(
        self, entities: Iterable[Entity], report_fn: Callable[[Entity], DataFrame]
    ) -> DataFrame:
        """Union one report per entity, as of the run date, labeled by an ``entity`` column."""
        entities_by_name = {
            entity.name: entity.as_of(self._clock.run_date) for entity in entities
        }
        return self.stacked("entity", entities_by_name, report_fn)

    def per_bronze_table(
        self, report_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the reports for the six bronze tables, labeled by a ``table_name`` column."""
        tables = dict(zip(BRONZE_TABLES, BRONZE_TABLES))
        return self.stacked(
            "table_name", tables, lambda table: report_fn(self.read(table))
        )

    def stacked(
        self,
        label_column: str,
        inputs: Mapping[str, T],
        report_fn: Callable[[T], DataFrame],
    ) -> DataFrame:
        """Union one report per input, built concurrently because each lists and probes files."""
        report_dfs = run_concurrently(
            self._spark, (partial(report_fn, x) for x in inputs.values())
        )
        return union_with_label(label_column, dict(zip(inputs, report_dfs)))
