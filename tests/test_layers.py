"""Tests for lakehouse layer schemas, their tables and scratch directories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from assayer import DerivedTable, Layer
from assayer.queries import ingest
from assayer.sources.scratch import ScratchDirectory, get_shared_root, workspace
from assayer.sources.segments import SEGMENT_COLUMN, SegmentedTable
from tests.comparing import to_multiset, values
from tests.rows import make_df, reopened


def test_replace_overwrites_rows_schema_and_annotations(spark, lakehouse):
    layer = lakehouse.silver
    layer.replace("t", spark.range(3), "Old.", {"stale": "yes"})
    layer.replace(
        "t", make_df([("a",)], "name string"), "It's new.", {"layer": "silver"}
    )
    assert values(layer.read("t"), "name") == ["a"]
    assert layer.annotations("t") == ("It's new.", {"layer": "silver"})


def test_replace_preserves_external_files_of_attached_table(spark, lakehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    lakehouse.bronze.attach("t", str(tmp_path / "theirs"))
    lakehouse.bronze.replace("t", spark.range(1))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b", "a.b"])
def test_table_name_validation_prevents_path_traversal(spark, lakehouse, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        lakehouse.gold.replace(name, spark.range(1))


def simulate_failed_replace(layer: Layer, table_name: str) -> None:
    with pytest.raises(PySparkException):
        layer.replace(
            table_name, layer.spark.range(3).filter("raise_error('stop') IS NULL")
        )


def test_failed_write_keeps_previous_version_readable(spark, lakehouse):
    for row_count in (1, 2, 3):
        lakehouse.silver.replace("t", spark.range(row_count), "Numbers.")
        assert reopened(lakehouse).silver.read("t").count() == row_count
    simulate_failed_replace(lakehouse.silver, "t")
    assert (
        lakehouse.silver.read("t").count()
        == reopened(lakehouse).silver.read("t").count()
        == 3
    )
    assert lakehouse.silver.annotations("t") == ("Numbers.", {})


def test_self_overwrite_does_not_affect_existing_reader(spark, lakehouse):
    lakehouse.silver.replace("t", spark.range(4))
    previous_df = lakehouse.silver.read("t")
    lakehouse.silver.replace("t", previous_df.filter("id > 0"))
    assert (previous_df.count(), lakehouse.silver.read("t").count()) == (4, 3)


def test_new_session_discovers_only_committed_tables(spark, lakehouse, tmp_path):
    lakehouse.silver.replace("finished", spark.range(3))
    simulate_failed_replace(lakehouse.silver, "unfinished")
    (uncommitted_dir,) = tmp_path.glob("lakehouse/silver/unfinished*")
    (uncommitted_dir / "part-0.parquet").write_text("made-up half of a file")

    silver = reopened(lakehouse).silver
    assert silver.tables() == ["finished"]
    silver.replace("unfinished", spark.range(2))
    assert silver.read("unfinished").count() == 2


@pytest.mark.parametrize(
    "definition",
    [
        "TABLE {} USING parquet COMMENT 'Theirs.' TBLPROPERTIES ('team' = 'x') AS SELECT 7L AS id",
        "TABLE {} USING parquet AS SELECT 'other' AS columns",
        "TABLE {} USING parquet PARTITIONED BY (part) AS SELECT 7L AS id, 1 AS part",
        "TABLE {} USING parquet CLUSTERED BY (id) INTO 2 BUCKETS AS SELECT 7L AS id",
        "TABLE {} USING json AS SELECT 7L AS id",
        "VIEW {} AS SELECT 7L AS id",
    ],
)
def test_replace_fully_overwrites_managed_table_or_view(spark, lakehouse, definition):
    layer = lakehouse.silver
    spark.sql("CREATE " + definition.format(layer.name("t")))
    for df in (spark.range(3), spark.range(4), spark.range(5).toDF("renamed")):
        layer.replace("t", df, properties={"layer": "silver"})
        assert (
            to_multiset(layer.read("t"))
            == to_multiset(reopened(lakehouse).silver.read("t"))
            == to_multiset(df)
        )
        assert layer.annotations("t") == (None, {"layer": "silver"})


def test_same_schema_replace_keeps_table_visible_to_concurrent_reader(spark, lakehouse):
    layer = lakehouse.silver
    reader_session = spark.newSession()
    layer.replace("t", spark.range(1))
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [layer.replace("t", spark.range(n), "New.") for n in range(6)]
        )
        while not write_future.done():
            assert reader_session.catalog.tableExists(layer.name("t"))
    assert write_future.result() and layer.read("t").count() == 5


def test_replace_overwrites_or_clears_only_specified_segments(lakehouse):
    layer = lakehouse.silver
    schema = f"value string, {SEGMENT_COLUMN} bigint"
    initial_df = make_df([("a", 1), ("b", 2), ("c", 3)], schema)
    table = SegmentedTable(
        layer,
        DerivedTable("t", "Test rows.", None),
        initial_df.drop(SEGMENT_COLUMN).schema,
    )
    table.open()
    table.replace(initial_df)
    table.replace(make_df([("B", 2), ("D", 4)], schema), [1, 2, 4, 5])

    assert to_multiset(table.read()) == to_multiset([("B", 2), ("c", 3), ("D", 4)])
    assert (
        to_multiset(table.read([1, 3, 9])) == to_multiset([("c", 3)])
        and table.read([9]).isEmpty()
    )
    expected = to_multiset([("B",), ("c",), ("D",)])
    assert (
        to_multiset(layer.read("t"))
        == to_multiset(reopened(lakehouse).silver.read("t"))
        == expected
    )


def test_workspace_cleans_up_temporary_files_and_schemas(spark, small_dir):
    initial_schemas = spark.catalog.listDatabases()
    with workspace(spark):
        root = Path(get_shared_root(spark))
        assert ingest.metadata_ingest(spark, small_dir).count()
        assert [subdir.name.split("_")[0] for subdir in root.iterdir()] == ["lakehouse"]
    assert not root.exists() and spark.catalog.listDatabases() == initial_schemas


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scratch = ScratchDirectory(spark, "test")
    materialized_df = outer_scratch.keep(spark.range(3))
    with ScratchDirectory(spark, "test") as inner_scratch:
        checkpoint = inner_scratch.keep_counted(materialized_df, materialized_df.id > 0)
        assert (checkpoint.size, checkpoint.matching) == (3, 2)
        assert Path(inner_scratch.path).parent == checkpoint_dir
    assert not Path(inner_scratch.path).exists()
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
