"""Shared fixtures for the Spark session, sample data and empty lakehouse layers."""

from __future__ import annotations

import os

import pytest

from assayer import Lakehouse
from assayer.operators import similarity, skew
from assayer.queries.snapshot import BRONZE_TABLES, Snapshot
from assayer.session import build_session, overridden
from assayer.sources.scratch import make_unique_name
from tests import awkward

# The tests run thousands of tiny plans, so compiling them costs far more than running them.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone far from UTC with DST, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            **_FAST_STARTUP_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"), rows=240)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def lakehouse(spark, tmp_path) -> Lakehouse:
    return Lakehouse.open(
        spark, str(tmp_path / "lakehouse"), make_unique_name("test") + "_"
    )


@pytest.fixture
def loaded(spark, awkward_dir) -> Lakehouse:
    """Return a lakehouse whose bronze tables come from the edge-case snapshot."""
    return Snapshot(spark, awkward_dir).lakehouse(*BRONZE_TABLES)


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot-key thresholds so that tiny inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "TASK_ROWS", 3)
    monkeypatch.setattr(skew, "_LANES_PER_TASK", 2)
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    monkeypatch.setattr(skew, "BLOCK_ROWS", 3)
    monkeypatch.setattr(similarity, "MAX_BUCKET_SETS", 2)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
