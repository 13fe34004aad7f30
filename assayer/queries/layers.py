"""Table management queries: create layer schemas and write, read and describe tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.audits import describe_schema
from assayer.plans import gold
from assayer.plans.inventory import inventory
from assayer.plans.silver import refresh_silver
from assayer.queries import dialect as sql
from assayer.queries.snapshot import BRONZE_TABLES, PRIOR_CATALOG, Snapshot, clock
from assayer.standards.catalog import BRONZE_CATALOG, SILVER_CATALOG
from assayer.standards.entities import PRODUCTS


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze products table by its schema-qualified name."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(PRODUCTS.bronze_table)
    return lakehouse.bronze.read(PRODUCTS.bronze_table)


TABLE_SCAN_SQL = "SELECT * FROM bronze_products"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous catalog extract to a table, then overwrite it with the current one."""
    snapshot = Snapshot(spark, data_dir)
    layer = snapshot.lakehouse().bronze
    for extract in (PRIOR_CATALOG, BRONZE_CATALOG):
        layer.replace(BRONZE_CATALOG, snapshot.read(extract))
    return layer.read(BRONZE_CATALOG)


TABLE_OVERWRITE_SQL = "SELECT * FROM bronze_metadata"


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver catalog and report its size, table comment and layer property."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(BRONZE_CATALOG)
    refresh_silver(lakehouse, clock(spark), entities=[])
    comment, properties = lakehouse.silver.annotations(SILVER_CATALOG)
    return inventory({properties["layer"]: lakehouse.silver}).withColumn(
        "comment", F.lit(comment)
    )


TABLE_PUBLISH_SQL = f"""
    SELECT *, 'Every catalog row, with its compliance flags and missing elements.' AS comment
    FROM ({sql.inventory("silver", {"silver_metadata": sql.CATALOG})})
"""


def layer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three layer schemas, populate them from the catalog, and list their tables."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(BRONZE_CATALOG)
    refresh_silver(lakehouse, clock(spark), entities=[])
    gold.refresh_gold(lakehouse, [gold.COMPLIANT])
    return inventory(lakehouse.data_layers)


LAYER_SCHEMAS_SQL = sql.union_all(
    sql.inventory(layer, {table: table_sql})
    for layer, table, table_sql in [
        ("bronze", "bronze_metadata", "FROM bronze_metadata"),
        ("silver", "silver_metadata", sql.CATALOG),
        (
            "gold",
            "gold_compliant_metadata",
            f"FROM ({sql.CATALOG}) WHERE is_compliant = 1",
        ),
    ]
)


def table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze tables with their row and column counts."""
    return inventory(
        {"bronze": Snapshot(spark, data_dir).lakehouse(*BRONZE_TABLES).bronze}
    )


TABLE_LISTING_SQL = sql.inventory(
    "bronze", {table: f"FROM {table}" for table in BRONZE_TABLES}
)


def schema_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, nullability and null count of each bronze catalog column."""
    return describe_schema(Snapshot(spark, data_dir).read(BRONZE_CATALOG))


SCHEMA_DESCRIBE_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, {position} AS ordinal,
            replace(lower(typeof(max({name}))), 'varchar', 'string') AS data_type, true AS nullable,
            count(*) AS record_count, count(*) - count({name}) AS null_count
        FROM bronze_metadata""" for position, name in enumerate(sql.CATALOG_COLUMNS, 1)
)
