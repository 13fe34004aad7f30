"""Reports on column lineage and redundant tables in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import similarity
from assayer.operators.lineage import Lineage
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot
from assayer.standards.catalog import BRONZE_CATALOG

# The shortest distance from every column to each column downstream of it, and 0 to itself.
_DISTANCES_CTE = f"""
    WITH RECURSIVE listed AS (
        SELECT lower(concat_ws('.', database_name, schema_name, table_name, column_name)) AS path,
            if(lower(tag_name) = 'source_column', lower(tag_value), NULL) AS source,
            lower(pii_flag) = 'true' AS flagged
        FROM ({sql.CATALOG})
        WHERE database_name <> '' AND schema_name <> '' AND table_name <> '' AND column_name <> ''),
    walks(start, path, visited) AS (
        SELECT DISTINCT path, path, [path] FROM listed
        UNION
        SELECT start, listed.path, list_append(visited, listed.path)
        FROM walks JOIN listed ON source = walks.path
        WHERE NOT list_contains(visited, listed.path)),
    distances AS (SELECT start, path, (min(len(visited)) - 1)::INT AS hops FROM walks GROUP BY 1, 2)
"""


def pii_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns flagged as PII and all of their direct or transitive copies."""
    return Lineage.of(Snapshot(spark, data_dir).catalog()).pii_inheritance()


PII_INHERITANCE_SQL = f"""
    {_DISTANCES_CTE}
    SELECT DISTINCT ON (path) path AS column_path, hops, start AS origin_path FROM distances
    WHERE start IN (SELECT path FROM listed WHERE flagged) ORDER BY hops, start
"""


def column_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downstream impact of a change or defect in each source column."""
    return Lineage.of(Snapshot(spark, data_dir).catalog()).change_impact()


COLUMN_CHANGE_IMPACT_SQL = f"""
    {_DISTANCES_CTE}
    SELECT start AS column_path, count(*) FILTER (hops = 1) AS direct_copies,
        count(*) AS descendant_count, max(hops) AS max_hops
    FROM distances WHERE hops > 0 GROUP BY start
"""


def redundant_table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table pairs with near-identical columns that could be merged or share documentation."""
    return similarity.redundant_table_pairs(
        Snapshot(spark, data_dir).read(BRONZE_CATALOG)
    )
