"""Layer-level jobs: full refreshes, the end-to-end pipeline and acceptance checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayer.operators.audits import row_counts
from assayer.plans import refresh, validation
from assayer.plans.gold import refresh_gold
from assayer.plans.inventory import inventory
from assayer.plans.silver import refresh_silver
from assayer.queries import dialect as sql
from assayer.queries import gold
from assayer.queries.ingest import bronze_table_sql
from assayer.queries.snapshot import BRONZE_TABLES, Snapshot, clock
from assayer.sources.layers import Lakehouse
from assayer.standards.catalog import BRONZE_CATALOG, SILVER_CATALOG
from assayer.standards.deliveries import LAYOUTS

# Queries are interactive, so use a short retry delay instead of the minutes a scheduled run waits.
QUICK_RETRY = refresh.RetryPolicy(pause_seconds=1)


def silver_statements(bronze_sql: Callable[[str], str]) -> dict[str, str]:
    """Build the SQL for the ten silver tables from each source's bronze SQL."""
    tables = {f"silver_{e.name}": e.silver(bronze_sql(e.name)) for e in sql.ENTITIES}
    for name in (entity.name for entity in sql.QUARANTINED):
        tables[f"quarantine_{name}"] = (
            f"FROM ({tables[f'silver_{name}']}) WHERE _dq_passed = 0"
        )
    return {**tables, "silver_metadata": sql.assessed(bronze_sql("metadata"))}


SILVER_STATEMENTS = silver_statements("bronze_{}".format)
GOLD_STATEMENTS = gold.statements()


def _build_silver_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Snapshot(spark, data_dir).lakehouse(*BRONZE_TABLES)
    refresh_silver(lakehouse, clock(spark))
    return lakehouse


def _build_gold_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Snapshot(spark, data_dir).lakehouse(BRONZE_CATALOG)
    refresh_silver(lakehouse, clock(spark), entities=[])
    refresh_gold(lakehouse)
    return lakehouse


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ten silver tables and return their total and failed row counts."""
    silver = _build_silver_lakehouse(spark, data_dir).silver
    tables = {name: silver.read(name) for name in silver.tables()}
    catalog = {SILVER_CATALOG: tables.pop(SILVER_CATALOG)}
    return row_counts(tables, failed_count="_dq_passed = 0").unionByName(
        row_counts(catalog, failed_count="is_compliant = 0")
    )


SILVER_REFRESH_SQL = sql.union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS record_count,
            count(*) FILTER ({"is_compliant" if "metadata" in name else "_dq_passed"} = 0)
                AS failed_count
        FROM ({table_sql})""" for name, table_sql in SILVER_STATEMENTS.items()
)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ten gold tables and return their column, row and compliant row counts."""
    layers = {"gold": _build_gold_lakehouse(spark, data_dir).gold}
    return inventory(layers, compliant_count="is_compliant = 1").select(
        "table_name", "column_count", "record_count", "compliant_count"
    )


_COMPLIANT_COUNT = "count(*) FILTER (is_compliant = 1) AS compliant_count"
GOLD_REFRESH_SQL = f"""
    SELECT table_name, column_count, record_count, compliant_count
    FROM ({sql.inventory("gold", GOLD_STATEMENTS, _COMPLIANT_COUNT)})
"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh (silver, then gold) and return row counts for its twenty tables."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(*BRONZE_TABLES)
    return refresh.daily_refresh(lakehouse, clock(spark), QUICK_RETRY)


def _row_counts_sql(**layers: dict[str, str]) -> str:
    inventory_sql = sql.union_all(sql.inventory(*layer) for layer in layers.items())
    return f"SELECT layer, table_name, record_count FROM ({inventory_sql})"


DAILY_REFRESH_SQL = _row_counts_sql(silver=SILVER_STATEMENTS, gold=GOLD_STATEMENTS)


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landing files to gold and return row counts for its 26 tables."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.delivery() as paths:
        return refresh.files_to_gold(
            snapshot.lakehouse(), paths, clock(spark), QUICK_RETRY
        )


_BRONZE_CTES = ", ".join(
    f"loaded_{source} AS ({bronze_table_sql(source)})" for source in LAYOUTS
)
FILES_TO_GOLD_SQL = f"WITH {_BRONZE_CTES} " + _row_counts_sql(
    bronze={f"bronze_{source}": f"FROM loaded_{source}" for source in LAYOUTS},
    silver=silver_statements("(SELECT *, 0 AS received_at FROM loaded_{})".format),
    gold=gold.statements(sql.assessed("loaded_metadata")),
)


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver layer and run its fourteen acceptance checks."""
    return validation.validate_silver(_build_silver_lakehouse(spark, data_dir))


def _check_sql(
    name: str,
    table: str,
    condition: str = "true",
    compared: str = "NULL",
    complaint: str = "",
) -> str:
    status = (
        f"if(observed = compared, 'OK', '{complaint}')"
        if complaint
        else "NULL::VARCHAR"
    )
    return f"""
        SELECT *, {status} AS status FROM (
            SELECT '{name}' AS check_name, '{table}' AS table_name,
                count(*) FILTER ({condition}) AS observed, ({compared})::BIGINT AS compared
            FROM ({SILVER_STATEMENTS[table]}))
    """


SILVER_VALIDATION_SQL = sql.union_all(
    [
        _check_sql(
            "untrimmed",
            "silver_customers",
            "first_name <> trim(first_name, ' ') OR email <> trim(email, ' ')",
        ),
        _check_sql("null_keys", "silver_customers", "customer_id IS NULL"),
        _check_sql(
            "row_count",
            "silver_customers",
            compared="SELECT count(*) FROM bronze_customers",
        ),
        _check_sql(
            "method_domain",
            "silver_payments",
            sql.PAYMENTS.failures["payment_method_allowed"],
        ),
        _check_sql(
            "unparseable_dates",
            "silver_orders",
            sql.ORDERS.failures["order_date_valid_type"],
        ),
        *(
            _check_sql(
                "unique_keys",
                f"silver_{entity.name}",
                compared=f"count(DISTINCT [{entity.key}])",
                complaint="DUPLICATES!",
            )
            for entity in sql.ENTITIES
        ),
        *(
            _check_sql(
                "quarantine_count",
                f"quarantine_{entity.name}",
                compared=f"SELECT count(*) FROM ({entity.silver()}) WHERE _dq_passed = 0",
                complaint="MISMATCH!",
            )
            for entity in sql.QUARANTINED
        ),
    ]
)


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold layer and report its row counts and label distributions."""
    return validation.validate_gold(_build_gold_lakehouse(spark, data_dir))


_COUNTS = [
    *(
        (f"gold_{kind}_metadata", "rows", "true")
        for kind in ("compliant", "non_compliant", "sensitive", "classified", "pii")
    ),
    (
        "gold_pii_metadata",
        "pii_missing_security_classification",
        "security_classification IS NULL",
    ),
]
_DISTRIBUTIONS = {
    "gold_classified_metadata": "data_classification",
    "gold_pii_metadata": "security_classification",
    "gold_business_glossary": "business_definition",
    "gold_data_ownership_registry": "data_owner",
    "gold_enriched_metadata": "metadata_priority",
    "gold_metadata_tags": "metadata_tag",
}
GOLD_VALIDATION_SQL = sql.union_all(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{measure}' AS measure, NULL::VARCHAR AS label,
                    count(*) AS record_count
                FROM ({GOLD_STATEMENTS[table]}) WHERE {condition}"""
            for table, measure, condition in _COUNTS
        ),
        *(
            f"""SELECT '{table}', '{label}', {label}, count(*)
                FROM ({GOLD_STATEMENTS[table]}) GROUP BY {label}"""
            for table, label in _DISTRIBUTIONS.items()
        ),
    ]
)
