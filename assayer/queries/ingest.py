"""Ingestion and validation of CSV files from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.frames import union_with_label
from assayer.plans import bronze
from assayer.plans.inventory import describe_tables
from assayer.queries import dialect as sql
from assayer.queries.snapshot import LANDING_TABLE, Snapshot
from assayer.sources.csv_files import read_csv
from assayer.sources.landing import find_schema_violations
from assayer.sources.scratch import materialize
from assayer.standards.catalog import BRONZE_CATALOG
from assayer.standards.deliveries import LAYOUTS

# Field values that are parsed as null.
_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": "(?i)(true|false)",
}


def _records_sql(source: str) -> str:
    """Build SQL that parses each of a source's non-empty records into unquoted ``fields``."""
    return f"""
        SELECT file_name, record_no, record_text,
            [if(text IN {_NULL_MARKERS}, NULL, text) FOR text IN
                [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) FOR raw IN
                    regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]] AS fields
        FROM landing_records WHERE source_name = '{source}' AND record_text <> ''
    """


def _accepted_sql(source: str) -> str:
    width = len(LAYOUTS[source])
    return f"SELECT * FROM ({_records_sql(source)}) WHERE record_no <> 0 AND len(fields) <= {width}"


def _cast_field_sql(position: int, data_type: str) -> str:
    if data_type == "string":
        return f"fields[{position}]"
    trimmed = f"trim(fields[{position}], ' ')"
    matches_type = f"regexp_full_match({trimmed}, '{_TYPE_PATTERNS[data_type]}')"
    return f"if({matches_type}, try_cast({trimmed} AS {data_type}), NULL)"


def bronze_table_sql(source: str) -> str:
    """Build the SQL for a source's bronze table, casting fields to their declared types."""
    select_list = ", ".join(
        f"{_cast_field_sql(position, data_type)} AS {name}"
        for position, (name, data_type) in enumerate(LAYOUTS[source].items(), 1)
    )
    return f"SELECT {select_list} FROM ({_accepted_sql(source)})"


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products CSV files, taking column names from the header and inferring types."""
    with Snapshot(spark, data_dir).delivery(["products"], by_header=True) as paths:
        return materialize(read_csv(spark, paths["products"]), "products")


def metadata_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog CSV files into the bronze catalog table and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    with snapshot.delivery(["metadata"]) as paths:
        bronze.load_bronze(lakehouse, paths)
    return lakehouse.bronze.read(BRONZE_CATALOG)


METADATA_INGEST_SQL = bronze_table_sql("metadata")


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog CSV files into the raw catalog table, keeping all header columns."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    with snapshot.delivery(["metadata"], by_header=True) as paths:
        bronze.snapshot_catalog(lakehouse, paths["metadata"])
    return lakehouse.bronze.read(bronze.RAW_CATALOG)


TABLE_METADATA_SQL = bronze_table_sql("metadata")


def metadata_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog CSV files, then publish and return the 26 standard columns."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    with snapshot.delivery(["metadata"], by_header=True) as paths:
        bronze.standardize_catalog(lakehouse, paths["metadata"])
    return lakehouse.bronze.read(bronze.STANDARD_CATALOG)


METADATA_STANDARDIZE_SQL = (
    f"SELECT {', '.join(sql.CATALOG_COLUMNS)} FROM ({TABLE_METADATA_SQL})"
)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six sources into bronze with inferred types and describe each column."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    with snapshot.delivery() as paths:
        bronze.load_bronze(lakehouse, paths, infer_types=True)
    return describe_tables(lakehouse.bronze).drop("nullable")


def _inferred_columns_sql(source: str) -> str:
    def column_sql(position: int, name: str) -> str:
        non_null_count = f"count(fields[{position}])"
        when_clauses = " ".join(
            f"WHEN count({_cast_field_sql(position, t)}) THEN '{t}'"
            for t in _TYPE_PATTERNS
        )
        return f"""
            SELECT 'bronze_{source}' AS table_name, '{name}' AS column_name, {position} AS ordinal,
                CASE {non_null_count} WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END AS data_type,
                count(*) AS record_count, count(*) - {non_null_count} AS null_count
            FROM accepted
        """

    union_sql = sql.union_all(
        column_sql(*field) for field in enumerate(LAYOUTS[source], 1)
    )
    return f"WITH accepted AS ({_accepted_sql(source)}) {union_sql}"


BRONZE_LOAD_SQL = sql.union_all(map(_inferred_columns_sql, LAYOUTS))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records a load would reject for extra fields, to be sent back to the source."""
    with Snapshot(spark, data_dir).delivery() as paths:
        sources = bronze.read_by_position(spark, paths)
        rejects = {source: records.rejected() for source, records in sources.items()}
        return materialize(
            union_with_label("source_name", rejects).drop("file_path"), "rejects"
        )


REJECTED_RECORDS_SQL = sql.union_all(
    f"""SELECT '{source}' AS source_name, len(fields)::INT AS field_count, record_text
        FROM ({_records_sql(source)}) WHERE record_no <> 0 AND field_count > {len(layout)}"""
    for source, layout in LAYOUTS.items()
)


def csv_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid CSV headers, records and values by file and position."""
    return find_schema_violations(
        Snapshot(spark, data_dir).read(LANDING_TABLE), LAYOUTS
    )


def _violations_sql(source: str) -> str:
    layout = LAYOUTS[source]
    structure_check = f"""
        SELECT file_name, record_no,
            CASE WHEN record_no = 0 THEN if(fields = {list(layout)}, NULL, 'bad_header')
                WHEN len(fields) > {len(layout)} THEN 'too_many_fields'
                WHEN len(fields) < {len(layout)} THEN 'too_few_fields' END AS problem,
            NULL::VARCHAR AS field_name, NULL::VARCHAR AS field_value
        FROM ({_records_sql(source)}) WHERE problem IS NOT NULL
    """
    type_checks = (
        f"""SELECT file_name, record_no, 'bad_value', '{name}', fields[{position}] FROM accepted
            WHERE fields[{position}] IS NOT NULL AND {_cast_field_sql(position, data_type)} IS NULL"""
        for position, (name, data_type) in enumerate(layout.items(), 1)
    )
    return f"WITH accepted AS ({_accepted_sql(source)}) {sql.union_all([structure_check, *type_checks])}"


CSV_SCHEMA_VIOLATIONS_SQL = sql.union_all(map(_violations_sql, LAYOUTS))
