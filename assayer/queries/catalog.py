"""Reports on catalog compliance, consistency and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import catalog_changes, catalog_consistency, catalog_reports
from assayer.operators.rules import rule_metrics
from assayer.queries import dialect as sql
from assayer.queries.gold import (
    GOLD_BUSINESS_GLOSSARY_SQL,
    GOLD_CLASSIFIED_METADATA_SQL,
    GOLD_QUALITY_METRICS_SQL,
    GOLD_SENSITIVE_METADATA_SQL,
)
from assayer.queries.snapshot import PRIOR_CATALOG, Snapshot
from assayer.standards.catalog import BRONZE_CATALOG, CATALOG_RULES


def quality_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per documentation quality score, highest score first."""
    return catalog_reports.score_distribution(Snapshot(spark, data_dir).catalog())


QUALITY_SCORE_DISTRIBUTION_SQL = f"""
    SELECT quality_score, count(*) AS record_count FROM ({GOLD_QUALITY_METRICS_SQL})
    GROUP BY 1 ORDER BY 1 DESC
"""


def catalog_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows that pass and fail each of the eight warn rules."""
    extract_df = Snapshot(spark, data_dir).read(BRONZE_CATALOG)
    return rule_metrics(extract_df, CATALOG_RULES).drop("severity")


_RULE_FAILURES = {
    "table_name_present": "coalesce(trim(table_name, ' '), '') = ''",
    "table_description_present": "coalesce(trim(table_desc, ' '), '') = ''",
    "column_description_present": "coalesce(trim(column_desc, ' '), '') = ''",
    "term_name_present": "coalesce(trim(term_name, ' '), '') = ''",
    "data_steward_present": "coalesce(trim(data_steward, ' '), '') = ''",
    "security_classification_present": "security_classification IS NULL",
    "source_system_tag_present": "tag_name IS NULL",
    "pii_flag_present": "pii_flag IS NULL",
}
CATALOG_RULE_METRICS_SQL = f"""
    SELECT rule, passed, failed
    FROM ({sql.rule_counts("FROM bronze_metadata", "warn", _RULE_FAILURES)})
"""


def sensitive_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank table names by their number of potentially sensitive columns."""
    return catalog_reports.sensitive_by_table(Snapshot(spark, data_dir).catalog())


SENSITIVE_BY_TABLE_SQL = f"""
    SELECT table_name, count(*) AS record_count FROM ({GOLD_SENSITIVE_METADATA_SQL})
    GROUP BY 1 ORDER BY 2 DESC
"""


def non_compliance_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-compliant catalog row with its missing elements."""
    return catalog_reports.non_compliance_reasons(Snapshot(spark, data_dir).catalog())


NON_COMPLIANCE_REASONS_SQL = f"""
    SELECT table_name, column_name, missing_elements FROM ({sql.CATALOG}) WHERE is_compliant = 0
"""


def glossary_search(
    spark: SparkSession, data_dir: str, term: str = "email"
) -> DataFrame:
    """Return the business definitions of columns whose name contains ``term``."""
    return catalog_reports.search_glossary(Snapshot(spark, data_dir).catalog(), term)


GLOSSARY_SEARCH_SQL = f"""
    SELECT column_name, business_definition FROM ({GOLD_BUSINESS_GLOSSARY_SQL})
    WHERE contains(lower(column_name), 'email')
"""


def table_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compliance, PII and documentation quality metrics for each table in the catalog."""
    return catalog_reports.table_scorecard(Snapshot(spark, data_dir).catalog())


TABLE_SCORECARD_SQL = f"""
    SELECT table_id,
        first(table_name ORDER BY uses DESC, table_name) FILTER (table_name <> '') AS table_name,
        count(DISTINCT column_id) AS column_count, count(*) AS record_count,
        count(*) FILTER (is_compliant = 1) AS compliant_count,
        count(*) FILTER (lower(pii_flag) = 'true') AS pii_count,
        count(*) FILTER (is_compliant = 0 AND critical_data_element_flag) AS critical_gap_count,
        avg(quality_score) AS avg_quality_score, if(column_count >= 10, 1, 0) AS meets_min_columns
    FROM (
        SELECT *, count(*) OVER (PARTITION BY table_id, table_name) AS uses
        FROM ({GOLD_QUALITY_METRICS_SQL}))
    GROUP BY table_id
"""


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up compliance by schema, database and system, with a grand total."""
    return catalog_reports.compliance_rollup(Snapshot(spark, data_dir).catalog())


COMPLIANCE_ROLLUP_SQL = f"""
    SELECT CASE grouping(system_id, database_id, schema_id)
            WHEN 0 THEN 'schema' WHEN 1 THEN 'database' WHEN 3 THEN 'system' ELSE 'all'
        END AS level,
        system_id, database_id, schema_id, count(*) AS record_count,
        count(DISTINCT table_id) AS table_count,
        count(*) FILTER (is_compliant = 1) AS compliant_count,
        compliant_count / record_count AS compliance_rate, avg(quality_score) AS avg_quality_score
    FROM ({GOLD_QUALITY_METRICS_SQL})
    GROUP BY ROLLUP (system_id, database_id, schema_id) HAVING count(*) > 0
"""


def missing_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per system, the rows missing each element and the rows missing only that element."""
    return catalog_reports.missing_element_counts(Snapshot(spark, data_dir).catalog())


MISSING_ELEMENT_COUNTS_SQL = f"""
    SELECT system_id, element, count(*) AS record_count,
        count(*) FILTER (list_contains(split(missing_elements, ', '), element)) AS missing_count,
        count(*) FILTER (missing_elements = element) AS only_gap_count
    FROM (SELECT *, unnest({list(sql.FLAGS.values())}) AS element FROM ({sql.CATALOG}))
    GROUP BY 1, 2
"""


def steward_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority non-compliant columns for each data steward."""
    return catalog_reports.steward_worklist(Snapshot(spark, data_dir).catalog())


STEWARD_WORKLIST_SQL = f"""
    SELECT steward AS data_steward,
        (row_number() OVER (PARTITION BY steward ORDER BY priority, score, column_id))::INT
            AS task_rank,
        column_id, priority AS metadata_priority, score AS quality_score,
        count(*) OVER (PARTITION BY steward) AS open_tasks
    FROM (
        SELECT nullif(data_steward, '') AS steward, column_id, min(quality_score) AS score,
            min(if(lower(pii_flag) = 'true', 'High', 'Medium')) AS priority
        FROM ({GOLD_QUALITY_METRICS_SQL}) WHERE is_compliant = 0 AND column_id IS NOT NULL
        GROUP BY 1, 2)
    QUALIFY task_rank <= 20
"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compliance at different thresholds for the invalid-record rate."""
    return catalog_reports.threshold_sensitivity(Snapshot(spark, data_dir).catalog())


THRESHOLD_SENSITIVITY_SQL = sql.union_all(
    f"""SELECT {percent} AS threshold_percent, count(*) FILTER (passes) AS dq_pass_count,
            count(*) FILTER (complies) AS compliant_count,
            count(DISTINCT table_id) - count(DISTINCT table_id) FILTER (complies IS NOT TRUE)
                AS compliant_tables
        FROM (
            SELECT table_id, dq_invalid_rate < {percent} / 100 AS passes,
                passes AND missing_elements IN ('', 'data_quality_below_threshold') AS complies
            FROM ({sql.CATALOG}))"""
    for percent in (1, 2, 5, 10, 20, 50)
)


def pii_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose PII flag, name and security classification conflict."""
    return catalog_consistency.pii_label_conflicts(Snapshot(spark, data_dir).catalog())


PII_LABEL_CONFLICTS_SQL = sql.union_all(
    f"""SELECT DISTINCT column_id, table_name, column_name, '{finding}' AS finding
        FROM (SELECT *, lower(pii_flag) AS flag FROM ({GOLD_CLASSIFIED_METADATA_SQL}))
        WHERE {condition}"""
    for finding, condition in {
        "name_not_flagged": (
            "flag IS DISTINCT FROM 'true' AND regexp_matches(lower(column_name), 'email|phone|ssn')"
        ),
        "pii_unclassified": "flag = 'true' AND coalesce(security_classification, '') = ''",
        "pii_marked_public": "flag = 'true' AND lower(security_classification) = 'public'",
        "pii_missed_by_keywords": "flag = 'true' AND data_classification <> 'Sensitive'",
        "flag_unreadable": "flag <> 'true' AND flag <> 'false'",
    }.items()
)


def term_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each glossary term has a consistent description and classification."""
    return catalog_consistency.term_consistency(Snapshot(spark, data_dir).catalog())


TERM_CONSISTENCY_SQL = f"""
    SELECT term, count(*) AS record_count, count(DISTINCT table_id) AS table_count,
        count(DISTINCT nullif(lower(term_description), '')) AS description_count,
        first(class ORDER BY uses DESC, class) AS usual_classification,
        count(class) - max(uses) AS deviating_count,
        if(description_count <= 1 AND deviating_count = 0, 1, 0) AS is_consistent
    FROM (
        SELECT *, lower(term_name) AS term, nullif(lower(security_classification), '') AS class,
            count(class) OVER (PARTITION BY term, class) AS uses
        FROM ({sql.CATALOG}) WHERE term_name <> '')
    GROUP BY term
"""


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog IDs that appear with more than one name or parent."""
    return catalog_consistency.integrity_audit(Snapshot(spark, data_dir).catalog())


_LEVELS = ["column", "table", "schema", "database", "system"]
CATALOG_INTEGRITY_AUDIT_SQL = sql.union_all(
    f"""SELECT '{level}_id' AS id_column, {level}_id AS id_value, '{attribute}' AS attribute,
            count(DISTINCT {attribute}) AS value_count, count(*) AS record_count
        FROM ({sql.CATALOG}) WHERE {level}_id IS NOT NULL
        GROUP BY {level}_id HAVING value_count > 1"""
    for level, attribute in [
        *((level, f"{level}_name") for level in _LEVELS),
        *((level, f"{parent}_id") for level, parent in zip(_LEVELS, _LEVELS[1:])),
    ]
)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added columns, removed columns and field-level changes since the previous extract."""
    read_table = Snapshot(spark, data_dir).read
    return catalog_changes.catalog_drift(
        read_table(PRIOR_CATALOG), read_table(BRONZE_CATALOG)
    )


def _dedup_by_column_id_sql(table: str) -> str:
    return f"""
        SELECT DISTINCT ON (column_id) * FROM ({sql.trimmed(table, sql.CATALOG_TEXT)})
        WHERE column_id IS NOT NULL ORDER BY ALL NULLS LAST
    """


_EDITS = sql.union_all(
    f"""SELECT column_id, 'changed', '{name}', old.{name}::VARCHAR, new.{name}::VARCHAR
        FROM old JOIN new USING (column_id) WHERE old.{name} IS DISTINCT FROM new.{name}"""
    for name in sql.CATALOG_COLUMNS[1:]
)
CATALOG_DRIFT_SQL = f"""
    WITH old AS ({_dedup_by_column_id_sql("prior_metadata")}),
        new AS ({_dedup_by_column_id_sql("bronze_metadata")})
    SELECT column_id, 'added' AS change_type, NULL::VARCHAR AS field_name,
        NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
    FROM new ANTI JOIN old USING (column_id)
    UNION ALL SELECT column_id, 'removed', NULL, NULL, NULL FROM old ANTI JOIN new USING (column_id)
    UNION ALL {_EDITS}
"""


def compliance_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns per system by previous and current state: compliant, non-compliant, absent."""
    read_catalog = Snapshot(spark, data_dir).catalog
    return catalog_changes.compliance_transitions(
        read_catalog(PRIOR_CATALOG), read_catalog()
    )


def _compliance_states_sql(table: str) -> str:
    return f"""
        SELECT column_id, min(system_id) AS system_id,
            if(bool_and(is_compliant = 1), 'compliant', 'non_compliant') AS state
        FROM ({sql.assessed(table)}) WHERE column_id IS NOT NULL GROUP BY 1
    """


COMPLIANCE_TRANSITIONS_SQL = f"""
    SELECT coalesce(new.system_id, old.system_id) AS system_id,
        coalesce(old.state, 'absent') AS state_before, coalesce(new.state, 'absent') AS state_after,
        count(*) AS column_count
    FROM ({_compliance_states_sql("prior_metadata")}) AS old
    FULL JOIN ({_compliance_states_sql("bronze_metadata")}) AS new USING (column_id)
    GROUP BY 1, 2, 3
"""
