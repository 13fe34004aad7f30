"""Reports on the assessed catalog: where compliance stands and what to fix first.

Every function takes the rows of the silver catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.frames import explode_rows
from assayer.functions.numeric import commonest
from assayer.functions.sql_text import literal, quoted
from assayer.functions.text import contains_any
from assayer.model import ComplianceElement
from assayer.operators import governance
from assayer.operators.audits import value_counts
from assayer.operators.governance import is_compliant, is_pii
from assayer.standards.catalog import (
    ELEMENTS,
    MIN_TABLE_COLUMNS,
    PRESENCE_ELEMENTS,
    build_quality_element,
)


def score_distribution(catalog: DataFrame) -> DataFrame:
    """Rows per quality score, best score first."""
    scored = governance.score(catalog)
    return value_counts(scored, "quality_score").orderBy(F.desc("quality_score"))


def sensitive_by_table(catalog: DataFrame) -> DataFrame:
    """Sensitive-looking rows per table name, most first."""
    return value_counts(governance.sensitive(catalog), "table_name").orderBy(
        F.desc("record_count"), "table_name"
    )


def non_compliance_reasons(catalog: DataFrame) -> DataFrame:
    """Every non-compliant row's table, column and missing elements."""
    return governance.non_compliant(catalog).select(
        "table_name", "column_name", "missing_elements"
    )


def search_glossary(catalog: DataFrame, term: str) -> DataFrame:
    """The business definition of every row whose column name contains the plain-text term."""
    matches = catalog.filter(contains_any("column_name", [term]))
    return governance.glossary(matches).select("column_name", "business_definition")


def table_scorecard(
    catalog: DataFrame, min_columns: int = MIN_TABLE_COLUMNS
) -> DataFrame:
    """Compliance, personal data and documentation quality per table, under its commonest name."""
    critical_gap = ~is_compliant() & F.expr(
        "try_cast(critical_data_element_flag AS boolean)"
    )
    per_name = (
        governance.score(catalog)
        .groupBy("table_id", F.expr("nullif(table_name, '') AS name"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_compliant()).alias("compliant"),
            F.count_if(is_pii()).alias("pii"),
            F.count_if(critical_gap).alias("critical_gaps"),
            F.sum("quality_score").alias("points"),
        )
    )
    column_ids = catalog.select("table_id", "column_id").distinct()
    return (
        per_name.unionByName(column_ids, allowMissingColumns=True)
        .groupBy("table_id")
        .agg(
            commonest("name", "n").alias("table_name"),
            F.count("column_id").alias("column_count"),
            F.sum("n").alias("record_count"),
            F.sum("compliant").alias("compliant_count"),
            F.sum("pii").alias("pii_count"),
            F.sum("critical_gaps").alias("critical_gap_count"),
            (F.sum("points") / F.sum("n")).alias("avg_quality_score"),
            (F.count("column_id") >= min_columns)
            .cast("int")
            .alias("meets_min_columns"),
        )
    )


def compliance_rollup(catalog: DataFrame) -> DataFrame:
    """Compliance per schema, database and system, and for the whole estate.

    Rows are reduced to one per table first, since the roll-up copies its input once per level.
    """
    hierarchy = ["system_id", "database_id", "schema_id"]
    per_table = (
        governance.score(catalog)
        .groupBy(*hierarchy, "table_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_compliant()).alias("compliant"),
            F.sum("quality_score").alias("points"),
        )
    )
    levels = per_table.rollup(*hierarchy).agg(
        F.expr(
            "array('schema', 'database', 'system', 'all')[bit_count(grouping_id())] AS level"
        ),
        F.sum("n").alias("record_count"),
        F.count_distinct("table_id").alias("table_count"),
        F.sum("compliant").alias("compliant_count"),
        F.sum("points").alias("points"),
    )
    return levels.selectExpr(
        "level",
        *hierarchy,
        "record_count",
        "table_count",
        "compliant_count",
        "compliant_count / record_count AS compliance_rate",
        "points / record_count AS avg_quality_score",
    )


def missing_element_counts(
    catalog: DataFrame, elements: Sequence[ComplianceElement] = ELEMENTS
) -> DataFrame:
    """Per system and element: the rows that lack it, and those that lack nothing else."""
    flags = [quoted(element.flag) for element in elements]
    one_gap = f"{' + '.join(flags)} = {len(flags) - 1}"
    counts = (
        f"struct(count_if({flag} = 0) AS missing, count_if({flag} = 0 AND {one_gap}) AS alone)"
        f" AS {flag}"
        for flag in flags
    )
    per_element = explode_rows(
        {
            "element": literal(element.label),
            "record_count": "n",
            "missing_count": f"{flag}.missing",
            "only_gap_count": f"{flag}.alone",
        }
        for element, flag in zip(elements, flags)
    )
    per_system = catalog.groupBy("system_id").agg(
        F.count("*").alias("n"), *map(F.expr, counts)
    )
    return per_system.select("system_id", per_element)


def steward_worklist(catalog: DataFrame, size: int = 20) -> DataFrame:
    """Each steward's most urgent non-compliant columns: personal data first, then worst score.

    Columns without a steward form one list under null. Each task of the job passes on only its
    own best ``size`` per steward, so a steward who owns most of the catalog is no bottleneck.
    """
    tasks = (
        governance.score(governance.non_compliant(catalog))
        .filter("column_id IS NOT NULL")
        .groupBy(F.expr("coalesce(data_steward, '') AS steward"), "column_id")
        .agg(
            F.bool_or(is_pii()).alias("urgent"),
            F.min("quality_score").alias("quality_score"),
        )
    )
    by_urgency = Window.partitionBy("steward").orderBy(
        F.desc("urgent"), "quality_score", "column_id"
    )
    top = tasks.withColumn("task_rank", F.row_number().over(by_urgency))
    # Counting both measures keeps the two uses of ``tasks`` identical, so they share one scan.
    workload = tasks.groupBy("steward").agg(
        F.expr("count(urgent, quality_score) AS open_tasks")
    )
    return (
        top.filter(F.col("task_rank") <= size)
        .join(workload, "steward")
        .selectExpr(
            "nullif(steward, '') AS data_steward",
            "task_rank",
            "column_id",
            "if(urgent, 'High', 'Medium') AS metadata_priority",
            "quality_score",
            "open_tasks",
        )
    )


def threshold_sensitivity(
    catalog: DataFrame, percents: Sequence[int] = (1, 2, 5, 10, 20, 50)
) -> DataFrame:
    """How many rows and whole tables would comply under each limit for the invalid-record rate."""
    documented = " AND ".join(f"{element.flag} = 1" for element in PRESENCE_ELEMENTS)
    per_table, totals = [], []
    for percent in percents:
        below = build_quality_element(percent / 100).condition
        per_table += [
            f"count_if({below}) AS pass_{percent}",
            f"count_if({below} AND {documented}) AS comply_{percent}",
        ]
        totals.append(
            f"struct({percent} AS threshold_percent,"
            f" coalesce(sum(pass_{percent}), 0) AS dq_pass_count,"
            f" coalesce(sum(comply_{percent}), 0) AS compliant_count,"
            f" count_if(table_id IS NOT NULL AND comply_{percent} = n) AS compliant_tables)"
        )
    return (
        catalog.groupBy("table_id")
        .agg(F.count("*").alias("n"), *map(F.expr, per_table))
        .selectExpr(f"inline(array({', '.join(totals)}))")
    )
