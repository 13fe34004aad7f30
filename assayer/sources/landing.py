"""Export and validate source data landed as a table of raw records instead of individual files.

A landing table has the columns ``file_name``, ``record_no`` (0 for the header), ``source_name``
and ``record_text``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.frames import create_small_df, union_all
from assayer.functions import parsing
from assayer.functions.sql_text import literal, quoted
from assayer.sources.csv_files import DIALECT, Layout
from assayer.sources.scratch import ScratchDirectory

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def unpack_source(
    landing: DataFrame, source: str, fields: Iterable[str], folder: str
) -> None:
    """Write one source's records to a new directory as CSV files, with ``fields`` as the header.

    Each task writes its partition with its own header line. This avoids a shuffle and splits a
    large source file into parts that load in parallel. Unclosed quotes are closed so that the
    parser does not consume subsequent records as part of the same value.
    """
    _write_files(_filter_source_records(landing, source), ",".join(fields), folder)


def unpack_as_delivered(
    landing: DataFrame, source: str, fields: Iterable[str], folder: str
) -> None:
    """Like ``unpack_source``, but write each record under its original file's header.

    ``fields`` is used only for files without a header. Each distinct header requires one pass.
    """
    records_df = _filter_source_records(landing, source)
    default_header = ",".join(fields)
    header_col = F.coalesce(
        F.expr("max(record_text) FILTER (WHERE record_no = 0)"), F.lit(default_header)
    )
    with ScratchDirectory(landing.sparkSession, "headers") as scratch:
        file_headers_df = scratch.keep(
            records_df.groupBy("file_name").agg(header_col.alias("header"))
        )
        headers = [
            row.header for row in file_headers_df.select("header").distinct().collect()
        ]
        for header in headers or [default_header]:
            matching_files_df = file_headers_df.filter(F.col("header") == header)
            group_df = (
                records_df.join(matching_files_df, "file_name", "left_semi")
                if len(headers) > 1
                else records_df
            )
            _write_files(group_df, header, folder)


def _write_files(records_df: DataFrame, header: str, folder: str) -> None:
    repaired_text = F.expr(
        f"""record_text || if({parsing.has_unclosed_quote("record_text")}, '"', '')"""
    )
    is_first_in_partition = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    line = F.concat(
        F.when(is_first_in_partition, header + "\n").otherwise(""), repaired_text
    )
    lines_df = records_df.filter("record_no <> 0").select(line.alias("line"))
    # Write a header-only file so that a source with no records still exposes its field names.
    header_df = create_small_df(records_df.sparkSession, [(header,)], "line string")
    lines_df.unionByName(header_df).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(folder)


def find_schema_violations(
    landing: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return every invalid header, record and value with its file name and record number.

    ``problem`` is bad_header, too_many_fields, too_few_fields or bad_value. Only bad_value sets
    ``field_name`` and ``field_value``. Records are validated independently, without a shuffle.
    """
    return union_all(
        _find_record_violations(_filter_source_records(landing, source), layout)
        for source, layout in layouts.items()
    )


def _filter_source_records(landing: DataFrame, source: str) -> DataFrame:
    return landing.filter(f"source_name = {literal(source)} AND record_text <> ''")


def _find_record_violations(records_df: DataFrame, layout: Layout) -> DataFrame:
    string_schema = ", ".join(f"{quoted(name)} string" for name in layout)
    passes_fast_check = f"record_no <> 0 AND {parsing.passes_fast_validation('record_text', layout.values())}"
    parsed_df = records_df.filter(f"NOT ({passes_fast_check})").select(
        "file_name",
        "record_no",
        F.expr(f"{parsing.field_count('record_text')} - {len(layout)}").alias(
            "surplus"
        ),
        F.from_csv("record_text", string_schema, DIALECT).alias("fields"),
    )
    violations_df = parsed_df.select(
        "file_name", "record_no", F.inline(_build_violation_array(layout))
    )
    return violations_df.filter("problem IS NOT NULL")


def _build_violation_array(layout: Layout) -> Column:
    """Build an array with one element per check: a violation struct, or null if it passes."""

    def build_violation_expr(
        condition: str, problem: str, name: str | None = None, value: str = "NULL"
    ) -> str:
        return (
            f"if({condition}, named_struct('problem', '{problem}', "
            f"'field_name', string({literal(name)}), 'field_value', string({value})), NULL)"
        )

    field_exprs = {name: f"fields.{quoted(name)}" for name in layout}
    names_match = " AND ".join(
        f"{value} <=> {literal(name)}" for name, value in field_exprs.items()
    )
    violation_exprs = [
        build_violation_expr(
            f"record_no = 0 AND NOT (surplus = 0 AND {names_match})", "bad_header"
        ),
        build_violation_expr("record_no <> 0 AND surplus > 0", "too_many_fields"),
        build_violation_expr("record_no <> 0 AND surplus < 0", "too_few_fields"),
    ]
    for name, value in field_exprs.items():
        if layout[name] != "string":
            is_type_mismatch = (
                f"record_no <> 0 AND surplus <= 0 AND {parsing.null_if_missing(value)} IS NOT NULL"
                f" AND {parsing.parse_as(value, layout[name])} IS NULL"
            )
            violation_exprs.append(
                build_violation_expr(is_type_mismatch, "bad_value", name, value)
            )
    return F.array(*map(F.expr, violation_exprs))
