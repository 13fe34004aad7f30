"""CSV reader that handles malformed records without failing the load or silently dropping them.

Field names come from a given layout or from each file's header. Records with too few fields are
padded with nulls. Records with extra fields are rejected, as their values may have shifted into
the wrong columns. Values that cannot be parsed as their declared type become null.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from assayer.frames import union_all
from assayer.functions.parsing import (
    NULL_TOKENS,
    TYPE_PATTERNS,
    field_count,
    null_if_missing,
    parse_as,
)
from assayer.functions.sql_text import quoted

# Maps field names to SQL types, in file order.
Layout = Mapping[str, str]

# Quotes are escaped by doubling. The parser fails on a record with more than maxColumns fields,
# and a long text value with missing quotes can exceed the default.
DIALECT = {"escape": '"', "maxColumns": "500000"}

_MALFORMED_RECORD_COLUMN = "_misshapen_record"
_REJECTED_RECORD_COLUMN = "_rejected_record"


class MissingFieldError(ValueError):
    """Raised when a file's header is missing a required field."""


@dataclass(frozen=True)
class CsvRecords:
    """Records from CSV files with headers, parsed into string fields."""

    parsed: DataFrame
    fields: tuple[str, ...]
    null_tokens: Collection[str]

    @classmethod
    def read(
        cls,
        reader: DataFrameReader | DataStreamReader,
        path: str | list[str],
        fields: Collection[str],
        null_tokens: Collection[str] = NULL_TOKENS,
        multi_line: bool = True,
    ) -> CsvRecords:
        """Read a file, directory or glob with ``spark.read`` or ``spark.readStream``.

        Supporting line breaks inside quotes requires one task per file. If the source has none,
        pass ``multi_line=False`` so Spark can split large files across tasks.
        """
        raw_df = (
            reader.schema(
                ", ".join(
                    f"{quoted(name)} string"
                    for name in (*fields, _MALFORMED_RECORD_COLUMN)
                )
            )
            .options(**DIALECT, header=True, multiLine=multi_line)
            .option("columnNameOfCorruptRecord", _MALFORMED_RECORD_COLUMN)
            # Column pruning would prevent the parser from detecting extra fields.
            .option("columnPruning", False)
            .csv(path)
        )
        # Spark stores records with too few or too many fields in the corrupt record column, but
        # disallows scanning only that column. Appending an empty substring of another field
        # keeps count() working.
        quoted_names = [quoted(name) for name in fields]
        record_text = (
            f"concat_ws('', {_MALFORMED_RECORD_COLUMN}, left({quoted_names[0]}, 0))"
        )
        has_extra_fields = f"{_MALFORMED_RECORD_COLUMN} IS NOT NULL AND {field_count(record_text)} > {len(quoted_names)}"
        rejected_expr = f"if({has_extra_fields}, {_MALFORMED_RECORD_COLUMN}, NULL) AS {_REJECTED_RECORD_COLUMN}"
        flagged_df = raw_df.selectExpr(
            *quoted_names, rejected_expr, "_metadata.file_path AS _file"
        )
        return cls(flagged_df, (*fields,), null_tokens)

    def accepted(self, layout: Layout) -> DataFrame:
        """Return the records without extra fields, cast to the layout's types."""
        return self._accepted_text().selectExpr(
            *(
                f"{parse_as(quoted(name), layout[name])} AS {quoted(name)}"
                for name in self.fields
            )
        )

    def rejected(self) -> DataFrame:
        """Return records with extra fields as ``file_path``, ``field_count``, ``record_text``."""
        return self.parsed.filter(f"{_REJECTED_RECORD_COLUMN} IS NOT NULL").selectExpr(
            "_file AS file_path",
            f"{field_count(_REJECTED_RECORD_COLUMN)} AS field_count",
            f"{_REJECTED_RECORD_COLUMN} AS record_text",
        )

    def infer_layout(self, fields: Sequence[str]) -> dict[str, str]:
        """Infer the narrowest type that fits all values of each field, in one pass over all files.

        Dates remain strings so that the data quality rules can detect malformed ones.
        """
        agg_exprs = []
        for name in map(quoted, fields):
            type_checks = (
                f"bool_and({parse_as(name, data_type)} IS NOT NULL)"
                f" FILTER (WHERE {name} IS NOT NULL) AS {data_type}"
                for data_type in TYPE_PATTERNS
            )
            agg_exprs.append(f"struct({', '.join(type_checks)})")
        check_results = self._accepted_text().selectExpr(*agg_exprs).first()
        return {
            name: next(
                (data_type for data_type in TYPE_PATTERNS if matches[data_type]),
                "string",
            )
            for name, matches in zip(fields, check_results)
        }

    def _accepted_text(self) -> DataFrame:
        return self.parsed.filter(f"{_REJECTED_RECORD_COLUMN} IS NULL").selectExpr(
            *(
                f"{null_if_missing(name, self.null_tokens)} AS {name}"
                for name in map(quoted, self.fields)
            )
        )


@dataclass(frozen=True)
class CsvHeaders:
    """The CSV files at a path, grouped by the field names in their headers.

    Names are trimmed and lowercased. Blank or duplicate names become ``field_<position>``.
    Trailing commas in a header are ignored, and empty files are skipped.
    """

    spark: SparkSession
    path: str
    files: Mapping[tuple[str, ...], list[str]]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CsvHeaders:
        """Read headers on the executors, collecting only the distinct headers and file paths."""
        headers_df = (
            spark.read.text(path)
            .filter("_metadata.file_block_start = 0 AND value <> ''")
            .selectExpr(
                "value", "_metadata.file_path", "monotonically_increasing_id() AS place"
            )
            .groupBy("file_path")
            .agg(F.min_by("value", "place").alias("line"))
            .groupBy("line")
            .agg(F.sort_array(F.collect_list("file_path")))
        )
        files_by_header: dict[tuple[str, ...], list[str]] = {}
        for header, file_uris in sorted(headers_df.collect()):
            files_by_header.setdefault(_normalize_field_names(header), []).extend(
                map(unquote, file_uris)
            )
        if not files_by_header:
            raise ValueError(f"{path} has no header line to take field names from")
        return cls(spark, path, files_by_header)

    @property
    def fields(self) -> list[str]:
        """The distinct field names across all files."""
        return list(dict.fromkeys(name for names in self.files for name in names))

    def require(self, fields: Iterable[str]) -> None:
        """Raise ``MissingFieldError`` with the file and field names if any field is missing."""
        for header_fields, files in self.files.items():
            if missing := [name for name in fields if name not in header_fields]:
                raise MissingFieldError(
                    f"{files[0]} lacks the field(s) {', '.join(missing)}"
                )

    def records(
        self,
        fields: Sequence[str] | None = None,
        null_tokens: Collection[str] = NULL_TOKENS,
        multi_line: bool = True,
    ) -> CsvRecords:
        """Read the given fields (default: all) from every file, filling missing ones with null."""
        fields = tuple(fields or self.fields)

        def read_file_group(
            header_fields: tuple[str, ...], files: list[str]
        ) -> DataFrame:
            escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
            paths = escaped_paths if len(self.files) > 1 else self.path
            parsed_df = CsvRecords.read(
                self.spark.read, paths, header_fields, null_tokens, multi_line
            ).parsed
            null_exprs = (
                f"string(NULL) AS {quoted(name)}"
                for name in fields
                if name not in header_fields
            )
            return parsed_df.selectExpr("*", *null_exprs)

        group_dfs = (read_file_group(*group) for group in self.files.items())
        return CsvRecords(union_all(group_dfs, pad=True), fields, null_tokens)


def read_csv(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read the accepted records at a path, inferring names and types if no layout is given."""
    if layout:
        return CsvRecords.read(
            spark.read, path, layout, null_tokens, multi_line
        ).accepted(layout)
    records = CsvHeaders.read(spark, path).records(
        null_tokens=null_tokens, multi_line=multi_line
    )
    return records.accepted(records.infer_layout(records.fields))


def _normalize_field_names(header: str) -> tuple[str, ...]:
    names: list[str] = []
    for position, raw_name in enumerate(
        next(csv.reader([header.rstrip(", ")])) or [""], 1
    ):
        name = raw_name.strip().lower()
        names.append(name if name and name not in names else f"field_{position}")
    return tuple(names)
