"""Column-level lineage derived from the catalog's ``source_column`` tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.text import folded
from assayer.operators.descendants import descendant_counts
from assayer.operators.governance import is_pii
from assayer.operators.graph import nearest_origins
from assayer.operators.skew import salted_join
from assayer.sources.scratch import materialize

COPY_TAG = "source_column"
PATH_FIELDS = ("database_name", "schema_name", "table_name", "column_name")


@dataclass(frozen=True)
class Lineage:
    """A catalog's lineage graph. Columns are identified by lowercase, fully qualified paths.

    ``copies`` holds distinct ``(source, target)`` edges and ``flagged`` holds the PII columns.
    """

    copies: DataFrame
    flagged: DataFrame

    @classmethod
    def of(cls, catalog: DataFrame) -> Lineage:
        """Build and materialize the lineage graph from a single scan of trimmed catalog rows.

        Rows with an incomplete path and tags that reference unknown columns are ignored.
        """
        path_parts = F.array(*map(folded, PATH_FIELDS))
        projected = catalog.filter(
            " AND ".join(f"{field} <> ''" for field in PATH_FIELDS)
        ).select(
            F.array_join(path_parts, ".").alias("target"),
            F.when(folded("tag_name") == COPY_TAG, folded("tag_value")).alias("source"),
            is_pii().alias("flagged"),
        )
        paths = materialize(projected, "paths")
        candidate_edges = paths.filter("source <> target").select("source", "target")
        known_columns = paths.selectExpr("target AS source").distinct()
        edges = salted_join(
            candidate_edges, known_columns, "source", "left_semi"
        ).distinct()
        pii_columns = paths.filter("flagged").selectExpr("target AS node").distinct()
        return cls(materialize(edges, "lineage"), pii_columns)

    def pii_inheritance(self) -> DataFrame:
        """Return PII columns and their downstream columns, each with its nearest PII origin.

        Rows with ``hops`` above 0 inherit PII from upstream but are not flagged themselves.
        """
        return nearest_origins(self.copies, self.flagged).toDF(
            "column_path", "hops", "origin_path"
        )

    def change_impact(self) -> DataFrame:
        """Return the downstream column counts and maximum lineage depth of each source column."""
        return descendant_counts(self.copies).toDF(
            "column_path", "direct_copies", "descendant_count", "max_hops"
        )
