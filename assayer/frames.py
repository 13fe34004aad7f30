"""DataFrame helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.sql_text import literal, quoted


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is true, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator expression for ``select`` that explodes each input row into several.

    Each output row is given as a mapping from column name to SQL expression.
    """
    structs = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``, filling missing columns with nulls. Raise ValueError on extra columns."""
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"the column(s) {', '.join(extra_columns)} would be lost")
    columns = {name: F.col(quoted(name)) for name in df.columns}
    cast_columns = (
        columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    )
    return df.select(*cast_columns)
