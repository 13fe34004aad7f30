"""Data quality and catalog governance on Apache Spark."""

from assayer.model import (
    DROP,
    WARN,
    DerivedTable,
    Entity,
    KeywordPolicy,
    Rule,
    RunClock,
)
from assayer.sources.layers import Lakehouse, Layer

__all__ = [
    "DROP",
    "WARN",
    "DerivedTable",
    "Entity",
    "KeywordPolicy",
    "Lakehouse",
    "Layer",
    "Rule",
    "RunClock",
]
