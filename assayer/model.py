"""Dataclasses that configure the jobs: rules, entities, policies and the run clock.

None of them needs a Spark session, so they can be declared at import time or built from a
configuration file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame

from assayer.functions.checks import CURRENT_DATE_SQL
from assayer.functions.sql_text import literal

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A named row-level data quality check. A condition that evaluates to null is a failure.

    A row that fails a ``DROP`` rule is removed. One that fails a ``WARN`` rule is retained, flagged
    and copied to quarantine.
    """

    name: str
    condition: str | Column
    severity: str = WARN

    def __post_init__(self) -> None:
        if self.severity not in (DROP, WARN):
            raise ValueError(
                f"rule {self.name} has the unknown severity {self.severity!r}"
            )

    def mentions(self, column: str) -> bool:
        """Return whether the column name appears in the condition, ignoring string literals."""
        stripped_sql = re.sub(r"'(?:[^'\\]|\\.)*'", "''", str(self.condition))
        return bool(
            re.search(rf"(?<!\w){re.escape(column)}(?![\w(])", stripped_sql, re.I)
        )

    def as_of(self, run_date: date) -> Rule:
        """Return this rule with ``current_date()`` in its SQL replaced by ``run_date``."""
        if not isinstance(self.condition, str):
            return self
        return replace(
            self, condition=self.condition.replace(CURRENT_DATE_SQL, literal(run_date))
        )


@dataclass(frozen=True)
class Entity:
    """A business table whose rows are versions of records, identified by ``key``.

    ``date_column`` determines the latest version. Without it, all versions tie.
    """

    name: str
    key: str
    date_column: str | None = None
    rules: tuple[Rule, ...] = ()

    @property
    def drop_rules(self) -> tuple[Rule, ...]:
        return tuple(rule for rule in self.rules if rule.severity == DROP)

    @property
    def warn_rules(self) -> tuple[Rule, ...]:
        return tuple(rule for rule in self.rules if rule.severity == WARN)

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"

    def checks(self, column: str) -> bool:
        """Return whether any rule references the column."""
        return any(rule.mentions(column) for rule in self.rules)

    def without_warn_rules(self) -> Entity:
        """Return a copy with only the drop rules, which determine the records that reach silver."""
        return replace(self, rules=self.drop_rules)

    def as_of(self, run_date: date) -> Entity:
        """Return a copy whose rules are evaluated as of ``run_date`` instead of today."""
        return replace(self, rules=tuple(rule.as_of(run_date) for rule in self.rules))


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that should reference the key of ``parent``."""

    child: Entity
    column: str
    parent: Entity

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.column}"


@dataclass(frozen=True)
class ComplianceElement:
    """A requirement that a catalog row must meet to be compliant.

    ``flag`` names the 0/1 column that stores the result of ``condition``. ``label`` identifies the
    element in reports when it is missing.
    """

    label: str
    flag: str
    condition: str


@dataclass(frozen=True)
class KeywordPolicy:
    """Assigns each row the first label in ``labels`` that has a keyword contained in ``column``."""

    column: str
    labels: Mapping[str, tuple[str, ...]]
    default: str


@dataclass(frozen=True)
class DerivedTable:
    """A published table and the transformation that derives it from its upstream table."""

    name: str
    comment: str
    derive: Callable[[DataFrame], DataFrame]
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RunClock:
    """The reference date for date rules and the load timestamp for every row of a run.

    Reading the clock once keeps both consistent across a run's tables and retries.
    """

    run_date: date
    loaded_at: datetime

    @classmethod
    def at(cls, timestamp: datetime) -> RunClock:
        return cls(timestamp.date(), timestamp)

    @classmethod
    def now(cls) -> RunClock:
        """Return a clock set to the current UTC time."""
        return cls.at(datetime.now(timezone.utc).replace(tzinfo=None))
