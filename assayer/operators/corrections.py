"""Apply data steward corrections to silver rows that fail data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.sql_text import quoted
from assayer.model import Entity
from assayer.operators.rules import DQ_PASSED, failed_rules, passes_all

_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


@dataclass(frozen=True)
class Corrections:
    """Corrections defined by data stewards for recurring data errors.

    ``values`` maps lowercase invalid values to their replacements, per column. Substrings are not
    matched. In the ``day_first_dates`` columns, valid dd/mm/yyyy dates are converted to yyyy-mm-dd.
    """

    values: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    day_first_dates: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Reject chained replacements so that applying corrections is idempotent.
        for column, mapping in self.values.items():
            for replacement in mapping.values():
                if mapping.get(replacement.lower(), replacement) != replacement:
                    raise ValueError(
                        f"{replacement!r} is both a correction and a mistake in {column}"
                    )

    def of(self, df: DataFrame) -> dict[str, Column]:
        """Return a correction expression for each configured column, in DataFrame column order."""
        columns = (
            name
            for name in df.columns
            if name in self.values or name in self.day_first_dates
        )
        return {name: self._corrected(name) for name in columns}

    def _corrected(self, name: str) -> Column:
        value = F.col(quoted(name))
        replacements = self.values.get(name, {}).items()
        candidates = [
            F.when(F.lower(value) == old.lower(), new) for old, new in replacements
        ]
        if name in self.day_first_dates:
            iso_date = F.regexp_replace(value, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
            candidates.append(F.when(F.try_to_date(iso_date).isNotNull(), iso_date))
        return F.coalesce(*candidates, value)


def correct_failing_rows(
    silver: DataFrame, entity: Entity, corrections: Corrections
) -> DataFrame:
    """Return all silver rows, with failing rows corrected and revalidated. Requires no shuffle."""
    is_failing = F.col(DQ_PASSED) == 0

    def apply_if_failing(updates: Mapping[str, Column]) -> dict[str, Column]:
        return {
            c: F.when(is_failing, expr).otherwise(F.col(quoted(c)))
            for c, expr in updates.items()
        }

    dq_flag = {DQ_PASSED: passes_all(entity.warn_rules).cast("int")}
    return silver.withColumns(apply_if_failing(corrections.of(silver))).withColumns(
        apply_if_failing(dq_flag)
    )


def correction_outcomes(
    quarantined: DataFrame, entity: Entity, corrections: Corrections
) -> DataFrame:
    """Return each record's ``changes``, remaining ``failed_rules`` and 0/1 ``released`` flag."""
    corrected = corrections.of(quarantined)
    changes = (
        F.when(new_value != F.col(quoted(name)), F.concat(F.lit(f"{name}="), new_value))
        for name, new_value in corrected.items()
    )
    return quarantined.withColumns(
        {**corrected, "_changes": F.concat_ws(", ", *changes)}
    ).select(
        F.col(quoted(entity.key)).alias("record_key"),
        F.col("_changes").alias("changes"),
        F.array_join(failed_rules(entity.warn_rules), ", ").alias("failed_rules"),
        passes_all(entity.warn_rules).cast("int").alias("released"),
    )
