"""Data-quality rules evaluated as Spark aggregates.

A rule is a name plus an aggregate that counts what it observes and a test on
that count. ``validate`` evaluates any number of rules in one ``agg`` over the
table (one scan, partial aggregation on every task) and returns a small report
with a row per rule; only that report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schemas import QUALITY_REPORT


class QualityCheckError(ValueError):
    """Raised when a report holds a failed rule."""

    def __init__(self, message: str, failed: Sequence[str]):
        super().__init__(message)
        self.failed = list(failed)


@dataclass(frozen=True)
class Rule:
    """``observed`` is an aggregate expression; ``passes`` tests its value."""

    name: str
    observed: Column
    passes: Column
    message: str


def _pass_column(name: str) -> Column:
    return F.col(f"`{name}`")


def row_count(minimum: int = 1, maximum: int | None = None, name: str | None = None) -> Rule:
    """The table has between ``minimum`` and ``maximum`` rows."""
    name = name or f"row_count_at_least_{minimum}"
    observed = F.count(F.lit(1))
    obs = _pass_column(name)
    passes = obs >= minimum if maximum is None else (obs >= minimum) & (obs <= maximum)
    bound = f"at least {minimum}" if maximum is None else f"between {minimum} and {maximum}"
    return Rule(name, observed, passes, f"row count must be {bound}")


def not_null(column: str, name: str | None = None) -> Rule:
    """No row has a null ``column`` (an empty string is not null)."""
    name = name or f"{column}_not_null"
    observed = F.count_if(F.col(column).isNull())
    return Rule(name, observed, _pass_column(name) == 0, f"{column} must not be null")


def at_least(column: str, minimum: float, name: str | None = None, nan_fails: bool = False) -> Rule:
    """No row has ``column`` below ``minimum``; nulls are ignored.

    With ``nan_fails`` a NaN counts as a violation, since NaN compares above
    every number in Spark.
    """
    label = int(minimum) if float(minimum).is_integer() else minimum
    name = name or f"{column}_at_least_{label}"
    value = F.col(column)
    bad = value < F.lit(minimum)
    if nan_fails:
        bad = bad | F.isnan(value)
    observed = F.count_if(F.coalesce(bad, F.lit(False)))
    return Rule(name, observed, _pass_column(name) == 0, f"{column} must be at least {minimum}")


def in_range(column: str, minimum: float | None = None, maximum: float | None = None, name: str | None = None) -> Rule:
    """No row has ``column`` outside ``[minimum, maximum]``; nulls are ignored."""
    value = F.col(column)
    bad = F.lit(False)
    if minimum is not None:
        bad = bad | (value < F.lit(minimum))
    if maximum is not None:
        bad = bad | (value > F.lit(maximum))
    name = name or f"{column}_in_range"
    observed = F.count_if(F.coalesce(bad, F.lit(False)))
    return Rule(name, observed, _pass_column(name) == 0, f"{column} must lie in [{minimum}, {maximum}]")


def validate(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule in one aggregate; one row per rule, in the given order.

    Columns: ``rule``, ``observed`` (rows for a row-count rule, violating rows
    otherwise) and ``success``.
    """
    counts = table.agg(*[rule.observed.cast(T.LongType()).alias(rule.name) for rule in rules])
    entries = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _pass_column(rule.name).alias("observed"),
            F.coalesce(rule.passes, F.lit(False)).alias("success"),
        )
        for rule in rules
    ]
    report = counts.select(F.inline(F.array(*entries)))
    return report.select(*[report[f.name].cast(f.dataType).alias(f.name) for f in QUALITY_REPORT.fields])


def failed_rules(report_rows) -> list[str]:
    """Names of the failed rules in collected report rows."""
    return [row["rule"] for row in report_rows if not row["success"]]


def enforce(report: DataFrame, what: str = "table") -> list:
    """Collect a report and raise ``QualityCheckError`` naming the failed rules.

    Returns the collected rows when every rule passed.
    """
    rows = report.collect()
    failed = [row for row in rows if not row["success"]]
    if failed:
        detail = ", ".join(f"{row['rule']} (observed {row['observed']})" for row in failed)
        raise QualityCheckError(f"quality check failed on {what}: {detail}", [row["rule"] for row in failed])
    return rows
