"""The gold job: category totals over all silver history, then its gate.

The refresh writes gold before the gate looks at it, as two separate steps: a
failed gate leaves the written table in place and fails the job. The guarded
variant validates silver first and leaves gold untouched when silver fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import quality
from eventlake.operators.rollups import category_totals
from eventlake.plans.silver import validate_silver
from eventlake.schemas import GOLD, SILVER
from eventlake.sources.tables import overwrite_table, read_part_files, read_table
from eventlake.streaming.relocation import is_moved

log = logging.getLogger(__name__)


def gate_rules() -> list[quality.Rule]:
    """Gold must hold a row, and no row may have a null category."""
    return [quality.row_count(1, name="row_count"), quality.not_null("category")]


def gold_gate_report(gold: DataFrame) -> DataFrame:
    """The gate's two rule rows, from one aggregate over gold."""
    return quality.validate(gold, gate_rules())


def enforce_gold_gate(report_rows) -> None:
    """Raise when the gate failed: an empty table first, else the null count."""
    by_rule = {row["rule"]: row for row in report_rows}
    if not by_rule["row_count"]["success"]:
        raise quality.QualityCheckError("gold quality check failed: gold table is empty", ["row_count"])
    nulls = by_rule["category_not_null"]
    if not nulls["success"]:
        raise quality.QualityCheckError(
            f"gold quality check failed: {nulls['observed']} gold rows with a null category", ["category_not_null"]
        )


def gold_gate(spark: SparkSession, gold_path: str, raise_on_failure: bool = True) -> list:
    """Run the gate on the written gold table; returns the collected report rows."""
    rows = gold_gate_report(read_table(spark, gold_path, GOLD)).collect()
    if raise_on_failure:
        enforce_gold_gate(rows)
    return rows


def committed_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The committed rows of silver; an error when some of them can't be read.

    That is a sink folder that was moved: its commit log names files at the old
    place, and gold built from it would lack their rows.
    """
    if is_moved(spark, silver_path):
        raise RuntimeError(f"the commit log of {silver_path} names files elsewhere; was the folder moved? relocate it first")
    silver = read_table(spark, silver_path, SILVER)
    if silver.isEmpty() and not read_part_files(spark, silver_path, SILVER).isEmpty():
        raise RuntimeError(f"{silver_path} holds part files but no committed rows can be read; was the folder moved?")
    return silver


def write_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Overwrite gold with the category totals of every committed silver row.

    Returns the number of gold rows written, counted on the written table.
    """
    overwrite_table(category_totals(committed_silver(spark, silver_path)), gold_path)
    written = read_table(spark, gold_path, GOLD).count()
    log.info("gold refresh complete, rows written: %d", written)
    return written


@dataclass
class GoldRefresh:
    rows_written: int
    gate: list = field(default_factory=list)
    gate_error: quality.QualityCheckError | None = None

    @property
    def passed(self) -> bool:
        return self.gate_error is None


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str, raise_on_gate_failure: bool = True) -> GoldRefresh:
    """Write gold, report rows written, then gate the written table."""
    return finish_refresh(spark, gold_path, raise_on_gate_failure, write_gold(spark, silver_path, gold_path))


def finish_refresh(spark: SparkSession, gold_path: str, raise_on_gate_failure: bool, written: int | None = None) -> GoldRefresh:
    """Gate the gold table that was just written."""
    rows = gold_gate(spark, gold_path, raise_on_failure=False)
    result = GoldRefresh({row["rule"]: row["observed"] for row in rows}["row_count"] if written is None else written, rows)
    try:
        enforce_gold_gate(rows)
    except quality.QualityCheckError as error:
        result.gate_error = error
        log.error("%s", error)
        if raise_on_gate_failure:
            raise
    return result


def refresh_gold_if_valid(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Validate the committed rows of silver, then replace gold only if every rule passed.

    Raises ``QualityCheckError`` naming the failed rules, with gold unchanged.
    Returns the rows written otherwise.
    """
    quality.enforce(validate_silver(committed_silver(spark, silver_path)), what="silver")
    return write_gold(spark, silver_path, gold_path)
