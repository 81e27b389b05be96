"""DuckDB statements of what the batch jobs return.

They run over the tables registered as views under their names and serve as an
independent statement of each job's result in the tests. The statement files
live in the ``sql`` folder beside this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> statement file.
STATEMENTS = {
    "silver_backfill_from_bronze": "rollup_all_windows.sql",
    "closed_silver_from_bronze": "rollup_closed_windows.sql",
    "bronze_gold_reconciliation": "bronze_held_back_by_category.sql",
    "bronze_quality_suite": "bronze_rule_counts.sql",
    "silver_validation": "silver_rule_counts.sql",
    "gold_refresh": "category_totals.sql",
    "gold_gate": "gold_rule_counts.sql",
    "validated_gold_refresh": "category_totals_if_silver_valid.sql",
    "silver_preview": "silver_first_rows.sql",
    "table_row_count": "layer_row_counts.sql",
    "null_category_rows": "silver_null_category.sql",
    "silver_deduplicated": "silver_fullest_rollup.sql",
    "category_spellings_report": "category_spellings.sql",
    "top_users": "heaviest_users.sql",
    "retried_deliveries": "repeated_payloads_by_partition.sql",
    "bronze_by_day": "bronze_with_dates.sql",
    "daily_sales": "sales_by_day_and_category.sql",
    "silver_gaps": "silver_uncovered_time.sql",
    "session_funnel": "sessions_by_window_and_category.sql",
}


def statement(name: str) -> str:
    """The SQL text for a job."""
    return (SQL_DIR / STATEMENTS[name]).read_text()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
