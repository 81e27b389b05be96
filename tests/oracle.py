"""Run result statements in DuckDB over the test tables, registered as views under their names."""

from __future__ import annotations

import duckdb

TABLES = ("click_messages", "bronze_events", "silver_windows")


def run(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
