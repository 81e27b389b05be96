"""eventlake: a click-event lake on Spark.

JSON events from a topic (or an archive of it) are decoded into an append-only
bronze table, rolled up into watermarked 5-minute windows per category (silver),
totalled per category (gold), and checked by data-quality rules that run as
Spark aggregates. Transforms are DataFrame functions that work on batch and
streaming input alike.

The most used entry points are importable from here.
"""

from eventlake.functions.codec import decode_lines, decode_records, encode_events
from eventlake.layout import Layout
from eventlake.operators.quality import QualityCheckError, validate
from eventlake.operators.rollups import category_totals, closed_window_rollup, window_rollup
from eventlake.plans.gold import refresh_gold, refresh_gold_if_valid
from eventlake.plans.silver import silver_report, validate_silver
from eventlake.streaming.ingestion import ingest, start_ingestion

__version__ = "0.1.0"

__all__ = [
    "Layout",
    "QualityCheckError",
    "category_totals",
    "closed_window_rollup",
    "decode_lines",
    "decode_records",
    "encode_events",
    "ingest",
    "refresh_gold",
    "refresh_gold_if_valid",
    "silver_report",
    "start_ingestion",
    "validate",
    "validate_silver",
    "window_rollup",
]
