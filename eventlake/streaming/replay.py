"""Replaying the topic after the streaming checkpoints were reset.

A Parquet sink folder keeps its own commit log, numbered by micro-batch. A fresh
checkpoint numbers batches from zero again, so the sink would take the replayed
batches for ones it already holds and skip them: the replay would write
nothing, silently. Appending into the kept folder without that log would
instead hold every record twice. The replay therefore moves the kept folders
aside (nothing is deleted) and rebuilds bronze and silver from the earliest
offsets into fresh folders at the layout's paths.

That needs a topic that still holds everything. Where it has dropped its oldest records,
``resume_with_history`` keeps the old sinks as history, ingests only the records that
they lack, and corrects silver from the whole of bronze.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.functions.windows import WATERMARK_DELAY, WINDOW_DURATION
from eventlake.layout import Layout
from eventlake.plans.repair import repair_silver
from eventlake.schemas import EVENT
from eventlake.sources import fs
from eventlake.sources.tables import read_table
from eventlake.streaming.ingestion import Ingestion, ingest
from eventlake.streaming.relocation import relocate_sink

log = logging.getLogger(__name__)


@dataclass
class Replay:
    ingestion: Ingestion
    kept: dict[str, str]


def has_offsets(spark: SparkSession, checkpoint: str) -> bool:
    """True when a checkpoint has recorded at least one batch."""
    return bool(fs.list_names(spark, f"{checkpoint}/offsets"))


_RECORD = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def _no_offsets(spark: SparkSession, layout: Layout) -> None:
    for checkpoint in (layout.bronze_checkpoint, layout.silver_checkpoint):
        if has_offsets(spark, checkpoint):
            raise RuntimeError(f"checkpoint {checkpoint} is intact; restart the ingestion instead of replaying")


def resume_with_history(
    spark: SparkSession, records: DataFrame, layout: Layout, state_partitions: int | None = None
) -> Ingestion:
    """Go on after the checkpoints were lost, from the earliest records that the topic still holds.

    The earlier ingestion must have been ``traced``. Its sinks become history, which
    ``sink_rows`` and ``current_silver`` read with the new ones. Records that bronze
    holds are skipped; silver is repaired at the end, so windows that both runs
    wrote, or that were closed before their last events came, are right and there once.
    Later runs ingest as usual on the new checkpoints.
    """
    _no_offsets(spark, layout)
    kept = f"{layout.history}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:6]}"
    for name in ("bronze", "silver"):
        if fs.exists(spark, getattr(layout, name)):
            fs.rename(spark, getattr(layout, name), f"{kept}/{name}")
    held = []
    for folder in fs.list_names(spark, layout.history):
        for name in ("bronze", "silver"):  # a log that already names this place stays as it is
            relocate_sink(spark, f"{layout.history}/{folder}/{name}", getattr(layout, name))
        if fs.exists(spark, f"{layout.history}/{folder}/bronze"):
            held.append(read_table(spark, f"{layout.history}/{folder}/bronze", T.StructType([*_RECORD.fields, *EVENT.fields])))
    for bronze in held:
        records = records.join(bronze.select(*_RECORD.names), _RECORD.names, "left_anti")
    job = ingest(records, layout, state_partitions=state_partitions, traced=True)
    repair_silver(spark, layout)
    return job


def replay_after_checkpoint_reset(
    spark: SparkSession,
    records: DataFrame,
    layout: Layout,
    window: str = WINDOW_DURATION,
    watermark: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> Replay:
    """Rebuild bronze and silver from ``records`` (read from the earliest offsets).

    Refuses while a checkpoint still holds offsets, since then the normal restart
    is the right action. Kept sink folders are moved to ``<folder>.before-replay-<time>-<id>``;
    their commit logs then name the old place, so read them with ``read_part_files``.
    ``window``, ``watermark`` and ``state_partitions`` are those of the ingestion.
    """
    _no_offsets(spark, layout)
    stamp = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:6]}"
    kept = {}
    for folder in (layout.bronze, layout.silver):
        if fs.exists(spark, folder):
            target = f"{folder}.before-replay-{stamp}"
            fs.rename(spark, folder, target)
            kept[folder] = target
            log.info("moved kept sink folder %s to %s", folder, target)
    job = ingest(records, layout, window=window, watermark=watermark, state_partitions=state_partitions)
    return Replay(job, kept)
