"""Using a lake at another path after its folders were moved there.

A streaming sink lists its files by full path in its commit log, and the checkpoint of
a query that reads files lists those the same way. After a move these logs name the old
place: the sink's earlier rows can't be read, while new batches go on, so tables built
from it would silently lose their history. Relocating rewrites the paths in the logs.
Offsets, watermark and open windows are stored without paths and need nothing.
"""

from __future__ import annotations

import json
import logging
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from eventlake.layout import Layout
from eventlake.sources import fs

log = logging.getLogger(__name__)

COMMIT_LOG = "_spark_metadata"


def _moved_line(line: str, old: str, new: str) -> str:
    """A line of a log, with its file's path under ``new`` if it was under ``old``."""
    entry = json.loads(line) if line.startswith("{") else {}
    path = urlsplit(entry.get("path", "")).path
    if not path.startswith(f"{old}/"):
        return line
    return json.dumps(entry | {"path": new + path[len(old) :]}, separators=(",", ":"))


def _rewrite_log(spark: SparkSession, folder: str, old: str, new: str) -> int:
    """Replace a log by one with the new paths; the old one stays beside it. Returns the files that changed."""
    texts = {name: fs.read_text(spark, f"{folder}/{name}") for name in fs.list_names(spark, folder) if not name.startswith(".")}
    moved = {name: "\n".join(_moved_line(line, old, new) for line in text.split("\n")) for name, text in texts.items()}
    changed = sum(moved[name] != text for name, text in texts.items())
    if changed:
        parent, _, name = folder.rpartition("/")
        stamp = uuid.uuid4().hex[:8]
        # Names that start with an underscore are no data to Spark's readers.
        written = f"{parent}/_{name.lstrip('_')}-new-{stamp}"
        for file, text in moved.items():
            fs.write_text(spark, f"{written}/{file}", text)
        fs.rename(spark, folder, f"{parent}/_{name.lstrip('_')}-before-move-{stamp}")
        fs.rename(spark, written, folder)
    return changed


def relocate_sink(spark: SparkSession, sink: str, moved_from: str) -> int:
    """Make a streaming sink's commit log name its files at ``sink``, where they were moved from ``moved_from``."""
    return _rewrite_log(spark, f"{sink}/{COMMIT_LOG}", fs.path_of(spark, moved_from), fs.uri_of(spark, sink))


def relocate_lake(spark: SparkSession, layout: Layout, moved_from: str) -> None:
    """Put in order a whole lake that was moved from the root ``moved_from``; stop its ingestion first.

    All sinks' commit logs, and the lists of files read from under the old root, get the
    new paths. Doing it again changes nothing, so a run that broke off can be repeated.
    """
    old, new = fs.path_of(spark, moved_from), fs.uri_of(spark, layout.root)
    logs = [f"{sink}/{COMMIT_LOG}" for sink in (layout.bronze, layout.silver, layout.visits, layout.quarantine)]
    for checkpoint in fs.list_names(spark, layout.checkpoints):
        sources = f"{layout.checkpoints}/{checkpoint}/sources"
        logs += [f"{sources}/{source}" for source in fs.list_names(spark, sources) if not source.startswith("_")]
    for folder in logs:
        if changed := _rewrite_log(spark, folder, old, new):
            log.info("%s: %d log files now name %s", folder, changed, new)


def is_moved(spark: SparkSession, sink: str) -> bool:
    """True when the oldest file in a sink's commit log is not in the sink's folder."""
    names = [name for name in fs.list_names(spark, f"{sink}/{COMMIT_LOG}") if name[0].isdigit()]
    for name in sorted(names, key=lambda name: int(name.partition(".")[0])):
        version_and_first = fs.first_lines(spark, f"{sink}/{COMMIT_LOG}/{name}", 2)
        if len(version_and_first) == 2:
            path = urlsplit(json.loads(version_and_first[1])["path"]).path
            return not path.startswith(f"{fs.path_of(spark, sink)}/")
    return False
