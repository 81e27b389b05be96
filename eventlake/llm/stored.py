"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import run_dir
from eventlake.sources.fs import delete_own

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that stored() wrote


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the session's shared folder and read it back.

    This cuts the lineage: what follows starts from files that outlive any
    executor, and expensive steps run once however often their rows are used.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete what ``stored`` wrote for these tables, once nothing reads them any more."""
    for table in tables:
        delete_own(table.sparkSession, _folders.pop(table))


def keep_ids(frame: DataFrame, column: str, ids: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``frame`` whose number in ``column`` stands in the stored, distinct ``ids``.

    Up to ``broadcast_rows`` ids go to every task, which spares ``frame`` a shuffle;
    beyond that the same join shuffles both.
    """
    small = ids.count() <= broadcast_rows
    return frame.join(F.broadcast(ids) if small else ids, column, "left_semi")
