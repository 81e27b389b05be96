from eventlake.layout import Layout
from eventlake.schemas import EVENT, SILVER
from eventlake.sources import fs
from eventlake.sources.tables import read_part_files, read_table
from eventlake.streaming import jobs as stream_jobs
from eventlake.streaming.ingestion import ingest
from eventlake.streaming.replay import replay_after_checkpoint_reset
from conftest import data_dir
import pytest


def test_fresh_checkpoint_on_a_kept_sink_writes_nothing(spark, scratch):
    # The failure the replay avoids: the sink takes replayed batches for ones it holds.
    tables = data_dir("sf0.001")
    layout = Layout(scratch)
    ingest(stream_jobs.archive_stream(spark, tables), layout)
    before = read_table(spark, layout.bronze, EVENT).count()
    fs.delete_own(spark, layout.checkpoints)
    ingest(stream_jobs.archive_stream(spark, tables), layout)
    assert read_table(spark, layout.bronze, EVENT).count() == before


def test_replay_rebuilds_once_and_keeps_old_folders(spark, scratch):
    tables = data_dir("sf0.001")
    layout = Layout(scratch)
    ingest(stream_jobs.archive_stream(spark, tables), layout)
    bronze_rows = read_table(spark, layout.bronze, EVENT).count()
    silver_rows = sorted(map(tuple, read_table(spark, layout.silver, SILVER).collect()), key=repr)
    with pytest.raises(RuntimeError, match="intact"):
        replay_after_checkpoint_reset(spark, stream_jobs.archive_stream(spark, tables), layout)
    fs.delete_own(spark, layout.checkpoints)
    result = replay_after_checkpoint_reset(spark, stream_jobs.archive_stream(spark, tables), layout)
    assert set(result.kept) == {layout.bronze, layout.silver}
    assert read_table(spark, layout.bronze, EVENT).count() == bronze_rows
    assert sorted(map(tuple, read_table(spark, layout.silver, SILVER).collect()), key=repr) == silver_rows
    # The moved folder's commit log names the old place: read its part files.
    assert read_table(spark, result.kept[layout.bronze], EVENT).count() == 0
    assert read_part_files(spark, result.kept[layout.bronze], EVENT).count() == bronze_rows
