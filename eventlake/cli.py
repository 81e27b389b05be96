"""Command-line jobs: ``python -m eventlake <job> ...``.

Each job builds a session, runs on the folders given as arguments and signals
failure through the exit status, so a scheduler can retry or alert on it:

* ``ingest``          stream a Kafka topic or a topic archive into bronze and silver
                      (until stopped, or until caught up with ``--available-now``);
* ``ingest-files``    stream a folder of JSON-lines files into bronze;
* ``replay``          rebuild bronze and silver after the checkpoints were reset;
* ``resume``          go on after lost checkpoints with a topic that dropped its oldest records;
* ``relocate``        put the logs of a lake in order after its folders were moved;
* ``repair-silver``   correct silver from bronze, for events that came late;
* ``gold-refresh``    write gold from silver, then gate it (exit 1 when the gate fails);
* ``gold-gate``       gate an existing gold table;
* ``validate-silver`` run the four silver rules (exit 1 when one fails);
* ``validated-gold``  validate silver, then replace gold only if it passed;
* ``bronze-suite``    run the bronze rules (exit 1 when one fails);
* ``publish``         publish a table of events to a topic or to JSON-lines files;
* ``preview``         print silver's columns and first rows.
"""

from __future__ import annotations

import argparse
import logging
import sys

from eventlake.layout import Layout
from eventlake.operators import quality, reports
from eventlake.schemas import EVENT, SILVER

log = logging.getLogger("eventlake")


def _session(args):
    from eventlake.session import build_session

    return build_session(app_name=f"eventlake-{args.job}", master=args.master)


def _source_options(args) -> dict[str, str]:
    options = {}
    for item in getattr(args, "option", None) or []:
        key, _, value = item.partition("=")
        options[key] = value
    return options


def _records(spark, args):
    from eventlake.sources.topic import read_topic, read_topic_archive

    options = _source_options(args)
    if args.bootstrap_servers:
        return read_topic(spark, args.bootstrap_servers, args.topic, options=options)
    return read_topic_archive(spark, args.archive, args.pattern, options=options)


def _print_report(rows) -> None:
    for row in rows:
        print(f"{row['rule']}: observed {row['observed']}, {'passed' if row['success'] else 'FAILED'}")


def run(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlake", description="Click-event lake jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master; leave out under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="topic to bronze and silver")
    ingest.add_argument("--root", required=True, help="lake root folder")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers")
    source.add_argument("--archive", help="folder of topic records as Parquet")
    ingest.add_argument("--topic", default="clickstream-events")
    ingest.add_argument("--pattern", default=None, help="file name pattern inside the archive folder")
    ingest.add_argument("--available-now", action="store_true", help="stop once caught up")
    ingest.add_argument("--trigger-interval", default=None, help="micro-batch interval such as '1 minute'")
    ingest.add_argument("--traced", action="store_true", help="store each record's partition and offset in bronze")
    ingest.add_argument("--state-partitions", type=int, default=None, help="state partitions of a new silver checkpoint")
    ingest.add_argument(
        "--option", action="append", metavar="KEY=VALUE",
        help="source option, such as maxOffsetsPerTrigger=1000000 or maxFilesPerTrigger=100",
    )

    files = jobs.add_parser("ingest-files", help="JSON-lines files to bronze")
    files.add_argument("--root", required=True)
    files.add_argument("--landing", required=True)

    for name, text in (
        ("replay", "rebuild bronze and silver after a checkpoint reset"),
        ("resume", "keep history after lost checkpoints, and ingest what it lacks"),
    ):
        replay = jobs.add_parser(name, help=text)
        replay.add_argument("--root", required=True)
        replay_source = replay.add_mutually_exclusive_group(required=True)
        replay_source.add_argument("--bootstrap-servers")
        replay_source.add_argument("--archive")
        replay.add_argument("--topic", default="clickstream-events")
        replay.add_argument("--pattern", default=None)
        replay.add_argument("--state-partitions", type=int, default=None, help="state partitions of the new silver checkpoint")

    relocate = jobs.add_parser("relocate", help="put a moved lake's logs in order")
    relocate.add_argument("--root", required=True, help="where the lake is now")
    relocate.add_argument("--moved-from", required=True, help="the root it had before")
    repair = jobs.add_parser("repair-silver", help="correct silver from bronze")
    repair.add_argument("--root", required=True)

    for name in ("gold-refresh", "validated-gold"):
        job = jobs.add_parser(name)
        job.add_argument("--silver", required=True)
        job.add_argument("--gold", required=True)
    gate = jobs.add_parser("gold-gate")
    gate.add_argument("--gold", required=True)
    validate = jobs.add_parser("validate-silver")
    validate.add_argument("--silver", required=True)
    bronze = jobs.add_parser("bronze-suite")
    bronze.add_argument("--bronze", required=True)
    publish = jobs.add_parser("publish")
    publish.add_argument("--events", required=True, help="Parquet table of events")
    target = publish.add_mutually_exclusive_group(required=True)
    target.add_argument("--bootstrap-servers")
    target.add_argument("--folder")
    publish.add_argument("--topic", default="clickstream-events")
    preview = jobs.add_parser("preview")
    preview.add_argument("--silver", required=True)
    preview.add_argument("--rows", type=int, default=20)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = _session(args)
    try:
        return _dispatch(spark, args)
    except quality.QualityCheckError as error:
        log.error("%s", error)
        return 1


def _dispatch(spark, args) -> int:
    from eventlake.plans import gold, silver
    from eventlake.sources.tables import read_part_files, read_table

    if args.job == "ingest":
        from eventlake.streaming.ingestion import start_ingestion

        trigger = "available_now" if args.available_now else None
        if args.trigger_interval and not args.available_now:
            trigger = {"processingTime": args.trigger_interval}
        job = start_ingestion(
            _records(spark, args), Layout(args.root), trigger, state_partitions=args.state_partitions, traced=args.traced
        )
        if args.available_now:
            job.wait_until_caught_up()
        else:
            job.run_until_either_stops()
        return 0
    if args.job == "ingest-files":
        from eventlake.streaming.jobs import ingest_bronze_lines

        ingest_bronze_lines(spark, args.landing, Layout(args.root))
        return 0
    if args.job == "replay":
        from eventlake.streaming.replay import replay_after_checkpoint_reset

        result = replay_after_checkpoint_reset(
            spark, _records(spark, args), Layout(args.root), state_partitions=args.state_partitions
        )
        for folder, kept in result.kept.items():
            print(f"kept {folder} as {kept}")
        return 0
    if args.job == "resume":
        from eventlake.streaming.replay import resume_with_history

        resume_with_history(spark, _records(spark, args), Layout(args.root), args.state_partitions)
        return 0
    if args.job == "relocate":
        from eventlake.streaming.relocation import relocate_lake

        relocate_lake(spark, Layout(args.root), args.moved_from)
        return 0
    if args.job == "repair-silver":
        from eventlake.plans.repair import repair_silver

        print(f"silver repaired: {repair_silver(spark, Layout(args.root)).count()} rows corrected")
        return 0
    if args.job == "gold-refresh":
        result = gold.refresh_gold(spark, args.silver, args.gold, raise_on_gate_failure=False)
        print(f"gold refreshed: {result.rows_written} rows written")
        _print_report(result.gate)
        return 0 if result.passed else 1
    if args.job == "gold-gate":
        rows = gold.gold_gate(spark, args.gold, raise_on_failure=False)
        _print_report(rows)
        gold.enforce_gold_gate(rows)
        return 0
    if args.job == "validate-silver":
        rows = silver.silver_report(spark, args.silver).collect()
        _print_report(rows)
        return 0 if not quality.failed_rules(rows) else 1
    if args.job == "validated-gold":
        written = gold.refresh_gold_if_valid(spark, args.silver, args.gold)
        print(f"gold replaced: {written} rows written")
        return 0
    if args.job == "bronze-suite":
        from eventlake.plans.jobs import bronze_rules

        rows = quality.validate(read_table(spark, args.bronze, EVENT), bronze_rules()).collect()
        _print_report(rows)
        return 0 if not quality.failed_rules(rows) else 1
    if args.job == "publish":
        from eventlake.sources.publish import publish_to_files, publish_to_topic

        events = read_table(spark, args.events, EVENT)
        if args.folder:
            publish_to_files(events, args.folder)
        else:
            publish_to_topic(events, args.bootstrap_servers, args.topic)
        return 0
    if args.job == "preview":
        table = read_part_files(spark, args.silver, SILVER)
        print("Columns:", table.columns)
        print("Row count:", table.count())
        reports.preview(table, args.rows, reports.silver_preview_order()).show(args.rows, truncate=False)
        return 0
    raise ValueError(args.job)


def main() -> None:
    sys.exit(run())


if __name__ == "__main__":
    main()
