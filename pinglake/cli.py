"""Publish pings, run the processor, keep live tables, and run any of the ready-made jobs."""

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.times import MONITOR_ZONE
from pinglake.operators.metrics import WINDOW_LENGTH
from pinglake.operators.probes import probe_pings
from pinglake.plans.catalog import all_jobs, parse_settings
from pinglake.schemas import PROBES
from pinglake.session import build_session
from pinglake.sources.lakes import write_parquet
from pinglake.sources.tables import table_path
from pinglake.sources.topics import LATEST, START_POSITIONS, open_topic
from pinglake.sources.versioned import stale_folders
from pinglake.streaming.followers import FOLLOWERS
from pinglake.streaming.processor import Processor
from pinglake.streaming.publisher import start_publisher
from pinglake.streaming.sinks import UNTIL_CAUGHT_UP, Trigger, await_writers
from pinglake.streaming.windows import ALLOWED_LATENESS

_TOPIC_HELP = "kafka://servers/topic, or a folder that stands in for the topic"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pinglake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(name: str, command: Callable, *options: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(name, parents=options, help=command.__doc__)
        added.set_defaults(command=command, fail=added.error)
        return added

    publish = add("publish", _publish, _pace_options())
    publish.add_argument("probes", help="a folder of Parquet files with probe outcomes")
    publish.add_argument("topic", type=open_topic, help=_TOPIC_HELP)
    publish.add_argument(
        "checkpoint", help="the folder that records which files were published"
    )
    publish.add_argument(
        "--zone", default=MONITOR_ZONE, help="the time zone to stamp pings in"
    )

    process = add("process", _process, _pace_options())
    process.add_argument("topic", help=_TOPIC_HELP)
    process.add_argument("root", help="the folder for both lakes and their checkpoints")
    process.add_argument("--starting", choices=START_POSITIONS, default=LATEST)
    process.add_argument(
        "--window", default=WINDOW_LENGTH, help="the length of a window"
    )
    process.add_argument(
        "--lateness", default=ALLOWED_LATENESS, help="how long a window waits"
    )
    process.add_argument(
        "--by-date", action="store_true", help="partition the lakes by date"
    )
    process.add_argument(
        "--max-lead", type=int, help="seconds that a monitor's clock may be fast"
    )
    process.add_argument(
        "--batch-size", type=int, help="most Kafka records, or files, in a batch"
    )

    follow = add("follow", _follow, _pace_options())
    follow.add_argument("table", choices=FOLLOWERS)
    follow.add_argument("folder", help="the data folder that the processor fills")
    follow.add_argument("root", help="the folder for the table and its checkpoint")
    follow.add_argument("--batch-size", type=int, help="the most files in a batch")

    read = add("read", _read, _result_options())
    read.add_argument("table", choices=FOLLOWERS)
    read.add_argument("root", help="the folder that 'follow' writes to")

    capture = add("capture", _capture)
    capture.add_argument("topic", type=open_topic, help=_TOPIC_HELP)
    capture.add_argument(
        "folder", help="the data folder that gets the table ping_messages"
    )

    run = add("run", _run, _result_options())
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name listed by 'jobs'"
    )
    run.add_argument(
        "folder", help="the data folder, or for a dashboard the metrics lake"
    )
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's settings"
    )

    stale = add("stale", _list_stale)
    stale.add_argument("table", help="the folder of a table that jobs update in place")

    add("jobs", _list_jobs)
    return parser


def _pace_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    pace = options.add_mutually_exclusive_group()
    pace.add_argument("--every", type=int, default=0, help="seconds between batches")
    pace.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    return options


def _result_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="rows to show"
    )
    destination = options.add_mutually_exclusive_group()
    destination.add_argument(
        "--save", metavar="PATH", help="write all rows to a new folder"
    )
    destination.add_argument(
        "--every", type=int, help="show again after this many seconds"
    )
    return options


def _publish(arguments: Namespace) -> None:
    """Publish probe outcomes as pings."""
    pings = probe_pings(_session().readStream.schema(PROBES).parquet(arguments.probes))
    topic = arguments.topic
    checkpoint = arguments.checkpoint
    zone = arguments.zone
    await_writers(start_publisher(pings, topic, checkpoint, _trigger(arguments), zone))


def _process(arguments: Namespace) -> None:
    """Fill the raw lake and the metrics lake from the topic."""
    processor = Processor(
        arguments.root,
        arguments.window,
        arguments.lateness,
        arguments.by_date,
        arguments.max_lead,
    )
    topic = open_topic(arguments.topic, arguments.batch_size)
    processor.run(_session(), topic, arguments.starting, _trigger(arguments))


def _follow(arguments: Namespace) -> None:
    """Keep a live table up to date from the lakes."""
    follower = FOLLOWERS[arguments.table]
    pace = _trigger(arguments), arguments.batch_size
    follower.run(_session(), arguments.folder, arguments.root, *pace)


def _read(arguments: Namespace) -> None:
    """Show or save a live table."""
    _show_or_save(
        FOLLOWERS[arguments.table].table(_session(), arguments.root).read, arguments
    )


def _capture(arguments: Namespace) -> None:
    """Copy what the topic holds into a table, for audits and replays."""
    write_parquet(
        arguments.topic.read(_session()), table_path(arguments.folder, "ping_messages")
    )


def _run(arguments: Namespace) -> None:
    """Run a job, and show or save its result."""
    job = all_jobs()[arguments.job]
    try:
        settings = parse_settings(job, arguments.settings)
    except ValueError as error:
        arguments.fail(str(error))
    _show_or_save(lambda: job(_session(), arguments.folder, **settings), arguments)


def _list_stale(arguments: Namespace) -> None:
    """List a table's superseded folders, which may be deleted while no job writes to it."""
    for folder in stale_folders(_session(), arguments.table):
        print(folder)


def _list_jobs(_arguments: Namespace) -> None:
    """List the jobs with their purposes."""
    for name, job in all_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _trigger(arguments: Namespace) -> Trigger:
    return (
        UNTIL_CAUGHT_UP
        if arguments.once
        else {"processingTime": f"{arguments.every} seconds"}
    )


def _show_or_save(result: Callable[[], DataFrame], arguments: Namespace) -> None:
    if arguments.save:
        write_parquet(result(), arguments.save)
        return
    while True:
        result().show(arguments.show, truncate=60)
        if arguments.every is None:
            return
        time.sleep(arguments.every)
