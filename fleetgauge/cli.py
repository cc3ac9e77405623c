"""The command line: ``python -m fleetgauge --help``."""

import argparse
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from fleetgauge.jobs.export import export_series
from fleetgauge.jobs.extract import extract_fleet
from fleetgauge.jobs.fleet import ROUTINE_JOBS, Progress, fleet_status, run_fleet
from fleetgauge.jobs.ingest import CounterIngest, PollIngest
from fleetgauge.jobs.registry import JOBS
from fleetgauge.jobs.retention import apply_retention
from fleetgauge.jobs.rules import InvalidRules, publish_rules
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.counters import sample_points
from fleetgauge.plans.registry import QUERIES
from fleetgauge.runtime import build_session
from fleetgauge.sinks.outbox import RetryPolicy
from fleetgauge.sinks.tables import Table
from fleetgauge.sinks.transports import FolderTransport, HttpTransport
from fleetgauge.sources.live import Polling, read_inventory
from fleetgauge.sources.telemetry import SchemaMismatch, Telemetry
from fleetgauge.streaming.feed import Feed, run_streams
from fleetgauge.streaming.registry import STREAMS
from fleetgauge.streaming.replay import replay

INGESTS = {"counters": CounterIngest, "polls": PollIngest}

_ONE_OF = "one of: %(choices)s"
_ANY_OF = "any of: %(choices)s"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "step_days", None) and not args.since:
        parser.error("--step-days needs --since")
    if getattr(args, "backfill_until", None) and not all(
        STREAMS[name].backfill for name in args.jobs
    ):
        parser.error(
            f"only these can be backfilled: {', '.join(name for name in STREAMS if STREAMS[name].backfill)}"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.command(build_session(args.master), args)
    except SchemaMismatch as error:
        parser.exit(1, f"the input does not fit the declared schemas: {error}\n")
    except InvalidRules as error:
        parser.exit(1, f"no rules were published: {error}\n")
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{error}\n")


def _rules(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_rules(args.input, Workspace(spark, args.output))


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    inventory = read_inventory(spark, args.input)
    out = Workspace(spark, args.output)
    polled = extract_fleet(
        inventory,
        Polling(args.connect, args.connections),
        args.at or datetime.now(UTC),
        out,
    )
    polled.groupBy("view", "status").count().orderBy("view").show(100, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    INGESTS[args.kind](Workspace(spark, args.output)).run(args.input)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _build_telemetry(spark, args)
    out = _build_workspace(spark, args)
    if not (args.until or args.run_id or args.step_days):
        source = source.before(
            Progress(out).end_of_run(source.before(None), args.jobs, now=source.until)
        )
    options = {
        "run_id": args.run_id,
        "lookback": None if args.run_id else args.lookback,
    }
    for period in (
        source.periods(timedelta(days=args.step_days)) if args.step_days else [source]
    ):
        run_log = run_fleet(
            period, out, args.jobs, parallelism=args.parallelism, **options
        )
        run_log.read().dropna(subset="row_count").drop("error").show(
            len(JOBS), truncate=False
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = Feed(
        Telemetry(spark, args.input),
        args.landing,
        args.format,
        args.disorder,
        args.batch_files,
    )
    out = _build_workspace(spark, args)
    for name in args.jobs if args.backfill_until else ():
        STREAMS[name].backfill(feed.static.before(args.backfill_until), out / name)
    writers = [
        writer for name in args.jobs for writer in STREAMS[name].job(feed, out / name)
    ]
    run_streams(writers, args.every)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _build_telemetry(spark, args)
    out = _build_workspace(spark, args)
    for name in args.jobs:
        replay(STREAMS[name], source, out / name, args.periods)


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in apply_retention(
        Workspace(spark, args.input), args.at or datetime.now(UTC), args.grace
    ):
        print(folder)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    samples = _build_telemetry(spark, args)["counter_samples"]
    export_series(sample_points(samples), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    fleet_status(Workspace(spark, args.input)).orderBy("job").show(
        len(JOBS), truncate=False
    )


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.input)
    if args.superseded:
        for folder in table.superseded():
            print(folder)
    else:
        table.read().show(truncate=False)


def _build_telemetry(spark: SparkSession, args: argparse.Namespace) -> Telemetry:
    # Without an end, the hour that is still under way would be stored as if it were complete.
    return Telemetry(spark, args.input, args.since, args.until or datetime.now(UTC))


def _build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    transport = None
    if args.endpoint:
        transport = HttpTransport(args.endpoint, dict(args.header), compress=args.gzip)
    elif args.deliver_to:
        transport = FolderTransport(spark, args.deliver_to)
    return Workspace(
        spark, args.output, transport, RetryPolicy(args.backoff, args.retries)
    )


def instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def header(text: str) -> tuple[str, str]:
    """``NAME=VARIABLE``. The value comes from the environment, so it shows in no process list."""
    name, _, variable = text.partition("=")
    if variable not in os.environ:
        raise argparse.ArgumentTypeError(
            f"{name} must name an environment variable that is set"
        )
    return name, os.environ[variable]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, purpose: str, reads: str, writes: str | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            handler.__name__.lstrip("_"), help=purpose, description=purpose
        )
        options.set_defaults(command=handler)
        options.add_argument(
            "--master", help="Spark master; by default spark-submit's choice"
        )
        options.add_argument("--input", required=True, help=reads)
        if writes:
            options.add_argument("--output", required=True, help=writes)
        return options

    telemetry = "folder of the telemetry tables"
    results = "folder of the jobs' tables and state"

    command(
        _rules,
        "check and publish the rules",
        "JSON file with an array of rules",
        telemetry,
    )

    extract = command(
        _extract, "poll the live servers once", "JSON lines, one per server", telemetry
    )
    extract.add_argument(
        "--connect",
        type=pkgutil.resolve_name,
        required=True,
        metavar="MODULE:FUNCTION",
        help="turns a server's line into a DB-API connection; executors must be able to import it",
    )
    extract.add_argument(
        "--at", type=instant, help="start of an earlier extract to complete; else now"
    )
    extract.add_argument("--connections", type=int, help="servers to poll at once")

    ingest = command(_ingest, "load exported files", "folder of the exports", telemetry)
    ingest.add_argument("kind", choices=INGESTS)

    run = command(
        _run,
        "run or backfill batch jobs, by default all collectors",
        telemetry,
        results,
    )
    run.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=ROUTINE_JOBS,
        metavar="JOB",
        help=_ANY_OF,
    )
    _add_period_arguments(run)
    naming = run.add_mutually_exclusive_group()
    naming.add_argument("--run-id", help="name in the run log; by default the period")
    naming.add_argument(
        "--step-days", type=int, help="backfill in runs of this many days each"
    )
    run.add_argument(
        "--lookback",
        type=hours,
        default="6",
        help="without --since, hours to go over again for late rows",
    )
    run.add_argument("--parallelism", type=int, default=4, help="jobs to run at once")
    _add_delivery_arguments(run)

    stream = command(
        _stream, "follow a landing folder", "folder of the catalog and rules", results
    )
    stream.add_argument(
        "--jobs", nargs="+", choices=STREAMS, required=True, metavar="JOB", help=_ANY_OF
    )
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--every", type=seconds, help="seconds between batches; else catch up once"
    )
    stream.add_argument(
        "--batch-files", type=int, help="most files to take into one batch"
    )
    stream.add_argument(
        "--disorder",
        type=seconds,
        default=Feed.disorder,
        help="seconds that files may land late",
    )
    stream.add_argument(
        "--backfill-until",
        type=instant,
        help="first do the stored history up to here in batch",
    )
    _add_delivery_arguments(stream)

    past = command(
        _replay,
        "run stream jobs over stored history",
        telemetry,
        "new folder for their tables",
    )
    past.add_argument(
        "--jobs", nargs="+", choices=STREAMS, required=True, metavar="JOB", help=_ANY_OF
    )
    past.add_argument(
        "--periods", type=int, default=3, help="batches to cut the history into"
    )
    _add_period_arguments(past)
    _add_delivery_arguments(past)

    _add_period_arguments(
        command(
            _export, "write raw samples as series documents", telemetry, "export folder"
        )
    )

    query = command(_query, "run one ready-made query", telemetry)
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME", help=_ONE_OF)
    query.add_argument(
        "--output", help="new folder for the result; else show its first rows"
    )

    command(
        _status, "show each batch job's last run and undelivered documents", results
    )

    retain = command(
        _retain,
        "expire rows, merge loads and list the folders that can be removed",
        results,
    )
    retain.add_argument(
        "--at", type=instant, help="time as of which rows expire; else now"
    )
    retain.add_argument(
        "--grace",
        type=hours,
        default="24",
        help="hours that a reader may still be running",
    )

    table = command(
        _table, "show the first current rows of a stored table", "folder of the table"
    )
    table.add_argument(
        "--superseded", action="store_true", help="list its unneeded folders instead"
    )
    return parser


def _add_period_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--since", type=instant, help="first day or instant to include"
    )
    options.add_argument(
        "--until", type=instant, help="first day or instant to leave out; else now"
    )


def _add_delivery_arguments(options: argparse.ArgumentParser) -> None:
    target = options.add_mutually_exclusive_group()
    target.add_argument("--endpoint", metavar="URL", help="POST series documents here")
    target.add_argument(
        "--deliver-to", metavar="FOLDER", help="store series documents here instead"
    )
    options.add_argument(
        "--backoff",
        type=seconds,
        default=RetryPolicy.backoff,
        help="first wait when throttled",
    )
    options.add_argument(
        "--retries",
        type=int,
        default=RetryPolicy.retries,
        help="tries more when throttled",
    )
    options.add_argument("--gzip", action="store_true", help="compress what is POSTed")
    options.add_argument(
        "--header",
        type=header,
        action="append",
        default=[],
        metavar="NAME=VARIABLE",
        help="send an environment variable's value as an HTTP header",
    )
