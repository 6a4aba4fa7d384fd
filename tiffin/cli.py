"""Command-line interface: ``python -m tiffin <command> --help``.

Each command runs as one Spark application. Scheduling, retries and alerting are left to the
orchestrator: a failed check exits with status 1 and a message naming the step and the failed checks.
"""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.domain import EVENT_ORDER, INGESTION_ORDER, STEP_KEY
from tiffin.features import monitoring, serving
from tiffin.jobs import exchange, recovery, upkeep
from tiffin.jobs import gold as gold_jobs
from tiffin.jobs import marts as mart_jobs
from tiffin.jobs import refresh as refresh_jobs
from tiffin.jobs.merge import merge_new_files
from tiffin.plans import history
from tiffin.plans.gold import MODEL_FEATURES
from tiffin.quality import gate as checks
from tiffin.quality import rules as rule_checks
from tiffin.session import build_session
from tiffin.sources.lake import Lake
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.streams import read_message_stream
from tiffin.streaming import medallion, progress
from tiffin.streaming.runner import wait_for
from tiffin.streaming.view import LIVE_TRIGGER_INTERVAL

Option = tuple[tuple[str, ...], dict]
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: list[tuple[Command, tuple[Option, ...]]] = []


def option(*flags: str, **kwargs: object) -> Option:
    return flags, kwargs


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(function: Command) -> Command:
        _COMMANDS.append((function, options))
        return function

    return register


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def trigger(default_interval: str) -> tuple[Option, ...]:
    return (
        CHECKPOINTS_OPTION,
        option(
            "--every",
            default=default_interval,
            help="time between batches (default: %(default)s)",
        ),
        option(
            "--drain",
            dest="every",
            action="store_const",
            const=None,
            help="take what is there, and stop",
        ),
    )


LAKE_OPTION = option(
    "--lake",
    required=True,
    help="root of the lake: any path or URI that Spark can write",
)
CHECKPOINTS_OPTION = option(
    "--checkpoints",
    help="where streams keep their progress (default: <lake>/_checkpoints)",
)
SOURCE_OPTION = option(
    "--source",
    required=True,
    help="kafka://host:port[,...], or a folder of archived messages",
)
TOPIC_OPTION = option(
    "--topic", help="the topic to read; an archive may be read without one"
)
CHECK_TIME_OPTION = option(
    "--at", type=instant, help="the time of the check (default: now)"
)
FORMAT_OPTION = option(
    "--format",
    default="parquet",
    help="any format that the cluster has (default: %(default)s)",
)
NEWEST_EVENT_WINS_OPTION = option(
    "--newest-event-wins",
    action="store_true",
    help="never replace an event by an older one",
)
LOOKBACK_OPTION = option(
    "--look-back-hours",
    type=float,
    default=0,
    help="let the feature mart take events this late",
)
OUTPUT_OPTIONS = (
    option("--output", help="write the whole result to this new Parquet folder"),
    option(
        "--show",
        type=int,
        default=20,
        help="rows to print without --output (default: %(default)s)",
    ),
)


@command(LAKE_OPTION, SOURCE_OPTION, TOPIC_OPTION, *trigger(medallion.BRONZE_INTERVAL))
def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest every message into Bronze unchanged, so that all downstream layers can be rebuilt."""
    lake = Lake(spark, args.lake)
    with progress.recording(lake):
        stream = medallion.start_bronze(
            args.source,
            args.topic,
            lake,
            args.checkpoints or lake.checkpoints,
            args.every,
        )
        wait_for([stream])


@command(
    LAKE_OPTION,
    *trigger(medallion.SILVER_INTERVAL),
    NEWEST_EVENT_WINS_OPTION,
    option(
        "--batch-mb",
        type=int,
        help="the size of the Bronze files in one batch (default: 32 per core)",
    ),
)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Stream from Bronze, upserting valid events into Silver and quarantining the rest with rejection reasons."""
    lake = Lake(spark, args.lake)
    with progress.recording(lake):
        stream = medallion.start_silver(
            lake,
            args.checkpoints or lake.checkpoints,
            args.every,
            batch_bytes=args.batch_mb and args.batch_mb * 1024**2,
            only_newer_by=EVENT_ORDER if args.newest_event_wins else INGESTION_ORDER,
        )
        wait_for([stream])


@command(
    LAKE_OPTION,
    CHECK_TIME_OPTION,
    LOOKBACK_OPTION,
    option(
        "--changes-only",
        action="store_true",
        help="build only changed days and new events, and no Gold features",
    ),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the quality gate, build the Gold tables and marts, and test the marts. Intended to run every 30 minutes."""
    refresh_fn = (
        refresh_jobs.refresh_changes if args.changes_only else refresh_jobs.refresh
    )
    refresh_fn(
        Lake(spark, args.lake), args.at, look_back=timedelta(hours=args.look_back_hours)
    )


@command(
    LAKE_OPTION, SOURCE_OPTION, TOPIC_OPTION, CHECKPOINTS_OPTION, CHECK_TIME_OPTION
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process all available messages through Bronze and Silver, then refresh Gold and the marts."""
    lake = Lake(spark, args.lake)
    result = medallion.run_to_marts(
        args.source, args.topic, lake, args.checkpoints or lake.checkpoints, args.at
    )
    if result.error:
        raise result.error


@command(
    LAKE_OPTION,
    CHECK_TIME_OPTION,
    option(
        "--unique", nargs="+", default=STEP_KEY, help="the key that must not repeat"
    ),
)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Run the quality checks that Silver must pass before Gold is built, without writing any data."""
    check_results = checks.check_silver(
        Lake(spark, args.lake).silver.read(), args.at, args.unique
    )
    checks.raise_on_failed_checks(gold_jobs.GATE_STEP, check_results)


@command(
    LAKE_OPTION,
    option(
        "--changed-hours",
        action="store_true",
        help="renew only the hourly metrics of changed days",
    ),
)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Build the hourly restaurant metrics and the model features from Silver, skipping the quality gate."""
    build_fn = (
        gold_jobs.refresh_changed_hours if args.changed_hours else gold_jobs.build_gold
    )
    build_fn(Lake(spark, args.lake))


@command(
    LAKE_OPTION,
    LOOKBACK_OPTION,
    option(
        "--full-refresh",
        action="store_true",
        help="rebuild the feature mart, with one row per order",
    ),
    option(
        "--every-event",
        action="store_true",
        help="rebuild the feature mart with all events, not one per order",
    ),
)
def marts(spark: SparkSession, args: Namespace) -> None:
    """Update the feature mart and the daily mart from Gold."""
    lake = Lake(spark, args.lake)
    if args.every_event:
        mart_jobs.rebuild_feature_mart(lake)
    elif args.full_refresh:
        mart_jobs.full_refresh_feature_mart(lake)
    else:
        mart_jobs.update_feature_mart(lake, timedelta(hours=args.look_back_hours))
    mart_jobs.build_daily_mart(lake)


@command(LAKE_OPTION)
def check_marts(spark: SparkSession, args: Namespace) -> None:
    """Run the column tests on both marts."""
    checks.raise_on_failed_checks(
        refresh_jobs.TEST_STEP,
        checks.flatten_table_results(checks.check_marts(Lake(spark, args.lake))),
    )


@command(LAKE_OPTION, CHECK_TIME_OPTION)
def freshness(spark: SparkSession, args: Namespace) -> None:
    """Check the data freshness of both Gold tables and fail on an error-level result."""
    checks.raise_on_failed_checks(
        "source_freshness", checks.check_gold_freshness(Lake(spark, args.lake), args.at)
    )


@command(
    LAKE_OPTION,
    option("--rules", required=True, help="a table of rules"),
    FORMAT_OPTION,
    option(
        "--failing-rows",
        action="store_true",
        help="give the rows that fail instead of the verdicts",
    ),
    *OUTPUT_OPTIONS,
)
def rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate stored data quality rules against Bronze and Silver."""
    views = exchange.get_views(Lake(spark, args.lake))
    tables = {
        name: views[name]
        for name in ("bronze_orders", "silver_orders")
        if name in views
    }
    evaluate_fn = (
        rule_checks.failing_rows if args.failing_rows else rule_checks.rule_verdicts
    )
    return evaluate_fn(spark.read.format(args.format).load(args.rules), tables)


@command(
    LAKE_OPTION,
    option(
        "path",
        help="a table with Bronze's columns; files that were merged before are passed over",
    ),
    FORMAT_OPTION,
    NEWEST_EVENT_WINS_OPTION,
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an external backlog of Bronze rows into Silver and quarantine."""
    lake = Lake(spark, args.lake)
    backlog_df = exchange.read_external_bronze(lake, args.path, args.format)
    merge_new_files(lake, backlog_df, EVENT_ORDER if args.newest_event_wins else None)


@command(
    LAKE_OPTION,
    option("path", help="a table with Bronze's columns"),
    FORMAT_OPTION,
    *OUTPUT_OPTIONS,
)
def preview_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Dry-run a backlog merge, listing the Silver rows it would insert or update."""
    lake = Lake(spark, args.lake)
    return history.build_change_feed(
        lake.silver.read(), exchange.read_external_bronze(lake, args.path, args.format)
    )


@command(
    LAKE_OPTION,
    option(
        "instants",
        nargs="+",
        type=instant,
        metavar="TIME",
        help="in UTC unless it has a zone",
    ),
    *OUTPUT_OPTIONS,
)
def silver_at(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct Silver from Bronze as of the given timestamps, to reproduce a report or a model."""
    return history.get_silver_as_of(Lake(spark, args.lake).bronze.read(), args.instants)


@command(LAKE_OPTION, CHECK_TIME_OPTION)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite Silver, quarantine and Gold by reprocessing Bronze's raw payloads. Stop the Silver stream first."""
    lake = Lake(spark, args.lake)
    recovery.rebuild(lake, lake.bronze.read(), args.at)


@command(
    LAKE_OPTION,
    option(
        "--apply",
        action="store_true",
        help="also upsert them into Silver; stop its stream first",
    ),
)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair rejected rows that have a known fix and write them to recovery/recovered."""
    lake = Lake(spark, args.lake)
    recovery.recover_rejected(lake, lake.bronze.read())
    if args.apply:
        recovery.upsert_recovered(lake)


@command(
    LAKE_OPTION,
    option(
        "fields",
        nargs="+",
        type=assignment,
        metavar="PATH=TYPE",
        help="such as device.build=int",
    ),
)
def widen(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of Bronze with additional columns extracted from the raw payload."""
    lake = Lake(spark, args.lake)
    recovery.widen_bronze(lake, lake.bronze.read(), dict(args.fields))


@command(
    LAKE_OPTION,
    option(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day to leave as it is",
    ),
    option(
        "--file-mb",
        type=int,
        default=512,
        help="the size to aim for (default: %(default)s)",
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact Bronze's completed daily partitions into a few large files."""
    Lake(spark, args.lake).bronze.compact(args.before, args.file_mb * 1024**2)


@command(
    LAKE_OPTION,
    option("table", choices=["silver_orders", "quarantine_orders", "fct_eta_features"]),
)
def fold(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Stop its writer first; streaming jobs compact automatically."""
    upkeep.compact_small_files(Lake(spark, args.lake).named_tables()[args.table])


@command(LAKE_OPTION)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced files that a retention job can delete once active readers finish. Nothing is deleted."""
    for path in upkeep.list_unreferenced_files(Lake(spark, args.lake)):
        print(path)


@command(LAKE_OPTION)
def publish_features(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the serving tables with the current driver and restaurant features."""
    lake = Lake(spark, args.lake)
    events_df = lake.silver.read()
    serving.publish_restaurant_features(lake, events_df)
    serving.publish_lookups(lake, events_df)


@command(
    option("view", choices=catalog.LIVE_VIEWS),
    LAKE_OPTION,
    *trigger(LIVE_TRIGGER_INTERVAL),
    option("--source", help="the messages, for the views that read them"),
    TOPIC_OPTION,
)
def live(spark: SparkSession, args: Namespace) -> None:
    """Run a live view's streaming job. Views that read Silver's change feed also need the Silver stream running."""
    lake = Lake(spark, args.lake)
    view_cls = catalog.LIVE_VIEWS[args.view]
    if view_cls in catalog.MESSAGE_VIEWS:
        if not args.source:
            raise SystemExit(f"{args.view} reads messages and needs --source")
        stream_df = read_message_stream(spark, args.source, args.topic)
    else:
        stream_df = (
            lake.bronze.stream()
            if view_cls in catalog.BRONZE_VIEWS
            else lake.silver.change_stream()
        )
    wait_for(view_cls(lake).start(stream_df, args.checkpoints, args.every))


@command(
    option("model", choices=catalog.TRAINERS),
    LAKE_OPTION,
    option(
        "--cutoff",
        type=instant,
        required=True,
        help="learn from what came before, and test on what follows",
    ),
    *OUTPUT_OPTIONS,
)
def train(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Train a model on Silver, save it under models/ if it is reusable, and return its predictions."""
    return catalog.TRAINERS[args.model](Lake(spark, args.lake), args.cutoff)


@command(option("name", choices=catalog.REPORTS), LAKE_OPTION, *OUTPUT_OPTIONS)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or an audit on the current state of the lake."""
    return catalog.REPORTS[args.name](Lake(spark, args.lake))


@command(
    LAKE_OPTION,
    option(
        "--baseline-end",
        type=instant,
        required=True,
        help="compare with the events before",
    ),
    *OUTPUT_OPTIONS,
)
def drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure each Gold feature's daily distribution drift against a baseline period."""
    features_df = Lake(spark, args.lake).eta_features.read()
    return monitoring.compute_population_stability(
        features_df, ["eta_minutes", *MODEL_FEATURES], args.baseline_end
    )


@command(option("statement"), LAKE_OPTION, *OUTPUT_OPTIONS)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the lake's layers, staging views and marts."""
    exchange.create_views(Lake(spark, args.lake))
    return spark.sql(args.statement)


@command(
    option("table"), option("path", help="a new folder"), LAKE_OPTION, FORMAT_OPTION
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a table or a staging view for use in a warehouse or another engine."""
    exchange.export_table(Lake(spark, args.lake), args.table, args.path, args.format)


@command(
    option("path", help="a table with Silver's columns"),
    LAKE_OPTION,
    FORMAT_OPTION,
    option(
        "--in-place",
        action="store_true",
        help="go on reading its Parquet files where they are, without a copy",
    ),
)
def import_silver(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a new lake from an externally managed Silver table."""
    lake = Lake(spark, args.lake)
    if args.in_place and args.format != "parquet":
        raise SystemExit("only plain Parquet can be read in place")
    if args.in_place:
        exchange.import_silver_in_place(lake, args.path)
    else:
        exchange.import_silver(lake, args.path, args.format)


@command(
    option("name", choices=catalog.QUERIES, metavar="NAME", help="one of: %(choices)s"),
    option("--data", required=True, help="a folder of extracts"),
    *OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job end to end on a directory of extracts, in an isolated scratch lake."""
    return catalog.QUERIES[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiffin", description="A lake for food-delivery order events."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for function, options in _COMMANDS:
        help_text = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
        subparser.add_argument(
            "--conf",
            type=assignment,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.set_defaults(function=function)
    return parser


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command, write or print its result if it has one, and return the exit status."""
    try:
        with scratch_scope():
            result_df = args.function(spark, args)
            if result_df is not None and args.output:
                result_df.write.parquet(args.output)
            elif result_df is not None:
                result_df.show(args.show, truncate=40)
    except checks.QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    with build_session(f"tiffin {args.command}", dict(args.conf)) as spark:
        return execute(spark, args)
