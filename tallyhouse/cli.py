"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
import signal
import sys
import threading
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.plans import bronze, gold, gold_copy, incremental, reports, run
from tallyhouse.plans.catalog_tables import CatalogTables, merge_into_catalog
from tallyhouse.quality import audit, invariants, schemas
from tallyhouse.registry import all_queries
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import build_session
from tallyhouse.sources import listing
from tallyhouse.sources.datasets import ARRIVED_AT, DATASETS, FEED, POSTS, VOTES
from tallyhouse.sources.deliveries import all_loads, first_load, later_loads
from tallyhouse.storage.compaction import DEFAULT_FILE_BYTES, compact
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import LAYERS, Lakehouse
from tallyhouse.streaming import activity, closing, first_day, layers, runner

log = logging.getLogger(__name__)

EXIT_MISSING_INPUT = 1
EXIT_STOPPED = 3
EXIT_VIOLATIONS = 4

# Each streaming job with the datasets whose landing folders it reads. It is given the lakehouse, the scope and those.
STREAMS = {
    "bronze-posts": (
        [POSTS],
        lambda lake, scope, posts: layers.ingest_bronze(lake, posts, POSTS),
    ),
    "bronze-votes": (
        [VOTES],
        lambda lake, scope, votes: layers.ingest_bronze(lake, votes, VOTES),
    ),
    "current-posts": (
        [POSTS],
        lambda lake, scope, posts: layers.maintain_current_posts(lake, posts),
    ),
    "silver-votes": (
        [VOTES],
        lambda lake, scope, votes: layers.maintain_silver_votes(lake, votes, scope),
    ),
    "gold": (
        [VOTES],
        lambda lake, scope, votes: layers.maintain_gold(lake, votes, scope),
    ),
    "hourly": (
        [VOTES],
        lambda lake, scope, votes: activity.count_hourly_votes(lake, votes),
    ),
    "trending": (
        [VOTES],
        lambda lake, scope, votes: activity.list_trending_posts(lake, votes),
    ),
    "milestones": (
        [VOTES],
        lambda lake, scope, votes: activity.track_milestones(lake, votes),
    ),
    "close-days": (
        [VOTES],
        lambda lake, scope, votes: closing.close_vote_days(lake, votes),
    ),
    "close-feed-days": (
        [FEED],
        lambda lake, scope, feed: closing.close_vote_days(
            lake, feed, delivered_at=ARRIVED_AT
        ),
    ),
    "first-day": (
        DATASETS,
        lambda lake, scope, posts, votes: first_day.match_first_day_votes(
            lake, posts, votes
        ),
    ),
}
# Landed files are in no order, so these jobs must read them all in one batch before they close a day.
WHOLE_DELIVERY_STREAMS = {"close-days", "close-feed-days"}


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    elsewhere = {
        layer: path for layer in LAYERS if (path := getattr(args, f"{layer}_path"))
    }
    widths = {
        dataset.name: width
        for dataset in DATASETS
        if (width := getattr(args, f"{dataset.name}_per_block"))
    }
    return Lakehouse(spark, args.lake, args.namespace_prefix, elsewhere, widths)


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope(
        tuple(args.source_years), tuple(args.months), tuple(args.gold_years) or None
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a delivery folder through Bronze, Silver and Gold. SIGTERM stops the run after the step in progress."""
    lake = _lake(spark, args)
    scope = _build_scope(args)
    terminated = threading.Event()
    earlier_handler = signal.signal(
        signal.SIGTERM, lambda number, frame: terminated.set()
    )
    try:
        if args.all_loads:
            run.run_pending_loads(
                lake,
                all_loads(spark, args.deliveries),
                scope,
                lambda step: terminated.is_set(),
            )
        else:
            run.run_load(
                lake,
                first_load(spark, args.deliveries),
                scope,
                lambda step: terminated.is_set(),
            )
    finally:
        signal.signal(signal.SIGTERM, earlier_handler)
    reports.table_report(lake, scope).show(truncate=False)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace years of a Bronze dataset with Parquet files."""
    (dataset,) = (dataset for dataset in DATASETS if dataset.name == args.dataset)
    bronze.ingest_files(_lake(spark, args), dataset, dict(args.files))


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean what Bronze holds and merge it into both Silver tables."""
    run.run_silver(_lake(spark, args), _build_scope(args))


def _text_votes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Type votes that came as text, quarantine the text of unreadable ones, and merge them into Silver."""
    run.run_text_votes(
        _lake(spark, args), spark.read.parquet(args.path), _build_scope(args)
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive the vote statistics from Silver and merge them into Gold."""
    print(f"{gold.refresh(_lake(spark, args), _build_scope(args))} rows processed")


def _increment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the later loads that have not been run yet, and refresh Gold for just the posts that they touch."""
    incremental.apply_pending_loads(
        _lake(spark, args), later_loads(spark, args.deliveries), _build_scope(args)
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build Silver and Gold anew from the first load, as for other months. "run --all-loads" then adds later ones."""
    run.rebuild(
        _lake(spark, args), first_load(spark, args.deliveries), _build_scope(args)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the Silver and Gold tables into well-sized files, and print the folders that are no longer used."""
    for table in _lake(spark, args).stored_tables():
        compact(table, args.file_megabytes << 20)
        print(*table.unused_folders(), sep="\n")


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the rules of the Silver and Gold tables, and fail if a row violates one."""
    report = invariants.check_tables(_lake(spark, args), _build_scope(args)).collect()
    for line in report:
        print(
            f"{line.table_name} {line.rule}: {line.violations} of {line.row_count} rows violate it"
        )
    return EXIT_VIOLATIONS if any(line.violations for line in report) else 0


def _sql_copy(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build a second Gold table by one SQL statement, unless it exists, and fail if it differs from the job's."""
    lake = _lake(spark, args)
    if not gold_copy.has_copy(lake):
        gold_copy.create_copy(lake, _build_scope(args))
    report = gold_copy.compare_with_copy(lake).collect()
    for line in report:
        print(
            f"{line.table_name}: {line.row_count} rows, of which the other table lacks {line.unmatched_rows}"
        )
    return EXIT_VIOLATIONS if any(line.unmatched_rows for line in report) else 0


def _schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the schemas of Bronze's posts and votes before and after cleaning, and how many rows fill each column."""
    lake = _lake(spark, args)
    scope = _build_scope(args)
    for dataset in DATASETS:
        stages = schemas.build_stages(
            bronze.read(lake, dataset, scope.source_years), dataset, scope
        )
        schemas.print_schemas(stages, dataset, scope)
        for line in sorted(schemas.count_non_nulls(stages, scope).collect()):
            print(
                f"{line.source_year} {line.stage} {line.column_name}: {line.filled_rows} rows"
            )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one load into Silver and Gold tables that you name in your own catalog. They are created if absent."""
    tables = CatalogTables(spark, args.posts, args.votes, args.gold, args.format)
    run_time = datetime.now(timezone.utc)
    if args.deliveries:
        loads = (
            [first_load(spark, args.deliveries)]
            if args.load is None
            else later_loads(spark, args.deliveries)
        )
        load = next((load for load in loads if load.number == args.load), None)
        if load is None:
            raise FileNotFoundError(f"{args.deliveries} holds no load {args.load}")
        tables.run_silver(load, _build_scope(args), run_time)
    tables.run_gold(_build_scope(args), run_time)
    tables.report(run_time).show()


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the rows of the first load that Silver does not keep, and count them by reason."""
    lake = _lake(spark, args)
    load = first_load(spark, args.deliveries)
    for dataset in DATASETS:
        print(dataset.name)
        counts = audit.audit_rows(
            lake, load.rows[dataset.name], dataset, _build_scope(args)
        )
        counts.orderBy(counts.columns).show(args.rows, truncate=False)


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report which Bronze datasets hold Parquet files."""
    listing.dataset_report(listing.list_objects(_lake(spark, args).bronze)).orderBy(
        "dataset"
    ).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over silver.posts, silver.votes and gold.vote_stats_per_post."""
    _lake(spark, args).register_tables()
    spark.sql(args.statement).show(args.rows, truncate=60)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the Silver and Gold tables in another catalog, or bring them up to date there, for other engines."""
    for table in _lake(spark, args).stored_tables():
        name = args.target + table.name.removeprefix(args.namespace_prefix)
        merge_into_catalog(
            table.read(), name, table.layout.keys, args.format, delete_others=True
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed the files of a landing folder to a streaming job."""
    datasets, build_job = STREAMS[args.job]
    landing = Location(spark, args.landing)
    options = (
        {"max_batch_bytes": sys.maxsize} if args.job in WHOLE_DELIVERY_STREAMS else {}
    )
    streams = [
        runner.read_landing(landing / dataset.name, dataset, **options)
        for dataset in datasets
    ]
    job = build_job(_lake(spark, args), _build_scope(args), *streams)
    if args.every:
        runner.start_with_interval(
            spark, job, args.every, args.state_partitions
        ).awaitTermination()
    else:
        runner.run_available_now(spark, job, args.state_partitions)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a delivery folder."""
    result = all_queries()[args.name](spark, args.deliveries)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _year_and_path(text: str) -> tuple[int, str]:
    year, separator, path = text.partition("=")
    if not (year.isdigit() and separator and path):
        raise argparse.ArgumentTypeError(f"expected YEAR=PATH, not {text!r}")
    return int(year), path


def build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake", required=True, help="root folder or URL of the lakehouse"
    )
    lake.add_argument(
        "--namespace-prefix",
        default="",
        help="put before the SQL namespaces silver and gold",
    )
    for layer in LAYERS:
        lake.add_argument(
            f"--{layer}-path",
            metavar="PATH",
            help=f"where {layer} lies, if not below the root",
        )
    for dataset in DATASETS:
        lake.add_argument(
            f"--{dataset.name}-per-block",
            type=int,
            metavar="IDS",
            help="after a change, run compact",
        )
    scope = argparse.ArgumentParser(add_help=False)
    scope.add_argument(
        "--source-years",
        type=int,
        nargs="+",
        default=DEFAULT_SCOPE.source_years,
        metavar="YEAR",
    )
    scope.add_argument(
        "--months",
        type=int,
        nargs="+",
        default=DEFAULT_SCOPE.months,
        choices=range(1, 13),
        metavar="MONTH",
    )
    scope.add_argument(
        "--gold-years",
        type=int,
        nargs="*",
        default=DEFAULT_SCOPE.gold_years,
        metavar="YEAR",
        help="none means all",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=40, help="how many rows to print")
    delivered = argparse.ArgumentParser(add_help=False)
    delivered.add_argument(
        "deliveries", help="folder with raw_posts.parquet and raw_votes.parquet"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A lakehouse for posts and votes."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    command = add(_run, lake, scope, delivered)
    command.add_argument(
        "--all-loads",
        action="store_true",
        help="also the later loads; those already run are skipped",
    )
    command = add(_bronze, lake)
    command.add_argument("dataset", choices=[dataset.name for dataset in DATASETS])
    command.add_argument("files", nargs="+", type=_year_and_path, metavar="YEAR=PATH")
    add(_silver, lake, scope)
    add(_text_votes, lake, scope).add_argument(
        "path", help="Parquet file or folder with the text columns"
    )
    add(_gold, lake, scope)
    command = add(_increment, lake, scope)
    command.add_argument(
        "deliveries", help="folder with post_reloads.parquet and vote_reloads.parquet"
    )
    add(_rebuild, lake, scope, delivered)
    add(_compact, lake).add_argument(
        "--file-megabytes", type=int, default=DEFAULT_FILE_BYTES >> 20
    )
    add(_check, lake, scope)
    add(_sql_copy, lake, scope)
    add(_schemas, lake, scope)
    command = add(_catalog, scope)
    for table in ("posts", "votes", "gold"):
        command.add_argument(f"--{table}", required=True, metavar="TABLE")
    command.add_argument(
        "--deliveries", help="folder with the loads; without it only Gold is derived"
    )
    command.add_argument(
        "--load", type=int, help="the number of a later load; by default the first load"
    )
    command.add_argument("--format", default="parquet", help="of new tables")
    add(_audit, lake, scope, shown, delivered)
    add(_files, lake)
    add(_sql, lake, shown).add_argument("statement")
    command = add(_export, lake)
    command.add_argument(
        "target",
        help="put before silver.posts and the other names, such as 'warehouse.'",
    )
    command.add_argument(
        "--format",
        required=True,
        help="of new tables, such as parquet, iceberg or delta",
    )
    command = add(_stream, lake, scope)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "landing", help="folder in whose subfolders posts and votes the files arrive"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed for good by the job's first start"
    )
    command.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    command = add(_query, shown)
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("deliveries", help="folder with the delivered tables")
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except run.RunStopped as stop:
        log.warning("%s; run the same command again to resume", stop)
        return EXIT_STOPPED
    except FileNotFoundError as missing:
        log.error("%s", missing)
        return EXIT_MISSING_INPUT
