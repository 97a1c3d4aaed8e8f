"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rampwise import schema
from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.jobs.explain import run_explaining
from rampwise.jobs.export import export_scores
from rampwise.jobs.full_run import run_all
from rampwise.jobs.headlines import run_headlines
from rampwise.jobs.score import run_scoring
from rampwise.jobs.scored_table import read_scored
from rampwise.maintenance import daily_scores, running_totals
from rampwise.plans.catalog import get_named_queries
from rampwise.session import build_session
from rampwise.sources.csv_files import (
    BrokenFileError,
    check_extract,
    extract_airports,
    read_extract,
)
from rampwise.sources.deliveries import load_deliveries
from rampwise.sources.outputs import Outputs
from rampwise.sources.store import Store
from rampwise.sources.tables import read_feeds, read_table, read_tables
from rampwise.streaming import bags, boards, bookings
from rampwise.streaming.sink import read_parquet_stream


class UsageError(Exception):
    """Raised when an option is missing, malformed or has an unknown value."""


def check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> None:
    """Validate an extract's CSV files and fail if any is malformed. Write the report to OUT_DIR."""
    outputs = Outputs(spark, out_dir)
    with outputs.release() as release:
        release.write("extract_check", check_extract(spark, data_dir), "csv")
    report = outputs.read("extract_check")
    report.orderBy(report.fault.isNull(), "file").show(truncate=False)
    if malformed_count := report.dropna(subset="fault").count():
        raise BrokenFileError(f"broken input files: {malformed_count}")


def score(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str,
    out_dir: str,
    config: str | None = None,
) -> Outputs:
    """Score flights from a directory of CSV files or Parquet tables."""
    return run_scoring(spark, data_dir, cache_dir, out_dir, _load_config(spark, config))


def explain(
    spark: SparkSession,
    scored: str,
    out_dir: str,
    config: str | None = None,
    airports: str | None = None,
) -> Outputs:
    """Explain a scored table by destination, country and feature."""
    return run_explaining(spark, scored, out_dir, _load_config(spark, config), airports)


def headlines(spark: SparkSession, scored: str, config: str | None = None) -> None:
    """Print the headline metrics of a scored table."""
    metrics = run_headlines(spark, scored, _load_config(spark, config))
    metrics.orderBy("metric", "place").show(truncate=False)


def run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_id: str,
    config: str | None = None,
) -> Outputs:
    """Run the score, explain and headlines jobs. Reuse the run ID to resume an interrupted run."""
    outputs = Outputs(spark, out_dir)
    scoring_config = _load_config(spark, config)
    load_feeds = partial(read_extract, spark, data_dir, scoring_config)
    run_all(
        load_feeds, extract_airports(spark, data_dir), outputs, run_id, scoring_config
    )
    return outputs


def export(spark: SparkSession, scored: str, out_dir: str) -> Outputs:
    """Export a scored table as a formatted file for downstream consumers."""
    outputs = Outputs(spark, out_dir)
    export_scores(read_scored(spark, scored), outputs)
    return outputs


def publish(
    spark: SparkSession,
    scored: str,
    out_dir: str,
    first_day: str = str(date.min),
    last_day: str = str(date.max),
    undated: bool = False,
) -> Store:
    """Publish a date range of a scored table, overwriting only the partitions in that range."""
    day_range = daily_scores.DayRange(
        _parse_date(first_day), _parse_date(last_day), undated
    )
    store = Store(spark, out_dir)
    daily_scores.overwrite_day_partitions(read_scored(spark, scored), store, day_range)
    return store


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> Store:
    """Ingest flight files from the flight_csv_lines table, quarantining malformed lines."""
    store = Store(spark, out_dir)
    load_deliveries(read_table(spark, data_dir, "flight_csv_lines"), store)
    return store


def correct(
    spark: SparkSession,
    data_dir: str,
    updates: str,
    out_dir: str,
    config: str | None = None,
) -> Store:
    """Apply Parquet flight updates and rescore affected days, publishing initial scores if needed."""
    store = Store(spark, out_dir)
    scoring_config = _load_config(spark, config)
    if not daily_scores.is_rescorable(store):
        daily_scores.publish_rescorable_scores(
            read_feeds(spark, data_dir), store, scoring_config
        )
    daily_scores.rescore(spark.read.parquet(updates), store, scoring_config)
    return store


def load(spark: SparkSession, data_dir: str, load_id: str, out_dir: str) -> Store:
    """Add bookings, bags and remarks to the running totals. The initial load also stores flights."""
    store = Store(spark, out_dir)
    if running_totals.FLIGHTS not in store:
        running_totals.store_flights(store, read_table(spark, data_dir, "flights"))
    feeds = read_tables(spark, data_dir, "bookings", "bags", "remarks")
    running_totals.apply_load(store, load_id, *feeds)
    return store


def stream(
    spark: SparkSession,
    job: str,
    inbox_dir: str,
    out_dir: str,
    data_dir: str | None = None,
    interval: str | None = None,
) -> Store:
    """Run a streaming job that updates a table from Parquet files arriving in INBOX_DIR/<feed>."""
    store = Store(spark, out_dir)

    def read_stream(name: str) -> DataFrame:
        return read_parquet_stream(
            spark, f"{inbox_dir}/{name}", schema.STREAM_SCHEMAS[name]
        )

    def require_data_dir() -> str:
        if data_dir is None:
            raise UsageError(f"the {job} stream needs --data-dir")
        return data_dir

    def read_flights() -> DataFrame:
        return read_table(spark, require_data_dir(), "flights")

    jobs = {
        "booking-rollup": lambda: (
            bookings.start_booking_rollup,
            read_stream("bookings"),
        ),
        "remark-match": lambda: (
            bookings.start_remark_match,
            read_stream("bookings"),
            read_stream("remarks"),
        ),
        "oversale-alerts": lambda: (
            bookings.start_oversale_alerts,
            read_flights(),
            read_stream("bookings"),
        ),
        "bag-dedup": lambda: (bags.start_bag_dedup, read_stream("bags")),
        "bag-windows": lambda: (bags.start_bag_windows, read_stream("bags")),
        "delay-board": lambda: (
            boards.start_delay_board,
            read_flights(),
            read_stream("flight_updates"),
        ),
        "top-board": lambda: (
            boards.start_top_board,
            read_feeds(spark, require_data_dir(), "bookings", "remarks"),
            read_stream("bags"),
        ),
    }
    start_query, *inputs = _resolve_choice(jobs, job)()
    start_query(*inputs, store, interval).awaitTermination()
    return store


def query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> Outputs | None:
    """Run a named query on a directory of Parquet tables; write the result or print a preview."""
    query_fn = _resolve_choice(get_named_queries(), name)
    if out_dir is None:
        return query_fn(spark, data_dir).show(truncate=False)
    accepts_out_dir = "out_dir" in inspect.signature(query_fn).parameters
    result = (
        query_fn(spark, data_dir, out_dir)
        if accepts_out_dir
        else query_fn(spark, data_dir)
    )
    outputs = Outputs(spark, out_dir)
    with outputs.release() as release:
        release.write(f"{name}.parquet", result)
    return outputs


def tables(spark: SparkSession, out_dir: str) -> Store:
    """List the paths of maintained tables and the directories with only superseded versions."""
    store = Store(spark, out_dir)
    for folder in store.superseded_folders():
        print(f"superseded: {folder}")
    return store


COMMANDS = (
    check,
    score,
    explain,
    headlines,
    run,
    export,
    publish,
    ingest,
    correct,
    load,
    stream,
    query,
    tables,
)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rampwise").setLevel(logging.INFO)
    try:
        outputs = command(build_session(f"rampwise {command.__name__}"), **options)
    except (
        BrokenFileError,
        FileNotFoundError,
        schema.MissingColumnsError,
        UsageError,
    ) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    for name in outputs.names() if outputs else []:
        paths = (
            outputs.paths(name) if isinstance(outputs, Store) else [outputs.path(name)]
        )
        print(f"{name}: {paths[0] if len(paths) == 1 else f'{len(paths)} folders'}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rampwise", description="Flight difficulty scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + param.name.replace("_", "-")
            if param.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                required = param.default is param.empty
                subparser.add_argument(flag, required=required, default=param.default)
    return parser


def _load_config(spark: SparkSession, path: str | None) -> ScoringConfig:
    return ScoringConfig.load(spark, path) if path else DEFAULT_CONFIG


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise UsageError(f"{text} is no day of the form YYYY-MM-DD") from None


def _resolve_choice(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise UsageError(f"{name} is none of: {', '.join(sorted(choices))}")
    return choices[name]
