"""Command-line interface. Each command prints one JSON line with ``ok`` and exits 1 on failure."""

import datetime
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadline.frames import create_small_df
from loadline.functions.basics import nullify_non_finite
from loadline.functions.districts import district_of, whole_word_district
from loadline.jobs import (
    amended_plan,
    depot_plan,
    fleet_plan,
    history,
    nightly,
    product_load,
    profiles,
    training,
)
from loadline.jobs.ledger import register_uploads
from loadline.jobs.orders import queue_orders
from loadline.jobs.result import JobResult, finish_job
from loadline.jobs.stranded import recover_parcels
from loadline.models.forest import BINS, MAX_DEPTH, TREES
from loadline.models.scoring import CapacityModels
from loadline.models.store import ModelStore
from loadline.operators.allocation import POLICIES
from loadline.operators.features import WINDOW
from loadline.operators.history import deduplicate_courier_days
from loadline.operators.pools import select_waiting_parcels
from loadline.operators.sampling import EPOCHS
from loadline.operators.simulation import DAYS, START
from loadline.plans.catalog import discover_queries
from loadline.schemas import DAILY_VALUES
from loadline.session import build_session
from loadline.sinks.manifest import Snapshot
from loadline.sinks.outbox import REQUESTS
from loadline.sinks.tables import write_table
from loadline.sources import history_csv, workbooks
from loadline.sources.tables import Tables
from loadline.streaming.feeds import Feeds

log = logging.getLogger("loadline")


def _read_table(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    tables = Tables(spark, options.tables)
    tables.check_columns(name)
    return tables.read(name)


def _load_training_input(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, ModelStore]:
    store = ModelStore(spark, options.models)
    if options.csv:
        return history_csv.read_training_history(spark, options.csv), store
    return _read_table(spark, options, "driver_history"), store


def _load_models(spark: SparkSession, options: Namespace) -> CapacityModels:
    return CapacityModels.load(ModelStore(spark, options.models))


def load_history(spark: SparkSession, options: Namespace) -> JobResult:
    """Validate uploaded history files, separating valid rows from rejected lines."""
    return history.load_uploads(
        history_csv.read_folder_lines(spark, options.uploads), options.out
    )


def merge_history(spark: SparkSession, options: Namespace) -> JobResult:
    """Merge uploaded files into the history and write one row per courier and day."""
    lines = history_csv.read_folder_lines(spark, options.uploads)
    return history.merge_uploads(
        _read_table(spark, options, "driver_history"), lines, options.out
    )


def complete_history(spark: SparkSession, options: Namespace) -> JobResult:
    """Deduplicate the history by courier and day, and backfill gaps from the health feed."""
    table_names = "driver_history", "health_reports", "driver_profiles"
    history_df, *feed_dfs = (_read_table(spark, options, name) for name in table_names)
    daily_df = deduplicate_courier_days(
        history_df, "record_id", *DAILY_VALUES, "received_at"
    ).select(*history_df.columns)
    return history.complete_from_feed(
        nullify_non_finite(daily_df), *feed_dfs, options.out
    )


def export_history(spark: SparkSession, options: Namespace) -> JobResult:
    """Add rule-based labels to the history and export it as training files."""
    history_df = _read_table(spark, options, "driver_history")
    return history.export_labelled(history_df, options.out, options.bom)


def export_days(spark: SparkSession, options: Namespace) -> JobResult:
    """Export the history for spreadsheets, one file per date with each courier's latest record."""
    daily_df = deduplicate_courier_days(
        _read_table(spark, options, "driver_history"), *DAILY_VALUES
    )
    return history.export_by_date(daily_df, options.out)


def simulate_history(spark: SparkSession, options: Namespace) -> JobResult:
    """Write training files of simulated daily records for the couriers on the roster."""
    roster = _read_table(spark, options, "roster")
    return history.export_simulated(roster, options.out, options.days, options.start)


def list_uploads(spark: SparkSession, options: Namespace) -> JobResult:
    """Register the archived uploads as new, repeated, copied or changed."""
    archives = (
        _read_table(spark, options, t) for t in ("product_workbooks", "history_files")
    )
    return register_uploads(*archives, options.out)


def refresh_features(spark: SparkSession, options: Namespace) -> JobResult:
    """Update the stored feature table with newly received history."""
    return history.refresh_features(
        _read_table(spark, options, "driver_history"), options.out
    )


def merge_profiles(spark: SparkSession, options: Namespace) -> JobResult:
    """Merge profiles fetched from the API into the stored profiles and write the result."""
    profiles_df, responses_df = (
        _read_table(spark, options, t) for t in ("driver_profiles", "api_responses")
    )
    return profiles.update_profiles(profiles_df, responses_df, options.out)


def train_forest(spark: SparkSession, options: Namespace) -> JobResult:
    """Train, validate and save the random forest model."""
    hyperparams = {
        name: getattr(options, name)
        for name in ("window", "trees", "max_depth", "bins")
    }
    return training.train_forest(*_load_training_input(spark, options), **hyperparams)


def train_sequence(spark: SparkSession, options: Namespace) -> JobResult:
    """Train, validate and save the linear sequence model."""
    return training.train_sequence_model(
        *_load_training_input(spark, options), options.window
    )


def train_sequence_epochs(spark: SparkSession, options: Namespace) -> JobResult:
    """Train the linear sequence model iteratively and report the losses per epoch."""
    training_input = _load_training_input(spark, options)
    return training.train_in_epochs(*training_input, options.window, options.epochs)


def publish_tree(spark: SparkSession, options: Namespace) -> JobResult:
    """Write a capacity decision tree with exact split thresholds as a rules table."""
    history_df = _read_table(spark, options, "driver_history")
    return training.publish_tree(history_df, options.out, options.max_depth)


def compare_thresholds(spark: SparkSession, options: Namespace) -> JobResult:
    """Save forests with binned and exact thresholds, and compare their validation errors."""
    history_df = _read_table(spark, options, "driver_history")
    store = ModelStore(spark, options.out)
    hyperparams = {
        name: getattr(options, name) for name in ("trees", "max_depth", "bins")
    }
    return training.compare_thresholds(history_df, store, options.out, **hyperparams)


def recover_products(spark: SparkSession, options: Namespace) -> JobResult:
    """Look up a district by postal code for parcels whose address matches no covered district."""
    entries = fleet_plan.read_fleet_entries(Tables(spark, options.tables))
    return recover_parcels(
        _read_table(spark, options, "unassigned_products"), entries, options.out
    )


def load_products(spark: SparkSession, options: Namespace) -> JobResult:
    """Convert a directory of workbooks into create requests."""
    uploads = workbooks.list_uploads(spark, options.uploads, options.depth)
    return product_load.load_workbooks(
        uploads,
        options.out,
        trust_stamps=not options.checksum,
        as_corrections=options.corrections,
    )


def resume_products(spark: SparkSession, options: Namespace) -> JobResult:
    """Queue the staged parcel rows that the API has not accepted."""
    staged_df, receipts_df = (
        _read_table(spark, options, t) for t in ("workbook_rows", "api_receipts")
    )
    return product_load.resume_load(staged_df, receipts_df, options.out)


def plan_depots(spark: SparkSession, options: Namespace) -> JobResult:
    """Plan every valid depot run, using career-based capacities if no models are given."""
    models = _load_models(spark, options) if options.models else None
    return depot_plan.plan_depots(
        _read_table(spark, options, "api_responses"), models, options.out
    )


def plan_fleet(spark: SparkSession, options: Namespace) -> JobResult:
    """Allocate the parcel backlog across the whole fleet for one date."""
    return fleet_plan.plan_fleet(
        Tables(spark, options.tables),
        _load_models(spark, options),
        options.out,
        options.date,
        use_history=options.use_history,
        rule=whole_word_district if options.whole_words else district_of,
        policy=POLICIES[options.policy],
    )


def amend_plan(spark: SparkSession, options: Namespace) -> JobResult:
    """Update a published fleet plan for courier capacity limits and late or cancelled parcels."""
    paths = options.limits, options.arrivals, options.cancelled
    limits, raw_arrivals, cancellations = (
        spark.read.parquet(path) if path else None for path in paths
    )
    limits = (
        create_small_df(spark, amended_plan.LIMITS_SCHEMA) if limits is None else limits
    )
    district_rule = whole_word_district if options.whole_words else district_of
    arrivals = (
        None
        if raw_arrivals is None
        else select_waiting_parcels(raw_arrivals, district_rule)
    )
    return amended_plan.amend_plan(
        limits, options.outbox, options.date, arrivals, cancellations
    )


def resume_plan(spark: SparkSession, options: Namespace) -> JobResult:
    """Queue the remaining assignments of the latest plan."""
    return fleet_plan.resume_plan(Tables(spark, options.tables), options.out)


def assign_orders(spark: SparkSession, options: Namespace) -> JobResult:
    """Queue assignment requests from an orders table with a parcel id or list of ids per row."""
    return queue_orders(
        spark.read.parquet(options.orders), options.out, options.order_by
    )


def export_outbox(spark: SparkSession, options: Namespace) -> JobResult:
    """Export an outbox table, or its changes since a commit, as plain Parquet for a sender."""
    snapshot = Snapshot.open(spark, options.outbox, options.commit)
    table = options.table
    is_full_export = options.since is None
    df = (
        snapshot.read(table)
        if is_full_export
        else snapshot.changes(table, options.since)
    )
    df = write_table(df, options.out, table)
    return finish_job("Outbox export", df, commit=snapshot.number, exported=df.count())


def compact_outbox(spark: SparkSession, options: Namespace) -> JobResult:
    """Compact the small files left in an outbox by repeated loads or orders."""
    snapshot = Snapshot.open(spark, options.outbox).compact(options.since or 0)
    df = snapshot.read(REQUESTS)
    return finish_job(
        "Outbox compaction", df, commit=snapshot.number, **snapshot.written
    )


def run_night(spark: SparkSession, options: Namespace) -> JobResult:
    """Train models, load parcels and plan depots. Reuse --out to resume an interrupted run."""
    return nightly.run_nightly_pipeline(
        Tables(spark, options.tables), options.out, options.uploads
    )


def run_stream(spark: SparkSession, options: Namespace) -> JobResult:
    """Run a stream until all available data is processed, or indefinitely with --every."""
    feeds = Feeds(Tables(spark, options.tables), options.out, options.files_per_batch)
    if options.stream == "product_intake":
        job = feeds.product_intake(_get_required_option(options, "uploads"))
    elif options.stream == "capacity_updates":
        store = ModelStore(spark, _get_required_option(options, "models"))
        job = feeds.capacity_updates(CapacityModels.load(store))
    else:
        job = getattr(feeds, options.stream)()
    job.start(options.every).awaitTermination()
    df = job.result()
    return finish_job(options.stream, df, result_rows=df.count())


def run_query(spark: SparkSession, options: Namespace) -> JobResult:
    """Run a named query and write the result to a table of the same name."""
    query = discover_queries()[options.query]
    df = write_table(query(spark, options.tables), options.out, options.query)
    return finish_job(options.query, df, result_rows=df.count())


def _get_required_option(options: Namespace, name: str) -> str:
    if not (value := getattr(options, name)):
        raise ValueError(f"The stream {options.stream} needs --{name}")
    return value


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


_OPTIONS = {
    "--tables": {"help": "folder of the input tables"},
    "--csv": {"help": "training files to read instead of the history table"},
    "--uploads": {"help": "folder of uploaded files"},
    "--depth": {"help": "levels of subfolders to include", "type": int, "default": 0},
    "--checksum": {
        "help": "also hash files of known length and time",
        "action": "store_true",
    },
    "--corrections": {
        "help": "queue only the new rows of changed files",
        "action": "store_true",
    },
    "--outbox": {"help": "the --out folder of a load or a plan"},
    "--table": {
        "help": "requests, or a report that a plan wrote with them",
        "default": REQUESTS,
    },
    "--commit": {"help": "number of the commit; by default the last", "type": int},
    "--since": {"help": "only what has changed after this commit", "type": int},
    "--limits": {
        "help": "Parquet table with driver_id and max_parcels; 0 withdraws a courier"
    },
    "--arrivals": {
        "help": "a later parcel list with product_seq, product_id and address"
    },
    "--cancelled": {
        "help": "Parquet table with the product_id of parcels that no longer go out"
    },
    "--orders": {"help": "Parquet table with driver_id, and product_id or product_ids"},
    "--order-by": {"help": "its column of unique positions", "default": "roster_seq"},
    "--bom": {"help": "start each file with a byte order mark", "action": "store_true"},
    "--days": {"type": int, "default": DAYS},
    "--start": {
        "help": "as YYYY-MM-DD",
        "type": datetime.date.fromisoformat,
        "default": START,
    },
    "--models": {"help": "folder of the saved models"},
    "--out": {"help": "folder below which the results are written"},
    "--date": {"help": "plan date as YYYY-MM-DD", "type": datetime.date.fromisoformat},
    "--use-history": {
        "help": "score couriers on their real last week",
        "action": "store_true",
    },
    "--whole-words": {"help": "read districts as whole words", "action": "store_true"},
    "--policy": {"choices": POLICIES, "default": "roster_order"},
    "--window": {"help": "rows per window", "type": int, "default": WINDOW},
    "--trees": {"type": int, "default": TREES},
    "--max-depth": {"type": int, "default": MAX_DEPTH},
    "--bins": {
        "help": "most value ranges per feature to split by",
        "type": int,
        "default": BINS,
    },
    "--epochs": {"type": int, "default": EPOCHS},
    "--stream": {"choices": Feeds.names()},
    "--every": {"help": 'trigger interval, such as "1 minute"'},
    "--files-per-batch": {"help": "most input files in one micro-batch", "type": int},
    "--query": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "--conf": {
        "help": "Spark setting as KEY=VALUE",
        "type": _setting,
        "action": "append",
    },
}

# Maps each command to its (required, optional) flags. "a|b" requires exactly one of the two.
_COMMANDS = {
    load_history: ("--uploads --out", ""),
    merge_history: ("--tables --uploads --out", ""),
    complete_history: ("--tables --out", ""),
    export_history: ("--tables --out", "--bom"),
    export_days: ("--tables --out", ""),
    simulate_history: ("--tables --out", "--days --start"),
    list_uploads: ("--tables --out", ""),
    refresh_features: ("--tables --out", ""),
    merge_profiles: ("--tables --out", ""),
    train_forest: ("--tables|--csv --models", "--window --trees --max-depth --bins"),
    train_sequence: ("--tables|--csv --models", "--window"),
    train_sequence_epochs: ("--tables|--csv --models", "--window --epochs"),
    publish_tree: ("--tables --out", "--max-depth"),
    compare_thresholds: ("--tables --out", "--trees --max-depth --bins"),
    recover_products: ("--tables --out", ""),
    load_products: ("--uploads --out", "--depth --checksum --corrections"),
    resume_products: ("--tables --out", ""),
    plan_depots: ("--tables --out", "--models"),
    plan_fleet: (
        "--tables --models --date --out",
        "--use-history --whole-words --policy",
    ),
    amend_plan: ("--outbox --date", "--limits --arrivals --cancelled --whole-words"),
    resume_plan: ("--tables --out", ""),
    assign_orders: ("--orders --out", "--order-by"),
    export_outbox: ("--outbox --out", "--table --commit --since"),
    compact_outbox: ("--outbox", "--since"),
    run_night: ("--tables --out", "--uploads"),
    run_stream: (
        "--stream --tables --out",
        "--uploads --models --every --files-per-batch",
    ),
    run_query: ("--query --tables --out", ""),
}


def _add_required_options(parser: ArgumentParser, alternatives: Sequence[str]) -> None:
    is_single_option = len(alternatives) == 1
    group = (
        parser
        if is_single_option
        else parser.add_mutually_exclusive_group(required=True)
    )
    for option in alternatives:
        group.add_argument(option, required=is_single_option, **_OPTIONS[option])


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "loadline", description="Courier capacities and parcel plans on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for alternatives in required.split():
            _add_required_options(subparser, alternatives.split("|"))
        for option in (*optional.split(), "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(dict(options.conf or []))
        report = {"ok": True, **options.run(spark, options).summary}
    except Exception as error:
        log.exception("The job failed")
        report = {"ok": False, "message": str(error)}
    print(json.dumps(report, ensure_ascii=False))
    return 0 if report["ok"] else 1
