"""Card-transaction risk analytics on Spark: run a pipeline step, a report or a job."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.batch import gold
from tillwatch.batch.reports import STORED_REPORTS, build_stored_report
from tillwatch.batch.silver import rescore_silver
from tillwatch.functions.times import HOUR, event_time, time_bucket
from tillwatch.operators.evaluation import LABELLED_FRAUD
from tillwatch.operators.ingest import canonicalize, encode_events
from tillwatch.operators.profiling import row_counts
from tillwatch.operators.sampling import sample_rows
from tillwatch.plans.catalog import JOBS, get_job_description
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import RAW_EXPORT
from tillwatch.session import build_session, unique_name
from tillwatch.sources.files import (
    read_csv,
    read_dropzone,
    stage_skipped_files,
    write_csv,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import BRONZE_MERCHANT_UPDATES, GOLD_TABLES, INGEST_TABLES
from tillwatch.sources.topics import open_topic
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.ingestion import run_streams
from tillwatch.streaming.intake import stream_merchant_validation

EXIT_CHECKS_FAILED = 3

_STAGING_SECONDS = 30
_TOPIC_HELP = "a folder, or kafka://host:port/topic"
_OPTIONS = {
    "lake": {"required": True, "help": "root folder of the layers"},
    "exports": {"required": True, "help": "folder of raw CSV exports"},
    "topic": {"required": True, "help": _TOPIC_HELP},
    "rules": {"type": Rules.from_toml, "help": "TOML file with thresholds and weights"},
    "warehouse": {
        "help": "TOML file with the connector and options of an outside warehouse"
    },
    "every": {"help": "keep running at this interval, such as '10 seconds'"},
    "alert-on": {"default": LABELLED_FRAUD, "help": "SQL condition on the fact table"},
    "alert-above": {
        "type": int,
        "default": 0,
        "help": "alert when more facts than this meet it",
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "show": {"type": int, "default": 30, "help": "number of rows to show"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print("\n".join(f"{name:32}{get_job_description(name)}" for name in JOBS))
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    return args.handle(spark or build_session(dict(args.conf)), args) or 0


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing layers and tables, and show row counts."""
    lake = Lake(spark, args.lake)
    lake.create_layers()
    dfs_by_table = {
        lake.sql_name(table.layer, table.name): lake.read(table)
        for table in INGEST_TABLES
    }
    row_counts(dfs_by_table).show(truncate=False)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Convert raw CSV exports to CSV files with the canonical schema."""
    write_csv(_read_exports(spark, args.exports), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish raw CSV exports, or a sample of them, as JSON messages keyed by card."""
    df = _read_exports(spark, args.exports)
    if args.sample is not None:
        df = sample_rows(df, args.sample, args.seed)
    if args.batch_seconds:
        df = df.withColumn("batch_id", time_bucket(event_time(), args.batch_seconds))
    segment = args.segment or unique_name("exports")
    open_topic(spark, args.topic).publish_events(encode_events(df), segment)


def _validate_merchants(spark: SparkSession, args: Namespace) -> None:
    """Validate new merchant files, publish the valid records and quarantine the rest."""
    lake = Lake(spark, args.lake)
    topic = open_topic(spark, args.topic)
    folders = args.dropzone, lake.path("state", "staged_files")
    query = stream_merchant_validation(
        read_dropzone(spark, *folders), lake, topic, args.every
    )
    try:
        while not query.awaitTermination(_STAGING_SECONDS):
            stage_skipped_files(spark, *folders)
    finally:
        query.stop()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream both topics into Bronze, and masked and scored transactions into Silver."""
    topics = open_topic(spark, args.transactions), open_topic(spark, args.merchants)
    warehouse = Warehouse.from_toml(spark, args.warehouse) if args.warehouse else None
    run_streams(
        Lake(spark, args.lake),
        *topics,
        args.rules or DEFAULT_RULES,
        args.every,
        warehouse,
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore Silver with the current merchant feed and rules, and list the score changes."""
    lake = Lake(spark, args.lake)
    updates = lake.read(BRONZE_MERCHANT_UPDATES)
    _output_result(rescore_silver(lake, updates, args.rules or DEFAULT_RULES), args)


def _update_gold(spark: SparkSession, args: Namespace) -> int:
    """Refresh Gold, run data quality checks and evaluate the alert. Exits with 3 if a check fails."""
    lake = Lake(spark, args.lake)
    run_id = gold.run_hourly(
        lake, args.incremental, predicate=args.alert_on, above=args.alert_above
    )
    if args.warehouse:
        warehouse = Warehouse.from_toml(spark, args.warehouse)
        for table in GOLD_TABLES:
            warehouse.write(table, lake.read(table), mode="overwrite")
    lake.read(gold.ALERTS, [run_id]).show()
    return _get_exit_code(lake.read(gold.CHECK_RESULTS, [run_id]))


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the stored Gold tables. Exits with 3 if a check fails."""
    return _get_exit_code(gold.store_checks(Lake(spark, args.lake)))


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Compute the exposure from the stored Gold tables and evaluate the alert."""
    gold.raise_alert(
        Lake(spark, args.lake), predicate=args.alert_on, above=args.alert_above
    ).show()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Build a report from the layers stored in a lake or a warehouse."""
    if bool(args.lake) == bool(args.warehouse):
        raise SystemExit("Give either --lake or --warehouse.")
    store = (
        Lake(spark, args.lake)
        if args.lake
        else Warehouse.from_toml(spark, args.warehouse)
    )
    _output_result(build_stored_report(store, args.name), args)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job on a dataset."""
    job = JOBS[args.name]
    cli_options = {"lake_dir": args.lake, "rules": args.rules}
    parameters = {
        name: value for name, value in cli_options.items() if value is not None
    }
    parameters |= {name: _parse_value(text) for name, text in args.set}
    unknown_parameters = set(parameters) - set(inspect.signature(job).parameters)
    if unknown_parameters:
        raise SystemExit(
            f"{args.name} does not take {', '.join(sorted(unknown_parameters))}"
        )
    _output_result(job(spark, args.data, **parameters), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwatch", description=__doc__)
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(name: str, handler: Callable, *options: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handle=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser.add_argument

    add_command("setup", _setup, "lake")

    add_arg = add_command("clean", _clean, "exports")
    add_arg("--output", required=True, help="new folder for the cleaned files")

    add_arg = add_command("publish", _publish, "exports", "topic")
    add_arg(
        "--sample", type=int, help="publish exactly this many rows, drawn at random"
    )
    add_arg("--seed", type=int, default=42, help="seed of the sample")
    add_arg(
        "--batch-seconds",
        type=int,
        default=HOUR,
        help="span of event time that forms one arrival batch; 0 leaves batching to the reader",
    )
    add_arg(
        "--segment", help="name of this delivery; a folder topic takes each name once"
    )

    add_arg = add_command("gate", _validate_merchants, "lake", "topic", "every")
    add_arg("--dropzone", required=True, help="folder in which merchant files appear")

    add_arg = add_command("stream", _stream, "lake", "rules", "every", "warehouse")
    add_arg("--transactions", required=True, help=_TOPIC_HELP)
    add_arg("--merchants", required=True, help=_TOPIC_HELP)

    add_command("rescore", _rescore, "lake", "rules", "output", "show")

    add_arg = add_command(
        "gold", _update_gold, "lake", "warehouse", "alert-on", "alert-above"
    )
    add_arg(
        "--incremental",
        action="store_true",
        help="apply only new Silver rows where possible",
    )

    add_command("check", _check, "lake")
    add_command("alert", _alert, "lake", "alert-on", "alert-above")

    add_arg = add_command("report", _report, "warehouse", "output", "show")
    add_arg("--lake", help=_OPTIONS["lake"]["help"])
    add_arg(
        "name", choices=STORED_REPORTS, metavar="NAME", help=", ".join(STORED_REPORTS)
    )

    add_arg = add_command("run", _run, "rules", "output", "show")
    add_arg(
        "name",
        choices=JOBS,
        metavar="NAME",
        help="one of those that the jobs command lists",
    )
    add_arg("--data", required=True, help="folder of the dataset")
    add_arg(
        "--lake",
        help="where the job keeps its tables; without it they last only for this run",
    )
    add_arg("--set", help="a further parameter of the job", **key_value_kwargs)
    return parser


def _read_exports(spark: SparkSession, folder: str) -> DataFrame:
    return canonicalize(read_csv(spark, folder, RAW_EXPORT)).drop("file_path")


def _get_exit_code(check_results: DataFrame) -> int:
    check_results.show(truncate=False)
    return 0 if check_results.filter("should_error").isEmpty() else EXIT_CHECKS_FAILED


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_value(text: str) -> object:
    """Parse a TOML value such as a number, boolean, date or quoted string; fall back to raw text."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text
