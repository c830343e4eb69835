"""Command-line interface. Exits with 1 if data validation fails and 2 on any other error."""

import inspect
import logging
import uuid
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from martforge.errors import MartforgeError, ValidationFailed
from martforge.jobs import discover_batch_jobs
from martforge.maintenance import compaction, fact
from martforge.maintenance.refresh import refresh_warehouse
from martforge.outcome import Outcome
from martforge.plans.migration import STAGES
from martforge.plans.project import load_project
from martforge.plans.verify import compare_warehouses
from martforge.session import create_session
from martforge.sources.csv_files import export_csv
from martforge.sources.readers import conform_to_schema, read_sources
from martforge.sources.schemas import ORDER_CHANGES
from martforge.sources.tables import Table
from martforge.streaming.extracts import CustomerHistory
from martforge.streaming.monitors import CopyProgress, QualityMonitor
from martforge.streaming.orders import FactUpsert, OrderIngest, RegionSales
from martforge.streaming.shipping import ShippingDelays
from martforge.warehouse.environments import Target
from martforge.warehouse.seeds import read_seeds, union_seeds

log = logging.getLogger("martforge")

# Maps each streaming job name to its class and the static tables it reads alongside the stream.
STREAMS = {
    "order_ingest": (OrderIngest, ()),
    "fact_upsert": (FactUpsert, ()),
    "region_sales": (RegionSales, ("src_customers",)),
    "quality_monitor": (QualityMonitor, ("src_customers",)),
    "shipping_delays": (ShippingDelays, ()),
    "copy_progress": (CopyProgress, ("src_orders",)),
    "customer_snapshot": (CustomerHistory, ()),
}

# argparse options for job parameters, keyed by type annotation. Other types are read as strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
}


def run(spark: SparkSession, args: Namespace) -> Outcome:
    """Seed, build and test both environments, then compare them."""
    log.info("to resume this run after a stop, pass --run-id %s", args.run_id)
    migration = load_project(args.project).migration(spark)
    return migration.run(args.run_id, args.stages, args.keep_going)


def extract(spark: SparkSession, args: Namespace) -> Outcome | DataFrame:
    """Extract source tables from the legacy database, converting them using its data dictionary."""
    return load_project(args.project).extract(spark)


def seed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the seed files into the target environment."""
    project = load_project(args.project)
    return union_seeds(
        project.warehouse(spark, args.target).seed(read_seeds(spark, project.seeds))
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Build all or selected models in the target environment."""
    load_project(args.project).warehouse(spark, args.target).build(
        args.select, args.run_id
    )


def test(spark: SparkSession, args: Namespace) -> Outcome:
    """Run the configured data quality checks against the target environment."""
    project = load_project(args.project)
    warehouse = project.warehouse(spark, args.target)
    checks = [
        check
        for check in project.checks
        if not args.select or check.table in args.select
    ]
    return warehouse.check(checks)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Merge the target environment's current customers into their SCD Type 2 history."""
    warehouse = load_project(args.project).warehouse(spark, args.target)
    warehouse.snapshot().apply(warehouse.relation("stg_customers"), args.extracted_at)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh existing marts from an order change log and the current customer data."""
    changes = conform_to_schema(
        spark.read.parquet(args.changes), ORDER_CHANGES, "order changes"
    )
    warehouse = load_project(args.project).warehouse(spark, args.target)
    refresh_warehouse(warehouse, changes, args.batches)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of months in the existing order fact table from its source."""
    warehouse = load_project(args.project).warehouse(spark, args.target)
    orders = warehouse.relation("stg_orders")
    fact.backfill(warehouse.mart("fact_orders"), orders, args.first, args.last)


def compare(spark: SparkSession, args: Namespace) -> Outcome:
    """Compare row counts between the existing legacy and lakehouse tables."""
    project = load_project(args.project)
    legacy, lakehouse = (project.warehouse(spark, target) for target in Target)
    return compare_warehouses(legacy, lakehouse, project.tolerance_pct)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a partitioned table into fewer, sorted files."""
    table = Table.existing(spark, args.location)
    return compaction.get_partition_file_stats(
        compaction.compact(table, args.cluster_by, args.file_mb * 2**20)
    )


def retired(spark: SparkSession, args: Namespace) -> None:
    """List a table's superseded directories, one per line, for cleanup by a retention policy."""
    for folder in Table(spark, args.location).retired_folders():
        print(folder)


def stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a streaming job on a landing directory."""
    job_class, static_tables = STREAMS[args.name]
    streaming_job = job_class(
        spark, args.location, *read_sources(spark, args.data_dir, *static_tables)
    )
    if args.every:
        return streaming_job.start(
            args.landing, args.files_per_batch, args.every
        ).awaitTermination()
    return streaming_job.drain(args.landing, args.files_per_batch)


def job(spark: SparkSession, args: Namespace) -> DataFrame | Outcome:
    """Run a batch job on a directory of tables."""
    job_func = discover_batch_jobs()[args.name]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job_func)
    }
    df = job_func(spark, args.data_dir, **job_kwargs)
    if args.output and args.csv:
        df = export_csv(df, args.output).read()
    elif args.output:
        df = Table(spark, args.output).replace(df).read()
    is_validation_job = "raise_on_failure" in inspect.signature(job_func).parameters
    return (
        Outcome(args.name, df, status_column=df.columns[-1])
        if is_validation_job
        else df
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or create_session(
            settings=dict(args.conf)
        )
        result = args.action(spark, args)
        if isinstance(result, Outcome):
            result.rows.show(args.show, truncate=False)
            result.raise_on_failure()
        elif result is not None:
            result.show(args.show, truncate=False)
    except MartforgeError as error:
        log.error("%s", error)
        return 1 if isinstance(error, ValidationFailed) else 2
    except Exception:
        log.exception("the command could not be completed")
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martforge", description="Build, migrate and check a warehouse."
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows of a result to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.split("=", 1),
        metavar="NAME=VALUE",
        help="a Spark setting, which overrides the library's defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    target_actions = (seed, build, test, snapshot, refresh, backfill)
    project_actions = (run, extract, *target_actions, compare)
    for action in (*project_actions, compact, retired, stream, job):
        parsers[action] = _add_command(subparsers, action.__name__, action)
        parsers[action].set_defaults(action=action)

    for action in project_actions:
        parsers[action].add_argument("project", help="the project file")
    for action in target_actions:
        parsers[action].add_argument(
            "--target", type=Target, choices=Target, default=Target.LAKEHOUSE
        )
    for action in (run, build):
        parsers[action].add_argument(
            "--run-id", default=uuid.uuid4().hex, help="the run to resume"
        )
    parsers[run].add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, metavar="STAGE"
    )
    parsers[run].add_argument(
        "--keep-going", action="store_true", help="go on after a failed stage"
    )
    parsers[build].add_argument(
        "--select", nargs="+", default=["all"], help="models or their groups"
    )
    parsers[test].add_argument("--select", nargs="+", help="the relations to check")
    now = datetime.now(UTC).replace(tzinfo=None)
    parsers[snapshot].add_argument(
        "--extracted-at",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; default: now",
    )
    parsers[refresh].add_argument(
        "changes", help="the log of order changes, as Parquet"
    )
    parsers[refresh].add_argument(
        "--batches", type=int, default=1, help="steps in which to apply it"
    )
    for bound in ("first", "last"):
        parsers[backfill].add_argument(
            bound, type=date.fromisoformat, help=f"a day of the {bound} month"
        )
    for action in (compact, retired):
        parsers[action].add_argument("location", help="the table")
    parsers[compact].add_argument(
        "--cluster-by", default="customer_id", help="the column to sort by"
    )
    parsers[compact].add_argument(
        "--file-mb", type=int, default=256, help="the file size to aim for"
    )
    _add_stream_commands(parsers[stream])
    _add_job_commands(parsers[job])
    return parser


def _add_stream_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, (job_class, static_tables) in STREAMS.items():
        command = _add_command(subparsers, name, job_class)
        command.add_argument("landing", help="the folder in which files arrive")
        command.add_argument(
            "location", help="where the job keeps its tables and checkpoint"
        )
        command.add_argument(
            "--data-dir", required=bool(static_tables), help="the source tables"
        )
        command.set_defaults(files_per_batch=None)
        # CustomerHistory needs complete extracts; a file limit could split one across batches.
        if job_class is not CustomerHistory:
            command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )


def _add_job_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, job_func in discover_batch_jobs().items():
        command = _add_command(subparsers, name, job_func)
        command.add_argument(
            "data_dir", help="the folder with the tables, as <name>.parquet"
        )
        command.add_argument(
            "--output", help="publish the result as a table at this location"
        )
        command.add_argument(
            "--csv", action="store_true", help="as <output>/current/*.csv instead"
        )
        for param in _get_job_parameters(job_func):
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help="default: %(default)s",
                **_ARGPARSE_OPTIONS_BY_TYPE.get(param.annotation, {}),
            )


def _add_command(subparsers, name: str, handler: Callable) -> ArgumentParser:
    doc = inspect.getdoc(handler)
    return subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )


def _get_job_parameters(job_func: Callable) -> list[inspect.Parameter]:
    params = list(inspect.signature(job_func).parameters.values())
    return [param for param in params[2:] if param.name != "raise_on_failure"]
