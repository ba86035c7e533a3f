"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwright import model
from starwright.functions.times import time_literal
from starwright.operators.columns import conform_to_schema
from starwright.operators.constraints import refusals_as_errors
from starwright.operators.rows import create_empty_df, create_local_df
from starwright.plans import (
    exports,
    loading,
    preparation,
    reports,
    source_database,
    staging,
    updates,
)
from starwright.plans.cleaning import clean_staging
from starwright.plans.inputs import Staging
from starwright.plans.validation import run_totals
from starwright.plans.warehouse import Warehouse
from starwright.profiling.report import profile_tables, summarise, write_profile
from starwright.queries.catalog import all_queries
from starwright.session import build_session
from starwright.sources.database import Database
from starwright.sources.delimited import SEQUENCE_COLUMN, read_extract
from starwright.sources.delivery import Delivery, DeliveryFolder
from starwright.sources.landing import LANDING_FILES, RECORD_ORDER, sorted_out
from starwright.sources.parquet import overwrite_table
from starwright.sources.tables import DATABASE_ENTITIES, SOURCE_TABLES, SourceTables
from starwright.spec import DataQualityError, FileLayout
from starwright.streaming.facts import stream_completions
from starwright.streaming.inbox import Inbox
from starwright.streaming.landing import LandingStager

logger = logging.getLogger(__name__)

OPTIONS: dict[str, dict] = {
    "files": {
        "help": "a folder of delivered files, or a landing table ending in .parquet"
    },
    "sources": {"help": "a folder of source tables, each stored as <name>.parquet"},
    "tables": {
        "nargs": "+",
        "help": "Parquet tables, each named after the end of its path",
    },
    "jdbc-url": {
        "help": "the database to read from, with tables named after their entities"
    },
    "target-url": {"help": "the database to write to"},
    "places": {"help": "a Parquet table of spanish_name and english_name"},
    "feed": {
        "help": "a table of completion reports; without received_at they count from --run-at or now"
    },
    "inbox": {"help": "the folder that new Parquet files arrive in"},
    "output": {"help": "the folder in which each result gets a subfolder"},
    "staging": {"help": "the folder of the staging tables"},
    "warehouse": {"help": "the folder of the star schema"},
    "fact": {"help": "the folder of the stored fact"},
    "progress": {"help": "the folder in which the stream remembers how far it got"},
    "run-at": {
        "type": datetime.fromisoformat,
        "help": "the run's time, such as 2018-02-01T02:00",
    },
    "format": {"choices": ["xml", "json", "parquet"], "default": "xml"},
    "every": {
        "help": "keep polling at this interval, such as '1 minute', instead of stopping"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on any rejected record, replacing nothing",
    },
    "prepared": {
        "action": "store_true",
        "help": "the files were written by the prepare command",
    },
    "report": {"choices": list(reports.WAREHOUSE_REPORTS)},
    "query": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split raw extract files into nine cleaned entities."""
    with _open_delivery(spark, args, ["extract"], default="extract") as files:
        return preparation.prepare_sources(files, args.output, args.strict)


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import extract files into one Parquet table for profiling, with an inferred schema and no validation."""
    extract_df = read_extract(spark, args.files, model.EXTRACT.columns).drop(
        SEQUENCE_COLUMN
    )
    saved_df = overwrite_table(extract_df, f"{args.output}/extract")
    return create_local_df(
        spark, saved_df.dtypes, "column_name string, inferred_type string"
    )


def bulk_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the six CSV entities into typed tables, enforcing their constraints."""
    with _open_delivery(spark, args, DATABASE_ENTITIES) as files:
        outcomes_df = source_database.load_source_database(files, args.output)
    return outcomes_df.groupBy("entity", "outcome").count().orderBy("entity", "outcome")


def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the nine staging tables, reading six from source tables if --sources or --jdbc-url is set."""
    tables = _read_database_tables(spark, args)
    with _open_delivery(spark, args, model.ENTITIES.keys() - tables.keys()) as files:
        staged = staging.load_staging(
            files,
            args.staging,
            tables,
            layouts=_get_file_layouts(args),
            strict=args.strict,
        )
    return staged.control_totals()


def copy_tables(spark: SparkSession, args: Namespace) -> None:
    """Copy the six entity tables from the source database into a staging database."""
    staging.stage_database_tables(
        spark, Database(args.jdbc_url), Database(args.target_url), DATABASE_ENTITIES
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the seven data profiles and save one report per table."""
    return summarise(
        write_profile(
            profile_tables(_read_tables(spark, args)), args.output, args.format
        )
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export tables as sorted CSV."""
    return exports.export_entities(_read_tables(spark, args), args.output)


def export_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the staged order items as a new series of workbooks."""
    items_df = staging.read_staging(spark, args.staging)["order_items"]
    exported_df = exports.export_order_item_workbooks(
        items_df, RECORD_ORDER, args.output
    )
    return exported_df.groupBy("file_id").count().orderBy("file_id")


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staging tables into the warehouse as one run."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = staging.read_staging(spark, args.staging)
    loading.load_staged(staged, _read_places(spark, args), warehouse, args.run_at)
    return run_totals(warehouse)


def stage_and_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the stage step, then load the result into the warehouse as one run."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = _read_database_tables(spark, args)
    places_df = _read_places(spark, args)
    with _open_delivery(spark, args, model.ENTITIES.keys() - tables.keys()) as files:
        loading.stage_then_load(
            files,
            places_df,
            args.staging,
            warehouse,
            args.run_at,
            tables,
            _get_file_layouts(args),
            args.strict,
        )
    return run_totals(warehouse)


def initial_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill an empty warehouse from all runs of the source tables in one batch."""
    warehouse = Warehouse(spark, args.warehouse)
    loading.load_warehouse(
        Staging.from_sources(SourceTables(spark, args.sources)), warehouse
    )
    return run_totals(warehouse)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every new or incomplete run of the source tables, or only the run specified by --run-at."""
    sources = Staging.from_sources(SourceTables(spark, args.sources))
    warehouse = Warehouse(spark, args.warehouse)
    if args.run_at:
        loading.load_run(sources, warehouse, args.run_at)
    else:
        loading.refresh_warehouse(sources, warehouse)
    return run_totals(warehouse)


def complete(spark: SparkSession, args: Namespace) -> None:
    """Update the fact table with completion times and process hours."""
    if args.jdbc_url:
        feed_df = Database(args.jdbc_url).read_table(spark, args.feed, "order_item_id")
    else:
        feed_df = spark.read.parquet(args.feed)
    if "received_at" not in feed_df.columns:
        feed_df = feed_df.withColumn(
            "received_at", time_literal(args.run_at or datetime.now())
        )
    fact_table = updates.open_fact_table(spark, args.fact)
    updates.update_completions(
        fact_table, conform_to_schema(feed_df, SOURCE_TABLES["completion_feed"])
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Link fact rows to late-arriving customers and products, and to locations if --sources is set."""
    sources = args.sources and clean_staging(
        Staging.from_sources(SourceTables(spark, args.sources))
    )
    updates.repair_warehouse(
        Warehouse.existing(spark, args.warehouse), sources and sources.order_addresses
    )


def follow_files(spark: SparkSession, args: Namespace) -> None:
    """Stage the files in arriving landing tables, each exactly once."""
    landing_df = Inbox(spark, args.inbox, LANDING_FILES.schema).stream()
    LandingStager(spark, args.staging).start(landing_df, args.every).awaitTermination()


def follow_completions(spark: SparkSession, args: Namespace) -> None:
    """Update the fact table from a stream of completion reports."""
    feed_df = Inbox(spark, args.inbox, SOURCE_TABLES["completion_feed"].schema).stream()
    fact_table = updates.open_fact_table(spark, args.fact)
    stream_completions(
        feed_df, fact_table, args.progress, args.every
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the warehouse."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return _save_if_requested(
        reports.WAREHOUSE_REPORTS[args.report](warehouse), args.output, args.report
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of source tables."""
    return _save_if_requested(
        all_queries()[args.query](spark, args.sources), args.output, args.query
    )


_STAGING_OPTIONS = ["sources", "jdbc-url", "prepared", "strict"]

# Each entry is (job function, required options, optional options).
COMMANDS = (
    (prepare, ["files", "output"], ["strict"]),
    (import_csv, ["files", "output"], []),
    (bulk_load, ["files", "output"], []),
    (stage, ["files", "staging"], _STAGING_OPTIONS),
    (copy_tables, ["jdbc-url", "target-url"], []),
    (profile, ["tables", "output"], ["format"]),
    (export, ["tables", "output"], []),
    (export_workbooks, ["staging", "output"], []),
    (load, ["staging", "warehouse", "run-at"], ["places"]),
    (
        stage_and_load,
        ["files", "staging", "warehouse", "run-at"],
        ["places", *_STAGING_OPTIONS],
    ),
    (initial_load, ["sources", "warehouse"], []),
    (refresh, ["sources", "warehouse"], ["run-at"]),
    (complete, ["fact", "feed"], ["jdbc-url", "run-at"]),
    (repair, ["warehouse"], ["sources"]),
    (follow_files, ["inbox", "staging"], ["every"]),
    (follow_completions, ["inbox", "fact", "progress"], ["every"]),
    (report, ["report", "warehouse"], ["output"]),
    (run, ["query", "sources"], ["output"]),
)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job function's name and docstring."""
    parser = ArgumentParser(
        "starwright", description="Build and maintain a star schema on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, required, optional in COMMANDS:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and preview its result. Return 1 on a data quality or path error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        with refusals_as_errors():
            result_df = args.job(
                SparkSession.getActiveSession() or build_session(), args
            )
    except (DataQualityError, FileExistsError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(100, truncate=40)
    return 0


def _open_delivery(
    spark: SparkSession, args: Namespace, entities: Collection[str], default: str = ""
) -> AbstractContextManager[Delivery]:
    """Open the folder or landing table at ``--files``, which must contain a file for each entity."""
    if not args.files.rstrip("/").endswith(".parquet"):
        known_entities = entities if default else model.FILE_LAYOUTS
        return nullcontext(DeliveryFolder(spark, args.files, known_entities, default))
    landing_df = spark.read.parquet(args.files)
    entity_rows = (
        landing_df.filter(landing_df.entity.isin(*entities))
        .select("entity")
        .distinct()
        .collect()
    )
    if missing := set(entities) - {row.entity for row in entity_rows}:
        raise FileNotFoundError(
            f"{args.files} has no file of {', '.join(sorted(missing))}"
        )
    return (
        sorted_out(landing_df, entities)
        if len(entities) > 1
        else nullcontext(landing_df)
    )


def _read_database_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    if args.jdbc_url:
        database = Database(args.jdbc_url)
        return {
            name: database.read_table(spark, name, model.ENTITIES[name].id)
            for name in DATABASE_ENTITIES
        }
    return SourceTables(spark, args.sources).database_tables() if args.sources else {}


def _get_file_layouts(args: Namespace) -> dict[str, FileLayout]:
    return model.PREPARED_LAYOUTS if args.prepared else model.FILE_LAYOUTS


def _read_places(spark: SparkSession, args: Namespace) -> DataFrame:
    schema = SOURCE_TABLES["place_lookup"].schema
    return (
        spark.read.schema(schema).parquet(args.places)
        if args.places
        else create_empty_df(spark, schema)
    )


def _read_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    names = [
        path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
        for path in args.tables
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"the tables need different names: {names}")
    return {name: spark.read.parquet(path) for name, path in zip(names, args.tables)}


def _save_if_requested(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    return overwrite_table(df, f"{folder}/{name}") if folder else df
