"""Run one of the stocktake jobs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.m_sql import DIALECTS
from stocktake.operators.migration import ddl, load_queries, scripts
from stocktake.operators.sheets.cells import Period
from stocktake.plans import (
    catalog_collection,
    catalog_harvest,
    estate_analysis,
    load_review,
    migration,
    readiness,
    script_run,
    sheet_exports,
    sheet_extraction,
    sheet_history,
    staging_load,
    warehouse_load,
)
from stocktake.queries.registry import QUERIES
from stocktake.session import build_session
from stocktake.sources import sheet_fetch, warehouse
from stocktake.sources.sheet_csv import read_sheet_files
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import read_table, stream_table, with_origin
from stocktake.streaming import download_health, object_popularity, tank_levels

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_FUNCTION = {"type": resolve_name, "metavar": "MODULE:FUNCTION"}
_OPTIONS = {
    "--data": {"required": True, "help": "folder with the landed Parquet tables"},
    "--csv": {
        "action": "store_true",
        "help": "the data folder holds <city>.csv files instead",
    },
    "--output": {"required": True, "help": "folder for the outputs"},
    "--database": {"help": "also register saved tables in this catalog database"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last day to read (default: today)",
    },
    "--buckets": {
        "type": int,
        "default": sheet_history.NUM_BUCKETS,
        "help": "partitions per month",
    },
    "--year": {"type": int, "required": True},
    "--month": {"type": int, "required": True},
    "--locations": {"required": True, "help": "CSV file with the header city,url"},
    "--interval": {
        "help": 'keep running, e.g. every "5 minutes" (default: catch up and stop)'
    },
    "--analysis": {"required": True, "help": "output folder of analyse-estate"},
    "--scripts": {"required": True, "help": "folder that holds sql_scripts"},
    "--datasets": {
        "nargs": "+",
        "metavar": "ID",
        "help": "only these; @FILE lists them",
    },
    "--all": {"action": "store_true", "help": "all analysed datasets"},
    "--client": {
        "required": True,
        "help": "returns a client of the BI service",
        **_FUNCTION,
    },
    "--model": {"help": "returns a client of a language model", **_FUNCTION},
    "--connect": {"help": "returns a DB-API connection to deploy to", **_FUNCTION},
    "--keep-going": {
        "action": "store_true",
        "help": "an error stops only its own script",
    },
    "--together": {
        "action": "store_true",
        "help": "check all scripts against one warehouse",
    },
    "--dialect": {
        "choices": DIALECTS,
        "default": "tsql",
        "help": "the SQL that the rules write",
    },
    "--prefix": {
        "default": load_queries.STAGING_PREFIX,
        "help": "of the staging tables' names",
    },
    "--context": {"default": "", "help": "further instructions for the language model"},
    "--source": {"required": True, "help": "an all-text Parquet table"},
    "--steps": {
        "type": Path,
        "required": True,
        "help": "JSON file with the list of steps",
    },
    "--table": {"required": True, "help": "name of the table to save"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options plus the shared output options."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = (*options, "--output", "--database")
        return command

    return register


def _get_output_folder(spark: SparkSession, options: Options) -> OutputFolder:
    return OutputFolder(spark, options.output, options.database)


def _read_downloads(spark: SparkSession, options: Options) -> DataFrame:
    if options.csv:
        return read_sheet_files(spark, options.data)
    return with_origin(read_table(spark, options.data, "sheet_downloads"))


def _read_cells(spark: SparkSession, options: Options) -> DataFrame:
    if options.csv:
        return sheet_extraction.get_latest_cells(_read_downloads(spark, options))
    return read_table(spark, options.data, "sheet_cells")


@_register_command("--locations")
def fetch_sheets(spark: SparkSession, options: Options) -> DataFrame:
    """Download the published sheets and append them to sheet_downloads in the output folder."""
    locations = spark.read.csv(
        options.locations, "city string, url string", header=True
    )
    attempts = sheet_fetch.fetch_sheets(locations, sheet_fetch.make_http_transport())
    attempts.write.mode("append").parquet(
        _get_output_folder(spark, options).path("sheet_downloads.parquet")
    )
    return attempts.groupBy("outcome").count()


@_register_command("--data", "--csv", "--as-of")
def extract_sheets(spark: SparkSession, options: Options) -> DataFrame:
    """Write six normalized CSV outputs from the latest readable sheet for each city."""
    as_of = options.as_of or date.today()
    return sheet_extraction.run_extraction(
        _read_downloads(spark, options), _get_output_folder(spark, options), as_of
    )


@_register_command("--data", "--csv")
def validate_sheets(spark: SparkSession, options: Options) -> DataFrame:
    """Validate that every site has the required sections, without extracting data."""
    cells = _read_cells(spark, options)
    output = _get_output_folder(spark, options)
    return output.save("site_structure", sheet_exports.validate_sheets(cells, output))


@_register_command("--data", "--csv", "--year", "--month")
def export_readings(spark: SparkSession, options: Options) -> None:
    """Export one month of readings for the main fuels."""
    cells = _read_cells(spark, options)
    output = _get_output_folder(spark, options)
    sheet_exports.export_monthly_readings(cells, output, options.year, options.month)


@_register_command("--data", "--csv", "--year", "--month")
def export_ullage(spark: SparkSession, options: Options) -> None:
    """Export one month of ullage (free tank space) for the main fuels."""
    cells = _read_cells(spark, options)
    output = _get_output_folder(spark, options)
    sheet_exports.export_monthly_ullage(cells, output, options.year, options.month)


@_register_command("--data", "--csv")
def export_capacities(spark: SparkSession, options: Options) -> DataFrame:
    """Export tank capacities for the main fuels."""
    return sheet_exports.export_tank_capacities(
        _read_cells(spark, options), _get_output_folder(spark, options)
    )


@_register_command("--data", "--csv")
def export_levels(spark: SparkSession, options: Options) -> DataFrame:
    """Export desired stock levels for the main fuels."""
    return sheet_exports.export_desired_levels(
        _read_cells(spark, options), _get_output_folder(spark, options)
    )


@_register_command("--data", "--csv", "--as-of")
def review_projections(spark: SparkSession, options: Options) -> DataFrame:
    """Extract projected sales and score them against actuals."""
    period = Period.until(options.as_of or date.today())
    return sheet_exports.review_projections(
        _read_cells(spark, options), _get_output_folder(spark, options), period
    )


@_register_command("--data", "--csv", "--as-of", "--buckets")
def upsert_readings(spark: SparkSession, options: Options) -> None:
    """Upsert readings from sheet downloads into the persistent readings table."""
    period = Period.until(options.as_of or date.today())
    downloads = _read_downloads(spark, options)
    output = _get_output_folder(spark, options)
    sheet_history.upsert_readings(downloads, output, period, buckets=options.buckets)


@_register_command("--data", "--csv")
def size_history(spark: SparkSession, options: Options) -> DataFrame:
    """Save the validity period of each reported tank capacity."""
    return sheet_history.save_size_history(
        _read_downloads(spark, options), _get_output_folder(spark, options)
    )


@_register_command("--data", "--as-of", "--interval")
def stream_tank_levels(spark: SparkSession, options: Options) -> None:
    """Update the latest reading for each tank as downloads arrive."""
    stream = with_origin(stream_table(spark, options.data, "sheet_downloads"))
    output = _get_output_folder(spark, options)
    tank_levels.start(
        stream, output, options.as_of, options.interval
    ).awaitTermination()


@_register_command("--data", "--interval")
def stream_download_health(spark: SparkSession, options: Options) -> None:
    """Update success, rate limit and timeout counts as downloads arrive."""
    stream = stream_table(spark, options.data, "sheet_downloads")
    download_health.start(
        stream, _get_output_folder(spark, options), options.interval
    ).awaitTermination()


@_register_command("--data", "--interval")
def stream_popularity(spark: SparkSession, options: Options) -> None:
    """Update the report count for each object as reports arrive."""
    stream = stream_table(spark, options.data, "reports")
    output = _get_output_folder(spark, options)
    workspaces = read_table(spark, options.data, "workspaces")
    object_popularity.start(
        stream, workspaces, output, options.interval
    ).awaitTermination()


@_register_command("--client")
def harvest_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest catalog listings from the BI service into the output folder."""
    service = catalog_harvest.make_client_service(options.client)
    calls = catalog_harvest.harvest_catalog(
        service, OutputFolder(spark, options.output)
    )
    return calls.groupBy("call_name", "failed").count()


@_register_command("--data")
def collect_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Save the scanned estate's ingested listings with context columns, plus a call log."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    calls = catalog_collection.collect_estate(
        estate, _get_output_folder(spark, options)
    )
    return calls.groupBy("call_name", "failed").count()


@_register_command("--data")
def analyse_estate(spark: SparkSession, options: Options) -> DataFrame:
    """Find used and unused objects in the estate and save six result tables."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    return estate_analysis.run_analysis(estate, _get_output_folder(spark, options))


@_register_command("--analysis", "--datasets", "--all", "--model")
def migrate(spark: SparkSession, options: Options) -> None:
    """Write a migration spec and a DDL script per dataset."""
    analysis = OutputFolder(spark, options.analysis)
    output = _get_output_folder(spark, options)
    describer = ddl.make_llm_describer(options.model) if options.model else None
    migration.run_migration(analysis, output, options.datasets, options.all, describer)


@_register_command(
    "--analysis",
    "--data",
    "--datasets",
    "--dialect",
    "--prefix",
    "--model",
    "--context",
)
def export_load_scripts(spark: SparkSession, options: Options) -> DataFrame:
    """Translate the load queries and write a SQL file for each."""
    analysis = OutputFolder(spark, options.analysis)
    output = _get_output_folder(spark, options)
    translator = partial(load_queries.by_rules, dialect=DIALECTS[options.dialect])
    if options.model:
        translator = load_queries.make_llm_translator(
            options.model, context=options.context
        )
    staging_columns = read_table(spark, options.data, "staging_columns")
    results = migration.export_load_scripts(
        analysis, staging_columns, output, options.datasets, translator, options.prefix
    )
    return results.groupBy("status", "verdict").count()


@_register_command("--data")
def check_cutover(spark: SparkSession, options: Options) -> DataFrame:
    """Find reports that depend on columns excluded from the migration."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    report_statuses, _ = readiness.check_cutover(
        estate, _get_output_folder(spark, options)
    )
    return report_statuses.groupBy("status").count()


@_register_command("--data", "--datasets")
def profile_staging(spark: SparkSession, options: Options) -> DataFrame:
    """Profile each staging column and infer a type compatible with all its values."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    profile = readiness.profile_staging(
        estate, _get_output_folder(spark, options), options.datasets
    )
    return profile.groupBy("fitting_type").count()


@_register_command("--data", "--datasets")
def run_load_queries(spark: SparkSession, options: Options) -> DataFrame:
    """Run the load queries over the staged rows and save the results."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    _, queries = warehouse_load.run_load_queries(
        estate, _get_output_folder(spark, options), options.datasets
    )
    return queries.groupBy("status").count()


@_register_command("--data", "--datasets")
def audit_loads(spark: SparkSession, options: Options) -> DataFrame:
    """Report row counts and lost values for each load query step."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    counts, _ = load_review.audit_loads(
        estate, _get_output_folder(spark, options), options.datasets
    )
    return counts.groupBy("function").sum("rows_in", "rows_out", "values_lost")


@_register_command("--data", "--datasets")
def trace_loads(spark: SparkSession, options: Options) -> DataFrame:
    """Trace column lineage back to staging and find unused staging columns."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    _, usage = load_review.trace_loads(
        estate, _get_output_folder(spark, options), options.datasets
    )
    return usage.groupBy("usage").count()


@_register_command("--data", "--datasets")
def load_warehouse(spark: SparkSession, options: Options) -> DataFrame:
    """Populate the migrated tables from the load queries, quarantining invalid rows."""
    estate = estate_analysis.Estate.from_folder(spark, options.data)
    rows = warehouse_load.load_warehouse(
        estate, _get_output_folder(spark, options), options.datasets
    )
    return rows.groupBy("status").count()


@_register_command("--scripts", "--datasets", "--together", "--connect", "--keep-going")
def run_scripts(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the DDL scripts, or deploy them if given a connection."""
    execute = scripts.plan_deployment if options.together else scripts.check_statements
    if options.connect and not options.together:
        execute = partial(
            warehouse.deploy, connect=options.connect, halt=not options.keep_going
        )
    files = script_run.discover_scripts(spark, options.scripts, options.datasets)
    return script_run.run_scripts(
        files, _get_output_folder(spark, options), options.datasets, execute
    )


@_register_command("--scripts", "--data")
def audit_scripts(spark: SparkSession, options: Options) -> DataFrame:
    """Find datasets without a DDL script, and orphaned folders and files."""
    datasets = read_table(spark, options.data, "datasets")
    audit = script_run.audit_scripts(
        options.scripts, datasets, _get_output_folder(spark, options)
    )
    return audit.groupBy("is_listed", "table_script").count()


@_register_command("--scripts", "--analysis", "--datasets")
def patch_schemas(spark: SparkSession, options: Options) -> DataFrame:
    """Write DDL to migrate table schemas from earlier scripts to the current spec."""
    analysis = OutputFolder(spark, options.analysis)
    output = _get_output_folder(spark, options)
    files = script_run.discover_scripts(spark, options.scripts, options.datasets)
    statements = migration.patch_schemas(analysis, files, output, options.datasets)
    return statements.groupBy("action", "is_safe").count()


@_register_command("--data")
def load_mobility(spark: SparkSession, options: Options) -> DataFrame:
    """Save the typed mobility table for countries and metro areas."""
    staging = read_table(spark, options.data, "stg_mobility")
    return staging_load.load_typed_table(staging, _get_output_folder(spark, options))


@_register_command("--source", "--steps", "--table")
def load_staging(spark: SparkSession, options: Options) -> DataFrame:
    """Apply a list of transformation steps to any staging table and save the result."""
    staging = spark.read.parquet(options.source)
    steps = json.loads(options.steps.read_bytes())
    return staging_load.load_typed_table(
        staging, _get_output_folder(spark, options), options.table, steps
    )


@_register_command("name", "--data")
def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a registered query and save the result under the query name."""
    return _get_output_folder(spark, options).save(
        options.name, QUERIES[options.name](spark, options.data)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command, and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        "stocktake", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    if options.command is migrate and options.all == bool(options.datasets):
        parser.error("migrate needs either --all or --datasets")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocktake").setLevel(logging.INFO)
    result = options.command(build_session(), options)
    if result is not None:
        result.show(truncate=40)
