"""Commands that query, report on and export the log table."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame

from cachetally.cli.arguments import (
    DATE_RANGE_ARGS,
    LOG_TABLE_ARG,
    SKETCH_TABLE_ARG,
    SUMMARY_TABLE_ARG,
    THRESHOLD_ARGS,
    argument,
    command,
    day_or_age,
    filter_by_date_range,
)
from cachetally.jobs.pseudonyms import pseudonymise_history
from cachetally.jobs.publishing import publish_standard_reports
from cachetally.jobs.rotation import read_log_and_summary
from cachetally.models.forecast import forecast_hourly_requests
from cachetally.models.hit_prediction import predict_cache_hits
from cachetally.operators.cleaning import with_case_insensitive_collation
from cachetally.plans import all_plans
from cachetally.reports.catalogue import REPORT_NAMES, register_views, run_report
from cachetally.reports.estimates import weekly_domain_reach
from cachetally.reports.quality import reconcile_summary_with_detail
from cachetally.reports.standard import standard_reports
from cachetally.sources.dumps import write_dump
from cachetally.sources.warehouse import Warehouse

_MODELS = {"hits": predict_cache_hits, "load": forecast_hourly_requests}

_INPUT_ARGS = (
    LOG_TABLE_ARG,
    SUMMARY_TABLE_ARG,
    *DATE_RANGE_ARGS,
    *THRESHOLD_ARGS,
    argument(
        "--ignore-case",
        "make the standard reports ignore letter case",
        action="store_true",
    ),
)
_OUTPUT_ARGS = (
    argument(
        "--output", "write the whole result to this new folder instead of showing it"
    ),
    argument(
        "--format",
        "of the output",
        choices=["parquet", "csv", "json"],
        default="parquet",
    ),
    argument("--rows", "how many rows to show", type=int, default=100),
)


@command("publish", LOG_TABLE_ARG, SUMMARY_TABLE_ARG, *THRESHOLD_ARGS)
def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Store the 27 standard reports as tables of their names."""
    log_df, summary_df = _read_tables(warehouse, options)
    publish_standard_reports(
        log_df, warehouse, summary=summary_df, **_get_thresholds(options)
    )


@command(
    "report",
    argument("name", "one of: %(choices)s", choices=REPORT_NAMES, metavar="NAME"),
    *_INPUT_ARGS,
    *_OUTPUT_ARGS,
)
def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Compute one report on the log and its summary."""
    if options.ignore_case and options.name not in standard_reports():
        raise SystemExit("--ignore-case works only for the 27 standard reports")
    log_df, summary_df = _read_filtered_tables(warehouse, options)
    _write_or_show(
        run_report(options.name, log_df, summary_df, **_get_thresholds(options)),
        options,
    )


@command("sql", argument("query", "a query in Spark SQL"), *_INPUT_ARGS, *_OUTPUT_ARGS)
def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Query the warehouse's tables, and the standard reports as views."""
    warehouse.attach_tables()
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    register_views(
        *_read_filtered_tables(warehouse, options), **_get_thresholds(options)
    )
    _write_or_show(warehouse.spark.sql(options.query), options)


@command(
    "predict",
    argument(
        "what",
        "each request's chance of a hit, or a week's hourly load",
        choices=_MODELS,
    ),
    argument("first_day", "learn from the days before this one", type=day_or_age),
    LOG_TABLE_ARG,
    *_OUTPUT_ARGS,
)
def _predict(warehouse: Warehouse, options: Namespace) -> None:
    """Learn from the log's earlier days, and predict the later ones."""
    log_df = warehouse.table(options.table).read()
    _write_or_show(_MODELS[options.what](log_df, options.first_day), options)


@command("reach", SKETCH_TABLE_ARG, *DATE_RANGE_ARGS, *_OUTPUT_ARGS)
def _reach(warehouse: Warehouse, options: Namespace) -> None:
    """Estimate each domain's weekly clients from the stored sketches alone."""
    sketches_df = filter_by_date_range(
        warehouse.table(options.sketches).read(), options
    )
    _write_or_show(weekly_domain_reach(sketches_df), options)


@command(
    "reconcile",
    LOG_TABLE_ARG,
    argument("--rollup", "a stored roll-up", default="daily_rollup"),
    *DATE_RANGE_ARGS,
    *_OUTPUT_ARGS,
)
def _reconcile(warehouse: Warehouse, options: Namespace) -> None:
    """List the days on which a stored roll-up disagrees with the log."""
    input_dfs = [
        warehouse.table(name).read() for name in (options.table, options.rollup)
    ]
    log_df, rollup_df = (filter_by_date_range(df, options) for df in input_dfs)
    _write_or_show(reconcile_summary_with_detail(log_df, rollup_df), options)


@command(
    "pseudonymise",
    argument(
        "--secret-file",
        "a file on this machine with the secret",
        type=Path,
        required=True,
    ),
    argument("--into", "the database for the copies", required=True),
    argument("--into-location", "its folder, if the catalog doesn't know it"),
    LOG_TABLE_ARG,
    SUMMARY_TABLE_ARG,
)
def _pseudonymise(warehouse: Warehouse, options: Namespace) -> None:
    """Copy the log and its summary to another database, with pseudonyms for all clients."""
    target_warehouse = Warehouse(warehouse.spark, options.into, options.into_location)
    if target_warehouse.folder.uri == warehouse.folder.uri:
        raise SystemExit("--into must name another database")
    target_tables = target_warehouse.table(options.table), target_warehouse.table(
        options.summary
    )
    pseudonymise_history(
        *_read_tables(warehouse, options),
        options.secret_file.read_bytes().strip(),
        *target_tables,
    )


@command("export", argument("folder", "a new folder"), LOG_TABLE_ARG, *DATE_RANGE_ARGS)
def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Write the log as a tab-separated dump that a relational database can load."""
    write_dump(
        filter_by_date_range(warehouse.table(options.table).read(), options),
        options.folder,
    )


@command(
    "plan",
    argument(
        "name", "one of: %(choices)s", choices=sorted(all_plans()), metavar="NAME"
    ),
    argument("folder", "a data folder, with each table as <name>.parquet"),
    *_OUTPUT_ARGS,
)
def _plan(warehouse: Warehouse, options: Namespace) -> None:
    """Run a ready-made plan on a data folder."""
    _write_or_show(all_plans()[options.name](warehouse.spark, options.folder), options)


def _read_tables(
    warehouse: Warehouse, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_log_and_summary(
        warehouse.table(options.table), warehouse.table(options.summary)
    )


def _get_thresholds(options: Namespace) -> dict[str, int]:
    return {"busy_requests": options.busy_requests, "busy_bytes": options.busy_bytes}


def _read_filtered_tables(warehouse: Warehouse, options: Namespace) -> list[DataFrame]:
    filtered_dfs = [
        filter_by_date_range(df, options) for df in _read_tables(warehouse, options)
    ]
    return (
        [with_case_insensitive_collation(df) for df in filtered_dfs]
        if options.ignore_case
        else filtered_dfs
    )


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.save(options.output, options.format, header=True)
    else:
        result_df.show(options.rows, truncate=False)


COMMANDS = [
    _publish,
    _report,
    _sql,
    _predict,
    _reach,
    _reconcile,
    _pseudonymise,
    _export,
    _plan,
]
