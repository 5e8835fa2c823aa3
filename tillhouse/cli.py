"""Build, maintain and query a sales warehouse. Under `spark-submit`, the cluster's settings apply."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog, queries
from tillhouse.jobs import food, incremental, mart, normalized, retail, star
from tillhouse.jobs.loading import summarize_loads
from tillhouse.operators.history import VersionedTable
from tillhouse.plans import validation
from tillhouse.plans.dimensions import FACT
from tillhouse.plans.model import register_view
from tillhouse.session import create_session_builder
from tillhouse.sources.landing import LOCATION_COLUMNS, LandingZone
from tillhouse.sources.loader import OnError
from tillhouse.sources.schemas import FEED_SCHEMAS, SALES
from tillhouse.sources.tables import Warehouse, create_literal_df
from tillhouse.streaming import change_log, merge_task, order_ingest, screening
from tillhouse.streaming.inbox import Inbox

JOBS = {
    "food": food,
    "retail": retail,
    "incremental": incremental,
    "mart": mart,
    "star": star,
    "normalized": normalized,
}

ARGUMENT_HELP = {
    "landing": "path or URI of the folder where CSV files land",
    "inbox": "path or URI of the folder where staged sales arrive as Parquet files",
    "warehouse": "path or URI of the folder that holds the tables",
    "condition": "a SQL condition, such as 'sale_id = 10'",
    "name": "the name of the new table",
    "feed": "the feed that the file belongs to, such as new_sales",
    "file": "the name of the file; of several with that name, the first to arrive is meant",
    "query": "a function of `tillhouse.queries`, such as analytics.branch_forecast",
    "data_dir": "path or URI of the folder that holds the source tables as <name>.parquet",
    "statement": "a Spark SQL statement; 'show tables' lists what there is",
}

Action = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = arguments.action(create_session_builder().getOrCreate(), arguments)
    if result is not None:
        result.show(arguments.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Action, *positional_args: str, description: str | None = None
    ) -> ArgumentParser:
        description = description or action.__doc__
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for argument in positional_args:
            subparser.add_argument(argument, help=ARGUMENT_HELP[argument])
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, job in JOBS.items():
        job_parser = add_command(
            name, _build, "landing", "warehouse", description=job.__doc__
        )
        job_parser.set_defaults(job=job, layouts=FEED_SCHEMAS)
        job_parser.add_argument(
            "--refresh",
            action="store_true",
            help="keep what is loaded and read only the new files",
        )
        if compact_schemas := getattr(job, "COMPACT_LAYOUTS", None):
            help_text = (
                "the dimension files have only the columns that this job's reports need"
            )
            job_parser.add_argument(
                "--compact",
                dest="layouts",
                action="store_const",
                const=compact_schemas,
                help=help_text,
            )

    load_parser = add_command("load", _load, "landing", "warehouse", "feed", "file")
    load_parser.add_argument(
        "--job",
        choices=JOBS,
        default="incremental",
        help="the warehouse's job, by default %(default)s",
    )
    load_parser.add_argument(
        "--compact", action="store_true", help="the warehouse was built with --compact"
    )
    error_policies = [policy.value for policy in OnError]
    load_parser.add_argument(
        "--on-error",
        choices=error_policies,
        help="what a bad record costs; by default, as in the job",
    )
    load_parser.add_argument(
        "--force", action="store_true", help="load the file although it has been loaded"
    )
    add_command("pending", _show_pending, "warehouse")

    add_command("screen", _validate_staged, "inbox", "warehouse")
    add_command("log-changes", _log_changes, "inbox", "warehouse")
    add_command("ingest-orders", _ingest_orders, "landing", "warehouse")
    merge_parser = add_command("merge", _merge, "inbox", "warehouse")

    versions_parser = add_command("versions", _list_versions, "warehouse")
    delete_parser = add_command("delete", _delete, "warehouse", "condition")
    restore_parser = add_command("restore", _restore, "warehouse", "condition")
    restore_parser.add_argument(
        "--before", type=int, required=True, help="the version that the delete made"
    )
    clone_parser = add_command("clone", _clone, "warehouse", "name")
    insert_parser = add_command("insert", _insert, "warehouse")
    insert_parser.add_argument(
        "values",
        nargs="+",
        help="one value for each column, in order; NULL stands for none",
    )
    undo_parser = add_command("undo", _revert, "warehouse")
    undo_parser.add_argument("version", type=int, help="the version to undo")
    for subparser in (
        merge_parser,
        versions_parser,
        delete_parser,
        restore_parser,
        clone_parser,
        insert_parser,
        undo_parser,
    ):
        subparser.add_argument(
            "--table",
            default=SALES.name,
            help="a table with history, by default %(default)s",
        )

    add_command("files", _files, "landing")
    add_command("audit", _audit, "warehouse")
    query_parser = add_command("query", _query, "query", "data_dir")
    query_parser.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of printing some",
    )
    sql_parser = add_command("sql", _sql, "warehouse", "statement")
    sql_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="read the tables with history as of this time, in UTC",
    )
    jobs_with_views = [name for name, job in JOBS.items() if job.VIEWS]
    sql_parser.add_argument(
        "--views",
        choices=jobs_with_views,
        help="also offer the views of this job, on the current rows",
    )
    return parser


def _build(spark: SparkSession, arguments: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    result = arguments.job.run(
        _require_landing_folder(spark, arguments),
        warehouse,
        arguments.layouts,
        arguments.refresh,
    )
    summarize_loads(arguments.job.LOADS, warehouse).show()
    return result


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load a single file into its feed's table. Run the job with `--refresh` afterwards to publish it."""
    job = JOBS[arguments.job]
    load_config = next(
        (config for config in job.LOADS if config.feed == arguments.feed), None
    )
    if load_config is None:
        raise SystemExit(f"job {arguments.job} has no feed {arguments.feed}")
    schemas = (
        getattr(job, "COMPACT_LAYOUTS", FEED_SCHEMAS)
        if arguments.compact
        else FEED_SCHEMAS
    )
    load_config = replace(
        load_config, on_error=OnError(arguments.on_error or load_config.on_error)
    )
    loader = load_config.loader(Warehouse(spark, arguments.warehouse), schemas)
    try:
        result = loader.load_file(
            _require_landing_folder(spark, arguments), arguments.file, arguments.force
        )
    except FileNotFoundError as error:
        raise SystemExit(error) from None
    if result.error:
        raise SystemExit(f"{arguments.file} was refused at {result.error}")
    print(f"{arguments.file} was {result.status}, adding {result.rows_added} rows.")


def _show_pending(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the staged sales that have not been merged yet, without consuming them."""
    return incremental.staging_cursor(Warehouse(spark, arguments.warehouse)).pending()


def _validate_staged(spark: SparkSession, arguments: Namespace) -> None:
    """Validate newly staged sales against the dimensions of a warehouse built by `incremental` or `retail`."""
    warehouse = Warehouse(spark, arguments.warehouse)
    dimensions = {
        FEED_SCHEMAS[name]: warehouse.read(name)
        for name in ("customers", "products", "branches")
    }
    screening.run(Inbox(spark, arguments.inbox), dimensions, warehouse)


def _log_changes(spark: SparkSession, arguments: Namespace) -> None:
    """Append newly staged sales to the change log, each exactly once."""
    change_log.run(Inbox(spark, arguments.inbox), Warehouse(spark, arguments.warehouse))


def _ingest_orders(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load newly landed food orders and update their totals."""
    warehouse = Warehouse(spark, arguments.warehouse)
    order_ingest.run(_require_landing_folder(spark, arguments), warehouse)
    return order_ingest.read_order_totals(warehouse)


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge newly staged sales into a warehouse built by `incremental`, and refresh its branch summary."""
    table = _get_versioned_table(spark, arguments)
    merge_task.run(Inbox(spark, arguments.inbox), table)
    _refresh_summary(table)


def _list_versions(spark: SparkSession, arguments: Namespace) -> None:
    """List the versions of the sales table and the operation that created each."""
    for version, operation in _get_versioned_table(spark, arguments).versions().items():
        print(version, operation)


def _delete(spark: SparkSession, arguments: Namespace) -> None:
    """Delete sales matching a condition. They remain available in earlier versions."""
    table = _get_versioned_table(spark, arguments)
    print(f"Deleted in version {table.delete(arguments.condition)}.")
    _refresh_summary(table)


def _restore(spark: SparkSession, arguments: Namespace) -> None:
    """Restore deleted sales matching a condition from the snapshot just before the given version."""
    table = _get_versioned_table(spark, arguments)
    print(
        f"Restored in version {table.restore(arguments.condition, arguments.before)}."
    )
    _refresh_summary(table)


def _insert(spark: SparkSession, arguments: Namespace) -> None:
    """Insert one row, such as a test sale into a clone, even if its id already exists."""
    table = _get_versioned_table(spark, arguments)
    if len(arguments.values) != len(table.spec.columns):
        raise SystemExit(f"give one value for each of {', '.join(table.spec.columns)}")
    row = [None if value == "NULL" else value for value in arguments.values]
    print(
        f"Inserted in version {table.insert(create_literal_df(spark, table.spec, [row]))}."
    )
    _refresh_summary(table)


def _revert(spark: SparkSession, arguments: Namespace) -> None:
    """Revert one version, such as the merge of a bad load, preserving changes from later versions."""
    table = _get_versioned_table(spark, arguments)
    print(f"Undone in version {table.undo(arguments.version)}.")
    _refresh_summary(table)


def _clone(spark: SparkSession, arguments: Namespace) -> None:
    """Create a zero-copy clone of the sales table for testing."""
    _get_versioned_table(spark, arguments).clone(arguments.name)


def _files(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List the landed files, newest first, with their size and whether their name has been seen before."""
    return (
        _require_landing_folder(spark, arguments)
        .inventory()
        .drop(*LOCATION_COLUMNS)
        .orderBy("arrived_at", ascending=False)
    )


def _audit(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Audit the keys of a warehouse built by `normalized`."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if missing_tables := {spec.name for spec in FACT.lineage} - set(
        warehouse.table_names()
    ):
        raise SystemExit(
            f"{arguments.warehouse} has no table {', '.join(sorted(missing_tables))}"
        )
    return validation.normalized_audit(normalized.open_model(warehouse)).orderBy(
        "violations", ascending=False
    )


def _query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run a built-in report, check or model on a folder of Parquet extracts."""
    available_queries = queries.discover_queries()
    if arguments.query not in available_queries:
        raise SystemExit(
            f"there is no query {arguments.query}; choose from {', '.join(available_queries)}"
        )
    result = available_queries[arguments.query](spark, arguments.data_dir)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return None


def _sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Query the stored tables and reports with Spark SQL."""
    warehouse = Warehouse(spark, arguments.warehouse)
    catalog.register_tables(warehouse, arguments.at)
    if job := JOBS.get(arguments.views):
        model = job.open_model(warehouse)
        for view in job.VIEWS:
            register_view(view, model)
    return spark.sql(arguments.statement)


def _require_landing_folder(spark: SparkSession, arguments: Namespace) -> LandingZone:
    """Return the landing zone, or exit if it doesn't exist so that a mistyped path can't produce empty tables."""
    landing = LandingZone(spark, arguments.landing)
    if not landing.exists:
        raise SystemExit(f"there is no landing folder at {arguments.landing}")
    return landing


def _get_versioned_table(spark: SparkSession, arguments: Namespace) -> VersionedTable:
    table = VersionedTable.find(Warehouse(spark, arguments.warehouse), arguments.table)
    if table is None:
        raise SystemExit(
            f"{arguments.warehouse} has no table with history named {arguments.table}"
        )
    return table


def _refresh_summary(table: VersionedTable) -> None:
    if table.spec.name == SALES.name:
        incremental.branch_summary(table.warehouse).follow(table)
