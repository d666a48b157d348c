"""Command-line interface: ``python -m lakeferry <command> ...`` or ``spark-submit lakeferry/__main__.py ...``."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeferry.errors import LakeError
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.formats import Buckets
from lakeferry.lake.layout import TableName
from lakeferry.lake.tables import Lake
from lakeferry.operators import chains, inventory, maintenance, run_history, run_times
from lakeferry.operators.backfill import backfill, resume_backfill
from lakeferry.operators.clustering import MAX_UNCLUSTERED_FRACTION, cluster, recluster
from lakeferry.operators.dispatch import Dispatcher
from lakeferry.operators.file_index import FileIndex
from lakeferry.operators.incremental import unload_increment
from lakeferry.operators.key_discovery import discover_keys
from lakeferry.operators.launcher import Launcher
from lakeferry.operators.offload import append_late_rows, release_partitions
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY, get_session_date
from lakeferry.operators.submissions import run_state
from lakeferry.operators.sync import sync_partitions
from lakeferry.operators.undo import keep_changes, undo_run
from lakeferry.operators.unload import unload
from lakeferry.session import build_session
from lakeferry.sources import (
    CatalogSource,
    ConnectorSource,
    DatabaseSource,
    FolderSource,
    LiveDatabaseSource,
    Source,
)
from lakeferry.sources.listing import list_objects


def _find_missing_days(objects: DataFrame) -> DataFrame:
    return inventory.missing_days(
        objects, through=get_session_date(objects.sparkSession) - timedelta(days=1)
    )


RUN_REPORTS = {
    "daily": run_history.daily_metrics,
    "streaks": run_history.failure_streaks,
    "causes": run_history.failure_causes,
    "drift": run_history.schema_drift,
    "chains": chains.rerun_chains,
    "times": run_times.run_time_percentiles,
}
FILE_REPORTS = {
    "inventory": inventory.inventory,
    "faults": inventory.layout_faults,
    "gaps": _find_missing_days,
    "sizes": inventory.size_anomalies,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it was rejected or failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    try:
        spark = (
            spark
            or SparkSession.getActiveSession()
            or build_session(arguments.local_cores)
        )
        print(arguments.run(Lake(spark, arguments.root), arguments))
    except LakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--root", required=True, help="the lake's root folder")
    lake_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of under spark-submit",
    )

    table_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    table_parser.add_argument("table", help="schema.table")
    table_parser.add_argument("--format", help="parquet (default), orc or csv")

    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    reader_parser = argparse.ArgumentParser(add_help=False)
    reader_parser.add_argument(
        "--option",
        **pair_kwargs,
        metavar=("NAME", "VALUE"),
        help="an option of the reader",
    )
    reader_parser.add_argument(
        "--secret-option",
        **pair_kwargs,
        metavar=("NAME", "VARIABLE"),
        help="one from the environment",
    )
    reader_parser.add_argument(
        "--column-type",
        **pair_kwargs,
        metavar=("COLUMN", "TYPE"),
        help="where the reader cannot tell it",
    )
    reader_parser.add_argument(
        "--role-option",
        help="the reader's option for the role (default for a connector: role)",
    )
    reader_parser.add_argument(
        "--staging-folder", help="where the warehouse exports to for the connector"
    )
    reader_parser.add_argument(
        "--staging-option",
        default="tempdir",
        help="the connector's option for it (%(default)s)",
    )
    reader_parser.add_argument(
        "--table-option",
        default="dbtable",
        help="the connector's option for the table (%(default)s)",
    )
    reader_parser.add_argument(
        "--query-option",
        help="the connector's option for a query; it is then sent each selection",
    )

    source_parser = argparse.ArgumentParser(
        add_help=False, parents=[table_parser, reader_parser]
    )
    source_group = source_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--from-folder",
        help="a folder of <table>.parquet; without a source, Spark's catalog is read",
    )
    source_group.add_argument(
        "--url-variable",
        help="the environment variable that holds the database's JDBC URL",
    )
    source_group.add_argument(
        "--connector",
        help="the name of a Spark reader, such as a warehouse's bulk connector",
    )
    source_parser.add_argument(
        "--role", help="the access role; a connector is refused without one"
    )
    source_parser.add_argument(
        "--connections", type=int, default=8, help="parallel database connections"
    )
    source_parser.add_argument(
        "--split-by",
        help="the number, date or time column by which the connections share the table",
    )
    source_parser.add_argument(
        "--staging-schema",
        help="read a consistent copy that the database makes in this schema",
    )
    source_parser.add_argument(
        "--key",
        default=DEFAULT_PARTITION_KEY,
        help="the partition key (default: %(default)s)",
    )

    range_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    range_parser.add_argument("--first", help="the lowest value")
    range_parser.add_argument("--last", help="the highest value")

    report_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    report_parser.add_argument(
        "--output", required=True, help="a new folder for the report's CSV files"
    )

    parser = argparse.ArgumentParser(
        prog="lakeferry", description="Unload warehouse tables into a file lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    unload_parser = add_command("unload", _unload, source_parser)
    unload_parser.add_argument(
        "--flag", help="n for the whole table (default), y for one partition"
    )
    unload_parser.add_argument("--value", help="the partition's value (default: today)")
    unload_parser.add_argument(
        "--mode", help="append (default), overwrite, ignore or errorifexists"
    )
    unload_parser.add_argument(
        "--bucket-by",
        metavar="COLUMN",
        help="keep a whole table in sorted buckets of this column",
    )
    unload_parser.add_argument(
        "--buckets", type=int, default=64, help="how many (default: %(default)s)"
    )

    mode_group = add_command(
        "backfill", _backfill, range_parser
    ).add_mutually_exclusive_group()
    mode_group.add_argument("--mode", help="append (default) or overwrite")
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="write only the partitions that are not finished",
    )

    increment_parser = add_command("increment", _load_incremental, source_parser)
    increment_parser.add_argument(
        "--arrival",
        default="loaded_at",
        help="the arrival time's column (default: %(default)s)",
    )
    increment_parser.add_argument(
        "--before", help="take only the rows that arrived before this"
    )

    launch_parser = add_command("launch", _launch, lake_parser, reader_parser)
    launch_parser.add_argument(
        "--events",
        required=True,
        help="Parquet with event_id, account_id, sent_at and payload",
    )
    launch_parser.add_argument(
        "--connection",
        **pair_kwargs,
        metavar=("NAME", "URL_VARIABLE"),
        help="a connection that events may name, and the environment variable that holds its JDBC URL",
    )
    launch_parser.add_argument(
        "--grant",
        **pair_kwargs,
        metavar=("CONNECTION", "ROLE"),
        help="if any is given, allow only these",
    )
    launch_parser.add_argument(
        "--connector", help="read through this Spark reader instead of over JDBC"
    )
    launch_parser.add_argument(
        "--url-option",
        default="url",
        help="the connector's option for the URL (%(default)s)",
    )
    add_command("state", _get_run_state, lake_parser).add_argument(
        "run_id", help="what submitting the run returned"
    )

    cluster_parser = add_command("cluster", _cluster, table_parser)
    recluster_parser = add_command("recluster", _recluster, table_parser)
    for command_parser in (cluster_parser, recluster_parser):
        command_parser.add_argument("--by", nargs="+", required=True, metavar="COLUMN")
        command_parser.add_argument(
            "--file-rows", type=int, default=maintenance.MAX_FILE_ROWS
        )
    recluster_parser.add_argument(
        "--max-unclustered",
        type=float,
        default=MAX_UNCLUSTERED_FRACTION,
        metavar="SHARE",
    )
    index_parser = add_command("index", _index, table_parser)
    index_parser.add_argument("--column", required=True)
    index_parser.add_argument(
        "--prune",
        action="store_true",
        help="also drop the summaries of files that are gone",
    )
    find_parser = add_command("find", _find, table_parser)
    find_parser.add_argument("--column", required=True)
    find_parser.add_argument("--values", nargs="+", required=True)
    find_parser.add_argument(
        "--output", required=True, help="a new folder for the rows, as Parquet"
    )
    add_command("keys", _keys, source_parser).add_argument("--max-columns", type=int)
    add_command("keep-changes", _enable_change_log, table_parser)
    add_command("undo", _undo, lake_parser).add_argument(
        "run_id", type=int, help="as in the run log"
    )
    add_command("late-rows", _append_late_rows, source_parser)

    add_command("sync", _sync, range_parser)
    add_command("release", _release, source_parser).add_argument(
        "--before", required=True, help="the first value that stays"
    )
    add_command("compact", _compact, table_parser)
    add_command("dedupe", _dedupe, table_parser).add_argument(
        "--identity", nargs="+", help="columns (default: all)"
    )
    add_command("erase", _erase, table_parser).add_argument(
        "--keys", required=True, help="Parquet with the keys to erase"
    )
    add_command("repartition", _repartition, table_parser).add_argument(
        "--key", default=DEFAULT_PARTITION_KEY
    )
    add_command("expired", _list_expired, table_parser).add_argument(
        "--keep-days", type=int, required=True
    )
    metrics_parser = add_command("metrics", _report_metrics, report_parser)
    metrics_parser.add_argument("--report", choices=RUN_REPORTS, default="daily")
    metrics_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first UTC day whose runs count"
    )
    add_command("audit", _audit, report_parser).add_argument(
        "--report", choices=FILE_REPORTS, default="inventory"
    )
    return parser


def _build_reader_options(arguments: argparse.Namespace) -> dict[str, str]:
    """Merge the plain and secret reader options.

    URLs and secrets come from environment variables because command-line arguments are visible to all users on a host.
    """
    return dict(arguments.option) | {
        name: os.environ.get(env_var, "") for name, env_var in arguments.secret_option
    }


def _build_connector_source(
    lake: Lake, arguments: argparse.Namespace, extra_options: dict[str, str]
) -> ConnectorSource:
    staging_options = (
        {arguments.staging_option: arguments.staging_folder}
        if arguments.staging_folder
        else {}
    )
    return ConnectorSource(
        lake.spark,
        arguments.connector,
        _build_reader_options(arguments) | staging_options | extra_options,
        arguments.table_option,
        query_option=arguments.query_option,
        role_option=arguments.role_option or "role",
        column_types=dict(arguments.column_type),
    )


def _source(lake: Lake, arguments: argparse.Namespace) -> Source:
    if arguments.from_folder:
        return FolderSource(
            lake.spark, arguments.from_folder, TableName.parse(arguments.table).schema
        )
    if arguments.connector:
        return _build_connector_source(lake, arguments, {}).with_role(arguments.role)
    options = _build_reader_options(arguments)
    column_types = dict(arguments.column_type)
    if not arguments.url_variable:
        return CatalogSource(lake.spark)
    url = os.environ.get(arguments.url_variable, "")
    kwargs = {
        "connections": arguments.connections,
        "split_by": arguments.split_by,
        "options": options,
    }
    kwargs |= {"column_types": column_types, "role_option": arguments.role_option}
    if arguments.staging_schema:
        source = LiveDatabaseSource(lake.spark, url, arguments.staging_schema, **kwargs)
    else:
        source = DatabaseSource(lake.spark, url, **kwargs)
    return source.with_role(arguments.role) if arguments.role else source


def _unload(lake: Lake, arguments: argparse.Namespace) -> str:
    """Unload a full table or a single partition."""
    result = unload(
        _source(lake, arguments),
        arguments.table,
        lake,
        flag=arguments.flag,
        file_format=arguments.format,
        mode=arguments.mode,
        key=arguments.key,
        value=arguments.value,
        buckets=(
            Buckets(arguments.bucket_by, arguments.buckets)
            if arguments.bucket_by
            else None
        ),
    )
    logging.getLogger(__name__).info("run %s has ended", result.run_id)
    return f"{'wrote' if result.written else 'skipped'} {result.destination}"


def _backfill(lake: Lake, arguments: argparse.Namespace) -> str:
    """Backfill a range of partitions, or all partitions."""
    source = _source(lake, arguments)
    bounds = (arguments.first, arguments.last)
    kwargs = {"key": arguments.key, "file_format": arguments.format}
    if arguments.resume:
        result = resume_backfill(
            source, arguments.table, lake, between=bounds, **kwargs
        )
    else:
        between = bounds if any(bounds) else None
        result = backfill(
            source,
            arguments.table,
            lake,
            between=between,
            mode=arguments.mode,
            **kwargs,
        )
    return f"wrote {len(result.partitions)} partitions of {result.table.path}; quarantined {result.quarantined} rows"


def _load_incremental(lake: Lake, arguments: argparse.Namespace) -> str:
    """Append rows that arrived since the last incremental load."""
    result = unload_increment(
        _source(lake, arguments),
        arguments.table,
        lake,
        before=arguments.before,
        arrival=arguments.arrival,
        key=arguments.key,
        file_format=arguments.format,
    )
    return f"added to {len(result.partitions)} partitions of {result.table.path}"


def _sync(lake: Lake, arguments: argparse.Namespace) -> str:
    """Reload partitions whose content differs from the source."""
    result = sync_partitions(
        _source(lake, arguments),
        arguments.table,
        lake,
        key=arguments.key,
        between=(arguments.first, arguments.last),
        file_format=arguments.format,
    )
    return f"reloaded {len(result.reloaded)} partitions; {len(result.only_in_lake)} are only in the lake"


def _release(lake: Lake, arguments: argparse.Namespace) -> str:
    """List old partitions that match the lake exactly and can be purged from the warehouse."""
    kwargs = {
        "before": arguments.before,
        "key": arguments.key,
        "file_format": arguments.format,
    }
    return "\n".join(
        release_partitions(
            _source(lake, arguments), arguments.table, lake, **kwargs
        ).purgeable
    )


def _append_late_rows(lake: Lake, arguments: argparse.Namespace) -> str:
    """Append late-arriving rows to released partitions."""
    result = append_late_rows(
        _source(lake, arguments), arguments.table, lake, file_format=arguments.format
    )
    return f"added to {len(result.partitions)} partitions of {result.table.path}"


def _keys(lake: Lake, arguments: argparse.Namespace) -> str:
    """List the candidate keys (minimal unique column sets) of a source table."""
    with _source(lake, arguments).open(
        TableName.parse(arguments.table)
    ) as source_table:
        result = discover_keys(source_table.rows(), max_columns=arguments.max_columns)
    return "\n".join(",".join(key.key_columns) for key in result.keys.collect())


def _launch(lake: Lake, arguments: argparse.Namespace) -> str:
    """Launch and execute runs for this lake's new request events."""
    spark = lake.spark
    launcher = Launcher(spark, f"{lake.control}/launcher")
    launcher.launch(spark.read.parquet(arguments.events))
    urls = {name: os.environ.get(env_var, "") for name, env_var in arguments.connection}

    def build_source(url: str) -> Source:
        if arguments.connector:
            return _build_connector_source(lake, arguments, {arguments.url_option: url})
        return DatabaseSource(
            spark,
            url,
            options=_build_reader_options(arguments),
            role_option=arguments.role_option,
        )

    dispatcher = Dispatcher(
        launcher,
        {name: build_source(url) for name, url in urls.items()},
        {lake.root: lake},
        (
            create_report_df(
                spark, arguments.grant, "connection_name string, role_name string"
            )
            if arguments.grant
            else None
        ),
        urls if arguments.connector else None,
    )
    dispatcher.run()
    outcome_counts = dispatcher.outcomes().groupBy("outcome").count().collect()
    return "so far: " + (
        ", ".join(f"{count} {outcome}" for outcome, count in sorted(outcome_counts))
        or "no runs"
    )


def _get_run_state(lake: Lake, arguments: argparse.Namespace) -> str:
    """Show the state of a submitted run."""
    state = run_state(lake, arguments.run_id)
    return " ".join(filter(None, (state.job_name, state.state, state.error_text)))


def _enable_change_log(lake: Lake, arguments: argparse.Namespace) -> str:
    """Enable a table's change log so that subsequent runs can be rolled back."""
    table = keep_changes(lake.table(arguments.table, arguments.format))
    return f"replaced files will be kept in {table.changes.archive}"


def _undo(lake: Lake, arguments: argparse.Namespace) -> str:
    """Roll back a run."""
    result = undo_run(lake, arguments.run_id)
    return f"took {result.taken_out} files out of {result.table.path} and brought back {result.brought_back}"


def _cluster(lake: Lake, arguments: argparse.Namespace) -> str:
    """Cluster a table's files to speed up filters on multiple columns."""
    table = lake.table(arguments.table, arguments.format)
    cluster(table, arguments.by, file_rows=arguments.file_rows)
    return f"{table.path} has {len(table.data_files())} files"


def _recluster(lake: Lake, arguments: argparse.Namespace) -> str:
    """Recluster only the partitions whose clustering was degraded by later loads."""
    table = lake.table(arguments.table, arguments.format)
    rewritten = recluster(
        table,
        arguments.by,
        max_unclustered=arguments.max_unclustered,
        file_rows=arguments.file_rows,
    )
    return f"rewrote {len(rewritten)} directories"


def _index(lake: Lake, arguments: argparse.Namespace) -> str:
    """Add a table's new files to the data-skipping index for a column."""
    index = FileIndex(lake.table(arguments.table, arguments.format), arguments.column)
    indexed_files = index.refresh()
    if arguments.prune:
        index.prune()
    return f"summarised {len(indexed_files)} files"


def _find(lake: Lake, arguments: argparse.Namespace) -> str:
    """Export rows matching the given values, reading only the files that may contain them."""
    result = FileIndex(
        lake.table(arguments.table, arguments.format), arguments.column
    ).find(arguments.values)
    result.rows.write.parquet(arguments.output)
    return f"opened {len(result.files)} of {result.total_files} files; wrote {arguments.output}"


def _compact(lake: Lake, arguments: argparse.Namespace) -> str:
    """Compact a table's small files."""
    return f"rewrote {len(maintenance.compact(lake.table(arguments.table, arguments.format)))} directories"


def _dedupe(lake: Lake, arguments: argparse.Namespace) -> str:
    """Remove duplicate rows caused by repeated appends."""
    rewritten = maintenance.remove_duplicates(
        lake.table(arguments.table, arguments.format), arguments.identity
    )
    return f"rewrote {len(rewritten)} directories"


def _erase(lake: Lake, arguments: argparse.Namespace) -> str:
    """Delete rows with the given keys from every file format of a table."""
    table = lake.table(arguments.table, arguments.format)
    result = maintenance.erase_rows(table, lake.spark.read.parquet(arguments.keys))
    leftover_warnings = "".join(
        f"\nleft by another run, and may still hold one: {path}"
        for path in result.leftovers
    )
    return f"{table.name} no longer holds those keys in {', '.join(result.partitions)}{leftover_warnings}"


def _repartition(lake: Lake, arguments: argparse.Namespace) -> str:
    """Repartition a table by the given key."""
    table = lake.table(arguments.table, arguments.format)
    maintenance.repartition_table(table, arguments.key)
    return f"{table.path} has {len(table.partitions())} partitions"


def _list_expired(lake: Lake, arguments: argparse.Namespace) -> str:
    """List daily partitions that are past their retention period."""
    table = lake.table(arguments.table, arguments.format)
    return "\n".join(maintenance.find_expired_partitions(table, arguments.keep_days))


def _report_metrics(lake: Lake, arguments: argparse.Namespace) -> str:
    """Report on the lake's runs (default: invocations and errors per table and day)."""
    return _write_report(
        RUN_REPORTS[arguments.report](lake.run_log.runs(arguments.since)),
        arguments.output,
    )


def _audit(lake: Lake, arguments: argparse.Namespace) -> str:
    """Report on the lake's files (default: file count and size per directory)."""
    return _write_report(
        FILE_REPORTS[arguments.report](list_objects(lake.spark, [lake.root])),
        arguments.output,
    )


def _write_report(report_df: DataFrame, output_dir: str) -> str:
    report_df.write.csv(output_dir, header=True)
    return f"wrote {output_dir}"
