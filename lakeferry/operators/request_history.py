"""Reports on request outcomes, built by joining the request log with the run log.

Where possible, runs are aggregated per request before the join, so a request with many runs
contributes a single row. Redelivered requests are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.skew import (
    INPUT_SPLIT,
    skew_aware_join,
    with_preceding_aggregates,
)
from lakeferry.functions.temporal_joins import interval_join
from lakeferry.functions.times import seconds_between
from lakeferry.lake.layout import KEY_SEPARATOR
from lakeferry.operators.inventory import directories
from lakeferry.operators.requests import (
    FILE_FORMAT_SQL,
    IS_PARTITION_SQL,
    PARTITION_KEY_SQL,
    WRITE_MODE_SQL,
    LAKE_ROOT_SQL,
    VALUE,
)

# The unescaped partition directory as given in the request; null for whole-table requests.
_RAW_PARTITION_SQL = f"IF({IS_PARTITION_SQL}, concat({PARTITION_KEY_SQL}, '{KEY_SEPARATOR}', {VALUE}), NULL)"
_DESTINATION_COLUMNS = ["lake_path", "directory"]


def summarize_request_outcomes(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per request with its latest run state (or ``NOT_LAUNCHED``) and timings.

    ``recovered`` means the request succeeded after a failure. ``wait_seconds`` is the time from receipt to the
    start of the first run, and ``total_seconds`` is the time from receipt to the end of the last run.
    """
    run_stats_df = _aggregate_by_request(
        runs,
        "count(*) AS run_count",
        "min(started_at) AS first_started_at",
        "bool_or(state = 'FAILED') AS has_failed",
        "max(struct(started_at, run_id, state, ended_at)) AS last",
    )
    joined_df = (
        requests.select("request_id", "received_at")
        .distinct()
        .join(run_stats_df, "request_id", "left")
    )
    return joined_df.selectExpr(
        "request_id",
        "coalesce(run_count, 0) AS run_count",
        "last.run_id AS last_run_id",
        "coalesce(last.state, 'NOT_LAUNCHED') AS outcome",
        "coalesce(last.state = 'SUCCEEDED' AND has_failed, false) AS recovered",
        f"{seconds_between('received_at', 'first_started_at')} AS wait_seconds",
        f"{seconds_between('received_at', 'last.ended_at')} AS total_seconds",
    )


def find_pending_reloads(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Find requested partitions that have no successful or in-progress run.

    ``resend_request_id`` is the partition's latest request, which is the one to resubmit.
    """
    partition_requests_df = requests.filter(
        f"{IS_PARTITION_SQL} AND table_name IS NOT NULL"
    ).selectExpr(
        "request_id",
        "received_at",
        "table_name",
        f"{PARTITION_KEY_SQL} AS partition_key",
        f"{VALUE} AS partition_value",
    )
    run_stats_df = _aggregate_by_request(
        runs,
        "count_if(state = 'FAILED') AS failures",
        "bool_or(state IN ('SUCCEEDED', 'RUNNING')) AS served",
    )
    partitions_df = (
        partition_requests_df.distinct()
        .join(run_stats_df, "request_id", "left")
        .groupBy("table_name", "partition_key", "partition_value")
        .agg(
            expr("count(*) AS request_count"),
            expr("coalesce(sum(failures), 0) AS failed_runs"),
            expr("min(received_at) AS first_requested_at"),
            expr(
                "max(struct(received_at, request_id)).request_id AS resend_request_id"
            ),
            expr("count_if(served) AS served_requests"),
        )
    )
    return partitions_df.filter("served_requests = 0").drop("served_requests")


def find_duplicate_loads(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Find destinations that hold multiple ``copies`` of an extract, based on the history of successful runs.

    An append adds a copy, an overwrite resets the count to one, and other modes write only the first copy.
    The count is therefore one plus the appends since the last overwrite, or since the first run if there was none.
    """
    destination_columns = ["lake_path", "table_name", "file_format", "partition_dir"]
    request_options_df = requests.selectExpr(
        "request_id",
        "lake_path",
        "table_name",
        f"{FILE_FORMAT_SQL} AS file_format",
        f"{_RAW_PARTITION_SQL} AS partition_dir",
        f"{WRITE_MODE_SQL} AS mode",
    ).distinct()
    successful_runs_df = _filter_successful_runs(runs).select(
        "run_id", "request_id", "started_at"
    )
    loads_df = skew_aware_join(
        successful_runs_df,
        request_options_df,
        ["request_id"],
        spread_by="run_id",
        how="inner",
    ).drop("request_id")

    preceding_sums = {
        "earlier_runs": "1",
        "earlier_appends": "IF(mode = 'append', 1, 0)",
    }
    cumulative_df = with_preceding_aggregates(
        loads_df, destination_columns, ["started_at", "run_id"], sums=preceding_sums
    )
    is_reset_sql = "mode = 'overwrite' OR earlier_runs = 0"
    cumulative_appends_sql = "earlier_appends + IF(mode = 'append', 1, 0)"
    totals_df = cumulative_df.groupBy(*destination_columns).agg(
        expr(
            f"1 + max({cumulative_appends_sql}) - max(IF({is_reset_sql}, {cumulative_appends_sql}, NULL)) AS copies"
        ),
        expr("count(*) AS successful_runs"),
        expr("max_by(run_id, earlier_runs) AS last_run_id"),
    )
    return totals_df.filter("copies > 1")


def find_missing_loads(
    requests: DataFrame, runs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find requests that reported success but have no data files at their destination in the object listing.

    ``expected_dir`` is built from the raw request values, because that is where a job that does not validate
    its arguments writes, or silently fails to write.
    """
    non_empty_dirs_df = (
        directories(objects).filter("file_count > 0").select(*_DESTINATION_COLUMNS)
    )
    unmatched_df = skew_aware_join(
        _resolve_destinations(requests),
        non_empty_dirs_df,
        _DESTINATION_COLUMNS,
        f"request_id, {INPUT_SPLIT}",
        how="left_anti",
    )
    missing_df = unmatched_df.selectExpr(
        "request_id", "table_name", "directory AS expected_dir"
    ).distinct()
    return missing_df.join(
        _aggregate_by_request(
            _filter_successful_runs(runs), "max(ended_at) AS succeeded_at"
        ),
        "request_id",
    )


def find_orphaned_directories(
    requests: DataFrame, runs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find directories with visible files that are not the destination of any successful request.

    These hold misplaced files or output from failed runs. They use storage, and readers may mistake them for valid data.
    """
    successful_requests_df = (
        _filter_successful_runs(runs).select("request_id").distinct()
    )
    written_dirs_df = (
        _resolve_destinations(requests)
        .distinct()
        .join(successful_requests_df, "request_id")
        .select(*_DESTINATION_COLUMNS)
        .distinct()
    )
    non_empty_dirs_df = directories(objects).filter("file_count > 0")
    return non_empty_dirs_df.join(
        written_dirs_df, _DESTINATION_COLUMNS, "left_anti"
    ).select(*_DESTINATION_COLUMNS, "file_count", "total_bytes", "last_modified")


def _resolve_destinations(requests: DataFrame) -> DataFrame:
    directory_sql = f"""concat_ws('/',
        split_part(table_name, '.', 1), {FILE_FORMAT_SQL}, split_part(table_name, '.', 2), {_RAW_PARTITION_SQL}, '')"""
    return requests.filter(
        "lake_path IS NOT NULL AND contains(table_name, '.')"
    ).selectExpr(
        "request_id",
        "table_name",
        f"{LAKE_ROOT_SQL} AS lake_path",
        f"{directory_sql} AS directory",
    )


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("state = 'SUCCEEDED' AND request_id IS NOT NULL")


def _aggregate_by_request(runs: DataFrame, *aggregates: str) -> DataFrame:
    return (
        runs.filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(*map(expr, aggregates))
    )


def find_blocked_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Find requests that arrived while another request's run held the table lock, and so waited or were rejected.

    ``blocking_runs`` counts those runs, and ``free_at`` is when the last of them ended. Runs without an end time are
    excluded, since a stuck run would appear to block every later request.
    """
    arrivals_df = requests.select("request_id", "table_name", "received_at").distinct()
    completed_runs_df = runs.dropna(subset="ended_at").selectExpr(
        "table_name", "started_at", "ended_at", "request_id AS served"
    )
    return (
        interval_join(
            arrivals_df,
            completed_runs_df,
            ["table_name"],
            "received_at",
            "started_at",
            "ended_at",
        )
        .filter("served IS DISTINCT FROM request_id")
        .groupBy(*arrivals_df.columns)
        .agg(expr("count(*) AS blocking_runs"), expr("max(ended_at) AS free_at"))
    )
