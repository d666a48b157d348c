"""Plans for the request lifecycle: launch, validation, quota checks and outcome tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.passwords import count_passwords_sql
from lakeferry.operators import request_history
from lakeferry.operators.dispatch import Dispatcher
from lakeferry.operators.launcher import Launcher, build_job_registry
from lakeferry.operators.redaction import archive_log
from lakeferry.operators.requests import validate_and_write_requests
from lakeferry.plans.setting import get_or_create_root, load, warehouse

LAUNCHED_EVENTS_SQL = """
    WITH events AS (
        SELECT DISTINCT event_id, account_id, sent_at,
               CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS body
        FROM request_inbox),
    fields AS (
        SELECT *, list_transform(
            ['$.PrefixedTablename', '$.LakePath', '$.JdbcUrl', '$.ConnectionName', '$.RoleName',
             '$.SnapshotYN', '$.FileFormat', '$.WriteMode', '$.DayPartitionKey', '$.DayPartitionValue'],
            lambda path: IF(json_type(body, path) = 'VARCHAR', json_extract_string(body, path), NULL)) AS f
        FROM events)
    SELECT event_id,
           CASE WHEN body IS NULL THEN 'unreadable'
                WHEN len(list_filter(f[1:5], lambda text: text <> '')) < 5 THEN 'incomplete'
                ELSE 'launched' END AS status,
           IF(status = 'launched', f[1] || '_ExtractToDataLake', NULL) AS job_name, f[1] AS table_name,
           f[6] AS snapshot_yn, f[7] AS file_format, f[8] AS write_mode, f[2] AS lake_path,
           f[9] AS day_partition_key, f[10] AS day_partition_value
    FROM fields"""


def launch_inbox(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Launch pending inbox events and return the status and arguments of each."""
    launcher = Launcher(spark, get_or_create_root(spark, root))
    launcher.launch(load(spark, data_dir, "request_inbox"))
    return launcher.events().select(
        "event_id",
        "status",
        "job_name",
        "table_name",
        "snapshot_yn",
        "file_format",
        "write_mode",
        "lake_path",
        "day_partition_key",
        "day_partition_value",
    )


_REQUESTS_SQL = """
    requests AS (
        SELECT DISTINCT *, lower(coalesce(snapshot_yn, 'n')) AS flag, coalesce(file_format, 'parquet') AS fmt,
               lower(coalesce(write_mode, 'append')) AS mode, coalesce(day_partition_key, 'snapshot_day') AS key,
               coalesce(day_partition_value, strftime(received_at, '%Y-%m-%d')) AS value
        FROM unload_requests)"""

RESOLVED_REQUESTS_SQL = rf"""
    WITH {_REQUESTS_SQL},
    checked AS (
        SELECT *, CASE
            WHEN len(list_filter([table_name, lake_path, jdbc_url, role_name], lambda text: text <> '')) < 4
                THEN 'missing'
            WHEN NOT regexp_full_match(table_name, '\w+\.\w+') THEN 'table'
            WHEN flag NOT IN ('y', 'n') THEN 'flag'
            WHEN lower(fmt) NOT IN ('csv', 'orc', 'parquet') THEN 'format'
            WHEN mode NOT IN ('append', 'overwrite', 'ignore', 'error', 'errorifexists', 'default') THEN 'mode'
            WHEN flag = 'y' AND (value = '' OR NOT regexp_full_match(key, '\w+')) THEN 'partition' END AS problem,
            array_to_string(list_transform(regexp_extract_all(value, '(?s).'), lambda c:
                IF(ascii(c) < 32 OR ascii(c) = 127 OR contains('"#%''*/:=?[\]^{{', c), printf('%%%02X', ascii(c)), c)
            ), '') AS escaped
        FROM requests)
    SELECT request_id, problem, IF(problem IS NULL, lower(fmt), NULL) AS file_format,
           IF(problem IS NULL, mode, NULL) AS write_mode,
           IF(problem IS NULL, rtrim(lake_path, '/') || '/' || replace(table_name, '.', '/' || lower(fmt) || '/')
              || '/' || IF(flag = 'y', key || '_key=' || escaped || '/', ''), NULL) AS destination
    FROM checked"""


def resolve_logged_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate logged requests, quarantine invalid ones, and return each request's error or destination."""
    resolved = validate_and_write_requests(
        load(spark, data_dir, "unload_requests"),
        get_or_create_root(spark, root),
        any_value=True,
    )
    return resolved.selectExpr(
        "request_id",
        "problem",
        "resolved_format AS file_format",
        "resolved_mode AS write_mode",
        "destination",
    )


JOB_QUOTA_SQL = """
    WITH jobs AS (
        SELECT account_id, table_name || '_ExtractToDataLake' AS job_name,
               count(DISTINCT request_id) AS request_count, min(received_at) AS created_at,
               max(received_at) AS last_requested_at
        FROM unload_requests WHERE table_name <> '' GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at, job_name) AS INT) AS job_no,
           job_no > 25 AS over_quota
    FROM jobs"""


def jobs_against_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's jobs by creation time and flag those that exceed the quota."""
    return build_job_registry(load(spark, data_dir, "unload_requests"))


REQUEST_OUTCOMES_SQL = """
    WITH runs AS (
        SELECT *, count(*) OVER request AS run_count, min(started_at) OVER request AS first_started_at,
               bool_or(state = 'FAILED') OVER request AS has_failed
        FROM job_runs
        WINDOW request AS (PARTITION BY request_id)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY started_at DESC, run_id DESC) = 1)
    SELECT request_id, coalesce(run_count, 0) AS run_count, run_id AS last_run_id,
           coalesce(state, 'NOT_LAUNCHED') AS outcome, coalesce(state = 'SUCCEEDED' AND has_failed, false) AS recovered,
           (epoch_us(first_started_at) - epoch_us(received_at)) / 1e6 AS wait_seconds,
           (epoch_us(ended_at) - epoch_us(received_at)) / 1e6 AS total_seconds
    FROM (SELECT DISTINCT request_id, received_at FROM unload_requests) LEFT JOIN runs USING (request_id)"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcome of each request."""
    return request_history.summarize_request_outcomes(*_load_logs(spark, data_dir))


PENDING_RELOADS_SQL = f"""
    WITH {_REQUESTS_SQL}
    SELECT requests.table_name, key AS partition_key, value AS partition_value,
           count(DISTINCT request_id) AS request_count, count(*) FILTER (state = 'FAILED') AS failed_runs,
           min(received_at) AS first_requested_at,
           first(request_id ORDER BY received_at DESC, request_id DESC) AS resend_request_id
    FROM requests LEFT JOIN job_runs USING (request_id)
    WHERE flag = 'y' AND requests.table_name IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (state IN ('SUCCEEDED', 'RUNNING')) = 0"""


def pending_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions that were requested but never unloaded."""
    return request_history.find_pending_reloads(*_load_logs(spark, data_dir))


DUPLICATE_LOADS_SQL = f"""
    WITH {_REQUESTS_SQL},
    destinations AS (
        SELECT lake_path, requests.table_name, fmt AS file_format,
               IF(flag = 'y', key || '_key=' || value, NULL) AS partition_dir,
               list(mode ORDER BY started_at, run_id) AS modes, count(*) AS successful_runs,
               last(run_id ORDER BY started_at, run_id) AS last_run_id
        FROM job_runs JOIN requests USING (request_id) WHERE state = 'SUCCEEDED' GROUP BY ALL),
    replayed AS (
        SELECT *, list_reduce(
            list_transform(modes, lambda m:
                CAST(CASE m WHEN 'append' THEN 1 WHEN 'overwrite' THEN 2 ELSE 3 END AS BIGINT)),
            lambda held, m: CASE m WHEN 1 THEN held + 1 WHEN 2 THEN 1 ELSE greatest(held, 1) END,
            CAST(0 AS BIGINT)) AS copies
        FROM destinations)
    SELECT lake_path, table_name, file_format, partition_dir, copies, successful_runs, last_run_id
    FROM replayed WHERE copies > 1"""


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations that contain multiple appended copies of an extract."""
    return request_history.find_duplicate_loads(*_load_logs(spark, data_dir))


_SUCCEEDED_SQL = f"""{_REQUESTS_SQL},
    succeeded AS (
        SELECT request_id, requests.table_name, rtrim(lake_path, '/') AS root,
               split_part(requests.table_name, '.', 1) || '/' || fmt || '/' || split_part(requests.table_name, '.', 2)
               || '/' || IF(flag = 'y', key || '_key=' || value || '/', '') AS expected_dir,
               max(ended_at) AS succeeded_at
        FROM requests JOIN job_runs USING (request_id)
        WHERE state = 'SUCCEEDED' AND lake_path IS NOT NULL AND contains(requests.table_name, '.') GROUP BY ALL)"""

MISSING_LOADS_SQL = f"""
    WITH {_SUCCEEDED_SQL},
    filled AS (
        SELECT lake_path AS root, regexp_extract(object_key, '(?s)^(.*/)[^/_.][^/]*$', 1) AS expected_dir
        FROM lake_objects)
    SELECT * EXCLUDE (root) FROM succeeded ANTI JOIN filled USING (root, expected_dir)"""


def loads_missing_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that reported success but have no data files in the lake."""
    return request_history.find_missing_loads(
        *_load_logs(spark, data_dir), load(spark, data_dir, "lake_objects")
    )


ORPHANED_DIRECTORIES_SQL = f"""
    WITH {_SUCCEEDED_SQL},
    files AS (
        SELECT *, regexp_replace(object_key, '[^/]*$', '') AS directory FROM lake_objects
        WHERE regexp_matches(object_key, '(^|/)[^/_.][^/]*$'))
    SELECT lake_path, directory, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           max(modified_at) AS last_modified
    FROM files ANTI JOIN succeeded ON root = lake_path AND expected_dir = directory GROUP BY ALL"""


def unaccounted_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned directories that contain data but match no successful request."""
    return request_history.find_orphaned_directories(
        *_load_logs(spark, data_dir), load(spark, data_dir, "lake_objects")
    )


# Logs that may contain passwords, mapped to (ID column, column to redact).
SENSITIVE_LOGS = {
    "unload_requests": ("request_id", "jdbc_url"),
    "job_runs": ("run_id", "error_text"),
}

ARCHIVED_TEXTS_SQL = r"""
    WITH texts(source_table, row_id, text) AS (
        SELECT DISTINCT 'unload_requests', request_id, jdbc_url FROM unload_requests
        UNION ALL SELECT 'job_runs', run_id, error_text FROM job_runs)
    SELECT source_table, row_id,
           regexp_replace(text, '([pP][aA][sS][sS][wW][oO][rR][dD]=)[^&; \t\r\n]*', '\1***', 'g') AS clean_text,
           CAST(len(regexp_extract_all(coalesce(text, ''), '[pP][aA][sS][sS][wW][oO][rR][dD]=[^&; \t\r\n]*')) AS INT)
           AS masked_count
    FROM texts"""


def archive_logs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the request and run logs with passwords redacted, and return the redacted text."""
    archive_dir = get_or_create_root(spark, root)
    requests, runs = (
        archive_log(
            load(spark, data_dir, log_name), [text_col], f"{archive_dir}/{log_name}"
        ).selectExpr(
            f"'{log_name}' AS source_table",
            f"{id_col} AS row_id",
            f"{text_col} AS clean_text",
        )
        for log_name, (id_col, text_col) in SENSITIVE_LOGS.items()
    )
    return (
        requests.distinct()
        .union(runs)
        .selectExpr("*", f"{count_passwords_sql('clean_text')} AS masked_count")
    )


def _load_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "unload_requests"), load(spark, data_dir, "job_runs")


# Connections and lake paths that supply table events may reference.
CONNECTIONS = ("net-east", "net-west", "net-spare")
LAKE_PATHS = {"east": "lake://east-store/raw", "west": "lake://west-store/raw"}


def dispatch_supply_inbox(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the service end to end: launch raw events, check their roles, and execute each once in its target lake."""
    root_dir = get_or_create_root(spark, root)
    launcher = Launcher(spark, f"{root_dir}/launcher")
    launcher.launch(load(spark, data_dir, "supply_inbox"))
    connections = dict.fromkeys(CONNECTIONS, warehouse(spark, data_dir))
    lake_roots = {path: f"{root_dir}/{name}" for name, path in LAKE_PATHS.items()}
    dispatcher = Dispatcher(
        launcher, connections, lake_roots, load(spark, data_dir, "connection_roles")
    )
    dispatcher.run()
    return dispatcher.statuses().select(
        "event_id", "status", "job_name", "outcome", "rows_after", "attempts"
    )


BLOCKED_REQUESTS_SQL = """
    SELECT own.request_id, own.table_name, received_at, count(*) AS blocking_runs, max(ended_at) AS free_at
    FROM (SELECT DISTINCT request_id, table_name, received_at FROM unload_requests) own JOIN job_runs run
      ON run.table_name = own.table_name AND started_at <= received_at AND received_at < ended_at
    WHERE run.request_id IS DISTINCT FROM own.request_id GROUP BY ALL"""


def blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests blocked by the limit of one concurrent run per table."""
    requests = load(spark, data_dir, "unload_requests")
    runs = load(spark, data_dir, "job_runs")
    return request_history.find_blocked_requests(requests, runs)
