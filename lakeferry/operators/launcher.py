"""Convert raw JSON request events into run submissions, with one job per table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.frames import create_empty_df, sql_string_literal
from lakeferry.functions.passwords import mask_passwords_sql, mask_json_passwords_sql
from lakeferry.functions.skew import with_preceding_aggregates
from lakeferry.lake import run_log
from lakeferry.lake.formats import read_files
from lakeferry.storage.claims import claim
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.files import FileSystemClient

# Maps the ten request event fields to their output columns.
EVENT_FIELDS = {
    "PrefixedTablename": "table_name",
    "SnapshotYN": "snapshot_yn",
    "FileFormat": "file_format",
    "WriteMode": "write_mode",
    "LakePath": "lake_path",
    "JdbcUrl": "jdbc_url",
    "ConnectionName": "connection_name",
    "RoleName": "role_name",
    "DayPartitionKey": "day_partition_key",
    "DayPartitionValue": "day_partition_value",
}
MANDATORY_COLUMNS = (
    "table_name",
    "lake_path",
    "jdbc_url",
    "connection_name",
    "role_name",
)

# Jobs are named after their table, and each account is limited to JOB_QUOTA jobs.
JOB_SUFFIX = "_ExtractToDataLake"
JOB_QUOTA = 25

RECORD_SCHEMA = (
    "event_id bigint, account_id bigint, sent_at timestamp_ntz, status string, job_name string, "
    + "".join(f"{column} string, " for column in EVENT_FIELDS.values())
    + "payload string"
)
COUNTER_SCHEMA = """
    counter_id bigint, metric_namespace string, metric_name string, table_name string,
    emitted_at timestamp_ntz, received_at timestamp_ntz, metric_value bigint, unit string"""


def parse_events(
    events_df: DataFrame, renamed: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each event's ``payload`` and assign its ``status``. Also supports streaming DataFrames.

    An event is ``unreadable`` unless its payload is exactly one JSON object, ``incomplete`` if a
    mandatory field is missing, empty or not a string, and otherwise ``launched``. Option values are
    validated by the job. Passwords are masked, since a run looks up its credentials by ``connection_name``.
    The payload is retained only for events that are not launched.

    :param renamed: maps names in ``EVENT_FIELDS`` to the sender's field names, where they differ.
    """
    field_exprs = {
        column: f"fields[{sql_string_literal((renamed or {}).get(field, field))}]"
        for field, column in EVENT_FIELDS.items()
    }
    # Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the payload
    # in an array whose second element is a sentinel the payload cannot forge: its own hash.
    hashed_df = events_df.selectExpr(
        "event_id", "account_id", "sent_at", "payload", "md5(payload) AS seal"
    )
    parsed_df = hashed_df.selectExpr(
        "*", """try_parse_json(concat('[', payload, ',"', seal, '"]')) AS list"""
    )
    documents_df = parsed_df.selectExpr(
        "* EXCEPT (seal, list)",
        "IF(try_variant_get(list, '$[1]', 'string') = seal, try_variant_get(list, '$[0]'), NULL) AS document",
    ).selectExpr(
        "*", "try_variant_get(document, '$', 'map<string, variant>') AS fields"
    )
    extracted_df = documents_df.selectExpr(
        "* EXCEPT (fields)",
        "fields IS NOT NULL AS readable",
        *[
            f"IF(schema_of_variant({expr}) = 'STRING', CAST({expr} AS STRING), NULL) AS {column}"
            for column, expr in field_exprs.items()
        ],
    )
    is_complete = " AND ".join(
        f"coalesce({column}, '') <> ''" for column in MANDATORY_COLUMNS
    )
    return extracted_df.selectExpr(
        "event_id",
        "account_id",
        "sent_at",
        f"CASE WHEN NOT readable THEN 'unreadable' WHEN {is_complete} THEN 'launched' ELSE 'incomplete' END AS status",
        f"IF({is_complete}, table_name || '{JOB_SUFFIX}', NULL) AS job_name",
        *[
            f"{mask_passwords_sql(c)} AS {c}" if c == "jdbc_url" else c
            for c in EVENT_FIELDS.values()
        ],
        f"IF({is_complete}, NULL, {mask_json_passwords_sql('payload', 'document')}) AS payload",
    )


class Launcher:
    """Manage a folder of ``submissions`` (launched events), ``quarantine`` (rejected events) and ``counters``.

    A submission holds a run's arguments and is executed by ``Dispatcher``.

    :param renamed: see ``parse_events``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, renamed: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.renamed = renamed
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark, self.folder)

    def launch(self, events_df: DataFrame) -> None:
        """Process each event once, deduplicating within this call and across calls."""
        with claim(self._files, f"{self.folder}/_claims", "launch") as lock:
            new_events_df = events_df.distinct().join(
                self.events().select("event_id"), "event_id", "left_anti"
            )
            self.record(
                parse_events(new_events_df, self.renamed), may_publish=lock.require_held
            )

    def record(
        self,
        parsed_df: DataFrame,
        receipt: str | None = None,
        may_publish: Callable[[], None] = lambda: None,
    ) -> None:
        """Write submissions, quarantine and counters for distinct events from ``parse_events``, in one pass.

        :param receipt: makes repeated calls with the same events idempotent; see ``StagedCommit``.
        """

        def write(folder: str) -> None:
            observation = Observation()
            routed_df = parsed_df.selectExpr(
                "*", "IF(status = 'launched', 'submissions', 'quarantine') AS output"
            )
            observed_df = routed_df.observe(
                observation,
                F.expr("count(*) AS events"),
                F.expr("count(job_name) AS launched"),
            )
            observed_df.write.parquet(folder, partitionBy="output")
            event_count = observation.get["events"]
            launched_count = observation.get["launched"]
            self._files.write_json(
                f"{folder}/counters/{uuid.uuid4().hex}.json",
                _build_counter_records(event_count, event_count - launched_count),
            )

        commit = StagedCommit(
            self._files, f"{self.folder}/_staging", receipt, may_publish
        )
        commit.stage(write)
        commit.publish_each(
            lambda name: f"{self.folder}/{name.removeprefix('output=')}"
        )

    def submissions(self) -> DataFrame:
        return self._read("submissions").drop("status", "payload")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("job_name")

    def events(self) -> DataFrame:
        """Return all events processed so far."""
        return self._read("submissions", "quarantine")

    def counters(self) -> DataFrame:
        """Return counters summed per call: one invocation per event and one error per quarantined event."""
        return run_log.read_json_records(
            self.spark, self._files, f"{self.folder}/counters", COUNTER_SCHEMA
        )

    def _read(self, *outputs: str) -> DataFrame:
        schema = StructType.fromDDL(RECORD_SCHEMA)
        paths = [
            path
            for output in outputs
            if self._files.exists(path := f"{self.folder}/{output}")
        ]
        return (
            read_files(self.spark, paths, "parquet", schema)
            if paths
            else create_empty_df(self.spark, schema)
        )


def summarize_job_events(events_df: DataFrame) -> DataFrame:
    """Return the event count and time range per account and job. Events that were not launched have a null job."""
    return events_df.groupBy("account_id", "job_name").agg(
        F.expr("count(*) AS event_count"),
        F.expr("min(sent_at) AS first_sent_at"),
        F.expr("max(sent_at) AS last_sent_at"),
    )


def build_job_registry(requests_df: DataFrame, quota: int = JOB_QUOTA) -> DataFrame:
    """Derive jobs from a request log: one per account and table name, without normalizing the name.

    ``job_no`` numbers an account's jobs in creation order, and ``over_quota`` flags those beyond ``quota``.
    """
    valid_df = requests_df.filter("table_name <> ''").select(
        "request_id", "account_id", "table_name", "received_at"
    )
    jobs_df = (
        valid_df.distinct()
        .groupBy("account_id", F.expr(f"table_name || '{JOB_SUFFIX}' AS job_name"))
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("min(received_at) AS created_at"),
            F.expr("max(received_at) AS last_requested_at"),
        )
    )
    ranked_df = with_preceding_aggregates(
        jobs_df, ["account_id"], ["created_at", "job_name"], sums={"earlier_jobs": "1"}
    )
    return ranked_df.selectExpr(
        *jobs_df.columns,
        "CAST(earlier_jobs + 1 AS INT) AS job_no",
        f"earlier_jobs >= {quota} AS over_quota",
    )


def _build_counter_records(invocations: int, errors: int) -> list[dict]:
    common_fields = {
        "metric_namespace": run_log.LAUNCHER_NAMESPACE,
        "received_at": run_log.utc_now(),
        "unit": "Count",
    }
    counts = {
        run_log.INVOCATION_METRIC: invocations,
        run_log.LAUNCHER_ERROR_METRIC: errors,
    }
    return [
        {
            "counter_id": run_log.new_id(),
            "metric_name": name,
            "metric_value": count,
            **common_fields,
        }
        for name, count in counts.items()
    ]
