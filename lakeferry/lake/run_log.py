"""Log of every attempt to modify the lake, exposed as the DataFrames that the reports consume."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakeferry.functions.frames import create_empty_df
from lakeferry.functions.passwords import mask_passwords
from lakeferry.storage.files import FileSystemClient, literal_path

# Metric namespaces and names for the invocation and error counts of the job and the launcher.
JOB_NAMESPACE = "Job-ETL"
LAUNCHER_NAMESPACE = "Launcher-ETL"
INVOCATION_METRIC = "Invocation count"
JOB_ERROR_METRIC = "Invocation errors"
LAUNCHER_ERROR_METRIC = "Error"

RUN_COLUMNS = """
    run_id bigint, request_id bigint, previous_run_id bigint, attempt int, table_name string,
    started_at timestamp_ntz, ended_at timestamp_ntz, state string, error_text string,
    source_columns array<struct<name: string, data_type: string>>"""


def utc_now() -> str:
    return (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )


def new_id() -> int:
    """Generate a random ID without coordination. Using 62 bits leaves room to derive two counter IDs from it."""
    return secrets.randbits(62)


def read_json_records(
    spark: SparkSession,
    files: FileSystemClient,
    folder: str,
    schema_ddl: str,
    since: date | None = None,
) -> DataFrame:
    """Recursively read the JSON records in a directory. Return an empty DataFrame if it does not exist.

    :param since: read only the date-named subdirectories for this date or later.
    """
    if since is None:
        paths = [folder] if files.exists(folder) else []
    else:
        paths = [
            f"{folder}/{day}" for day in files.names(folder) if day >= since.isoformat()
        ]
    if not paths:
        return create_empty_df(spark, StructType.fromDDL(schema_ddl))
    return spark.read.json(
        list(map(literal_path, paths)), schema_ddl, recursiveFileLookup=True
    )


@dataclass
class Run:
    """A single run attempt. It ends as SUCCEEDED, FAILED or STOPPED, or stays RUNNING if the application crashes."""

    table_name: str | None
    request_id: int | None = None
    attempt: int = 0
    previous_run_id: int | None = None
    run_id: int = field(default_factory=new_id)
    started_at: str = field(default_factory=utc_now)
    ended_at: str | None = None
    state: str = "RUNNING"
    error_text: str | None = None
    source_columns: list[dict[str, str]] | None = None

    def saw(self, schema: StructType) -> None:
        self.source_columns = [
            {"name": f.name, "data_type": f.dataType.simpleString()} for f in schema
        ]

    def end(self, error: BaseException | None = None) -> None:
        self.ended_at = utc_now()
        if error is None:
            self.state = "SUCCEEDED"
        else:
            self.state = "FAILED" if isinstance(error, Exception) else "STOPPED"
            self.error_text = mask_passwords(f"{type(error).__name__}: {error}")


class RunLog:
    """Writes one small JSON file when a run starts and another when it ends, in one directory per UTC day.

    The files are written without a Spark job, so failures are recorded even when all executors are lost.
    """

    def __init__(self, spark: SparkSession, files: FileSystemClient, folder: str):
        self._spark = spark
        self._files = files
        self._folder = folder

    @contextmanager
    def recording(self, run: Run) -> Iterator[Run]:
        self._write(run)
        try:
            yield run
        except BaseException as error:
            run.end(error)
            raise
        else:
            run.end()
        finally:
            self._write(run)

    @contextmanager
    def recording_refusal(
        self, table: object, request_id: int | None = None
    ) -> Iterator[None]:
        """Record a failed run if the wrapped setup code raises."""
        try:
            yield
        except Exception as error:
            run = Run(None if table is None else mask_passwords(str(table)), request_id)
            run.end(error)
            self._write(run)
            raise

    def runs(self, since: date | None = None) -> DataFrame:
        """Return the latest record for each run, skipping runs that started before the UTC date ``since``."""
        records_df = read_json_records(
            self._spark, self._files, self._folder, RUN_COLUMNS, since
        )
        latest_record = expr("max_by(struct(*), ended_at IS NOT NULL) AS run")
        return records_df.groupBy("run_id").agg(latest_record).select("run.*")

    def counters(self, since: date | None = None) -> DataFrame:
        """Return one invocation metric row per run and one error metric row per failed run."""
        metrics_df = self.runs(since).selectExpr(
            "table_name",
            f"""inline(array(
                struct(2 * run_id AS counter_id, '{INVOCATION_METRIC}' AS metric_name, started_at AS at),
                struct(2 * run_id + 1 AS counter_id, '{JOB_ERROR_METRIC}' AS metric_name,
                       IF(state = 'FAILED', ended_at, NULL) AS at)))""",
        )
        return metrics_df.filter("at IS NOT NULL").selectExpr(
            "counter_id",
            f"'{JOB_NAMESPACE}' AS metric_namespace",
            "metric_name",
            "table_name",
            "at AS emitted_at",
            "at AS received_at",
            "1 AS metric_value",
            "'Count' AS unit",
        )

    def _write(self, run: Run) -> None:
        day = run.started_at.partition("T")[0]
        self._files.write_json(
            f"{self._folder}/{day}/{run.run_id}-{run.state.lower()}.json", asdict(run)
        )
