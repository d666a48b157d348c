"""Run batches of unload requests, sequentially within each table and in parallel across tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from datetime import date
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeferry.errors import DestinationExists, LakeError, RequestRejected
from lakeferry.functions.frames import iter_pages, create_report_df, union_all
from lakeferry.lake.layout import FORMATS
from lakeferry.lake.tables import Lake
from lakeferry.operators.selection import get_session_date
from lakeferry.operators.unload import unload
from lakeferry.sources import Source

MAX_PARALLEL_TABLES = 4
REQUESTS_PER_PAGE = 10_000
REQUEST_COLUMNS = (
    "table_name",
    "snapshot_yn",
    "file_format",
    "write_mode",
    "day_partition_key",
    "day_partition_value",
)
REPORT_SCHEMA = "step_no bigint, table_name string, file_format string, outcome string, rows_after bigint, error_text string"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class BatchStep:
    """A single request in a batch. Fields set to None use their defaults."""

    number: int
    table: str | None
    flag: str | None = None
    file_format: str | None = None
    mode: str | None = None
    key: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class StepResult:
    outcome: str
    rows_after: int | None = None
    error_text: str | None = None


def run_requests(
    source: Source,
    root: str | Lake,
    requests_df: DataFrame,
    *,
    order_by: str = "step_no",
    today: date | None = None,
    strict: bool = True,
    parallel_tables: int = MAX_PARALLEL_TABLES,
    per_page: int = REQUESTS_PER_PAGE,
) -> DataFrame:
    """Call ``run_steps`` on a DataFrame of requests, such as a nightly batch.

    Each request runs as its own Spark job, so the requests are collected to the driver one page at a time;
    the data they unload is never collected.

    :param order_by: the integer column that identifies the requests and defines their order.
    """
    settings = {
        "today": today or get_session_date(source.spark),
        "strict": strict,
        "parallel_tables": parallel_tables,
    }
    pages = iter_pages(
        requests_df.select(order_by, *REQUEST_COLUMNS), order_by, per_page
    )
    reports = [
        run_steps(source, root, [BatchStep(*row) for row in page], **settings)
        for page in pages
    ]
    return union_all(reports or [create_report_df(source.spark, [], REPORT_SCHEMA)])


def unload_schema(
    source: Source,
    root: str | Lake,
    tables: Sequence[str],
    formats: Sequence[str] = FORMATS,
    *,
    parallel_tables: int = MAX_PARALLEL_TABLES,
) -> DataFrame:
    """Run a full refresh of each table in each format, and return the same report as ``run_steps``."""
    pairs = [(table, file_format) for table in tables for file_format in formats]
    steps = [
        BatchStep(number, table, file_format=file_format, mode="overwrite")
        for number, (table, file_format) in enumerate(pairs, start=1)
    ]
    return run_steps(source, root, steps, parallel_tables=parallel_tables)


def run_steps(
    source: Source,
    root: str | Lake,
    steps: Iterable[BatchStep],
    *,
    today: date | None = None,
    strict: bool = True,
    parallel_tables: int = MAX_PARALLEL_TABLES,
) -> DataFrame:
    """Run the steps, continuing past rejections and failures, and return a report with one row per step.

    Steps on different tables are independent, so the result is the same as running them all sequentially.
    ``outcome`` is ``written``, ``skipped`` (mode ``ignore``), ``rejected`` or ``failed``. ``rows_after``
    is the destination's row count after the step; it is null if the step never reached a destination.
    """
    spark = source.spark
    lake = Lake.at(spark, root)
    today = today or get_session_date(spark)

    def run_and_report(step: BatchStep) -> tuple:
        result = run_step(source, lake, step, today=today, strict=strict)
        return step.number, step.table, step.file_format, *astuple(result)

    sorted_steps = sorted(steps, key=lambda step: step.number)
    rows = run_grouped_by_table(
        spark, sorted_steps, lambda step: step.table, run_and_report, parallel_tables
    )
    return create_report_df(spark, sorted(rows, key=lambda row: row[0]), REPORT_SCHEMA)


def run_grouped_by_table(
    spark: SparkSession,
    items: Iterable[Item],
    get_table_name: Callable[[Item], str | None],
    run_item: Callable[[Item], Result],
    parallel_tables: int,
) -> list[Result]:
    """Run each table's items sequentially, processing up to ``parallel_tables`` tables concurrently."""
    items_by_table: dict[str | None, list[Item]] = defaultdict(list)
    for item in items:
        items_by_table[get_table_name(item)].append(item)

    def run_queue(queue: list[Item]) -> list[Result]:
        return [run_item(item) for item in queue]

    with ThreadPoolExecutor(parallel_tables) as pool:
        futures = [
            pool.submit(with_job_context(spark, run_queue), queue)
            for queue in items_by_table.values()
        ]
    return [result for future in futures for result in future.result()]


def run_step(
    source: Source, lake: Lake, step: BatchStep, **settings: Any
) -> StepResult:
    """Run one request and return its outcome instead of raising. ``settings`` are forwarded to ``unload``."""
    try:
        result = unload(
            source,
            step.table,
            lake,
            flag=step.flag,
            file_format=step.file_format,
            mode=step.mode,
            key=step.key,
            value=step.value,
            request_id=step.number,
            **settings,
        )
    except RequestRejected as error:
        return StepResult("rejected", None, str(error))
    except DestinationExists as error:
        return StepResult("failed", _count(lake, step, error.destination), str(error))
    except LakeError as error:
        return StepResult("failed", None, str(error))
    return StepResult(
        "written" if result.written else "skipped",
        _count(lake, step, result.destination),
    )


def _count(lake: Lake, step: BatchStep, destination: str) -> int | None:
    table = lake.table(step.table, step.file_format)
    schema = table.schema()
    return None if schema is None else table.read_folder(destination, schema).count()


def with_job_context(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` so its thread inherits the caller's job group and tags, letting cancellation reach its jobs."""
    decorator = inheritable_thread_target(spark)
    return decorator(func) if callable(decorator) else func
