"""Tests for request batches, compared with an in-memory reference model of the lake."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry import Lake, run_requests
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.batch import REQUEST_COLUMNS, BatchStep, run_steps
from lakeferry.operators.run_history import find_overlapping_runs
from lakeferry.plans.unloads import NIGHTLY_TABLES, run_nightly_batch
from lakeferry.sources import FrameSource
from tests.support import TABLE, FlakySource, stock


def count_matching_rows(table: pa.Table, key: str, value: str) -> int | None:
    """Count rows where column ``key`` equals ``value``, or return None if the request should be rejected."""
    if key not in table.column_names:
        return None
    values = table[key].to_pylist()
    dtype = table.schema.field(key).type
    if dtype == pa.string():
        return values.count(value) if value else None
    if dtype == pa.date32() and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        try:
            return values.count(date.fromisoformat(value))
        except ValueError:
            return None
    return None


def simulate_nightly_batch(data_dir: str) -> list[tuple]:
    requests = (
        pq.read_table(f"{data_dir}/nightly_requests.parquet")
        .sort_by("step_no")
        .to_pylist()
    )
    return simulate_requests(
        data_dir, [(*request.values(), "2025-04-01") for request in requests]
    )


def simulate_requests(data_dir: str, requests: list[tuple]) -> list[tuple]:
    """Return the expected (step, outcome, row count) after each request.

    The last element of each request tuple is the request date.
    """
    tables = {
        f"supply.{name}": pq.read_table(f"{data_dir}/{name}.parquet")
        for name in NIGHTLY_TABLES
    }
    lake, report = {}, []
    for *request, request_date in requests:
        defaults = (None, None, "n", "parquet", "append", "snapshot_day", request_date)
        step, name, *options, key, value = (
            d if v is None else v for v, d in zip(request, defaults)
        )
        snapshot_flag, file_format, mode = (option.lower() for option in options)
        is_valid = (
            name in tables
            and snapshot_flag in ("y", "n")
            and file_format in ("csv", "orc", "parquet")
        )
        is_valid = is_valid and mode in (
            "append",
            "overwrite",
            "ignore",
            "error",
            "errorifexists",
            "default",
        )
        row_count = (
            (
                count_matching_rows(tables[name], key, value)
                if snapshot_flag == "y"
                else len(tables[name])
            )
            if is_valid
            else None
        )
        partition_counts = lake.setdefault((name, file_format), {})
        partition = (key, value) if snapshot_flag == "y" else (None, None)
        if row_count is not None and snapshot_flag == "n" and mode == "overwrite":
            partition_counts.clear()
        if row_count is None or any(
            existing_key != partition[0] for existing_key, _ in partition_counts
        ):
            report.append((step, "rejected", None))
        elif partition in partition_counts and mode not in ("append", "overwrite"):
            report.append(
                (
                    step,
                    "skipped" if mode == "ignore" else "failed",
                    partition_counts[partition],
                )
            )
        else:
            partition_counts[partition] = row_count + (
                partition_counts.get(partition, 0) if mode == "append" else 0
            )
            report.append((step, "written", partition_counts[partition]))
    return report


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_outcomes_and_run_log_match_reference_model(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    root = str(tmp_path / "lake")
    expected = simulate_nightly_batch(data_dir)
    assert [
        tuple(row) for row in run_nightly_batch(spark, data_dir, root).collect()
    ] == expected

    runs_df = Lake(spark, root).run_log.runs()
    logged_runs = sorted(
        (run.request_id, run.state == "FAILED") for run in runs_df.collect()
    )
    assert logged_runs == [
        (step, outcome in ("rejected", "failed")) for step, outcome, _ in expected
    ]
    assert find_overlapping_runs(runs_df).isEmpty()


def test_batch_continues_after_step_exhausts_retries(spark, lake):
    report = run_steps(
        FlakySource(stock(spark), failures=2),
        lake,
        [BatchStep(2, TABLE), BatchStep(1, TABLE)],
    ).collect()
    assert [(row.outcome, row.rows_after) for row in report] == [
        ("failed", None),
        ("written", 7),
    ]
    assert "broke off" in report[0].error_text


def test_pagination_does_not_change_report(spark, lake):
    steps = [
        (n, TABLE, "n", None, mode, None, None)
        for n, mode in zip((5, 1, 3, 2, 2), ("append", "error") * 3)
    ]
    requests_df = create_report_df(
        spark,
        steps,
        "step_no bigint, " + ", ".join(f"{name} string" for name in REQUEST_COLUMNS),
    )
    report = run_requests(
        FrameSource(stock(spark)), lake, requests_df, per_page=2
    ).collect()
    assert [row.step_no for row in report] == [1, 2, 2, 3, 5] and [
        row.rows_after for row in report[3:]
    ] == [21, 28]


def test_empty_batch_returns_empty_report(spark, empty_dir):
    assert run_nightly_batch(spark, empty_dir).isEmpty()
