"""Tests that compare approximate results with exact values and evaluate forecasts on held-out runs."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lakeferry.functions.frames import create_report_df
from lakeferry.operators.profiling import profile_partitions
from lakeferry.operators.run_times import forecast_run_times, run_time_percentiles
from lakeferry.plans import profiles, runs
from lakeferry.plans.setting import load
from tests.support import to_multiset, query_duckdb

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "larger_sample_dir", "odd_dir"]
)

DURATIONS_SQL = """
    SELECT run_id, table_name, started_at, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM job_runs WHERE state = 'SUCCEEDED' AND ended_at >= started_at"""


def assert_balanced_bounds(bounds, values):
    values, size = sorted(values), len(values)
    assert [row.bound_no for row in bounds] == list(range(1, 32))
    for bound_no, bound in bounds:
        lower_rank = bisect_left(values, bound)
        upper_rank = bisect_right(values, bound)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (bound_no / 32 + 0.002) * size + 1
            and upper_rank >= (bound_no / 32 - 0.002) * size - 1
        )


@parametrize_datasets
def test_read_ranges_are_balanced(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    article_ids = query_duckdb("SELECT article_id FROM stock_days", data_dir)[
        0
    ].to_pylist()
    assert_balanced_bounds(
        profiles.stock_read_ranges(spark, data_dir).collect(), article_ids
    )


@parametrize_datasets
def test_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT snapshot_day, count(*), count(DISTINCT entry_id), count(DISTINCT article_id)
             FROM stock_days GROUP BY snapshot_day"""
    exact = {row[0]: row[1:] for row in to_multiset(query_duckdb(sql, data_dir))}
    estimated = {
        row[0]: row[1:] for row in profiles.stock_day_profile(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for day, (row_count, *distinct_counts) in exact.items():
        assert estimated[day][0] == row_count
        assert list(estimated[day][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_distinct_counts_of_large_partitions(spark):
    df = spark.range(1_200_000, numPartitions=8).selectExpr(
        "id % 3 AS day", "id DIV 6 AS entry"
    )
    for row in profile_partitions(df, "day", {"entries": "entry"}).collect():
        assert row.entries == pytest.approx(200_000, rel=0.03)


def assert_percentiles(result, durations):
    assert {row.table_name for row in result} == set(durations)
    for row in result:
        sorted_durations = sorted(durations[row.table_name])
        size = len(durations[row.table_name])
        assert (row.run_count, row.max_micros) == (size, sorted_durations[-1])
        for quantile, estimate in (
            (0.5, row.p50_micros),
            (0.9, row.p90_micros),
            (0.99, row.p99_micros),
        ):
            lower_rank = math.floor((quantile - 0.01) * size)
            upper_rank = math.ceil((quantile + 0.01) * size)
            assert estimate in sorted_durations[max(lower_rank, 1) - 1 : upper_rank]


@parametrize_datasets
def test_run_time_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    for run in query_duckdb(DURATIONS_SQL, data_dir).to_pylist():
        durations[run["table_name"]].append(run["micros"])
    assert_percentiles(runs.run_time_percentiles(spark, data_dir).collect(), durations)


def test_run_time_percentiles_with_large_run_history(spark):
    runs_df = spark.range(300_000, numPartitions=8).selectExpr(
        "'a.b' AS table_name",
        "'SUCCEEDED' AS state",
        "TIMESTAMP_NTZ '2025-03-01' AS started_at",
        "timestampadd(MICROSECOND, id * id, started_at) AS ended_at",
    )
    assert_percentiles(
        run_time_percentiles(runs_df).collect(),
        {"a.b": [n * n for n in range(300_000)]},
    )


@pytest.mark.parametrize(
    "tables, most", [("sample_dir", 1.0), ("larger_sample_dir", 0.9), ("odd_dir", 1.05)]
)
def test_forecast_error_against_per_table_median_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    history = defaultdict(list)
    held_out = {}
    for run in query_duckdb(
        f"{DURATIONS_SQL} AND ended_at > started_at", data_dir
    ).to_pylist():
        if run["started_at"] < runs.FORECAST_CUTOFF:
            history[run["table_name"]].append(run["micros"] / 1e6)
        else:
            held_out[run["run_id"]] = run["micros"] / 1e6
    all_durations = [seconds for durations in history.values() for seconds in durations]

    forecast = runs.run_time_forecast(spark, data_dir).collect()
    assert {row.run_id: row.actual_seconds for row in forecast} == held_out and len(
        forecast
    ) == len(held_out)
    error = sum(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in forecast
    )
    medians = [
        statistics.median(history.get(row.table_name, all_durations))
        for row in forecast
    ]
    assert error <= most * sum(
        abs(math.log(median / row.actual_seconds))
        for median, row in zip(medians, forecast)
    )


def test_forecast_has_no_target_leakage(spark, sample_dir):
    runs_df = load(spark, sample_dir, "job_runs")
    requests_df = load(spark, sample_dir, "unload_requests")
    shifted_end_sql = "IF(started_at >= '2025-03-20' AND ended_at > started_at, ended_at + INTERVAL 9 HOURS, ended_at)"
    forecasts = [
        forecast_run_times(df, requests_df, runs.FORECAST_CUTOFF).select(
            "run_id", "predicted_seconds"
        )
        for df in (
            runs_df,
            runs_df.selectExpr("* EXCEPT (ended_at)", f"{shifted_end_sql} AS ended_at"),
        )
    ]
    assert to_multiset(forecasts[0]) == to_multiset(forecasts[1])


def test_forecast_with_one_or_no_training_runs(spark, empty_dir):
    start = datetime(2025, 3, 3)
    requests_df = load(spark, empty_dir, "unload_requests")
    rows = [
        (
            n,
            None,
            0,
            table,
            start + timedelta(days),
            start + timedelta(days, 60),
            "SUCCEEDED",
        )
        for n, (table, days) in enumerate([("a.b", 0), ("a.b", 30), ("a.new", 99999)])
    ]
    base_schema = "run_id bigint, request_id bigint, attempt int, table_name string, started_at timestamp_ntz"
    runs_df = create_report_df(
        spark, rows, f"{base_schema}, ended_at timestamp_ntz, state string"
    )
    for cutoff, expected in (
        (datetime(2025, 3, 20), [60.0] * 2),
        (datetime(2025, 1, 1), [None] * 3),
    ):
        forecast = forecast_run_times(runs_df, requests_df, cutoff).collect()
        assert [row.predicted_seconds for row in forecast] == pytest.approx(expected)


def test_empty_input_returns_no_estimates(spark, empty_dir):
    plans = (
        profiles.stock_read_ranges,
        profiles.stock_day_profile,
        runs.run_time_percentiles,
        runs.run_time_forecast,
    )
    for plan in plans:
        assert plan(spark, empty_dir).isEmpty()
