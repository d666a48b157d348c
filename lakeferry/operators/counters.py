"""Aggregate the raw counter metrics emitted by the launcher and the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.lake.run_log import (
    INVOCATION_METRIC,
    JOB_ERROR_METRIC,
    LAUNCHER_ERROR_METRIC,
)

ERROR_METRICS = (JOB_ERROR_METRIC, LAUNCHER_ERROR_METRIC)


def select_counter_readings(counters_df: DataFrame) -> DataFrame:
    """Select the invocation and error counters, timestamped by ``emitted_at`` with ``received_at`` as the fallback."""
    return counters_df.filter(
        f"metric_name IN {(INVOCATION_METRIC, *ERROR_METRICS)}"
    ).selectExpr(
        "counter_id",
        "metric_namespace",
        "table_name",
        "coalesce(emitted_at, received_at) AS at",
        f"metric_name IN {ERROR_METRICS} AS is_error",
        "metric_value",
    )


def compute_daily_totals(counters_df: DataFrame) -> DataFrame:
    """Compute invocations, errors and ``error_rate`` per namespace, table and day, deduplicating redeliveries.

    The rate is null when there are no invocations. It can exceed 1, because counters can be lost and
    argument errors have no table name.
    """
    totals_df = (
        select_counter_readings(counters_df)
        .distinct()
        .groupBy(
            "metric_namespace", "table_name", expr("CAST(at AS DATE) AS metric_day")
        )
        .agg(
            expr("sum(IF(is_error, 0, metric_value)) AS invocations"),
            expr("sum(IF(is_error, metric_value, 0)) AS errors"),
        )
    )
    return totals_df.selectExpr("*", "try_divide(errors, invocations) AS error_rate")
