"""Incrementally aggregate a stream of counters into hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeferry.functions.times import hour_start
from lakeferry.operators.counters import select_counter_readings
from lakeferry.storage.records import StateTable
from lakeferry.streaming.base import Trigger, deduplicate_stream, start

MEASURES = ("invocations", "errors", "failing_tables")
TOTALS_SCHEMA = "metric_namespace string, hour_start timestamp_ntz, " + ", ".join(
    f"{m} bigint" for m in MEASURES
)

# Equivalent DuckDB batch query over the full counters table. Tests compare the streaming totals against it.
HOURLY_TOTALS_SQL = """
    SELECT metric_namespace, date_trunc('hour', coalesce(emitted_at, received_at)) AS hour_start,
           CAST(coalesce(sum(metric_value) FILTER (metric_name = 'Invocation count'), 0) AS BIGINT) AS invocations,
           CAST(coalesce(sum(metric_value) FILTER (metric_name <> 'Invocation count'), 0) AS BIGINT) AS errors,
           count(DISTINCT table_name) FILTER (metric_name <> 'Invocation count') AS failing_tables
    FROM (SELECT DISTINCT * FROM run_counters)
    WHERE metric_name IN ('Invocation count', 'Invocation errors', 'Error') GROUP BY ALL"""


class HourlyTotals:
    """A persisted table of invocations, errors and distinct failing tables per namespace and hour.

    Each counter is counted once, and late data is never dropped. The cost of a micro-batch scales with
    its size and the number of stored hours, not with the number of counters already processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StateTable(
            spark, f"{folder}/totals", StructType.fromDDL(TOTALS_SCHEMA)
        )
        self._checkpoint = f"{folder}/_checkpoint"

    def start(
        self, counters_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        return start(
            deduplicate_stream(_counters_to_facts(counters_df)),
            self._handle,
            self._checkpoint,
            trigger,
        )

    def totals(self) -> DataFrame:
        return self._table.read()

    def _handle(self, facts_df: DataFrame, batch_id: int) -> None:
        def merge_totals(existing_df: DataFrame) -> DataFrame:
            combined_df = facts_df.select(
                "metric_namespace", "hour_start", *MEASURES
            ).unionByName(existing_df)
            sum_exprs = [expr(f"sum({measure}) AS {measure}") for measure in MEASURES]
            return combined_df.groupBy("metric_namespace", "hour_start").agg(*sum_exprs)

        if not self._table.update(merge_totals, sequence=batch_id):
            # The batch must be evaluated for the state store to commit, even if a replay has nothing to write.
            facts_df.write.format("noop").mode("append").save()


def _counters_to_facts(counters_df: DataFrame) -> DataFrame:
    """Emit one fact row per counter, plus a second row for each error that marks its table as failing in that hour.

    After deduplication, the distinct table count is a plain sum like the other measures, which avoids
    storing a set of tables for each hour.
    """
    is_counter_flags = (
        "IF(is_error AND table_name IS NOT NULL, array(true, false), array(true))"
    )
    return (
        select_counter_readings(counters_df)
        .selectExpr("*", f"explode({is_counter_flags}) AS is_counter")
        .selectExpr(
            "metric_namespace",
            f"{hour_start('at')} AS hour_start",
            "IF(is_counter, counter_id, NULL) AS counter_id",
            "IF(is_counter, NULL, table_name) AS failing_table",
            "IF(is_counter AND NOT is_error, metric_value, 0L) AS invocations",
            "IF(is_counter AND is_error, metric_value, 0L) AS errors",
            "IF(is_counter, 0L, 1L) AS failing_tables",
        )
    )
