"""Unload duration statistics: percentiles for setting timeouts and forecasts for scheduling."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.skew import skew_aware_join
from lakeferry.functions.times import micros_between, seconds_between
from lakeferry.operators.requests import FILE_FORMAT_SQL, IS_PARTITION_SQL
from lakeferry.storage.shared import checkpoint_dataframe

PERCENTILES = (50, 90, 99)

# Size of each table's KLL quantile sketch: exact up to this many runs, with about 0.2% rank error beyond that.
SKETCH_SIZE = 2000

# Features that can affect any table's run time. ``age`` is in units of 30 days and captures growth over time.
FEATURES = {
    "age": "least(greatest(datediff(CAST(started_at AS DATE), {origin}), -365), 30) / 30",
    "weekend": "weekday(started_at) >= 5",
    "monday": "weekday(started_at) = 0",
    "retry": "attempt > 0",
    "one_partition": "is_partition",
    "as_csv": "file_format = 'csv'",
    "as_orc": "file_format = 'orc'",
}

# Shrinks each coefficient towards zero with the weight of this many runs, to avoid overfitting small samples.
RIDGE_PENALTY = 2.0

# Forecasts are clamped between about a microsecond and a few thousand years.
LOG_SECONDS_RANGE = (-14, 25)


def run_time_percentiles(runs: DataFrame) -> DataFrame:
    """Return the count, maximum duration and approximate p50, p90 and p99 of each table's successful runs.

    Each estimate is the duration of an actual run, in microseconds. Merging sketches avoids sorting
    the runs, so a table with many runs costs no more to shuffle than any other.
    """
    durations_df = runs.filter(
        "state = 'SUCCEEDED' AND ended_at >= started_at"
    ).selectExpr("table_name", f"{micros_between('started_at', 'ended_at')} AS micros")
    table_stats_df = durations_df.groupBy("table_name").agg(
        expr("count(*) AS run_count"),
        expr("max(micros) AS max_micros"),
        expr(f"kll_sketch_agg_bigint(micros, {SKETCH_SIZE}) AS sketch"),
    )
    return table_stats_df.selectExpr(
        "* EXCEPT (sketch)",
        *[
            f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_micros"
            for p in PERCENTILES
        ],
    )


@dataclass(frozen=True)
class RunTimeModel:
    """A linear model of log(seconds) with per-table intercepts (``levels``) and shared coefficients (``effects``)."""

    effects: dict[str, float]
    levels: DataFrame
    default_level: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> RunTimeModel:
        """Fit the model on ``build_run_features`` rows that have ``actual_seconds``, using only aggregations.

        Coefficients are fitted by least squares on within-table differences, so that table size cannot
        confound them. Each intercept is then a median, which is robust to hung runs. If the coefficients
        explain no more than chance would (by the Bayesian information criterion), they are dropped and
        the model falls back to each table's median.
        """
        train_df = train_df.selectExpr("*", "ln(actual_seconds) AS target")
        effects = _fit_shared_effects(train_df)
        train_df = train_df.selectExpr(
            "run_id",
            "table_name",
            "target",
            f"target - ({_effect_sql(effects)}) AS rest",
        )
        medians = [
            expr(f"{_approx_median_sql(column)} AS {column}_level")
            for column in ("target", "rest")
        ]
        intercepts_df = checkpoint_dataframe(
            train_df.groupBy("table_name").agg(*medians)
        )
        stats = (
            skew_aware_join(train_df, intercepts_df, ["table_name"], spread_by="run_id")
            .agg(
                expr("count(*) AS runs"),
                expr("sum(abs(target - target_level)) AS target_error"),
                expr("sum(abs(rest - rest_level)) AS rest_error"),
                *medians,
            )
            .collect()[0]
        )
        run_count = stats.runs
        use_effects = (
            run_count > 0
            and stats.rest_error * run_count ** (len(effects) / (2 * run_count))
            < stats.target_error
        )
        intercept_column = "rest_level" if use_effects else "target_level"
        return cls(
            effects if use_effects else {},
            intercepts_df.selectExpr("table_name", f"{intercept_column} AS level"),
            stats[intercept_column],
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is null if there was no training data. Unseen tables use the global intercept."""
        if self.default_level is None:
            return features_df.selectExpr(
                "*", "CAST(NULL AS DOUBLE) AS predicted_seconds"
            )
        low, high = LOG_SECONDS_RANGE
        log_seconds_sql = (
            f"coalesce(level, {self.default_level!r}D) + {_effect_sql(self.effects)}"
        )
        return skew_aware_join(
            features_df, self.levels, ["table_name"], spread_by="run_id"
        ).selectExpr(
            *features_df.columns,
            f"exp(least(greatest({log_seconds_sql}, {low}), {high})) AS predicted_seconds",
        )


def build_run_features(
    runs: DataFrame, requests: DataFrame, reference_time: datetime
) -> DataFrame:
    """Return each run's features and ``actual_seconds``. All features are known when the run starts."""
    request_options_df = requests.selectExpr(
        "request_id",
        f"{IS_PARTITION_SQL} AS is_partition",
        f"lower({FILE_FORMAT_SQL}) AS file_format",
    ).distinct()
    run_details_df = runs.select(
        "run_id", "request_id", "table_name", "attempt", "started_at", "ended_at"
    )
    reference_date_sql = f"DATE '{reference_time.date().isoformat()}'"
    return skew_aware_join(
        run_details_df, request_options_df, ["request_id"], spread_by="run_id"
    ).selectExpr(
        "run_id",
        "table_name",
        "started_at",
        f"{seconds_between('started_at', 'ended_at')} AS actual_seconds",
        *[
            f"coalesce(CAST({template.format(origin=reference_date_sql)} AS DOUBLE), 0) AS {name}"
            for name, template in FEATURES.items()
        ],
    )


def forecast_run_times(
    runs: DataFrame, requests: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on successful runs that started before ``cutoff`` (UTC) and predict durations for those from then on."""
    successful_runs_df = runs.filter("state = 'SUCCEEDED' AND ended_at > started_at")
    features_df = checkpoint_dataframe(
        build_run_features(successful_runs_df, requests, cutoff)
    )
    is_training_sql = f"started_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    predictions_df = RunTimeModel.fit(features_df.filter(is_training_sql)).predict(
        features_df.filter(f"NOT {is_training_sql}")
    )
    return predictions_df.select(
        "run_id", "table_name", "actual_seconds", "predicted_seconds"
    )


def _fit_shared_effects(train_df: DataFrame) -> dict[str, float]:
    """Solve the ridge regression from the within-table scatter matrix, collecting only that small matrix to the driver."""
    columns = [*FEATURES, "target"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    products_sql = ", ".join(
        f"sum({columns[i]} * {columns[j]}) - sum({columns[i]}) * sum({columns[j]}) / count(*)"
        for i, j in index_pairs
    )
    products_df = train_df.groupBy("table_name").agg(
        expr(f"array({products_sql}) AS products")
    )
    totals_sql = ", ".join(
        f"coalesce(sum(products[{index}]), 0)" for index in range(len(index_pairs))
    )
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(
        index_pairs, products_df.selectExpr(f"array({totals_sql})").collect()[0][0]
    ):
        scatter[i, j] = scatter[j, i] = total
    effects = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), scatter[:-1, -1]
    )
    return {name: round(float(effect), 9) for name, effect in zip(FEATURES, effects)}


def _effect_sql(effects: dict[str, float]) -> str:
    return (
        " + ".join(f"({effect!r}D) * {name}" for name, effect in effects.items()) or "0"
    )


def _approx_median_sql(column: str) -> str:
    """Build SQL that averages the approximate lower and upper medians, using mergeable sketches."""
    return f"(approx_percentile({column}, 0.5) - approx_percentile(-{column}, 0.5)) / 2"
