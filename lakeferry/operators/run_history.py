"""Reports on the run log. Table names are matched exactly, and runs are ordered by start time, then run ID.

The log may be heavily skewed towards one table, so no report uses a window over all of a table's runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.passwords import mask_passwords_sql
from lakeferry.functions.skew import with_preceding_aggregates

RUN_ORDER = ("started_at", "run_id")

# A run and its automatic retry count as two failures; a third shows that retrying did not help.
MIN_STREAK_LENGTH = 3

# Regex replacements for details that vary between failures with the same cause: stack frames, URLs and numbers.
ERROR_NORMALIZATION_RULES = {
    r"\r?\n[ \t]+at [^\r\n]*": "",
    r"jdbc:[^ \t\r\n]*": "<url>",
    r"[0-9]+": "#",
}


def daily_metrics(runs: DataFrame) -> DataFrame:
    """Count invocations and errors per table and UTC start date. Each retry counts as a separate run."""
    return runs.groupBy("table_name", expr("CAST(started_at AS DATE) AS run_day")).agg(
        expr("count(*) AS invocations"), expr("count_if(state = 'FAILED') AS errors")
    )


def failure_streaks(runs: DataFrame, min_runs: int = MIN_STREAK_LENGTH) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive failures per table, with the recovery time, if any.

    Runs that neither succeeded nor failed are ignored. Grouping by the number of preceding successes
    (gaps and islands) puts a streak's failures in the same group as the success that ends it.
    """
    completed_runs_df = runs.filter("state IN ('SUCCEEDED', 'FAILED')").selectExpr(
        "table_name", *RUN_ORDER, "state = 'FAILED' AS failed"
    )
    cumulative_df = with_preceding_aggregates(
        completed_runs_df,
        ["table_name"],
        RUN_ORDER,
        sums={"successes_before": "IF(failed, 0, 1)"},
    )
    failure_sql = "IF(failed, struct(started_at, run_id), NULL)"
    streaks_df = cumulative_df.groupBy("table_name", "successes_before").agg(
        expr("count_if(failed) AS failed_runs"),
        expr(f"min({failure_sql}) AS first"),
        expr(f"max({failure_sql}) AS last"),
        expr("min(IF(failed, NULL, started_at)) AS recovered_at"),
    )
    return streaks_df.filter(f"failed_runs >= {min_runs}").selectExpr(
        "first.run_id AS first_run_id",
        "last.run_id AS last_run_id",
        "table_name",
        "failed_runs",
        "first.started_at AS first_failed_at",
        "last.started_at AS last_failed_at",
        "recovered_at",
    )


def failure_causes(runs: DataFrame) -> DataFrame:
    """Group failed runs by ``cause``, the normalized error text with passwords masked.

    ``cured_by_rerun`` counts failures that were later rerun successfully. A high share means retries
    are effective; a low share means the cause needs manual investigation.
    """
    cause_sql = mask_passwords_sql("error_text")
    for pattern, replacement in ERROR_NORMALIZATION_RULES.items():
        cause_sql = f"regexp_replace({cause_sql}, r'{pattern}', '{replacement}')"
    failures_df = runs.filter("state = 'FAILED'").selectExpr(
        "run_id", "table_name", "started_at", f"{cause_sql} AS cause"
    )
    recovered_df = (
        runs.filter("state = 'SUCCEEDED'")
        .selectExpr("previous_run_id AS run_id", "true AS cured")
        .distinct()
    )
    return (
        failures_df.join(recovered_df, "run_id", "left")
        .groupBy("cause")
        .agg(
            expr("count(*) AS failed_runs"),
            expr("count(cured) AS cured_by_rerun"),
            expr("count(DISTINCT table_name) AS failing_tables"),
            expr("min(started_at) AS first_seen_at"),
            expr("max(started_at) AS last_seen_at"),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs of the same table, counted in ``active_runs``, were still active.

    Uses a sweep line instead of a self-join: each start counts +1 and each end -1 along the table's timeline, with
    ends ordered first on ties. A run with no end time, or one that ends before it starts, is never active.
    """
    intervals_df = runs.selectExpr(
        "table_name",
        "run_id",
        "started_at",
        "IF(ended_at > started_at, ended_at, NULL) AS until",
    )
    events_df = intervals_df.selectExpr(
        "*", "explode(IF(until IS NULL, array(true), array(true, false))) AS is_start"
    )
    timeline_df = events_df.selectExpr(
        "table_name",
        "IF(is_start, started_at, until) AS at",
        "is_start",
        "run_id",
        "until",
    )
    concurrency_df = with_preceding_aggregates(
        timeline_df,
        ["table_name"],
        ["at", "is_start", "run_id"],
        sums={
            "active_runs": "CASE WHEN until IS NULL THEN 0 WHEN is_start THEN 1 ELSE -1 END"
        },
        maxima={"busy_until": "until"},
    )
    return concurrency_df.filter("is_start AND active_runs > 0").selectExpr(
        "run_id", "table_name", "at AS started_at", "active_runs", "busy_until"
    )


def schema_drift(runs: DataFrame) -> DataFrame:
    """Report columns ``added``, ``dropped``, ``retyped`` or ``moved`` since a table's previous successful run.

    Positions are 1-based. Unnamed columns still occupy a position, and duplicate names use the first
    occurrence. Runs are sorted with only a hash of their column list, and only the few lists that
    differ between consecutive runs are exploded.
    """
    successful_runs_df = runs.filter(
        "state = 'SUCCEEDED' AND source_columns IS NOT NULL"
    )
    digests_df = successful_runs_df.selectExpr(
        "table_name", *RUN_ORDER, "unhex(md5(to_json(source_columns))) AS digest"
    )
    run_pairs_df = with_preceding_aggregates(
        digests_df,
        ["table_name"],
        RUN_ORDER,
        maxima={"earlier": "struct(started_at, run_id, digest)"},
    )
    versions_df = run_pairs_df.filter("earlier.digest <> digest").selectExpr(
        "run_id",
        "table_name",
        "earlier.run_id AS earlier_run_id",
        "stack(2, false, earlier.run_id, true, run_id) AS (is_new, side_id)",
    )
    schemas_df = versions_df.join(
        successful_runs_df.selectExpr("run_id AS side_id", "source_columns"), "side_id"
    )
    fields_df = schemas_df.selectExpr(
        "* EXCEPT (side_id, source_columns)",
        "posexplode(source_columns) AS (place, entry)",
    )
    field_info_sql = "struct(place + 1 AS position, entry.data_type)"
    comparison_df = (
        fields_df.filter("entry.name IS NOT NULL")
        .groupBy(
            "run_id", expr("entry.name AS column_name"), "table_name", "earlier_run_id"
        )
        .agg(
            expr(f"min(IF(is_new, NULL, {field_info_sql})) AS old"),
            expr(f"min(IF(is_new, {field_info_sql}, NULL)) AS new"),
        )
    )
    return comparison_df.selectExpr(
        "* EXCEPT (old, new)",
        "old.data_type AS old_type",
        "new.data_type AS new_type",
        "old.position AS old_position",
        "new.position AS new_position",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'dropped'
                WHEN NOT old.data_type <=> new.data_type THEN 'retyped'
                WHEN old.position <> new.position THEN 'moved' END AS change_kind""",
    ).filter("change_kind IS NOT NULL")
