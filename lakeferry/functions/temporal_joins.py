"""As-of and interval joins, implemented as equi-joins on time bins so Spark does not compare all row pairs per key.

Time columns must be dates, timestamps (with or without a time zone) or integers, with the same type on both sides. A
bin is the time in days, microseconds or integer units with its low bits dropped. Null keys and null times never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.functions.skew import broadcast_or_skew_join, with_preceding_aggregates
from lakeferry.functions.times import epoch_micros
from lakeferry.storage.shared import checkpoint_dataframe

VERSIONS_PER_BIN = 16
# In an interval join, bin width grows by a factor of 2**3 from one level to the next.
LEVEL_BITS = 3

_ORDINAL_SQL_BY_TYPE = {
    DateType: "unix_date({})",
    TimestampType: "unix_micros({})",
    TimestampNTZType: epoch_micros("{}"),
}


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    valid_from_col: str,
    *,
    strict: bool = False,
    max_age: int | None = None,
    versions_per_bin: int = VERSIONS_PER_BIN,
) -> DataFrame:
    """Left-join each row of ``df`` to the latest version of its key in ``history_df`` as of ``time_col``.

    Each input row appears exactly once, with nulls in the added columns if no version matches.

    The bin width is chosen so that no bin has more than ``versions_per_bin`` versions of a key. The latest earlier
    version, however old, is forward-filled into each bin that ``df`` references, so each row needs a single lookup by
    key and bin. Neither the forward fill nor the lookup sends a hot key to a single task.

    Ties between versions with the same key and time are broken by the greatest values in the remaining columns.
    ``df`` is read more than once, so it should preferably be a scan.

    :param strict: match only versions strictly before the row's time.
    :param max_age: ignore versions older than this, in days for dates and microseconds for timestamps.
    """
    added_cols = _get_added_columns(df, history_df, on)
    time_sql, valid_from_sql = _to_ordinals_sql(
        (df, time_col), (history_df, valid_from_col)
    )
    join_keys = {f"_key_{index}": col(quoted(name)) for index, name in enumerate(on)}
    keyed_df = history_df.withColumns(
        {**join_keys, "_since": expr(valid_from_sql)}
    ).filter(_all_not_null_sql([*join_keys, "_since"]))
    versions_df = checkpoint_dataframe(
        keyed_df.groupBy(*join_keys, "_since").agg(
            F.max(struct(*map(quoted, added_cols))).alias("_values")
        )
    )
    bin_bits = _choose_bin_bits(versions_df, list(join_keys), versions_per_bin)

    binned_df = df.withColumns(
        {**join_keys, "_at": expr(time_sql), "_bin": expr(f"{time_sql} >> {bin_bits}")}
    )
    probe_bins_df = (
        binned_df.select(*join_keys, "_bin")
        .filter(_all_not_null_sql([*join_keys, "_bin"]))
        .distinct()
    )
    binned_versions_df = versions_df.selectExpr(
        *join_keys,
        f"_since >> {bin_bits} AS _bin",
        "struct(_since, _values) AS _version",
    )
    bins_df = checkpoint_dataframe(
        binned_versions_df.unionByName(probe_bins_df, allowMissingColumns=True)
        .groupBy(*join_keys, "_bin")
        .agg(
            expr("collect_list(_version) AS _versions"),
            expr("any(_version IS NULL) AS _is_wanted"),
        )
    )
    filled_df = with_preceding_aggregates(
        bins_df, list(join_keys), ["_bin"], maxima={"_before": "array_max(_versions)"}
    )
    joined_df = broadcast_or_skew_join(
        binned_df,
        checkpoint_dataframe(filled_df.filter("_is_wanted")),
        [*join_keys, "_bin"],
        "left",
    )

    latest_version_sql = f"coalesce(array_max(filter(_versions, own -> own._since {'<' if strict else '<='} _at)), _before)"
    is_fresh = (
        "true"
        if max_age is None
        else f"try_subtract(_at, _match._since) <= {int(max_age)}"
    )
    value_exprs = (
        f"IF({is_fresh}, _match._values.{name}, NULL) AS {name}"
        for name in map(quoted, added_cols)
    )
    return joined_df.withColumn("_match", expr(latest_version_sql)).selectExpr(
        *map(quoted, df.columns), *value_exprs
    )


def interval_join(
    df: DataFrame,
    intervals_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Inner-join each row to every interval with the same key where ``start_col <= time_col < end_col``.

    Each interval is assigned to the level whose bin width is close to its length, so it spans at most nine bins,
    whether it lasts a second or is unbounded. Each row probes one bin per level in use, so it is compared only with
    intervals that contain it or lie within their own length of it.

    A null start or end leaves that side unbounded. An interval that does not end after its start matches nothing.
    """
    added_cols = _get_added_columns(df, intervals_df, on)
    time_sql, start_sql, end_sql = _to_ordinals_sql(
        (df, time_col), (intervals_df, start_col), (intervals_df, end_col)
    )
    ranges_df = intervals_df.filter(
        f"coalesce(coalesce({start_sql}, {-(2**63)}L) < {end_sql}, true)"
    ).selectExpr(
        "*",
        f"coalesce({start_sql}, {-(2**63)}L) AS _first",
        f"coalesce({end_sql} - 1, {2**63 - 1}L) AS _last",
        f"int(log2(CAST(_last AS DECIMAL(20)) - _first + 1) / {LEVEL_BITS}) * {LEVEL_BITS} AS _level",
    )
    binned_df = checkpoint_dataframe(
        ranges_df.selectExpr(
            "*", "explode(sequence(_first >> _level, _last >> _level)) AS _bin"
        )
    )
    levels = [level for (level,) in binned_df.select("_level").distinct().collect()]
    probe_df = df.select(
        "*", expr(f"{time_sql} AS _at"), explode(lit(levels or [0])).alias("_level")
    )
    joined_df = broadcast_or_skew_join(
        probe_df.selectExpr("*", "_at >> _level AS _bin"),
        binned_df,
        [*on, "_level", "_bin"],
        "inner",
    )
    return joined_df.filter("_at BETWEEN _first AND _last").select(
        *map(quoted, (*df.columns, *added_cols))
    )


def _choose_bin_bits(
    versions_df: DataFrame, key_cols: Sequence[str], max_versions: int
) -> int:
    """Return a bin width, in bits, at which no bin has more than ``max_versions`` versions of a key.

    Each iteration narrows the bins based on the densest oversized bin. A bin one unit wide has at most one version.
    """
    bits = 63
    while bits:
        span = expr("double(max(_since)) - min(_since) + 1 AS span")
        bin_sizes_df = versions_df.groupBy(*key_cols, expr(f"_since >> {bits}")).agg(
            count("*").alias("size"), span
        )
        (estimated_bits,) = (
            bin_sizes_df.filter(col("size") > max_versions)
            .selectExpr(f"int(log2(min(span * {max_versions} / size)))")
            .first()
        )
        if estimated_bits is None:
            break
        bits = max(min(estimated_bits, bits - 1), 0)
    return bits


def _get_added_columns(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> list[str]:
    added_cols = [name for name in right_df.columns if name not in on]
    if conflicting_cols := sorted(
        set(map(str.lower, added_cols)).intersection(map(str.lower, left_df.columns))
    ):
        raise RequestRejected(
            f"both sides have the columns {', '.join(conflicting_cols)}; rename them on one"
        )
    return added_cols


def _to_ordinals_sql(*time_cols: tuple[DataFrame, str]) -> list[str]:
    """Return a SQL expression per time column that converts it to a bigint of days, microseconds or integer units."""
    templates = set()
    for df, name in time_cols:
        data_type = df.schema[name].dataType
        templates.add(
            "{}"
            if isinstance(data_type, IntegralType)
            else _ORDINAL_SQL_BY_TYPE.get(type(data_type))
        )
    if len(templates) > 1 or None in templates:
        raise RequestRejected(
            f"{', '.join(name for _, name in time_cols)} must be dates, times or whole numbers alike"
        )
    (template,) = templates
    return [f"bigint({template.format(quoted(name))})" for _, name in time_cols]


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
