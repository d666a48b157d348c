"""Convert legacy headerless CSV unloads to Parquet line by line, quarantining invalid lines.

Spark's CSV reader is too permissive for this: it accepts ``1e3`` as a decimal, rounds extra decimal places and
tolerates unclosed quotes. Here a line either matches the schema exactly or is quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.errors import SchemaUnfit
from lakeferry.functions.frames import cached, quoted
from lakeferry.functions.times import parse_iso_date
from lakeferry.lake.formats import read_files, write_files
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.runs import resolve_source_and_table, run_with_table_lock

LINE_COLUMNS = ("file_key", "line_no", "line_text")

# Matches one field and its trailing comma: either fully quoted, with backslash escapes, or free of quotes
# and commas. Possessive quantifiers keep long fields from overflowing the regex engine's stack.
_FIELD_PATTERN = r'(?s)\G("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,"]*+),'


@dataclass(frozen=True)
class ConversionResult:
    """The Parquet table of valid records, and the quarantined lines from all conversions into that table."""

    table: LakeTable
    bad_lines: DataFrame


def parse_lines(
    lines_df: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``line_text``, adding ``is_good`` and the schema's typed columns, which are all null for an invalid line.

    An unquoted empty field is null and a quoted one is an empty string. Whitespace is not trimmed.

    :param patterns: regular expression per column that the raw value must match, in addition to the type check.
    """
    split_df = lines_df.selectExpr(
        *LINE_COLUMNS,
        f"regexp_extract_all(line_text || ',', r'{_FIELD_PATTERN}', 1) AS _fields",
    )
    unquoted_df = split_df.selectExpr(
        *LINE_COLUMNS,
        f"size(_fields) = {len(schema)} AND array_join(_fields, ',') = line_text AS _well_formed",
        *[
            f"{_unquote_sql(f'get(_fields, {index})')} AS _text{index}"
            for index in range(len(schema))
        ],
    )
    typed_df = unquoted_df.selectExpr(
        "*",
        *[
            f"{_typed(f'_text{index}', field, (patterns or {}).get(field.name))} AS _value{index}"
            for index, field in enumerate(schema)
        ],
    )
    field_checks = [
        f"(_value{index} IS NOT NULL{f' OR _text{index} IS NULL' if field.nullable else ''})"
        for index, field in enumerate(schema)
    ]
    validated_df = typed_df.selectExpr(
        "*",
        f"coalesce(_well_formed AND {' AND '.join(field_checks)}, false) AS is_good",
    )
    return validated_df.selectExpr(
        *LINE_COLUMNS,
        "is_good",
        *[
            f"IF(is_good, _value{index}, NULL) AS {quoted(field.name)}"
            for index, field in enumerate(schema)
        ],
    )


def convert_lines(
    lines_df: DataFrame,
    table: str,
    root: str | Lake,
    schema: StructType,
    patterns: Mapping[str, str] | None = None,
) -> ConversionResult:
    """Append the valid records to the table as Parquet, each with its source file and line number.

    Invalid lines go to ``_quarantine/<table>.lines`` with their raw text. Each line is parsed once, a large
    input is not shuffled, and the two outputs are published together.
    """
    _, target = resolve_source_and_table(lines_df, table, root, "parquet")
    quarantine_path = f"{target.lake.root}/_quarantine/{target.name}.lines"
    delivery = target.delivery()

    def attempt(run: Run) -> None:
        run.saw(schema)

        def write_outputs(staging_dir: str) -> None:
            with cached(parse_lines(lines_df, schema, patterns)) as parsed_df:
                valid_df = parsed_df.filter("is_good").drop("is_good", "line_text")
                with target.admitting(valid_df.schema, None):
                    write_files(valid_df, f"{staging_dir}/good", "parquet")
                    write_files(
                        parsed_df.filter("NOT is_good").select(*LINE_COLUMNS),
                        f"{staging_dir}/bad",
                        "parquet",
                    )

        delivery.stage(write_outputs)
        delivery.publish_each({"good": target.path, "bad": quarantine_path}.get)

    run_with_table_lock(target, attempt)
    return ConversionResult(
        target,
        read_files(
            target.spark,
            quarantine_path,
            "parquet",
            lines_df.select(*LINE_COLUMNS).schema,
        ),
    )


def _unquote_sql(field_sql: str) -> str:
    unescaped_sql = rf"regexp_replace(substr({field_sql}, 2, length({field_sql}) - 2), r'(?s)\\(.)', '$1')"
    return f"""IF(startswith({field_sql}, '"'), {unescaped_sql}, nullif({field_sql}, ''))"""


def _typed(text_sql: str, field: StructField, pattern: str | None) -> str:
    """Build SQL that casts a string to the field's type, or returns null unless it matches the type's exact format."""
    data_type = field.dataType
    if isinstance(data_type, StringType):
        value_sql = text_sql
    elif isinstance(data_type, DateType):
        value_sql = parse_iso_date(text_sql)
    else:
        value_sql = _if_matches_sql(
            text_sql,
            _get_type_pattern(field),
            f"try_cast({text_sql} AS {data_type.simpleString()})",
        )
    return _if_matches_sql(text_sql, pattern, value_sql) if pattern else value_sql


def _get_type_pattern(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return r"-?\d+"
    if isinstance(data_type, DecimalType):
        return _get_decimal_pattern(data_type.precision, data_type.scale)
    if isinstance(data_type, (FloatType, DoubleType)):
        return r"-?(?:\d+(?:\.\d+)?(?:E-?\d+)?|Infinity)|NaN"
    if isinstance(data_type, BooleanType):
        return "true|false"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        zone_pattern = (
            r"(?:Z|[-+]\d\d:\d\d)" if isinstance(data_type, TimestampType) else ""
        )
        return rf"\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{zone_pattern}"
    raise SchemaUnfit(
        f"CSV cannot hold the {data_type.simpleString()} column {field.name}"
    )


def _get_decimal_pattern(precision: int, scale: int) -> str:
    """Return a regex for plain decimals and for the scientific notation that Spark writes for values below 1e-6."""
    plain_pattern = rf"\d{{1,{max(precision - scale, 1)}}}" + (
        rf"(?:\.\d{{1,{scale}}})?" if scale else ""
    )
    scientific_patterns = [
        rf"\d(?:\.\d{{0,{scale - exponent}}})?E-{exponent}"
        for exponent in range(7, scale + 1)
    ]
    return f"-?(?:{'|'.join([plain_pattern, *scientific_patterns])})"


def _if_matches_sql(text_sql: str, pattern: str, value_sql: str) -> str:
    pattern = pattern.replace("'", r"\x27")
    return rf"IF({text_sql} RLIKE r'^(?:{pattern})\z', {value_sql}, NULL)"
