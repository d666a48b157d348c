"""Partition keys: parsing string values, normalizing them and building filter predicates."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.functions.times import epoch_micros, to_utc_ntz
from lakeferry.lake.layout import (
    CONTROL_CHARACTERS,
    IDENTIFIER_PATTERN,
    directory_column,
)

# Escaping can triple a value's length, and file systems limit a directory name to 255 bytes.
MAX_VALUE_BYTES = 80

_DATE_PATTERN = r"(\d{4})[-/](\d\d?)[-/](\d\d?)"
_TIME_PATTERN = r"(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6})0*)?)?)?"
_BOOLEANS = {"true": True, "t": True, "1": True, "false": False, "f": False, "0": False}
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_KEY_TYPES = (
    StringType,
    DateType,
    BooleanType,
    DecimalType,
    *_TIMESTAMP_TYPES,
    *_INTEGER_BITS,
)
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Inclusive lower and upper bounds of a range; None means unbounded on that side.
Bounds = tuple[str | None, str | None]


@dataclass(frozen=True)
class KeyColumn:
    """A source column used to filter rows and name partition directories.

    Every value has one canonical string form, so ``'02'`` and ``'2'`` cannot create two partitions: plain digits
    for numbers, ``yyyy-MM-dd`` for dates and midnight timestamps, and UTC for TIMESTAMP_LTZ values.

    ``is_remote`` means that predicates are pushed down to a database. Some databases treat a backslash as an
    escape, so strings that contain one are compared as binary, which Spark never pushes down.
    """

    name: str
    data_type: DataType
    is_remote: bool = False

    @classmethod
    def of(cls, schema: StructType, name: str, is_remote: bool = False) -> KeyColumn:
        if not re.fullmatch(IDENTIFIER_PATTERN, name) or name not in schema.names:
            raise RequestRejected(
                f"the source has no column {name!r} that can serve as a key"
            )
        data_type = schema[name].dataType
        if not isinstance(data_type, _KEY_TYPES):
            raise RequestRejected(
                f"a {data_type.simpleString()} column such as {name} cannot be a key"
            )
        return cls(name, data_type, is_remote)

    @property
    def directory_column(self) -> str:
        return directory_column(self.name)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    def parse(self, text: str) -> Any:
        """Parse ``text`` into a Python value, rejecting values that are invalid for the key's data type."""
        try:
            return _parse_value(text, self.data_type)
        except ValueError:
            type_name = self.data_type.simpleString()
            raise RequestRejected(
                f"{text!r} is no value of the {type_name} column {self.name}"
            ) from None

    def spell(self, text: str) -> str:
        """Normalize ``text`` to its canonical string form."""
        value = self.parse(text)
        if isinstance(value, datetime):
            if value.time() == time.min:
                return value.date().isoformat()
            return value.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
        if isinstance(value, Decimal):
            return f"{value or Decimal(0):.{self.data_type.scale}f}"
        return str(value).lower() if isinstance(value, bool) else str(value)

    def is_within(self, value: str, low: str | None, high: str | None) -> bool:
        """Return whether a partition value is within the inclusive bounds, or False if it cannot be parsed."""
        try:
            parsed = self.parse(value)
        except RequestRejected:
            return False
        return (low is None or self.parse(low) <= parsed) and (
            high is None or parsed <= self.parse(high)
        )

    def spelling_sql(self) -> str:
        """Return a Spark SQL expression that formats the column as a canonical string, matching ``spell``."""
        column = quoted(self.name)
        if isinstance(self.data_type, _TIMESTAMP_TYPES):
            timestamp_ntz = (
                to_utc_ntz(column)
                if isinstance(self.data_type, TimestampType)
                else column
            )
            return f"regexp_replace(CAST({timestamp_ntz} AS STRING), ' 00:00:00$', '')"
        if isinstance(self.data_type, DecimalType):
            return f"replace(format_number({column}, {self.data_type.scale}), ',', '')"
        return f"CAST({column} AS STRING)"

    def from_spelling_sql(self, string_expr: str) -> str:
        """Return a Spark SQL expression that casts a canonical string back to the key's data type."""
        if isinstance(self.data_type, TimestampType):
            return f"timestamp_micros({epoch_micros(f'CAST({string_expr} AS TIMESTAMP_NTZ)')})"
        return f"CAST({string_expr} AS {self.data_type.simpleString()})"

    def usable_sql(self) -> str:
        """Return a Spark SQL predicate that checks the key is a valid partition value. Never evaluates to null."""
        column = quoted(self.name)
        return (
            is_valid_partition_value_sql(column)
            if self.is_text
            else f"{column} IS NOT NULL"
        )

    def usable(self) -> Column:
        return expr(self.usable_sql())

    def is_usable(self, value: str) -> bool:
        """Return whether a canonical string is a valid partition value, matching ``usable_sql``."""
        return 1 <= len(value.encode()) <= MAX_VALUE_BYTES and not re.search(
            f"[{CONTROL_CHARACTERS}]", value
        )

    def among(self, values: Sequence[str]) -> Column:
        """Build an IN predicate on the key, in a form that Spark can push down to the source."""
        if not values:
            return lit(False)
        if not self.is_text:
            return expr(
                f"{quoted(self.name)} IN ({', '.join(map(self._literal_sql, values))})"
            )
        column = col(quoted(self.name))
        if self.is_remote and any("\\" in value for value in values):
            prefix_filter = reduce(
                operator.or_,
                (column.startswith(value.partition("\\")[0]) for value in values),
            )
            return prefix_filter & column.cast("binary").isin(
                [value.encode() for value in values]
            )
        return column.isin(list(values))

    def compared(self, comparison: str, value: str) -> Column:
        """Build a predicate that compares the key with a value using ``<``, ``<=``, ``>`` or ``>=``."""
        column = col(quoted(self.name))
        if not self.is_text:
            return _COMPARISONS[comparison](column, expr(self._literal_sql(value)))
        if self.is_remote and not self._sorts_alike(value):
            return _COMPARISONS[comparison](column.cast("binary"), lit(value.encode()))
        return _COMPARISONS[comparison](column, lit(value))

    def between(self, low: str | None, high: str | None) -> Column:
        """Build an inclusive range predicate on the key (see ``Bounds``). Evaluates to false for null keys."""
        predicates = [
            self.compared(op, bound)
            for op, bound in ((">=", low), ("<=", high))
            if bound is not None
        ]
        return reduce(operator.and_, predicates, col(quoted(self.name)).isNotNull())

    def selection(
        self, values: Sequence[str] | None, between: Bounds | None
    ) -> Column | None:
        """Build the filter for a list or range of partitions, or return None to select the whole table."""
        if values is not None and between is not None:
            raise RequestRejected("give either a list of values or a range, not both")
        if values is not None:
            return self.among(sorted({self.directory_value(value) for value in values}))
        if between is None:
            return None
        low, high = between
        if low is not None and high is not None and self.parse(low) > self.parse(high):
            raise RequestRejected(f"the range from {low} to {high} is empty")
        return self.between(low, high)

    def directory_value(self, text: str) -> str:
        """Normalize ``text`` and validate it as a partition value. Rows with invalid values belong in quarantine."""
        value = self.spell(text)
        if not self.is_usable(value):
            raise RequestRejected(f"{value!r} cannot name a directory")
        return value

    def standard_sql(
        self, values: Sequence[str] | None, between: Bounds | None
    ) -> str | None:
        """Build a warehouse SQL predicate that matches a superset of ``selection``, or return None for all rows."""
        column = f'"{self.name}"'
        if values is not None:
            return (
                f"{column} IN ({', '.join(map(self._standard_literal, values))})"
                if values
                else "1 = 0"
            )
        bounds = zip((">=", "<="), between or ())
        pushed_bounds = [
            (op, bound)
            for op, bound in bounds
            if bound is not None and self._sorts_alike(bound)
        ]
        return (
            " AND ".join(
                f"{column} {op} {self._standard_literal(bound)}"
                for op, bound in pushed_bounds
            )
            or None
        )

    def _sorts_alike(self, value: str) -> bool:
        """Return whether a bound is safe to push down.

        Spark cannot recheck rows that the database filters out, and only numbers and dates sort the same everywhere.
        """
        return not self.is_text or bool(re.fullmatch("[0-9 :./-]+", value))

    def _standard_literal(self, text: str) -> str:
        """Build a standard SQL literal, doubling quotes. Backslashes use CHR(92), as some databases treat them as escapes."""
        if self.is_text:
            return " || CHR(92) || ".join(
                "'" + part.replace("'", "''") + "'" for part in text.split("\\")
            )
        if isinstance(self.data_type, TimestampType):
            return f"TIMESTAMP WITH TIME ZONE '{self.parse(text)}+00:00'"
        keyword = {DateType: "DATE", TimestampNTZType: "TIMESTAMP"}.get(
            type(self.data_type)
        )
        return f"{keyword} '{self.parse(text)}'" if keyword else self.spell(text)

    def _literal_sql(self, text: str) -> str:
        """Build a typed Spark SQL literal from the parsed value, never the raw ``text``, to prevent SQL injection."""
        value = self.parse(text)
        if isinstance(self.data_type, TimestampType):
            return f"TIMESTAMP_LTZ '{value.isoformat()}Z'"
        return f"CAST('{self.spell(text)}' AS {self.data_type.simpleString()})"


def is_valid_partition_value_sql(text: str) -> str:
    """Return a Spark SQL predicate that checks a string is a valid partition value. Never evaluates to null."""
    return (
        f"{text} IS NOT NULL AND octet_length({text}) BETWEEN 1 AND {MAX_VALUE_BYTES}"
        f" AND NOT {text} RLIKE r'[{CONTROL_CHARACTERS}]'"
    )


def _parse_value(text: str, data_type: DataType) -> Any:
    if isinstance(data_type, StringType):
        _match_groups("(?s).+", text)
        return text
    if isinstance(data_type, DateType):
        return date(*map(int, _match_groups(_DATE_PATTERN, text)))
    if isinstance(data_type, _TIMESTAMP_TYPES):
        *fields, fraction = _match_groups(_DATE_PATTERN + _TIME_PATTERN, text)
        return datetime(*map(int, fields), int(fraction.ljust(6, "0")))
    if isinstance(data_type, BooleanType):
        _match_groups("|".join(_BOOLEANS), text.lower())
        return _BOOLEANS[text.lower()]
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        _match_groups(
            rf"[-+]?(?=\d)0*\d{{0,{integer_digits}}}(\.\d{{0,{data_type.scale}}}0*)?",
            text,
        )
        return Decimal(text)
    _match_groups(r"[-+]?\d+", text)
    limit = 2 ** (_INTEGER_BITS[type(data_type)] - 1)
    if not -limit <= int(text) < limit:
        raise ValueError(text)
    return int(text)


def _match_groups(pattern: str, text: str) -> tuple[str, ...]:
    match = re.fullmatch(pattern, text, re.ASCII)
    if match is None:
        raise ValueError(text)
    return match.groups("0")
