"""Path naming conventions for the lake: ``<root>/<schema>/<format>/<table>/[<key>_key=<value>/]``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from lakeferry.errors import RequestRejected

FORMATS = ("csv", "orc", "parquet")
IDENTIFIER_PATTERN = "[A-Za-z0-9_]+"
KEY_SUFFIX = "_key"
KEY_SEPARATOR = f"{KEY_SUFFIX}="

# Characters that are percent-encoded in partition directory names, matching Spark's escaping.
ESCAPED_PUNCTUATION = "\"#%'*/:=?[\\]^{"
CONTROL_CHARACTERS = r"\x00-\x1F\x7F"
_ESCAPED_CHAR_PATTERN = (
    "["
    + CONTROL_CHARACTERS
    + "".join(rf"\x{ord(c):02X}" for c in ESCAPED_PUNCTUATION)
    + "]"
)


@dataclass(frozen=True)
class TableName:
    schema: str
    table: str

    @classmethod
    def parse(cls, name: str | TableName | None) -> TableName:
        if isinstance(name, TableName):
            return name
        if not name:
            raise RequestRejected("the table name is missing")
        if not re.fullmatch(rf"{IDENTIFIER_PATTERN}\.{IDENTIFIER_PATTERN}", name):
            raise RequestRejected(f"the table name {name!r} is not <schema>.<table>")
        return cls(*name.split("."))

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"


def directory_column(key: str) -> str:
    """Return the name of the partition column for ``key``. The key column itself stays in the data files."""
    return key + KEY_SUFFIX


def partition_directory(key: str, value: str) -> str:
    return (
        key
        + KEY_SEPARATOR
        + re.sub(_ESCAPED_CHAR_PATTERN, lambda match: f"%{ord(match[0]):02X}", value)
    )


def partition_directory_sql(key: str, value: str) -> str:
    """Return the Spark SQL equivalent of ``partition_directory`` for two string expressions.

    The value is URL-encoded, then decoded again except for the characters that must stay escaped.
    """
    hex_codes = "|".join(
        f"{code:02X}"
        for code in range(128)
        if re.match(_ESCAPED_CHAR_PATTERN, chr(code))
    )
    encoded = f"replace(url_encode({value}), '*', '%2A')"
    escaped = f"url_decode(regexp_replace({encoded}, '%({hex_codes})', '%25$1'))"
    return f"concat({key}, '{KEY_SEPARATOR}', IF({value} RLIKE r'{_ESCAPED_CHAR_PATTERN}', {escaped}, {value}))"


def parse_partition_directory(name: str) -> tuple[str, str] | None:
    """Parse a directory name into its key and unescaped value, or return None if it is not a partition."""
    key, separator, value = name.partition(KEY_SEPARATOR)
    if not separator:
        return None
    return key, re.sub("%([0-9A-Fa-f]{2})", lambda match: chr(int(match[1], 16)), value)
