"""Mask connection URL passwords in logs and error messages."""

from __future__ import annotations

import re

# Matches from "password=" (ASCII case-insensitive) to the next separator or the end of the string.
PASSWORD_PATTERN = r"(?i)(password=)[^&; \t\r\n]*"
# Inside a JSON string, a password also ends at the closing quote or at an escaped tab or line break.
JSON_PASSWORD_PATTERN = r'(?i)(password(?:=|\\u003d))(?:[^&; "\\]++|\\(?-i:[^trn]))*+'
# In malformed JSON, only a separator reliably marks the end of a password.
MALFORMED_JSON_PASSWORD_PATTERN = r"(?i)(password(?:=|\\u003d))[^&; \t\r\n]*"
MASK = "***"


def mask_passwords(text: str) -> str:
    """Mask passwords in a Python string, such as an application log or error message."""
    return re.sub(PASSWORD_PATTERN, rf"\1{MASK}", text, flags=re.ASCII)


def mask_passwords_sql(text_col: str) -> str:
    """Return a Spark SQL expression that masks passwords in a string column."""
    return f"regexp_replace({text_col}, r'{PASSWORD_PATTERN}', '$1{MASK}')"


def mask_json_passwords_sql(text_col: str, parsed_col: str) -> str:
    """Return a Spark SQL expression that masks passwords in a JSON string column.

    ``parsed_col`` is the parsed document, or null if the JSON is malformed. Valid JSON that contains a password is
    re-serialized before masking, so escape sequences cannot hide a password and the result remains valid JSON. Valid
    JSON without a password is returned unchanged.
    """
    serialized_sql = f"to_json(array({parsed_col}))"
    masked_sql = f"regexp_replace(substring({serialized_sql}, 2, length({serialized_sql}) - 2), r'{JSON_PASSWORD_PATTERN}', '$1{MASK}')"
    return f"""CASE WHEN {parsed_col} IS NULL THEN regexp_replace({text_col}, r'{MALFORMED_JSON_PASSWORD_PATTERN}', '$1{MASK}')
                    WHEN {serialized_sql} RLIKE r'{PASSWORD_PATTERN}' THEN {masked_sql} ELSE {text_col} END"""


def count_passwords_sql(text_col: str) -> str:
    """Return a Spark SQL expression that counts masked and unmasked passwords in a string column (0 for null)."""
    return f"regexp_count(coalesce({text_col}, ''), r'{PASSWORD_PATTERN}')"
