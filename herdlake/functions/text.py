"""Cleaning and parsing of string columns.

These expressions are built for every column of every sheet, so they are written as SQL. Each takes
one JVM call, whereas the Column API would need dozens.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Case-sensitive placeholders for missing values in the exports.
MISSING_TEXT = ("", "nan", "None")

_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
)


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _build_trim_sql(column: str) -> str:
    # btrim scans the whole string. Most values start and end with printable ASCII and can skip it,
    # which makes cleaning a sheet about three times cheaper.
    col = quote_identifier(column)
    last_byte = f"substring(binary({col}), -1)"
    is_trimmed = (
        f"{col} >= '!' AND {col} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    )
    return f"IF({is_trimmed}, {col}, btrim({col}, '{WHITE_SPACE}'))"


def trim_whitespace(column: str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.expr(_build_trim_sql(column))


def clean_text(column: str) -> Column:
    """Trim whitespace and convert missing-value placeholders to null."""
    trimmed = _build_trim_sql(column)
    null_values = ", ".join(f"'{value}'" for value in MISSING_TEXT if value)
    # Using the trim twice in the condition makes it a common subexpression, so it runs only once.
    return F.expr(
        f"IF({trimmed} = '' OR {trimmed} IN ({null_values}), NULL, {trimmed})"
    )


def _build_parse_sql(column: str, pattern: str, data_type: str) -> str:
    # A failed try_cast throws and catches an exception, so skip the cast for non-matching strings.
    extracted = (
        f"nullif(regexp_extract({quote_identifier(column)}, r'{pattern}', 1), '')"
    )
    return f"try_cast({extracted} AS {data_type})"


def parse_year(column: str) -> Column:
    """Parse an integer year (``2023`` or ``2023.0``, optionally padded); null if invalid."""
    col = quote_identifier(column)
    use_fast_path = f"octet_length({col}) = 4 AND {col} >= '0000' AND {col} <= '9999'"
    fast_path = f"IF({use_fast_path}, try_cast({col} AS INT), NULL)"
    return F.expr(
        f"coalesce({fast_path}, {_build_parse_sql(column, _INTEGER_PATTERN, 'INT')})"
    )


def parse_number(column: str) -> Column:
    """Parse a decimal string as a double; null if invalid (e.g. ``N/A``, ``NaN``, ``1,000``)."""
    return F.expr(_build_parse_sql(column, _DECIMAL_PATTERN, "DOUBLE"))


def yes_or_no(column: str) -> Column:
    """Normalize to ``Yes`` or ``No``, ignoring case and padding. Other values become null."""
    col = quote_identifier(column)
    return F.expr(
        f"CASE WHEN {col} IN ('Yes', 'No') THEN {col}"
        rf" WHEN {col} RLIKE r'(?U)^\s*[Yy][Ee][Ss]\s*$' THEN 'Yes'"
        rf" WHEN {col} RLIKE r'(?U)^\s*[Nn][Oo]\s*$' THEN 'No' END"
    )


def contains_text(text: Column, substring: str) -> Column:
    """Return whether the text contains ``substring``, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(substring)}")


def format_percent(percent: Column) -> Column:
    """Format a chart label such as ``87%`` (rounding half to even), or ``n/a`` for null."""
    rounded = F.rint(percent).cast("bigint").cast("string")
    return F.coalesce(F.concat(rounded, F.lit("%")), F.lit("n/a"))
