"""Column expressions for tab-separated record text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits that make a user id: 1 to 18 ASCII digits always fit in BIGINT.
_USER_TOKEN = r"^(?:user_)?([0-9]{1,18})\z"
# The same token as a record's first field: up to the first tab, or to the end but for one carriage return.
_FIRST_USER_TOKEN = r"^(?:user_)?([0-9]{1,18})(?:\t|\r?\z)"
_AGE = r"^-?[0-9]{1,9}\z"


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line, if there is one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line)


def tab_fields(line: Column) -> Column:
    """Split a record on every tab, keeping empty fields (trailing ones too)."""
    return F.split(drop_trailing_cr(line), "\t", -1)


def field(fields: Column, position: int) -> Column:
    """1-based positional field; null when the record is shorter."""
    return F.get(fields, position - 1)


def blank_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def user_id_from_token(token: Column) -> Column:
    """'user_000042' or '000042' -> 42 as BIGINT; anything else -> null.

    The prefix is case-sensitive and only one 'user_' is removed; zero padding
    and ids longer than six digits are accepted.
    """
    digits = F.regexp_extract(token, _USER_TOKEN, 1)
    return F.when(digits != "", digits.cast("bigint"))


def user_id_from_line(line: Column) -> Column:
    """:func:`user_id_from_token` of a record's first field, found without splitting the record."""
    return F.regexp_extract(line, _FIRST_USER_TOKEN, 1).try_cast("bigint")


def age_from_text(value: Column) -> Column:
    """An optional minus sign and 1 to 9 ASCII digits as INT, else null."""
    return F.when(value.rlike(_AGE), value.cast("int"))


def strip_first_field_prefix(line: Column, prefix: str = "user_") -> Column:
    """Remove ``prefix`` from the start of the first tab-separated field only.

    The first field is the text before the first tab, or the whole line. Every
    other byte of the line, including a trailing carriage return, is kept.
    """
    return F.when(line.startswith(prefix), line.substr(F.lit(len(prefix) + 1), F.char_length(line))).otherwise(
        line
    )
