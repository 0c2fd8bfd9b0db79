"""Strict parsing of landed text into the contract types.

Raw fields land as text. A value is valid for its declared type only when it
is written exactly in that type's form; surrounding white space, thousands or
comma separators, words and impossible calendar dates make it invalid. NULL is
always valid and stays NULL. Every parser is a built-in column expression, so
parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted written forms, one regular expression per declared type. \z is the very end; $ would allow a line end.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# A date written at the start of a text: 4-digit year, 1-2 digit month and day.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _whole_number(text: Column, spark_type: str) -> Column:
    return F.when(text.rlike(INT_TEXT), text.try_cast(spark_type))


def _decimal(text: Column, spark_type: str) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(spark_type))


def utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` read as UTC, else NULL.

    The offset is appended to the text, so the result does not depend on the
    session time zone; impossible dates and times give NULL.
    """
    full = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(full, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def parse_as(text: Column, type_name: str) -> Column:
    """The typed value of ``text`` for a contract type name, NULL when it does not parse."""
    if type_name == "string":
        return text
    if type_name == "int":
        return _whole_number(text, "int")
    if type_name in ("bigint", "long"):
        return _whole_number(text, "bigint")
    if type_name == "double":
        return _decimal(text, "double")
    if type_name == "float":
        return _decimal(text, "float")
    if type_name == "timestamp":
        return utc_timestamp(text)
    raise ValueError(f"unknown contract type {type_name!r}")


def parses_as(text: Column, type_name: str) -> Column:
    """True when ``text`` is NULL or parses to ``type_name``."""
    if type_name == "string":
        return F.lit(True)
    return text.isNull() | parse_as(text, type_name).isNotNull()


def decimal_or_null(text: Column) -> Column:
    """A '.' decimal read as double; any other text as NULL."""
    return _decimal(text, "double")


def decimal_or_zero(text: Column) -> Column:
    """A '.' decimal read as double; any other text, and NULL, as 0."""
    return F.coalesce(decimal_or_null(text), F.lit(0.0))


def date_prefix(text: Column) -> Column:
    """The calendar date written at the start of a text, without time-zone shift.

    ``2021-3-4 10:56`` and ``2021-03-04T23:00:00-03:00`` both give 2021-03-04.
    NULL, empty text, text without such a prefix, and impossible dates such as
    2020-02-30 or month 13 give NULL.
    """
    return F.regexp_extract(text, DATE_PREFIX, 0).try_cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def clean_status(text: Column) -> Column:
    """An order status trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(trim_space(text))


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")
