"""From landed text to prepared rows.

Preparing a table binds its landed rows to the declared contract:

* every declared field is parsed to its type (``functions.parsing``); a row
  with a field that does not parse is rejected, with the names of the
  failing fields, and never reaches the prepared table;
* ``tech_update_date`` is stamped from the landed file's modification time,
  unless the row already carries a non-NULL one;
* ``date_ref``, the business day, is derived from the field flagged as date
  reference, when there is one.

The split into valid and rejected rows is a pure function of each row, so a
reader that selects only some columns sees the same split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.contracts import Contract
from martlake.functions.parsing import date_prefix, parse_as, parses_as
from martlake.sources.landing import CORRUPT_COLUMN, FILE_TIME, SOURCE_FILE

TECH_UPDATE = "tech_update_date"
DATE_REF = "date_ref"
BAD_FIELDS = "bad_fields"
RAW = "_raw"

Transform = Callable[[DataFrame], DataFrame]


def chain(*steps: Transform | None) -> Transform:
    """Apply table transforms left to right; ``None`` steps are skipped.

    Use ``when(condition, step)`` for a step that applies only to some
    tables; an empty chain returns its input unchanged.
    """

    def apply(df: DataFrame) -> DataFrame:
        for step in steps:
            if step is not None:
                df = df.transform(step)
        return df

    return apply


def when(condition: bool, step: Transform) -> Transform | None:
    """``step`` if the table-level condition holds, else no step."""
    return step if condition else None


def stamp_update_time(df: DataFrame) -> DataFrame:
    """Set ``tech_update_date`` to its own non-NULL value, else the file time.

    The file time column is dropped afterwards; ``source_file`` stays for
    the caller to keep or drop.
    """
    file_time = F.col(FILE_TIME).cast(T.TimestampType())
    if TECH_UPDATE in df.columns:
        own = F.col(TECH_UPDATE)
        if not isinstance(df.schema[TECH_UPDATE].dataType, T.TimestampType):
            own = own.try_cast(T.TimestampType())
        stamped = F.coalesce(own, file_time)
    else:
        stamped = file_time
    return df.withColumn(TECH_UPDATE, stamped).drop(FILE_TIME)


def date_reference(contract: Contract) -> Transform:
    """Add ``date_ref``, the day of the flagged field; no change if none is flagged."""

    def apply(df: DataFrame) -> DataFrame:
        field = contract.date_ref_field
        if field is None:
            return df
        source = F.col(f"{RAW}.{field}") if RAW in df.columns else F.col(field)
        if isinstance(df.schema[field].dataType, T.StringType) or RAW in df.columns:
            day = date_prefix(source)
        else:
            day = F.to_date(F.col(field))
        return df.withColumn(DATE_REF, day)

    return apply


def _bad_field_names(contract: Contract, has_corrupt: bool) -> Column:
    flags = [
        F.when(~parses_as(F.col(f.name), f.type_name), F.lit(f.name))
        for f in contract.fields
        if f.type_name != "string"
    ]
    if has_corrupt:
        flags.append(F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit(CORRUPT_COLUMN)))
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def parse_landed(landed: DataFrame, contract: Contract) -> DataFrame:
    """Typed rows of a landed table, with the reasons each row would be rejected.

    Columns: the declared fields typed, ``_raw`` (the declared fields as
    landed text), ``bad_fields`` (names of fields that fail to parse, empty
    for a valid row), ``error_column``, ``source_file``,
    ``tech_update_date`` and, if a field is flagged, ``date_ref``.
    """
    contract.validate()
    missing = [n for n in contract.field_names if n not in landed.columns]
    if missing:
        raise ValueError(f"landed table lacks declared fields {missing}")
    has_corrupt = CORRUPT_COLUMN in landed.columns
    bad = _bad_field_names(contract, has_corrupt)
    raw_text = F.struct(*[F.col(n).cast("string").alias(n) for n in contract.field_names])
    error_text = (
        F.col(CORRUPT_COLUMN) if has_corrupt else F.lit(None).cast("string")
    )
    with_reasons = landed.select(
        *[F.col(n) for n in contract.field_names],
        raw_text.alias(RAW),
        bad.alias(BAD_FIELDS),
        error_text.alias(CORRUPT_COLUMN),
        F.col(SOURCE_FILE),
        *([F.col(TECH_UPDATE)] if TECH_UPDATE in landed.columns else []),
        F.col(FILE_TIME),
    )
    typed = with_reasons.select(
        *[parse_as(F.col(f.name).cast("string"), f.type_name).alias(f.name) for f in contract.fields],
        RAW,
        BAD_FIELDS,
        F.when(
            F.size(BAD_FIELDS) > 0,
            F.coalesce(F.col(CORRUPT_COLUMN), F.concat(F.lit("unparsable: "), F.array_join(BAD_FIELDS, ","))),
        ).alias(CORRUPT_COLUMN),
        SOURCE_FILE,
        *([TECH_UPDATE] if TECH_UPDATE in landed.columns else []),
        FILE_TIME,
    )
    return chain(stamp_update_time, date_reference(contract))(typed)


def prepared_columns(contract: Contract) -> list[str]:
    """Column order of a prepared table."""
    return contract.field_names + [TECH_UPDATE] + ([DATE_REF] if contract.date_ref_field else [])


def valid_rows(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Rows whose every field parsed, in prepared column order."""
    return parsed.filter(F.size(BAD_FIELDS) == 0).select(*prepared_columns(contract))


def rejected_rows(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Rows with at least one field that did not parse, as landed text.

    Columns: the declared fields as text, ``source_file``, ``bad_fields``,
    ``error_column``, ``tech_update_date`` and, if flagged, ``date_ref``.
    """
    extra = [DATE_REF] if contract.date_ref_field else []
    return parsed.filter(F.size(BAD_FIELDS) > 0).select(
        *[F.col(f"{RAW}.{n}").alias(n) for n in contract.field_names],
        SOURCE_FILE,
        BAD_FIELDS,
        CORRUPT_COLUMN,
        TECH_UPDATE,
        *extra,
    )


def prepare(landed: DataFrame, contract: Contract) -> DataFrame:
    """The prepared rows of a landed table, without writing anything."""
    return valid_rows(parse_landed(landed, contract), contract)
