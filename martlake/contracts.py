"""Declared table contracts.

A contract lists a table's fields in order, each with a type name and two
flags: part of the primary key, and the date reference from which the
business day ``date_ref`` is derived. Contracts are stored one row per field
in a ``field_contracts`` table (``contract_name``, ``position``,
``field_name``, ``field_type``, ``is_primary_key``, ``is_date_ref``) or as
JSON arrays of ``{Name, Type, IsPrimaryKey, IsDateRef}`` objects.

Checks run in a fixed order and the first failure wins: parse (a field lacks
a name or a type), type (a type name outside the known set; case matters),
key (no field is flagged as key) and date reference (more than one field is
flagged). Several key fields, and both ``long`` and ``bigint``, are allowed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The contract type names and the Spark type each one declares.
CONTRACT_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "timestamp": T.TimestampType(),
}

# Status values reported by validation, in checking order.
STATUS_ORDER = ("parse", "type", "key", "date_ref")


class ContractError(ValueError):
    """A contract failed one of its checks; ``status`` names which one."""

    def __init__(self, status: str, message: str, detail: str | None = None):
        super().__init__(message)
        self.status = status
        self.detail = detail


@dataclass(frozen=True)
class Field:
    name: str | None
    type_name: str | None
    is_key: bool = False
    is_date_ref: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return CONTRACT_TYPES[self.type_name]


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]

    def validate(self) -> Contract:
        """Raise ContractError on the first failing check; return self if valid."""
        for f in self.fields:
            if f.name is None or f.type_name is None:
                raise ContractError("parse", f"contract {self.name}: a field lacks a name or a type")
        for f in self.fields:
            if f.type_name not in CONTRACT_TYPES:
                raise ContractError(
                    "type", f"contract {self.name}: unknown type {f.type_name!r}", f.type_name
                )
        if not any(f.is_key for f in self.fields):
            raise ContractError("key", f"contract {self.name}: no primary key field")
        if sum(f.is_date_ref for f in self.fields) > 1:
            raise ContractError("date_ref", f"contract {self.name}: more than one date reference")
        return self

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def key_fields(self) -> list[str]:
        return [f.name for f in self.fields if f.is_key]

    @property
    def date_ref_field(self) -> str | None:
        flagged = [f.name for f in self.fields if f.is_date_ref]
        return flagged[0] if flagged else None

    def schema(self) -> T.StructType:
        """The declared types, every field nullable, flags kept as metadata."""
        return T.StructType(
            [
                T.StructField(
                    f.name,
                    f.spark_type,
                    True,
                    {"is_primary_key": f.is_key, "is_date_ref": f.is_date_ref},
                )
                for f in self.fields
            ]
        )

    def text_schema(self) -> T.StructType:
        """Every declared field as text, the shape in which rows land."""
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.fields])

    @staticmethod
    def from_json(name: str, text: str) -> Contract:
        """Decode a JSON array of ``{Name, Type, IsPrimaryKey?, IsDateRef?}``."""
        try:
            items = json.loads(text)
        except json.JSONDecodeError as exc:
            raise ContractError("parse", f"contract {name}: not JSON ({exc})") from exc
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            raise ContractError("parse", f"contract {name}: not an array of objects")
        fields = []
        for item in items:
            if "Name" not in item or "Type" not in item:
                raise ContractError("parse", f"contract {name}: a field lacks Name or Type")
            fields.append(
                Field(
                    item["Name"],
                    item["Type"],
                    bool(item.get("IsPrimaryKey", False)),
                    bool(item.get("IsDateRef", False)),
                )
            )
        return Contract(name, tuple(fields))


def load_contracts(field_contracts: DataFrame, names: list[str]) -> dict[str, Contract]:
    """Read the field rows of the named contracts (a few dozen rows each) in one job."""
    rows = (
        field_contracts.filter(F.col("contract_name").isin(*names))
        .select("contract_name", "position", "field_name", "field_type", "is_primary_key", "is_date_ref")
        .orderBy("contract_name", "position")
        .collect()
    )
    fields: dict[str, list[Field]] = {name: [] for name in names}
    for r in rows:
        fields[r.contract_name].append(Field(r.field_name, r.field_type, bool(r.is_primary_key), bool(r.is_date_ref)))
    return {name: Contract(name, tuple(found)) for name, found in fields.items()}


def load_contract(field_contracts: DataFrame, name: str) -> Contract:
    """Read one contract's field rows in position order."""
    return load_contracts(field_contracts, [name])[name]


def _known_type(col: Column) -> Column:
    return col.isin(*CONTRACT_TYPES)


def validate_contracts(field_contracts: DataFrame) -> DataFrame:
    """Check every contract in the table at once and report the first error of each.

    One row per contract: ``contract_name``, ``status`` (parse, type, key,
    date_ref or valid) and ``detail``, the first unknown type by position
    when the status is ``type``. Runs as one grouped aggregation, so the
    table of contracts may be of any size.
    """
    name_missing = F.col("field_name").isNull() | F.col("field_type").isNull()
    bad_type = F.col("field_type").isNotNull() & ~_known_type(F.col("field_type"))
    checked = field_contracts.groupBy("contract_name").agg(
        F.max(name_missing).alias("has_unparsed"),
        F.min_by(
            F.when(bad_type, F.col("field_type")), F.when(bad_type, F.col("position"))
        ).alias("first_bad_type"),
        F.count_if(bad_type).alias("nb_bad_types"),
        F.count_if(F.coalesce(F.col("is_primary_key"), F.lit(False))).alias("nb_keys"),
        F.count_if(F.coalesce(F.col("is_date_ref"), F.lit(False))).alias("nb_date_refs"),
    )
    status = (
        F.when(F.col("has_unparsed"), F.lit("parse"))
        .when(F.col("nb_bad_types") > 0, F.lit("type"))
        .when(F.col("nb_keys") == 0, F.lit("key"))
        .when(F.col("nb_date_refs") > 1, F.lit("date_ref"))
        .otherwise(F.lit("valid"))
    )
    return checked.select(
        "contract_name",
        status.alias("status"),
        F.when(status == "type", F.col("first_bad_type")).cast("string").alias("detail"),
    )
