"""The landed tables of one landing root, with their contracts, prepared lazily.

``Landing`` names every table a report may need and builds it as a lazy
DataFrame: raw landed rows, prepared rows (typed, stamped, valid only),
rejected rows and the current versions. Nothing is read until an action
runs, so a report pays only for the tables and columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlake.contracts import Contract, load_contracts
from martlake.operators import current
from martlake.operators.orders import order_facts
from martlake.operators.prepare import parse_landed, rejected_rows, valid_rows
from martlake.plans.models import Model, load_models
from martlake.sources.landing import RAW_TABLES, read_landed, table_path

CONTRACTS_TABLE = "field_contracts"
MODELS_TABLE = "model_steps"

# The fixed formats of the two configuration tables.
CONTRACTS_SCHEMA = (
    "contract_name string, position int, field_name string, field_type string, "
    "is_primary_key boolean, is_date_ref boolean"
)
MODELS_SCHEMA = (
    "model_name string, step_no int, step_name string, step_type string, request string, sources array<string>"
)


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._contracts: dict[str, Contract] = {}

    def raw(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @cached_property
    def field_contracts(self) -> DataFrame:
        return self.spark.read.schema(CONTRACTS_SCHEMA).parquet(table_path(self.root, CONTRACTS_TABLE))

    @cached_property
    def model_steps(self) -> DataFrame:
        return self.spark.read.schema(MODELS_SCHEMA).parquet(table_path(self.root, MODELS_TABLE))

    def contract(self, name: str) -> Contract:
        """The validated contract of a table; raises ContractError if it is broken.

        The contracts of the four raw tables are read together on first use.
        """
        if name not in self._contracts:
            wanted = sorted({name, *RAW_TABLES})
            self._contracts.update(load_contracts(self.field_contracts, wanted))
        return self._contracts[name].validate()

    def models(self) -> list[Model]:
        """The stored SQL models."""
        return load_models(self.model_steps)

    def parsed(self, name: str) -> DataFrame:
        return parse_landed(self.raw(name), self.contract(name))

    def prepared(self, name: str) -> DataFrame:
        return valid_rows(self.parsed(name), self.contract(name))

    def rejected(self, name: str) -> DataFrame:
        return rejected_rows(self.parsed(name), self.contract(name))

    # Current versions.
    def current_purchases(self, *columns: str) -> DataFrame:
        """Current orders; name ``columns`` to read only those (plus key and update time)."""
        return current.purchases_latest_version(self.prepared("purchases"), columns)

    def current_accounts(self, *columns: str) -> DataFrame:
        """Current accounts; name ``columns`` to read only those (plus key and update time)."""
        return current.accounts_latest_version(self.prepared("accounts"), columns)

    def current_order_lines(self) -> DataFrame:
        return current.order_lines_merge(self.prepared("order_lines"))

    def order_facts(self) -> DataFrame:
        return order_facts(
            self.current_purchases("customer_id", "order_status", "date_ref"),
            self.current_order_lines(),
            self.current_accounts("customer_unique_id"),
        )
