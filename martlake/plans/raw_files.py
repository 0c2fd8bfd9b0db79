"""Raw files as they arrive: CSV drops, with contracts and SQL models in JSON.

The folder holds::

    raw/<table>/**/*.csv            landed rows, with a header, in the order of the contract's fields
    contracts/<table>.json          an array of {Name, Type, IsPrimaryKey, IsDateRef}
    models/<model>/sources.json     an array of {source_name}
    models/<model>/steps.json       an array of {table_name, table_type, request}
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.contracts import Contract
from martlake.plans.models import Model, read_model_json
from martlake.plans.tables import Landing
from martlake.sources.files import list_files
from martlake.sources.landing import read_csv_drop


class RawFiles(Landing):
    """The landing whose tables, contracts and models are read from raw files."""

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def contract(self, name: str) -> Contract:
        if name not in self._contracts:
            text = self.spark.read.text(self._path("contracts", f"{name}.json"), wholetext=True).first()
            self._contracts[name] = Contract.from_json(name, text.value if text else "")
        return self._contracts[name].validate()

    def raw(self, name: str) -> DataFrame:
        """Landed rows as text. Fields are bound by position; an empty one is NULL."""
        contract = self.contract(name)
        rows = read_csv_drop(self.spark, self._path("raw", name), contract, recursive=True, escape='"')
        return rows.withColumns({n: F.when(F.col(n) != "", F.col(n)) for n in contract.field_names})

    def models(self) -> list[Model]:
        steps = list_files(self.spark, self._path("models"), "steps.json").collect()  # one file for each model
        folders = sorted(row[0].rsplit("/", 1)[0] for row in steps)
        return [
            read_model_json(self.spark, folder.rsplit("/", 1)[1], f"{folder}/steps.json", f"{folder}/sources.json")
            for folder in folders
        ]
