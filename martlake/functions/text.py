"""Text normalization for names typed by people.

Unicode normalization and full case folding have no built-in Spark
expression, so ``city_key`` is a vectorized (Arrow-batched) pandas UDF. It is
meant to run on distinct spellings, which are far fewer than rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.parsing import trim_space


def normalize_name(text: str | None) -> str | None:
    """Trim, collapse inner white space to one space, NFC-normalize, case-fold."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", " ".join(text.split())).casefold()


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    """The comparison key of a city spelling (see ``normalize_name``)."""
    return cities.map(normalize_name, na_action="ignore")


def padded_zip(zip_prefix: Column) -> Column:
    """A zip prefix left-padded with zeros to 5 characters; longer text is kept."""
    return F.when(F.length(zip_prefix) < 5, F.lpad(zip_prefix, 5, "0")).otherwise(zip_prefix)


def clean_state(state: Column) -> Column:
    """A state code trimmed and upper-cased."""
    return F.upper(trim_space(state))
