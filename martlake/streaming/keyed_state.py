"""State for very many keys of a stream, kept in groups of keys.

Orders and accounts are followed for as long as the stream lives, one small
record each. A state entry and a Python call for every key would take far
longer than the work itself. So keys are dealt by hash over a fixed number of
groups, and the records of a group are one entry of the state: a batch reads
and writes each group that it touches once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A stream keeps the count it starts with. At 30 million orders a group holds 30,000 of them.
KEY_GROUPS = 1024

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def follow_keys(
    rows: DataFrame,
    key: str,
    step: Callable[[dict[Any, Any], pd.DataFrame], pd.DataFrame],
    output: str | T.StructType,
    groups: int = KEY_GROUPS,
) -> DataFrame:
    """What ``step`` returns for the new rows of each group of keys.

    ``step`` gets the records of the group, by key, which it updates in place,
    and all rows of the batch whose keys belong to the group.
    """

    def follow(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        records = pickle.loads(state.get[0]) if state.exists else {}
        emitted = step(records, pd.concat(list(batches), ignore_index=True))
        state.update((pickle.dumps(records, pickle.HIGHEST_PROTOCOL),))
        if len(emitted):
            yield emitted

    return (
        rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
        .groupBy("_group")
        .applyInPandasWithState(follow, output, "records binary", "append", GroupStateTimeout.NoTimeout)
    )


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keeps the state on disk instead of in the executors' heap; a query keeps the setting it starts with."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)
