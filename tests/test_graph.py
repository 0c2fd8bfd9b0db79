"""Connected components on graphs made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martlake.functions.parsing import parses_as
from martlake.operators import graph


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    rounds = []
    stars = graph._stars
    monkeypatch.setattr(graph, "_stars", lambda edges: rounds.append(1) or stars(edges))
    names = list(range(1000))
    random.Random(5).shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(999)] + [(2000, 2001), (2001, 2000), (3000, 3000)]
    found = graph.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    labels = {r.node: r.component for r in found.collect()}
    assert labels == {n: 0 for n in range(1, 1000)} | {2001: 2000}
    assert len(rounds) <= 20


def test_a_line_end_makes_a_number_invalid(spark):
    texts = spark.createDataFrame([("12",), ("12\n",)], "t string")
    assert [r.ok for r in texts.select(parses_as(F.col("t"), "int").alias("ok")).collect()] == [True, False]
