"""How many buyers two periods share, from a small summary of each day's buyers.

The summary of a day is a theta sketch: a sample of its buyers, picked by the
hash of their id. Sketches of several days combine into that of a period, and
those of two periods tell how many buyers are in both or in one alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import month_start
from martlake.operators.orders import PERSON

#: Sketches keep up to 2^15 buyers, a quarter of a megabyte, and are exact below that. Beyond it an
#: estimate is off by more than 3 % of the buyers of both periods about once in ten million times.
SKETCH_SIZE = 15
PERIODS = ("first_from", "first_to", "second_from", "second_to")


def buyers_by_day(facts: DataFrame) -> DataFrame:
    """One row for each day with orders: ``day`` and ``buyers``, the sketch of its persons."""
    dated = facts.filter(F.col("date_ref").isNotNull())
    return dated.groupBy(F.col("date_ref").alias("day")).agg(F.theta_sketch_agg(PERSON, SKETCH_SIZE).alias("buyers"))


def month_pairs(days: DataFrame) -> DataFrame:
    """Every pair of different months with orders, the earlier one first, as periods."""
    months = days.agg(F.array_sort(F.collect_set(month_start(F.col("day")))).alias("months"))
    first = months.select("months", F.explode("months").alias("first_from"))
    later = F.filter("months", lambda month: month > F.col("first_from"))
    return first.select("first_from", F.explode(later).alias("second_from")).select(
        "first_from",
        F.last_day("first_from").alias("first_to"),
        "second_from",
        F.last_day("second_from").alias("second_to"),
    )


def buyers_shared_by_periods(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each pair of periods the estimated buyers in both, and those of the first that the second lost.

    ``days`` comes from ``buyers_by_day``. ``pairs`` has the first and last
    day of two periods (``PERIODS``), which may overlap. A period without
    orders has no buyers.
    """
    periods = (
        pairs.select(F.col("first_from").alias("from"), F.col("first_to").alias("to"))
        .union(pairs.select("second_from", "second_to"))
        .distinct()
    )
    of_day = periods.select("*", F.explode(F.sequence("from", "to")).alias("day")).join(days, "day")
    sketches = of_day.groupBy("from", "to").agg(F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers"))

    def named(name: str) -> DataFrame:
        return sketches.select(
            F.col("from").alias(f"{name}_from"), F.col("to").alias(f"{name}_to"), F.col("buyers").alias(name)
        )

    both = pairs.join(named("first"), ["first_from", "first_to"], "left").join(
        named("second"), ["second_from", "second_to"], "left"
    )
    shared = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    lost = F.when(F.col("second").isNull(), F.theta_sketch_estimate("first")).otherwise(
        F.theta_sketch_estimate(F.theta_difference("first", "second"))
    )
    return both.select(
        *PERIODS,
        F.coalesce(shared, F.lit(0)).cast("double").alias("est_shared"),
        F.coalesce(lost, F.lit(0)).cast("double").alias("est_lost"),
    )
