"""Product recommendations learned from what the same persons buy close together.

Each product keeps the products that its buyers most often buy next to it.
A candidate's score is the chance that a buyer of the person's products buys
it, with every product's evidence backed by ``PRIOR_BUYERS`` average buyers.
Where few persons share products, the best sellers therefore come first.

Scores add whole billionths, so they do not depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.orders import PERSON, order_persons
from martlake.operators.ranking import POSITION, global_position
from martlake.session import stored

#: A product counts as bought next to the ones up to this many purchases later.
REACH = 5
#: Persons who must have bought two products close together before one recommends the other.
MIN_SHARED_BUYERS = 2
#: Related products kept for each product.
RELATED = 50
PRIOR_BUYERS = 100
#: Best sellers sent to every task. Persons who bought nearly all of these get the rest by a shuffle.
BROADCAST_SELLERS = 1000
_UNIT = 1_000_000_000


def product_purchases(lines: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Person, product and day of every current line that has all three."""
    dated = orders.filter("date_ref is not null").select("order_id", "customer_id", "date_ref")
    sold = lines.filter("product_id is not null").select("order_id", "product_id")
    return sold.join(order_persons(dated, accounts), "order_id").select(PERSON, "product_id", "date_ref")


def related_products(bought: DataFrame, buyers: DataFrame) -> DataFrame:
    """The ``RELATED`` products most often bought close to each product.

    ``bought`` has one row per person and product, ``buyers`` each product's
    number of persons. Only purchases up to ``REACH`` apart are paired, so
    the pairs grow with the purchases, not with their square.
    """
    in_time = Window.partitionBy(PERSON).orderBy("first_day", "product_id")
    earlier = F.array(*[F.lag("product_id", i).over(in_time) for i in range(1, REACH + 1)])
    pairs = bought.select("product_id", earlier.alias("earlier")).select(
        "product_id", F.explode(F.array_compact("earlier")).alias("other")
    )
    both_ways = F.explode(
        F.array(
            F.struct(F.col("product_id"), F.col("other").alias("related")),
            F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("related")),
        )
    )
    shared = pairs.select(both_ways.alias("pair")).groupBy("pair.product_id", "pair.related").agg(
        F.count(F.lit(1)).alias("shared")
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared"), "related")
    kept = (
        shared.filter(F.col("shared") >= MIN_SHARED_BUYERS)
        .withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") <= RELATED)
    )
    gain = F.round(F.col("shared") * _UNIT / (F.col("buyers") + PRIOR_BUYERS)).cast("bigint")
    return kept.join(buyers, "product_id").select("product_id", "related", gain.alias("gain"))


def best_sellers_for(persons: DataFrame, sellers: DataFrame, top: int) -> DataFrame:
    """For each person, the first ``top`` + ``products`` best sellers.

    A person who bought n products misses at most n of these, so ``top``
    remain. ``sellers`` has each product's 0-based position. A position past
    the broadcast ones is asked for only by persons with about as many
    products, so no such position is hot.
    """
    wanted = persons.select(PERSON, F.explode(F.sequence(F.lit(0), F.col("products") + (top - 1))).alias(POSITION))
    first = F.col(POSITION) < BROADCAST_SELLERS
    near = wanted.filter(first).join(F.broadcast(sellers.filter(first)), POSITION)
    far = wanted.filter(~first).join(sellers.filter(~first).hint("merge"), POSITION)
    return near.unionByName(far).select(PERSON, "product_id", "lines")


def recommend_products(purchases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products for each person that they have not bought: person, ``rank`` from 1, ``product_id``.

    ``purchases`` are those to learn from (see ``product_purchases``). Ties go
    to the lesser product id. A person who has bought all but a few products
    gets those few; no purchases give no rows.
    """
    bought = stored(
        purchases.groupBy(PERSON, "product_id").agg(F.min("date_ref").alias("first_day"), F.count(F.lit(1)).alias("lines")),
        "bought-products",
    )
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("lines").alias("lines"))
    sellers = stored(global_position(per_product, [F.desc("lines"), F.col("product_id")]), "best-sellers")
    related = related_products(bought, sellers.select("product_id", "buyers"))
    # What each product says about the next purchase: its related products, and how much to trust best sellers instead.
    trust = F.round(F.lit(PRIOR_BUYERS * _UNIT) / (F.col("buyers") + PRIOR_BUYERS)).cast("bigint")
    persons = (
        bought.join(sellers.select("product_id", "buyers"), "product_id")
        .groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("products"), F.sum(trust).alias("trust"))
    )
    persons = stored(persons, "buyers")
    # Every candidate carries its product's lines, so the many candidates are shuffled only once, by person.
    related = related.join(sellers.select(F.col("product_id").alias("related"), F.col("lines").alias("related_lines")), "related")
    none = F.lit(0).cast("bigint")
    candidates = (
        bought.select(PERSON, "product_id")
        .join(related, "product_id")
        .select(PERSON, F.col("related").alias("product_id"), F.col("related_lines").alias("lines"), "gain", F.lit(False).alias("owned"))
        .unionByName(best_sellers_for(persons, sellers, top).select("*", none.alias("gain"), F.lit(False).alias("owned")))
        .unionByName(bought.select(PERSON, "product_id", "lines", none.alias("gain"), F.lit(True).alias("owned")))
        .repartition(PERSON)
        .groupBy(PERSON, "product_id")
        .agg(F.sum("gain").alias("gain"), F.max("owned").alias("owned"), F.max("lines").alias("lines"))
        .filter("not owned")
    )
    total = F.lit(sellers.agg(F.sum("lines")).first()[0] or 1)
    score = F.col("gain") + F.col("trust") * F.col("lines") / total
    scored = candidates.join(persons, PERSON)
    order = Window.partitionBy(PERSON).orderBy(score.desc(), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(PERSON, "rank", "product_id")


def recommendation_hits(recommended: DataFrame, purchases: DataFrame, later: DataFrame) -> DataFrame:
    """How many persons later bought a product new to them, and how many of these had it recommended.

    One row: ``test_buyers``, ``hits``. Only persons and products of
    ``purchases`` count, as nothing could be recommended to or of others.
    """
    known = purchases.select(PERSON, "product_id").distinct()
    new = (
        later.select(PERSON, "product_id")
        .distinct()
        .join(known, [PERSON, "product_id"], "left_anti")
        .join(known.select(PERSON).distinct(), PERSON, "left_semi")
        .join(known.select("product_id").distinct(), "product_id", "left_semi")
    )
    found = new.join(recommended.select(PERSON, "product_id", F.lit(1).alias("hit")), [PERSON, "product_id"], "left")
    per_person = found.groupBy(PERSON).agg(F.max("hit").alias("hit"))
    return per_person.agg(F.count(F.lit(1)).alias("test_buyers"), F.count("hit").alias("hits"))
