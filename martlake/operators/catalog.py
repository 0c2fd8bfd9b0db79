"""Catalog reports: categories, product ranks, outliers and missing details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.totals import money_total
from martlake.operators.ranking import POSITION, global_position

# Measures of a product, by the name reported when unusable, and their columns.
MEASURES = (
    ("weight", "product_weight_g"),
    ("length", "product_length_cm"),
    ("height", "product_height_cm"),
    ("width", "product_width_cm"),
)


def one_row_per_product(goods: DataFrame) -> DataFrame:
    """Goods without repeats; rows of one product are identical copies."""
    return goods.dropDuplicates(["product_id"])


def category_name(english: Column, local: Column) -> Column:
    """The English category name if known, else the local name lower-cased, else 'unknown'."""
    return F.coalesce(english, F.lower(local), F.lit("unknown"))


def lines_with_category(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Order lines with the category of their product ('unknown' without one)."""
    categories = one_row_per_product(goods).select(
        "product_id",
        category_name(F.col("product_category_name_english"), F.col("product_category_name")).alias("category"),
    )
    joined = lines.join(categories, "product_id", "left")
    return joined.withColumn("category", F.coalesce("category", F.lit("unknown")))


def category_revenue(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Lines and revenue per category, with each category's share of all revenue."""
    per_category = lines_with_category(lines, goods).groupBy("category").agg(
        F.count(F.lit(1)).alias("nb_lines"), money_total(F.col("price")).alias("revenue")
    )
    total = per_category.select(F.sum("revenue")).scalar()
    return per_category.select(
        "category", "nb_lines", "revenue", F.when(total != 0, F.col("revenue") / total).alias("share")
    )


def product_rank_in_category(lines: DataFrame, goods: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best-selling products of each category, by lines then revenue.

    Ranks are a ``row_number`` filtered to ``top``, which Spark plans as a
    per-group limit applied before the shuffle.
    """
    per_product = lines_with_category(lines, goods).groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("nb_lines"), money_total(F.col("price")).alias("revenue")
    )
    order = Window.partitionBy("category").orderBy(
        F.col("nb_lines").desc(), F.col("revenue").desc(), F.col("product_id").asc()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("category", "product_id", "nb_lines", "revenue", "rank")


def unusable_measure(text: Column) -> Column:
    """NULL, empty, not a whole number of digits, or '0'."""
    return text.isNull() | ~text.rlike(r"^[0-9]+\z") | (text == "0")


def goods_missing_details(goods: DataFrame) -> DataFrame:
    """Products with a NULL category or an unusable measure, naming each problem."""
    products = one_row_per_product(goods)
    problems = [F.when(F.col("product_category_name").isNull(), F.lit("category"))] + [
        F.when(unusable_measure(F.col(column)), F.lit(name)) for name, column in MEASURES
    ]
    listed = products.select("product_id", F.filter(F.array(*problems), lambda x: x.isNotNull()).alias("missing"))
    return listed.filter(F.size("missing") > 0)


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of the two middle ones.

    Values are positioned over the whole table in (group, value) order, so a
    group with a third of all rows is split across tasks; each group's two
    middle positions are then fetched by equi-joins on position.
    """
    tie = [c for c in values.columns if c not in (group, value)]
    positioned = global_position(values, [F.col(group), F.col(value)] + [F.col(c) for c in tie])
    bounds = positioned.groupBy(group).agg(F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias("_n"))
    middles = bounds.select(
        group,
        (F.col("_start") + F.floor((F.col("_n") - 1) / 2)).alias("_lo"),
        (F.col("_start") + F.floor(F.col("_n") / 2)).alias("_hi"),
    )
    at = positioned.select(POSITION, value)
    lo = middles.join(at.withColumnRenamed(POSITION, "_lo").withColumnRenamed(value, "_lo_v"), "_lo")
    both = lo.join(at.withColumnRenamed(POSITION, "_hi").withColumnRenamed(value, "_hi_v"), "_hi")
    return both.select(group, ((F.col("_lo_v") + F.col("_hi_v")) / 2).alias("median_" + value))


def price_outliers(lines: DataFrame, min_lines: int = 5, tolerance: float = 0.5) -> DataFrame:
    """Lines priced more than ``tolerance`` x the product's median price away from it."""
    priced = lines.filter(F.col("price").isNotNull()).select("order_id", "order_item_id", "product_id", "price")
    counts = priced.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    eligible = priced.join(counts.filter(F.col("_n") >= min_lines).select("product_id"), "product_id", "left_semi")
    medians = group_medians(eligible, "product_id", "price")
    flagged = eligible.join(medians, "product_id").filter(
        F.abs(F.col("price") - F.col("median_price")) > F.lit(tolerance) * F.col("median_price")
    )
    return flagged.select("order_id", "order_item_id", "product_id", "price", "median_price")


def co_purchased_products(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` orders.

    Products found in fewer than ``min_orders`` orders cannot be part of such
    a pair and are removed before the pairs are formed.
    """
    baskets = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("nb_orders"))
    return counted.filter(F.col("nb_orders") >= min_orders)
