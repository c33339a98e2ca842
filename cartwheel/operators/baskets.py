"""Market-basket analysis: product sets per order, the product pairs in each
basket, and how many baskets hold each pair.

Baskets use set semantics: quantities and repeated lines do not count, null
product ids are dropped, ids compare as binary text ('10' < '9'). Pairs are
generated in the JVM with generators, never through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.purchases import pair_label
from cartwheel.operators.quality import valid_purchases

DEFAULT_TOP_PAIRS = 10
REPORT_TOP_PAIRS = 20
# Baskets above this many products are paired by a salted self-join across tasks,
# in buckets of this many anchor products.
LARGE_BASKET = 1000
ANCHOR_BUCKET = 128


def pair_order() -> list:
    """Largest count first, ties by ProductA then ProductB in binary text order."""
    return [F.desc("count"), F.asc("ProductA"), F.asc("ProductB")]


def order_items(purchases: DataFrame) -> DataFrame:
    """``OrderId, ProductId``: the distinct products of all valid rows sharing the order id."""
    ids = valid_purchases(purchases).select("OrderId", F.explode("Products.ProductId").alias("ProductId"))
    return ids.where("ProductId is not null").distinct()


def order_baskets(purchases: DataFrame) -> DataFrame:
    """``OrderId, product_set``: the sorted distinct product ids of every valid row sharing the id.

    An order whose lines all lack an id has an empty set. Map-side partial
    aggregation of ``collect_set`` removes repeated products before the
    shuffle, so a set never holds more than the catalogue.
    """
    rows = valid_purchases(purchases).filter(F.size("Products.ProductId") > 0)
    ids = rows.select("OrderId", F.explode("Products.ProductId").alias("ProductId"))
    return ids.groupBy("OrderId").agg(F.array_sort(F.collect_set("ProductId")).alias("product_set"))


def basket_pairs(items: DataFrame, split_above: int = LARGE_BASKET) -> DataFrame:
    """``OrderId, ProductA, ProductB`` for every pair of products in a basket, ProductA < ProductB.

    ``items`` has one row per order and product, each once. A basket of n
    products gives n(n-1)/2 rows. Ordinary baskets are gathered, and each
    product is paired with those after it by two streaming generators. Baskets
    of more than ``split_above`` products (a hot order id merges many rows)
    are never gathered: a salted self-join spreads their pairs over many tasks.
    """
    sizes = items.groupBy("OrderId").agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > split_above)
    gathered = items.join(large, "OrderId", "left_anti").groupBy("OrderId").agg(F.array_sort(F.collect_list("ProductId")).alias("product_set"))
    return _generated_pairs(gathered).unionByName(_joined_pairs(items.join(large, "OrderId"), ANCHOR_BUCKET))


def _generated_pairs(baskets: DataFrame) -> DataFrame:
    anchored = baskets.select("OrderId", "product_set", F.posexplode("product_set").alias("_i", "ProductA"))
    rest = F.slice("product_set", F.col("_i") + 2, F.size("product_set") - F.col("_i") - 1)
    return anchored.select("OrderId", "ProductA", F.explode(rest).alias("ProductB"))


def _joined_pairs(items: DataFrame, chunk: int) -> DataFrame:
    """Pairs of large baskets, given each product with its basket's size ``_n``.

    The anchors of a basket are dealt by hash into ceil(n / chunk) buckets,
    each joined with the whole basket. A join group holds about ``chunk``
    anchors against n items, so the pairs spread evenly over the buckets; the
    replicated side holds n x n / chunk rows. Both inputs are small before
    that, and adaptive execution would merge them into one task that emits
    every row, so they are dealt over the session's shuffle partitions first.
    The join is a sort-merge join: the replicated side grows with n squared,
    which size estimates of generated rows don't show, so it must never be
    broadcast.
    """
    buckets = F.ceil(F.col("_n") / F.lit(chunk)).cast("int")
    spread = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("ProductId"), buckets).cast("int").alias("_salt")
    anchors = items.select("OrderId", salt, F.col("ProductId").alias("ProductA")).repartition(spread, "OrderId", "_salt")
    partners = items.repartition(spread, "OrderId", "ProductId").select(
        "OrderId", F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_salt"), F.col("ProductId").alias("ProductB")
    )
    joined = anchors.join(partners.hint("merge"), ["OrderId", "_salt"]).filter(F.col("ProductA") < F.col("ProductB"))
    return joined.select("OrderId", "ProductA", "ProductB")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Baskets per (ProductA, ProductB), largest first, ties by ProductA then ProductB."""
    counted = pairs.groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(*pair_order())


def purchase_pair_counts(purchases: DataFrame) -> DataFrame:
    """Pair counts straight from purchases: baskets, their pairs, then the count per pair."""
    return pair_counts(basket_pairs(order_items(purchases)))


def top_pairs(counts: DataFrame, k: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """The ``k`` most frequent pairs; fewer pairs give all of them."""
    return counts.orderBy(*pair_order()).limit(k)


def label_pairs(counts: DataFrame) -> DataFrame:
    """Add ``label`` = 'ProductA & ProductB' for charts."""
    return counts.select("ProductA", "ProductB", "count", pair_label().alias("label"))


def basket_pair_report(purchases: DataFrame, k: int = REPORT_TOP_PAIRS) -> DataFrame:
    """The ``k`` most co-purchased pairs of valid purchases, labelled; empty when there are no pairs."""
    return label_pairs(top_pairs(purchase_pair_counts(purchases), k)).orderBy(*pair_order())
