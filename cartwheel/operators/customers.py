"""What customers do over time: funnels, retention, abandoned baskets,
recommendations, and orders as they now stand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.baskets import basket_pairs, order_items
from cartwheel.operators.quality import valid_purchases
from cartwheel.operators.sales import order_lines
from cartwheel.session import run_folder

_DAY_SECONDS = 86_400


def utc_day_number(time: Column) -> Column:
    """Whole UTC days since 1970-01-01, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / _DAY_SECONDS).cast("int")


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(time))


def payment_mix_by_day(purchases: DataFrame) -> DataFrame:
    """Valid orders and order lines per UTC day and PaymentType, null being a day and a type of its own."""
    lines = F.greatest(F.size("Products"), F.lit(0))
    by_day = valid_purchases(purchases).groupBy(utc_day(F.col("TimeStamp")).alias("day"), "PaymentType")
    return by_day.agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(lines, F.lit(0)).cast("bigint")).alias("lines"))


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Per week of first purchase and week since: how many of those customers bought again.

    Weeks start on Monday 00:00 UTC. A customer's weeks are made distinct first,
    so what follows grows with customers and weeks, not with orders.
    """
    week = F.floor((utc_day_number(F.col("TimeStamp")) + 3) / 7).cast("int")  # day 0 was a Thursday
    active = valid_purchases(purchases).where("TimeStamp is not null").select("UserId", week.alias("week")).distinct()
    first = active.groupBy("UserId").agg(F.min("week").alias("cohort"))
    counted = active.join(first, "UserId").groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_after"))
    counted = counted.agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"),
        "weeks_after",
        size.alias("cohort_size"),
        "customers",
        (F.col("customers") / size).alias("retention"),
    )


def product_funnel(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct customers per product who viewed it, read its reviews, put it in the basket and bought it.

    Each customer and product becomes one row of flags before the counts, so
    a popular product's traffic is folded before it meets in one place.
    """
    steps = {"visitors": "PageVisited", "reviewers": "CheckedProductReviews", "basket_users": "AddedBasket"}
    seen = events.select(
        F.col("Attributes.ProductId").alias("ProductId"),
        "UserId",
        *[F.coalesce(F.col("EventName") == name, F.lit(False)).alias(step) for step, name in steps.items()],
        F.lit(False).alias("buyers"),
    )
    bought = order_lines(valid_purchases(purchases), ["UserId"], ["ProductId"])
    bought = bought.select("ProductId", "UserId", *[F.lit(False).alias(step) for step in steps], F.lit(True).alias("buyers"))
    flags = [*steps, "buyers"]
    people = seen.unionByName(bought).where("ProductId is not null").groupBy("ProductId", "UserId")
    people = people.agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    people = people.withColumn("basket_buyers", F.col("basket_users") & F.col("buyers"))
    counts = [F.count_if(F.col("UserId").isNotNull() & F.col(flag)).alias(flag) for flag in [*flags, "basket_buyers"]]
    return people.groupBy("ProductId").agg(*counts).withColumn("basket_conversion", F.try_divide("basket_buyers", "basket_users"))


def abandoned_baskets(events: DataFrame, purchases: DataFrame, as_of: Column | None = None, wait: str = "24 hours") -> DataFrame:
    """``UserId, ProductId, last_added`` of products put in the basket and not bought from then on.

    Both inputs are decoded records with their ``msg_time``, which is the time
    that counts. ``as_of`` defaults to the latest one. Only baskets left
    for ``wait`` by then are reported.
    """
    if as_of is None:
        as_of = events.select("msg_time").union(purchases.select("msg_time")).agg(F.max("msg_time")).scalar()
    added = events.where((F.col("EventName") == "AddedBasket") & F.col("UserId").isNotNull())
    added = added.select("UserId", F.col("Attributes.ProductId").alias("ProductId"), "msg_time").where("ProductId is not null")
    bought = order_lines(valid_purchases(purchases), ["UserId", "msg_time"], ["ProductId"])
    latest = [
        rows.where(F.col("msg_time") <= as_of).groupBy("UserId", "ProductId").agg(F.max("msg_time").alias(name))
        for rows, name in ((added, "last_added"), (bought, "last_bought"))
    ]
    left = latest[0].where(F.col("last_added") <= as_of - F.expr(f"INTERVAL {wait}")).join(latest[1], ["UserId", "ProductId"], "left")
    return left.where("last_bought is null or last_bought < last_added").select("UserId", "ProductId", "last_added")


def customer_recommendations(purchases: DataFrame, k: int = 10, depths: tuple[int, ...] = (30, 600)) -> DataFrame:
    """The ``k`` products each customer has not bought that share most baskets with what they have.

    Popular products have very many buyers and very many partners, so not
    every partner is scored for every buyer. A pass sums up the strongest
    partners of each product, as many as its depth says. What the partners
    behind can add is bounded by the first count among them, and only products
    that can reach the best ``k`` within that bound get their full score. Customers for
    whom the bound decides nothing go on to the next depth, and after the last
    one they are scored over all partners. Steps in between are kept in the shared folder.
    """
    own = order_lines(valid_purchases(purchases), ["UserId"], ["ProductId"]).where("ProductId is not null").distinct()
    partners = _ranked_partners(purchases)
    open_rows, parts = own, []
    for depth in depths:
        likely = _likely_products(open_rows, partners, depth, k)
        bounded = likely.where("slack > 0").select("UserId", "ProductId")
        cut = open_rows.join(partners.where(F.col("place") == depth + 1).select("ProductId"), "ProductId")
        behind = partners.where(F.col("place") > depth).select(F.col("ProductId").alias("owned"), F.col("other").alias("ProductId"), "n")
        missing = bounded.join(cut.select("UserId", F.col("ProductId").alias("owned")), "UserId").join(behind, ["owned", "ProductId"])
        parts += [likely.select("UserId", "ProductId", F.col("low").alias("n")), missing.select("UserId", "ProductId", "n")]
        undecided = cut.select("UserId").distinct().join(bounded, "UserId", "left_anti")
        open_rows = _stored(open_rows.join(undecided, "UserId"))
    parts.append(open_rows.join(partners, "ProductId").select("UserId", F.col("other").alias("ProductId"), "n"))

    scores = reduce(DataFrame.unionByName, parts).groupBy("UserId", "ProductId").agg(F.sum("n").alias("Score"))
    rank = F.row_number().over(Window.partitionBy("UserId").orderBy(F.desc("Score"), "ProductId"))
    fresh = scores.join(own, ["UserId", "ProductId"], "left_anti").withColumn("rank", rank)
    return fresh.where(F.col("rank") <= k).select("UserId", "rank", "ProductId", "Score")


def _ranked_partners(purchases: DataFrame) -> DataFrame:
    """``ProductId, other, n, place``: the partners of each product, most shared baskets first."""
    pairs = basket_pairs(order_items(purchases)).groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(*[F.struct(F.col(x).alias("one"), F.col(y).alias("other")) for x, y in (("ProductA", "ProductB"), ("ProductB", "ProductA"))])
    partners = pairs.select(F.inline(both).alias("ProductId", "other"), "n")
    place = F.row_number().over(Window.partitionBy("ProductId").orderBy(F.desc("n"), "other"))
    return _stored(partners.withColumn("place", place))


def _likely_products(own: DataFrame, partners: DataFrame, depth: int, k: int) -> DataFrame:
    """``UserId, ProductId, low, slack``: products that can be among a customer's best ``k``, where that is decided.

    ``low`` is their score over the first ``depth`` partners of what the customer
    has, ``slack`` what the partners behind can add at most to any product.
    A customer's lists travel whole and are opened where all of them have met.
    """
    first = F.when(F.col("place") <= depth, F.struct("other", "n"))
    behind = F.col("place") > depth
    lists = partners.where(F.col("place") <= depth + 1).groupBy("ProductId").agg(
        F.collect_list(first).alias("first"),
        F.coalesce(F.max(F.when(behind, F.col("n"))), F.lit(0)).alias("next"),
        F.max(F.when(behind, F.col("other"))).alias("last"),
    )
    itself = F.array(F.struct(F.col("ProductId").alias("other"), F.lit(None).cast("bigint").alias("n")))
    met = own.join(lists, "ProductId").select("UserId", "next", "last", F.concat("first", itself).alias("all")).repartition("UserId")
    seen = met.select("UserId", "next", "last", F.inline("all").alias("ProductId", "n")).groupBy("UserId", "ProductId")
    owned = F.col("n").isNull()
    seen = seen.agg(
        F.sum("n").alias("low"),
        F.sum(F.col("n") - F.col("next")).alias("above"),
        F.bool_or(owned).alias("owned"),
        F.max(F.when(owned, F.col("next"))).alias("next"),
        F.max(F.when(owned, F.col("last"))).alias("last"),
    )
    best_first = Window.partitionBy("UserId").orderBy("owned", F.desc("low"), "ProductId")
    everything = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = seen.select(
        "UserId", "ProductId", "low", "above", "owned",
        F.row_number().over(best_first).alias("place"),
        F.nth_value(F.struct("owned", "low", "ProductId"), k).over(everything).alias("kth"),
        F.sum("next").over(everything).alias("slack"),
        F.max("last").over(everything).alias("last"),
    )
    # A product behind all cuts that reaches the slack has the id ``last`` or a later one.
    ahead = (F.col("kth.low") > F.col("slack")) | ((F.col("kth.low") == F.col("slack")) & (F.col("kth.ProductId") < F.col("last")))
    within = ~F.col("kth.owned") & ahead & (F.col("above") + F.col("slack") >= F.col("kth.low"))
    kept = ranked.where(~F.col("owned") & F.when(F.col("slack") == 0, F.col("place") <= k).otherwise(within))
    return _stored(kept.select("UserId", "ProductId", "low", "slack"))


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared folder and read back."""
    folder = run_folder(df.sparkSession, "customer_recommendations")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def current_orders(purchases: DataFrame) -> DataFrame:
    """One row per order: its newest version, with the number of versions it has had.

    Equal rows are re-sends of one version, which dates from the first batch
    that brought it. Rows with the empty OrderId name no order and are left out.
    """
    rows = valid_purchases(purchases).where("OrderId != ''")
    versions = rows.groupBy(*schemas.PURCHASE_COLUMNS).agg(F.min("batch_id").alias("batch_id"))
    columns = ["SessionId", "UserId", "TimeStamp", "TotalPrice", "PaymentType", "Products", "batch_id"]
    newest = F.max_by(F.struct(*columns), F.struct("batch_id", "TotalPrice")).alias("row")
    return versions.groupBy("OrderId").agg(newest, F.count(F.lit(1)).alias("versions")).select("OrderId", "row.*", "versions")


def _json_value(value: Column) -> Column:
    """A text or null as JSON."""
    whole = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    return F.substring(whole, 6, F.length(whole) - 6)


def _json_number(value: Column) -> Column:
    """A number as JSON, NaN as a bare token; nulls and infinite amounts are null."""
    return F.when(value.isNull() | (F.abs(value) == float("inf")), "null").otherwise(value.cast("string"))


def _json_object(fields: dict[str, Column]) -> Column:
    parts = [F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def purchase_message_value() -> Column:
    """A stored purchase as the JSON message it came from: null fields kept, times in UTC."""
    time = F.col("TimeStamp")
    second = F.pmod(F.unix_seconds(time), F.lit(_DAY_SECONDS))
    clock = F.format_string(
        "T%02d:%02d:%02d.%06d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60, F.pmod(F.unix_micros(time), F.lit(1_000_000))
    )

    def product(p: Column) -> Column:
        fields = {"ProductId": _json_value(p["ProductId"])}
        fields |= {name: _json_number(p[name]) for name in ("ItemCount", "ItemPrice", "ItemDiscount")}
        return F.when(p.isNull(), "null").otherwise(_json_object(fields))

    products = F.concat(F.lit("["), F.array_join(F.transform("Products", product), ","), F.lit("]"))
    fields = {name: _json_value(F.col(name)) for name in schemas.PURCHASE_COLUMNS}
    fields["TimeStamp"] = _json_value(F.when(time.isNotNull(), F.concat(utc_day(time).cast("string"), clock)))
    fields["TotalPrice"] = _json_number(F.col("TotalPrice"))
    fields["Products"] = F.coalesce(products, F.lit("null"))
    return _json_object(fields)
