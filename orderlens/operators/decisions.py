"""Tables behind decisions on delivery promises, shipping offers, warehouses, stock and campaigns.

Rows are summed by order, route or state before they meet other tables, so a busy route or order
costs one row. Windows without a partition run over tables that are small by nature: one row a
day, a state or a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import MICROS_PER_DAY, delivery_accuracy
from orderlens.operators.cleaning import delivered_orders, drop_repeats

# Orders with these statuses are still under way.
OPEN_STATUSES = ("shipped", "processing", "invoiced", "created")
SEGMENTS_TO_WIN_BACK = ("At Risk", "Lost")
# Months whose sales give a category's share of next month's.
SHARE_MONTHS = 12


def _micros(start: str, end: str):
    """Microseconds between two times, in a type whose sum over any table stays exact."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("decimal(20,0)")


def _mean_days(micros, n):
    return F.try_divide(micros.cast("double"), n.cast("double")) / float(MICROS_PER_DAY)


def delivery_promises(orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and customer state: the delivery time promised, and the shortest one, in whole
    days, that would have been kept as often.

    An order counts once on a route, whatever it holds.
    """
    origins = (
        order_items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    taken = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    by_days = (
        orders_clean.join(customers.select("customer_id", "customer_state"), "customer_id")
        .join(origins, "order_id")
        .groupBy("seller_state", "customer_state", F.greatest(F.ceil(taken / F.lit(MICROS_PER_DAY)), F.lit(0)).alias("days"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(delivery_accuracy() >= 0).alias("on_time"),
            F.sum(_micros("order_purchase_timestamp", "order_estimated_delivery_date")).alias("promised"),
        )
    )
    # A route has one row for each number of days that an order took.
    route = Window.partitionBy("seller_state", "customer_state")
    kept = by_days.withColumns(
        {"within": F.sum("n").over(route.orderBy("days")), "needed": F.sum("on_time").over(route)}
    )
    return kept.groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("orders"),
        F.sum("on_time").alias("on_time_orders"),
        _mean_days(F.sum("promised"), F.sum("n")).alias("promised_days"),
        F.min(F.when((F.col("needed") > 0) & (F.col("within") >= F.col("needed")), F.col("days"))).cast("int").alias("possible_days"),
    )


def free_shipping_offer(orders_clean: DataFrame, order_items: DataFrame, min_spends=(120, 150)) -> DataFrame:
    """For each minimum spend: the orders that reach it and the freight they would no longer pay,
    and the orders below it that would save at least what the missing goods cost."""
    orders = (
        drop_repeats(order_items)
        .join(orders_clean.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("price").alias("goods"), F.sum("freight_value").alias("freight"))
    )
    goods, freight = F.col("goods"), F.col("freight")

    def offer(spend: int):
        reached = goods >= spend
        return F.struct(
            F.lit(spend).cast("int").alias("min_spend"),
            F.count_if(reached).alias("orders_reaching"),
            F.coalesce(F.sum(F.when(reached, freight)).cast("double"), F.lit(0.0)).alias("freight_waived"),
            F.count_if(~reached).alias("orders_below"),
            F.count_if(~reached & (F.lit(spend) - goods <= freight)).alias("orders_tempted"),
        )

    return orders.agg(F.array(*[offer(int(s)) for s in min_spends]).alias("offers")).select(F.inline("offers"))


def warehouse_sites(orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per customer state: what units from sellers of other states would have saved in freight and
    days at the averages of units sold within a state."""
    units = (
        drop_repeats(order_items)
        .select("order_id", "seller_id", "freight_value")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .join(
            orders_clean.join(customers.select("customer_id", "customer_state"), "customer_id").select(
                "order_id", "customer_state", _micros("order_purchase_timestamp", "order_delivered_customer_date").alias("micros")
            ),
            "order_id",
        )
    )
    local = F.col("seller_state") == F.col("customer_state")
    sums = {}
    for kind, which in (("local", local), ("remote", ~local)):
        sums[f"{kind}_units"] = F.count_if(which)
        sums[f"{kind}_sum"] = F.sum(F.when(which, F.col("freight_value")))
        sums[f"{kind}_micros"] = F.sum(F.when(which, F.col("micros")))
    states = units.groupBy("customer_state").agg(*[c.alias(name) for name, c in sums.items()])

    everywhere = Window.partitionBy()
    local_units = F.sum("local_units").over(everywhere)
    usual_freight = F.try_divide(F.sum("local_sum").over(everywhere).cast("double"), local_units.cast("double"))
    usual_days = _mean_days(F.sum("local_micros").over(everywhere), local_units)
    remote, remote_sum = F.col("remote_units"), F.col("remote_sum").cast("double")
    return states.select(
        "customer_state",
        "local_units",
        "remote_units",
        F.try_divide(remote_sum, remote.cast("double")).alias("remote_freight"),
        (F.coalesce(remote_sum, F.lit(0.0)) - remote * usual_freight).alias("freight_saving"),
        (_mean_days(F.col("remote_micros"), remote) - usual_days).alias("days_saving"),
    )


def unrealised_revenue(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """For every day: orders placed but not delivered by then, and what was paid for them.

    ``orders`` are raw order rows. Orders count from the day of purchase to the day before delivery;
    canceled ones, and those without a delivery date though delivered, don't count.
    """
    columns = ("order_id", "order_purchase_timestamp")
    delivered = delivered_orders(orders).select(*columns, F.col("order_delivered_customer_date").alias("delivered"))
    under_way = orders.where(F.col("order_status").isin(*OPEN_STATUSES)).select(*columns)
    by_order = (
        delivered.unionByName(under_way, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.to_date(F.min("order_purchase_timestamp")).alias("opened"),
            F.to_date(F.max("order_purchase_timestamp")).alias("last_bought"),
            F.to_date(F.min("delivered")).alias("closed"),
        )
    )
    paid = F.coalesce("order_total", F.lit(0)).cast("decimal(28,2)")
    changes = (
        by_order.join(totals.select("order_id", "order_total"), "order_id", "left")
        .where(F.col("closed").isNull() | (F.col("closed") > F.col("opened")))
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("opened").alias("day"), F.lit(1).alias("n"), paid.alias("revenue")),
                    F.struct(F.col("closed").alias("day"), F.lit(-1).alias("n"), (-paid).alias("revenue")),
                )
            )
        )
        .groupBy("day")
        .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    )
    days = by_order.agg(F.explode(F.sequence(F.min("opened"), F.max("last_bought"))).alias("day"))
    so_far = Window.orderBy("day")
    return days.join(changes, "day", "left").select(
        "day",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("double").alias("open_revenue"),
    )


def stock_forecast(orders: DataFrame, order_items: DataFrame, products_clean: DataFrame, month: str) -> DataFrame:
    """Units of each category expected in ``month`` (``yyyy-MM``), from those ordered before it.

    The total is that of the month before, shared out as in the last ``SHARE_MONTHS`` months: one
    month's sales of a small category say little about the next.
    """
    start = F.lit(f"{month}-01").cast("timestamp_ntz")
    placed = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("placed")).where(F.col("placed") < start)

    def since(months: int):
        return F.count_if(F.col("placed") >= start - F.expr(f"INTERVAL {months} MONTH")).cast("double")

    units = drop_repeats(order_items).select("order_id", "product_id").join(placed, "order_id")
    by_category = (
        units.join(products_clean.select("product_id", "product_category_name_english"), "product_id")
        .groupBy("product_category_name_english")
        .agg(since(SHARE_MONTHS).alias("lately"), since(1).alias("last_month"))
    )
    everything = Window.partitionBy()
    share = F.try_divide(F.col("lately"), F.sum("lately").over(everything))
    expected = F.coalesce(F.sum("last_month").over(everything) * share, F.lit(0.0))
    return by_category.select("product_category_name_english", expected.alias("expected_units"))


def reactivation_list(
    segments: DataFrame, orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame, products_clean: DataFrame
) -> DataFrame:
    """The people to win back, with the number of units and the last purchase of each category
    that they have bought; those without a known product have one row without a category."""
    people = segments.where(F.col("Segment").isin(*SEGMENTS_TO_WIN_BACK)).select("customer_unique_id", "Segment", "Monetary")
    bought = (
        orders_clean.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max("order_purchase_timestamp").alias("bought"))
    )
    by_category = (
        drop_repeats(order_items)
        .join(products_clean.select("product_id", "product_category_name_english"), "product_id")
        .groupBy("order_id", "product_category_name_english")
        .agg(F.count("*").alias("units"))
        .join(bought, "order_id")
        .groupBy("customer_unique_id", "product_category_name_english")
        .agg(F.sum("units").alias("units"), F.max("bought").alias("last_bought"))
    )
    return people.join(by_category, "customer_unique_id", "left").select(
        "customer_unique_id",
        "Segment",
        "Monetary",
        "product_category_name_english",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        "last_bought",
    )
