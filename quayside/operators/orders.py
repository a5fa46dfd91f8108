"""Order change log -> current orders -> priced, totalled and assembled orders.

Every reduction here is a ``groupBy`` with ``min_by``/``sum``/``collect_list``,
so Spark combines map-side before the shuffle.  The line-side rollups and the
current-orders reduction are both keyed by ``transaction_id``, so their join
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import money_text, ntz_micros

MONEY = "decimal(18,2)"

CURRENT_ORDER_COLUMNS = [
    "transaction_id", "customer_id", "transaction_status", "payment_method",
    "shipping_fee", "discount", "currency", "created_at", "updated_at",
]

ITEM_FIELDS = ["product_id", "product_name", "category", "quantity", "unit_price", "total_price"]


def latest_change_order(df: DataFrame) -> Column:
    """Ascending sort key that puts the newest change of an order first.

    Greatest updated_at, then greatest received_at, then the status first in
    alphabetical order.  Rows still tied prefer known values (nulls last) in
    the remaining columns, so the choice is repeatable.
    """
    rest = []
    for c in ("customer_id", "payment_method", "shipping_fee", "discount", "currency", "created_at"):
        rest += [F.col(c).isNull(), F.col(c)]
    return F.struct(-ntz_micros(F.col("updated_at")), -ntz_micros(F.col("received_at")),
                    F.col("transaction_status"), *rest)


def reduce_to_latest(changes: DataFrame) -> DataFrame:
    """One row per transaction_id: its latest change, with received_at kept for later merges.

    ``min_by`` is an ordinary aggregate, so partial aggregation runs before the
    shuffle and exact repeats cost nothing.  The result does not depend on row
    order, and reducing (old result + new changes) equals reducing everything.
    """
    keep = CURRENT_ORDER_COLUMNS[1:] + ["received_at"]
    reduced = changes.groupBy("transaction_id").agg(
        F.min_by(F.struct(*keep), latest_change_order(changes)).alias("row"))
    return reduced.select("transaction_id", "row.*")


def current_orders(purchases: DataFrame) -> DataFrame:
    """The current state of every order in the change log (the documented columns only)."""
    return reduce_to_latest(purchases).select(*CURRENT_ORDER_COLUMNS)


def distinct_lines(purchase_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once."""
    return purchase_lines.select("transaction_id", "line_no", "product_id", "quantity").distinct()


def price_lines(purchase_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with the product's name, category, unit price and the exact line total.

    Unknown products keep their line with null product fields.  The planner
    picks broadcast or a skew-split sort-merge join from the catalogue's size.
    """
    catalogue = products.select(
        "product_id", "product_name", "category", F.col("price").cast(MONEY).alias("unit_price"))
    lines = distinct_lines(purchase_lines)
    priced = lines.join(catalogue, "product_id", "left")
    return priced.select(
        "transaction_id", "line_no", "product_id", "quantity", "product_name", "category",
        "unit_price", (F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("total_price"))


def line_rollup(priced: DataFrame) -> DataFrame:
    """Per transaction: line count, subtotal (null if any line total is null) and ordered items.

    One aggregation serves totals, nested items and the assembled record.  An
    order holds a handful of lines, so each collected list stays small.
    """
    item = F.struct(
        "line_no", F.col("product_id"), F.col("quantity"),
        *[F.col(c) for c in ITEM_FIELDS if c not in ("product_id", "quantity")])
    return priced.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.when(F.count_if(F.col("total_price").isNull()) > 0, F.lit(None).cast(MONEY))
         .otherwise(F.sum("total_price")).cast(MONEY).alias("subtotal"),
        F.array_sort(F.collect_list(item)).alias("sorted_items"),
    ).select(
        "transaction_id", "line_count", "subtotal",
        F.transform("sorted_items", lambda i: F.struct(*[i[c].alias(c) for c in ITEM_FIELDS])).alias("items"),
    )


def order_totals(current: DataFrame, priced: DataFrame) -> DataFrame:
    """Subtotal plus shipping minus discount per current order, with no floor."""
    rollup = line_rollup(priced).select("transaction_id", "line_count", "subtotal")
    joined = current.select("transaction_id", "shipping_fee", "discount").join(rollup, "transaction_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.when(F.col("line_count").isNull(), F.lit(0).cast(MONEY)))
    return joined.select(
        "transaction_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        subtotal.cast(MONEY).alias("subtotal"),
        F.col("shipping_fee").cast(MONEY).alias("shipping_fee"),
        F.col("discount").cast(MONEY).alias("discount"),
        (subtotal + F.col("shipping_fee") - F.col("discount")).cast(MONEY).alias("total_amount"),
    )


def nest_line_items(current: DataFrame, priced: DataFrame) -> DataFrame:
    """Each current order's items in line order; an order without lines gets an empty array."""
    rollup = line_rollup(priced).select("transaction_id", "items")
    joined = current.select("transaction_id").join(rollup, "transaction_id", "left")
    empty = F.array().cast(rollup.schema["items"].dataType)
    return joined.select("transaction_id", F.coalesce("items", empty).alias("items"))


def details_text(items: Column) -> Column:
    """'<name> (ID: <id>), Quantity: <q>, Total: <amount>' per item, joined by '; '."""
    def render(i: Column) -> Column:
        return F.concat(
            F.coalesce(i["product_name"], F.lit("")), F.lit(" (ID: "),
            F.coalesce(i["product_id"].cast("string"), F.lit("")), F.lit("), Quantity: "),
            F.coalesce(i["quantity"].cast("string"), F.lit("")), F.lit(", Total: "),
            F.coalesce(money_text(i["total_price"]), F.lit("")))
    return F.array_join(F.transform(items, render), "; ")


def flatten_details(nested: DataFrame) -> DataFrame:
    """The readable one-line rendering of each order's items."""
    return nested.select("transaction_id", details_text(F.col("items")).alias("transaction_details"))


def assemble_transactions(current: DataFrame, customers: DataFrame, priced: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The denormalised 13-column order record, followed by the columns ``also`` of the current order.

    Joins the per-order rollup on transaction_id (already co-partitioned with
    the current-orders reduction), then the current customer on customer_id,
    where AQE splits the partition of a customer holding many orders.
    """
    rollup = line_rollup(priced)
    orders = current.join(rollup, "transaction_id", "left")
    people = customers.select(
        "customer_id",
        F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull(),
               F.concat_ws(" ", "first_name", "last_name")).alias("customer_name"),
        "email", "phone", F.replace(F.col("address"), F.lit("\n"), F.lit(", ")).alias("address"),
    )
    joined = orders.join(people, "customer_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.when(F.col("line_count").isNull(), F.lit(0).cast(MONEY)))
    empty = F.array().cast(rollup.schema["items"].dataType)
    return joined.select(
        "transaction_id", "customer_id",
        "customer_name",
        "email", "phone", "address", "transaction_status", "payment_method",
        (subtotal + F.col("shipping_fee") - F.col("discount")).cast(MONEY).alias("total_amount"),
        F.lit("USD").alias("currency"),
        F.col("shipping_fee").cast(MONEY).alias("shipping_fee"),
        F.col("discount").cast(MONEY).alias("discount"),
        F.coalesce("items", empty).alias("transaction_details"), *also,
    )


def revenue_restatements(purchases: DataFrame, priced: DataFrame) -> DataFrame:
    """How the completed orders and revenue of each order day changed with every date on which order changes arrived.

    Changes are first reduced to one row for each order and date of arrival.  A
    running minimum over these gives what was known of the order on each date,
    and the difference to the date before goes to the order's day.  So no date
    is ever computed from all orders again.
    """
    known_on = F.to_date("received_at").alias("known_on")
    row = F.struct("transaction_status", "shipping_fee", "discount", "created_at")
    arrived = purchases.groupBy("transaction_id", known_on).agg(F.min(F.struct(latest_change_order(purchases).alias("order"), row.alias("row"))).alias("latest"))
    so_far = Window.partitionBy("transaction_id").orderBy("known_on")
    known = arrived.select("transaction_id", "known_on", F.min("latest").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["row"].alias("row"))
    known = known.join(line_rollup(priced).select("transaction_id", "line_count", "subtotal"), "transaction_id", "left")
    subtotal = F.coalesce("subtotal", F.when(F.col("line_count").isNull(), F.lit(0).cast(MONEY)))
    total = (subtotal + F.col("row.shipping_fee") - F.col("row.discount")).cast(MONEY)
    counted = F.when(F.col("row.transaction_status") == "Completed", F.struct(
        F.to_date("row.created_at").alias("order_day"), F.coalesce(total, F.lit(0).cast(MONEY)).alias("revenue")))
    changes = known.select("transaction_id", "known_on", counted.alias("now")).withColumn("before", F.lag("now").over(so_far))
    moves = F.array(F.struct("now.order_day", F.lit(1).alias("orders"), "now.revenue"),
                    F.struct("before.order_day", F.lit(-1).alias("orders"), (-F.col("before.revenue")).cast(MONEY).alias("revenue")))
    daily = changes.select("known_on", F.inline(moves)).where("order_day is not null").groupBy("order_day", "known_on") \
        .agg(F.sum("orders").alias("more"), F.sum("revenue").cast(MONEY).alias("change")).where("more != 0 or change != 0")
    of_day = Window.partitionBy("order_day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_day", "known_on", F.sum("more").over(of_day).alias("orders"), F.sum("change").over(of_day).cast(MONEY).alias("revenue"), "change")
