"""Running stock per product as sale lines consume it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.orders import distinct_lines
from quayside.operators.ranking import bucketed_running, even_blocks


def deplete_stock(purchase_lines: DataFrame, products: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Stock left after each sale line, floored at zero, whatever the order status.

    The floored recurrence s_i = max(0, s_{i-1} - q_i) has the closed form
    (S - C_i) + max(0, max_{j<=i} C_j - S) with C the running quantity sum, so
    it is a running sum plus a running maximum.  Both are computed per
    (product, block of about ``block_lines`` lines) in parallel and carried across blocks,
    so a product on a large share of lines never sits in one task.
    """
    lines = distinct_lines(purchase_lines).join(
        products.select("product_id", "available_stock"), "product_id")
    lines = lines.withColumn("_q", F.coalesce(F.col("quantity"), F.lit(0)))
    order = [F.col("transaction_id"), F.col("line_no"), F.col("quantity").asc_nulls_first()]
    block = even_blocks(purchase_lines, "transaction_id", block_lines)
    run = bucketed_running(lines, "product_id", block, order, "_q", "_sum", "_max")
    stock = (F.col("available_stock") - F.col("_sum")) + F.greatest(F.lit(0), F.col("_max") - F.col("available_stock"))
    return run.select("transaction_id", "line_no", "product_id", "quantity", stock.cast("bigint").alias("stock_after"))


def stockout_alerts(depleted: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock reaches zero, the first line where it does, and units sold beyond stock."""
    first_key = F.struct("transaction_id", "line_no", F.col("quantity").isNotNull(), "quantity")
    per = depleted.groupBy("product_id").agg(
        F.min_by(F.struct("transaction_id", "line_no"), F.when(F.col("stock_after") == 0, first_key)).alias("_z"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_ordered"))
    per = per.where(F.col("_z").isNotNull())
    return per.join(products.select("product_id", "product_name", "available_stock"), "product_id").select(
        "product_id", "product_name", "available_stock",
        F.col("_z.transaction_id").alias("first_zero_transaction_id"), F.col("_z.line_no").alias("first_zero_line_no"),
        "units_ordered",
        F.greatest(F.lit(0), F.col("units_ordered") - F.col("available_stock")).cast("bigint").alias("units_short"))
