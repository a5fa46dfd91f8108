"""Streaming jobs over the order change stream (purchases rows in arrival order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.orders import CURRENT_ORDER_COLUMNS, reduce_to_latest
from quayside.sinks import upsert
from quayside.sinks.staged import read_if_exists, write_batch
from quayside.streaming.common import batch_key, run_available_now

PURCHASES_SCHEMA = ("transaction_id bigint, customer_id bigint, transaction_status string, payment_method string, "
                    "shipping_fee decimal(18,2), discount decimal(18,2), currency string, created_at timestamp_ntz, "
                    "updated_at timestamp_ntz, received_at timestamp_ntz")
MONEY = "decimal(18,2)"


COMPACT_EVERY = 50


def _merge_batches(table: upsert.KeyedTable, changes=lambda batch: batch):
    """A batch handler that merges each micro-batch into a keyed table and compacts it now and then."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(changes(batch), batch_key(batch.sparkSession, batch_id))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()
    return handle


def order_status_upsert(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Merge every micro-batch of changes into the current-orders table (latest change wins)."""
    table = upsert.KeyedTable(spark, f"{root}/current_orders", reduce_to_latest)
    run_available_now(stream, _merge_batches(table), f"{root}/checkpoint")
    return table.read().select(*CURRENT_ORDER_COLUMNS)


def revenue_hourly(spark: SparkSession, stream: DataFrame, totals: DataFrame, root: str) -> DataFrame:
    """Revenue per hour of completion; a late row with an earlier completion time moves its order.

    Completion times are kept per order (earliest 'Completed' change) in a
    keyed table; the hourly figures are then read from that table.
    """
    def earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("transaction_id").agg(F.min("completed_at").alias("completed_at"))

    def completions(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("transaction_status") == "Completed").select("transaction_id", F.col("updated_at").alias("completed_at"))

    table = upsert.KeyedTable(spark, f"{root}/completions", earliest)
    run_available_now(stream, _merge_batches(table, completions), f"{root}/checkpoint")
    done = table.read()
    if done is None:
        done = spark.createDataFrame([], "transaction_id bigint, completed_at timestamp_ntz")
    joined = done.join(totals.select("transaction_id", "total_amount"), "transaction_id", "left")
    return joined.groupBy(F.date_trunc("hour", "completed_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("revenue"))


def stock_levels(spark: SparkSession, stream: DataFrame, lines: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Stock per product reduced by each order once, when its first change arrives.

    The stream remembers which orders it has seen.  Each batch writes the units
    that its new orders take, in a folder of its own; their sum is the state.
    """
    taken_dir = f"{root}/taken"
    wanted = lines.select("transaction_id", "line_no", "product_id", "quantity")

    def handle(batch: DataFrame, batch_id: int) -> None:
        taken = wanted.join(batch, "transaction_id", "left_semi").distinct().groupBy("product_id").agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
        write_batch(taken, taken_dir, batch_key(batch.sparkSession, batch_id))

    run_available_now(stream.select("transaction_id").dropDuplicates(), handle, f"{root}/checkpoint")
    taken = read_if_exists(spark, taken_dir)
    if taken is None:
        taken = spark.createDataFrame([], "product_id bigint, units bigint")
    taken = taken.groupBy("product_id").agg(F.sum("units").alias("units_ordered"))
    return products.select("product_id", "available_stock").join(taken, "product_id", "left").select(
        "product_id", "available_stock", F.coalesce("units_ordered", F.lit(0)).cast("bigint").alias("units_ordered"),
        F.greatest(F.lit(0), F.col("available_stock") - F.coalesce("units_ordered", F.lit(0))).cast("bigint").alias("stock_left"))
