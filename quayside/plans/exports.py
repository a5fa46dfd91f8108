"""Export jobs and the end-to-end order slice (assemble -> CSV -> staged Parquet -> read back)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import staging
from quayside.plans.orders import assemble_transactions
from quayside.plans.landing import stage_feed
from quayside.sinks import exports
from quayside.session import run_dir
from quayside.sources.landing import read_files
from quayside.sources.tables import read_table


def _order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exports.transactions_csv_rows(assemble_transactions(spark, folder, also=("created_at",)))


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_transactions_csv(spark, _order_rows(spark, folder), run_dir(spark, "export_csv"))


def _json_feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts").where(F.col("feed") == "json")


def export_posts_txt(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_posts_txt(spark, _json_feed_posts(spark, folder), run_dir(spark, "export_txt"))


def export_posts_json(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_posts_json(spark, _json_feed_posts(spark, folder), run_dir(spark, "export_json"))


def staged_orders_first_100(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Assemble orders, export them as CSV, stage the files to Parquet as text, return the first n by id."""
    root = run_dir(spark, "order_slice")
    exports.write_transactions_csv(_order_rows(spark, folder), f"{root}/export")
    staged = stage_feed(spark, read_files(spark, f"{root}/export", "csv"), "csv", root, "0")
    first = staged.orderBy(F.col("transaction_id").cast("decimal(38,0)")).limit(n)
    return first.select(*staging.ORDER_COLUMNS)
