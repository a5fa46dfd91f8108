"""Reporting jobs: the sales mart, uniform catalogue names, pseudonymous orders and the demand forecast."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import capitalize
from quayside.operators import customers, demand, orders, privacy
from quayside.session import run_dir
from quayside.sources.tables import read_table

SECRET_SETTING = "spark.quayside.tokenSecret"


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write order-line facts beside the customer and product dimensions, and read the facts back.

    Each line names the version of the customer's details that was valid when
    the order was placed, so an order keeps its details when the customer moves.
    """
    root = run_dir(spark, "sales_mart")
    customers.customer_history(read_table(spark, folder, "customer_profiles")).write.parquet(f"{root}/customers")
    read_table(spark, folder, "products").write.parquet(f"{root}/products")
    versions = spark.read.parquet(f"{root}/customers").select(F.col("customer_id").alias("_customer"), F.col("version_no").alias("customer_version"), "valid_from", "valid_to")
    placed = orders.current_orders(read_table(spark, folder, "purchases"))
    valid = (F.col("customer_id") == F.col("_customer")) & (F.col("valid_from") <= F.col("created_at")) \
        & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to")))
    lines = orders.price_lines(read_table(spark, folder, "purchase_lines"), read_table(spark, folder, "products"))
    lines.join(placed.join(versions, valid, "left"), "transaction_id").select(
        "transaction_id", "line_no", "product_id", "quantity", "total_price", "customer_id", "customer_version",
        "transaction_status", "payment_method", F.to_date("created_at").alias("order_day")).write.parquet(f"{root}/order_lines")
    return spark.read.parquet(f"{root}/order_lines")


def capitalize_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with names trimmed, their first letter in upper case and the rest in lower case."""
    products = read_table(spark, folder, "products")
    name = F.regexp_replace("product_name", r"(?U)^\s+|\s+$", "")
    return products.select("product_id", capitalize(name).alias("product_name"), "description", "price", "available_stock", "category")


def pseudonymise_staged_orders(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Staged orders with tokens in place of names, e-mails, phones and addresses.

    The secret comes from the argument or the session setting
    ``spark.quayside.tokenSecret``.  Without either, a new one is drawn, and
    tokens can be joined within this result only.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return privacy.pseudonymised(read_table(spark, folder, "transaction_exports"), secret)


def forecast_weekly_demand(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2026, 6, 6)) -> DataFrame:
    """Units of each product ordered in each of the four weeks from ``start``, beside a forecast made before it."""
    placed = orders.current_orders(read_table(spark, folder, "purchases")).select("transaction_id", "created_at")
    lines = orders.distinct_lines(read_table(spark, folder, "purchase_lines"))
    return demand.weekly_forecast(lines.join(placed, "transaction_id"), read_table(spark, folder, "products").select("product_id").distinct(), start)
