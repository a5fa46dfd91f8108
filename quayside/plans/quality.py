"""Data-quality jobs: repeated rows, catalogue name clashes and staged-order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import exports_check
from quayside.session import run_dir
from quayside.sources.tables import read_table

SOURCE_TABLES = ["landed_files", "posts", "customer_profiles", "products", "purchases",
                 "purchase_lines", "transaction_exports"]


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exports_check.exact_duplicate_rows({t: read_table(spark, folder, t) for t in SOURCE_TABLES})


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return exports_check.product_name_conflicts(read_table(spark, folder, "products"))


def cast_transaction_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid rows; invalid rows go to a quarantine table with their failing columns."""
    valid, quarantine = exports_check.cast_transaction_exports(read_table(spark, folder, "transaction_exports"))
    quarantine.write.parquet(run_dir(spark, "export_quarantine") + "/quarantine")
    return valid


def parse_transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    return exports_check.parse_transaction_details(read_table(spark, folder, "transaction_exports"))


def reconcile_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    return exports_check.reconcile_export_totals(read_table(spark, folder, "transaction_exports"))
