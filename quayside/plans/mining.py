"""Co-purchase mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import mining
from quayside.operators.orders import current_orders
from quayside.session import partition_together
from quayside.sources.tables import read_table


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    purchases, lines = partition_together("transaction_id", *(read_table(spark, folder, name) for name in ("purchases", "purchase_lines")))
    return mining.baskets(current_orders(purchases), lines)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return mining.frequent_itemsets(_baskets(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return mining.association_rules(_baskets(spark, folder))


def product_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return mining.pair_cooccurrence(_baskets(spark, folder))
