"""Checks over the staged order CSV rows: typing, detail parsing and total reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import AMOUNT_PATTERN, read_amount, read_bigint

MONEY = "decimal(18,2)"
# Canonical order statuses and payment methods, matched ignoring case.
STATUSES = ["Completed", "Pending", "Cancelled"]
METHODS = ["Credit Card", "PayPal", "Bank Transfer"]

# One flattened item: name (all text before the last ' (ID: ', line breaks included), id, quantity and total.
ITEM_PATTERN = r"(?s)\A(.*) \(ID: ([0-9]+)\), Quantity: ([0-9]+), Total: (" + AMOUNT_PATTERN.strip("^$") + r")\z"


def _canonical(value: Column, choices: list[str]) -> Column:
    lookup = F.create_map(*[x for c in choices for x in (F.lit(c.lower()), F.lit(c))])
    return F.try_element_at(lookup, F.lower(F.trim(value)))


def typed_exports(exports: DataFrame) -> DataFrame:
    """Distinct staged rows with typed values and the list of columns that fail their test."""
    rows = exports.distinct()
    typed = {
        "transaction_id": read_bigint(F.col("transaction_id")),
        "customer_id": read_bigint(F.col("customer_id")),
        "total_amount": read_amount(F.col("total_amount")),
        "shipping_fee": read_amount(F.col("shipping_fee")),
        "discount": read_amount(F.col("discount")),
        "transaction_status": _canonical(F.col("transaction_status"), STATUSES),
        "payment_method": _canonical(F.col("payment_method"), METHODS),
    }
    failing = F.array_compact(F.array(*[F.when(v.isNull(), F.lit(k)) for k, v in typed.items()]))
    return rows.select(
        "source_file", typed["transaction_id"].alias("transaction_id"), typed["customer_id"].alias("customer_id"),
        "customer_name", "email", "phone", "address",
        typed["transaction_status"].alias("transaction_status"), typed["payment_method"].alias("payment_method"),
        typed["total_amount"].alias("total_amount"), F.upper(F.trim("currency")).alias("currency"),
        typed["shipping_fee"].alias("shipping_fee"), typed["discount"].alias("discount"),
        "transaction_details", failing.alias("failing_columns"),
        F.struct(*[F.col(c) for c in exports.columns]).alias("raw"))


def cast_transaction_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined raw rows with the failing column names)."""
    typed = typed_exports(exports)
    valid = typed.where(F.size("failing_columns") == 0).drop("failing_columns", "raw")
    quarantine = typed.where(F.size("failing_columns") > 0).select("raw.*", "failing_columns")
    return valid, quarantine


def _items(details: Column) -> Column:
    return F.split(details, "; ")


def parse_transaction_details(exports: DataFrame) -> DataFrame:
    """One row per flattened item, parsed back into name, product id, quantity and total."""
    rows = exports.distinct().select("source_file", "transaction_id", "transaction_details") \
        .where(F.col("transaction_details").isNotNull() & (F.col("transaction_details") != ""))
    items = rows.select("source_file", "transaction_id",
                        F.posexplode(_items(F.col("transaction_details"))).alias("_i", "_t"))
    t = F.col("_t")
    pid = F.regexp_extract(t, ITEM_PATTERN, 2).try_cast("bigint")
    qty = F.regexp_extract(t, ITEM_PATTERN, 3).try_cast("bigint")
    tot = F.regexp_extract(t, ITEM_PATTERN, 4).try_cast(MONEY)
    ok = t.rlike(ITEM_PATTERN) & pid.isNotNull() & qty.isNotNull() & tot.isNotNull()
    return items.select(
        "source_file", "transaction_id", (F.col("_i") + 1).cast("int").alias("item_no"),
        F.when(ok, F.regexp_extract(t, ITEM_PATTERN, 1)).alias("product_name"),
        F.when(ok, pid).alias("product_id"), F.when(ok, qty).alias("quantity"), F.when(ok, tot).alias("total"),
        ok.alias("parsed"))


def reconcile_export_totals(exports: DataFrame) -> DataFrame:
    """Stated total against item totals plus shipping minus discount, row by row (no shuffle past dedup)."""
    rows = exports.distinct()
    details = F.col("transaction_details")
    items = _items(details)
    amounts = F.transform(items, lambda i: F.when(i.rlike(ITEM_PATTERN),
                                                  F.regexp_extract(i, ITEM_PATTERN, 4).try_cast(MONEY)))
    all_ok = F.forall(amounts, lambda a: a.isNotNull())
    item_sum = F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda acc, a: (acc + a).cast("decimal(38,2)"))
    fee, disc = read_amount(F.col("shipping_fee")), read_amount(F.col("discount"))
    computed = F.when(details.isNotNull() & (details != "") & all_ok,
                      (item_sum + fee - disc).try_cast(MONEY))
    stated = read_amount(F.col("total_amount"))
    out = rows.select("source_file", "transaction_id", stated.alias("stated_total"), computed.alias("computed_total"))
    diff = (F.col("stated_total") - F.col("computed_total")).cast(MONEY)
    status = (F.when(F.col("stated_total").isNull() | F.col("computed_total").isNull(), "unknown")
              .when(F.col("stated_total") == F.col("computed_total"), "ok").otherwise("mismatch"))
    return out.select("source_file", "transaction_id", "stated_total", "computed_total",
                      diff.alias("difference"), status.alias("status"))


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Names (ignoring case and outer spaces) that several catalogue ids share."""
    keyed = products.withColumn("name_key", F.lower(F.trim("product_name")))
    return keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        F.count_distinct("product_id").alias("products"),
        F.array_sort(F.collect_set("product_name")).alias("spellings"),
        F.min("price").cast(MONEY).alias("price_min"), F.max("price").cast(MONEY).alias("price_max"),
    ).where(F.col("products") >= 2)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of every table (nulls equal, arrays element-wise).

    Rows are compared by two 64-bit hashes of all their values and of which are
    null, so long texts are never shuffled.
    """
    out = None
    for name, df in tables.items():
        values = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
        groups = df.groupBy(*[F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (1, 2)]) \
            .agg(F.count(F.lit(1)).alias("_n"))
        summary = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                             F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))
        out = summary if out is None else out.unionByName(summary)
    return out
