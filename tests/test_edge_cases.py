"""Hand-built edge cases for pricing, totals, stock, text rendering, previews and exports."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import money_text
from quayside.operators import inventory, orders, posts
from quayside.sinks import exports
from quayside.sources.staged import preview, serve_previews, to_json_records

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)
PURCHASE_SCHEMA = ("transaction_id bigint, customer_id bigint, transaction_status string, payment_method string, "
                   "shipping_fee decimal(18,2), discount decimal(18,2), currency string, created_at timestamp_ntz, "
                   "updated_at timestamp_ntz, received_at timestamp_ntz")
LINE_SCHEMA = "transaction_id bigint, line_no int, product_id bigint, quantity bigint"
PRODUCT_SCHEMA = ("product_id bigint, product_name string, description string, price decimal(18,2), "
                  "available_stock bigint, category string")


def purchase(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def test_negative_total_no_lines_and_unknown_product(spark):
    p = purchase(spark, [
        (1, 7, "Pending", "PayPal", Decimal("5.00"), Decimal("50.00"), "USD", T0, T0, T0),
        (2, 7, "Pending", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, T0, T0),
        (3, 7, "Pending", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, T0, T0)])
    lines = spark.createDataFrame([(1, 1, 10, 1), (1, 1, 10, 1), (3, 1, 99, 2)], LINE_SCHEMA)
    products = spark.createDataFrame([(10, "Gizmo", None, Decimal("10.00"), 6, "Toys")], PRODUCT_SCHEMA)
    totals = {r.transaction_id: r for r in orders.order_totals(orders.current_orders(p),
                                                                 orders.price_lines(lines, products)).collect()}
    assert totals[1].total_amount == Decimal("-35.00") and totals[1].line_count == 1
    assert totals[2].subtotal == Decimal("0.00") and totals[2].total_amount == Decimal("4.00")
    assert totals[3].subtotal is None and totals[3].total_amount is None


def test_latest_change_wins_and_merging_batches_is_order_free(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(1, 7, "Pending", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, T0, T0),
            (1, 7, "Completed", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, later, later),
            (1, 7, "Cancelled", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, later, later),
            # a late row: old updated_at, newest arrival; it must not win
            (1, 7, "Pending", "PayPal", Decimal("5.00"), Decimal("1.00"), "USD", T0, T0, later + dt.timedelta(days=3))]
    whole = orders.reduce_to_latest(purchase(spark, rows))
    assert whole.collect()[0].transaction_status == "Cancelled"
    first, second = purchase(spark, rows[:2]), purchase(spark, rows[2:])
    merged = orders.reduce_to_latest(orders.reduce_to_latest(second).unionByName(orders.reduce_to_latest(first)))
    assert merged.collect() == whole.collect()


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["297.80", "1159.00", "4.05", "12345678.90", "-35.00"]],
                               "a decimal(18,2)")
    assert [r[0] for r in df.select(money_text(F.col("a"))).collect()] == \
        ["297.8", "1159.0", "4.05", "12345678.9", "-35.0"]


@pytest.mark.parametrize("block_lines", [1, 2, 1 << 16])
def test_stock_floors_at_zero_in_any_block_size(spark, block_lines):
    lines = spark.createDataFrame([(1, 1, 10, 4), (2, 1, 10, 5), (3, 1, 10, 1), (4, 1, 10, None)], LINE_SCHEMA)
    products = spark.createDataFrame([(10, "Gizmo", None, Decimal("10.00"), 6, "Toys")], PRODUCT_SCHEMA)
    out = inventory.deplete_stock(lines, products, block_lines).orderBy("transaction_id").collect()
    assert [r.stock_after for r in out] == [2, 0, 0, 0]
    alert = inventory.stockout_alerts(inventory.deplete_stock(lines, products, block_lines), products).collect()
    assert (alert[0].first_zero_transaction_id, alert[0].units_ordered, alert[0].units_short) == (2, 10, 4)


def test_stock_recurrence_with_negative_quantities(spark):
    # A return (negative quantity) after a stock-out restocks from zero, not from the running sum.
    lines = spark.createDataFrame([(1, 1, 10, 8), (2, 1, 10, -3), (3, 1, 10, 2)], LINE_SCHEMA)
    products = spark.createDataFrame([(10, "Gizmo", None, Decimal("10.00"), 6, "Toys")], PRODUCT_SCHEMA)
    for block in (1, 1 << 16):
        out = inventory.deplete_stock(lines, products, block).orderBy("transaction_id").collect()
        assert [r.stock_after for r in out] == [0, 3, 1]


def test_previews_and_json_records(spark):
    root = tempfile.mkdtemp(dir=os.environ.get("TMPDIR", "/tmp"))
    for n in (0, 99, 101):
        spark.range(n).withColumn("txt", F.lit(None).cast("string")).write.parquet(f"{root}/t{n}/batch=0")
    out = serve_previews(spark, {str(n): f"{root}/t{n}" for n in (0, 99, 101)})
    counts = {r.staged_table: r["count"] for r in out.groupBy("staged_table").count().collect()}
    assert counts == {"99": 99, "101": 100}
    record = json.loads(to_json_records(preview(spark.read.parquet(f"{root}/t99"), 1)).first().record)
    assert "txt" in record and record["txt"] is None
    with pytest.raises(Exception):
        serve_previews(spark, {"missing": f"{root}/nope"}).collect()


def test_reexporting_an_hour_replaces_only_that_hour(spark):
    out = tempfile.mkdtemp(dir=os.environ.get("TMPDIR", "/tmp"))
    schema = "post_id string, username string, platform string, posted_at string, content string, " \
             "sentiment string, likes bigint, comments bigint, shares bigint, tags array<string>, ingested_at timestamp_ntz"
    h1, h2 = T0, T0 + dt.timedelta(hours=1)
    first = spark.createDataFrame([("1", "a", "Twitter", "x", 'say "hi", ok', "positive", 1, 2, 3, ["t"], h1)], schema)
    second = spark.createDataFrame([("2", "b", "Reddit", "x", " spaced ", "neutral", 1, 2, 3, ["u", "v"], h1)], schema)
    third = spark.createDataFrame([("3", "c", "Twitch", "x", "émoji 😍", None, None, 2, 3, [], h2)], schema)
    exports.export_posts_txt(spark, first, out)
    exports.export_posts_txt(spark, second, out)
    back = exports.export_posts_txt(spark, third, out).orderBy("post_id").collect()
    assert [(r.hour, r.post_id, r.content, r.tags) for r in back] == [
        ("2026-01-05_10", "2", " spaced ", "u, v"), ("2026-01-05_11", "3", "émoji 😍", None)]
    assert back[1].sentiment is None and back[1].likes is None


def test_graph_jobs_on_empty_and_tiny_graphs(spark):
    from quayside.operators import graphs
    empty = spark.createDataFrame([], "src string, dst string, weight bigint")
    assert graphs.pagerank(empty).count() == 0
    one = spark.createDataFrame([("a", "b", 2)], "src string, dst string, weight bigint")
    ranks = {r.node: r.rank for r in graphs.pagerank(one).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9 and ranks["b"] > ranks["a"]
    labels = graphs.connected_components(spark.createDataFrame([("a",), ("b",), ("c",)], "v string"),
                                         spark.createDataFrame([("b", "a")], "src string, dst string"))
    assert {r.v: r.label for r in labels.collect()} == {"a": "a", "b": "a", "c": "c"}


def test_components_of_a_long_chain(spark):
    from quayside.operators import graphs
    n = 3000
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = graphs.connected_components(spark.range(n).withColumnRenamed("id", "v"), edges)
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(0, n)]


def test_csv_export_quotes_only_what_it_must_and_keeps_line_breaks(spark, tmp_path):
    row = {"hour": "2026-01-05_10", **{c: f"{c}" for c in exports.ORDER_COLUMNS}}
    row |= {"customer_name": 'A "B"', "address": "1\n2", "email": None, "transaction_details": "", "phone": " 01 "}
    frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    back = exports.export_transactions_csv(spark, frame, str(tmp_path / "out")).first()
    assert (back.customer_name, back.address, back.email, back.transaction_details, back.phone) == ('A "B"', "1\n2", None, None, " 01 ")
    (file,) = (tmp_path / "out/hour=2026-01-05_10").glob("part-*")
    line = ",".join({**row, "customer_name": '"A ""B"""', "address": '"1\n2"', "email": ""}[c] for c in exports.ORDER_COLUMNS)
    assert file.read_bytes().decode() == ",".join(exports.ORDER_COLUMNS) + "\r\n" + line + "\r\n"


def test_items_with_line_breaks_in_their_name_are_parsed(spark):
    from quayside.operators.exports_check import parse_transaction_details
    rows = [("f", "1", "a\nb (ID: 3), Quantity: 2, Total: 4.50", x) for x in ("one", "two", "two")]
    found = parse_transaction_details(spark.createDataFrame(rows, "source_file string, transaction_id string, transaction_details string, email string"))
    assert [(r.product_name, r.product_id, r.parsed) for r in found.collect()] == [("a\nb", 3, True)] * 2


def test_tokens_follow_values_and_the_secret(spark):
    import hashlib
    import hmac
    from quayside.operators.privacy import pseudonymised
    # Invented people.
    rows = [("Ann Lee", "a@example.org", "04 50 11 22 33", None), (" ann lee", "A@example.org ", "+33 4 50 11 22 33", "x")]
    frame = spark.createDataFrame(rows, "customer_name string, email string, phone string, address string")
    one, two = pseudonymised(frame, "s").collect()
    assert one[:3] == two[:3] and one.address is None
    assert one.customer_name == hmac.new(b"s", b"customer_name:ann lee", hashlib.sha256).hexdigest()
    assert pseudonymised(frame, "t").first().email != one.email


def test_demand_forecast_is_no_worse_than_the_plain_mean(spark, sf_dir):
    from quayside.plans import mart
    found = mart.forecast_weekly_demand(spark, sf_dir)
    plain = spark.read.parquet(f"{sf_dir}/purchase_lines.parquet").distinct().join(
        spark.read.parquet(f"{sf_dir}/purchases.parquet").where("created_at < '2026-06-06' and created_at >= timestamp_ntz'2026-06-06' - interval 152 days")
        .select("transaction_id").distinct(), "transaction_id").groupBy("product_id").agg((F.sum("quantity") * 7 / 152).alias("plain"))
    errors = found.join(plain, "product_id", "left").agg(F.sum(F.abs(F.col("forecast") - F.col("units"))),
                                                         F.sum(F.abs(F.coalesce("plain", F.lit(0)) - F.col("units")))).first()
    assert errors[0] <= 1.05 * errors[1]


def test_restated_revenue_is_what_was_known_on_each_date(spark, sf_dir, odd_dir):
    from quayside.operators import orders
    from quayside.sources.tables import read_table

    for folder in (sf_dir, odd_dir):
        purchases = read_table(spark, folder, "purchases")
        priced = orders.price_lines(read_table(spark, folder, "purchase_lines"), read_table(spark, folder, "products")).cache()
        found = orders.revenue_restatements(purchases, priced).collect()
        assert len({(row.order_day, row.known_on) for row in found}) == len(found)
        dates = sorted({row.known_on for row in found})
        for date in (dates[3], dates[len(dates) // 2], dates[-1]):
            current = orders.current_orders(purchases.where(F.to_date("received_at") <= F.lit(date)))
            done = current.where("transaction_status = 'Completed'").select("transaction_id", F.to_date("created_at").alias("day"))
            want = {row.day: (row.n, row.revenue) for row in orders.order_totals(current, priced).join(done, "transaction_id").groupBy("day")
                    .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue")).collect()}
            got = {row.order_day: (row.orders, row.revenue) for row in sorted(found, key=lambda row: row.known_on) if row.known_on <= date}
            assert {day: value for day, value in got.items() if value[0]} == want
        # Spark would read it in place of the tables in all later plans.
        priced.unpersist()


def test_product_names_have_one_capital(spark, sf_dir):
    from quayside.plans.mart import capitalize_products

    names = {row.product_id: row.product_name for row in spark.read.parquet(f"{sf_dir}/products.parquet").collect()}
    got = capitalize_products(spark, sf_dir).select("product_id", "product_name").collect()
    assert len(got) == len(names) and all(row.product_name == names[row.product_id].strip().capitalize() for row in got)


def test_reconciled_posts_with_nulls_repeats_and_other_feeds(spark):
    # Posts made up for this test.
    def row(post, feed, likes=1, tags=("a",), day=1, content="x"):
        return post, feed, f"f.{feed}", "u", None, "2026-01-01", content, None, likes, 0, 0, None if tags is None else list(tags), dt.datetime(2026, 1, day)

    rows = [row("same", "json", None, None), row("same", "txt", None, None, day=2), row("same", "txt", None, None, day=2),
            row("differs", "json", None, None), row("differs", "txt", 1, (), content="X"),
            row("again", "json"), row("again", "json", day=2), row("again", "txt"), row("two", "txt"), row("two", "txt", 2), row("two", "json"),
            row(None, "json"), row("text", "txt"), row("text", "txt", day=2), row("other", "xml"), row("third", "xml", 5), row("third", "json"), row("third", "txt")]
    names = "post_id string, feed string, source_file string, username string, platform string, posted_at string, content string, sentiment string"
    table = spark.createDataFrame(rows, f"{names}, likes bigint, comments bigint, shares bigint, tags array<string>, ingested_at timestamp_ntz")
    found = {r.post_id: (r.json_rows, r.txt_rows, r.status, r.differing) for r in posts.reconcile_post_feeds(table).collect()}
    assert found == {"same": (1, 1, "match", []), "differs": (1, 1, "mismatch", ["content", "likes", "tags"]), "again": (2, 1, "conflict", []),
                     "two": (1, 2, "conflict", []), None: (1, 0, "json_only", []), "text": (0, 2, "txt_only", []), "other": (0, 0, "txt_only", []),
                     "third": (1, 1, "match", [])}
