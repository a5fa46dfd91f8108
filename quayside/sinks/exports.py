"""Hourly file exports of orders and posts, in the formats the landing feeds carry.

Each export is partitioned by hour with dynamic partition overwrite, so
exporting an hour again replaces that hour's folder and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.delimited import csv_field
from quayside.functions.text import join_tags, money_text
from quayside.operators.orders import details_text
from quayside.operators.staging import ORDER_COLUMNS, POST_COLUMNS, POST_KEYS
from quayside.session import materialize

HOUR_FORMAT = "yyyy-MM-dd_HH"
MAX_POSTS_PER_JSON_FILE = 1000
MAX_ORDERS_PER_CSV_FILE = 10_000
FILES_PER_TASK = 32

_CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


ROWS_PER_FILE = 100_000


def hourly_layout(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Route each hour's rows to ceil(rows / rows_per_file) tasks, sorted by hour.

    Every task then writes whole files for few hours instead of one file in
    every hour folder, and a busy hour is still spread over several tasks.
    """
    sizes = df.groupBy("hour").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("_parts"))
    salted = df.join(sizes, "hour").withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_parts")))
    return salted.repartition("hour", "_part").sortWithinPartitions("hour").drop("_parts", "_part")


def _hourly_overwrite(df: DataFrame):
    return (hourly_layout(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("hour"))


def _read_back(spark: SparkSession, out_dir: str, header: list[str], names: list[str], line_sep: str) -> DataFrame:
    schema = ", ".join(f"`{h}` string" for h in header) + ", hour string"
    df = spark.read.schema(schema).options(**_CSV_READ, lineSep=line_sep).csv(out_dir)
    return df.select("hour", *[F.nullif(F.col(f"`{h}`"), F.lit("")).alias(n) for h, n in zip(header, names)])


def _write_files(lines: DataFrame, out_dir: str, limit: int, start: str, between: str, end: str, line_sep: str) -> None:
    """Write each hour's ``line`` values as files of at most ``limit`` lines, replacing only the hours given.

    An hour's lines are dealt into as many groups as it needs files, and the
    finished files are dealt out evenly.  So a busy hour is written by many
    tasks, and one task writes the files of many quiet hours.
    """
    lines = materialize(lines)
    hours = lines.groupBy("hour").agg(F.ceil(F.count(F.lit(1)) / limit).alias("_files"))
    files = hours.agg(F.coalesce(F.sum("_files"), F.lit(0))).first()[0]
    groups = lines.withColumn("_row", F.monotonically_increasing_id()).join(hours, "hour") \
        .groupBy("hour", F.pmod("_row", "_files").alias("_group")).agg(F.array_sort(F.collect_list("line")).alias("_lines"))
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("_lines") - 1) / limit)), lambda k: F.slice("_lines", (k * limit + 1).cast("int"), limit))
    groups.select("hour", F.explode(parts).alias("_lines")) \
        .select(F.concat(F.lit(start), F.array_join("_lines", between), F.lit(end)).alias("value"), "hour") \
        .repartition(1 + files // FILES_PER_TASK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("maxRecordsPerFile", 1).option("lineSep", line_sep).partitionBy("hour").text(out_dir)


def transactions_csv_rows(assembled: DataFrame) -> DataFrame:
    """The 13 export columns as text (money in float style, items flattened) plus the hour of ``created_at``."""
    text = {
        "transaction_id": F.col("transaction_id").cast("string"),
        "customer_id": F.col("customer_id").cast("string"),
        "total_amount": money_text(F.col("total_amount")),
        "shipping_fee": money_text(F.col("shipping_fee")),
        "discount": money_text(F.col("discount")),
        "transaction_details": details_text(F.col("transaction_details")),
    }
    return assembled.select(F.date_format("created_at", HOUR_FORMAT).alias("hour"),
                            *[text.get(c, F.col(c)).alias(c) for c in ORDER_COLUMNS])


def write_transactions_csv(rows: DataFrame, out_dir: str, limit: int = MAX_ORDERS_PER_CSV_FILE) -> None:
    """Write orders as CRLF CSV files under one folder per hour.

    A field is quoted only if it must be, and its own line breaks stay as they are.
    """
    line = F.concat_ws(",", *[csv_field(F.coalesce(F.col(c), F.lit(""))) for c in ORDER_COLUMNS])
    _write_files(rows.select("hour", line.alias("line")), out_dir, limit, ",".join(ORDER_COLUMNS) + "\r\n", "\r\n", "", "\r\n")


def export_transactions_csv(spark: SparkSession, rows: DataFrame, out_dir: str, limit: int = MAX_ORDERS_PER_CSV_FILE) -> DataFrame:
    """Write orders with :func:`write_transactions_csv` and return the files read back as text."""
    write_transactions_csv(rows, out_dir, limit)
    return _read_back(spark, out_dir, ORDER_COLUMNS, ORDER_COLUMNS, "\r\n")


def export_posts_txt(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Write posts as LF text under the raw header, tags joined, one folder per hour of ingest."""
    values = {"Likes": "likes", "Comments": "comments", "Shares": "shares"}
    cols = []
    for key, name in zip(POST_KEYS, POST_COLUMNS):
        src = {"timestamp": "posted_at"}.get(name, name)
        if key == "Tags":
            col = join_tags(F.col("tags"))
        elif key in values:
            col = F.col(src).cast("string")
        else:
            col = F.col(src)
        cols.append(col.alias(key))
    rows = posts.select(*cols, F.date_format("ingested_at", HOUR_FORMAT).alias("hour"))
    _hourly_overwrite(rows).options(**_CSV_WRITE, lineSep="\n").csv(out_dir)
    return _read_back(spark, out_dir, POST_KEYS, POST_COLUMNS, "\n")


def export_posts_json(spark: SparkSession, posts: DataFrame, out_dir: str,
                      limit: int = MAX_POSTS_PER_JSON_FILE) -> DataFrame:
    """Write posts as JSON array files (at most ``limit`` posts each) per hour; return them read back."""
    obj = F.struct(*[F.col({"timestamp": "posted_at"}.get(c, c)).alias(k) for k, c in zip(POST_KEYS, POST_COLUMNS)])
    lines = posts.select(F.date_format("ingested_at", HOUR_FORMAT).alias("hour"), F.to_json(obj, {"ignoreNullFields": "false"}).alias("line"))
    _write_files(lines, out_dir, limit, "[\n    ", ",\n    ", "\n]", "\n")
    schema = ", ".join(f"`{k}` {t}" for k, t in zip(
        POST_KEYS, ["string"] * 6 + ["bigint"] * 3 + ["array<string>"])) + ", hour string"
    back = spark.read.schema(schema).option("multiLine", "true").json(out_dir)
    return back.select("hour", *[F.col(f"`{k}`").alias(c) for k, c in zip(POST_KEYS, POST_COLUMNS)])
