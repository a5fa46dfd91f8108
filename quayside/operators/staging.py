"""Check and parse landed deliveries of the three feeds.

A delivery is one landed file: ``file_id, feed, file_path, landed_at,
size_bytes, body``.  Each file is judged whole (accepted, rejected with a
reason, or empty) and parsed in place from its body, one row per file, so a
bad file never blocks the good files of its batch and nothing is shuffled.

* json: one top-level array of objects.  Each object is parsed as a VARIANT of
  its own, so the real JSON type of every value is checked (a number is not a
  string, "many" is not an integer) and the size limit of a VARIANT applies to
  a post, not to a file; keys match exactly, case included.
* txt / csv: comma-separated text with a header, read by header name
  (trimmed, any case, any order) with quoted commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import delimited
from quayside.functions.once import with_computed
from quayside.functions.text import file_name

DELIVERY_COLUMNS = ["file_id", "feed", "file_path", "landed_at", "size_bytes", "body"]

# Raw post keys, in record order, and the staged names they take.
POST_KEYS = ["Post ID", "Username", "Platform", "Timestamp", "Content", "Sentiment",
             "Likes", "Comments", "Shares", "Tags"]
POST_COLUMNS = ["post_id", "username", "platform", "timestamp", "content", "sentiment",
                "likes", "comments", "shares", "tags"]
# The 13 order columns of the transaction feed, in record order.
ORDER_COLUMNS = ["transaction_id", "customer_id", "customer_name", "email", "phone", "address",
                 "transaction_status", "payment_method", "total_amount", "currency",
                 "shipping_fee", "discount", "transaction_details"]

# VARIANT type names each JSON post key may carry (VOID is a JSON null).
_STRING_TYPES = ["STRING", "VOID"]
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "VOID"]
_TAGS_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>", "VOID"]
_JSON_TYPES = {k: _STRING_TYPES for k in POST_KEYS[:6]} | {k: _INTEGER_TYPES for k in POST_KEYS[6:9]} | {"Tags": _TAGS_TYPES}
_JSON_CASTS = {k: "string" for k in POST_KEYS[:6]} | {k: "bigint" for k in POST_KEYS[6:9]} | {"Tags": "array<string>"}

READERS = {"json": "json_array", "txt": "delimited_posts", "csv": "delimited_orders"}


def landing_manifest(deliveries: DataFrame) -> DataFrame:
    """Every pending delivery with the reader its landing directory selects (never the extension)."""
    name = file_name(F.col("file_path"))
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    reader = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    return deliveries.select("file_id", "feed", "file_path", name.alias("file_name"), ext.alias("extension"),
                             F.try_element_at(reader, F.col("feed")).alias("reader"), "size_bytes", "landed_at")


def _reason_list(prefix: str, names: Column) -> Column:
    return F.concat(F.lit(prefix), F.array_join(names, ", "))


def parse_json_posts(deliveries: DataFrame) -> DataFrame:
    """Judge and parse JSON post files: file columns, status, rows, reason and ``records``."""
    starts = F.col("body").rlike(r"\A\s*\[")
    read = with_computed(deliveries, "_texts", F.when(starts, F.from_json("body", "array<string>")))
    read = with_computed(read, "_objects", F.transform("_texts", lambda t: F.try_variant_get(F.try_parse_json(t), "$", "map<string,variant>")))
    read = read.withColumn("_elems", F.when(F.forall("_objects", lambda o: o.isNotNull()), F.col("_objects")))
    texts, elems = F.col("_texts"), F.col("_elems")
    keys = F.array_distinct(F.flatten(F.transform(elems, F.map_keys)))
    read = with_computed(read, "_missing", F.array_except(F.array(*[F.lit(k) for k in POST_KEYS]), keys))
    missing = F.col("_missing")

    def ill_typed(key: str) -> Column:
        allowed = [F.lit(t) for t in _JSON_TYPES[key]]
        return F.exists(elems, lambda e: F.map_contains_key(e, F.lit(key))
                        & ~F.schema_of_variant(e[key]).isin(*allowed))
    read = with_computed(read, "_bad_types", F.array_compact(F.array(*[F.when(ill_typed(k), F.lit(k)) for k in POST_KEYS])))
    bad_types = F.col("_bad_types")
    records = F.transform(elems, lambda e: F.struct(*[
        F.try_variant_get(F.try_element_at(e, F.lit(k)), "$", _JSON_CASTS[k]).alias(c)
        for k, c in zip(POST_KEYS, POST_COLUMNS)]))
    empty = F.length("body") == 0
    judged = read.select(
        *[c for c in DELIVERY_COLUMNS if c != "body"],
        F.when(empty, "empty")
         .when(texts.isNull(), F.when(starts, "malformed JSON").otherwise("not a JSON array of objects"))
         .when(elems.isNull(), "not a JSON array of objects")
         .when(~F.col("body").rlike(r"\]\s*$"), "text after the JSON array")
         .when(F.size(elems) == 0, "empty JSON array")
         .when(F.size(missing) > 0, _reason_list("missing keys: ", missing))
         .when(F.size(bad_types) > 0, _reason_list("ill-typed values in: ", bad_types))
         .alias("_verdict"),
        records.alias("records"))
    return _finish(judged)


def parse_delimited(deliveries: DataFrame, columns: list[str], header_names: list[str]) -> DataFrame:
    """Judge and parse header-led comma-separated files, matching header names to ``header_names``."""
    read = with_computed(deliveries, "_recs", delimited.records(F.col("body")))
    read = with_computed(read, "_names", delimited.header_names(F.try_element_at("_recs", F.lit(1))))
    recs, names = F.col("_recs"), F.col("_names")
    wanted = [h.lower() for h in header_names]
    read = with_computed(read, "_pos", F.struct(*[F.array_position(names, h).alias(c) for h, c in zip(wanted, columns)]))
    missing = F.filter(F.array(*[F.lit(h) for h in wanted]), lambda h: ~F.array_contains(names, h))
    data = F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0)))
    split = F.transform(data, delimited.fields)
    records = F.transform(split, lambda f: F.struct(*[
        F.get(f, F.col("_pos")[c].cast("int") - 1).alias(c) for c in columns]))
    judged = read.select(
        *[c for c in DELIVERY_COLUMNS if c != "body"],
        F.when(F.length("body") == 0, "empty")
         .when(F.size(recs) <= 1, "empty")
         .when(F.size(missing) > 0, _reason_list("missing columns: ", missing))
         .alias("_verdict"),
        records.alias("records"))
    return _finish(judged)


def parse_records(records: DataFrame, columns: list[str], header_names: list[str], file_id: Column) -> DataFrame:
    """Staged rows of one delimited file that is given as records (``record_no, record``), the first of them its header.

    For files too large to be a value; the rules are those of
    :func:`parse_delimited`, and a missing column raises ValueError.  As record
    numbers are integers, every two billion records count as a file of their own.
    """
    line = F.regexp_replace("record", "\r$", "")
    header = records.where("record_no = 1").select(delimited.header_names(line).alias("names")).first()
    names = header["names"] if header else []
    missing = [name for name in header_names if name.lower() not in names]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    number = F.col("record_no") - 2
    split = records.where("record_no > 1").select(number.alias("_number"), delimited.fields(line).alias("_fields"))
    return split.select(F.xxhash64(file_id, F.floor(F.col("_number") / (2 ** 31 - 1))).alias("file_id"), (F.col("_number") % (2 ** 31 - 1) + 1).cast("int").alias("record_no"),
                        *[F.get("_fields", F.lit(names.index(name.lower()))).alias(column) for name, column in zip(header_names, columns)])


def _finish(judged: DataFrame) -> DataFrame:
    verdict = F.col("_verdict")
    status = F.when(verdict.isNull(), "accepted").when(verdict == "empty", "empty").otherwise("rejected")
    return judged.select(
        *[c for c in DELIVERY_COLUMNS if c != "body"], status.alias("status"),
        F.when(verdict.isNull(), F.size("records")).otherwise(0).cast("bigint").alias("rows"),
        F.when(status == "rejected", verdict).alias("reason"),
        F.when(verdict.isNull(), F.col("records")).alias("records"))


def parse_feed(deliveries: DataFrame, feed: str) -> DataFrame:
    """The parser of one landing directory applied to that feed's deliveries."""
    mine = deliveries.where(F.col("feed") == feed)
    if feed == "json":
        return parse_json_posts(mine)
    if feed == "txt":
        return parse_delimited(mine, POST_COLUMNS, POST_KEYS)
    if feed == "csv":
        return parse_delimited(mine, ORDER_COLUMNS, ORDER_COLUMNS)
    raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(READERS)}")


def staged_rows(parsed: DataFrame) -> DataFrame:
    """One row per record of each accepted delivery: file_id, record_no and the record's columns."""
    accepted = parsed.where(F.col("status") == "accepted")
    exploded = accepted.select("file_id", F.posexplode("records").alias("_i", "_r"))
    return exploded.select("file_id", (F.col("_i") + 1).cast("int").alias("record_no"), "_r.*")


def delivery_report(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_id", "feed", "file_path", "status", "rows", "reason")


def validate_landed_files(deliveries: DataFrame) -> DataFrame:
    """Status, staged row count and rejection reason for every delivery of all feeds."""
    reports = [delivery_report(parse_feed(deliveries, f)) for f in READERS]
    unknown = deliveries.where(~F.col("feed").isin(*READERS) | F.col("feed").isNull()).select(
        "file_id", "feed", "file_path", F.lit("rejected").alias("status"), F.lit(0).cast("bigint").alias("rows"),
        F.lit("unknown feed").alias("reason"))
    out = unknown
    for r in reports:
        out = out.unionByName(r)
    return out


def history_paths(reports: DataFrame, history_dir: str) -> DataFrame:
    """Where each accepted delivery of the staging reports is to lie in the history folder.

    The first delivery of a name keeps it.  Later ones get their id in front,
    so nothing in the folder is ever replaced.  ``reports`` has the ``batch``
    that staged each delivery.
    """
    earlier = Window.partitionBy(file_name(F.col("file_path"))).orderBy("batch", "feed", "file_id")
    return reports.where(F.col("status") == "accepted").select(
        "file_id", "feed", "file_path", history_path(history_dir, F.row_number().over(earlier) > 1).alias("history_path"))


def history_path(history_dir: str, again: Column) -> Column:
    """A delivery's path in the history folder; where its name comes ``again``, with its id in front."""
    name = file_name(F.col("file_path"))
    return F.concat(F.lit(history_dir.rstrip("/") + "/"), F.when(again, F.concat(F.hex("file_id"), F.lit("_"), name)).otherwise(name))


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose exact path was delivered before, with the first delivery and a content check.

    Bodies are compared through their length and SHA-256 digest, so only
    fixed-size values travel through the per-path window.
    """
    w = Window.partitionBy("file_path").orderBy("landed_at", "file_id")
    digest = deliveries.select("file_id", "file_path", "landed_at",
                               F.struct(F.length("body"), F.sha2("body", 256)).alias("_d"))
    ranked = digest.select(
        "file_id", "file_path", F.row_number().over(w).cast("int").alias("delivery_no"),
        F.first("file_id").over(w).alias("first_file_id"),
        (F.col("_d") == F.first("_d").over(w)).alias("same_body"))
    return ranked.where(F.col("delivery_no") > 1).select("file_id", "file_path", "first_file_id", "delivery_no", "same_body")
