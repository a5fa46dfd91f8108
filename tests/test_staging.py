"""Staging rules on hand-made deliveries, and the restart laws of the streaming ingest."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.operators import staging

T0 = dt.datetime(2026, 2, 1, 9, 0, 0)
HEADER = "Post ID,Username,Platform,Timestamp,Content,Sentiment,Likes,Comments,Shares,Tags"
GOOD_JSON = ('[\n {"Post ID": "10000", "Username": "a", "Platform": "Twitter", "Timestamp": "2026-01-01 00:00:00",'
             ' "Content": "caf\\u00e9 \\ud83d\\ude0d, \\"ok\\"", "Sentiment": "positive", "Likes": 5, "Comments": 1,'
             ' "Shares": 0, "Tags": ["x", "y"], "Extra": 1},\n {"Post ID": "10001", "Username": "b", "Platform": null,'
             ' "Timestamp": "t", "Content": "c", "Sentiment": "neutral", "Likes": null, "Comments": 2, "Shares": 3,'
             ' "Tags": null}\n]')

# Every body below is made up for the test; some are deliberately broken.
JSON_CASES = {
    1: (GOOD_JSON, "accepted", 2),
    2: (GOOD_JSON[:40], "rejected", 0),                                   # truncated
    3: (GOOD_JSON.replace('"Likes": 5', '"Likes": "many"'), "rejected", 0),
    4: ('{"Post ID": "1"}\n{"Post ID": "2"}', "rejected", 0),             # JSON Lines
    5: ('{"Post ID": "1"}', "rejected", 0),                               # bare object
    6: ("[]", "rejected", 0),
    7: (GOOD_JSON.replace('"Shares": 0, ', "").replace('"Shares": 3,', ""), "rejected", 0),  # key absent everywhere
    8: (GOOD_JSON.replace('"Shares": 3,', ""), "accepted", 2),           # key absent from one record
    9: (GOOD_JSON.replace('"Likes": 5', '"likes": 5').replace('"Likes": null', '"likes": null'), "rejected", 0),
    10: ("", "empty", 0),
}
TXT_CASES = {
    21: (HEADER + '\n1,a,Twitter,t,"x, ""y""",positive,5,1,0,"p, q"\n', "accepted", 1),
    22: ("Tags,Username,POST ID, Platform ,Timestamp,Content,Sentiment,Likes,Comments,Shares,Extra\r\n"
         '"p, q",  a  ,007,Reddit,t,c,neutral,1,2,3,zzz\r\n', "accepted", 1),   # reordered, cased, extra
    23: (HEADER.replace(",Tags", "") + "\n1,a,Twitter,t,c,positive,5,1,0\n", "rejected", 0),  # missing column
    24: (HEADER + "\n1,a\n1,a,b,c,d,e,f,g,h,i,j,k\n", "accepted", 2),        # ragged rows
    25: (HEADER + "\n", "empty", 0),
    26: ("", "empty", 0),
}


def test_a_busy_hour_is_written_by_many_tasks_and_quiet_hours_by_few(spark, tmp_path):
    from quayside.sinks import exports

    hours = F.when(F.col("id") < 40_000, F.lit("2026-01-01_00")).otherwise(F.concat(F.lit("2026-02-01_"), F.lpad((F.col("id") % 24).cast("string"), 2, "0")))
    rows = spark.range(40_100).select(hours.alias("hour"), *[F.col("id").cast("string").alias(name) for name in staging.ORDER_COLUMNS])
    back = exports.export_transactions_csv(spark, rows, str(tmp_path / "out"), limit=250)
    assert back.groupBy("hour").count().count() == 25 and back.select("transaction_id").distinct().count() == back.count() == 40_100
    tasks = {hour: {name.split("-")[1] for name in os.listdir(tmp_path / "out" / hour) if name.startswith("part")} for hour in os.listdir(tmp_path / "out") if "=" in hour}
    assert len(tasks["hour=2026-01-01_00"]) >= 5
    assert len(set().union(*tasks.values())) <= 1 + (160 + 24) // exports.FILES_PER_TASK
