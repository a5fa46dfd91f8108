"""The landing parsers agree with a plain-Python reading of every delivered file."""

import csv
import io
import json
import os

import pyarrow.parquet as pq
import pytest

from quayside.operators import staging

STRING_KEYS = staging.POST_KEYS[:6]
COUNT_KEYS = staging.POST_KEYS[6:9]


def judge_json(body):
    if body == "":
        return "empty", []
    try:
        doc = json.loads(body)
    except ValueError:
        return "rejected", []
    if not isinstance(doc, list) or not doc or not all(isinstance(o, dict) for o in doc):
        return "rejected", []
    if any(all(k not in o for o in doc) for k in staging.POST_KEYS):
        return "rejected", []
    for o in doc:
        for k in STRING_KEYS:
            if k in o and not (o[k] is None or isinstance(o[k], str)):
                return "rejected", []
        for k in COUNT_KEYS:
            if k in o and not (o[k] is None or (isinstance(o[k], int) and not isinstance(o[k], bool))):
                return "rejected", []
        tags = o.get("Tags")
        if tags is not None and not (isinstance(tags, list) and all(t is None or isinstance(t, str) for t in tags)):
            return "rejected", []
    return "accepted", [tuple(o.get(k) if k != "Tags" else (tuple(o[k]) if o.get(k) is not None else None)
                              for k in staging.POST_KEYS) for o in doc]


def judge_delimited(body, wanted):
    if body == "":
        return "empty", []
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    if len(rows) <= 1:
        return "empty", []
    names = [h.strip().lower() for h in rows[0]]
    names[0] = names[0].lstrip("﻿")
    pos = [names.index(w.lower()) if w.lower() in names else None for w in wanted]
    if None in pos:
        return "rejected", []
    return "accepted", [tuple((r[p] or None) if p < len(r) else None for p in pos) for r in rows[1:]]


def expected(folder):
    table = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    out = {}
    for row in table:
        if row["feed"] == "json":
            out[row["file_id"]] = judge_json(row["body"])
        elif row["feed"] == "txt":
            out[row["file_id"]] = judge_delimited(row["body"], staging.POST_KEYS)
        else:
            out[row["file_id"]] = judge_delimited(row["body"], staging.ORDER_COLUMNS)
    return out


@pytest.mark.parametrize("dataset", ["sf_dir", "odd_dir", "bench_dir"])
def test_parsers_match_python_readers(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    want = expected(folder)
    deliveries = spark.read.parquet(os.path.join(folder, "landed_files.parquet"))
    report = {r.file_id: (r.status, r.rows) for r in staging.validate_landed_files(deliveries).collect()}
    assert {k: (v[0], len(v[1])) for k, v in want.items()} == report
    for feed in staging.READERS:
        rows = staging.staged_rows(staging.parse_feed(deliveries, feed)).collect()
        got = {}
        for r in rows:
            vals = tuple(r[c] for c in (staging.POST_COLUMNS if feed != "csv" else staging.ORDER_COLUMNS))
            if feed == "json":
                vals = vals[:9] + ((tuple(vals[9]) if vals[9] is not None else None),)
            got.setdefault(r.file_id, []).append((r.record_no, vals))
        for fid, recs in got.items():
            assert [v for _, v in sorted(recs)] == want[fid][1], fid
