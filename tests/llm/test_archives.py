import gzip
import hashlib
import io
import os

import pytest

from quayside.llm import archives


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """An archive of made-up captures: URL, date and block of each."""
    middle = b"" if version == 1 else b"200 - - 0 test.arc "
    about = b"%d 0 test\nnames\n" % version
    out = [b"filedesc://test.arc 0.0.0.0 20010101000000 text/plain " + (b"" if version == 1 else middle) + b"%d\n" % len(about) + about + b"\n"]
    for url, date, block in records:
        out.append(f"{url} 1.2.3.4 {date} text/html ".encode() + middle + b"%d\n" % len(block) + block + b"\n")
    return b"".join(out)


def http(number: int, payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Capture-Number: %d\r\n\r\n" % number + payload


def test_versions_and_declared_lengths():
    blocks = [("http://a/b c", "20010203040506", b"x\nfiledesc: y\n\n"), ("http://b", "2001", b"")]
    for version in (1, 2):
        found = [(f["url"], f["date"], f["ip"], block) for _, f, block in archives.arc_records(io.BytesIO(arc(version, blocks)))]
        assert found == [(url, date, "1.2.3.4", block) for url, date, block in blocks]
    with pytest.raises(ValueError, match="ends within"):
        list(archives.arc_records(io.BytesIO(arc(1, blocks[:1])[:-9])))
    with pytest.raises(ValueError, match="version"):
        list(archives.arc_records(io.BytesIO(arc(3, blocks))))


def test_conversion_keeps_payloads_and_refers_copies_to_the_first(spark, tmp_path):
    same, small = b"<p>" + b"s" * 200 + b"\r\n\r\nWARC/1.1\r\n", b"tiny"
    captures = {5: same, 3: same, 9: same, 1: small, 2: small, 4: b"", 6: "é".encode() * 90, 7: same[:-1]}
    os.makedirs(tmp_path / "arc")
    names = list(captures)
    (tmp_path / "arc/a.arc").write_bytes(arc(1, [(f"http://x/{n}", f"2001010101010{n}", http(n, captures[n])) for n in names[:4]]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(arc(2, [(f"http://x/{n}", "200101010101", http(n, captures[n])) for n in names[4:]])))
    found = archives.archived_payloads(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
    got = {r["rank"]: (r.type, r.digest, r.bytes, r.refers_to, r.url) for r in found}
    assert got == {n: ("revisit" if n in (5, 9) else "response", hashlib.sha256(p).hexdigest(), len(p), 3 if n in (5, 9) else None, f"http://x/{n}")
                   for n, p in captures.items()}
    payloads = {r["rank"]: bytes(r.payload) for r in archives.read_warc(spark, str(tmp_path / "warc")).collect() if r.type == "response"}
    assert payloads == {n: p for n, p in captures.items() if n not in (5, 9)}
    dates = {r["rank"]: r.date for r in found}
    assert dates[5] == "2001-01-01T01:01:05Z" and dates[2] == "2001-01-01T01:01:00Z"
