"""Archives: exact round trips, revisits, and chunks with running digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from marketlens.llm.warc import read_chunks, read_records, record_lines, record_number, write_archives


def base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = ["<p>été\r\n\r\nWARC/1.1\r\n</p>\n", "no end", "", None, "\n\n", "x" * 5000, "line\n" * 3000, "漢" * 2000, "no end", "no end"]
    rows = [(i, f"http://a.example/{i}\r\nX: y", p, "clash") for i, p in enumerate(pages)] + [(None, None, "nobody", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, type string").repartition(3)
    path = os.path.join(tmp_path, "archives")
    write_archives(df, path)

    got = {r["id"]: r for r in read_records(spark, path).withColumn("id", record_number("record_id"))
           .withColumn("to", record_number("refers_to")).collect()}
    assert got.keys() == {*range(len(pages)), None}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        later = [j for j, p in enumerate(pages) if (p or "") == (page or "")][-1]
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), base32(data))
        assert (got[i]["type"], got[i]["to"]) == (("response", None) if later == i else ("revisit", later))

    parts = read_chunks(spark, path, chunk=700).withColumn("id", record_number("record_id")).orderBy("chunk").collect()
    for i, page in enumerate(pages):
        if got[i]["type"] == "response":
            own, so_far = [r for r in parts if r["id"] == i], b""
            for n, r in enumerate(own):
                so_far += r["data"]
                assert r["chunk"] == n and len(r["data"]) <= 1400
                assert (r["bytes_so_far"], r["digest_so_far"]) == (len(so_far), base32(so_far))
            assert so_far == (page or "").encode() and [r["last"] for r in own] == [False] * (len(own) - 1) + [True]

    raw = b"".join(gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".gz"))
    assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")


def test_records_are_cut_after_a_long_line_too():
    payload = b"a\n" + b"x" * 5000 + b"\n" + b"line\n" * 3000
    rows = list(record_lines("r", None, payload, None, "2024-01-01T00:00:00Z", chunk=700))
    assert b"\n".join(rows).endswith(b"\r\n\r\n" + payload + b"\r\n\r")
    assert max(map(len, rows)) == 5000


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, os.path.join(tmp_path, "none"))
    assert read_records(spark, os.path.join(tmp_path, "none")).where(F.lit(True)).count() == 0
