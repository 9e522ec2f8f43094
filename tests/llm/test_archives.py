"""Archives written and read back."""

from __future__ import annotations

import hashlib
import base64

import zstandard

from refmark.llm.warc import fetch_records, index_bundles, parse_record, write_bundles


def test_round_trip_with_repeated_payloads(spark, scratch):
    big = "<p>é</p>" * 60_000
    pages = [(5, "http://a/ b", "x"), (3, "http://a", "x"), (9, None, "x"), (1, "u", None), (2, "u", ""), (7, "u", big), (None, "u", "x"), (8, "u", "y")]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, frame string")
    path = f"file://{scratch}/archives"
    write_bundles(table.repartition(2), path)
    index = index_bundles(spark, path)
    found = {r.record_id: r for r in index.collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[None if page is None else str(page)], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {"x": "3", None: "1", "": "1"}.get(html) if page not in (3, 1) else None
        assert (row.record_type, row.refers_to) == (("revisit", first) if first else ("response", None))
    for row in fetch_records(spark, path, index.where("record_id in ('7', '5')")).collect():
        headers, body, end = parse_record(bytes(row.record), 0)
        assert headers["X-Page-ID"] == row.record_id and end == len(row.record)
        assert row.record_id != "7" or body.endswith(big.encode())
    for file in spark.read.format("binaryFile").load(path).collect():
        plain = zstandard.ZstdDecompressor().stream_reader(bytes(file.content), read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, scratch):
    write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert index_bundles(spark, f"{scratch}/none").count() == 0
