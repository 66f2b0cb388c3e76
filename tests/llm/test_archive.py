import hashlib
import os
from collections import defaultdict

import zstandard

from tagpulse.llm import archive


def brute(pages):
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        keeper = max((i for i in groups[html or ""] if i is not None), default=None)
        revisit = len(data) >= 1000 and keeper is not None and page_id != keeper
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", keeper if revisit else None))
    return sorted(out, key=repr)


def round_trip(spark, pages, path):
    archive.write_archive(pages, path)
    rows = archive.read_archive(spark, path).collect()
    html = {hashlib.sha1((r.html or "").encode()).hexdigest(): (r.html or "").encode() for r in pages.collect()}
    assert all(bytes(r.payload) == html[r.payload_digest] for r in rows if r.record_type == "response")
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr)


def test_round_trip(spark, sf01, odd, tmp_path):
    for folder in (sf01, odd):
        pages = spark.read.parquet(f"{folder}/pages.parquet").repartition(3)
        path = str(tmp_path / os.path.basename(folder))
        assert round_trip(spark, pages, path) == brute([tuple(r) for r in pages.select("page_id", "url", "html").collect()])


def test_files_are_plain_zstandard(spark, sf01, tmp_path):
    archive.write_archive(spark.read.parquet(f"{sf01}/pages.parquet").repartition(2), str(tmp_path / "a"))
    records = 0
    for name in os.listdir(tmp_path / "a"):
        if name.startswith("part-"):
            data = (tmp_path / "a" / name).read_bytes()
            size = int.from_bytes(data[4:8], "little")
            assert data[:4] == archive.DICTIONARY_MAGIC and size > 1000
            reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data[8 : 8 + size])).stream_reader(data, read_across_frames=True)
            records += reader.read().count(b"WARC/1.1\r\nWARC-Type: ")
    assert records == spark.read.parquet(f"{sf01}/pages.parquet").count()


def test_odd_rows(spark, tmp_path):
    big = "é" * 600 + "\r\n\r\n" + archive.SEPARATOR
    made = [(1, None, None), (2, "http://x\r\ny z", ""), (3, "u", big), (4, "u", big), (None, "u", big), (5, "u", "small"), (6, "u", "small"), (4, "u", big), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    assert round_trip(spark, pages.selectExpr("*", "1 as digest"), str(tmp_path / "b")) == brute(made)
    assert round_trip(spark, pages.limit(0), str(tmp_path / "c")) == []
