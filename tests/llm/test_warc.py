"""Archives are read back as they were written."""

import hashlib
import os

from pyspark.sql import functions as F

from ledgerline.llm import warc

PAGES = "page_id bigint, url string, html string, note string"


def test_round_trip_with_revisits(spark, scratch):
    long, other = "<p>é</p>" * 40, "<b>x</b>" * 40
    rows = [(i, f"http://a.example/{i}", long if i % 3 else f"{other}{i}", "n") for i in range(3, 300)]
    rows += [(2, "http://b.example/\r\nEvil: 1", other, ""), (1, None, "tiny", ""), (300, None, "tiny", ""),
             (301, "u", None, ""), (302, "u", "", ""), (None, "u", long, ""), (2, "http://c.example", other, "")]
    folder = f"{scratch}/archives"
    manifest = warc.write_archives(spark.createDataFrame(rows, PAGES), folder, file_bytes=2000).collect()
    assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 4
    assert {m.file for m in manifest} == {f for f in os.listdir(folder) if f.endswith(".gz")}
    assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    got = warc.read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        payload = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.record_type == ("revisit" if r.payload is None else "response")
        assert r.payload is None or bytes(r.payload) == payload
        if r.page_id is not None and r.page_id > 3 and payload == long.encode():
            assert r.refers_to == 4 or r.page_id == 4 and r.refers_to is None
    assert sorted(str(r.refers_to) for r in got if r.page_id == 2) == ["2", "None"]
    assert [r.refers_to for r in got if r.page_id is None] == [4]


def test_the_same_pages_give_the_same_files(spark, scratch):
    html = F.repeat(F.concat(F.lit("<p>"), F.col("id") % 700), 60)
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("http://a.example").alias("url"),
                                     html.alias("html"))
    files = []
    for number, parts in enumerate((1, 3, 16)):
        warc.write_archives(pages.repartition(parts, F.rand(number)), f"{scratch}/{number}", file_bytes=20_000)
        files.append({f for f in os.listdir(f"{scratch}/{number}") if f.endswith(".gz")})
    assert files[0] == files[1] == files[2] and len(files[0]) > 10


def test_empty_collection(spark):
    assert warc.archive_report(spark.createDataFrame([], PAGES)).count() == 0
