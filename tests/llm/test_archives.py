"""Archives round-trip through the normaliser; single records can be fetched by offset."""

import gzip
import json

from pyspark.sql import functions as F

from tripledger.llm.archives import (archive_folder, normalise_archives, page_records, payload_digest, read_records,
                                     record_bytes, write_archives)
from tripledger.llm.tables import written

PAGES = "page_id long, url string, html string"


def round_trip(pages, archive_bytes=1 << 20):
    made = written(write_archives(page_records(pages), archive_folder(pages, "made"), archive_bytes), "made")
    index = written(normalise_archives(made, archive_folder(pages, "members")), "index")
    return made, index, read_records(index)


def test_pages_come_back_whole(spark):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "WARC/1.1\r\n\r\nx", 6: "y" * 3_000_000, 7: "<p>é</p>", 8: "\n"}
    pages = spark.createDataFrame([(i, "http://a/\n" if i % 2 else None, t) for i, t in html.items()], PAGES)
    made, index, records = round_trip(pages.withColumn("digest", pages.html))
    rows = {int(r.record_id.rpartition(":")[2]): r for r in records.collect()}
    assert sorted(rows) == sorted(html)
    for i, text in html.items():
        payload = (text or "").encode()
        holder = max(k for k, t in html.items() if (t or "") == (text or ""))
        assert rows[i].payload_digest == payload_digest(payload)
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].record_type == ("response" if i == holder else "revisit")
        assert rows[i].refers_to == (None if i == holder else f"urn:page:{holder}")
        assert rows[i].payload == (bytearray(payload) if i == holder else None)
    entry = index.where("record_id = 'urn:page:5'").first()
    path = entry.archive.removeprefix("file://")
    with open(path, "rb") as file:
        file.seek(entry.offset)
        assert gzip.decompress(file.read(entry.length)) == record_bytes("urn:page:5", "http://a/", html[5].encode())
    with open(f"{path}.index.jsonl", encoding="utf-8") as file:
        assert entry.offset in [json.loads(line)["offset"] for line in file]


def test_no_pages(spark):
    assert round_trip(spark.createDataFrame([], PAGES))[2].collect() == []


def test_a_hot_payload_is_spread_over_tasks(spark):
    """Copies of one payload, made up for the test, are joined with their holder in several tasks."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        html = F.when(F.col("id") % 10 < 6, F.lit("the same page")).otherwise(F.sha2(F.col("id").cast("string"), 256))
        url = F.sha2((-F.col("id")).cast("string"), 256)
        pages = spark.range(0, 20_000, 1, 12).select(F.col("id").alias("page_id"), url.alias("url"), html.alias("html"))
        rows = written(page_records(pages).withColumn("task", F.spark_partition_id()), "tasks")
        counts = [r["count"] for r in rows.groupBy("task").count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(counts) == 20_000 and max(counts) < 6000
