"""WARC archives: exact round trips and the choice between responses and revisits."""

import hashlib

from ledgerloom.llm.warc import archived_pages, captures, read_records, write_archives

LONG = "<p>été \r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n</p>" * 5

#: Made-up pages, among them one that looks like a record, and urls that would break a header.
PAGES = [
    (5, "http://a/x", LONG), (3, "http://a/y\r\nWARC-Type: x", LONG), (9, "http://b/ z", LONG), (3, "http://a/y", LONG),
    (10, "http://a/s", "short"), (11, "http://a/s", "short"), (12, None, None), (13, "", ""), (14, "http://c", "x" * 99), (15, "http://c", "x" * 99),
    (16, "http://c", "\n" * 300_000), (17, "http://c", "\n" * 300_000),
]


def test_round_trip(spark, scratch):
    frame = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, size int")
    write_archives(frame, f"{scratch}/warc")
    rows = captures(read_records(spark, f"{scratch}/warc")).collect()
    assert len(rows) == len(PAGES) and all(r.request.type == "request" for r in rows)
    stored = sorted((int(r.metadata.fields["page-id"]), bytes(r.response.payload)) for r in rows if r.response.type == "response")
    assert stored == sorted((i, (h or "").encode()) for i, _, h in PAGES if i not in (5, 9, 17))


def test_digest_table(spark, scratch):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    frame.write.parquet(f"{scratch}/pages.parquet")
    want = []
    for i, _, h in PAGES:
        data = (h or "").encode()
        home = min(j for j, _, g in PAGES if (g or "") == (h or ""))
        again = len(data) >= 100 and home != i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", home if again else None))
    assert sorted(map(tuple, archived_pages(spark, scratch).collect()), key=str) == sorted(want, key=str)
    frame.limit(0).write.parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").count() == 0
