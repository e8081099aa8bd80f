"""WARC archives of captured pages: writing them, and putting transactions together again.

A capture is a transaction of three records: the request, the response (or, for a page
whose content is already stored, a revisit) and metadata.  Request and metadata name
the response in ``WARC-Concurrent-To``.  Reading joins them through these identifiers
to one nested row per capture.
"""

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import fresh_folder

#: Smaller payloads are always stored; a revisit record would be as large.
MIN_REVISIT_BYTES = 100
#: Captures in one archive file.
FILE_CAPTURES = 1000
_END = "\r\n"

RECORD = "id string, type string, concurrent_to string, target_uri string, digest string, length bigint, payload binary, fields map<string,string>"


def _uuid(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("/", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """One WARC record; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END + _END))
    return F.concat(F.lit("WARC/1.1" + _END), *(F.coalesce(x, F.lit("")) for x in lines), length, block, F.lit(_END + _END))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as one transaction to gzip archives in ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES``, the one with the smallest ``page_id`` is stored and the others
    revisit it; rows that repeat that id with that payload are all stored.  Control characters
    and spaces in urls are escaped; a null url gives records without a target.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    homes = pages.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("home"), F.count("*").alias("n"))
    homes = homes.filter("n > 1")
    rows = pages.join(homes, F.col("digest") == F.col("same"), "left").withColumns({
        "revisit": F.coalesce(~F.col("page_id").eqNullSafe(F.col("home")) & F.col("home").isNotNull(), F.lit(False)),
        "unique": F.monotonically_increasing_id().cast("string"),
        "page": F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        "uri": F.regexp_replace(F.regexp_replace("url", " ", "%20"), r"[\x00-\x1F\x7F]", "%0A"),
    })
    own, digest = _uuid("page", "digest", "unique"), F.concat(F.lit("sha256:"), F.col("digest"))
    common = {"WARC-Target-URI": F.col("uri"), "WARC-Date": F.lit("1970-01-01T00:00:00Z")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END + _END))
    main = _record(
        {"WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": own, **common, "WARC-Payload-Digest": digest,
         "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))),
    )
    request = _record(
        {"WARC-Type": F.lit("request"), "WARC-Record-ID": _uuid(F.lit("request"), "page", "digest", "unique"), "WARC-Concurrent-To": own, **common,
         "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + _END + _END)),
    )
    metadata = _record(
        {"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _uuid(F.lit("metadata"), "page", "digest", "unique"), "WARC-Concurrent-To": own, **common,
         "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page-id: "), F.col("page"), F.lit(_END)),
    )
    # The writer ends each row with the line feed that is taken off here.
    rows = rows.select(F.concat(request, main, metadata).alias("value")).select(F.expr("left(value, length(value) - 1)").alias("value"))
    rows.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_CAPTURES).text(path)


def _unzipped(content: bytes) -> bytes:
    """All members of a gzip file; other content as it is."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, by their stated lengths, as tuples of ``RECORD``."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split(_END)[1:] if ": " in line)
        block = data[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 4 + len(block)
        payload, fields = block, {}
        if head.get("Content-Type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif head.get("Content-Type") == "application/warc-fields":
            fields = dict(x.split(": ", 1) for x in block.decode("utf-8", "replace").split(_END) if ": " in x)
        stored = head["WARC-Type"] == "response"
        digest = hashlib.sha256(payload).hexdigest() if stored else head.get("WARC-Payload-Digest", "").rpartition(":")[2] or None
        yield (head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Concurrent-To"), head.get("WARC-Target-URI"), digest, len(payload), payload, fields)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``.  A response's digest is computed from its payload."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                yield pd.DataFrame(parse_records(_unzipped(content)), columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (response or revisit), ``request`` and ``metadata``.

    Captures without a request or metadata record have null there; records that belong to no
    response or revisit are left out, and one read twice counts once.  The nested records hold
    all columns of ``records`` but ``concurrent_to``: drop ``payload`` where it is not needed,
    and it is not moved.
    """
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    main = F.col("type").isin("response", "revisit")
    kinds = {"response": main, "request": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    capture = F.when(main, F.col("id")).otherwise(F.col("concurrent_to"))
    joined = records.groupBy(capture.alias("capture")).agg(*(F.first(F.when(kind, record), ignorenulls=True).alias(name) for name, kind in kinds.items()))
    return joined.filter("capture IS NOT NULL AND response IS NOT NULL").drop("capture")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """For each page: how its archive stores it, after writing the archives and reading them back."""
    path = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    found = captures(read_records(spark, path).drop("payload")).select(
        F.expr("try_cast(metadata.fields['page-id'] AS bigint)").alias("page_id"), F.col("response.length").alias("length"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
    ).checkpoint()
    stored = found.filter("record_type = 'response'").groupBy("payload_digest").agg(F.min("page_id").alias("home"), F.max("length").alias("full"))
    again = found.filter("record_type = 'revisit'").join(stored, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    first = found.filter("record_type = 'response'").withColumns({"payload_bytes": F.col("length"), "refers_to": F.lit(None).cast("long")})
    return first.select(columns).union(again.withColumns({"payload_bytes": F.col("full"), "refers_to": F.col("home")}).select(columns))
