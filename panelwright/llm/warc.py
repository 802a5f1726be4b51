"""Write web pages to WARC archives that store each repeated payload once.

Pages are grouped by payload digest. Of pages with the same payload, the one with
the largest page_id is written as a ``response``; the others become ``revisit``
records that point to it. Every record gets fresh headers. Payloads below a size
are always written in full, as a revisit record would hardly be shorter.

A null page is written with an empty payload. Rows that repeat the id of their
group's response are responses too. A page without an id revisits the response of
its group, or is a response where no page of the group has an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.common import new_folder, stored, table

# Smallest payload, in bytes, that a revisit record stands in for.
REVISIT_BYTES = 1000
# An archive file is read as a whole, so it stays below about a gigabyte. Pages up to
# 50 kB, nearly all, share files of this many records; larger ones have files of their own
# with as few records as their largest page asks for.
FILE_BYTES = 1_000_000_000
FILE_RECORDS = 20_000
# Repeated payloads broadcast at most (about 100 bytes each); beyond that the pages
# are shuffled by digest.
BROADCAST_PAYLOADS = 500_000
_LINE = "\r\n"


def resolve_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest (SHA-1),
    record_type and refers_to, the page_id of a revisit's response."""
    html = F.coalesce("html", F.lit(""))
    heads = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                         F.sha1(html.cast("binary")).alias("payload_digest"))
    repeated = (heads.filter(F.col("payload_bytes") >= least).groupBy("payload_digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1")
                .select("payload_digest", "original"))
    repeated = stored(repeated, "repeated-payloads")
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_PAYLOADS else repeated
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (heads.join(repeated, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original"))


def _record_id(page_id: Column) -> Column:
    """A stable UUID for a page's record."""
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("without id"))))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(resolved: DataFrame, folder: str) -> None:
    """Write the pages of ``resolve_revisits`` as uncompressed WARC 1.1 files."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_LINE * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")
    fields = [
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *fields), F.lit(_LINE * 2), block)
    # A record ends with two line ends, which is what the text writer puts
    # between its rows.
    size = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    usual = FILE_BYTES // FILE_RECORDS
    largest = resolved.agg(F.max(size)).first()[0] or 0
    for part, records in ((size <= usual, FILE_RECORDS), (size > usual, max(1, FILE_BYTES // max(largest, 1)))):
        (resolved.filter(part).select(record.alias("value")).write.mode("append").option("lineSep", _LINE * 2)
         .option("maxRecordsPerFile", records).text(folder))
        if largest <= usual:
            break


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields and block of each record, cut by its stated length."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        stop = archive.index(b"\r\n\r\n", at)
        lines = archive[at:stop].decode().split(_LINE)[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start = stop + 4
        end = start + int(fields["content-length"])
        yield fields, view[start:end]
        at = end + 4


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``: record_id, record_type,
    page_id (text), target_uri, refers_to_id, payload_bytes, payload_digest, and
    the payload unless it is not asked for. A response's size and digest are taken
    from its payload, a revisit's from its headers."""
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for fields, block in _records(archive.as_py()):
                    head, _, body = bytes(block).partition(b"\r\n\r\n")
                    if fields["warc-type"] == "response":
                        size, digest = len(body), hashlib.sha1(body).hexdigest()
                    else:
                        size = int(head.lower().rpartition(b"content-length: ")[2].split(b"\r\n")[0])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("page-id"),
                                 fields["warc-target-uri"], fields.get("warc-refers-to"), size, digest,
                                 *([body] if payload else [])))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    text = pa.string()
    types = [text, text, text, text, text, pa.int64(), text, pa.binary()]
    names = ["record_id", "record_type", "page_id", "target_uri", "refers_to_id", "payload_bytes", "payload_digest"]
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    if payload:
        names, schema = [*names, "payload"], schema + ", payload binary"
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("content").mapInArrow(parse, schema))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives, read them back, and resolve each revisit
    to the page that holds its payload."""
    pages = table(spark, folder, "pages")
    archives = new_folder(spark, "archives")
    write_archives(resolve_revisits(pages), archives)
    page_id = pages.schema["page_id"].dataType
    records = stored(read_archives(spark, archives, payload=False)
                     .withColumn("page_id", F.col("page_id").cast(page_id)), "archive-records")
    originals = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to")).distinct()
    return records.join(originals, "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
