"""WARC archives: write pages as records, read archives back, reassemble segments.

A response holds its payload in chunked transfer framing.  Long records are
split: the first segment keeps the record's headers, the others are
continuations that name it, carry a segment number and, the last one, the
total length.  Reading groups continuations by their origin, orders them by
number, checks the total length and decodes the framing.

Archives are written by Spark's text writer with the record terminator as line
separator, so they can go wherever Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.paths import new_run_dir
from centrum.sources.tables import read_table

CRLF = "\r\n"
#: Characters in a chunk of transfer framing and in a segment, and records in an archive file.
CHUNK, SEGMENT, RECORDS_PER_FILE = 4_096, 16_384, 4_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_type string, record_id string, page_id long, refers_to long, digest string, "
    "origin_id string, segment int, total_length long, block binary"
)


def sha1_base32(data: Column) -> Column:
    """Bare upper-case base32 SHA-1: five hexadecimal digits make four of base 32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing when the value is null; line breaks can't occur in a value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))


def _pieces(text: Column, size: int) -> Column:
    """``text`` cut every ``size`` characters in one pass; an empty text has one empty piece."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def records(pages: DataFrame, min_revisit: int = 0) -> DataFrame:
    """The records of ``pages`` (page_id, url, html), one segment per row, as text in column ``value``.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one
    with the largest page_id is a response and the others revisit it.  A null
    html is an empty payload.  A row that repeats the largest page_id is a
    response as well; pages without an id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), sha1_base32(html.cast("binary")).alias("digest"))
    originals = rows.filter(F.col("size") >= min_revisit).groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("first"))
    rows = rows.join(originals, "digest", "left").withColumn("revisit", F.coalesce((F.col("size") >= min_revisit) & (F.col("page_id") < F.col("first.page_id")), F.lit(False)))

    status = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF
    chunk = lambda s: F.concat(F.lower(F.hex(F.octet_length(s).cast("long"))), F.lit(CRLF), s, F.lit(CRLF))
    framed = F.concat(F.array_join(F.transform(F.filter(_pieces(F.col("html"), CHUNK), lambda s: s != ""), chunk), ""), F.lit("0" + CRLF * 2))
    body = F.when(F.col("revisit"), F.concat(F.lit(status + "Content-Length: "), F.col("size").cast("string"), F.lit(CRLF * 2))).otherwise(F.concat(F.lit(status + "Transfer-Encoding: chunked" + CRLF * 2), framed))
    whole = rows.select("*", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("id"), body.alias("body"))

    cut = whole.select("*", F.octet_length("body").alias("total"), F.posexplode(_pieces(F.col("body"), SEGMENT)).alias("at", "block"))
    n_segments = F.ceil(F.length("body") / SEGMENT)
    first, last, single = F.col("at") == 0, F.col("at") == n_segments - 1, n_segments <= 1
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    only = lambda condition, value: F.when(condition, value)
    head = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.expr("left(id, length(id) - 1)"), F.lit("-"), F.col("at").cast("string"), F.lit(">")))),
        _header("WARC-Date", F.lit("2026-01-01T00:00:00Z")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Page-ID", F.col("page_id")),
        _header("WARC-Payload-Digest", only(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Profile", only(F.col("revisit"), F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To-Target-URI", only(F.col("revisit"), F.col("first.url"))),
        _header("WARC-Refers-To-Page-ID", only(F.col("revisit"), F.col("first.page_id"))),
        _header("WARC-Segment-Number", only(~single, F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", only(~first, F.col("id"))),
        _header("WARC-Segment-Total-Length", only(last & ~single, F.col("total"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block")),
        F.lit(CRLF),
    )
    return cut.select(F.concat(head, "block").alias("value"))


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 0) -> None:
    """Write ``pages`` as compressed archives into the new folder ``folder``."""
    out = records(pages, min_revisit).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    out.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _unpacked(data: bytes) -> bytes:
    """What all gzip members of a file hold; archives usually have one for each record."""
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        if not member.eof:
            raise ValueError("an archive ends within a gzip member")
        data = member.unused_data.lstrip(b"\0")
    return b"".join(parts)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of whole archive files."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for content in batch.column(0):
            data, at, rows, size = _unpacked(content.as_py()), 0, [], 0
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                version, *lines = data[at:end].decode().split(CRLF)
                if not version.startswith("WARC/"):
                    raise ValueError(f"no WARC record at byte {at}")
                h = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                length = int(h["content-length"])
                number = lambda name, h=h: int(h[name]) if name in h else None
                rows.append((
                    h["warc-type"], h["warc-record-id"], number("warc-page-id"), number("warc-refers-to-page-id"),
                    h["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in h else None,
                    h.get("warc-segment-origin-id", h["warc-record-id"] if "warc-segment-number" in h else None),
                    number("warc-segment-number"), number("warc-segment-total-length"), data[end + 4 : end + 4 + length],
                ))
                at, size = end + 8 + length, size + length
                if size > 4_000_000:
                    yield flush(rows)
                    rows, size = [], 0
            if rows:
                yield flush(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; split records stay in segments."""
    spark_files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return spark_files.mapInArrow(_parse, RECORD)


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole records: segments grouped by origin, in order of their numbers, with ``complete`` saying whether
    none is missing and the total length is right.  Records that were never split pass without a shuffle."""
    own = ["record_type", "record_id", "page_id", "refers_to", "digest"]
    whole = segments.filter("segment IS NULL").select(*own, "block", F.lit(True).alias("complete"))
    first = [F.max_by(c, F.col("segment") == 1).alias(c) for c in own]
    parts = segments.filter("segment IS NOT NULL").groupBy("origin_id").agg(
        *first, F.max("total_length").alias("total"), F.max("segment").alias("last"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")
    )
    block = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["block"]))
    joined = parts.withColumn("block", block)
    complete = F.coalesce((F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total")), F.lit(False))
    return whole.unionByName(joined.select(*own, "block", complete.alias("complete")))


def _payload(blocks: pa.Array) -> pa.Array:
    """The payloads of HTTP response blocks, without their transfer framing."""
    out = []
    for block in blocks:
        head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
        if b"transfer-encoding: chunked" not in head.lower():
            out.append(body)
            continue
        at, chunks = 0, []
        while True:
            end = body.index(b"\r\n", at)
            size = int(body[at:end].partition(b";")[0], 16)
            if not size:
                break
            chunks.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        out.append(b"".join(chunks))
    return pa.array(out, pa.binary())


def payloads(whole: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded bytes; null for revisits, whose payload is their response's) and ``payload_bytes``."""
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\nContent-Length: (\d+)", 1).cast("long")
    decoded = whole.withColumn("payload", F.when(~revisit, F.arrow_udf(_payload, "binary")(F.when(~revisit, F.col("block")))))
    return decoded.withColumn("payload_bytes", F.when(revisit, stated).otherwise(F.octet_length("payload").cast("long")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives in the shared folder and report what they hold once read back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to,
    and ``intact``: all segments were there and the payload has its stated digest.
    """
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    rows = payloads(reassemble(read_archives(spark, folder)))
    revisit = F.col("record_type") == "revisit"
    digest = F.when(revisit, F.col("digest")).otherwise(sha1_base32(F.col("payload")))
    return rows.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to", (F.col("complete") & (digest == F.col("digest"))).alias("intact"))
