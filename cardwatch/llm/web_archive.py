"""Web captures as WARC archives: written with revisits, read back as one row per capture."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.scratch import Scratch
from cardwatch.session import fresh_folder

LEAST_SHARED_BYTES = 100
RECORD = (
    "record_id string, concurrent_to string, kind string, uri string, refers_to string, digest string, "
    "payload_bytes long, payload binary, fields map<string,string>"
)
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(kind: str, page: Column) -> Column:
    digits = F.md5(F.concat_ws(" ", F.lit(kind), "digest", page.cast("string")))
    parts = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, headers: dict[str, Column], block: Column) -> Column:
    """A record without the line ends after it; a null header is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", pages_per_file: int = 4096) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files below ``path``.

    Each page has a request, a response and a metadata record. Of pages with equal
    payloads of at least 100 bytes, the one with the smallest id holds the payload and
    the others are revisits that refer to it. A null html is an empty payload; a repeated
    row is stored again under the same record ids.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumns(
        {"digest": F.sha2("html", 256), "size": F.octet_length("html")}
    )
    first = pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    page, response = F.col("page_id"), _record_id("response", F.col("page_id"))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": uri}
    beside = common | {"WARC-Concurrent-To": response}
    records = [
        _record(
            F.lit("request"),
            {"WARC-Record-ID": _record_id("request", page)} | beside | {"Content-Type": F.lit("application/http; msgtype=request")},
            F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")),
        ),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            {"WARC-Record-ID": response}
            | common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
                "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("first"))),
                "Content-Type": F.lit("application/http; msgtype=response"),
            },
            F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html"))),
        ),
        _record(
            F.lit("metadata"),
            {"WARC-Record-ID": _record_id("metadata", page)} | beside | {"Content-Type": F.lit("application/warc-fields")},
            F.concat_ws(
                "\r\n",
                F.concat(F.lit("page-id: "), page.cast("string")),
                F.concat(F.lit("payload-bytes: "), F.col("size").cast("string")),
            ),
        ),
    ]
    lines = pages.join(first, "digest", "left").select(F.concat_ws("\r\n\r\n", *records).alias("value"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": pages_per_file}
    lines.write.options(**options).text(path)


def parse_archive(content: bytes, payloads: bool = True) -> Iterator[tuple]:
    """Records of one archive, in the order of ``RECORD``; lengths come from the headers alone."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = archive.read(int(headers["content-length"]))
            kind, fields, payload = headers["warc-type"], {}, b""
            if kind in ("response", "request", "revisit"):
                payload = block.partition(b"\r\n\r\n")[2]
            elif headers.get("content-type") == "application/warc-fields":
                pairs = (x.partition(":") for x in block.decode().splitlines())
                fields = {name: value.strip() for name, _, value in pairs}
            digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
            if kind == "response" and digest != (found := hashlib.sha256(payload).hexdigest()):
                raise ValueError(f"{headers['warc-record-id']}: digest is {found}, not {digest}")
            yield (
                headers["warc-record-id"],
                headers.get("warc-concurrent-to"),
                kind,
                headers.get("warc-target-uri"),
                headers.get("warc-refers-to"),
                digest,
                len(payload),
                payload if payloads and kind == "response" else None,
                fields,
            )


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Assemble the records of all archives below ``path`` into one nested row per capture.

    Request and metadata records name their response in ``WARC-Concurrent-To``, and may
    lie in any file. Columns: ``capture_id`` and the structs ``request``, ``response``
    (or the revisit) and ``metadata``, null where there is no such record; ``copies`` tells
    how often the capture is stored. ``payloads`` false leaves out the payloads, not their
    digests and lengths.
    """
    files = spark.sparkContext.binaryFiles(path, minPartitions=4 * spark.sparkContext.defaultParallelism)
    records = spark.createDataFrame(files.flatMap(lambda file: parse_archive(file[1], payloads)), RECORD)
    whole = F.struct(*records.columns)
    kinds = {"request": ("request",), "response": ("response", "revisit"), "metadata": ("metadata",)}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *(F.any_value(F.when(F.col("kind").isin(*kind), whole), ignoreNulls=True).alias(name) for name, kind in kinds.items()),
        F.count_if(F.col("kind").isin("response", "revisit")).cast("int").alias("copies"),
    )


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page is stored."""
    archives = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), archives)
    captures = Scratch(spark, "captures").keep(read_captures(spark, archives, payloads=False))
    page = F.col("metadata.fields")["page-id"].cast("long")
    stored = captures.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        page.alias("page_id"),
        F.when(F.col("response.kind") == "response", F.col("response.payload_bytes"))
        .otherwise(F.col("metadata.fields")["payload-bytes"].cast("long"))
        .alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.col("response.refers_to").alias("target"),
    )
    targets = captures.where("response.kind = 'response'").select(
        F.col("response.record_id").alias("target"), page.alias("refers_to")
    )
    return stored.join(targets, "target", "left").drop("target")
