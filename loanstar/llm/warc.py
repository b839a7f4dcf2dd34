"""Web archives: write pages as WARC records, read archives back, assemble the records of a capture."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators.relational import hot_keys, salted_join
from loanstar.session import store_rows

LINE = "\r\n"
#: Repeated payloads from this size on are archived once; later captures refer to the first.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records are handed on in batches of about this many payload bytes.
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to string, refers_to string, "
    "fields map<string,string>, payload binary, payload_bytes long, payload_digest string"
)


def _record(kind: str, record_id: Column, uri: Column, date: str, content_type: str, block: Column, *more: Column) -> Column:
    """A record without the two line ends that close it. ``more`` has further header lines, or nulls."""
    lines = [
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        *more,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), block)


def write_warc(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Archive each page as a request, a response and a metadata record in gzipped WARC files under ``path``.

    Null payloads are empty. Of equal payloads of ``REVISIT_BYTES`` or more, the page with the
    smallest id is archived in full; the others become revisit records that refer to it. The
    metadata record carries the page's id. Every row has records of its own, also if its id is null
    (which counts as the highest) or repeated; of rows with the smallest id, one is archived in full. Blanks
    and control characters in a URL are percent-encoded; a null URL becomes ``about:blank``. Other
    columns are ignored.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    plain_url = F.coalesce(pages[url_col].cast("string"), F.lit("about:blank"))
    for char in " \r\n\t":
        plain_url = F.replace(plain_url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    numbered = pages.select(F.monotonically_increasing_id().alias("row"), pages[id_col].alias("id"), plain_url.alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = store_rows(numbered, "pages")  # fixes the rows' numbers, by which records refer to each other
    digests = rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("row", "id", "digest")
    key = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    firsts = digests.groupBy(F.col("digest").alias("_digest")).agg(F.min(key).alias("first"), F.count("*").alias("uses")).where("uses > 1")
    revisits = salted_join(digests, firsts, "digest", "_digest", hot_keys(digests, "digest")).where("row <> first.row").select("row", "first")

    def name(kind: str, of: str = "") -> Column:
        parts = F.concat_ws("-", F.col(f"{of}id").cast("string"), F.col(f"{of}row").cast("string"))
        return F.concat(F.lit(f"<urn:sha256:{kind}-"), F.sha2(parts, 256), F.lit(">"))

    again = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(LINE * 2))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    capture, concurrent = name("capture"), F.concat(F.lit("WARC-Concurrent-To: "), name("capture"))
    answer = "application/http;msgtype=response"
    refers = F.concat(F.lit("WARC-Refers-To: "), name("capture", "first."))
    full = _record("response", capture, F.col("url"), date, answer, F.concat(http, F.col("payload")), digest)
    short = _record("revisit", capture, F.col("url"), date, answer, http, digest, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"), refers)
    asked = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{LINE * 2}"))
    request = _record("request", name("request"), F.col("url"), date, "application/http;msgtype=request", asked, concurrent)
    fields = F.concat(F.lit("id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(LINE))
    metadata = _record("metadata", name("metadata"), F.col("url"), date, "application/warc-fields", fields, concurrent)
    records = rows.join(revisits, "row", "left").select(F.explode(F.array(request, F.when(again, short).otherwise(full), metadata)).alias("value"))
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, in order. One record at a time is unpacked."""
    packed = io.BytesIO(archive)
    data = gzip.GzipFile(fileobj=packed) if archive[:2] == b"\x1f\x8b" else packed
    while line := data.readline():
        if not line.startswith(b"WARC/"):  # the blank lines behind a record
            continue
        lines = [line]
        while (line := data.readline()).strip():
            lines.append(line)
        header = _fields(b"".join(lines))
        block, fields = data.read(int(header["content-length"])), {}
        if header["warc-type"] == "metadata":
            fields = _fields(b"\r\n" + block)
        elif header.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            fields = _fields(head)
        stored = header["warc-type"] != "revisit"
        yield {
            "record_id": header["warc-record-id"],
            "type": header["warc-type"],
            "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"),
            "concurrent_to": header.get("warc-concurrent-to"),
            "refers_to": header.get("warc-refers-to"),
            "fields": fields,
            "payload": block if stored else None,
            "payload_bytes": len(block) if stored else None,
            "payload_digest": hashlib.sha256(block).hexdigest() if stored else header.get("warc-payload-digest", "").removeprefix("sha256:"),
        }


def _fields(head: bytes) -> dict[str, str]:
    """``name: value`` lines after the first line, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(LINE)[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, with the size and SHA-256 of the payload it holds.

    Revisit records hold none: their payload and its size are null and the digest is the one stated.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                held, size = [], 0
                for record in parse_records(archive):
                    held.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with the request and metadata records made with it.

    ``requests`` and ``metadata`` hold what names the capture in WARC-Concurrent-To, by record id;
    they are empty if nothing does. Requests and metadata of captures that are not there are left out.
    """
    beside = records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
    described = beside.select("concurrent_to", "type", F.struct("record_id", "fields").alias("record"))

    def of(kind: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("type") == kind, F.struct("record.record_id", F.map_entries("record.fields").alias("fields")))))

    gathered = described.groupBy("concurrent_to").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    captures = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    none = F.array().cast(gathered.schema["requests"].dataType)
    return (
        captures.join(gathered, captures["record_id"] == gathered["concurrent_to"], "left")
        .withColumns({"requests": F.coalesce("requests", none), "metadata": F.coalesce("metadata", none)})
        .drop("concurrent_to")
    )
