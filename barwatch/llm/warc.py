"""Web archives (WARC): writing pages as capture transactions, and putting transactions together again.

A capture is stored as several records: the request, the response or, where its
payload is stored already, a revisit of it, and metadata. They name each other by
``WARC-Concurrent-To``, in whatever direction and order, also across files.

*Writing.* The first page with a payload is a response and later ones revisit it.
Payloads shorter than ``MIN_REVISIT_BYTES`` are always stored. Rows that share the
identifier of the first page are all responses.

*Reading.* Spark's text reader streams the archives, with the mark that begins a
record as line separator, so memory holds one record at a time. A payload that holds
the mark is joined again by its declared length. Archives have to be compressed, as
is usual: a plain file may be split between tasks, inside such a payload. Records
that concern the same capture form a group, and each response or revisit gives one
row. A record cut off by the end of its file, or with another digest than it
declares, is returned with ``intact`` false.

A null page is empty and a null address is left out. Repeated rows give repeated
captures, an empty table gives an empty archive, and other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session, run_folder
from barwatch.llm.components import connected_components
from barwatch.llm.tables import keep, read_table

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("response", "revisit", "resource")
#: What follows the previous record's end and begins the next one.
_MARK = "\r\nWARC/1."


def _headers(fields: dict[str, Column]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields.items()])


def _record(kind: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    size = F.octet_length(block).cast("string")
    head = {"WARC-Type": kind, **fields, "Content-Type": F.lit(content_type), "Content-Length": size}
    return F.concat(F.lit("WARC/1.1\r\n"), _headers(head), F.lit("\r\n"), block)


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    """An identifier that follows from what is captured, so that a task that runs again gives the same."""
    text = F.md5(F.concat_ws(" ", F.lit(kind), page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured_at: datetime | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as one capture to compressed archives in a new folder."""
    prepare_session(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    repeated = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    # Once stored, the size of the list is known: only a long one makes Spark shuffle the pages.
    rows = rows.join(keep(repeated, "repeated-payloads"), "digest", "left").withColumn("first", F.when(revisits, F.col("first")))

    when = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    main = _record_id("response", F.col("page_id"), F.col("digest"))
    common = {"WARC-Date": F.lit(when), "WARC-Target-URI": address}
    beside = {**common, "WARC-Concurrent-To": main}
    ask = F.concat(F.lit("GET "), F.coalesce(address, F.lit("*")), F.lit(" HTTP/1.1\r\n"), _headers({"Host": F.try_parse_url(address, F.lit("HOST"))}), F.lit("\r\n"))
    answer = {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.octet_length("html").cast("string")}
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(answer), F.lit("\r\n"))
    again = F.col("first").isNotNull()
    response = {
        "WARC-Record-ID": main,
        **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(again, F.lit(REVISIT_PROFILE)),
        "WARC-Refers-To": F.when(again, _record_id("response", F.col("first"), F.col("digest"))),
    }
    about = _headers({"page-id": F.col("page_id").cast("string"), "same-payload-as-page": F.col("first").cast("string")})
    request_id, metadata_id = (_record_id(kind, F.col("page_id"), F.col("digest")) for kind in ("request", "metadata"))
    records = F.array(
        _record(F.lit("request"), {"WARC-Record-ID": request_id, **beside}, "application/http; msgtype=request", ask),
        _record(
            F.when(again, F.lit("revisit")).otherwise(F.lit("response")), response, "application/http; msgtype=response",
            F.concat(answer, F.when(again, F.lit("")).otherwise(F.col("html"))),
        ),
        _record(F.lit("metadata"), {"WARC-Record-ID": metadata_id, **beside}, "application/warc-fields", about),
    )
    rows.select(F.explode(records).alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def _fields(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def _declared(digest: str | None, payload: bytes, sha256: str) -> bool:
    """Whether the payload has the declared digest; true if there is none that can be checked."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() not in ("sha1", "sha256") or value == sha256:
        return True
    found = hashlib.new(kind.lower(), payload)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def parse_record(data: bytes, with_payload: bool = True) -> dict:
    """One record, given without the mark before it; ``data`` may go on after its end."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    warc = dict(fields)
    size = int(warc.get("content-length", 0))
    block, kind, more = rest[:size], warc.get("warc-type"), {}
    if warc.get("content-type", "").startswith("application/http"):
        lines, _, block = block.partition(b"\r\n\r\n")
        more = dict(_fields(lines.split(b"\r\n")[1:]))
    elif warc.get("content-type") == "application/warc-fields":
        more = dict(_fields(block.split(b"\r\n")))
    digest, length = hashlib.sha256(block).hexdigest(), len(block)
    intact = len(rest) >= size
    if kind == "revisit":
        # The payload lies with the record that is revisited; only its digest and length are here.
        digest = warc.get("warc-payload-digest", "").removeprefix("sha256:") or None
        length = int(more["content-length"]) if more.get("content-length", "").isdigit() else None
    elif kind == "response":
        intact = intact and _declared(warc.get("warc-payload-digest"), block, digest)
    return {
        "record_id": warc.get("warc-record-id"),
        "type": kind,
        "concurrent_to": [value for name, value in fields if name == "warc-concurrent-to"],
        "target_uri": warc.get("warc-target-uri"),
        "date": warc.get("warc-date"),
        "refers_to": warc.get("warc-refers-to"),
        "fields": list(more.items()),
        "payload_bytes": length,
        "payload_digest": digest,
        "intact": intact,
        "payload": block if with_payload and kind != "revisit" else None,
    }


def _size(data: bytes) -> int:
    """Bytes of a record with its headers, as far as they are there."""
    head, _, _ = data.partition(b"\r\n\r\n")
    return len(head) + 4 + int(dict(_fields(head.split(b"\r\n"))).get("content-length", 0))


def whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """Records from (file, text between two marks) in the order of the file."""
    file, held, missing = None, [], 0
    for name, piece in pieces:
        if held and name != file:
            yield b"".join(held)
            held = []
        if held:
            held += [_MARK.encode(), piece]
            missing -= len(_MARK) + len(piece)
        elif piece.strip():
            file, held, missing = name, [piece], _size(piece) - len(piece)
        if held and missing <= 0:
            yield b"".join(held)
            held = []
    if held:
        yield b"".join(held)


RECORD = (
    "record_id string, type string, concurrent_to array<string>, target_uri string, date string, refers_to string, "
    "fields map<string, string>, payload_bytes long, payload_digest string, intact boolean, payload binary"
)
_ARROW_RECORD = pa.schema(
    [
        *[(name, pa.string()) for name in ("record_id", "type")],
        ("concurrent_to", pa.list_(pa.string())),
        *[(name, pa.string()) for name in ("target_uri", "date", "refers_to")],
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary()),
    ]
)
_BATCH_BYTES = 1 << 24


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the compressed archives under ``path``."""
    prepare_session(spark)

    def run(batches):
        pieces = ((name, piece) for batch in batches for name, piece in zip(batch["file"].to_pylist(), (v.as_py() for v in batch["value"])))
        rows, size = [], 0
        for data in whole_records(pieces):
            rows.append(parse_record(data, with_payload))
            size += len(data) if with_payload else 500
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)

    pieces = spark.read.option("lineSep", _MARK).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource, with the request and metadata of the same transaction."""
    node = F.xxhash64("record_id")
    links = records.select(node.alias("a"), F.explode("concurrent_to").alias("other")).select("a", F.xxhash64("other").alias("b"))
    groups = connected_components(links)
    grouped = records.withColumn("node", node).join(groups, "node", "left").withColumn("capture", F.coalesce("component", "node"))

    def only(kind: str) -> Column:
        named = F.col("type") == kind
        row = F.struct("record_id", "date", "fields")
        return F.min_by(F.when(named, row), F.when(named, F.col("record_id"))).alias(kind)

    beside = grouped.where(F.col("type").isin("request", "metadata")).groupBy("capture").agg(only("request"), only("metadata"))
    main = grouped.where(F.col("type").isin(*CAPTURES))
    return main.join(beside, "capture", "left").select(
        "record_id", "type", "target_uri", "date", "refers_to", F.col("fields").alias("http_headers"),
        "payload_bytes", "payload_digest", "intact", "payload", "request", "metadata",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table, read the archives back and return what each page's capture says."""
    path = run_folder(spark, "llm", "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(keep(read_records(spark, path, with_payload=False), "archive-records"))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("metadata.fields")["same-payload-as-page"].cast("long").alias("refers_to"),
    )
