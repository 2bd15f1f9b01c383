"""WARC archives: a writer with revisit records and a reader that salvages damaged files.

The writer stores one gzip member per record through Spark's text writer, so it
works on any store that Spark reaches. The last byte of a member is the highest
byte of its length, which is 0 below 16 MB; that byte is the writer's record
separator. A longer record is followed by an empty member, which ends in 0 too.

The reader checks every record: gzip checksum, version line, length, the blank
lines behind the block, and the block digest. After a failed check it looks for
the next member or version line from which a whole record can be read, goes on
there, and reports the bytes in between as a gap. It does the same within a
member that holds several records, also if the member is damaged or cut off.

A null text is written as an empty payload, and a null id as an empty one.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches
from canopia.llm.words import slices

END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
START, VERSION = re.compile(rb"\x1f\x8b\x08|WARC/1\."), re.compile(rb"WARC/1\.")
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD = (
    "archive string, offset long, length long, gap string, record_type string, record_id string, "
    "headers map<string,string>, payload binary"
)


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One uncompressed record; fields without a value are left out, control characters become spaces."""
    fields = {"WARC-Type": kind, **fields, "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', ' ', value)}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8") + END + block + END


def with_references(pages: DataFrame, least: int = 100) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``.

    Among pages with equal payloads of at least ``least`` bytes, all but that
    with the smallest ``page_id`` refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_digest"))
    facts = pages.where(F.octet_length("html") >= least).select("page_id", "payload_digest")
    first = facts.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = facts.join(first.where("n > 1").drop("n"), "payload_digest").where("page_id <> refers_to").distinct()
    return pages.join(again, ["page_id", "payload_digest"], "left")


def write_archives(pages: DataFrame, path: str, records_per_file: int = 4096, level: int = 4) -> None:
    """Write ``page_id, url, html`` rows as compressed archives below ``path``, which must not exist yet."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            out = []
            for page in batch.to_pylist():
                payload, first = (page["html"] or "").encode("utf-8"), page["refers_to"]
                fields = {
                    "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": page["url"],
                    "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
                    "Payload-Length": str(len(payload)),
                    "Content-Type": "text/html; charset=utf-8",
                }
                if first is None:
                    raw = record("response", fields, payload)
                else:
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": profile}
                    raw = record("revisit", fields, b"")
                member = gzip.compress(raw, level, mtime=0) + (EMPTY_MEMBER if len(raw) >> 24 else b"")
                out.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    members = map_batches(with_references(pages), run, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def _plain(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends; ``ValueError`` says which check failed."""
    head = data.find(END, at)
    if data[at : at + 7] != b"WARC/1." or head < 0:
        raise ValueError("no version line or header end")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("Content-Length", "").isdecimal():
        raise ValueError("no content length")
    stop = head + 4 + int(fields["Content-Length"])
    if data[stop : stop + 4] != END:
        raise ValueError("block does not end where its length says")
    block = data[head + 4 : stop]
    kind, _, digest = fields.get("WARC-Block-Digest", "").partition(":")
    if kind == "sha256" and digest != hashlib.sha256(block).hexdigest():
        raise ValueError("block digest differs")
    return {"headers": fields, "payload": block}, stop + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds, where it ends, and its fault, if any; then what precedes the fault."""
    inflate, parts, end, step = zlib.decompressobj(31), [], at, 65536
    while not inflate.eof:
        piece = data[end : end + step]
        if not piece:
            return b"".join([*parts, inflate.flush()]), end, "gzip member is cut off"
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), end, f"gzip member is damaged: {error}"
            inflate, step = before, 1  # go on by bytes, up to the last one that inflates
            continue
        end += len(piece)
    return b"".join(parts), end - len(inflate.unused_data), ""


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """Records and gaps of one archive in order, each with its ``offset`` and ``length``.

    With ``packed``, gzip members are searched for records in the same way:
    what stands before and behind a fault is kept. A gap within a member has
    the member's offset and length 0. So have records from a damaged member,
    as the gap behind them covers its bytes.
    """
    start = START if packed else VERSION
    at, broken, why = 0, None, ""
    while at < len(data):
        found, fault = [], ""
        if packed and data.startswith(MEMBER, at):
            raw, end, fault = _inflate(data, at)
            found = list(salvage(raw, packed=False))
            inner = [f"inflated bytes {x['offset']} to {x['offset'] + x['length']}: {x['gap']}" if "gap" in x else "" for x in found]
            found = [{"gap": gap} if gap else {"headers": x["headers"], "payload": x["payload"]} for gap, x in zip(inner, found)]
        else:
            try:
                one, end = _plain(data, at)
                found = [one]
            except ValueError as error:
                fault = str(error)
        if broken is not None and (not fault or any("gap" not in one for one in found)):
            yield {"offset": broken, "length": at - broken, "gap": why}
            broken = None
        if not fault or any("gap" not in one for one in found):
            for one in found:
                yield {"offset": at, "length": 0 if fault or "gap" in one else end - at, **one}
        if not fault:
            at = end
            continue
        if broken is None:
            broken, why = at, fault
        ahead = start.search(data, at + 1)
        at = ahead.start() if ahead else len(data)
    if broken is not None:
        yield {"offset": broken, "length": at - broken, "gap": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, and every gap.

    Gaps have a reason in ``gap`` and no record columns; records have a null
    there. Plain and compressed archives may be mixed. An archive is read as a
    whole by one task, so it should be no larger than some hundred megabytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    headers = found.get("headers", {})
                    rows.append((name, found, headers))
                    held += len(found.get("payload", b""))
                    if held > 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, run, RECORD)


def _batch(rows: list[tuple[str, dict, dict]]) -> pa.RecordBatch:
    columns = {
        "archive": pa.array([name for name, _, _ in rows], pa.string()),
        "offset": pa.array([found["offset"] for _, found, _ in rows], pa.int64()),
        "length": pa.array([found["length"] for _, found, _ in rows], pa.int64()),
        "gap": pa.array([found.get("gap") for _, found, _ in rows], pa.string()),
        "record_type": pa.array([headers.get("WARC-Type") for _, _, headers in rows], pa.string()),
        "record_id": pa.array([headers.get("WARC-Record-ID") for _, _, headers in rows], pa.string()),
        "headers": pa.array([list(headers.items()) for _, _, headers in rows], pa.map_(pa.string(), pa.string())),
        "payload": pa.array([found.get("payload") for _, found, _ in rows], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)
