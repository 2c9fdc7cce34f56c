"""WARC archives of web pages: a writer with revisit records and a salvaging reader."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_dir
from panelcast.sources.versioned import filesystem

from .storage import keep
from .tables import read_table

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
CHUNK = 1 << 20
RECORD = "file string, position long, record_type string, uri string, page_id long, refers_to long, payload_digest string, payload_bytes long, payload binary"


class Gap(NamedTuple):
    """A stretch of an archive that no record could be read from."""

    start: int
    end: int
    reason: str


class Record(NamedTuple):
    position: int
    headers: dict[str, str]
    block: bytes


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(kind: str, uri: str, page_id: int | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member of its own. A revisit has headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in uri),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Window:
    """A forward view of a stream that holds only what is still needed."""

    def __init__(self, stream):
        self.stream, self.data, self.start, self.done = stream, b"", 0, False

    def more(self) -> bool:
        new = self.stream.read(CHUNK)
        self.data, self.done = self.data + bytes(new), not new
        return not self.done

    def skip(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int] | str | None:
    """Headers, block and length of the record at the front; why it is bad; None for too little data."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return "endless header" if len(data) > CHUNK else None
    lines = data[:end].split(b"\r\n")
    if not lines[0].startswith(VERSION):
        return "no version line"
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines[1:])}
    if not headers.get("content-length", "").isdecimal():
        return "no length"
    stop = end + 4 + int(headers["content-length"])
    if len(data) < stop + 4:
        return None
    block = data[end + 4 : stop]
    if data[stop : stop + 4] != b"\r\n\r\n":
        return "wrong length"
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base32_sha1(block):
        return "wrong digest"
    return headers, block, stop + 4


def _read_member(window: _Window) -> tuple[list[tuple[dict[str, str], bytes]], int] | str:
    """The records of the gzip member at the front with its length, or why it is bad."""
    unpacker, fed, plain = zlib.decompressobj(31), 0, []
    while not unpacker.eof:
        if fed == len(window.data) and not window.more():
            return "cut off"
        part = window.data[fed : fed + CHUNK]
        try:
            plain.append(unpacker.decompress(part))
        except zlib.error:
            return "broken gzip member"
        fed += len(part)
    plain, records = b"".join(plain), []
    while plain:
        parsed = _parse(plain)
        if parsed is None or isinstance(parsed, str):
            return parsed or "cut off"
        records.append(parsed[:2])
        plain = plain[parsed[2] :]
    return records, fed - len(unpacker.unused_data)


def read_archive(stream) -> Iterator[Record | Gap]:
    """All records of an archive, gzipped or plain, and the gaps between them.

    A record must have a version line, its stated length and its stated
    digest, and a gzip member its checksum. Where a check fails, the reader
    looks for the next byte at which a member or a version line begins and
    tries again from there, so damage costs only the records that it touches.
    Bytes passed over in one go come as one :class:`Gap`.
    """
    window, lost = _Window(stream), None
    while window.data or window.more():
        while len(window.data) < len(VERSION) and window.more():
            pass
        position, records, why = window.start, [], "no record"
        if window.data.startswith(MEMBER):
            read = _read_member(window)
            records, length = read if not isinstance(read, str) else ([], 0)
            why = read if isinstance(read, str) else why
        elif window.data.startswith(VERSION):
            while (parsed := _parse(window.data)) is None and window.more():
                pass
            if isinstance(parsed, tuple):
                records, length = [parsed[:2]], parsed[2]
            why = parsed if isinstance(parsed, str) else "cut off"
        if records:
            if lost:
                yield Gap(lost[0], position, lost[1])
                lost = None
            yield from (Record(position, headers, block) for headers, block in records)
            window.skip(length)
            continue
        lost = lost or (position, why)
        step = 1
        while True:
            found = [x for x in (window.data.find(MEMBER, step), window.data.find(VERSION, step)) if x >= 0]
            if found:
                window.skip(min(found))
                break
            window.skip(max(len(window.data) - len(VERSION) + 1, min(1, len(window.data))))
            step = 0
            if not window.more():
                window.skip(len(window.data))
                break
    if lost:
        yield Gap(lost[0], window.start, lost[1])


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` as archives under ``folder``; one per task.

    Returns the paths as ``file``. A task that runs again writes a file of
    another name, and only files of finished tasks are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(folder)
        store.create_dir(base, recursive=True)
        name, out = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, refers_to = (batch.column(k)[row].as_py() for k in range(4))
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(make_record("response" if refers_to is None else "revisit", url or "", page_id, (payload or "").encode(), refers_to))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    return keep(records.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "file string"), "archives")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives named in ``file``; a task for each.

    Returns a row per record and a row with ``record_type`` 'gap' for every
    quarantined stretch: its ``position``, its size in ``payload_bytes`` and
    the failed check in ``uri``. ``payload_bytes`` and ``payload_digest`` are
    those of the full payload, for revisits too; ``payload`` is null for them.
    Missing numbers are null.
    """

    def number(text: str | None) -> int | None:
        return int(text) if text and text.lstrip("-").isdecimal() else None

    def rows(path: str) -> Iterator[tuple]:
        store, at = filesystem(path)
        with store.open_input_stream(at, compression=None) as stream:
            for item in read_archive(stream):
                if isinstance(item, Gap):
                    yield path, item.start, "gap", item.reason, None, None, None, item.end - item.start, None
                    continue
                head, _, payload = item.block.partition(b"\r\n\r\n")
                get, revisit = item.headers.get, item.headers.get("warc-type") == "revisit"
                size = next((number(x.partition(b":")[2].strip().decode()) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
                digest = get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base32_sha1(payload)
                yield path, item.position, get("warc-type"), get("warc-target-uri"), number(get("x-page-id")), number(get("x-refers-to-page-id")), digest, size if revisit else len(payload), payload if with_payload and not revisit else None

    names = [x.split(" ")[0] for x in RECORD.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names)

    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Write every page's HTML to WARC archives; returns their ``file`` names.

    Of pages with equal HTML of at least ``least_revisit_bytes`` UTF-8 bytes,
    that with the largest ``page_id`` is stored as a response and the others
    as revisits of it. Rows that share the largest id are all responses, as
    are those without an id if none has one. Null HTML counts as empty. Other
    columns of ``pages`` are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= least_revisit_bytes
    newest = pages.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").select("digest", "newest")
    joined = pages.join(keep(newest, "newest"), "digest", "left")
    refers_to = F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest"))
    return write_archives(joined.withColumn("refers_to", refers_to), f"{run_dir(pages.sparkSession, 'llm')}/warc")


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """``pages`` written to WARC archives and read back, without the payloads."""
    records = read_archives(archive_pages(read_table(spark, root, "pages")), with_payload=False)
    return records.where("record_type <> 'gap'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")
