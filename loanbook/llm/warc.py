"""Web archives: write pages as WARC files, and read such files in parallel from any byte on.

Every record is a gzip member of its own.  A reading task gets a range of bytes, looks
for the three bytes that begin a member, and takes a place for a record only if what
follows decodes to a WARC header.  From the first record on it goes from member to
member.  It owns the records that start in its range, also where the last one ends
beyond it, so each record is read once however the files are cut.

A page whose payload another page has too is stored as a revisit of the one with the
smallest id.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.shared import stored
from loanbook.session import shared_root

MEMBER = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20
PIECE_BYTES = 1 << 16
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A WARC record as a gzip member: a response, or a revisit of page ``first``, with the HTTP header of the page."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    content = head if first is not None else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else f"<{PAGE}{first}>",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(b"WARC/1.0\r\n" + header.encode() + b"\r\n" + content + b"\r\n\r\n") + member.flush()


def write_pages(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each page into ``folder``; returns the files' (path, bytes).

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest id is
    stored, and the others as revisits.  Null html is an empty payload.  Ids are whole
    numbers; a page without an id is always stored whole.  Repeated rows are written each.
    An empty table gives no records.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{url_col}`").alias("url"),
        F.encode(F.coalesce(F.col(f"`{html_col}`"), F.lit("")), "UTF-8").alias("payload"),
    )
    # Only ids and digests meet by payload; a page's html moves by its own id, so that no
    # payload, however common, gathers in one task.
    seen = stored(
        rows.where(F.col("id").isNotNull() & (F.length("payload") >= least_bytes)).select("id", F.sha1("payload").alias("digest"))
    )
    firsts = stored(seen.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = seen.join(firsts, "digest").where("id <> first").groupBy("id", "digest").agg(F.min("first").alias("first"))
    marked = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        # Each attempt has its own file; only those of finished tasks are listed.
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    member = record(*(x.as_py() for x in row), date)
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "bytes"])

    return stored(marked.select("id", "url", "payload", "first").mapInArrow(write, "path string, bytes long"))


class _Bytes:
    """A file read in chunks from any place on."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.chunk = file, 0, b""

    def after(self, place: int, least: int = 1) -> memoryview:
        """The bytes from ``place`` on, ``least`` or more of them unless the file ends before."""
        if not self.start <= place <= self.start + len(self.chunk) - least:
            self.file.seek(place)
            self.start, self.chunk = place, self.file.read(CHUNK_BYTES)
        return memoryview(self.chunk)[place - self.start :]

    def find(self, place: int) -> int:
        """Where the next gzip member may start, or the end of the file."""
        while len(ahead := self.after(place, len(MEMBER))) >= len(MEMBER):
            found = self.chunk.find(MEMBER, place - self.start)
            if found >= 0:
                return self.start + found
            place += len(ahead) - len(MEMBER) + 1
        return place + len(ahead)


def _record(source: _Bytes, place: int) -> tuple[bytes | None, int, bool]:
    """The decoded member at a place, if it is whole, where it ends, and whether it begins like a WARC record."""
    decoder, parts, fits = zlib.decompressobj(31), [], False
    try:
        while not decoder.eof and len(ahead := source.after(place)[:PIECE_BYTES]):
            parts.append(decoder.decompress(ahead))
            place += len(ahead)
            if not fits and sum(map(len, parts)) >= 5:
                fits = b"".join(parts).startswith(b"WARC/")
                if not fits:
                    break
    except zlib.error:
        return None, place, fits
    whole = fits and decoder.eof
    return b"".join(parts) if whole else None, place - len(decoder.unused_data), fits


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes | None]]:
    """(place, decoded member) of the records that start in bytes ``start`` to ``end`` of a file; None if damaged.

    Another record is due where one ends, so a record is also missed if its first bytes are
    damaged.  If that is where the next range begins, the range before it tells.
    """
    source, place, due = _Bytes(file), start, start == 0
    while due or place < end:
        if not due:
            place = source.find(place)
        if not len(source.after(place)) or not due and place >= end:
            return
        data, stop, fits = _record(source, place)
        if place >= end:
            if not fits:
                yield place, None
            return
        if data is not None or fits or due:
            yield place, data
        place, due = (place + 1, False) if data is None else (stop, True)


def parse(data: bytes) -> dict:
    """The fields of a record, its HTTP header's length of the payload, and the payload that it holds."""
    header, _, content = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = content[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return fields | {"size": int(sizes[0]) if sizes else len(payload), "payload": payload}


def read_pages(spark: SparkSession, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of WARC ``files`` (path, bytes), each file read in ranges of ``split_bytes``.

    Returns (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload,
    path, offset).  A revisit has the size and digest of the payload that it refers to, and a
    null payload.  A damaged record has the type ``damaged`` and tells only its path and
    offset; all records around it are read.
    """
    last = F.greatest(F.col("bytes") - 1, F.lit(0))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(found, schema)

        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, place = FileSystem.from_uri(path)
                found, held = [], 0
                with system.open_input_file(place) as file:
                    for offset, data in _members(file, start, start + split_bytes):
                        r = parse(data) if data is not None else {}
                        digest, whole = r.get("WARC-Payload-Digest", "").removeprefix("sha1:"), r.get("WARC-Type") == "response"
                        if not r or whole and base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode() != digest:
                            found.append({"record_type": "damaged", "path": path, "offset": offset})
                            continue
                        number = lambda field: int(v) if (v := r.get(field, "").strip("<>").removeprefix(PAGE)) else None
                        found.append(
                            {
                                "page_id": number("WARC-Record-ID"),
                                "url": r.get("WARC-Target-URI"),
                                "record_type": r["WARC-Type"],
                                "refers_to": number("WARC-Refers-To"),
                                "payload_bytes": r["size"],
                                "payload_digest": digest,
                                "payload": r["payload"] if whole else None,
                                "path": path,
                                "offset": offset,
                            }
                        )
                        held += len(data)
                        if held > 16 * CHUNK_BYTES:
                            yield rows(found)
                            found, held = [], 0
                yield rows(found)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        {"page_id": number, "url": text, "record_type": text, "refers_to": number, "payload_bytes": number,
         "payload_digest": text, "payload": pa.binary(), "path": text, "offset": number}
    )
    dealt = ranges.repartition(max(1, ranges.count()), "path", "start")
    return dealt.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
        "path string, offset long",
    )


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the session's shared folder, as an address that every task can open."""
    root = shared_root(spark)
    return f"{root if ':' in root else f'file://{root}'}/loanbook-archives/{uuid.uuid4().hex}"
