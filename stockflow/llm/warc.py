"""Write web pages to compressed WARC archives, and read them back.

An archive starts with a skippable frame that holds a Zstandard dictionary built
from some of the records; after it, every record is a compressed frame of its
own.  Pages with equal payloads are stored once: the one with the smallest id is
a response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Type number of a skippable frame with a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: Records that the dictionary is built from, and how much of each.
SAMPLE_RECORDS = 1000
SAMPLE_CHARACTERS = 1 << 14
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the response's headers but not its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for the records, or nothing if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an archive."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", start[4:])[0]))
    else:
        stream.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    held = stream.read(READ_BYTES)
    while held:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not held:
                raise EOFError("an archive ends inside a record")
            parts.append(frame.decompress(held))
            held = b"" if frame.eof else stream.read(READ_BYTES)
        held = frame.unused_data or stream.read(READ_BYTES)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def with_references(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """(page, url, html, refers_to): the smallest page with the same payload, or null if that is the page itself."""
    rows = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("long").alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")
    )
    rows = rows.withColumns({"sha": F.sha1("html"), "size": F.octet_length("html")})
    marks = rows.select("page", "sha", "size")
    first = marks.groupBy("sha", "size").agg(F.min("page").alias("refers_to"), F.max("page").alias("last")).where("refers_to != last").drop("last")
    revisits = marks.join(first, ["sha", "size"]).where("page != refers_to").distinct()
    return rows.join(revisits, ["page", "sha", "size"], "left").drop("sha", "size")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages as archives under ``folder``; returns the table of (path, records).

    The payload is the html in UTF-8; null is empty.  Rows with a null id are
    left out, and rows that share an id have a record each.  Only archives in the returned table count: it is written once all
    tasks are through, so files that a lost or repeated task left are never read.
    ``folder`` must be shared by all executors.
    """
    rows = with_references(pages, page_id, url, html)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = pages.where(F.col(page_id).isNotNull() & F.col(html).isNotNull()).withColumn(page_id, F.col(page_id).cast("long"))
    chosen = stored.select(page_id).orderBy(F.xxhash64(page_id), page_id).limit(SAMPLE_RECORDS).collect()
    # A piece from anywhere in the page, always the same one.
    start = F.pmod(F.xxhash64(page_id), F.greatest(F.length(html) - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    sample = stored.where(F.col(page_id).isin([r[0] for r in chosen])).select(
        F.col(page_id).alias("page"), F.substr(html, start, F.lit(SAMPLE_CHARACTERS)).alias("html")
    ).orderBy("page").collect()
    dictionary = build_dictionary([record(r.page, None, r.html.encode(), None, date) for r in sample])

    def write(batches):
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, path, count = None, "", 0
        for batch in batches:
            for page, target, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, count = f"{base}/{uuid.uuid4().hex}.warc.zst", 0
                    out = system.open_output_stream(path, compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(packer.compress(record(page, target, text.encode("utf-8", "replace"), refers_to, date)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    written = rows.select("page", "url", "html", "refers_to").mapInArrow(write, "path string, records long")
    written.write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives under ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (null for a
    response), ``payload_bytes``, ``payload_digest`` and ``html`` (null for a
    revisit).  A response's size and digest are those of the payload as read.
    """

    def read(batches):
        system, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_file(path) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
                        if fields["WARC-Type"] == "revisit":
                            own = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                        else:
                            own = len(payload), digest(payload), payload.decode()
                        rows.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), *own))
                        size += len(block)
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    written = spark.read.parquet(f"{folder}/written").select("path")
    spread = written.repartition(max(1, min(written.count(), 10_000)))
    return spread.mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
    )
