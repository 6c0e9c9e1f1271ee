"""Writing pages to WARC archives and reading such archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task gets a byte range of a file, scans it for
the gzip magic number, and takes a place as the start of a record if what follows decompresses to
a WARC header. It owns the records that start in its range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import work_dir

MAGIC = b"\x1f\x8b\x08"
#: Archives are closed once they reach this size, and read in ranges of this size.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
#: On large inputs a task reads this many ranges.
RANGES_PER_TASK = 8
_BLOCK = 1 << 20


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def encode_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """A gzipped response record, or a revisit record without the payload if ``refers_to`` is set."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) and list the files.

    Of rows with equal payloads of ``min_bytes`` or more, the one with the smallest ``page_id`` is
    a response and the others refer to it. A null html is an empty payload. Rows that share the
    smallest id are all responses, as is a row without an id. The folder is any that all machines
    reach through ``pyarrow.fs``; each task writes files under names of its own, so a repeated task
    leaves at most an unlisted file. Output: ``path, bytes``.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = payloads.withColumn("digest", F.sha1("html"))
    firsts = payloads.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    joined = payloads.join(firsts, "digest", "left")
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, name, size = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if file is None:
                    name, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(name, compression=None)
                record = encode_record(row.page_id, row.url, row.html.encode(), row.refers_to)
                file.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [name], "bytes": [size]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [name], "bytes": [size]})

    # Ids travel as text: pandas would turn a column of numbers and nulls into inexact ones.
    ids = [F.col("page_id").cast("string"), refers.cast("string").alias("refers_to")]
    return joined.select(*ids, "url", "html").mapInPandas(write, "path string, bytes long")


def _starts_record(data: bytes) -> bool:
    """Whether ``data`` begins with a gzip member that holds a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def read_members(file, start: int, end: int) -> Iterator[bytes]:
    """Content of the records that start in ``[start, end)`` of an open archive."""
    file.seek(start)
    data, at = b"", start  # data begins at offset ``at`` of the file
    while at < end:
        if len(data) < _BLOCK:
            data += file.read(_BLOCK)
        place = data.find(MAGIC)
        if place < 0 or at + place >= end:
            if place >= 0 or len(data) < len(MAGIC):
                return
            place = len(data) - len(MAGIC) + 1
            data, at = data[place:], at + place
            if not (more := file.read(_BLOCK)):
                return
            data += more
            continue
        data, at = data[place:], at + place
        if len(data) < _BLOCK:
            data += file.read(_BLOCK)
        if not _starts_record(data):
            data, at = data[1:], at + 1
            continue
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while data and not unpacker.eof:
            parts.append(unpacker.decompress(data))
            used += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data if unpacker.eof else file.read(_BLOCK)
        at += used
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Header fields of a record by lower-case name, with its ``http`` fields and ``payload``."""
    head, _, block = record.partition(b"\r\n\r\n")
    pairs = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    fields = pairs(head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields | {"http": pairs(http.decode("latin-1").split("\r\n")[1:]), "payload": payload}


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _read_ranges(with_payload: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end, root in batch.itertuples(index=False):
                store, _ = fs.FileSystem.from_uri(root)
                with store.open_input_file(path) as file:
                    rows = []
                    for record in map(parse_record, read_members(file, start, end)):
                        kind, payload = record["warc-type"], record["payload"]
                        digest = record["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and _digest(payload) != digest:
                            raise ValueError(f"damaged record {record['warc-record-id']} in {path}")
                        size = int(record["http"]["content-length"])
                        text = payload.decode() if with_payload and kind == "response" else None
                        rows.append(
                            (_page(record["warc-record-id"]), record["warc-target-uri"], size, digest, kind, _page(record.get("warc-refers-to")), text)
                        )
                        if len(rows) == 500:
                            yield _records(rows)
                            rows = []
                    yield _records(rows)

    return read


_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def _records(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORDS.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of ``files`` (``path, bytes``; a stored table), read in ranges of ``range_bytes``.

    The ranges are dealt to a stated number of tasks. Their table is tiny, so adaptive execution
    would otherwise give it, and with it all archives, to a single task.

    Output: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html``; ``html``
    is null for revisits, and everywhere unless ``with_payload``.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.where("bytes > 0").select("path", start)
    ranges = ranges.select("path", "start", (F.col("start") + range_bytes).alias("end"), F.lit(folder).alias("folder"))
    count = ranges.count()
    tasks = max(min(count, files.sparkSession.sparkContext.defaultParallelism), count // RANGES_PER_TASK, 1)
    return ranges.repartition(tasks).mapInPandas(_read_ranges(with_payload), _RECORDS)


def archive_folder(spark) -> str:
    """A fresh folder for archives under the shared folder, as an address for ``pyarrow.fs``."""
    path = work_dir(spark, "warc")
    return path if "://" in path else "file://" + path.removeprefix("file:")
