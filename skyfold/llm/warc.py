"""Web archives: write pages as WARC records, and read archives in byte ranges.

Every record is a gzip member of its own.  A page whose content another page
already has is written as a short ``revisit`` record that refers to it.

A large archive needn't be read by one task.  Each task takes a byte range and
looks for the bytes that start a gzip member.  Compressed data can hold them by
chance, so a candidate counts only if it unpacks to a WARC header.  A task reads
every record that starts in its range, beyond the range's end if need be, and
leaves a record that began earlier to the task before it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
LEAST_SHARED_BYTES = 1000
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_PAGE = "urn:x-page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_READ_AHEAD = 1 << 18


def plan_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, and ``refers_to``: the page whose record holds the same content.

    That is the one with the largest id; it refers to none.  Content under 1000
    bytes isn't worth a reference.  Pages without an id can refer to others, but
    aren't referred to.  Only digests and ids are grouped.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"),
                         F.when(F.octet_length(html) >= LEAST_SHARED_BYTES, F.sha1(html)).alias("_digest"))
    shared = keyed.where("_digest is not null").groupBy("_digest").agg(
        F.max("page_id").alias("_holder"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder"))
    return keyed.join(shared, "_digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def build_record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    block = _HTTP + payload
    if refers_to is not None:
        block = _HTTP
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"X-Payload-Length: {len(payload)}"]
    headers.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the folder ``path``.

    Spark's text writer puts the bytes into files on any store and commits only
    whole tasks.  It ends each row with a separator, here a zero byte.  A gzip
    member under 16 MB ends in a zero byte anyway, which is left to the writer;
    after a larger one the extra zero is padding, which gzip allows.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (build_record(*row, date) for row in zip(*(column.to_pylist() for column in batch.columns)))
            yield pa.record_batch({"value": pa.array([r[:-1] if r[-1] == 0 else r for r in rows], pa.binary())})

    rows = plan_revisits(pages).mapInArrow(records, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


class _Window:
    """A file's bytes from a position on, read as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self._file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self, least: int = _READ_AHEAD) -> bytes:
        new = self._file.read(least)
        self.data += new
        return new

    def drop(self, position: int) -> None:
        """Forget what lies before ``position``."""
        self.data, self.start = self.data[position - self.start:], position


def _unpack(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The content of the member at file position ``at`` and where it ends; None if it isn't a record."""
    unpacker, out, new = zlib.decompressobj(31), [], window.data[at - window.start:]
    end, seen = at, b""
    while not unpacker.eof:
        if not new and not (new := window.more()):
            return None
        try:
            got = unpacker.decompress(new)
        except zlib.error:
            return None
        if len(seen) < 5:
            seen = (seen + got)[:5]
            if not b"WARC/".startswith(seen):
                return None
        out.append(got)
        end += len(new) - len(unpacker.unused_data)
        new = b""
    return (b"".join(out), end) if seen == b"WARC/" else None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start at a position from ``start`` to before ``end``."""
    window, at = _Window(file, start), start
    while at < end:
        found = window.data.find(MAGIC, at - window.start)
        if found < 0:
            # The magic may begin in the last two bytes read.
            at = max(at, window.start + len(window.data) - 2)
            window.drop(at)
            if not window.more():
                return
            continue
        at = window.start + found
        if at >= end:
            return
        window.drop(at)
        record = _unpack(window, at)
        if record:
            yield record[0]
        at = record[1] if record else at + 1


def parse_record(record: bytes) -> tuple:
    """One record as a row of ``RECORDS``; what a response says of its payload is taken from the payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", head.decode(), re.MULTILINE))
    block = rest[:int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_PAGE)
        return int(number) if number else None

    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(fields["X-Payload-Length"])
        digest, payload = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size, digest, payload


def arrow_uri(path: str) -> str:
    """A file's path as Spark names it, for Arrow: escaped, and with Arrow's names of the stores."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", quote(path, safe=":/@")))


def read_archives(spark: SparkSession, path: str, range_bytes: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, as ``RECORDS``; revisits have no payload of their own.

    Without ``payloads`` that column is null.  An empty folder gives no rows.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[part.split()[1]] for part in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, of) for column, of in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for uri, length, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = fs.FileSystem.from_uri(arrow_uri(uri))
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for record in read_range(file, start, min(start + range_bytes, length)):
                        row = parse_record(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(record) if payloads else 200
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    ranges = files.where("length > 0").withColumn("start", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")))
    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(records, RECORDS)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages as archives and read them back: one row per page, without payloads.

    Archives go to ``path``, or to a new folder under the session's work root.
    Null html is an empty payload.  Where rows repeat an id and its content, all
    rows with the largest id are written in full.
    """
    path = path or new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, payloads=False).drop("payload")
