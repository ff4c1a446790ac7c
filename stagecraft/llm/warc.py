"""WARC archives compressed with Zstandard: a writer and a reader.

An archive starts with a skippable frame that holds a compression dictionary, and every record is a
frame of its own, so a reader can start at any record. Pages whose content another page has too are
written as revisit records, which refer to that page's response and hold no content.

The files go through Spark's own text writer, so they reach any storage Spark writes to, under its
commit protocol. It puts a separator after each row, for which an empty skippable frame serves:
Zstandard readers pass over it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import words
from stagecraft.llm.tables import written

DICTIONARY, SKIPPABLE, FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528  # magic numbers of frames
_SEPARATOR = struct.pack("<II", SKIPPABLE, 0).decode("ascii")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
DATE = "1970-01-01T00:00:00Z"


class WarcError(ValueError):
    """An archive or record that breaks the format."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """A response record, or a revisit of ``refers_to``; a null url becomes the record's own URN."""
    urn = f"urn:page:{'' if page_id is None else page_id}"
    target = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else urn
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{urn}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _REVISIT)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """A record's page id, type, reference and payload, after checking its headers, length and digest.

    A revisit's payload is None; its size and digest are those of the content it stands for.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not gap or not version.startswith("WARC/1."):
        raise WarcError("not a WARC record")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"):
        if name not in fields:
            raise WarcError(f"a record has no {name}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise WarcError(f"{fields['warc-record-id']}: content-length is {size}, the block has {len(rest) - 4} bytes")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    kind, found = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if not length or kind not in ("response", "revisit"):
        raise WarcError(f"{fields['warc-record-id']}: not a response or revisit of a page")
    if kind == "response" and (len(payload) != int(length[1]) or digest(payload) != found):
        raise WarcError(f"{fields['warc-record-id']}: the payload does not match its length and digest")

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix("urn:page:")
        return int(number) if number else None

    return {
        "page_id": page(fields["warc-record-id"]),
        "payload_bytes": int(length[1]),
        "payload_digest": found,
        "record_type": kind,
        "refers_to": page(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload": payload if kind == "response" else None,
    }


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends, by its header and the sizes of its blocks."""
    flags = data[at + 4]
    single, checksum = flags >> 5 & 1, flags >> 2 & 1
    pos = at + 5 + (not single) + (0, 1, 2, 4)[flags & 3] + ((1 if single else 0), 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        header = int.from_bytes(data[pos : pos + 3], "little")
        last, kind, size = bool(header & 1), header >> 1 & 3, header >> 3
        pos += 3 + (1 if kind == 1 else size)
        if pos > len(data) or kind == 3:
            raise WarcError("a frame is cut off or damaged")
    return pos + 4 * checksum


def records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise WarcError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic == FRAME:
            end = _frame_end(data, at)
            yield reader.decompress(data[at:end])
        elif magic & ~0xF == SKIPPABLE:
            end = at + 8 + size
            if magic == DICTIONARY and at == 0:
                content = bytes(data[8:end])
                if content[:4] == struct.pack("<I", FRAME):
                    content = zstandard.ZstdDecompressor().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            raise WarcError(f"no frame at byte {at}")
        at = end


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A dictionary from a bounded sample; with too little to learn from, the sample itself."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].ljust(8, b" ")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    dictionary_pages: int = 500,
    level: int = 3,
) -> None:
    """Write a record for each row to archives under ``path``, one for each partition that has rows.

    Of the pages with one content of ``least_bytes`` or more, that with the smallest id is a
    response and the others revisit it; equal ids there are all responses. A null html is an empty
    payload. The dictionary learns from ``dictionary_pages`` pages.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    # The content's digest joins pages to the first with that content; the content stays out of groups.
    rows = rows.withColumn("same", F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1("html"))))
    firsts = rows.groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = written(firsts.where("n > 1 and same is not null").select("same", "first"), "contents")
    joined = rows.join(firsts, "same", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    sample = [bytes(r[0])[: 16 << 10] for r in rows.select("html").where("octet_length(html) > 0").limit(dictionary_pages).collect()]
    dictionary = train_dictionary(sample)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        head = [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary]
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]
            frames = [writer.compress(record(i, u, h or b"", r)) for i, u, h, r in zip(*columns)]
            if frames:
                yield pa.record_batch({"frame": pa.array(head + frames, pa.binary())})
                head = []

    frames = joined.mapInArrow(work, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload`` per record.

    Fails on a damaged archive and on a record whose headers, lengths or digest don't hold.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    types = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
         ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for data in records(archive.as_py()):
                    rows.append(parsed(data))
                    size += len(data)
                    if size > words.PIECE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(work, schema)
