"""WARC archives of web pages, compressed with a dictionary made from their own records.

Each file starts with a skippable frame that holds a Zstandard dictionary; every record
follows as a frame of its own, so one can be read without the others. Pages with equal
payloads are stored once: the one with the largest id as a response, the others as revisits
that refer to it.

Tasks write files straight to the given folder, which the cluster must share. A file's name
carries its run and task attempt; the returned manifest names the files of successful attempts.
At the end, the run removes what its lost or repeated attempts left; other files stay.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Plain bytes of records per file, and of the records a dictionary is made from, spread over the file.
ARCHIVE_BYTES = 16 << 20
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
ZSTD_LEVEL = 3
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, n_records long"
CONTENTS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
CONTENTS_ARROW = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()),
])
READ_ROWS = 200


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=''':/?#[]@!$&'()*+,;=%-._~''')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread evenly over the file; the plain text of few or short ones serves as it is."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = records[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(target: pa.NativeFile, records: list[bytes]) -> None:
    dictionary = record_dictionary(records)
    content = dictionary.as_bytes()
    target.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL, dict_data=dictionary)
    for record in records:
        target.write(compressor.compress(record))


def read_archive(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(source.read(size))
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    left = b""
    while True:
        while b"\r\n\r\n" not in left:
            more = stream.read(1 << 16)
            if not more:
                return
            left += more
        head, left = left.split(b"\r\n\r\n", 1)
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        parts, missing = [left], int(headers["Content-Length"]) + 4 - len(left)
        while missing > 0:
            parts.append(stream.read(missing))
            missing -= len(parts[-1])
        body = b"".join(parts)
        end = int(headers["Content-Length"])
        yield headers, body[:end]
        left = body[end + 4:]


def archive_pages(pages: DataFrame, folder: str, date: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Writes every page (page_id, url, html) to archives in ``folder``; returns path and n_records per file.

    A null html is an empty payload. Payloads shorter than ``least_revisit_bytes`` are always
    stored. Of repeated page ids with one payload, each is stored. ``date`` is the capture time in ISO form.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (
        hashed.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "keeper")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    rows = hashed.join(repeated, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    run = f"pages-{uuid.uuid4().hex}-"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task = TaskContext.get()
        done, records, size = [], [], 0

        def flush() -> None:
            name = f"{run}{task.partitionId():05d}-{len(done):03d}-{task.taskAttemptId()}.warc.zst"
            with files.open_output_stream(f"{root}/{name}", compression=None) as target:
                write_archive(target, records)
            done.append((f"{folder}/{name}", len(records)))

        for batch in batches:
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(warc_record(page_id, url, text.encode(), refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    flush()
                    records, size = [], 0
        if records:
            flush()
        yield pa.RecordBatch.from_pylist(
            [{"path": p, "n_records": n} for p, n in done], schema=pa.schema([("path", pa.string()), ("n_records", pa.int64())])
        )

    manifest = rows.mapInArrow(write, MANIFEST).checkpoint()
    remove_strays(manifest, folder, run)
    return manifest


def remove_strays(manifest: DataFrame, folder: str, run: str) -> None:
    """Removes archives of lost task attempts, of files whose names start with ``run`` only; the driver sees file names."""
    files, root = fs.FileSystem.from_uri(folder)
    named = {row.path.rsplit("/", 1)[1] for row in manifest.select("path").toLocalIterator()}
    for found in files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        if found.base_name.startswith(run) and found.base_name not in named:
            files.delete_file(found.path)


def read_pages(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of archived pages, read back file by file; see ``CONTENTS``.

    payload_bytes and payload_digest describe the full payload, for revisits as well, whose
    payload is null. A response whose payload does not fit its digest raises an error.
    """
    n_files = max(1, manifest.count())

    def page(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page:>" else None

    def contents(path: str) -> Iterator[dict]:
        files, inside = fs.FileSystem.from_uri(path)
        with files.open_input_stream(inside, compression=None) as source:
            for headers, block in read_archive(source):
                http, payload = block.split(b"\r\n\r\n", 1)
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                stored = headers["WARC-Type"] == "response"
                if stored and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                yield {
                    "page_id": page(headers["WARC-Record-ID"]),
                    "payload_bytes": len(payload) if stored else int(http.rsplit(b"Content-Length: ", 1)[1]),
                    "payload_digest": digest,
                    "record_type": headers["WARC-Type"],
                    "refers_to": page(headers.get("WARC-Refers-To")),
                    "payload": payload.decode() if stored and with_payload else None,
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                records = contents(path)
                while rows := list(itertools.islice(records, READ_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, schema=CONTENTS_ARROW)

    return manifest.select("path").repartition(n_files).mapInArrow(read, CONTENTS)
