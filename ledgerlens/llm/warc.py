"""Web archives (WARC 1.1) with Zstandard compression and a dictionary of their own.

Every file starts with a skippable frame that holds a dictionary built from the file's first
records. Each record is a frame of its own, so a reader can start at any of them. Pages whose
payload was archived before are written as revisits, without the payload.

Tasks write files under unique names and return the names; only files of tasks that succeeded are
listed, so a task that runs again leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed_job, new_run_dir, session_settings

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 65_536
#: Bytes of records that a file's dictionary is built from.
SAMPLE_BYTES = 4_000_000
#: Bytes of records, before compression, after which the next file begins.
FILE_BYTES = 1_000_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def _id_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _id_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page: dict, archived_at: str) -> bytes:
    """One WARC record of a page: ``page_id``, ``url``, ``payload``, ``digest`` (hexadecimal SHA-1) and ``first_id``."""
    revisit = page["first_id"] is not None and page["first_id"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _id_uri(page["page_id"]),
        "WARC-Date": archived_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _id_uri(page["first_id"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archive(path: str, records: Iterator[bytes]) -> int:
    """Write records to one file until it is full or they end; returns how many."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return 0
    try:
        # Segment lengths are given, as trying out several would take longer than compressing the file's records.
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES // 20] for r in first], k=1000, d=8)
    except zstandard.ZstdError:  # too few records to train on: the file has none
        dictionary = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    files, at = FileSystem.from_uri(path)
    files.create_dir(at.rpartition("/")[0])
    written = 0
    with files.open_output_stream(at, compression=None) as out:
        if dictionary:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes())
        while first:
            out.write(compressor.compress(first.pop(0)))
            written += 1
        while size < FILE_BYTES and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            written, size = written + 1, size + len(record)
    return written


def read_archive(path: str) -> Iterator[dict]:
    """The records of one file, one at a time, as rows of ``RECORD``; digests and sizes of responses are taken from the payload."""
    files, at = FileSystem.from_uri(path)
    with files.open_input_stream(at, compression=None) as source:
        start = source.read(8)
        magic, length = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
        dictionary = zstandard.ZstdCompressionDict(source.read(length)) if magic == DICTIONARY_MAGIC else None
        if not dictionary:
            source = files.open_input_stream(at, compression=None)
        plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 18)
        while plain.readline():
            fields = {}
            while line := plain.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            http, _, payload = plain.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            plain.read(4)
            row = {"page_id": _id_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
            if row["record_type"] == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                yield row | {"payload_digest": digest, "payload_bytes": len(payload), "refers_to": None, "payload": payload}
            else:
                size = int(http.rpartition(b"Content-Length:")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                yield row | {"payload_digest": digest, "payload_bytes": size, "refers_to": _id_of(fields["WARC-Refers-To"]), "payload": None}


@checkpointed_job
def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive pages in new files under ``folder``; returns rows (path, records), one for each file.

    Of pages with equal payloads the one with the smallest id is a response and the others are
    revisits of it. A null payload counts as empty. Rows that repeat the smallest id, and pages
    without an id whose payload no other page has, are responses too.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    archived_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(row, archived_at) for batch in batches for part in _slices(batch) for row in part.to_pylist())
        while written := write_archive(path := f"{folder}/{uuid.uuid4().hex}.warc.zst", records):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})

    # Pages can be large, so few of them go to a Python process at a time.
    with session_settings(pages.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        return rows.join(firsts, "digest").mapInArrow(write, "path string, records bigint").checkpoint()


def _slices(batch: pa.RecordBatch, rows: int = 100) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in column ``path``: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload.

    Without ``payloads`` that column is null. Each file is read as a stream by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for row in read_archive(path):
                    rows.append(row if payloads else row | {"payload": None})
                    size += 200 + len(rows[-1]["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    columns = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"
    return archives.select("path").mapInArrow(read, columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives then hold."""
    archives = write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), new_run_dir(spark, "warc"))
    return read_warc(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
