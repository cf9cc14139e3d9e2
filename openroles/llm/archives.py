"""Web archives in compressed WARC files, written and read by Spark tasks.

Every task writes archives of its own. It trains a Zstandard dictionary on the
first records of an archive, stores it in a skippable frame at the start of the
file, and compresses each record as a frame of its own, so that a record can be
read alone and small records still compress well. Payloads that occur several
times are stored once; the other records revisit them.

A list of the finished archives lies beside them. Spark commits it, so archives
of tasks that were lost or repeated are not in it and are never read.

Edge cases: a NULL payload is stored as an empty one; payloads below
``least_bytes`` are always stored; rows that share their id and payload are
stored alike; NULL ids and addresses come back as NULL, and rows with a NULL
id are always stored; white space in addresses is percent-encoded; an empty
table gives an archive list without rows. Other input columns are not read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from openroles.llm.batches import slices
from openroles.llm.joins import join_counted

#: Payloads of fewer bytes are stored each time; a revisit record would not be shorter.
LEAST_BYTES = 100
#: A new archive begins after so many compressed bytes.
ARCHIVE_BYTES = 1_000_000_000
DICTIONARY_BYTES = 64_000
#: The dictionary of an archive is trained on its first records, up to this many bytes.
TRAINING_BYTES = 4_000_000
#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3
#: Archives need a date for every record; captures without one get this.
DATE = "1970-01-01T00:00:00Z"

_RECORD = "urn:x-record"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK = re.compile(r"[\x00-\x20\x7f\x85\u2028\u2029]")
_READ_BYTES = 1 << 16


def record_uri(key: str | None) -> str:
    """The archive's name for a record id."""
    return _RECORD if key is None else f"{_RECORD}:{quote(key, safe='')}"


def record_key(uri: str | None) -> str | None:
    """The record id in a name made by :func:`record_uri`."""
    return None if uri is None or uri == _RECORD else unquote(uri[len(_RECORD) + 1 :])


def warc_record(
    key: str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str = DATE
) -> bytes:
    """One record; a revisit (``refers_to`` is set) carries the size and digest of its payload, not the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_uri(key)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # White space and control characters would end the line or the address.
        head.append("WARC-Target-URI: " + _BLANK.sub(lambda found: quote(found[0]), url))
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{record_uri(refers_to)}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, ids, address, payload, size and digest of one record; a stored payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    source = fields.get("WARC-Refers-To")
    return {
        "record_id": record_key(fields["WARC-Record-ID"].strip("<>")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": payload if stored else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": record_key(source.strip("<>")) if source else None,
    }


def _open(path: str, mode: str):
    """A file in the shared folder: a local path or an address that Arrow can reach."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    system, inside = (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_stream(inside, compression=None)
    system.create_dir(inside.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inside, compression=None)


class _Archive:
    """One archive being written."""

    def __init__(self, path: str, first: list[bytes]):
        import zstandard

        self.path, self.records, self.size = path, 0, 0
        self.file = _open(path, "w")
        try:
            found = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=1_000, d=8)
        except zstandard.ZstdError:
            found = None  # too few or too short records; they are compressed without one
        self.pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=found, write_content_size=True)
        if found is not None:
            data = found.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for record in first:
            self.add(record)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.pack.compress(record))
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self.file.close()
        return self.path, self.records, self.size


def write_records(records: Iterator[bytes], folder: str, archive_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Writes archives into ``folder``; yields path, records and bytes of each once it is complete."""
    first: list[bytes] = []
    held, archive = 0, None
    for record in records:
        if archive is not None:
            archive.add(record)
            if archive.size >= archive_bytes:
                yield archive.close()
                archive = None
            continue
        first.append(record)
        held += len(record)
        if held >= TRAINING_BYTES:
            archive, first, held = _Archive(f"{folder}/{uuid.uuid4().hex}.warc.zst", first), [], 0
    if first:
        archive = _Archive(f"{folder}/{uuid.uuid4().hex}.warc.zst", first)
    if archive is not None:
        yield archive.close()


def read_records(path: str) -> Iterator[bytes]:
    """The records of one archive in order, holding one record at a time."""
    import zstandard

    with _open(path, "r") as file:
        data = file.read(8)
        unpack = zstandard.ZstdDecompressor()
        if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
            found = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", data)[1]))
            unpack, data = zstandard.ZstdDecompressor(dict_data=found), b""
        frame, parts = unpack.decompressobj(), []
        while data := data or file.read(_READ_BYTES):
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(parts)
                data = frame.unused_data
                frame, parts = unpack.decompressobj(), []
        if parts:
            raise ValueError(f"{path} ends within a record")


def stored_or_revisited(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str, least_bytes: int = LEAST_BYTES
) -> DataFrame:
    """Every page with its payload's size and digest and, where an equal payload is stored elsewhere, that page's id.

    Of pages with equal payloads that with the smallest id is stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    repeated = (
        rows.filter(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("uses")).filter("uses > 1")
    )
    joined = join_counted(rows, repeated, "digest", "uses")
    return joined.withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = LEAST_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = DATE,
) -> DataFrame:
    """Writes a record per page below ``folder``, a new folder that all executors reach; returns the list of archives.

    The list has ``path``, ``records`` and ``bytes`` of every archive.
    """
    rows = stored_or_revisited(pages, id_col, url_col, payload_col, least_bytes)
    rows = rows.select(
        F.col("id").cast("string").alias("id"), "url",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "size", "digest", F.col("refers_to").cast("string").alias("refers_to"),
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for part in slices(batch, 2):
                for key, url, payload, size, digest, source in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    yield warc_record(key, url, payload or b"", size, digest, source, date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, n, size in write_records(records(batches), folder, archive_bytes):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n], "bytes": [size]})

    rows.mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/archives.parquet")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that :func:`write_archives` listed in ``folder``.

    Columns: ``record_id`` (as text), ``url``, ``record_type``, ``payload``
    (NULL for revisits, or everywhere without ``payloads``),
    ``payload_bytes``, ``payload_digest`` and ``refers_to``. Every stored
    payload is checked against its digest.
    """
    listed = spark.read.parquet(f"{folder}/archives.parquet").select("path")
    schema = T.StructType.fromDDL(
        "record_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
        "refers_to string"
    )
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for record in read_records(path):
                    found = parse_record(record)
                    if not payloads:
                        found["payload"] = None
                    rows.append(found)
                    held += 200 + len(found["payload"] or b"")
                    if held > TRAINING_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    # A stated number keeps Spark from reading all archives in one task because their list is short.
    return listed.repartition(max(1, listed.count())).mapInArrow(read, schema)
