"""Reads and writes WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` available. Every record is a
gzip member of its own, whose header notes the member's length, so a reader can step over a payload
without unpacking it. It unpacks the record's headers first and the payload only if the record is
wanted: filters on the record type and the other header columns are pushed down, and the option
``payload=false`` leaves all payloads alone. Foreign archives without that note are read as well.

Archives may be on any store that Arrow's file systems reach. Each file is a partition.
"""

from __future__ import annotations

import gzip
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from teamsheet.session import work_dir

COLUMNS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To", "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", payload binary"
FILE_BYTES = 256 << 20
_HEAD_BYTES = 1 << 14
_PIECE = 1 << 18
_BATCH_BYTES = 8 << 20
_DONE = "_COMMITTED"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(headers: dict[str, str | None], payload: bytes) -> bytes:
    """One WARC/1.1 record as a gzip member that notes its own length in the extra field SL."""
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}"]) + "\r\n\r\n"
    plain = head.encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    size = 12 + 12 + len(body) + 8
    extra = b"SL" + struct.pack("<HQ", 8, size)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


def _parsed(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(file: pa.NativeFile, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, payload) of the records whose headers ``wanted`` accepts; it returns None, False or True.

    None skips the record, False gives it without its payload. Unwanted payloads are stepped over.
    """
    at = 0
    while True:
        file.seek(at)
        packed = file.read(_HEAD_BYTES)
        if not packed:
            return
        if not (packed[3] & 4 and packed[12:14] == b"SL"):
            file.seek(at)
            yield from _unsized_records(gzip.GzipFile(fileobj=file), wanted)
            return
        unpacker = zlib.decompressobj(31)
        plain = unpacker.decompress(packed, _HEAD_BYTES)

        def more() -> bytes:
            rest = unpacker.unconsumed_tail
            if not rest and not unpacker.eof:
                rest = file.read(_PIECE)
                if not rest:
                    raise EOFError("a WARC record ends too soon")
            return unpacker.decompress(rest, _PIECE)

        while b"\r\n\r\n" not in plain:
            if unpacker.eof:
                raise ValueError("a WARC record has no end of headers")
            plain += more()
        head, _, rest = plain.partition(b"\r\n\r\n")
        headers = _parsed(head)
        choice = wanted(headers)
        parts = [rest]
        while choice and not unpacker.eof:
            parts.append(more())
        if choice is not None:
            yield headers, b"".join(parts)[: int(headers["content-length"])] if choice else None
        at += struct.unpack_from("<Q", packed, 16)[0]


def _unsized_records(plain: gzip.GzipFile, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Like :func:`read_records`, for the rest of an archive that doesn't note packed lengths.

    Its gzip members may hold any number of records, so records are told apart by their own lengths, and
    unwanted payloads are unpacked piece by piece and dropped.
    """
    while line := plain.readline():
        if not line.strip():
            continue
        head = []
        while line.strip():
            head.append(line.rstrip(b"\r\n"))
            line = plain.readline()
        if not line:
            raise EOFError("a WARC record ends too soon")
        headers = _parsed(b"\r\n".join(head))
        choice = wanted(headers)
        left, parts = int(headers["content-length"]), []
        while left:
            piece = plain.read(min(left, _PIECE))
            if not piece:
                raise EOFError("a WARC record ends too soon")
            left -= len(piece)
            if choice:
                parts.append(piece)
        if choice is not None:
            yield headers, b"".join(parts) if choice else None


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition for each committed file; header filters are applied before payloads are unpacked."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.equal: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if name not in COLUMNS or isinstance(f, IsNotNull):
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.equal[name] = self.equal.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        lists = [f for f in found if f.base_name.startswith(_DONE)]
        committed = {name for f in lists for name in store.open_input_stream(f.path).read().decode().split()}
        return [_File(f.path) for f in found if f.base_name.endswith(".warc.gz") and (not lists or f.base_name in committed)] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        rows: list[tuple] = []
        size = 0

        def wanted(headers: dict[str, str]) -> bool | None:
            fits = all(headers.get(COLUMNS[c].lower()) in values for c, values in self.equal.items())
            return self.payload if fits else None

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, pa.string()) for c in zip(*(r[0] for r in rows))]
            return pa.record_batch([*columns, pa.array([r[1] for r in rows], pa.binary())], [*COLUMNS, "payload"])

        with fs.FileSystem.from_uri(self.path)[0].open_input_file(partition.path) as file:
            for headers, payload in read_records(file, wanted):
                rows.append(([headers.get(h.lower()) for h in COLUMNS.values()], payload))
                size += len(payload or b"") + 200
                if size > _BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; a list of the files that count is written when all tasks are done."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"].rstrip("/")

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names: list[str] = []
        file = None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in COLUMNS]
            for row, payload in enumerate(batch.column("payload")):
                if file is None:
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                headers = {h: c[row] for h, c in zip(COLUMNS.values(), columns)}
                if headers["WARC-Type"] == "revisit":
                    headers["WARC-Profile"] = _SAME_PAYLOAD
                file.write(record_bytes(headers, payload.as_py() or b""))
                if file.tell() > FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return _Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_DONE}-{uuid.uuid4().hex}") as out:
            out.write("\n".join(name for m in messages if m for name in m.names).encode())


class WarcDataSource(DataSource):
    """Format ``warc`` with the columns of SCHEMA; the option path names a folder or file as a URI or absolute path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format available to the session, and lets Spark offer its filters to Python data sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def base32_digest(hexadecimal: Column) -> Column:
    """A SHA-1 digest in base 32: five hexadecimal digits hold as much as four of base 32."""
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.conv(F.substring(hexadecimal, i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The WARC records of ``pages`` (page_id, url, html), one per row, in the columns of SCHEMA.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id keeps it
    as a response; the others are revisits that refer to it and have no payload. A null html is an
    empty payload.
    """
    own = pages.select(F.col("page_id").cast("string"), F.col("page_id").alias("_id"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("body"))
    own = own.withColumn("hash", F.sha1("body"))
    repeated = own.where(F.octet_length("body") >= least_bytes).groupBy("hash").agg(F.min("_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = own.join(repeated.drop("n"), "hash", "left")
    again = F.coalesce((F.col("_id") != F.col("first")) & (F.octet_length("body") >= least_bytes), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return joined.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name(F.col("_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.concat(F.lit("sha1:"), base32_digest(F.col("hash"))).alias("payload_digest"), F.when(again, name(F.col("first"))).alias("refers_to"),
        F.octet_length("body").cast("string").alias("payload_length"), F.when(~again, F.col("body")).alias("payload"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page of the folder to WARC files and returns what reading them back gives."""
    register(spark)
    path = work_dir(spark, "warc")
    page_records(spark.read.parquet(f"{folder}/pages.parquet")).write.format("warc").mode("append").save(path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return spark.read.format("warc").load(path).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(F.col("record_type") == "revisit", F.col("payload_length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page(F.col("refers_to"))).alias("refers_to"),
    )
