"""Read and write web archives (WARC 1.1) with an index for random access to records.

Each record is a separate gzip member. As a task writes its archives, it emits the offset, length,
URL and digest of each record, and Spark stores those rows as the index. Readers filter the index;
the selected byte ranges are sorted, and nearby ranges are coalesced into a single read request.

Each task attempt writes uniquely named files, and the index is the source of truth for which files
are valid. A failed or retried task therefore leaves at worst an orphaned file.

Externally written archives are scanned once, one file per task, to build the same kind of index.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginkit.llm.corpus import materialize_and_release_shuffles
from marginkit.llm.sieve import hint_shuffle_hash, split_by_bloom_filter
from marginkit.operators.combine import lookup, union_all
from marginkit.sources.files import Location

INDEX = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
ARCHIVE_BYTES = 1 << 30
# Records starting within the same archive span of this size are read by the same task.
_SPAN_BYTES = 1 << 20
# Reading through a gap up to this size is cheaper than issuing another request.
_GAP_BYTES = 64 << 10
# Chunk size for reading and decompressing during a scan; also limits the record header search.
_SCAN_BYTES = 256 << 10
_GZIP_FORMAT = 31
_BASE32_SHA1 = "[A-Z2-7]{32}"
_BLANK_LINE = b"\r\n\r\n"


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new `folder` and return the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `revisit_min_bytes` are deduplicated: the row with the highest `page_id` becomes a response
    record, and the others become revisit records referring to it. Rows tied for the highest ID are
    all responses, and null IDs sort lowest. URLs in records are percent-encoded where required,
    and a missing URL is written as `about:blank`.

    Args:
        folder: Output directory, accessible to both Spark and pyarrow from every executor.
        captured_at: Capture timestamp for all records, in UTC.
        archive_bytes: Size at which to roll over to a new archive, checked after each batch.
    """
    spark = pages.sparkSession
    root_uri = Location(spark, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_archive_folder(root_uri)
        fs.create_dir(path)
        warc_date = f"{captured_at.isoformat(timespec='seconds')}Z"
        for first_batch in batches:
            filename = f"{uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{path}/{filename}", compression=None
            ) as archive:
                for batch in chain([first_batch], batches):
                    entries = (
                        _append_record(archive, warc_date, **row)
                        for row in batch.to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [e | {"file": filename} for e in entries], INDEX
                    )
                    if archive.tell() >= archive_bytes:
                        break

    records = _with_revisit_references(pages, revisit_min_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(INDEX)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of `folder`, with one row per archive record; see `INDEX` for the schema."""
    return spark.read.schema(from_arrow_schema(INDEX)).parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index all records in `archives/*.warc.gz` under `folder`, including third-party archives.

    Each record must be a separate gzip member, as the standard recommends. The job fails if a file
    is compressed as a whole, corrupt or truncated. Missing header fields are null.
    """
    root_uri = Location(spark, folder).uri()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_archive_folder(root_uri)
        for filename in (
            unquote(name) for batch in batches for name in batch["file"].to_pylist()
        ):
            with fs.open_input_file(f"{path}/{filename}") as archive:
                entries = _scan(archive, filename)
                while entry_batch := list(islice(entries, 1_000)):
                    yield pa.RecordBatch.from_pylist(entry_batch, INDEX)

    files = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    filenames = files.select(F.col("_metadata.file_name").alias("file"))
    return materialize_and_release_shuffles(
        filenames.mapInArrow(scan_partition, from_arrow_schema(INDEX))
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given rows of the folder's index; see `RECORD` for the schema.

    The payload is the record's content block, excluding the headers if it is an HTTP message.
    Revisit records have the size and digest of the full payload, and a null `payload`. A SHA-1
    digest mismatch fails the job, unless the record is marked as truncated.
    """
    root_uri = Location(index_df.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_archive_folder(root_uri)
        ranges = (ByteRange(**row) for batch in batches for row in batch.to_pylist())
        for filename, file_ranges in groupby(ranges, attrgetter("file")):
            with fs.open_input_file(f"{path}/{filename}") as archive:
                for group in coalesce_ranges(file_ranges):
                    start = group[0].offset
                    data = archive.read_at(
                        group[-1].offset + group[-1].length - start, start
                    )
                    members = (
                        data[offset - start : offset - start + length]
                        for _, offset, length in group
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, members)), RECORD
                    )

    return (
        index_df.select(*ByteRange._fields)
        .repartition("file", F.floor(F.col("offset") / _SPAN_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD))
    )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Group one file's sorted byte ranges into read requests of bounded size with no large gaps."""
    group: list[ByteRange] = []
    for current in ranges:
        if group and (
            current.offset - group[-1].offset - group[-1].length > _GAP_BYTES
            or current.offset - group[0].offset >= _SPAN_BYTES
        ):
            yield group
            group = []
        group.append(current)
    if group:
        yield group


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload`, `sha1` and, for revisits, the `refers_to` page ID."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    records = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    records = records.withColumn("sha1", F.sha1("payload"))
    join_key = F.struct("page_id", "sha1")
    digests = materialize_and_release_shuffles(
        records.where(F.length("payload") >= min_bytes).select("page_id", "sha1")
    )
    canonical_pages = (
        digests.groupBy("sha1")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = materialize_and_release_shuffles(
        lookup(digests, canonical_pages, "sha1")
        .where("page_id IS DISTINCT FROM refers_to")
        .select(join_key.alias("page"), "refers_to")
        .distinct()
    )
    candidates, unmatched = split_by_bloom_filter(
        records.withColumn("page", join_key), revisits, "page.page_id"
    )
    return union_all(
        [candidates.join(hint_shuffle_hash(revisits), "page", "left"), unmatched]
    ).drop("page")


def _resolve_archive_folder(root_uri: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
    return fs, f"{path}/archives"


def _append_record(
    archive: pa.NativeFile,
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    refers_to: int | None,
) -> dict:
    """Write one record and return its index entry."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    offset = archive.tell()
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    record = _format_header("WARC/1.1", headers) + block + _BLANK_LINE
    return {
        "page_id": page_id,
        "url": url,
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "offset": offset,
        "length": archive.write(compressor.compress(record) + compressor.flush()),
    }


def _scan(archive: pa.NativeFile, filename: str) -> Iterator[dict]:
    """Yield an index entry for each gzip member, buffering only a bounded prefix of its content."""
    offset, data = 0, b""
    while data := data or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        prefix = b""
        size = 0
        while not decompressor.eof:
            if not (data := data or archive.read(_SCAN_BYTES)):
                raise ValueError(f"{filename} ends inside the record at {offset}")
            decompressed = decompressor.decompress(data, _SCAN_BYTES)
            prefix += decompressed[: _SCAN_BYTES - len(prefix)]
            size += len(decompressed)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        headers, body = _parse_message(prefix)
        expected_size = len(prefix) - len(body) + int(headers["content-length"])
        if not expected_size <= size <= expected_size + len(_BLANK_LINE):
            raise ValueError(
                f"the gzip member at {offset} of {filename} is not one record"
            )
        end = archive.tell() - len(data)
        yield _extract_record_metadata(headers) | ByteRange(
            filename, offset, end - offset
        )._asdict()
        offset = end


def _parse_record(member: bytes) -> dict:
    headers, body = _parse_message(zlib.decompress(member, _GZIP_FORMAT))
    record = _extract_record_metadata(headers)
    http_headers = {}
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_message(payload)
    if record["record_type"] == "revisit":
        refers_to = _parse_int_field(headers, "refers-to-page-id")
        size = _parse_int_field(http_headers, "content-length")
        return record | {"refers_to": refers_to, "payload_bytes": size}
    digest = record["payload_digest"] or ""
    can_verify_digest = (
        re.fullmatch(_BASE32_SHA1, digest) and "warc-truncated" not in headers
    )
    if can_verify_digest and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    return record | {"payload_bytes": len(payload), "payload": payload}


def _extract_record_metadata(headers: dict[str, str]) -> dict:
    """Extract the header fields shared by the index and record schemas."""
    return {
        "page_id": _parse_int_field(headers, "page-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    return (
        int(headers[name]) if re.fullmatch("-?[0-9]+", headers.get(name, "")) else None
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_header(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
