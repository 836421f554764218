"""Web archives: writing pages as WARC records, making whole-file gzip archives seekable, and reading them.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
`normalise_archives` recompresses each record as a separate gzip member and lists the members in a
sidecar index. This allows random access to records and parallel reads of the same file.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm.arrays import slice_by_weight
from ridetally.llm.task_files import resolve_filesystem
from ridetally.llm.texts import sanitize_text
from ridetally.llm.workers import BATCH_BYTES, Batches
from ridetally.sources import folders
from ridetally.sources.workspace import eager_shuffle_cleanup, materialize

INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = """
    archive string, offset bigint, length bigint, record_bytes bigint,
    record_type string, record_id string, url string"""
_RECORDS_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, payload binary"
)
_MANIFEST_SCHEMA = "archive string, records bigint, bytes bigint, error string"
_LINE_END, _RECORD_END = "\r\n", b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = _MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(Exception):
    """Raised when the decompressed stream is not a sequence of complete WARC records."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a WARC 1.1 record for each `page_id`, `url` and `html`, as whole-file gzip archives in a new folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the smallest id is a `response`, and its duplicates are `revisit` records that refer to it.
    The id is stored in the `Page-ID` header.

    Null HTML becomes an empty payload, long HTML is not truncated, a null or empty URL becomes
    `about:blank`, and line breaks in a URL are percent-encoded. Null page ids sort last, and the record
    id breaks ties. Duplicate rows produce identical records. Empty input produces no records. Other
    columns are ignored.
    """
    url = F.replace(
        F.replace(sanitize_text("url"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    captures = (
        pages.select(
            "page_id", url.alias("url"), sanitize_text("html").alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "record_id",
            _record_id(F.concat_ws(" ", "digest", "page_id", F.lit("at"), "url")),
        )
    )
    # Materialize so Spark knows the size: it can broadcast a small table, or else split skewed digest partitions.
    originals = materialize(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .select(
            "digest",
            F.struct(F.col("page_id").isNull(), "page_id", "record_id").alias("rank"),
        )
        .groupBy("digest")
        .agg(
            F.min("rank")["record_id"].alias("original_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1),
        "originals",
    )
    records = captures.join(originals, "digest", "left").select(
        _format_record(captured_at)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    with eager_shuffle_cleanup(pages.sparkSession):
        writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each `*.gz` archive into a new folder, with one gzip member per record and a `NAME.idx` sidecar.

    Each archive is decompressed once by a single task, which buffers one compressed record at a time.
    Record bytes are unchanged, and multi-member input is supported. The index has one JSON line per
    record. Files are renamed into place once complete, so tasks are safe to retry.

    Returns one row per `archive` with its `records` and `bytes`. For a corrupt archive, the complete
    records before the corruption are kept and `error` describes the problem. Empty files are skipped.
    """
    source_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    file_names = source_files.select(F.substring_index("path", "/", -1).alias("name"))
    with folders.publishing(spark, target) as staging:
        folders.make_folder(spark, staging)
        normalise = partial(
            _normalise_files,
            folders.qualify_path(spark, source),
            folders.qualify_path(spark, staging),
            level,
        )
        return materialize(
            file_names.mapInArrow(normalise, _MANIFEST_SCHEMA), "archives"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(folder)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch `headers` (keyed by lowercase name) and `payload` for the index entries, reading only their byte ranges.

    The payload is the body for an HTTP message, and the entire content block for any other record.
    """
    fetch = partial(_fetch_batches, folders.qualify_path(entries.sparkSession, folder))
    return entries.select("archive", "offset", "length", "record_bytes").mapInArrow(
        fetch, _RECORDS_SCHEMA
    )


def _record_id(key: Column) -> Column:
    """Build a deterministic, name-based UUID (version 8), so that a retried task writes the same records."""
    return F.regexp_replace(
        F.sha2(key, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _format_record(captured_at: str) -> Column:
    is_revisit = F.col("original_id") != F.col("record_id")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.when(F.col("url") == "", "about:blank").otherwise(
            F.col("url")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))


def _normalise_files(
    source_path: str, target_path: str, level: int, batches: Batches
) -> Batches:
    fs, source = resolve_filesystem(source_path)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        target_name = (
            name if name.endswith(".warc.gz") else f"{name.removesuffix('.gz')}.warc.gz"
        )
        with (
            fs.open_input_stream(
                f"{source}/{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as compressed,
            _atomic_output_stream(target_path, target_name + INDEX_SUFFIX) as index,
            _atomic_output_stream(target_path, target_name) as archive,
        ):
            num_records, error = 0, None
            try:
                for entry, member in _iter_gzip_members(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), level
                ):
                    location = {
                        "archive": target_name,
                        "offset": archive.tell(),
                        "length": len(member),
                    }
                    index.write(f"{json.dumps(location | entry)}\n".encode())
                    archive.write(member)
                    num_records += 1
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
            summary = {
                "archive": [target_name],
                "records": [num_records],
                "bytes": [archive.tell()],
            }
        yield pa.record_batch(summary | {"error": pa.array([error], pa.string())})


@contextmanager
def _atomic_output_stream(folder_path: str, name: str) -> Iterator[pa.NativeFile]:
    fs, folder = resolve_filesystem(folder_path)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def _iter_gzip_members(stream: BinaryIO, level: int) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's index entry together with the record compressed as a gzip member."""
    while raw_header := _read_header(stream):
        headers = _parse_headers(raw_header)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        block_bytes = int(headers["content-length"])
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        member = bytearray(compressor.compress(raw_header))
        remaining_bytes = block_bytes
        while chunk := stream.read(min(remaining_bytes, _BUFFER_BYTES)):
            member += compressor.compress(chunk)
            remaining_bytes -= len(chunk)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptArchiveError(
                "a record does not end where its Content-Length says"
            )
        entry = {
            "record_bytes": len(raw_header) + block_bytes + len(_RECORD_END),
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "url": headers.get("warc-target-uri"),
        }
        yield entry, member + compressor.compress(_RECORD_END) + compressor.flush()


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header and its terminating blank line, skipping leading blank lines. Return empty bytes at EOF."""
    while (raw_header := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if raw_header and not raw_header.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with WARC/")
    while raw_header and not raw_header.endswith(_RECORD_END):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(raw_header))):
            raise CorruptArchiveError("a record's header does not end")
        raw_header += line
    return raw_header


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace")
        .replace(f"{_LINE_END} ", " ")
        .replace(f"{_LINE_END}\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split(_LINE_END)[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _fetch_batches(folder_path: str, batches: Batches) -> Batches:
    fs, folder = resolve_filesystem(folder_path)
    for batch in batches:
        for chunk in slice_by_weight(batch["record_bytes"].to_numpy(), BATCH_BYTES):
            records = []
            for name, entries in groupby(
                batch[chunk].to_pylist(), itemgetter("archive")
            ):
                with fs.open_input_file(f"{folder}/{name}") as archive:
                    records += [
                        _parse_gzip_member(
                            archive.read_at(entry["length"], entry["offset"])
                        )
                        for entry in entries
                    ]
            headers, payloads = zip(*records)
            locations = batch[chunk].select(["archive", "offset"])
            with_headers = locations.append_column(
                "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
            )
            yield with_headers.append_column("payload", pa.array(payloads, pa.binary()))


def _parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, _, block = (
        zlib.decompress(member, _GZIP_WBITS)
        .removesuffix(_RECORD_END)
        .partition(_RECORD_END)
    )
    headers = _parse_headers(raw_header)
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_RECORD_END)[2] if is_http else block
