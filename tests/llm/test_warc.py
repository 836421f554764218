"""Exact round-trip tests for WARC archives, using synthetic pages and simulated corruption."""

import gzip
import json
import zlib

import pytest
from pyspark.sql import functions as F

from ridetally.llm import queries, warc
from ridetally.llm.tables import SCHEMAS
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    table,
    write_corpus,
)

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_warc_record(block: bytes, record_type: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: folded\r\n over\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir), "warc_round_trip", sample_dir
    )


def test_100_byte_duplicates_become_revisits_and_edge_case_payloads_round_trip(
    spark, tmp_path
):
    payloads = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD, "é" * 50, "x" * 99] * 3 + [
        generate_text(1, 300_000)
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: revisit", "http://b.example/ü x"]
    pages = [(50 - index, urls[index % 4], html) for index, html in enumerate(payloads)]
    data_dir = write_corpus(spark, tmp_path, pages=pages)
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), "warc_round_trip", data_dir
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    rows = [(page_id, "http://a.example/", "x" * 100) for page_id in (None, 7, 7, 9)]
    raw_dir = str(tmp_path / "whole")
    seekable_dir = str(tmp_path / "seekable")
    warc.write_archives(
        table(spark, SCHEMAS["pages"], rows).withColumn("digest", F.lit(1)), raw_dir
    )
    warc.normalise_archives(spark, raw_dir, seekable_dir)
    records = warc.fetch_records(
        warc.read_index(spark, seekable_dir), seekable_dir
    ).collect()
    actual = sorted(
        (row.headers.get("page-id", ""), row.headers["warc-type"], len(row.payload))
        for row in records
    )
    assert actual == [
        ("", "revisit", 0),
        ("7", "response", 100),
        ("7", "response", 100),
        ("9", "revisit", 0),
    ]


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(b"about", "warcinfo"),
        make_warc_record(b""),
        make_warc_record(bytes(range(256)) * 9000),
        make_warc_record(b"last"),
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir()
    (source / "crawl.warc.gz").write_bytes(
        gzip.compress(b"".join(records[:3])) + gzip.compress(b"\r\n" + records[3])
    )
    manifest_df = warc.normalise_archives(spark, str(source), str(target))

    content = (target / "crawl.warc.gz").read_bytes()
    assert collect_sorted(manifest_df) == [("crawl.warc.gz", 4, len(content), None)]
    assert gzip.decompress(content) == b"".join(records)
    entries = map(json.loads, (target / "crawl.warc.gz.idx").read_text().splitlines())
    for entry, expected in zip(entries, records, strict=True):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        assert (
            decompressor.decompress(content[entry["offset"] :][: entry["length"]])
            == expected
        )
        assert decompressor.eof and not decompressor.unused_data

    warcinfo_df = warc.read_index(spark, str(target)).filter("record_type = 'warcinfo'")
    (record,) = warc.fetch_records(warcinfo_df, str(target)).collect()
    assert (record.payload, record.headers["note"]) == (b"about", "folded over")
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = make_warc_record(b"sound")
    corrupt_archives = {
        "cut_block": gzip.compress(valid_record + valid_record[:-6]),
        "cut_header": gzip.compress(valid_record + valid_record[:20]),
        "cut_stream": gzip.compress(
            valid_record + make_warc_record(generate_text(1, 50_000).encode())
        )[:-100],
        "no_length": gzip.compress(
            valid_record + valid_record.replace(b"Length: 5", b"Length: ?")
        ),
        "no_record": gzip.compress(valid_record + b"noise"),
        "not_gzip": gzip.compress(valid_record) + b"noise",
    }
    for name, content in corrupt_archives.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    manifest_df = warc.normalise_archives(
        spark, str(tmp_path), str(tmp_path / "out")
    ).filter("error IS NOT NULL")
    assert collect_sorted(manifest_df, "archive", "records") == [
        (f"{name}.warc.gz", 1) for name in corrupt_archives
    ]
