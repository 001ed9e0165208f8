"""Tests for writing well-formed WARC records and reading them back through the index."""

import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from marginkit.llm import definitions, queries, warc
from marginkit.sources.literals import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.samples import collect_by_id


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def test_edge_case_pages_round_trip_through_well_formed_archives(spark, tmp_path):
    # Synthetic test data: a payload and a URL that contain WARC syntax.
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    url = "http://a.test/ü\r\nWARC-Type: x"
    long_html = "<p>" * 1_000_000
    rows = [(1, url, warc_like_payload), (2, None, None), (3, "", "")]
    rows += [(4, "u", long_html), (4, "u", long_html), (None, "u", long_html)]
    output_dir = str(tmp_path / "with space")
    index = warc.write_archives(
        make_pages_df(spark, rows).selectExpr("*", "1 AS payload"), output_dir
    )
    records = warc.read_records(index, output_dir)
    actual = records.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    )
    assert sorted(actual.collect(), key=lambda row: row.page_id or 0) == [
        (None, "revisit", 4, len(long_html), None),
        (
            1,
            "response",
            None,
            len(warc_like_payload.encode()),
            warc_like_payload.encode(),
        ),
        (2, "revisit", 3, 0, None),
        (3, "response", None, 0, b""),
        *[(4, "response", None, len(long_html), long_html.encode())] * 2,
    ]
    assert index.where("page_id = 1").first().url == url

    remaining = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("archives/*")
    )
    for _ in rows:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert remaining[size : size + 4] == b"\r\n\r\n"
        remaining = remaining[size + 4 :]
    assert not remaining


def test_filtered_read_depends_only_on_selected_byte_ranges(spark, settings, target):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = [(n, f"http://a.test/{n}", f"page {n}") for n in range(200)]
    index = warc.write_archives(make_pages_df(spark, rows), target, archive_bytes=2_000)
    assert index.select("file").distinct().count() >= 20
    # Deliberately corrupt every record outside the selection.
    for entry in index.where("page_id % 7 != 0").collect():
        with open(f"{target}/archives/{entry.file}", "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))
    actual = collect_by_id(
        warc.read_records(index.where("page_id % 7 = 0"), target), "payload"
    )
    assert actual == {n: html.encode() for n, _, html in rows[::7]}
    with pytest.raises(PythonException):
        warc.read_records(index, target).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    near = [warc.ByteRange("a", offset, 100) for offset in (0, 100, 5_000)]
    far = [warc.ByteRange("a", 10**6 + 400_000 * n, 400_000) for n in range(4)]
    assert list(warc.coalesce_ranges(near + far)) == [near, far[:3], far[3:]]


def test_rebuilt_index_matches_written_index(spark, target):
    rows = [
        (n - 3, f"http://a.test/{n}", f"page {n % 40}" * 3 ** (n % 12))
        for n in range(60)
    ]
    written_index = warc.write_archives(make_pages_df(spark, rows), target)
    assert sorted(warc.index_archives(spark, target).collect()) == sorted(
        written_index.collect()
    )


def make_raw_warc_record(record_type, block, *fields):
    header_lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_raw_warc_folder(output_dir, content):
    (output_dir / "archives").mkdir()
    (output_dir / "archives" / "crawl 1.warc.gz").write_bytes(content)
    return str(output_dir)


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    random_payload = random.Random(0).randbytes(900_000)
    content_type = "Content-Type: application/http"
    records = [
        make_raw_warc_record("warcinfo", b"software: other"),
        make_raw_warc_record("request", b"GET / HTTP/1.1\r\n\r\n", content_type),
        make_raw_warc_record(
            "response",
            b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + random_payload,
            content_type,
        ),
        make_raw_warc_record("revisit", b""),
    ]
    input_dir = write_raw_warc_folder(tmp_path, b"".join(map(gzip.compress, records)))
    actual = warc.read_records(warc.index_archives(spark, input_dir), input_dir)
    assert collect_by_id(actual.select("record_type", "payload"), "payload") == {
        "warcinfo": b"software: other",
        "request": b"",
        "response": random_payload,
        "revisit": None,
    }


@pytest.mark.parametrize(
    "records, end, error", [(2, None, "not one"), (1, -5, "ends inside")]
)
def test_rejects_archive_that_cannot_be_fully_indexed(
    spark, tmp_path, records, end, error
):
    # Synthetic test data: two records in one gzip member, and a truncated file.
    content = gzip.compress(make_raw_warc_record("resource", b"text") * records)[:end]
    with pytest.raises(Exception, match=error):
        warc.index_archives(spark, write_raw_warc_folder(tmp_path, content))


def test_empty_input_produces_no_records(spark, target):
    assert (
        warc.read_records(
            warc.write_archives(make_pages_df(spark, []), target), target
        ).collect()
        == []
    )


def test_round_trip_with_skewed_payloads_matches_sql_definition(
    spark, settings, realistic, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = spark.read.parquet(f"{realistic}/pages.parquet").toPandas()
    pages.loc[::3, "html"] = "<p>not found</p>"
    pages.to_parquet(tmp_path / "pages.parquet")
    result = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result, definitions.WARC_ROUND_TRIP_SQL, str(tmp_path))
