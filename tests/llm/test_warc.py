"""Tests for WARC archives, using hashlib and gzip as reference implementations."""

import base64
import gzip
import hashlib
import io
import json
from pathlib import Path

import pytest

from tests.llm.support import write_data
from tests.support import assert_rows_equal, rows
from textsieve.llm import queries, warc
from textsieve.runtime import dataframe_from_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (9, "http://example.com/a", "<p>same</p>"),
    (3, "http://example.com/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://example.com/é", "<p>same</p>"),
    (4, "", None),
    (5, "http://example.com/", ""),
    (6, "http://example.com/", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "http://example.com/long", "<b>long</b>" * 300_000),
]


def reference_report(pages):
    report, first_page_ids = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        report.append((page_id, len(payload), digest, *type_and_ref))
    return report


def make_archive_paths_df(spark, *paths):
    return dataframe_from_rows(
        spark, [(path and str(path),) for path in paths], "archive string"
    )


@pytest.mark.parametrize("pages", [PAGES, []])
def test_archives_every_page_as_response_or_revisit(spark, tmp_path, pages):
    data_dir = write_data(spark, tmp_path, [], pages=pages)
    assert_rows_equal(queries.archive_pages(spark, data_dir), reference_report(pages))


def test_payloads_round_trip_across_files_and_small_payloads_skip_deduplication(
    spark, tmp_path
):
    pages = [
        (n, "http://example.com", "hot" if n % 3 else f"page {n % 30}")
        for n in range(300)
    ]
    pages_df = dataframe_from_rows(spark, pages, PAGES_SCHEMA)
    catalog_df = warc.write_archives(
        pages_df, str(tmp_path / "with space"), archive_bytes=10_000
    )
    revisits_df = warc.find_revisits(catalog_df, min_payload_bytes=4)
    archives_df = warc.normalise_archives(
        catalog_df, str(tmp_path / "indexed"), revisits_df
    )
    assert archives_df.count() > 8
    expected = [
        (n, None, n % 30) if html != "hot" and n >= 30 else (n, html.encode(), None)
        for n, _, html in pages
    ]
    records_df = warc.read_records(warc.read_index(archives_df))
    assert_rows_equal(records_df.select("page_id", "payload", "refers_to"), expected)


def test_external_archive_is_rewritten_losslessly_with_one_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nX:  \xff\r\nContent-Length: 3\r\n\r\n\0\1\2\r\n\r\n",
    ]
    single_member_path = tmp_path / "whole.warc.gz"
    split_record_path = tmp_path / "cut.warc.gz"
    data = b"".join(records)
    single_member_path.write_bytes(gzip.compress(data))
    split_record_path.write_bytes(gzip.compress(data[:20]) + gzip.compress(data[20:]))
    sources_df = make_archive_paths_df(
        spark, single_member_path, single_member_path, split_record_path, None
    )
    archives_df = warc.normalise_archives(sources_df, str(tmp_path / "out"))
    assert_rows_equal(archives_df.select("n_records"), [(2,), (2,)])
    for (uri,) in rows(archives_df.select("archive")):
        path = uri.removeprefix("file:")
        content = Path(path).read_bytes()
        index = map(json.loads, Path(path + warc.INDEX_SUFFIX).read_text().splitlines())
        assert [
            gzip.decompress(content[e["offset"] :][: e["length"]]) for e in index
        ] == records
    resource_index_df = warc.read_index(archives_df).filter("record_type = 'resource'")
    assert_rows_equal(
        warc.read_records(resource_index_df).select("payload"), [(b"\0\1\2",)] * 2
    )


# Intentionally malformed inputs.
@pytest.mark.parametrize(
    "data",
    [
        b"junk\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1",
    ],
)
def test_rejects_malformed_archive(data):
    with pytest.raises(ValueError):
        list(warc.read_stream(io.BytesIO(data)))
