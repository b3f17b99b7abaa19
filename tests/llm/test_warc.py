"""Tests for WARC write/read round trips and capture index ordering. All URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from tests.llm.texts import bag, make_table_with_conflicting_columns, prose
from tillwise.llm import capture_index, queries, warc, warc_format

# A payload that mimics a WARC record boundary.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>säme</p>"),
    (7, "http://b.example/", "<p>säme</p>"),
    (7, "http://b.example/", "<p>säme</p>"),
    (None, "http://c.example/", "<p>säme</p>"),
    (2, None, None),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", ""),
    (4, "not a url", FAKE_RECORD_HEADER),
    (None, "http://ü.example/", prose(1, 400_000)),
]


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, folder_of):
    expected = Counter()
    for (page_id, _, html), refers_to in zip(
        PAGES, [7, None, None, 7, 3, None, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        ] += 1
    index_df = queries.warc_capture_index(spark, folder_of(pages=PAGES))
    assert (
        bag(
            index_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    manifest_df = warc.write_archives(
        make_table_with_conflicting_columns(spark, PAGES, "pages"),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    assert bag(warc.read_archives(manifest_df), "record_type") == {
        ("response",): 6,
        ("revisit",): 2,
    }
    pages_df = warc.read_pages(warc.find_archives(spark, str(tmp_path)))
    assert bag(pages_df, "page_id", "html") == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_capture_histories_are_globally_sorted_with_correct_offsets(spark, tmp_path):
    urls = ["https://WWW.hot.example/?b=2&a=1#top", "http://hot.example:80?a=1&b=2"]
    rows = [
        (n, urls[n % 2] if n % 3 else f"http://s{n % 20}.example/p", f"page {n}")
        for n in range(300)
    ]
    pages_df = make_table_with_conflicting_columns(spark, rows, "pages").withColumn(
        "fetched_at", timestamp_seconds(col("page_id") * 7 % 50)
    )
    manifest_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=20_000)
    index_rows = (
        capture_index.build_capture_histories(manifest_df, run_rows=25)
        .orderBy("position")
        .collect()
    )
    assert manifest_df.count() > 2
    assert [row.position for row in index_rows] == list(range(300))
    assert index_rows == sorted(
        index_rows, key=lambda row: [row[name] for name in capture_index.SORT_COLUMNS]
    )
    hot_key_captures = [
        (row.capture_number, row.n_captures)
        for row in index_rows
        if row.url_key == "example,hot)/?a=1&b=2"
    ]
    assert hot_key_captures == [
        (capture_number, 200) for capture_number in range(1, 201)
    ]
    for row in index_rows[::50]:
        gzip_member = (tmp_path / row.path).read_bytes()[
            row.offset : row.offset + row.stored_bytes
        ]
        assert gzip.decompress(gzip_member).endswith(
            f"page {row.page_id}\r\n\r\n".encode()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(capture_index.k_way_merge(runs)) == sorted(
        item for run in runs for item in run
    )


def test_truncated_record_and_digest_mismatch_raise(tmp_path):
    # The truncation and the wrong digest are both deliberate.
    record = warc_format.build_compressed_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:WRONG"}, b""
    )
    with pytest.raises(warc_format.DamagedArchiveError, match="ends inside"):
        list(warc_format.read_records(io.BytesIO(record[:-3])))
    (tmp_path / "a.warc.gz").write_bytes(record)
    with pytest.raises(warc_format.DamagedArchiveError, match="digest"):
        list(warc.iter_captures(str(tmp_path / "a.warc.gz")))


def test_empty_input_returns_empty_index(spark, folder_of):
    assert queries.warc_capture_index(spark, folder_of(pages=[])).isEmpty()
