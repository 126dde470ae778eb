"""Tests for WARC archives: lossless round trips, file format validity and index ordering."""

import gzip
import random
import re
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from claimbook.llm.warc import EPOCH, NO_URL, read_pages, read_records, write_archives
from tests.by_hand import group_by_key
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import PAGE_SCHEMA, random_text, table, with_conflicting_columns

# Synthetic pages, including one whose body mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "é" * 500)
        for page_id in (1, 3, 2, None)
    ),
    *((page_id, "http://example.com/", "x" * 999) for page_id in (4, 5, 5)),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.com/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (9, "http://example.com/long", random_text(0, 300_000)),
]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=20))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls():
    assert (
        url_key("HTTPS://me@www.Example.com:443/A/?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert url_key("http://m.example.com:8080") == "com,example,m:8080)/"
    assert url_key("About:Blank") == "about:blank"


@pytest.mark.parametrize(
    "pages", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_archived_captures_match_reference_sql(spark, sample_dir, tmp_path, pages):
    data_dir = sample_dir if pages is None else str(tmp_path)
    if pages is not None:
        rows = [dict(zip(PAGE_SCHEMA.names, page)) for page in pages]
        pq.write_table(
            pa.Table.from_pylist(rows, PAGE_SCHEMA), f"{data_dir}/pages.parquet"
        )
    expected = duckdb.read_parquet(f"{data_dir}/pages.parquet").query(
        "pages", queries.ARCHIVED_CAPTURES_SQL
    )
    result = queries.archived_captures(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_pages_round_trip_through_valid_warc_files(spark, tmp_path, scattered):
    pages = [*EDGE_CASE_PAGES, (10, "http://é.example/a b\r\nWARC-Type: x", "é" * 500)]
    manifest = write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA), "payload"),
        f"{tmp_path}/a %20b",
        file_bytes=500,
    )
    expected = [
        (page_id, NO_URL if url is None else url, html or "")
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    expected.append((10, "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x", "é" * 500))
    assert_same_rows(read_pages(manifest), expected)

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    records = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        length = int(records[-1]["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        content = content[length + 4 :]
    (original_id,) = (
        record["WARC-Record-ID"]
        for record in records
        if record.get("WARC-Page-ID") == "10"
    )
    assert [
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    ] == [original_id] * 4
    assert len(records) == len(pages)

    # Simulate corruption by truncating a copy of the largest file.
    largest_file = max(
        tmp_path.rglob("*.warc.gz"), key=lambda file: file.stat().st_size
    )
    Path(tmp_path, "cut").write_bytes(largest_file.read_bytes()[:-9])
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(f"file:{tmp_path}/cut"))


def test_histories_are_globally_sorted_and_hot_url_spans_slices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimbook.llm.capture_index.RUN_ROWS", 7)
    rng = random.Random(0)
    urls = ["http://busy.example/", "https://www.busy.example"] * 15 + [
        f"http://{n}.example/" for n in range(30)
    ]
    timestamps = [EPOCH + timedelta(seconds=n / 4) for n in range(50)]
    pages = [
        (n, rng.choice(urls), f"page {n}", rng.choice(timestamps)) for n in range(300)
    ]
    pages_df = table(
        spark, pages, PAGE_SCHEMA.append(pa.field("seen", pa.timestamp("us", "UTC")))
    )
    index_df = build_capture_histories(
        write_archives(pages_df, str(tmp_path), "seen")
    ).orderBy("slice", "index_in_slice")
    rows = collect_rows(
        index_df.select(
            "url_key", "captured_at", "page_id", "capture_no", "slice", "file", "offset"
        )
    )

    histories = group_by_key(
        sorted(
            (url_key(url), (captured_at, page_id))
            for page_id, url, _, captured_at in pages
        )
    )
    expected = [
        (key, *capture, n)
        for key, captures in histories.items()
        for n, capture in enumerate(captures, 1)
    ]
    assert [row[:4] for row in rows] == expected
    assert len({row[4] for row in rows if row[0] == "example,busy)/"}) > 1
    assert all(
        next(read_records(*row[5:])).payload == b"page %d" % row[2] for row in rows
    )
