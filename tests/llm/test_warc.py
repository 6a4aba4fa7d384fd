"""Tests for WARC archives: record compatibility with an independent reader, and index lookups."""

import gzip
import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    LONG_TEXT,
    PAGES_SCHEMA,
    write_data_dir,
    make_df,
    run_sql,
    table,
)
from tests.support import assert_same_rows, sort_tuples, tuples
from tiffin.llm import queries, sql
from tiffin.llm.capture_index import IndexReader, list_shards, surt_key
from tiffin.llm.warc import read_captures, write_archive

# Payloads at and just below the size threshold for storing duplicates as revisits. The first mimics record framing.
SHARED = "\r\n\r\nWARC/1.1\r\n".ljust(98, "x") + "é"
TOO_SHORT = "y" * 99
CRAWL = [
    (
        n,
        f"https://{'abc'[n % 3]}.example.org/{n % 20}",
        [SHARED, TOO_SHORT, f"page {n}"][n % 5 % 3],
    )
    for n in range(300)
]


def read_captures_by_prefix(spark, archive_path, *prefixes):
    return read_captures(
        spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix string"),
        str(archive_path),
    )


def test_query_matches_sql_on_typical_pages(spark, small_data):
    assert_same_rows(
        queries.warc_archive(spark, small_data),
        run_sql(sql.ARCHIVED_PAGES, small_data, "pages"),
    )


@pytest.mark.usefixtures("as_if_large")
def test_query_matches_sql_on_duplicates_and_edge_cases(spark, tmp_path):
    edge_cases = [
        (300, None, None),
        (301, "", ""),
        (302, "no url\r\nX:  y", LONG_TEXT),
        (None, "http://a/", SHARED),
    ]
    edge_cases += [
        CRAWL[0],
        CRAWL[3],
        (3, CRAWL[3][1], "same id and URL, other page"),
        (-1, None, LONG_TEXT),
    ]
    pages = table(CRAWL + edge_cases, PAGES_SCHEMA)
    pages_with_name_collisions = pages.append_column(
        "digest", pages["url"]
    ).append_column("key", pages["url"])
    data_dir = write_data_dir(tmp_path, pages=pages_with_name_collisions)
    assert_same_rows(
        queries.warc_archive(spark, data_dir),
        run_sql(sql.ARCHIVED_PAGES, data_dir, "pages"),
    )


def test_empty_input_writes_archive_without_captures(spark, tmp_path):
    write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_captures_by_prefix(spark, tmp_path, "").isEmpty()


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "https://www.Example.com/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user@blog.example.com:80": "com,example,blog)/",
        "example.com:8080/a b": "com,example:8080)/a%20b",
        None: ")/",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", surt_key(col("url"))).collect()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_archive_is_standard_warc_and_lookup_reads_only_matching_blocks(
    spark, tmp_path
):
    capture_time = datetime(2026, 3, 2, tzinfo=UTC)
    write_archive(
        make_df(spark, CRAWL, PAGES_SCHEMA),
        str(tmp_path),
        capture_time,
        file_bytes=5000,
        lines_per_block=4,
    )

    records = {}
    for file in tmp_path.glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert stream.read(int(headers["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                records[headers["WARC-Record-ID"]] = headers
            assert file.stat().st_size < 6000 and not stream.read()
    revisits = [
        headers for headers in records.values() if headers["WARC-Type"] == "revisit"
    ]
    assert (
        sum("WARC-Page-ID" in headers for headers in records.values()) == 300
        and len(revisits) == 119
    )
    assert {
        records[headers["WARC-Refers-To"]]["WARC-Page-ID"] for headers in revisits
    } == {"0"}
    assert {headers["WARC-Date"] for headers in records.values()} == {
        "2026-03-02T00:00:00Z"
    }

    lines = b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(tmp_path.glob("*.blocks.gz"))
    ).splitlines()
    num_blocks = sum(
        len(json.loads(file.read_text())) for file in tmp_path.glob("*.directory.json")
    )
    reader = IndexReader(tmp_path.as_uri(), list_shards(spark, str(tmp_path)))
    assert lines == sorted(lines) and num_blocks >= 75
    assert len(list(reader.blocks_for("org,example,b)/1 61 "))) <= 2

    for prefix, pattern in {
        "org,example,b)/1 ": r"b\.example.org/1$",
        "org,example,c)": r"c\.",
        "org,": "",
    }.items():
        expected = [
            (page_id, url, html.encode())
            for page_id, url, html in CRAWL
            if re.search(pattern, url)
        ]
        captures = read_captures_by_prefix(
            spark, tmp_path, prefix, prefix, "net,", "zz", None
        )
        assert tuples(captures, "page_id", "url", "payload") == sort_tuples(expected)
