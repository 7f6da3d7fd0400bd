"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsmill.llm.capture_index import build_capture_index, url_key
from oddsmill.llm.loser_tree import merge_runs
from oddsmill.llm.storage import open_file
from oddsmill.llm.warc import read_archives, resolve_revisits, write_archives
from oddsmill.llm.warc_records import (
    CorruptArchiveError,
    read_records,
    serialize_record,
)
from tests.building import at, create_df
from tests.comparing import to_records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS

PAGE_SCHEMA = "page_id long, url string, html string, text timestamp"


def round_trip_pages(spark, pages, output_dir, **options):
    pages_df = (
        create_df(spark, PAGE_SCHEMA, pages)
        .withColumn("capture", F.lit(1))
        .repartition(5)
    )
    return read_archives(
        spark, write_archives(pages_df, F.col("text"), output_dir, **options)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20), max_size=8).map(sorted), max_size=19))
def test_merged_runs_are_sorted(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_payloads_are_deduplicated_and_round_trip(spark, output_dir, min_revisit_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random.Random(1).randbytes(10**6).hex(),
    ]
    urls = [None, "http://a.example/é x\r\nWARC-Type: revisit"]
    pages = [(n, urls[n % 2], html, None) for n, html in enumerate(bodies * 2)]
    pages += [pages[-1], (None, "", "a", at()), (None, "", "only one", at())]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, _ in pages]
    max_id_by_payload = {
        payload: page_id for page_id, payload in payloads if page_id is not None
    }
    expected = Counter()
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and max_id_by_payload.get(payload) != page_id
        )
        record_fields = (
            ("revisit", max_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        expected[(page_id, len(payload), digest, *record_fields)] += 1

    captures_df = resolve_revisits(
        round_trip_pages(spark, pages, output_dir, min_revisit_bytes=min_revisit_bytes)
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(rows(captures_df, *columns)) == expected
    for file in Path(output_dir).glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_capture_index_is_globally_sorted_and_numbers_visits_per_url(spark, output_dir):
    rng = random.Random(19)
    hosts = [rng.choice(["hot", f"h{rng.randrange(40)}"]) for _ in range(600)]
    pages = [
        (n, f"http://{host}.example/", str(n), at(hours=rng.randrange(50)))
        for n, host in enumerate(hosts)
    ]
    index_df = build_capture_index(
        round_trip_pages(spark, pages, output_dir), range_captures=60
    )
    index_rows = sorted(
        to_records(index_df), key=lambda row: (row["part"], row["position"])
    )

    sort_keys = [(row["url_key"], row["captured_at"]) for row in index_rows]
    assert sort_keys == sorted(
        (f"example,{host})/", page[3]) for host, page in zip(hosts, pages)
    )
    assert (
        len({row["part"] for row in index_rows if row["url_key"] == "example,hot)/"})
        > 3
    )
    visit_counts = Counter()
    for row in index_rows:
        visit_counts[row["url_key"]] += 1
        assert row["visit"] == visit_counts[row["url_key"]]
        with open_file(row["file"]) as file:
            (record,) = read_records(
                io.BytesIO(file.read_at(row["length"], row["offset"]))
            )
        assert record.payload == b"%d" % row["page_id"]


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Shop.Example:443/A?z=1&b=2#top": "example,shop)/a?b=2&z=1",
        "http://shop.example": "example,shop)/",
        "shop.example:8080?": "example,shop:8080)/",
    }
    urls_df = create_df(spark, "url string", zip(expected))
    assert dict(rows(urls_df.withColumn("key", url_key(F.col("url"))))) == expected


def test_detects_corrupt_records():
    valid_record = serialize_record({"WARC-Type": "resource"}, b"content")
    decompressed = gzip.decompress(valid_record)
    # These records are deliberately corrupted.
    altered = (
        decompressed.replace(b"content", replacement)
        for replacement in (b"contest", b"contents")
    )
    for corrupted in (
        valid_record[:-3],
        valid_record + b"trailing",
        *map(gzip.compress, altered),
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupted)))


def test_empty_input_produces_empty_index(spark, output_dir):
    assert (
        rows(
            resolve_revisits(
                build_capture_index(round_trip_pages(spark, [], output_dir))
            )
        )
        == []
    )
