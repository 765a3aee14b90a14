"""All pages and archives in these tests are synthetic, and some are intentionally malformed."""

import base64
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from salesmart.llm import warc
from salesmart.operators.frames import materialize, create_small_df
from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

LARGE_PAYLOAD = "<p>é\r\n\r\nWARC/1.1\r\n\x00" + generate_text(1, 400)
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", LARGE_PAYLOAD)
        for page_id in range(100, 400)
    ),
    (None, "http://example.org/a b\r\nWARC-Type: revisit", LARGE_PAYLOAD),
    *[(9, "http://example.org/twice", "é" * 500)] * 2,
    (8, None, "é" * 500),
    (6, "", "x" * 999),
    (7, "http://example.org/small", "x" * 999),
    (5, "http://example.org/null", None),
]


def make_response_records(spark, rows):
    pages = create_small_df(spark, rows, "page_id long, url string, html string")
    return warc.build_response_records(
        with_conflicting_columns(pages, "payload", "record_id", "original")
    )


def read_gzip_members(path: Path) -> list[bytes]:
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(
        warc.deduplicate(make_response_records(spark, PAGES)), str(archive_dir)
    )
    return archive_dir


def test_each_record_is_a_gzip_member_with_correct_length_and_digest(archives):
    records = [
        record
        for path in archives.glob("*.warc.gz")
        for record in read_gzip_members(path)
    ]
    assert len(records) == len(PAGES)
    for record in records:
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(b"\r\n\r\n")
        assert (version, len(fields)) == ("WARC/1.1", len(lines))
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(block).hexdigest()}"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        is_revisit = fields["WARC-Type"] == "revisit"
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == is_revisit


def test_resolving_revisits_restores_every_page(spark, archives, no_broadcast):
    records_df = materialize(warc.read_archives(spark, str(archives)))
    resolved_df = warc.resolve_revisits(records_df, "page_id", "payload", "record_id")
    html = F.coalesce("original.payload", "payload").cast("string")
    reference_matches = F.col("original.record_id").eqNullSafe(
        F.col("refers_to.record_id")
    )
    original_page_id = F.col("original.page_id").alias("original")
    actual = to_sorted_rows(
        resolved_df.select("page_id", html, original_page_id, reference_matches)
    )
    original_ids = {None: 399, 8: 9} | dict.fromkeys(range(100, 399), 399)
    expected = [
        (page_id, text or "", original_ids.get(page_id), True)
        for page_id, _, text in PAGES
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_record_from_later_crawl_becomes_revisit_target(spark, archives, no_broadcast):
    new_crawl_df = make_response_records(
        spark, [(1000, "http://example.org/new", LARGE_PAYLOAD)]
    )
    deduped_df = warc.deduplicate(
        warc.read_archives(spark, str(archives)).unionByName(new_crawl_df)
    )
    target_counts = (
        deduped_df.where("record_type = 'revisit'")
        .groupBy("refers_to.target_uri")
        .count()
    )
    assert to_sorted_rows(target_counts) == [
        ("http://example.org/new", 301),
        ("http://example.org/twice", 1),
    ]


@pytest.mark.parametrize(
    "pages", [[], [(1, "http://example.org/", "long " * 3_500_000)]]
)
def test_round_trips_empty_input_and_very_large_page(spark, tmp_path, pages):
    warc.write_archives(
        warc.deduplicate(make_response_records(spark, pages)), f"{tmp_path}/out"
    )
    records_df = warc.read_archives(spark, f"{tmp_path}/out")
    expected_digests = [
        (hashlib.sha1(html.encode()).hexdigest(),) for *_, html in pages
    ]
    assert to_sorted_rows(records_df.select("payload_digest")) == expected_digests


def test_reads_third_party_archives_and_reports_truncated_files(spark, tmp_path):
    def make_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    digest = hashlib.sha1(b"body")
    base32_header = (
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}\r\n"
    )
    content = make_record("warcinfo", b"x") + make_record("revisit", b"", base32_header)
    content += make_record("response", b"body")
    (tmp_path / "plain.warc").write_bytes(content)
    records_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_type", "payload_digest"
    )
    assert to_sorted_rows(records_df) == [
        ("response", digest.hexdigest()),
        ("revisit", digest.hexdigest()),
    ]

    (tmp_path / "cut.warc").write_bytes(content[:-6])
    with pytest.raises(PythonException, match="cut.warc is not a whole archive"):
        warc.read_archives(spark, str(tmp_path)).collect()
