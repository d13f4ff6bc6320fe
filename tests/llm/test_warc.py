import gzip
import io
import random

import pytest

from orderloom.llm.queries import archived_pages
from orderloom.llm.statements import ARCHIVED_PAGES_SQL
from orderloom.llm.warc import read_warc, write_warc
from orderloom.llm.warc_records import (
    CorruptArchiveError,
    compress_record,
    format_message,
    iter_records_in_range,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.builders import create_df, generate_text

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-03-01T00:00:00Z",
}


def read_record_blocks(archive: bytes, split_bytes: int) -> list[bytes]:
    stream, size = io.BytesIO(archive), len(archive)
    return [
        record.block
        for start in range(0, size, split_bytes)
        for record in iter_records_in_range(
            stream, start, min(start + split_bytes, size), size
        )
    ]


def test_archived_pages_matches_sql(spark, corpus):
    assert_matches_sql(archived_pages(spark, corpus), ARCHIVED_PAGES_SQL, corpus)


def test_single_archive_is_read_across_multiple_partitions(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n} é", generate_text(n, 50)) for n in range(10, 40)
    ]
    crawl_dir = tmp_path / "a crawl"
    pages_df = create_df(
        spark, "page_id long, url string, html string", pages
    ).coalesce(1)
    write_warc(pages_df, str(crawl_dir))

    (archive,) = crawl_dir.iterdir()
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == len(pages)
    records_df = read_warc(spark, str(crawl_dir), split_bytes=2000)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 3
    expected = [
        (f"http://example.org/{n}%20%C3%A9", html.encode()) for n, _, html in pages
    ]
    assert collect_sorted_rows(records_df, "url", "payload") == expected
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(crawl_dir))


@pytest.mark.parametrize("split", [1, 2, 97, 8192, 10**6])
def test_archive_nested_in_payload_is_not_parsed_as_records(split):
    inner = compress_record(FIELDS, b"inner") * 3 + b"\x1f\x8b\x08"
    message = format_message("WARC/1.0", FIELDS | {"Content-Length": len(inner)}, inner)
    random_bytes = random.Random(0).randbytes(9000)
    outer = gzip.compress(message + b"\r\n\r\n", compresslevel=0)
    archive = (
        compress_record(FIELDS, b"")
        + outer
        + compress_record(FIELDS, random_bytes)
        + outer
    )
    assert read_record_blocks(archive, split) == [b"", inner, random_bytes, inner]


@pytest.mark.parametrize("split", [1, 50, 300, 10**6])
@pytest.mark.parametrize("place", [0, 2, 4])
def test_corrupt_archive_raises_for_any_split_size(split, place):
    members = [compress_record(FIELDS, bytes([n]) * 40) for n in range(5)]
    # Simulate corruption by truncating one gzip member.
    members[place] = members[place][:-9]
    with pytest.raises(CorruptArchiveError):
        read_record_blocks(b"".join(members), split)
