"""Tests for WARC round trips and the WARC data source, using hand-built archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stagewise.llm import queries
from stagewise.llm.page_archive import archive_pages, read_page_records
from stagewise.llm.warc import WarcScan, read_warc
from stagewise.llm.warc_records import (
    RecordReader,
    compress_gzip_member,
    serialize_record,
)
from tests.support.compare import assert_same_rows

RANDOM_BYTES = random.Random(12).randbytes(200_000)
BLOCKS = [
    b"software: test",
    b"",
    RANDOM_BYTES,
    serialize_record([("WARC-Type", "nested")], b"inside") * 99,
    b"\r\n\r\nlast",
]
TYPES = ["warcinfo", "request", "resource", "resource", "metadata"]
URIS = [None, "http://a.example/1", "http://a.example/2", "http://b.example/é", None]
RECORDS = [
    serialize_record(
        [("WARC-Type", record_type), *[("WARC-Target-URI", uri)] * bool(uri)], block
    )
    for record_type, uri, block in zip(TYPES, URIS, BLOCKS, strict=True)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(
        compress_gzip_member(record, 1) for record in RECORDS
    ),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def test_archived_pages_matches_reference(spark, corpus_dir):
    first_id_by_payload, expected = {}, []
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_archives_are_standard_gzip_and_revisits_reference_original_response(
    spark, tmp_path
):
    html = ["<p>é</p>", "<p>é</p>", "<p>é</p>", "<p>é</p>", None]
    pages = spark.createDataFrame(
        pa.table(
            {"page_id": [2, 1, 1, None, None], "url": html, "html": html, "key": html}
        )
    )
    path = tmp_path / "crawl"
    assert archive_pages(pages, str(path)) == 5
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\n") == 5
        and content.count("\r\n\r\n<p>é</p>\r\n\r\n".encode()) == 2
    )

    records = read_warc(spark, str(path)).collect()
    assert {row.refers_to for row in records} - {None} == {
        row.record_id for row in records if row.payload
    }
    assert_same_rows(
        read_page_records(spark, str(path)).select(
            "page_id", "refers_to", "payload_bytes"
        ),
        [(1, None, 9), (1, None, 9), (2, 1, 9), (None, 1, 9), (None, None, 0)],
    )
    assert archive_pages(pages.limit(0), str(tmp_path / "none")) == 0
    assert read_page_records(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [{0, 1, 2, 3, 4}, {4}, {1, 3}, set()])
def test_blocks_can_be_read_selectively(layout, wanted):
    reader = RecordReader(io.BytesIO(LAYOUTS[layout]))
    actual = [
        (headers["warc-type"], n in wanted and reader.block())
        for n, (_, headers) in enumerate(reader)
    ]
    assert actual == [(TYPES[n], n in wanted and BLOCKS[n]) for n in range(5)]


@pytest.mark.parametrize(
    "layout", ["plain", "members with lengths", "ordinary members"]
)
def test_record_can_be_read_from_its_offset(layout):
    for offset, headers in list(RecordReader(io.BytesIO(LAYOUTS[layout]))):
        assert next(iter(RecordReader(io.BytesIO(LAYOUTS[layout][offset:])))) == (
            0,
            headers,
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_archive_raises(layout):
    with pytest.raises(ValueError, match="ends inside"):
        list(RecordReader(io.BytesIO(LAYOUTS[layout][:100_000])))


def test_parses_folded_and_repeated_headers():
    record = b"WARC/1.0\nx-NOTE: one\n  two\nX-Note:three\nContent-Length: 0\n\n\n\n"
    assert list(RecordReader(io.BytesIO(record))) == [
        (0, {"x-note": "one two, three", "content-length": "0"})
    ]


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    archive = LAYOUTS["members with lengths"]
    (tmp_path / "a.warc.gz").write_bytes(
        archive[:100_000] + bytes(50) + archive[100_050:]
    )
    filtered_df = read_warc(spark, str(tmp_path), where="record_type <> 'resource'")
    assert [row.payload for row in filtered_df.collect()] == [
        BLOCKS[0],
        BLOCKS[1],
        BLOCKS[4],
    ]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 5
    with pytest.raises(Exception, match="Cannot read the archive .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("predicate", "numbers"),
    [
        (
            "NOT target_uri LIKE '%/2' AND record_type IN ('resource', 'metadata', 'request')",
            [1, 3],
        ),
        ("target_uri IS NULL AND content_length > 10", [0]),
        (
            "target_uri LIKE 'http://a%' AND (length(payload) > 0 OR record_type = 'x')",
            [2],
        ),
    ],
)
def test_predicates_filter_records(spark, tmp_path, predicate, numbers):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    rows = read_warc(spark, str(tmp_path / "a.warc"), where=predicate).collect()
    assert [row.payload for row in rows] == [BLOCKS[index] for index in numbers]


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    records = read_warc(spark, str(tmp_path))
    union_df = records.filter("record_type = 'resource'").union(
        records.filter("record_type = 'request'")
    )
    assert (union_df.count(), records.count()) == (3, 5)


def test_small_files_share_a_partition(tmp_path):
    for name, size in {
        "big.warc": 500,
        "a.warc.gz": 60,
        "b.warc.gz": 40,
        "c.warc": 30,
        "_x.open": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcScan(
        {"path": tmp_path.as_uri(), "partition_bytes": "100"}, {}, pa.schema([])
    ).partitions()
    file_names = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in partitions
    ]
    assert file_names == [["big.warc"], ["a.warc.gz", "b.warc.gz"], ["c.warc"]]
