"""Tests for WARC round trips and chunked reads with bounded memory. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from random import Random

import pytest

from lakewarden.llm import queries, warc
from lakewarden.llm.warc_format import RecordWriter, read_records
from tests.llm.corpora import read_input_rows, table, with_colliding_columns
from tests.support import at, collect_tuples


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def expected_records(rows, min_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (page_id, len(payload), digest(payload), *type_and_reference, True)
        )
    return records


def collect_records(resolved_df):
    return collect_tuples(resolved_df.drop("record_id"))


def make_resource_record(payload, name="a"):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{name}>\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


EDGE_CASE_PAGES = [
    (9, "http://a.test/é", "copy é"),
    (3, None, "copy é"),
    (3, None, "copy é"),
    (4, "http://a.test/\r\nWARC-Type: revisit", None),
    (5, "", ""),
    (6, "http://a.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "http://a.test/", "\U0001f600" * 500_000),
    *((page_id, "http://b.test/", "copy é") for page_id in range(10, 40)),
]


@pytest.mark.usefixtures("either_join")
def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(
        with_colliding_columns(pages(spark, EDGE_CASE_PAGES), "payload"), at(0)
    )
    archives_df = warc.write_archives(
        chunks_df, str(tmp_path / "with space"), in_order=True
    )
    resolved_df = warc.resolve_records(warc.read_chunks(archives_df))
    assert collect_records(resolved_df) == expected_records(EDGE_CASE_PAGES)


def test_small_payloads_and_null_page_ids_are_not_deduplicated(spark):
    rows = [
        (1, None, "ab"),
        (2, None, "ab"),
        (3, None, "abc"),
        (4, None, "abc"),
        (None, "", "abc"),
    ]
    chunks_df = warc.pages_to_chunks(pages(spark, rows), at(0), min_revisit_bytes=3)
    assert collect_tuples(
        chunks_df.filter("record_type = 'revisit'"), "page_id", "payload"
    ) == [("4", b"")]


def test_writes_shuffled_chunks_as_standard_records_with_file_rollover(spark, tmp_path):
    rows = [
        (page_id, "http://a.test/", f"<p>page {page_id}</p>") for page_id in range(1, 4)
    ]
    chunks_df = warc.pages_to_chunks(
        pages(spark, rows), at(0), chunk_bytes=4
    ).repartition(3)
    archives_df = warc.write_archives(chunks_df, str(tmp_path), max_archive_bytes=1)
    assert collect_tuples(archives_df, "records") == [(1,)] * 3
    for path in tmp_path.glob("*.warc.gz"):
        header, _, block = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2026-05-01T00:00:00Z" in header and block.endswith(
            b"</p>\r\n\r\n"
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

    # Simulate an orphan file from a lost executor. It is deliberately corrupt.
    (tmp_path / "orphan.warc.gz").write_bytes(b"cut off")
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert collect_records(warc.resolve_records(chunks_df)) == expected_records(rows)


def test_external_archives_are_chunked_with_running_digests_and_can_be_copied(
    spark, tmp_path
):
    payload = Random(1).randbytes(25)
    (tmp_path / "a b.warc").write_bytes(make_resource_record(payload))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(make_resource_record(b"", "b")))
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=10
    )
    columns = "record_id", "chunk_number", "is_last", "payload", "running_digest"
    expected = [
        ("<urn:a>", 0, False, payload[:10], digest(payload[:10])),
        ("<urn:a>", 1, False, payload[10:20], digest(payload[:20])),
        ("<urn:a>", 2, True, payload[20:], digest(payload)),
        ("<urn:b>", 0, True, b"", digest(b"")),
    ]
    assert collect_tuples(chunks_df, *columns) == expected
    copied_archives_df = warc.write_archives(
        chunks_df, str(tmp_path / "copy"), in_order=True
    )
    assert (
        collect_tuples(warc.read_chunks(copied_archives_df, chunk_bytes=10), *columns)
        == expected
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_resource_record(bytes(2**26)), 1))
    )
    tracemalloc.start()
    with (tmp_path / "copy.warc.gz").open("wb") as file:
        writer = RecordWriter(file)
        for chunk in read_records(stream, warc.CHUNK_BYTES):
            writer.write(chunk)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**21 and chunk["running_digest"] == digest(bytes(2**26))


@pytest.mark.parametrize(
    "damaged", [make_resource_record(b"payload")[:-8], b"no archive", b"WARC/1.1\r\n"]
)
def test_reader_raises_on_corrupt_archive(damaged):
    with pytest.raises(ValueError, match="cut off|expected a WARC|Content-Length"):
        list(read_records(io.BytesIO(damaged), 4))


def test_writer_raises_on_missing_chunk():
    first_chunk, _, last_chunk = read_records(
        io.BytesIO(make_resource_record(b"payload")), 3
    )
    writer = RecordWriter(io.BytesIO())
    writer.write(first_chunk)
    with pytest.raises(ValueError, match="out of order"):
        writer.write(last_chunk)
    with pytest.raises(ValueError, match="missing"):
        writer.finish()


def test_query_reads_back_every_page(spark, sample_dir):
    rows = read_input_rows(sample_dir, "pages", "page_id", "url", "html")
    assert collect_records(
        queries.archived_pages(spark, sample_dir)
    ) == expected_records(rows)
