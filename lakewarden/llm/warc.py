"""Read and write WARC archives as a table of chunks.

A record spans one or more rows, keyed by ``record_id`` and ``chunk_number``. Each row has the
header fields, the record's ``payload_bytes``, a bounded slice of its ``payload``, and ``is_last``.
Rows read from an archive also have ``running_digest``, the base32 SHA-1 of the payload so far.
Readers and writers buffer only a few chunks at a time, so a record may exceed executor memory.

Tasks open archives through Arrow's file systems: local or mounted, HDFS, S3, GCS and Azure.
"""

import gzip
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.batches import Batches, map_batches, slice_batches
from lakewarden.llm.tables import store
from lakewarden.llm.warc_format import HEADER_FIELDS, RecordWriter, read_records
from lakewarden.operators.joins import broadcast_if_small, join_skewed
from lakewarden.session import get_shuffle_partitions
from lakewarden.sources import files

CHUNK_BYTES = 2**16
MAX_ARCHIVE_BYTES = 2**30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_NAME = "manifest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_BATCH_BYTES, _BATCH_ROWS = 2**22, 4096
_CHUNK_SCHEMA = ", ".join(f"{column} string" for column in ("path", *HEADER_FIELDS)) + (
    ", payload_bytes long, chunk_number long, is_last boolean, http_header binary, payload binary"
    ", running_digest string"
)


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``pages`` (page_id, url, html) to the ordered chunks of one record.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a ``response``, and
    the rest become ``revisit`` records that reference it and store no payload. A page with a null
    ID is always a response. Duplicate rows are written again with the same record ID, and a null
    URL is written as ``about:blank``.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    record_key = concat_ws(" ", "page_id", "url", xxhash64(payload))
    record_id = _record_id(record_key).alias("record_id")
    payloads = pages.select("page_id", "url", payload.alias("payload"), record_id)
    revisits = store(_find_revisits(payloads, min_revisit_bytes), "revisits")
    payloads = payloads.join(broadcast_if_small(revisits), "record_id", "left")

    is_revisit = col("refers_to_id").isNotNull()
    size = octet_length("payload")
    records = payloads.select(
        "record_id",
        "refers_to_id",
        col("page_id").cast("string"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        concat(lit("sha1:"), _hex_to_base32(sha1("payload"))).alias("declared_digest"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        lit("application/http;msgtype=response").alias("content_type"),
        format_string(_HTTP_HEADER, size).cast("binary").alias("http_header"),
        when(is_revisit, 0).otherwise(size).cast("long").alias("payload_bytes"),
        col("payload").alias("whole"),
    )
    stored_bytes = col("payload_bytes").cast("int")
    offsets = sequence(lit(1), greatest(stored_bytes, lit(1)), lit(chunk_bytes))
    chunk_length = least(stored_bytes, lit(chunk_bytes))

    def split_payload(full_payload: Column) -> Column:
        return transform(
            offsets, lambda offset: substring(full_payload, offset, chunk_length)
        )

    # The single-element array binds the payload to a lambda variable, avoiding a copy per chunk.
    parts = transform(array("whole"), split_payload)[0]
    chunks = records.select(
        "*", posexplode(parts).alias("chunk_number", "payload")
    ).drop("whole")
    return chunks.withColumn(
        "is_last", (col("chunk_number") + 1.0) * chunk_bytes >= stored_bytes
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files to a new folder and return the manifest.

    Set ``in_order`` to skip sorting already ordered chunks, such as those from ``pages_to_chunks``
    or ``read_chunks``. The manifest (path, records, bytes) is committed with the job. Each task
    attempt writes its own files, so orphaned files from a lost executor are never listed.
    """
    spark = chunks.sparkSession
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_number"
        )
    content_cols = "payload_bytes", "chunk_number", "is_last", "http_header", "payload"
    projected = chunks.select(*HEADER_FIELDS, *content_cols)
    write_partition = partial(
        _write_files, quote(files.qualify_path(spark, folder), "/:@"), max_archive_bytes
    )
    manifest = map_batches(
        projected, write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST_NAME}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` from the folder's manifest, falling back to a file listing."""
    if files.exists(spark, f"{folder}/{_MANIFEST_NAME}"):
        return spark.read.parquet(f"{folder}/{_MANIFEST_NAME}")
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("path"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archives listed in the ``path`` column into a chunk table.

    Every record produces at least one row. A corrupt archive fails the job rather than being
    silently truncated.
    """
    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    return map_batches(paths, partial(_read_files, schema, chunk_bytes), _CHUNK_SCHEMA)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, resolving each revisit to its response.

    Returns ``page_id``; ``payload_bytes`` and ``payload_digest`` of the full payload, as found in
    the archives; ``record_type``; ``refers_to`` (the response's page ID); ``record_id``; and
    ``intact`` (whether the computed digest matches the declared one). If a revisit's response is
    missing, the columns derived from the response are null.
    """
    page_id = col("page_id").try_cast("long").alias("page_id")
    records = chunks.where("is_last").select(
        "record_id",
        "record_type",
        "refers_to_id",
        "declared_digest",
        struct(page_id, "payload_bytes", "running_digest").alias("own"),
    )
    records = store(records, "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    revisit_counts = store(revisits.groupBy("refers_to_id").count(), "warc-revisited")
    responses = non_revisits.select("record_id", "own").toDF("refers_to_id", "source")
    responses = responses.join(
        broadcast_if_small(revisit_counts), "refers_to_id", "left_semi"
    )
    sources = responses.groupBy("refers_to_id").agg(F.min("source").alias("source"))
    sources = store(sources, "warc-sources")
    resolved = join_skewed(
        revisits, sources, "refers_to_id", "record_id", revisit_counts, "left"
    )
    digest = col("source.running_digest")
    return resolved.unionByName(non_revisits.withColumn("source", col("own"))).select(
        "own.page_id",
        "source.payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        when(is_revisit, col("source.page_id")).alias("refers_to"),
        "record_id",
        (upper("declared_digest") == concat(lit("SHA1:"), digest)).alias("intact"),
    )


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``record_id`` of each revisit to its ``refers_to_id``, shuffling digests only."""
    eligible = df.where(
        col("page_id").isNotNull() & (octet_length("payload") >= min_bytes)
    )
    # Compare payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    content_hash = unhex(sha2("payload", 256)).alias("content")
    digests = store(
        eligible.select("page_id", "record_id", content_hash), "payload-digests"
    )
    first_record = F.min(struct("page_id", "record_id")).alias("first")
    groups = digests.groupBy("content").agg(count("*").alias("size"), first_record)
    duplicate_groups = store(groups.where(col("size") > 1), "repeated-payloads")
    members = join_skewed(
        digests, duplicate_groups, "content", "page_id", duplicate_groups.drop("first")
    )
    revisits = members.where(col("page_id") > col("first.page_id"))
    return revisits.select(
        "record_id", col("first.record_id").alias("refers_to_id")
    ).distinct()


def _record_id(record_key: Column) -> Column:
    """Build a name-based UUID so that record IDs are stable across task retries."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(record_key), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex digest to base32, mapping every ten hex digits to eight base32 digits."""
    parts = regexp_extract_all(sha1_hex, lit(".{10}"), 0)
    digits = array_join(
        transform(parts, lambda part: lpad(conv(part, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, (string.digits + string.ascii_uppercase)[:32], _BASE32_ALPHABET
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_files(
    folder: str, max_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    file_system, location = _resolve_filesystem(folder)
    chunks = (
        chunk
        for batch in slice_batches(batches, "payload")
        for chunk in batch.to_pylist()
    )
    for first_chunk in chunks:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with file_system.open_output_stream(
            f"{location}/{filename}", None, _BATCH_BYTES
        ) as stream:
            writer = RecordWriter(stream)
            for chunk in chain([first_chunk], chunks):
                writer.write(chunk)
                record_count += chunk["is_last"]
                if chunk["is_last"] and stream.tell() >= max_bytes:
                    break
            writer.finish()
            size = stream.tell()
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "records": [record_count],
                "bytes": [size],
            }
        )


def _read_files(
    schema: pa.Schema, chunk_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = _resolve_filesystem(path)
        with io.BufferedReader(
            file_system.open_input_stream(location, None), _BATCH_BYTES
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
            )
            for chunk in read_records(stream, chunk_bytes):
                rows.append(chunk | {"path": path})
                buffered_bytes += sum(
                    len(chunk[name] or "") for name in ("payload", "url", "http_header")
                )
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
