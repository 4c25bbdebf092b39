"""Read and write WARC archives as a table of chunks, so no record has to fit in memory.

A record consists of the rows that share a ``record_id``, numbered from 0 by ``chunk_no``. Each row
repeats the record's header fields and stores part of its payload in ``data``. The writer and reader
both stream these rows, computing the payload's SHA-1 incrementally to verify it against the header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.llm import task_files
from lumenfold.llm.batches import Columns, map_batches
from lumenfold.llm.scratch import ScratchSpace
from lumenfold.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from lumenfold.runtime import materialize, get_max_tasks
from lumenfold.sources import storage

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
GZIP_MAGIC = b"\x1f\x8b"

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28
BATCH_BYTES = 2**22
BATCH_ROWS = 4096
MAX_HEADER_BYTES = 2**24

CHUNK_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to string, "
    "payload_digest string, payload_bytes long, chunk_no long, data binary, "
    "running_digest string, is_last boolean"
)


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to base32. Every ten hex digits map to eight base32 digits."""
    parts = (
        F.lpad(F.conv(sha1_hex.substr(i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*parts), digits, string.ascii_uppercase + "234567")


def _record_id(sha1_col: str, page_id_col: str, copy: Column) -> Column:
    md5_hex = F.md5(F.concat_ws(":", sha1_col, copy, page_id_col))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _header_columns(copy: Column, refers_to: Column) -> list[Column | str]:
    """Build the header columns of a page's record. A non-null ``refers_to`` makes it a revisit."""
    is_response = refers_to.isNull()
    return [
        _record_id("sha1", "page_id", copy).alias("record_id"),
        F.when(is_response, RESPONSE).otherwise(REVISIT).alias("record_type"),
        "page_id",
        "url",
        refers_to.cast("string").alias("refers_to"),
        _hex_to_base32(F.col("sha1")).alias("payload_digest"),
        F.when(is_response, F.col("size"))
        .otherwise(0)
        .cast("long")
        .alias("payload_bytes"),
    ]


def _find_duplicate_payload_records(
    digests_df: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return the ``key`` and header columns of each page whose payload occurs more than once."""
    with ScratchSpace(digests_df.sparkSession, "warc-roles") as scratch:
        digests_df = scratch.table(digests_df)
        duplicates_df = scratch.table(
            digests_df.groupBy("sha1")
            .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_copies"))
            .where("n_copies > 1")
        )
        copy_number = F.row_number().over(Window.partitionBy("key").orderBy("url"))
        is_duplicate = F.expr("copy > 1 OR NOT page_id <=> response_id")
        is_revisit = is_duplicate & (F.col("size") >= min_revisit_bytes)
        refers_to = F.when(is_revisit, _record_id("sha1", "response_id", F.lit(1)))
        ranked_df = digests_df.join(duplicates_df, "sha1").withColumn(
            "copy", copy_number
        )
        return scratch.result(
            ranked_df.select("key", *_header_columns(F.col("copy"), refers_to))
        )


def _flag_matching_chunks(chunks_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add ``listed``: true if the chunk's key is in ``records_df``, otherwise null.

    Chunks stay in order. This uses an outer join because Spark would push a semi- or anti-join
    down below the chunking step.
    """
    keys_df = records_df.select("key", F.lit(True).alias("listed")).distinct()
    if (broadcast_df := broadcast_if_small(keys_df, MAX_BROADCAST_ROWS)) is not None:
        return chunks_df.join(broadcast_df, "key", "left")
    joined_df = chunks_df.repartition("key").join(keys_df.hint("merge"), "key", "left")
    return joined_df.sortWithinPartitions("key", "chunk_no")


def pages_to_chunks(
    pages_df: DataFrame,
    page_id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page into one chunked WARC record, ready for :func:`write_archives`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response, and the others become revisits, each a single empty chunk that
    ``refers_to`` that record. Null ids sort lowest, and only one of any tied rows becomes the
    response. Null payloads are treated as empty. Other columns are ignored, and empty input
    produces no chunks.

    Record types are assigned from the digests alone and payloads are chunked where they are read,
    so a whole payload is never shuffled. As long as the keys of pages with duplicate payloads are
    small enough to broadcast, only the response chunks of those pages are shuffled.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    df = pages_df.select(F.col(page_id_col).cast("long"), url_col, payload).toDF(
        "page_id", "url", "payload"
    )
    df = df.withColumns(
        {"sha1": F.sha1("payload"), "size": F.length("payload").cast("long")}
    )
    # Include the page id in the join key so that a common payload does not cause skew.
    df = df.withColumn("key", F.concat_ws(":", "sha1", "page_id"))
    duplicates_df = _find_duplicate_payload_records(
        df.drop("payload"), min_revisit_bytes
    )
    responses_df, revisits_df = (
        duplicates_df.where(F.col("record_type") == t) for t in (RESPONSE, REVISIT)
    )

    chunk_no = F.expr(f"explode(sequence(0, greatest(0, size - 1) DIV {chunk_bytes}))")
    data = F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")
    chunks_df = (
        df.withColumn("chunk_no", chunk_no).withColumn("data", data).drop("payload")
    )
    unique_chunks_df = (
        _flag_matching_chunks(chunks_df, duplicates_df)
        .where("listed IS NULL")
        .select(*_header_columns(F.lit(1), F.lit(None)), "chunk_no", "data")
    )
    response_chunks_df = (
        _flag_matching_chunks(chunks_df, responses_df)
        .where("listed")
        .select("key", "chunk_no", "data")
        .distinct()
        .join(responses_df, "key")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    revisit_chunks_df = revisits_df.withColumns(
        {"chunk_no": F.lit(0), "data": F.lit(b"")}
    )
    return unique_chunks_df.unionByName(
        response_chunks_df.unionByName(revisit_chunks_df).drop("key")
    )


def _base32_digest(sha1: Any) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _serialize_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _serialize_record_headers(record: dict[str, Any], date: str) -> bytes:
    """Serialize the WARC and HTTP headers that precede the payload."""
    is_revisit = record["record_type"] == REVISIT
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": None if is_revisit else record["payload_bytes"],
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-Id": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + record["payload_bytes"],
    }
    return _serialize_header("WARC/1.1", warc_fields) + http_header


def _write_record(file: BinaryIO, chunks: Iterator[dict[str, Any]], date: str) -> None:
    record = next(chunks)
    sha1 = hashlib.sha1()
    n_bytes = 0
    with gzip.GzipFile(fileobj=file, mode="wb", compresslevel=5, mtime=0) as member:
        member.write(_serialize_record_headers(record, date))
        for chunk_no, chunk in enumerate(itertools.chain([record], chunks)):
            if chunk["chunk_no"] != chunk_no:
                raise ValueError(
                    f"The chunks of {record['record_id']} are not in order."
                )
            n_bytes += member.write(chunk["data"])
            sha1.update(chunk["data"])
        member.write(b"\r\n\r\n")
    if n_bytes != record["payload_bytes"]:
        raise ValueError(f"The chunks of {record['record_id']} are incomplete.")
    _check_digest(
        record["record_id"], record["record_type"], record["payload_digest"], sha1
    )


def _check_digest(
    record_id: str, record_type: str, expected_digest: str | None, sha1: Any
) -> None:
    if record_type != REVISIT and expected_digest not in (None, _base32_digest(sha1)):
        raise ValueError(
            f"The payload of {record_id} does not have its declared digest."
        )


def write_archives(
    chunks_df: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Stream chunks to ``.warc.gz`` files in a new ``output_dir`` and return each file's ``path``.

    A record's chunks must be consecutive within one partition, as produced by
    :func:`pages_to_chunks` and :func:`read_archives`. Each record is a separate gzip member, and
    the writer rolls over to a new file after the record that reaches ``archive_bytes``. Files are
    renamed to their final path only once complete, so a retried task overwrites its own output.
    Whitespace and other URL characters that are invalid in a header are percent-encoded; a null or
    empty URL becomes ``about:blank``.
    """
    spark = chunks_df.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already.")
    output_uri = task_files.resolve_task_uri(spark, output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = task_files.locate(output_uri)
        fs.create_dir(root)
        slices = (
            batch[i : i + 64] for batch in batches for i in range(0, batch.num_rows, 64)
        )
        rows = itertools.chain.from_iterable(part.to_pylist() for part in slices)
        records = (
            record for _, record in itertools.groupby(rows, itemgetter("record_id"))
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            )
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as file:
                for record in itertools.chain([first_record], records):
                    _write_record(file, record, timestamp)
                    if file.tell() >= archive_bytes:
                        break
            fs.move(temp_path, f"{root}/{filename}")
            yield [[f"{output_uri}/{filename}"]]

    return materialize(map_batches(chunks_df, write_partition, "path string"))


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return the fields by lowercase name and the bytes read."""
    fields, name, n_bytes = {}, "", 0
    while line := stream.readline(max_bytes - n_bytes):
        n_bytes += len(line)
        text = line.decode(errors="replace")
        if text in ("\r\n", "\n"):
            return fields, n_bytes
        if text[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    raise ValueError("A header is cut off or too long.")


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    fields, _ = _read_header_fields(stream, MAX_HEADER_BYTES)
    record_id = fields["warc-record-id"]
    record_type = fields["warc-type"]
    if (size := int(fields["content-length"])) < 0:
        raise ValueError(f"The length of {record_id} is negative.")
    if size and fields.get("content-type", "").startswith("application/http"):
        size -= _read_header_fields(stream, min(size, MAX_HEADER_BYTES))[1]
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    expected_digest = digest if algorithm == "SHA1" and len(digest) == 32 else None
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    url = fields.get("warc-target-uri")
    refers_to = fields.get("warc-refers-to")
    header = (record_id, record_type, page_id, url, refers_to, expected_digest, size)
    sha1 = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        read_size = min(chunk_bytes, size - offset)
        if len(data := stream.read(read_size)) != read_size:
            raise ValueError(f"The payload of {record_id} is cut off.")
        sha1.update(data)
        yield *header, chunk_no, data, _base32_digest(sha1), offset + read_size == size
    _check_digest(record_id, record_type, expected_digest, sha1)


def _read_archive(path: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, fs_path = task_files.locate(path)
    with io.BufferedReader(fs.open_input_stream(fs_path, None), BATCH_BYTES) as file:
        is_compressed = file.peek().startswith(GZIP_MAGIC)
        stream = gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
        try:
            while line := stream.readline(64):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("A record does not start with a WARC version.")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _batch_chunks(chunks: Iterable[tuple]) -> Iterator[Columns]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        *_, data, _, _ = chunk
        buffer.append(chunk)
        n_bytes += len(data)
        if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield list(map(list, zip(*buffer)))
            buffer, n_bytes = [], 0
    if buffer:
        yield list(map(list, zip(*buffer)))


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the gzipped or uncompressed WARC files at the URIs in the ``path`` column as chunks.

    ``running_digest`` is the base32 SHA-1 of the payload up to the end of the chunk, so it covers
    the whole payload when ``is_last`` is true. An empty payload produces one empty chunk. A corrupt
    file or a payload that does not match its declared digest fails the job with an error that
    identifies it. Null paths are skipped.
    """
    paths_df = archives_df.select("path").dropna()
    n_tasks = max(1, min(paths_df.count(), get_max_tasks(archives_df.sparkSession)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _batch_chunks(_read_archive(path, chunk_bytes))

    return map_batches(
        paths_df.repartitionByRange(n_tasks, "path"), read_partition, CHUNK_SCHEMA
    )


def build_record_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and digest of its full payload.

    A revisit takes both values from the referenced record, and ``refers_to`` is set to that
    record's page id. All three are null if the referenced record is not in ``chunks_df``.
    """
    records_df = materialize(chunks_df.where("is_last").drop("data"))
    responses_df = records_df.where(F.col("record_type") != REVISIT)
    payload_cols = ["payload_bytes", F.col("running_digest").alias("payload_digest")]
    targets_df = responses_df.select(
        F.col("record_id").alias("target"), "page_id", *payload_cols
    )
    revisits_df = (
        records_df.where(F.col("record_type") == REVISIT)
        .select("page_id", "record_type", "url", F.col("refers_to").alias("target"))
        .join(targets_df.withColumnRenamed("page_id", "refers_to"), "target", "left")
    )
    null_refers_to = F.lit(None).cast("long").alias("refers_to")
    response_index_df = responses_df.select(
        "page_id", *payload_cols, "record_type", null_refers_to, "url"
    )
    return response_index_df.unionByName(revisits_df.drop("target"))
