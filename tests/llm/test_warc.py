"""Test WARC archive round trips using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
import itertools
import re
from http.client import parse_headers

import pytest
from pyspark.errors import PythonException

from lumenfold.llm import warc
from lumenfold.sources.tables import create_small_df
from tests.llm.brute_force import encode_utf8
from tests.llm.samples import assert_rows_equal, generate_text

LONG = generate_text(30_000, 0)
PAGES = [
    (1, "http://a.org/é b\r\nWARC-Type: x", LONG),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (3, "", None),
    (4, "http://a.org/4", "x" * 2000),
]


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_test_archives(spark, rows, output_dir, archive_bytes=2**20, **options):
    pages = create_small_df(spark, rows, "page_id long, url string, html string")
    chunks = warc.pages_to_chunks(pages, **options)
    return warc.write_archives(chunks, str(output_dir), archive_bytes=archive_bytes)


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    archives = write_test_archives(
        spark, PAGES, tmp_path / "first one", archive_bytes=1, chunk_bytes=777
    )
    assert archives.count() == len(PAGES)
    copies = warc.write_archives(
        warc.read_archives(archives, 5000), f"{tmp_path}/second"
    )
    chunks = (
        warc.read_archives(copies, chunk_bytes=1000)
        .sort("page_id", "chunk_no")
        .collect()
    )
    for page_id, _, html in PAGES:
        page_chunks, payload = [
            chunk for chunk in chunks if chunk.page_id == page_id
        ], encode_utf8(html)
        parts = [
            payload[offset : offset + 1000]
            for offset in range(0, len(payload) or 1, 1000)
        ]
        assert [(chunk.chunk_no, chunk.data) for chunk in page_chunks] == list(
            enumerate(parts)
        )
        assert [c.running_digest for c in page_chunks] == list(
            map(digest, itertools.accumulate(parts))
        )
        assert [chunk for chunk in page_chunks if chunk.is_last] == page_chunks[-1:]
    urls = {
        "http://a.org/%C3%A9%20b%0D%0AWARC-Type:%20x",
        "about:blank",
        "http://a.org/4",
    }
    assert {chunk.url for chunk in chunks} == urls
    with pytest.raises(FileExistsError):
        write_test_archives(spark, PAGES, tmp_path / "second")


def test_independent_parser_reads_same_payloads(spark, tmp_path):
    write_test_archives(spark, PAGES, tmp_path / "out", chunk_bytes=777)
    files, payloads = (tmp_path / "out").iterdir(), {}
    stream = io.BytesIO(b"".join(gzip.decompress(file.read_bytes()) for file in files))
    while version := stream.readline():
        header = parse_headers(stream)
        block = io.BytesIO(stream.read(int(header["Content-Length"])))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert block.readline() == b"HTTP/1.1 200 OK\r\n"
        length = int(parse_headers(block)["Content-Length"])
        payload = block.read()
        assert (length, header["WARC-Payload-Digest"]) == (
            len(payload),
            f"sha1:{digest(payload)}",
        )
        payloads[int(header["Page-Id"])] = payload
    assert payloads == {page_id: encode_utf8(html) for page_id, _, html in PAGES}


def test_duplicate_payload_is_stored_once_under_max_page_id(spark, tmp_path):
    rows = [(i, "http://a.org/", "common") for i in (*range(50), 49, None)]
    rows += [(60, None, "ab"), (61, None, "ab")]
    chunks = warc.read_archives(
        write_test_archives(spark, rows, tmp_path / "out", min_revisit_bytes=3)
    )
    expected = [(i, 6, digest(b"common"), "revisit", 49) for i in (*range(50), None)]
    expected += [(49, 6, digest(b"common"), "response", None)]
    expected += [(i, 2, digest(b"ab"), "response", None) for i in (60, 61)]
    assert_rows_equal(warc.build_record_index(chunks).drop("url"), expected)
    stored = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert stored.count(b"common") == 1 and stored.count(b"WARC/1.1\r\n") == len(rows)


@pytest.mark.parametrize("max_keys", [0, 1000], ids=["shuffled", "broadcast"])
def test_payloads_are_chunked_before_any_shuffle(
    spark, tmp_path, monkeypatch, capsys, max_keys
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", max_keys)
    short_html, unique_html = LONG[:300], LONG[::-1]
    rows = [(i, f"http://a.org/{n}", LONG) for n, i in enumerate((1, 2, 3, 3, None))]
    rows += [
        (4, None, short_html),
        (4, None, short_html),
        (5, None, short_html),
        (6, None, unique_html),
    ]
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    df.write.parquet(f"{tmp_path}/in")
    pages = spark.read.parquet(f"{tmp_path}/in")
    chunks = warc.pages_to_chunks(pages, min_revisit_bytes=1000, chunk_bytes=100)
    chunks.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        r"\b(payload|html)#", "".join(shuffle_inputs)
    )

    actual = warc.read_archives(warc.write_archives(chunks, f"{tmp_path}/out"))
    records = [(i, LONG, "revisit", 3) for i in (1, 2, 3, None)]
    responses = (
        (3, LONG),
        (4, short_html),
        (4, short_html),
        (5, short_html),
        (6, unique_html),
    )
    records += [(i, html, "response", None) for i, html in responses]
    expected = [
        (i, len(encode_utf8(html)), digest(encode_utf8(html)), *metadata)
        for i, html, *metadata in records
    ]
    assert_rows_equal(warc.build_record_index(actual).drop("url"), expected)
    assert actual.select("record_id").distinct().count() == len(rows)


@pytest.mark.parametrize(
    "name, store", [("other.warc.gz", gzip.compress), ("other.warc", bytes)]
)
def test_reads_records_from_third_party_writers(spark, tmp_path, name, store):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <id>\r\nContent-Length: 2\r\n"
    (tmp_path / name).write_bytes(store(header + b"\r\nhi\r\n\r\n"))
    paths = create_small_df(spark, [(f"{tmp_path}/{name}",), (None,)], "path string")
    actual = warc.read_archives(paths).select("record_id", "record_type", "data")
    assert_rows_equal(actual, [("<id>", "resource", b"hi")])


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda raw: raw.replace(b"xxxx", b"xxxy"), "digest"),
        (lambda raw: raw[:-99], "cut off"),
        (
            lambda raw: raw.replace(b"Content-Length: ", b"Content-Length: -"),
            "negative",
        ),
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, damage, complaint):
    archives = write_test_archives(spark, PAGES[3:], tmp_path / "out")
    (file,) = (tmp_path / "out").iterdir()
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(PythonException, match=f"is damaged.*{complaint}"):
        warc.read_archives(archives).collect()
