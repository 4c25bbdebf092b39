"""Test token counting, splitting and sequence packing against the tokenizers library."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumenfold.llm import packing, queries, token_counts, transducer
from lumenfold.llm.batches import TextBuffer
from lumenfold.llm.tokenization import build_encoder, tokenize_into_pieces
from tests.helpers import to_sorted_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    generate_text,
    read_document_texts,
)

FRAGMENTS = [
    *"' s t re l v e d ing the aaaa 1 ² ! ... İ ß Σ é 中 😀".split(),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "e\u0301", "\u0338"),
    *" \n\x00\x1c\x85\xa0\u2003\u200b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[1, 5, 256])
def machine(tokenizer_file, request):
    return token_counts.CompiledTokenizer(
        Path(tokenizer_file).read_text(), width=request.param
    )


def assert_same_tokens(tokenizer, encode, texts):
    buffer = TextBuffer.of(pa.array(texts))
    expected = list(map(encode, texts))
    assert tokenizer.count(buffer).tolist() == list(map(len, expected))
    counts, ids = tokenizer.encode(buffer)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(deadline=None, max_examples=60)
@given(texts=TEXTS)
def test_tokens_are_independent_of_chunk_boundaries(machine, encode, texts):
    assert_same_tokens(machine, encode, texts)


def test_state_is_preserved_across_long_words_scans_and_resets(
    tokenizer_file, encode, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 50)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    tokenizer = token_counts.CompiledTokenizer(Path(tokenizer_file).read_text())
    texts = [
        "x" + "a" * 30_000,
        "-" * 9_001,
        "ha" * 7_777,
        generate_text(5_000, 0).replace(" ", ""),
    ]
    assert_same_tokens(tokenizer, encode, texts)


def test_token_counts_for_sample_and_edge_case_documents(
    spark, sample_dir, odd_corpus, encode
):
    for data_dir in (sample_dir, odd_corpus):
        sizes = [
            (i, len((t or "").encode()), len(encode(t)))
            for i, t in read_document_texts(data_dir)
        ]
        expected = [(*row, row[2] > 2048) for row in sizes]
        assert_rows_equal(queries.document_tokens(spark, data_dir), expected)


def test_byte_level_bpe_encodes_but_cannot_be_compiled(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    _, ids = build_encoder(Path(path).read_text())(
        TextBuffer.of(pa.array(["Two  words", None]))
    )
    assert ids.tolist() == Tokenizer.from_file(path).encode("Two  words").ids
    with pytest.raises(ValueError, match="word ends"):
        token_counts.count_tokens(create_documents_df(spark, []), path)


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            index for index, load in enumerate(loads) if load + sizes[item] <= 20
        )
        expected[item] = first_bin, loads[first_bin]
        loads[first_bin] += sizes[item]
    assert dict(enumerate(zip(*packing.first_fit_decreasing(sizes, 20)))) == expected


def test_packing_round_trips_documents_regardless_of_partitioning(
    spark, tokenizer_file, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n) for n in (*range(60), 20_000)),
    ]

    def pack_documents(n_partitions):
        docs = create_documents_df(spark, enumerate(texts), n_partitions)
        return packing.pack_pieces(
            tokenize_into_pieces(docs, tokenizer_file, 64, 1), 64, n_groups=3
        )

    assert_rows_equal(pack_documents(1), pack_documents(4).collect())
    pieces = []
    for sequence in packing.assemble_sequences(
        pack_documents(2), 64, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        pieces += [
            (p.doc_id, p.start, ids[p.offset :][: p.length]) for p in sequence.pieces
        ]
    restored = [[] for _ in texts]
    for doc_id, start, ids in sorted(pieces):
        assert start == len(restored[doc_id])
        restored[doc_id] += ids
    assert restored == [[*encode(text), 1] for text in texts]


def test_duplicate_pieces_pack_evenly_across_groups_regardless_of_row_width(spark):
    pieces = spark.range(30_000).selectExpr("if(id % 2 = 0, 1500, 548) AS length")
    wide_pieces = pieces.selectExpr("*", "binary(repeat('abcd', length)) AS ids")
    for df, n_groups in ((pieces, 1), (wide_pieces, 1), (wide_pieces, 8)):
        groups = packing.pack_pieces(df, 2048, n_groups).groupBy(
            F.expr("sequence_id >> 32")
        )
        expected = [
            (group, 30_000 / n_groups, 15_000 / n_groups) for group in range(n_groups)
        ]
        assert_rows_equal(
            groups.agg(F.count("*"), F.count_distinct("sequence_id")), expected
        )


def test_sample_and_edge_case_documents_pack_within_padding_limit(
    spark, medium_dir, odd_corpus, encode
):
    for data_dir, max_padding_ratio in ((medium_dir, 0.01), (odd_corpus, 0.1)):
        actual = queries.packed_pieces(spark, data_dir)
        expected = []
        for doc_id, text in read_document_texts(data_dir):
            ids = np.array([*encode(text), 1], "<u4")
            parts = (
                (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
            )
            expected += [
                (doc_id, start, len(part), zlib.crc32(part), len(ids))
                for start, part in parts
            ]
        assert_rows_equal(actual.drop("sequence_id", "offset"), expected)
        pieces = to_sorted_pandas(actual, "sequence_id", "offset")
        ends = pieces.groupby("sequence_id").length.cumsum()
        assert list(pieces.offset + pieces.length) == list(ends) and ends.max() <= 2048
        assert (
            1 - pieces.length.sum() / (2048 * pieces.sequence_id.nunique())
            < max_padding_ratio
        )
