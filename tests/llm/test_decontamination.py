"""Tests for the FM-index and contamination detection against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm.batches import lengths_to_offsets
from lumenfold.llm.decontamination import find_contamination
from lumenfold.llm.fm_index import FmIndex
from lumenfold.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


@settings(deadline=None)
@given(
    text=st.lists(st.integers(1, 5), max_size=300),
    phrases=st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_locates_exact_occurrences(text, phrases):
    text, lengths = [*text, 1, 2, 3, 4, 5, *text], np.array(list(map(len, phrases)))
    index = FmIndex(np.array(text))
    match_ranges = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first, count in zip(phrases, *match_ranges):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


QUESTION = generate_text(30, 0)
QUESTION_WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, " ".join(QUESTION_WORDS[15:])),
    (11, "Grüße 世界"),
    (12, "AB"),
]
BENCHMARK_ITEMS += [(13, None), (14, "?!"), (None, generate_text(12, 1))]


@pytest.mark.parametrize(
    "items",
    [
        BENCHMARK_ITEMS,
        BENCHMARK_ITEMS + [(100 + i, generate_text(11, i)) for i in range(5000)],
        [],
    ],
    ids=["few_items", "several_blocks", "no_items"],
)
@pytest.mark.parametrize("max_broadcast", [2**20, -1], ids=["broadcast", "streamed"])
def test_contamination_matches_brute_force(spark, items, max_broadcast, monkeypatch):
    monkeypatch.setattr(
        "lumenfold.llm.decontamination.MAX_BROADCAST_BYTES", max_broadcast
    )
    monkeypatch.setattr("lumenfold.llm.decontamination.ITEM_BLOCK_BYTES", 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        QUESTION,
        "_-".join(QUESTION_WORDS).replace("a", "A"),
        generate_text(20, 1),
    ]
    texts += [
        " ".join(QUESTION_WORDS[:9]),
        " ".join(QUESTION_WORDS[9:18]),
        " ".join(QUESTION_WORDS[20:] + QUESTION_WORDS[:10]),
    ]
    texts += [
        replace_random_words(QUESTION, 1, 3),
        f"{generate_text(50_000, 4)} {QUESTION}. {generate_text(11, 4999)}",
    ]
    benchmark = create_small_df(spark, items, "item_id long, text string")
    actual = find_contamination(
        create_documents_df(spark, enumerate(texts), 1), benchmark
    ).collect()
    assert len(actual) == len(texts)
    for _, text, *contamination in actual:
        assert tuple(contamination) == brute_force.compute_contamination(
            text, items, 10
        )


@pytest.mark.parametrize("window", [1, 4, 5, 10])
def test_detects_single_window_match_at_any_seed_offset(spark, window):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(20)]
    excerpt_starts = [(text.split(), start) for n, text in items for start in range(n)]
    texts = [
        " ".join(words[start:][:size])
        for words, start in excerpt_starts
        for size in (window - 1, window)
    ]
    benchmark = create_small_df(spark, items, "item_id long, text string")
    actual = find_contamination(
        create_documents_df(spark, enumerate(texts), 7), benchmark, window
    ).collect()
    assert len(actual) == len(texts)
    for _, text, *contamination in actual:
        assert tuple(contamination) == brute_force.compute_contamination(
            text, items, window
        )


def test_shard_without_words_has_no_hits(spark):
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    actual = find_contamination(
        create_documents_df(spark, [(None, None)]), benchmark
    ).collect()
    assert actual == [(None, None, 0, 0, [], [])]
