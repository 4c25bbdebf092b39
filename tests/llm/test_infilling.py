"""Regex-reference and round-trip tests for fill-in-the-middle (FIM). All texts are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenfold.llm import queries, swar
from lumenfold.llm.batches import TextBuffer
from lumenfold.llm.infilling import (
    Sentinels,
    compute_cut_points,
    fill_in_the_middle,
    restore_text,
)
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    generate_text,
    read_document_texts,
)

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "character": r"(?s).",
}
# Whitespace, adjacent ASCII codes, and characters whose bytes have the same low seven bits.
EDGE_CASE_CHARS = " \t\n\v\f\r\x08\x0e\x1f!a\x00\x7f\x85\xa0àÉč世😀"
TEXTS_WITH_DRAWS = st.tuples(
    st.text(EDGE_CASE_CHARS, max_size=30), st.integers(0, 99), st.integers(0, 99)
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_split(text, draws, unit):
    units = re.findall(UNIT_PATTERNS[unit], text)
    low, high = sorted(draw % (len(units) + 1) for draw in draws)
    return len(units), *map("".join, (units[:low], units[low:high], units[high:]))


def reference_fim_transform(
    doc_id,
    text,
    unit="word",
    fim_percent=50,
    spm_percent=80,
    seed=42,
    sentinels=("<P>", "<S>", "<M>"),
):
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    n_units, prefix, middle, suffix = reference_split(text or "", draws[:2], unit)
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= fim_percent
    ):
        return n_units, "plain", None, None, text or ""
    prefix_segment = sentinels[0] + prefix
    suffix_segment = sentinels[1] + suffix
    middle_segment = sentinels[2] + middle
    if draws[3] % 100 < spm_percent:
        return (
            n_units,
            "spm",
            len(prefix),
            len(middle),
            suffix_segment + prefix_segment + middle_segment,
        )
    return (
        n_units,
        "psm",
        len(prefix),
        len(middle),
        prefix_segment + suffix_segment + middle_segment,
    )


def test_swar_masks_are_correct_for_every_byte_value_and_offset():
    data = np.random.default_rng(0).integers(256, size=50_000, dtype=np.uint8)
    words = swar.bytes_to_words(data)
    for mask, expected in (
        (swar.mark_whitespace(words), np.isin(data, list(b" \t\n\v\f\r"))),
        (swar.mark_character_starts(words), data >> 6 != 2),
    ):
        index = swar.RankSelectIndex(mask)
        positions = np.flatnonzero(expected)
        assert list(index.select(np.arange(len(positions)))) == list(positions)
        assert list(index.rank(np.arange(len(data) + 1))) == [0, *expected.cumsum()]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS_WITH_DRAWS, min_size=1), st.sampled_from(list(UNIT_PATTERNS)))
def test_cut_points_match_regex_reference(rows, unit):
    texts, *draws = zip(*rows)
    actual = compute_cut_points(TextBuffer.of(pa.array(texts)), np.array(draws), unit)
    for (text, *row_draws), cut_points in zip(rows, actual.T.tolist()):
        n_units, prefix, middle, _ = reference_split(text, row_draws, unit)
        assert cut_points == [
            n_units,
            len(prefix.encode()),
            len(middle.encode()),
            len(prefix),
            len(middle),
        ]


def test_infilling_job_matches_reference(spark, medium_dir, odd_corpus):
    for data_dir in (medium_dir, odd_corpus):
        expected = []
        for doc_id, text in read_document_texts(data_dir):
            *metadata, output = reference_fim_transform(doc_id, text or "")
            expected.append((doc_id, *metadata, sha256(output), sha256(text or "")))
        assert_rows_equal(queries.infilled_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    "unit, marks",
    [("word", ("<P>", "<S>", "<M>")), ("character", ("<|pre|>", "«s»", "[m]"))],
)
def test_edge_case_and_long_texts_round_trip(spark, unit, marks):
    sentinel_like_texts = [
        "<",
        "<P",
        "S>",
        "< M >",
        "a <S b> <",
        "|>«",
        *(f"x {m} y" for m in marks),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sentinel_like_texts,
        EDGE_CASE_CHARS,
        "tail  \n",
    ] * 6 + [generate_text(300_000, 1), " " * 10**6]
    rows = [
        *enumerate(texts),
        (None, "no id at all"),
        (4, texts[4]),
        (-(2**63), "the least id"),
    ]
    docs = create_documents_df(spark, rows).withColumn("row.form", F.lit(7))
    sentinels = Sentinels(*marks)
    conflicting_df = docs.withColumn("form", F.lit(1))
    actual = fill_in_the_middle(conflicting_df, 100, 50, unit, sentinels, seed=3)
    assert_rows_equal(
        actual.withColumn("again", restore_text("output", "form", sentinels)),
        [
            (
                i,
                7,
                *reference_fim_transform(i, text, unit, 100, 50, 3, marks),
                text or "",
            )
            for i, text in rows
        ],
    )


def test_plan_has_no_shuffle_and_one_map_in_arrow(spark, sample_dir):
    plan = get_physical_plan(
        fill_in_the_middle(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


@pytest.mark.parametrize("marks", ["a,a,b", "<a,a>,m", "##,s,m", ",s,m"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))
