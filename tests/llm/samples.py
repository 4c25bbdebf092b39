"""Sample data and helpers for the corpus operator tests. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from lumenfold.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "\x00",
    "Grüße, 世界 😀",
    "a" * 3000,
    "ab " * 1500,
]


def generate_text(n_words, seed):
    """Generate random, mostly unique words, some with non-ASCII letters."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijKLMé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text, n_replacements, seed):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark, rows, n_partitions=3):
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def read_document_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_rows_equal(actual_df, expected):
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(tuple, actual_df.collect())) == Counter(map(tuple, expected))
