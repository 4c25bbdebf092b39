"""Language identification with a recurrent network that classifies every byte of a document."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.batches import (
    TextBuffer,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    with_text_columns,
)
from lumenfold.llm.gru import PAD, ByteGru
from lumenfold.sources import storage

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 128
WINDOWS_PER_STEP = 48
# Inference batch size in windows, chosen so that the hidden states fit in the CPU cache.
LANES = 512
SLICE_BYTES = 2**22
# Smallest lead bytes of two-, three- and four-byte UTF-8 characters. The lead byte also identifies
# the character's Unicode block, which serves as a proxy for its script.
UTF8_LEAD_BYTES = (0xC0, 0xE0, 0xF0)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(PAD)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language of each label, and the Unicode blocks no language uses."""

    languages: tuple[str, ...]
    network: ByteGru
    foreign_blocks: tuple[int, ...]

    def _symbols(self, texts: TextBuffer) -> np.ndarray:
        """Return the bytes with unused Unicode blocks masked, as their untrained weights add noise."""
        symbols = texts.data.astype(np.int16)
        starts = np.flatnonzero(texts.data >= UTF8_LEAD_BYTES[0])
        starts = starts[np.isin(symbols[starts], self.foreign_blocks)]
        lengths = 1 + np.searchsorted(UTF8_LEAD_BYTES, symbols[starts], "right")
        remaining_bytes = texts.offsets[texts.owners(starts) + 1] - starts
        symbols[concat_ranges(starts, np.minimum(lengths, remaining_bytes))] = PAD
        return symbols

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Return the mean per-byte probability for each text and language.

        Texts are processed in consecutive windows of the length used in training. Characters from
        unused Unicode blocks have probability 0 in every language.
        """
        symbols = self._symbols(texts)
        n_windows = -(-texts.lengths // WINDOW_BYTES)
        text_indices = lengths_to_run_ids(n_windows)
        starts = texts.offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), LANES):
            batch = slice(batch_start, batch_start + LANES)
            windows = _extract_windows(
                symbols, starts[batch], texts.offsets[text_indices[batch] + 1]
            )
            np.add.at(
                totals,
                text_indices[batch],
                self.network.probabilities(windows).sum(axis=0).T,
            )
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)

    def predict(self, texts: TextBuffer) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        strings = texts.to_arrow().view(pa.large_string())
        has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = self.probabilities(texts)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return np.where(
            has_letter, predictions, UNDETERMINED
        ).tolist(), has_letter * probabilities.max(1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        weights = [array.tolist() for array in self.network]
        payload = {
            "languages": self.languages,
            "weights": weights,
            "foreign": self.foreign_blocks,
        }
        storage.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        payload = storage.read_json(spark, path)
        weights = (np.array(values, np.float32) for values in payload["weights"])
        return cls(
            tuple(payload["languages"]), ByteGru(*weights), tuple(payload["foreign"])
        )


def _sample(
    labelled_df: DataFrame, max_documents: int, excerpt_bytes: int, seed: int
) -> pa.Table:
    """Return a roughly balanced, stratified sample of excerpts of distinct texts, sorted by language.

    A hash of the text selects both the texts and the excerpt offsets, so the result is independent
    of partitioning and duplicates. Each language's minimum hash ranks first, which guarantees that
    every language is represented.
    """
    text_hash = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**52))
    hash_stats = F.array(F.count_distinct(text_hash), F.min(text_hash))
    stats_by_lang = dict(
        labelled_df.groupBy("lang").agg(hash_stats).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(stats_by_lang) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"The labels name over {min(MAX_LANGUAGES, max_documents)} languages."
        )
    stats_map = F.create_map(*map(F.lit, itertools.chain(*stats_by_lang.items())))
    lang_stats = stats_map.cast("map<string, array<long>>")[F.col("lang")]
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - excerpt_bytes + 1, F.lit(1)))
        + 1
    )
    ranked_df = labelled_df.select(
        ((text_hash - lang_stats[1]) / 2.0**52 * lang_stats[0]).alias("rank"),
        "lang",
        F.substring("text", start.cast("int"), excerpt_bytes).alias("excerpt"),
    )
    sampled_df = ranked_df.where(
        F.col("rank") * len(stats_by_lang) < max_documents
    ).distinct()
    sample = sampled_df.orderBy("rank", "lang").limit(max_documents).toArrow()
    return sample.sort_by("lang")


def _find_unused_unicode_blocks(
    excerpts: TextBuffer, lang_counts: np.ndarray, min_share: float
) -> tuple[int, ...]:
    """Return lead bytes below ``min_share`` in every language, which tolerates rare quotations."""
    is_unused = np.arange(256) >= UTF8_LEAD_BYTES[0]
    for start, end in itertools.pairwise(
        excerpts.offsets[lengths_to_offsets(lang_counts)]
    ):
        byte_counts = np.bincount(excerpts.data[start:end], minlength=256)
        is_unused &= byte_counts < min_share * (end - start)
    return tuple(np.flatnonzero(is_unused).tolist())


def _sample_training_batches(
    excerpts: TextBuffer, lang_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows, uniform over languages. Some are truncated to simulate short texts."""
    lang_offsets = lengths_to_offsets(lang_counts)
    while True:
        labels = rng.integers(len(lang_counts), size=WINDOWS_PER_STEP)
        rows = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        lengths = np.minimum(rng.integers(8, 3 * WINDOW_BYTES, len(rows)), WINDOW_BYTES)
        lengths = np.minimum(lengths, excerpts.lengths[rows])
        starts = rng.integers(
            excerpts.offsets[rows], excerpts.offsets[rows + 1] - lengths + 1
        )
        yield _extract_windows(excerpts.data, starts, starts + lengths), labels


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 4000,
    excerpt_bytes: int = 2048,
    n_units: int = 16,
    n_steps: int = 250,
    seed: int = 0,
    min_block_share: float = 1e-3,
) -> LanguageModel:
    """Train on at most ``max_documents`` labelled documents, using ``excerpt_bytes`` from each.

    Rows with no label or no letters are filtered out. If none remain, the model predicts ``und``
    for every text. Increase ``n_units`` and ``n_steps`` for many or closely related languages.
    Duplicate texts count once.

    A Unicode block is treated as unused, and its characters count towards no language, unless its
    lead byte makes up at least ``min_block_share`` of some language's bytes. Set it to 0 to keep
    all blocks.
    """
    labelled_df = docs.where(
        F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")
    ).select(
        F.col(lang).cast("string").alias("lang"),
        F.col(text).cast("binary").alias("text"),
    )
    sample = _sample(labelled_df, max_documents, excerpt_bytes, seed)
    languages, counts = sample["lang"].value_counts().flatten()
    excerpts = TextBuffer.of(sample["excerpt"])
    lang_counts = counts.to_numpy()
    rng = np.random.default_rng(seed)
    network = ByteGru.random(n_units, len(languages), rng)
    if len(languages) > 1:
        batches = _sample_training_batches(excerpts, lang_counts, rng)
        network.train(batches, rates=np.linspace(0.04, 0.001, n_steps))
    unused_blocks = _find_unused_unicode_blocks(excerpts, lang_counts, min_block_share)
    return LanguageModel(tuple(languages.to_pylist()), network, unused_blocks)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], averaged over the text. Does not shuffle.

    Text that is null or has no letters gets ``und`` with score 0. Text in a script that no trained
    language uses scores near 0. Ties are broken by language name, ascending. Duplicate rows get
    identical results, and empty input gives empty output. Other columns pass through unless their
    names collide with the new columns. A worker holds each text fully in memory, plus arrays
    several times its size.
    """
    schema = "lang_pred string, score double"
    return with_text_columns(docs, text, model.predict, schema, SLICE_BYTES)
