"""Fill-in-the-middle (FIM): move a random span of each text to its end (Bavarian et al., 2022).

A model trained on these texts learns to infill a span given its left and right context. The two
cut points are computed on 64-bit words (``swar``), so the text is never tokenized into units.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.llm import swar
from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    map_batches_with_passthrough,
    iter_text_slices,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Sized so that a slice's 64-bit words and their bitmasks fit in the CPU cache.
SLICE_BYTES = 2**19
OUTPUT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. None may overlap another, or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(tokens, 2)
        )
        proper_suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        if is_nested or any(token.startswith(proper_suffixes) for token in tokens):
            raise ValueError("Sentinels that overlap could not be found again.")


def _mark_word_ends(words: np.ndarray) -> np.ndarray:
    whitespace_mask = swar.mark_whitespace(words)
    return swar.mark_preceding_bytes(whitespace_mask) & ~whitespace_mask


def _mark_character_ends(words: np.ndarray) -> np.ndarray:
    return swar.mark_preceding_bytes(swar.mark_character_starts(words))


UNIT_END_MARKERS = {"word": _mark_word_ends, "character": _mark_character_ends}


def compute_cut_points(texts: TextBuffer, draws: np.ndarray, unit: str) -> np.ndarray:
    """Return each text's unit count ``n``, and its prefix and middle lengths in bytes and characters.

    Each of a text's two random ``draws``, modulo ``n + 1``, gives the number of units before a cut.
    """
    words = swar.bytes_to_words(texts.data)
    starts = texts.offsets[:-1]
    end_mask = UNIT_END_MARKERS[unit](words).astype(swar.WORD_DTYPE, copy=False)
    end_mask.view(np.uint8)[texts.offsets[texts.offsets > 0] - 1] = 0x80
    unit_ends = swar.RankSelectIndex(end_mask)
    char_starts = swar.RankSelectIndex(swar.mark_character_starts(words))

    unit_offsets = unit_ends.rank(texts.offsets)
    n_units = np.diff(unit_offsets)
    cuts = np.sort(draws % (n_units + 1), axis=0)
    bounds = np.stack([starts] * 3)
    bounds[1:][cuts > 0] = (
        unit_ends.select((unit_offsets[:-1] + cuts - 1)[cuts > 0]) + 1
    )
    return np.vstack(
        [n_units, np.diff(bounds, axis=0), np.diff(char_starts.rank(bounds), axis=0)]
    )


def _apply_fim_to_batch(
    batch: pa.RecordBatch, texts: TextBuffer, unit: str, sentinels: Sentinels
) -> Columns:
    form = batch["form"].to_numpy(zero_copy_only=False)
    is_plain, is_spm = form == PLAIN, form == SPM
    draws = batch["draws"].flatten().to_numpy().reshape(len(texts), 2).T
    n_units, prefix_bytes, middle_bytes, *n_chars = compute_cut_points(
        texts, draws, unit
    )

    # Split each text into three zero-copy segments. Plain texts are all prefix, with no sentinels.
    cut_offsets = np.where(
        is_plain, texts.lengths, [prefix_bytes, prefix_bytes + middle_bytes]
    )
    ends = np.vstack([texts.offsets[:-1] + cut_offsets, texts.offsets[1:]])
    segments = TextBuffer(texts.data, np.append(0, ends.T)).to_arrow()
    tokens = pa.array(
        [sentinels.prefix, sentinels.middle, sentinels.suffix, ""], pa.large_binary()
    )
    output_parts = []
    for segment_index in (2 * is_spm, 2 * ~is_spm, 1):
        output_parts.append(tokens.take(np.where(is_plain, 3, segment_index)))
        output_parts.append(segments.take(3 * np.arange(len(texts)) + segment_index))
    output = pc.binary_join_element_wise(*output_parts, tokens[-1]).view(
        pa.large_string()
    )
    return (
        n_units,
        batch["form"],
        *(pa.array(n, mask=is_plain) for n in n_chars),
        output,
    )


def _seeded_draws(doc_id: Column, seed: int) -> list[Column]:
    """Return four pseudorandom 32-bit integers from the start of the SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    return [F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_the_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each text with its FIM ``output``, ``form`` and segment lengths. Does not shuffle.

    A text has ``n`` units: either characters, or words with their leading whitespace plus a final
    unit for any trailing whitespace. Two cuts at unit boundaries give a prefix, a middle and a
    suffix, any of which may be empty. ``percent`` of the texts are transformed: ``spm_percent`` of
    those as suffix, prefix, middle (``spm``) and the rest as prefix, suffix, middle (``psm``), each
    segment preceded by its sentinel. ``prefix_chars`` and ``middle_chars`` count code points.
    Sampling depends only on ``seed`` and the document id, so use a new seed for each epoch.
    :func:`restore_text` inverts the transform.

    A text stays ``plain``, with null lengths, if it is not sampled, contains a sentinel, or is
    empty; null is treated as empty. Duplicate rows get identical results, all null ids share the
    same random draws, and empty input gives empty output. A worker holds one batch of texts in
    memory, plus about ten times the size of the longest. Other columns pass through unless their
    names collide with the new columns.
    """
    if unit not in UNIT_END_MARKERS or not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            f"Give percentages from 0 to 100, and a unit out of {list(UNIT_END_MARKERS)}."
        )
    text_col = F.col(text)
    draws = _seeded_draws(F.col(doc_id), seed)
    has_sentinel = reduce(or_, map(text_col.contains, astuple(sentinels)))
    is_fim = (draws[2] % 100 < percent) & (text_col != "") & ~has_sentinel
    form = F.when(
        is_fim, F.when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    ).otherwise(PLAIN)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Columns]]:
        for batch, texts in iter_text_slices(batches, "text", SLICE_BYTES):
            yield batch, _apply_fim_to_batch(batch, texts, unit, sentinels)

    inputs = {"text": text_col, "draws": F.array(*draws[:2]), "form": form}
    return map_batches_with_passthrough(
        docs, inputs, transform_batches, OUTPUT_SCHEMA, replaced=text
    )


def restore_text(output: str, form: str, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output, middle, -1)
    from_psm = F.concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_spm = F.concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    restored = F.when(F.col(form) == PSM, from_psm).when(F.col(form) == SPM, from_spm)
    return restored.otherwise(F.col(output))
