"""Exact token counts from a tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    lengths_to_offsets,
    with_text_columns,
)
from lumenfold.llm.transducer import Transducer
from lumenfold.llm.word_bpe import SPACE, WordBpe, is_word_bpe
from lumenfold.llm.workers import get_or_build_cached
from lumenfold.sources import storage

CHUNK_CHARACTERS = 256
CHUNKS_PER_SCAN = 2**13
SLICE_BYTES = 3 * 2**19


class CompiledTokenizer:
    """Tokenizer that scans texts in chunks of ``width`` characters, which may split words."""

    def __init__(self, tokenizer_json: str, width: int = CHUNK_CHARACTERS) -> None:
        self._rules = WordBpe(tokenizer_json)
        self._width = width
        self._machine = Transducer(self._rules.step, start=SPACE, reset=" ")

    def _scan(
        self, texts: TextBuffer, scan_fn: Callable
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        width, state = self._width, self._machine.start
        prepared = (
            self._rules.prepare(text.decode(errors="replace")) for text in texts
        )
        # The padding also terminates the last word of each text.
        padded = [
            text + self._machine.reset * (width - len(text) % width)
            for text in prepared
        ]
        stream = "".join(padded)
        cumulative_counts = [np.zeros(1, np.int64)]
        outputs = []
        for start in range(0, len(stream), width * CHUNKS_PER_SCAN):
            segment = stream[start : start + width * CHUNKS_PER_SCAN]
            code_points = np.frombuffer(
                segment.encode("utf-32-le", "surrogatepass"), "<u4"
            )
            counts, state, *output = scan_fn(code_points.reshape(-1, width), state)
            cumulative_counts.append(cumulative_counts[-1][-1] + counts)
            outputs += output
        chunk_offsets = lengths_to_offsets([len(text) // width for text in padded])
        return np.diff(np.concatenate(cumulative_counts)[chunk_offsets]), outputs

    def count(self, texts: TextBuffer) -> np.ndarray:
        """Count each text's tokens by summing over transitions, without materializing token ids."""
        return self._scan(texts, self._machine.running_counts)[0]

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the concatenated token ids of all texts."""
        counts, token_ids = self._scan(texts, self._machine.tokens)
        return counts, np.concatenate(token_ids)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the full text's token count under the given ``tokenizers`` file.

    Requires no shuffle. No BOS or EOS token is added, and a special token that appears in the text
    counts as one token. Null or empty texts have zero tokens. Duplicate rows get the same count,
    and empty input gives empty output. Other columns are preserved, but an existing ``n_tokens``
    column is replaced.
    """
    spark = docs.sparkSession
    tokenizer_json = storage.read_bytes(spark, tokenizer_path).decode()
    if not is_word_bpe(tokenizer_json):
        raise ValueError(
            f"{tokenizer_path} is not a lower-casing BPE tokenizer with word ends."
        )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def count_batch_tokens(texts: TextBuffer) -> Columns:
        return [
            get_or_build_cached(CompiledTokenizer, tokenizer_broadcast.value).count(
                texts
            )
        ]

    return with_text_columns(
        docs, text, count_batch_tokens, "n_tokens long", SLICE_BYTES
    )
