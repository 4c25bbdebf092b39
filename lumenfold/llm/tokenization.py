"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_slices,
)
from lumenfold.llm.token_counts import SLICE_BYTES, CompiledTokenizer
from lumenfold.llm.word_bpe import is_word_bpe
from lumenfold.llm.workers import get_or_build_cached
from lumenfold.sources import storage

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def build_encoder(
    definition: str,
) -> Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to their token counts and concatenated token ids.

    No special tokens are added. Uses the compiled tokenizer where supported, since it produces the
    same ids much faster.
    """
    if is_word_bpe(definition):
        return CompiledTokenizer(definition).encode
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        strings = (text.decode(errors="replace") for text in texts)
        encodings = (
            tokenizer.encode(string, add_special_tokens=False) for string in strings
        )
        token_ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.array(list(map(len, token_ids))), np.concatenate(token_ids)

    return encode


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split every ``max_tokens`` tokens.

    Requires no shuffle. Returns ``doc_id, start, length, doc_tokens`` and ``ids``, with the token
    ids packed as little-endian uint32. A null or empty text yields one piece containing only
    ``eos_token_id``. Each row is processed independently, even if its id is null or duplicated.
    Other columns are dropped.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        storage.read_bytes(spark, tokenizer_path).decode()
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, "text", SLICE_BYTES):
            counts, token_ids = get_or_build_cached(
                build_encoder, tokenizer_broadcast.value
            )(texts)
            token_ids = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE), np.cumsum(counts), eos_token_id
            )
            n_tokens = counts + 1
            n_pieces = -(-n_tokens // max_tokens)
            row_indices = lengths_to_run_ids(n_pieces)
            starts = max_tokens * concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(n_tokens[row_indices] - starts, max_tokens)
            pieces = TextBuffer(
                token_ids.view(np.uint8),
                TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths),
            ).to_arrow()
            yield batch["doc_id"].take(row_indices), starts, lengths, n_tokens[
                row_indices
            ], pieces

    texts_df = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    return map_batches(
        texts_df.toDF("doc_id", "text"), tokenize_and_split, PIECE_SCHEMA
    )
