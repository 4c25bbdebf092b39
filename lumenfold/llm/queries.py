"""Predefined corpus jobs. Each runs one operator over a full table and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm import packing, sharding, url_filter, warc
from lumenfold.llm.decontamination import find_contamination
from lumenfold.llm.infilling import fill_in_the_middle, restore_text
from lumenfold.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lumenfold.llm.mixing import assign_cyclic_weights, mix_sources
from lumenfold.llm.near_duplicates import group_near_duplicates
from lumenfold.llm.repeats import find_repeats
from lumenfold.llm.scratch import ScratchSpace
from lumenfold.llm.spans import count_span_bytes, remove_spans
from lumenfold.llm.token_counts import count_tokens
from lumenfold.llm.tokenization import tokenize_into_pieces
from lumenfold.llm.vector_codes import encode_vectors, fit_codebooks
from lumenfold.llm.vector_duplicates import group_similar_vectors
from lumenfold.runtime import materialize, new_run_path, spread
from lumenfold.sources.tables import read_table

N_SHARDS = 8
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer path in ``directory``, which defaults to the local ``$TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _text_byte_length() -> Column:
    return F.length(_text_as_binary()).cast("long")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    summaries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(_text_as_binary()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    weights = sharding.equal_weights(N_SHARDS)
    expanded_weights = sharding.equal_weights(N_SHARDS + 1)
    sharded = sharding.assign_shards(
        materialize(summaries), "doc_id", weights, summaries.columns
    )
    return sharded.withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", expanded_weights)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 100 bytes, and hash the remaining text."""
    deduplicated_text = F.coalesce(
        remove_spans("text", "spans", whole_characters=False), F.lit(b"")
    )
    return find_repeats(_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        count_span_bytes("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language ID model, holding out a third of the documents for evaluation."""
    return fit_language_model(docs.where(~_is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Null ids are in neither the training nor the holdout set."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    held_out = F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")
    predictions = identify_languages(_texts(spark, data_dir), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the URL rules and the aliases that the pages declare."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filter.build_rule_table(spark, URL_RULES)
    aliases = url_filter.extract_aliases(pages)
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"), rules, aliases
    ).drop("url")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``output``, then read back and index them."""
    chunks = warc.pages_to_chunks(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks, output or new_run_path(spark, "archives"))
    return warc.build_record_index(warc.read_archives(archives)).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    docs = _texts(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(tokenizers), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    summaries = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(
        summaries, SEQUENCE_TOKENS, packing.estimate_group_count(docs)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    return group_near_duplicates(
        _texts(spark, data_dir), shingle_words=3, similarity=0.85
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the sequence length."""
    return count_tokens(_texts(spark, data_dir), tokenizer_path(tokenizers)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    docs = _texts(spark, data_dir)
    return fill_in_the_middle(
        docs, percent=50, spm_percent=80, unit="word", seed=42
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, n_parts=4, n_entries=256, n_rounds=4, scale=1024)
    with ScratchSpace(spark, "codes") as scratch:
        encoded = scratch.table(encode_vectors(vectors, codebooks))
        by_label = encoded.groupBy(F.col("label").alias("group"))
        label_errors = scratch.table(by_label.agg(F.sum("error").alias("label_error")))
        encoded = scratch.result(
            encoded.join(label_errors, F.col("label").eqNullSafe(F.col("group")))
        )
    return encoded.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of up to three epochs.

    Sources get weights 1, 2 and 3 in round-robin order. A document's quality is the smoothed
    fraction of its words that contain a letter, so tables and runs of symbols are the least likely
    to be sampled.
    """
    patterns = {
        "size": f"{NON_WHITESPACE_PATTERN}+",
        "lettered": rf"\p{{L}}{NON_WHITESPACE_PATTERN}*",
    }
    count_cols = (
        F.regexp_count("text", F.lit(pattern)).cast("long").alias(name)
        for name, pattern in patterns.items()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    doc_stats = materialize(
        docs.fillna({"text": ""}).select("doc_id", "source", *count_cols)
    )
    doc_stats = doc_stats.withColumn("quality", F.expr("(lettered + 1) / (size + 1)"))
    weights = assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    mixed = mix_sources(doc_stats, weights, share=1.0, max_epochs=3, quality="quality")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )
