"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Every stage accepts an empty table, and texts
are never truncated.
"""

from __future__ import annotations

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold import __version__
from lumenfold.functions import sql
from lumenfold.llm.decontamination import find_contamination
from lumenfold.llm.language_id import LanguageModel, identify_languages
from lumenfold.llm.near_duplicates import drop_near_duplicates
from lumenfold.llm.packing import estimate_group_count, pack_pieces
from lumenfold.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    train_language_model,
    tokenizer_path,
)
from lumenfold.llm.repeats import find_repeats
from lumenfold.llm.spans import remove_spans
from lumenfold.llm.tokenization import tokenize_into_pieces
from lumenfold.runtime import new_run_path, spread
from lumenfold.sources import storage
from lumenfold.sources.tables import read_table, write_table
from lumenfold.sources.versions import VersionedDirectory

# Low enough to keep a text that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting non-text columns in a struct to avoid name collisions."""
    other_columns = [
        sql.quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", F.struct(*other_columns).alias("others"))


def _unpack_other_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select("text", "others.*").select(
        *map(sql.quote_identifier, docs.columns)
    )


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop texts that are null, have no letters, use an unknown script or have a low language score.

    If ``model`` is omitted, one is trained on the labels in ``docs``. If there are texts to classify
    but no labels to train on, the stage raises an error instead of dropping them all. A document's
    own label is not used for filtering. Duplicate rows are kept or dropped together, and a tie
    between languages does not cause a document to be dropped.
    """
    model = model or train_language_model(docs)
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No language could be learned. Label some documents, or pass a model."
        )
    scored_df = identify_languages(_pack_other_columns(spread(docs, "doc_id")), model)
    return _unpack_other_columns(
        scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their five-word shingles. Only one row is kept even if
    several share the smallest id. Texts that are null or have no words are not clustered and are
    always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that occur earlier, and update ``n_chars``.

    A document is dropped if only whitespace remains after removal. Documents without repeats are
    unchanged, even if their text is null or empty. Duplicate rows count as one document, and texts
    that share an id are ordered by hash.
    """
    has_repeats = F.size("spans") > 0
    df = find_repeats(_pack_other_columns(docs), min_bytes=100)
    df = df.withColumn("text", remove_spans("text", "spans"))
    if "n_chars" in docs.columns:
        n_chars = F.when(has_repeats, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        df = df.withColumn("others", F.col("others").withField("n_chars", n_chars))
    return _unpack_other_columns(
        df.where(~has_repeats | F.col("text").rlike(r"\S")), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter one.

    The whole document is dropped because the text around a question tends to leak its answer. An
    earlier stage may have removed the match as a repeated passage, so the original text in the
    ``documents`` table is also searched, and all rows with a contaminated id are dropped. Null or
    empty texts never match, and duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    find_matches = partial(find_contamination, benchmark=benchmark, window=10)
    raw_docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    contaminated_ids = find_matches(raw_docs).where("n_hit > 0").select("doc_id")
    # Materialize the ids so that Spark knows their size and only broadcasts them if they are small.
    contaminated_ids = write_table(
        contaminated_ids, new_run_path(spark, "contaminated"), "ids"
    )
    checked_df = find_matches(
        _pack_other_columns(docs).join(contaminated_ids, "doc_id", "anti")
    )
    return _unpack_other_columns(checked_df.where("n_hit = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-document
    token. Pieces of equal length are ordered by hash. Only the id and text columns are used.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS, estimate_group_count(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _fingerprint_table_files(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files."""
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    file_hashes = table.select(F.xxhash64(*metadata_columns).alias("file")).distinct()
    return file_hashes.agg(F.bit_xor("file")).first()[0]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each result as Parquet in ``output``.

    A rerun skips stages already completed in ``output`` for the same input files. Earlier results
    are never overwritten: if a stage's directory exists, a new one is used. ``saved_model`` is the
    path of a language model to load instead of training one.
    """
    output_dir = output or new_run_path(spark, "corpus")
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    fingerprint = [
        __version__,
        tokenizer_path(),
        _fingerprint_table_files(docs),
        _fingerprint_table_files(benchmark),
    ]
    stages = dict(STAGES)
    if saved_model:
        model = LanguageModel.load(spark, saved_model)
        stages["language_id"] = partial(filter_by_language, model=model)
        fingerprint.append(zlib.crc32(storage.read_bytes(spark, saved_model)))
    versions = VersionedDirectory(spark, output_dir)
    manifest = versions.latest()
    completed = (
        manifest["stages"] if manifest and manifest["work"] == fingerprint else {}
    )
    for name, stage in stages.items():
        if name not in completed:
            path_exists = storage.exists(spark, f"{output_dir}/{name}")
            completed[name] = f"{name}-{versions.new_name()}" if path_exists else name
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{completed[name]}")
            versions.publish({"work": fingerprint, "stages": completed})
        docs = spark.read.parquet(f"{output_dir}/{completed[name]}")
    return docs
