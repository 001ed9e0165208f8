"""Queries that run each corpus operator over a full table with its default settings.

The input folder contains `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`. Large
outputs are reduced to digests that can be compared across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm import (
    bpe,
    embeddings,
    jaccard,
    language,
    lines,
    packing,
    quality,
    substrings,
    toxicity,
    warc,
)
from marginkit.llm.corpus import (
    is_held_out,
    read_table,
    materialize_and_release_shuffles,
    resolve_tokenizer_path,
)
from marginkit.llm.tokens import tokenize_and_chunk
from marginkit.llm.words import split_words
from marginkit.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 2


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        _read_texts(spark, folder),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    vocabulary_path = resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    predictions = language.identify_language(
        docs, language.train(docs.where(~is_held_out()), vocabulary_path)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(_read_texts(spark, folder))
    return deduplicated.withColumn("kept", split_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with earlier documents."""
    return lines.remove_common_blocks(_read_texts(spark, folder))


def warc_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to `output_dir` or a scratch folder, then read them back."""
    output_dir = output_dir or create_scratch_folder(spark)
    index = warc.write_archives(read_table(spark, folder, "pages"), output_dir)
    return warc.read_records(index, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.near_duplicate_classes(_read_texts(spark, folder))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(_read_texts(spark, folder), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and filter result. Training excludes held-out documents."""
    statistics = materialize_and_release_shuffles(
        quality.with_statistics(_read_texts(spark, folder)).drop("text")
    )
    forest = quality.train_quality_model(
        statistics, _read_training_labels(spark, folder)
    )
    return quality.score_quality(statistics, forest).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_score", is_held_out().alias("held_out")),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's connected component of near duplicates and its link count."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on documents that are not held out."""
    score = toxicity.score("text", toxicity_model(spark, folder)).alias("score")
    scored = _read_texts(spark, folder).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents that are not held out."""
    return toxicity.train(
        _read_texts(spark, folder), _read_training_labels(spark, folder)
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())
