"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory. All
stages except the last preserve the input columns.

Null and empty texts pass every filter and are packed as a single end-of-document token. Rows with a
null id are never treated as duplicates. Identical rows, including id, are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm import jaccard, lines, queries, substrings, toxicity
from marginkit.llm.corpus import read_table, materialize_and_release_shuffles
from marginkit.llm.words import WORD_PATTERN


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in earlier documents, and drop documents left empty."""
    removed_count_col = _unused_column_name(docs)
    return _drop_emptied_documents(
        lines.remove_common_blocks(docs, counter=removed_count_col), removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in earlier documents, and drop documents left empty."""
    removed_count_col = _unused_column_name(docs)
    return _drop_emptied_documents(
        substrings.remove_repeats(docs, counter=removed_count_col), removed_count_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _unused_column_name(docs: DataFrame) -> str:
    return "removed".ljust(max(map(len, docs.columns)) + 1, "_")


def _drop_emptied_documents(
    edited_docs: DataFrame, removed_count_col: str
) -> DataFrame:
    """Drop edited documents with no remaining words, and update `n_chars` if present."""
    is_edited = F.col(removed_count_col) > 0
    filtered_docs = edited_docs.where(~is_edited | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in filtered_docs.columns:
        length = F.length("text").cast(filtered_docs.schema["n_chars"].dataType)
        filtered_docs = filtered_docs.withColumn(
            "n_chars", F.when(is_edited, length).otherwise(F.col("n_chars"))
        )
    return filtered_docs.drop(removed_count_col)
