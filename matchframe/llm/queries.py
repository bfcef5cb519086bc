"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import (collocations, main_text, mixing, near_duplicates, quality_rules,
                            similar_lines, token_files, tokenizing, toxicity, vector_duplicates)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_rules.score_quality(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(table(spark, data_dir, "pages"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return token_files.token_file_index(table(spark, data_dir, "documents"), tokenizer_file())


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mixing.mix_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tokenizing.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file())


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of a group to keep."""
    return near_duplicates.group_documents(table(spark, data_dir, "documents")).drop("text_hash")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return similar_lines.removed_lines(table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_duplicates.group_vectors(table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest word groups of every language."""
    return collocations.find_collocations(table(spark, data_dir, "documents"))
