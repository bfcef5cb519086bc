"""Prepare a training corpus: filter, clean, de-duplicate, mix and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
the next one works on, with the same columns; the last one adds their token
ids.  ``run`` writes each stage's result as Parquet in the shared checkpoint
folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import mixing, near_duplicates, similar_lines, tokenizing, toxicity
from matchframe.llm.queries import table, tokenizer_file
from matchframe.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that repeat an earlier line out of the texts."""
    return similar_lines.remove_repeated_lines(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.repeat_by_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokenizing.encode_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", keep_one_per_group),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
