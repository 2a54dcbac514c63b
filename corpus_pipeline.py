"""Prepare a corpus for training: judge, delete repeats, drop copies and benchmark leaks, encode.

Each stage takes (spark, docs, root) and returns the documents that it keeps, with the same
columns; the last adds their tokens. ``root`` has the other tables that a stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import contamination, cotraining, near_duplicates, shared_blocks, symbol_bpe, tables
from marketlake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that the classifier finds to be junk or toxic."""
    result = tables.free_name(docs, "verdict")
    judged = cotraining.judge_documents(docs, tables.read(spark, root, "labels"), result)
    return judged.where(f"{result}.keep").drop(result)


def delete_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the passages that earlier documents have too."""
    return shared_blocks.delete_repeated_blocks(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that repeat a passage of the benchmark."""
    result = tables.free_name(docs, "contamination")
    marked = contamination.mark_contamination(docs, tables.read(spark, root, "benchmark"), result)
    return marked.where(f"{result}.n_hit = 0").drop(result)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With token_ids, n_tokens, and the text decoded from the ids."""
    return symbol_bpe.with_tokens(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", delete_repeats),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is written and read again."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.saved(stage(spark, docs, root), scratch_path(spark, name.replace(" ", "-")))
    return STAGES[-1][1](spark, docs, root)
