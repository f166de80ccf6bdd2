"""Cleaning a document table for training, stage by stage.

Each stage takes the documents that the stage before it kept. All but the last
return documents with the same columns. Every result is written to the shared
folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.bpe import token_digests
from streamlens.llm.decontaminate import drop_contaminated
from streamlens.llm.near_duplicates import keep_one_of_each
from streamlens.llm.secret_scan import mask_live_secrets
from streamlens.llm.tables import corpus_table, stored
from streamlens.llm.toxicity import with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = corpus_table(spark, tables_dir, "labels", "doc_id", "toxic")
    return with_toxicity(docs, labels).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark texts."""
    return drop_contaminated(docs, corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace live credentials in the texts.

    Owners are counted over all documents of ``tables_dir``: once copies are gone, an example that many
    had published would look like one owner's live credential.
    """
    return mask_live_secrets(docs, corpus_table(spark, tables_dir, "documents", "doc_id", "source", "text"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts for training; returns token counts and digests."""
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of ``tables_dir``."""
    docs = corpus_table(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
