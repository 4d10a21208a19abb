"""From raw documents to training tokens, in five stages.

Each stage is a function of the session, the documents that the stage before it kept and
the folder of the tables.  ``run`` applies them all and writes every stage's result before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    char_models,
    host_rules,
    jobs,
    prefix_tree_join,
    source_mixing,
)
from ledgerloom.llm.stored import stored


def _without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """All documents but those named in ``gone``; Spark sends that table to every task if it is small."""
    return documents.join(stored(gone.select("doc_id"), "removed"), "doc_id", "left_anti").select(*documents.columns)


def known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike any language learned from the labelled ones."""
    judged = char_models.identify(documents, char_models.train(documents))
    return _without(documents, judged.where(~F.col("accepted")))


def good_hosts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules or whose host fails them most of the time."""
    return host_rules.judge(documents).where("kept").select(*documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = prefix_tree_join.join_similar(documents)
    return _without(documents, groups.where("component_id != doc_id"))


def balanced(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that small sources, languages and topics gain weight."""
    return source_mixing.mix(documents).where("selected").select(*documents.columns)


def tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode each document: ``doc_id``, ``n_tokens`` and ``token_ids``."""
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(documents, byte_bpe.ByteVocabulary.read(path))


STAGES = [
    ("language identification", known_languages),
    ("quality rules by host", good_hosts),
    ("near-duplicate removal", one_of_each),
    ("source mixing", balanced),
    ("byte-level tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    documents = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
