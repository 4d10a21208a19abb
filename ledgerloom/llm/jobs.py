"""The corpus operators applied to whole tables, with the settings used in production.

Every job takes a session and the folder of the tables and returns one row per document,
vector or page.  Texts, files and token ids stay with the operators; the jobs derive
digests from them, by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    char_models,
    compression_classifier,
    embedding_forest,
    host_rules,
    prefix_tree_join,
    source_mixing,
    token_alignment,
    url_rules,
    warc,
    wavelet,
    whitening,
    winnowing,
)
from ledgerloom.session import work_dir

#: Sites judged by their own rules; word rules judge the others.
SITE_RULES = [
    url_rules.site_rule("allow", "org/"),
    url_rules.site_rule("block", "example.org/es/"),
    url_rules.site_rule("block", "example.org/en/1"),
    url_rules.site_rule("allow", "com/fr/"),
    url_rules.site_rule("block", "com/de/"),
]
#: The id that ends a document in token files.
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    vocabulary = byte_bpe.ByteVocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_forest.near_duplicates(table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of every document in a mix with evened-out sources, languages and topics."""
    columns = ["doc_id", "source", "lang", "topic", "tokens", "probability", "selected"]
    return source_mixing.mix(table(spark, folder, "documents")).select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    models = char_models.train(documents.where(~held_out))
    return char_models.identify(documents, models).withColumn("held_out", held_out)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    target = work_dir(spark, "token-files")
    manifest = wavelet.write_tokens(
        table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    tokens = wavelet.read_tokens(manifest, target)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = SITE_RULES + url_rules.BLOCKED_WORDS
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return prefix_tree_join.join_similar(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and read them back: size, digest and kind of each record."""
    target = work_dir(spark, "warc")
    manifest = warc.write_warc(table(spark, folder, "pages"), target)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_warc(manifest, target, columns)


def quality_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept, its host's record included."""
    judged = host_rules.judge(table(spark, folder, "documents"), columns=["doc_id"])
    return judged.select(
        "doc_id",
        *(f"measured.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = compression_classifier.train(documents, labels.where(fold("doc_id", 3) != 1))
    scores = compression_classifier.classify(documents, model)
    return scores.withColumn("held_out", fold("doc_id", 3) == 1)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer overlap in every document."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(table(spark, folder, "documents"), *files)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most, with unit variance."""
    made = whitening.whiten(table(spark, folder, "embeddings"))
    return made.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    return winnowing.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
