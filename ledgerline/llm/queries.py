"""Corpus jobs over a folder that holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import (centroid_clusters, collocations, decontamination, fingerprints, language_id,
                            language_model, mixing, near_duplicates, piece_encoding, repeats, sharding,
                            toxicity, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of edited forms of them."""
    return fingerprints.fingerprint_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of benchmark passages in every document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"),
                                                _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over 16 shards, and its shard over 17."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur earlier in the corpus."""
    return repeats.repeat_report(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return language_model.language_model_report(_table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_components(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.language_report(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records read back from web archives of all pages."""
    return warc.archive_report(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents; ``model`` defaults to the 32k model in ``TOKENIZER_DIR``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        return piece_encoding.encoding_report(_table(spark, folder, "documents"), file.read())


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding."""
    return centroid_clusters.cluster_report(_table(spark, folder, "embeddings"))
