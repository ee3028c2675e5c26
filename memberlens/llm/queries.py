"""The operators applied to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.llm import (
    byte_bpe,
    mixing,
    near_dedup,
    packing,
    personal_data,
    sharding,
    text_search,
    toxicity,
    training_order,
    vector_dedup,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, position and checksum of every document over 40 shards."""
    return sharding.document_shards(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each piece of every document, packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents")).drop("tokens")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the source mix takes of every document."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-identical embeddings of each label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labels outside the held-out quarter."""
    documents = _table(spark, data_dir, "documents")
    return toxicity.score_documents(documents, toxicity.train(documents, _table(spark, data_dir, "labels")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.span_report(_table(spark, data_dir, "documents"))


def search_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every twentieth one."""
    documents = _table(spark, data_dir, "documents")
    return text_search.search(documents, documents.where("doc_id % 20 = 0"))


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens as binary shards in a shuffled training order."""
    return training_order.training_shards(_table(spark, data_dir, "documents"))


def encode_and_decode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, token digest and decoded digest of every document."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
