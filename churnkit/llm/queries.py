"""The corpus operators applied to whole tables.

Every function takes the session and the folder that holds the tables as
Parquet, and returns the full result with the production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import bpe, infilling, language, mixing, order_minhash, passages, pieces, sharding, simhash, vectors

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """Text of the lower-casing BPE tokenizer in ``folder``, by default the
    one that the environment variable TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_documents(_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all texts and of edited copies."""
    return order_minhash.fingerprint_documents(_table(spark, data_dir, "documents"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the labelled texts that are not
    held out. A fifth of the documents, told by a checksum of ``doc_id``, is
    held out to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that a document shares with earlier ones."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    coded = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer_definition())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every text is rearranged to learn infilling, with digests of the
    result and of the text restored from it."""
    found = infilling.round_trip(infilling.output_pieces(_table(spark, data_dir, "documents")))
    return found.withColumnRenamed("n_units", "n")


def encode_and_decode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of the text decoded from
    them. The model lies in the folder that TOKENIZER_DIR names."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = pieces.encode_documents(_table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
