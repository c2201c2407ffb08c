"""The text operators with production parameters, applied to the tables below one folder.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, vector, piece or turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis.llm import (
    byte_pairs, chat_repair, embedding_dedup, language_id, mixing, ngram_join, packing, quality_classifier, quality_rules,
    token_files, toxicity,
)
from kinnis.llm.common import fold_of, ready
from kinnis.llm.tokens import tokenizer_path
from kinnis.session import scratch_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ready(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that their sources weigh 5, 2, 1 in turn, none used over three times."""
    documents, _ = mixing.mix(_table(spark, root, "documents"), weights=(5, 2, 1), most=3)
    return documents


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold of four is held out from learning."""
    documents = _table(spark, root, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.language_of("text", model)
    return (documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Line and document rules over every document: counts and whether it stays."""
    found = quality_rules.clean("text", with_text=False)
    return (_table(spark, root, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.*").drop("clean_text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; one fold of four is held out from learning."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = fold_of("doc_id", 4) == 2
    model = toxicity.fit(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in a token file set, read back from its files."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path,
                                  tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"),
                                  end_id=1, capacity=4096)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; one fold of three is held out from learning."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = quality_classifier.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              quality_classifier.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85 of 100."""
    return ngram_join.similarity_join(_table(spark, root, "documents"), words=4, threshold="0.85")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of equally labelled embeddings with a cosine of at least 0.98."""
    found = embedding_dedup.near_duplicates(_table(spark, root, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation, repaired to a legal order of roles and rendered."""
    return chat_repair.repair_chats(_table(spark, root, "conversations"))


def rank_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's byte-pair ids, and of the bytes that the ids are decoded to."""
    path = byte_pairs.rank_path("byte_bpe_multi_50k.tiktoken")
    return (_table(spark, root, "documents").select("doc_id", byte_pairs.encode("text", path).alias("found"))
            .select("doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256")))
