"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder with the other tables.  All but the last
return documents with all their columns.  ``run`` stores every step's result
and reads it again, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis.llm import language_id, mixing, ngram_join, packing, quality_classifier
from kinnis.llm.common import materialize, ready
from kinnis.llm.tokens import tokenizer_path

# Documents that are likelier bad than good go.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like text labelled bad."""
    ready(spark)
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(docs["text"], model) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language model explains."""
    ready(spark)
    model = language_id.fit(docs)
    found = language_id.language_of(docs["text"], model)
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & ~found["rejected"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    ready(spark)
    return ngram_join.one_per_group(docs, words=5, threshold="0.8")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    ready(spark)
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4096 tokens."""
    ready(spark)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("similarity join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    ready(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
