"""Compact files of token ids.

A token file set is one folder:

``blocks``    one row per block of documents, below one ``part=N`` folder per
              range of document ids.  Parts, and blocks within a part, ascend
              with the document ids.  A row holds the ids of its documents,
              their numbers of tokens, and the coded tokens with checkpoints.
``codebook``  the code length of every token id in use.

The code is a canonical Huffman code built from the counts over all documents.

Defined results: a null text counts as empty and holds the end id alone.
Repeated rows are stored as often as they occur.  An empty table gives an empty
file set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinnis.llm.common import materialize
from kinnis.llm.huffman import Codebook
from kinnis.llm.tokens import encoder

BLOCK_TOKENS = 1 << 18
HEAD = "part int, block int, first long, doc_ids array<long>, doc_tokens array<int>"
STAGED = f"{HEAD}, ids binary"
CODED = f"{HEAD}, bits binary, runs binary"
CODES = "id int, length int"


def tokenized_blocks(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of tokenized documents in ascending id order, each part by one task."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode_all, np.array([end_id], "<u4").tobytes()
        part, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            docs, sizes, data, size = [], [], [], 0
            for i, (doc, ids) in enumerate(zip(batch["doc_id"], encode(batch["text"]))):
                docs.append(doc)
                data += ids, end
                sizes.append(len(ids) // 4 + 1)
                size += sizes[-1]
                if size >= BLOCK_TOKENS or i + 1 == len(batch):
                    yield pd.DataFrame({"part": [part], "block": [block], "first": [first],
                                        "doc_ids": [docs], "doc_tokens": [sizes], "ids": [b"".join(data)]})
                    block, first = block + 1, first + size
                    docs, sizes, data, size = [], [], [], 0

    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return ordered.mapInPandas(blocks, STAGED)


def count_ids(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every token id in use and its number of occurrences; at most one row per vocabulary entry."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                found = np.bincount(np.frombuffer(data, "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    rows = (blocks.select("ids").mapInPandas(count, "id int, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                      longest_code: int = 18) -> None:
    """Tokenize ``doc_id`` and ``text`` of all documents and write a file set at ``path``.

    The tokens are staged once in the shared scratch folder, since the code
    needs the counts of all of them.
    """
    spark = documents.sparkSession
    staged = materialize(tokenized_blocks(documents, tokenizer, end_id), "token-blocks")
    book = Codebook.of(*count_ids(staged), longest_code)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                row["bits"], row["runs"] = book.encode(np.frombuffer(row.pop("ids"), "<u4"))
                yield pd.DataFrame([row])

    (staged.mapInPandas(code, CODED).sortWithinPartitions("part", "block")
     .write.partitionBy("part").option("compression", "uncompressed").parquet(f"{path}/blocks"))
    spark.createDataFrame(list(zip(book.ids.tolist(), book.lengths.tolist())), CODES).coalesce(1) \
        .write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start, n_tokens, ids.

    ``start`` is the number of tokens of all documents before it, and ``ids``
    holds its tokens as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    rows = spark.read.schema(CODES).parquet(f"{path}/codebook").orderBy("id").toPandas()
    book = Codebook(rows["id"].to_numpy(np.int64), rows["length"].to_numpy(np.int64))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.asarray(row.doc_tokens, np.int64)
                ends = np.cumsum(sizes)
                data = book.decode(row.bits, row.runs, int(ends[-1])).astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "start": row.start + ends - sizes, "n_tokens": sizes,
                    "ids": [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]})

    # One row per part file, so this window and broadcast stay small.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"),
                                                          lambda s, n: s + n)).alias("size"))
    before = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = (blocks.join(F.broadcast(before), "part")
              .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "doc_tokens", "bits", "runs"))
    return placed.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")
