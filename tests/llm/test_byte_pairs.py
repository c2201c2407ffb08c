import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from kinnis.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return byte_pairs.rank_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(path):
    return byte_pairs.rank_encoder(path)


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("reference", pat_str=byte_pairs.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def ids(encoded):
    return np.frombuffer(encoded, "<u4").tolist()


def test_same_ids_as_the_reference_encoder(encoder, reference):
    rng = random.Random(3)
    made_up = ["".join(rng.choice("abeinorst  \n\t'.é世0\x00\x01") for _ in range(rng.randint(0, 200))) for _ in range(500)]
    unbroken = ["".join(rng.choice("abeinorst") for _ in range(rng.randint(1, 400))) for _ in range(200)]
    texts = [*made_up, *unbroken, "", " ", "  a", "a  ", "\n a \n", "it's  we'll", "<|endoftext|>", "a" * 5000, " " * 5000]
    assert [ids(x) for x in encoder.encode_all(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_every_character_is_split_alike(encoder, reference):
    texts = [f"a{chr(i)}b 1{chr(i)} {chr(i)}{chr(i)}" for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    assert [ids(x) for x in encoder.encode_all(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_ids_are_decoded_to_the_text(path, odd_documents):
    rows = (odd_documents.select("doc_id", "text", byte_pairs.encode("text", path).alias("found"))
            .select("text", "found.ids", F.col("found.decoded").cast("string").alias("decoded"),
                    byte_pairs.decode_ids("found.ids", path).cast("string").alias("again")))
    assert rows.count() == odd_documents.count()
    assert rows.where(F.col("decoded") != F.coalesce("text", F.lit(""))).isEmpty()
    assert rows.where("decoded <> again").isEmpty()
    assert rows.where("text is null").first()["ids"] == b""


def test_no_documents(no_documents, path):
    assert no_documents.select(byte_pairs.encode("text", path)).isEmpty()
