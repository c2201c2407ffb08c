"""Texts that once took too long, and documents whose columns are named like the operators' own."""

import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinnis.llm import char_model, mixing, ngram_join
from kinnis.llm.toxicity import Scorer


@pytest.fixture(scope="module")
def scorer():
    """Knows one insult, made up for the test."""
    texts = ["you are a nitwit and it is what it is", "a bit of wit fits in with it"] * 50
    grams, counts = np.unique(char_model.grams(texts)[0], return_counts=True)
    letters = char_model.estimate(pd.DataFrame({"name": "all", "gram": grams, "n": counts}))
    return Scorer(letters, {"nitwit ": 3.0})


@pytest.mark.parametrize("filler", [" " * 1_000_000, ". " * 500_000, "\n\t" * 500_000])
def test_long_gaps_take_little_time(scorer, filler):
    started = time.perf_counter()
    found = scorer.evidence(f"some{filler}nit wit")
    assert time.perf_counter() - started < 2
    assert found[0] == 3.0


def test_split_words_with_long_repeats_are_found(scorer):
    for text in ("nit wit", "niiit wit", "niiiiiiiiit wit"):
        assert scorer.evidence(text)[0] == 3.0


def test_mixed_documents_repeat_as_often_as_the_mix_takes_them(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.choice([0, 1, 3, 40, 200]), draw.choice(["a", "a", "a", "b", "c", None]), i, "x")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies long, size string")
    wanted = {r["doc_id"]: r["copies"] for r in mixing.mix(docs, block_words=64)[0].collect() if r["copies"]}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == wanted


def test_texts_with_a_common_passage_stay_apart_and_near_copies_meet(spark):
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(10**9)}"
    passage = [word() for _ in range(90)]
    rows = [(i, " ".join(passage + [word() for _ in range(18)])) for i in range(150)]
    base = [word() for _ in range(60)]
    for i in range(150, 230):  # each differs from the base in one word, so some pairs link only through others
        copy = list(base)
        copy[draw.randrange(60)] = word()
        rows.append((i, " ".join(copy)))
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                high, low = sorted((find(a), find(b)), reverse=True)
                root[high] = low
    found = ngram_join.similarity_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, "0.85")
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: find(i) for i in sets}
    assert found.where(F.col("doc_id") < 150).where("doc_id = component_id").count() == 150


def test_mixed_documents_follow_the_schedule(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randrange(1, 90), draw.choice(["a", "b", "c", None])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix(docs, block_words=64)[1].where("first_word = 0").orderBy("slot", "place").collect()
    found = mixing.mixed_documents(docs, block_words=64).select("doc_id", F.spark_partition_id().alias("part")).collect()
    parts = {}
    for r in found:
        parts.setdefault(r["part"], []).append(r["doc_id"])
    assert len(found) == len(mix)
    for ids in parts.values():
        assert ids == [r["doc_id"] for r in mix if r["doc_id"] in set(ids)]
