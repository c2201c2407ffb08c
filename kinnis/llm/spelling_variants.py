"""Rare spellings and the common word that each is probably meant to be.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Every letter belongs to a group, and a word is arranged by how many
letters of each group it has: the successive counts are the path to its leaf in a
trie.  One edit adds at most one letter to a group and takes at most one away, so a
depth-first search with a surplus and a deficit of one to spend reaches every
near word.  The words at the leaves reached are then compared letter by letter.

The first counts of a path decide which task a word goes to.  A word visits the
tasks of the paths around its own, towards higher counts only, since the words
there find it as well.  Crowded paths are split into blocks on both sides, so
no task holds more than a bounded number of words.

Defined results: null and empty words are left out, and so are words that are too
short or too rare.  Copies of a row count as further occurrences.  Words of equal
frequency are ordered by code point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis.llm.common import materialize

GROUPS = 12
# About how many words one task has in its trie, and how many search it.
BLOCK, VISITORS = 1 << 13, 1 << 15
# Nodes of so few words are leaves.  Pairs of words are compared in batches of about this size.
LEAF, PAIRS = 4, 1 << 18
# Latin letters with or without accents.
LETTER = "[A-Za-z\u00C0-\u00FF]"

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(word: Column) -> Column:
    """The word with A to Z in lower case; accented letters keep theirs."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, CAPITALS, CAPITALS.lower()))


def document_words(documents: DataFrame, least_chars: int = 1) -> DataFrame:
    """One row per word of every text that has at least ``least_chars`` letters, with the document's ``doc_id``."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_chars},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def letter_groups(vocabulary: DataFrame) -> dict[str, int]:
    """Letters dealt to groups of about equal use.  The driver receives one row per letter."""
    used = (vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''")
            .groupBy("letter").agg(F.count("*").alias("n")).collect())
    load, group = [0] * GROUPS, {}
    for row in sorted(used, key=lambda r: (-r["n"], r["letter"])):
        group[row["letter"]] = lightest = load.index(min(load))
        load[lightest] += row["n"]
    return group


def paths_around(path: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The path itself and those that one letter more, less or exchanged leads to."""
    found, places = [path], range(len(path))
    for i in places:
        for step in (1, -1):
            found.append(path[:i] + (path[i] + step,) + path[i + 1:])
        found += [tuple(c + (k == i) - (k == j) for k, c in enumerate(path)) for j in places if i != j]
    return [p for p in found if min(p, default=0) >= 0]


class Words:
    """Words of one task as arrays: letter counts per group, and letters aligned to the left and to the right."""

    def __init__(self, rows: pd.DataFrame, group: dict[str, int], width: int):
        self.word, self.n = rows["word"].to_numpy(), rows["n"].to_numpy()
        self.size = rows["word"].str.len().to_numpy()
        letters = "".join(w.ljust(width, "\0") for w in self.word)
        self.left = np.frombuffer(letters.encode("utf-32-le"), np.uint32).reshape(-1, width)
        self.right = self.left[np.arange(len(rows))[:, None], (np.arange(width) + self.size[:, None]) % width]
        of_letter = np.full(int(self.left.max(initial=0)) + 1, GROUPS)
        for letter, g in group.items():
            if ord(letter) < len(of_letter):
                of_letter[ord(letter)] = g
        self.counts = np.zeros((len(rows), GROUPS + 1), np.int16)
        np.add.at(self.counts, (np.arange(len(rows))[:, None], of_letter[self.left]), 1)


def one_edit(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Which of the word pairs (i of a, j of b) one inserted, deleted or replaced character makes equal.

    Then the letters that agree from the left and from the right cover all but one.
    """
    longest, found = np.maximum(a.size[i], b.size[j]), np.zeros(len(i), bool)
    close = np.flatnonzero(abs(a.size[i] - b.size[j]) <= 1)
    i, j, longest = i[close], j[close], longest[close]
    agree = lambda x, y: np.where((x == y).all(axis=1), x.shape[1], (x != y).argmax(axis=1))
    start = agree(a.left[i], b.left[j])
    end = agree(a.right[i][:, ::-1], b.right[j][:, ::-1])
    found[close] = (start < longest) & (start + end >= longest - 1)
    return found


def near_pairs(homes: Words, visitors: Words) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a visitor and a home word that are one edit apart.

    Sorted by their counts, the home words under a node of the trie are a range.
    The search goes down from node to node, with all visitors that can still
    afford the way at once.
    """
    order = np.lexsort(homes.counts[:, GROUPS - 1::-1].T)
    sorted_counts, found = homes.counts[order], []
    every = np.arange(len(visitors.word))
    nodes = [(0, len(order), 0, every, np.ones(len(every), bool), np.ones(len(every), bool))]
    held, held_size = [], 0
    while nodes or held:
        if held_size > PAIRS or not nodes:
            i, j = (np.concatenate(side) for side in zip(*held))
            near = one_edit(visitors, i, homes, j)
            found.append((i[near], j[near]))
            held, held_size = [], 0
            continue
        low, high, level, who, surplus, deficit = nodes.pop()
        if level == GROUPS or high - low <= LEAF:
            held.append((np.repeat(who, high - low), np.tile(order[low:high], len(who))))
            held_size += len(who) * (high - low)
            continue
        counts, own = sorted_counts[low:high, level], visitors.counts[who, level]
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]
        for start, end in zip(edges, edges[1:]):
            step = counts[start] - own
            can = np.flatnonzero((step == 0) | (step == 1) & surplus | (step == -1) & deficit)
            if len(can):
                step = step[can]
                nodes.append((low + start, low + end, level + 1, who[can],
                              surplus[can] & (step != 1), deficit[can] & (step != -1)))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Both directions of every near pair: ``word``, ``near`` and the near word's count ``near_n``."""
    size, group = vocabulary.count(), letter_groups(vocabulary)
    # Every further count splits the words about three ways.
    depth = min(GROUPS, max(1, math.ceil(math.log(max(size, 1) / BLOCK, 3)))) if size > BLOCK else 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        around = cache(lambda own: [bytes(path) for path in paths_around(own) if path >= own])
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                own = [0] * GROUPS
                for letter in word:
                    own[group[letter]] += 1
                own = tuple(own[:depth])
                rows.append((word, n, bytes(own), False))
                rows += [(word, n, path, True) for path in around(own)]
            yield pd.DataFrame(rows, columns=["word", "n", "path", "visits"])

    placed = materialize(vocabulary.mapInPandas(place, "word string, n long, path binary, visits boolean"), "word-paths")
    blocks = lambda visits, most: F.ceil(F.count_if(F.col("visits") == visits) / most)
    crowds = (placed.groupBy("path").agg(blocks(False, BLOCK).alias("homes"), blocks(True, VISITORS).alias("shares"))
              .where("homes > 0"))
    own = lambda n: F.array(F.pmod(F.xxhash64("word"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    tasks = (placed.join(crowds, "path")
             .withColumn("home", F.explode(F.when(F.col("visits"), every("homes")).otherwise(own("homes"))))
             .withColumn("share", F.explode(F.when(F.col("visits"), own("shares")).otherwise(every("shares")))))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        width = int(rows["word"].str.len().max()) + 1
        homes, visitors = (Words(rows[rows["visits"] == v], group, width) for v in (False, True))
        i, j = near_pairs(homes, visitors)
        # Words under the same path visit each other, and one of the two reports the pair.
        path = np.frombuffer(rows["path"].iloc[0], np.uint8)
        stays = (visitors.counts[:, :depth] == path).all(axis=1)
        keep = ~stays[i] | (visitors.word[i] < homes.word[j]) if len(i) else np.zeros(0, bool)
        i, j = i[keep], j[keep]
        a, b = (visitors.word[i], visitors.n[i]), (homes.word[j], homes.n[j])
        return pd.DataFrame({"word": np.concatenate([a[0], b[0]]), "near": np.concatenate([b[0], a[0]]),
                             "near_n": np.concatenate([b[1], a[1]])})

    return tasks.select("word", "n", "visits", "path", "home", "share").groupBy("path", "home", "share").applyInPandas(
        meet, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word ends.  Forms never lead back."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        if roots.join(above, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")),
                            "word-roots")


def spelling_variants(words: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent enough word with the common word that it is a variant of.

    ``words`` has one row per occurrence in its column ``word``.  Returns ``word``,
    its ``form`` (the near word of largest count, if that is at least ``times`` the
    word's own), the ``root`` that its forms lead to, the counts ``n`` and ``form_n``,
    and the number of near words ``n_near``.
    """
    vocabulary = materialize(
        words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    common = -F.col("top.n") >= F.col("n") * times
    found = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(common, F.col("top.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("top.n")).alias("form_n")), "spellings")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
