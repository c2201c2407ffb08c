"""Packing of tokenized documents into sequences of a fixed capacity.

Documents are packed whole; only those longer than a sequence are cut.  A
grouping genetic algorithm searches for few sequences: its genes are whole
sequences, not single documents.  A crossover injects well-filled sequences of one parent
into the other, drops what then occurs twice, and places the displaced
documents by best fit.

The pieces are dealt into districts of similar size.  Several islands pack each
district on their own; then their best packings meet in one more population and
the best of all stays.

Defined results: a null text counts as empty and holds the end id alone.
Repeated rows are packed as often as they occur.  An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnis.llm.common import materialize
from kinnis.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
KEYS = ["length", "doc_id", "piece", "start", "ids_crc32"]
Packing = list[list[int]]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenized documents with an end id, cut into pieces of at most ``capacity`` tokens."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, step = encoder(tokenizer).encode_all, np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    rows.append((doc, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(packing: Packing, items: list[int], sizes: list[int], capacity: int) -> Packing:
    """Place each item where the least room stays, opening sequences as needed."""
    packing = [list(group) for group in packing]
    room = sorted((capacity - sum(sizes[i] for i in group), g) for g, group in enumerate(packing))
    for item in items:
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, g = room.pop(at)
            packing[g].append(item)
        else:
            left, g = capacity, len(packing)
            packing.append([item])
        if left > size:
            insort(room, (left - size, g))
    return packing


def fitness(packing: Packing, sizes: list[int]) -> tuple[int, int]:
    """Fewer sequences are better, then unevenly filled ones; lower is better."""
    return len(packing), -sum(sum(sizes[i] for i in group) ** 2 for group in packing)


def cross(mother: Packing, father: Packing, sizes: list[int], capacity: int,
          rng: np.random.Generator) -> Packing:
    """The mother's packing with half of the father's well-filled sequences in it."""
    fills = np.array([sum(sizes[i] for i in group) for group in father])
    full = np.flatnonzero(fills >= max(np.median(fills), 1))
    injected = [father[g] for g in rng.choice(full, max(1, len(full) // 2), replace=False)]
    taken = {i for group in injected for i in group}
    stay, displaced = [], []
    for group in mother:
        if taken.isdisjoint(group):
            stay.append(group)
        else:
            displaced += [i for i in group if i not in taken]
    displaced.sort(key=lambda i: -sizes[i])
    return best_fit(injected + stay, displaced, sizes, capacity)


def evolve(sizes: list[int], capacity: int, seed: int, elites: list[Packing] = (),
           population: int = 4, generations: int = 12) -> Packing:
    """The best packing found; it stops early at the least possible number of sequences."""
    rng, least = np.random.default_rng(seed), -(-sum(sizes) // capacity)
    crowd = list(elites)
    while len(crowd) < population:
        # The first is best fit in decreasing order; the others blur the order.
        blur = 0.0 if not crowd else 0.2
        order = np.argsort(-np.array(sizes) * (1 + blur * rng.random(len(sizes))), kind="stable")
        crowd.append(best_fit([], order.tolist(), sizes, capacity))
        if len(crowd[-1]) == least:
            return crowd[-1]
    score = lambda p: fitness(p, sizes)
    crowd.sort(key=score)
    for _ in range(generations):
        if len(crowd[0]) == least:
            break
        mother, father = rng.choice(population, 2, replace=False)
        crowd[-1] = cross(crowd[mother], crowd[father], sizes, capacity, rng)
        crowd.sort(key=score)
    return crowd[0]


def pack(pieces: DataFrame, capacity: int, islands: int = 2, district: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` tokens."""
    count = max(1, -(-pieces.count() // district))
    dealt = pieces.withColumn("district", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(count)))

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Pack a district on one island."""
        rows = rows.sort_values(KEYS, ignore_index=True)
        packing = evolve(rows["length"].tolist(), capacity, 1 + int(key[1]))
        return rows.assign(sequence=_labels(packing, len(rows)))

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Let the islands' packings of a district compete and cross."""
        parts = [part.sort_values(KEYS, ignore_index=True) for _, part in rows.groupby("island")]
        sizes = parts[0]["length"].tolist()
        elites = [_groups(part["sequence"]) for part in parts]
        packing = evolve(sizes, capacity, 0, elites, population=len(elites) + 1)
        order = [i for group in packing for i in group]
        out = parts[0].iloc[order].assign(sequence=[g for g, group in enumerate(packing) for _ in group])
        out["offset"] = out.groupby("sequence")["length"].cumsum() - out["length"]
        return out.assign(sequence_id=(int(key[0]) << 32) + out["sequence"])[
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    settled = (dealt.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
               .groupBy("district", "island")
               .applyInPandas(settle, f"{PIECES}, district long, island int, sequence long"))
    return settled.groupBy("district").applyInPandas(meet, f"{PIECES}, sequence_id long, offset long")


def _labels(packing: Packing, size: int) -> np.ndarray:
    out = np.empty(size, np.int64)
    for g, group in enumerate(packing):
        out[group] = g
    return out


def _groups(labels: pd.Series) -> Packing:
    order = np.argsort(labels.to_numpy(), kind="stable")
    cuts = np.flatnonzero(np.diff(labels.to_numpy()[order])) + 1
    return [g.tolist() for g in np.split(order, cuts)]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` of all documents and pack them into sequences."""
    pieces = materialize(token_pieces(documents, tokenizer, end_id, capacity), "token-pieces")
    return pack(pieces, capacity)
