"""Hard negatives for contrastive training, found through bounds along a tree of anchors.

An anchor's positives are the rows of its own label with the highest inner
products.  Its hard negatives for a positive are the rows of other labels that
score highest inside a window below that positive's score.

Anchors are put into blocks, and each block into a minimum spanning tree.  All
rows are scored against the root.  For every other anchor, the score that a row
has at the parent, plus or minus the length of the edge times the row's norm,
bounds the row's score.  Only rows whose bounds reach into the window that still
matters are scored again.  Rows are dealt out in shares of bounded size, and each
task compares one share with one block, so neither side is ever held as a whole.

Defined results: rows without a label or a vector, or with a null or non-finite
component, take no part.  Rows that repeat a ``vec_id`` count once, as the one with
the smallest label and vector.  Equal scores are ordered by ``vec_id``.  Vectors of
different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnis.llm.common import materialize
from kinnis.operators.keys import assign_ids

# Anchors of one tree, and about how many rows a task compares with them.
TREE = 256
SHARE = 8192

POSITIVE = "anchor_id long, positive_id long, positive_score double"
NEGATIVE = POSITIVE + ", negative_id long, negative_score double"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges of a minimum spanning tree as (anchor, parent, length), parents first; the root's parent is -1."""
    nearest, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    done, edges, new = np.zeros(len(anchors), bool), [], 0
    for _ in range(len(anchors)):
        edges.append((new, int(parent[new]), float(nearest[new]) if parent[new] >= 0 else 0.0))
        done[new] = True
        length = np.sqrt(((anchors - anchors[new]) ** 2).sum(axis=1))
        closer = (length < nearest) & ~done
        nearest[closer], parent[closer] = length[closer], new
        new = int(np.where(done, np.inf, nearest).argmin())
    return edges


def bounded_scores(anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor: its number, the rows that ``wanted`` picks from the bounds of all rows, and their exact scores.

    ``wanted(anchor, low, high)`` gets a lower and an upper bound of every row's score.
    """
    edges, sizes, norms = spanning_tree(anchors), np.linalg.norm(rows, axis=1), np.linalg.norm(anchors, axis=1)
    children = np.bincount([p for _, p, _ in edges[1:]], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, length in edges:
        if parent < 0:
            low = rows @ anchors[anchor]
            high = low.copy()
            picked = wanted(anchor, low, high)
        else:
            # A little more than the edge, for what rounding may take away.
            reach = sizes * (length * (1 + 1e-9) + 1e-12 * (norms[anchor] + norms[parent]))
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            picked = wanted(anchor, low, high)
            low[picked] = high[picked] = rows[picked] @ anchors[anchor]
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        if children[anchor]:
            bounds[anchor] = low, high
        yield anchor, picked, low[picked]


def may_be_best(fit: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float, k: int) -> np.ndarray:
    """Which rows ``fit`` may be among the ``k`` highest scores from ``least`` to ``most``."""
    sure = low[fit & (low >= least) & (high <= most)]
    if len(sure) > k:
        least = np.partition(sure, -k)[-k]
    return fit & (high >= least) & (low <= most)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def top_positives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each anchor's own label within one share."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.flatnonzero(may_be_best((labels == own_label[i]) & (ids != own[i]), low, high, -np.inf, np.inf, k))

    found = []
    for i, picked, scores in bounded_scores(_matrix(anchors["vector"]), _matrix(rows["vector"]), wanted):
        top = best(ids[picked], scores, k)
        found.append(pd.DataFrame({"anchor_id": own[i], "positive_id": ids[picked][top], "positive_score": scores[top]}))
    return pd.concat(found)


def top_negatives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, window: tuple[int, int]) -> pd.DataFrame:
    """The ``k`` best rows of other labels in the window below each positive, within one share."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives, found = anchors["positives"].tolist(), []

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other, some = labels != own_label[i], np.zeros(len(ids), bool)
        for p in positives[i]:
            # In hundredths, so that whole scores are compared without rounding.
            least, most = (share * p["score"] for share in window)
            some |= may_be_best(other, 100 * low, 100 * high, least, most, k)
        return np.flatnonzero(some)

    for i, picked, scores in bounded_scores(_matrix(anchors["vector"]), _matrix(rows["vector"]), wanted):
        for p in positives[i]:
            inside = np.flatnonzero((window[0] * p["score"] <= 100 * scores) & (100 * scores <= window[1] * p["score"]))
            top = inside[best(ids[picked[inside]], scores[inside], k)]
            found.append(pd.DataFrame({"anchor_id": own[i], "positive_id": p["id"], "positive_score": p["score"],
                                       "negative_id": ids[picked[top]], "negative_score": scores[top]}))
    return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in NEGATIVE.split(", ")])


def ranked(rows: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The first ``k`` rows of each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` rows of other labels, ranked.

    ``embeddings`` has the columns ``vec_id``, ``label`` and ``vector``.  ``window``
    gives the lowest and highest negative score in hundredths of the positive's.
    Inner products of whole numbers are exact as long as they stay below 2**53.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
    rows = materialize(
        embeddings.select("vec_id", F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
                          F.col("vector").cast("array<double>").alias("vector"))
        .where(usable & F.col("vec_id").isNotNull())
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("size")), "labelled-vectors")
    # Anchors of one label stand together, so that the edges of the trees are short.
    anchors = materialize(
        assign_ids(rows.where("is_anchor").drop("is_anchor"), ["size", "label", "vec_id"], "place", 0)
        .withColumn("block", (F.col("place") / TREE).cast("long")).drop("place"), "anchor-blocks")
    blocks, shares = (anchors.agg(F.coalesce(F.max("block"), F.lit(-1)) + 1).first()[0], -(-rows.count() // SHARE))
    if not blocks:
        return ranked(rows.sparkSession.createDataFrame([], NEGATIVE), ["anchor_id"], "negative_score", "negative_id", 1)

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    dealt = (rows.drop("is_anchor").withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(max(shares, 1))))
             .withColumn("block", every(blocks)).groupBy("size", "block", "share"))

    def compare(anchors: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """Bring each block of anchors together with each share of the rows."""
        def meet(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            return search(rows, anchors) if len(rows) and len(anchors) else pd.DataFrame(
                columns=[c.split()[0] for c in schema.split(", ")])

        return dealt.cogroup(anchors.withColumn("share", every(shares)).groupBy("size", "block", "share")) \
            .applyInPandas(meet, schema)

    near = materialize(ranked(compare(anchors, lambda r, a: top_positives(r, a, positives), POSITIVE),
                              ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    with_positives = anchors.join(
        near.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
             .alias("positives")), "vec_id")
    found = compare(with_positives, lambda r, a: top_negatives(r, a, negatives, window), NEGATIVE)
    return ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
