"""Near-duplicate embeddings through E8 lattice hashing.

Each table projects the unit vectors to eight dimensions at random and finds
the nearest point of the E8 lattice, the densest packing there.  Vectors with
the same nearest point are compared, and so is a vector with those at the
neighbouring point that is nearest to it in the lattice's other coset.  Links
are pairs of equal label whose cosine, in double precision, reaches a threshold.

Links are counted inside the tasks and never written out as pairs: a pair that
meets in several tables counts in the first of them.  Equal vectors are one
class with a size.  A cell of any size is split into blocks that are compared
two by two.

Defined results: a vector that is null, empty or zero, or holds a null or a
non-finite component, links with nothing; so does one without a label.  Vectors
of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnis.llm.common import materialize
from kinnis.llm.components import components

BLOCK = 2048


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, doubled to integers, and the nearest one of the other coset."""

    def even_sum(x: np.ndarray) -> np.ndarray:
        """Nearest integer points whose coordinates have an even sum."""
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        error = x[odd] - near[odd]
        worst = np.abs(error).argmax(axis=1)
        near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    first = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    pick = lambda a, b: (2 * np.where(first[:, None], a, b)).astype(np.int64)
    return pick(whole, half), pick(half, whole)


def cell_keys(vectors: np.ndarray, tables: int, width: float, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Home and neighbouring cell of each unit vector in every table, as 64-bit numbers."""
    home, near = (np.empty((len(vectors), tables), np.int64) for _ in range(2))
    for t in range(tables):
        rng = np.random.default_rng([seed, t, vectors.shape[1]])
        projected = vectors @ rng.standard_normal((vectors.shape[1], 8)) / width + rng.random(8)
        scale = rng.integers(1, 1 << 62, 8) * 2 + 1
        for out, cell in zip((home, near), nearest_e8(projected)):
            out[:, t] = (cell * scale).sum(axis=1)
    return home, near


def unit_vectors(values: pd.Series) -> np.ndarray:
    matrix = np.array(values.tolist(), np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def met_before(home_a, near_a, home_b, near_b) -> np.ndarray:
    """In which tables the rows of a and b share a cell."""
    return (home_a == home_b) | (home_a == near_b) | (near_a == home_b)


def cell_links(rows: pd.DataFrame, threshold: float) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Links between the two blocks of one task: counts per vector, and a spanning set of links."""
    unit, table = unit_vectors(rows["vector"]), int(rows["table"].iloc[0])
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    home, near = (np.array(rows[c].tolist(), np.int64) for c in ("home", "near"))
    resident, block = rows["resident"].to_numpy(), rows["block"].to_numpy()
    left, right = np.flatnonzero(block == rows["low"].iloc[0]), np.flatnonzero(block == rows["high"].iloc[0])
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    found = [np.zeros((0, 2), np.int64)]
    for i in range(0, len(left), BLOCK):
        for j in range(i if same else 0, len(right), BLOCK):
            a, b = np.nonzero(unit[left[i:i + BLOCK]] @ unit[right[j:j + BLOCK]].T >= threshold)
            a, b = left[i + a], right[j + b]
            keep = (resident[a] | resident[b]) & (ids[a] != ids[b])
            if same:
                keep &= a < b
            a, b = a[keep], b[keep]
            keep = ~met_before(home[a, :table], near[a, :table], home[b, :table], near[b, :table]).any(axis=1)
            # Both may visit each other's cell; then the one with the smaller key counts.
            ha, hb = home[a, table], home[b, table]
            twice = (ha != hb) & (ha == near[b, table]) & (hb == near[a, table])
            here = np.where(resident[a], ha, hb)
            keep &= ~twice | (here == np.minimum(ha, hb))
            found.append(np.column_stack([a[keep], b[keep]]))
    a, b = np.concatenate(found).T
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while len(a):  # every vector takes the smallest id among its neighbours' until none changes
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    some = links > 0
    return ids[some], links[some].astype(np.int64), root[some]


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98, tables: int = 8,
                    width: float = 1.2) -> DataFrame:
    """Per row of ``vec_id``, ``embedding`` and ``label``: vec_id, n_links and component_id.

    ``tables`` and ``width`` trade recall against comparisons; with the
    defaults more than 99 of 100 links at a cosine of 0.98 are found.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
              & F.exists("embedding", lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = materialize(rows.where("usable").groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                home, near = cell_keys(unit_vectors(part["vector"]), tables, width)
                yield part.assign(home=list(home), near=list(near), size=size)

    located = materialize(
        classes.select("id", "label", "copies", F.col("embedding").alias("vector"))
        .mapInPandas(hashed, "id long, label long, copies long, vector array<double>, "
                             "home array<long>, near array<long>, size int"), "lattice-cells")
    visit = lambda cells, resident: F.transform(cells, lambda cell, t: F.struct(
        t.alias("table"), cell.alias("cell"), F.lit(resident).alias("resident")))
    visits = (located.select("id", "label", "size", F.explode(F.concat(visit("home", True), visit("near", False)))
                             .alias("visit")).select("id", "label", "size", "visit.*"))
    cell = ["label", "size", "table", "cell"]
    crowded = materialize(visits.groupBy(*cell).agg(F.count("*").alias("n"), F.max("resident").alias("lived_in"))
                          .where("n > 1 and lived_in").drop("lived_in"), "crowded-cells")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    tasks = (visits.join(crowded, cell).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("id", "table", "resident", "block", "low", "high",
                     F.xxhash64(*cell, "low", "high").alias("task")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held["task"].iloc[-1]
            yield from settle(held[held["task"] != last])
            held = held[held["task"] == last]
        if held is not None:
            yield from settle(held)

    def settle(done: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, rows in done.groupby("task", sort=False):
            ids, links, root = cell_links(rows.reset_index(drop=True), threshold)
            if len(ids):
                yield pd.DataFrame({"id": ids, "links": links, "root": root})

    carried = located.select("id", "copies", "vector", "home", "near")
    counted = materialize(tasks.join(carried, "id").repartition("task").sortWithinPartitions("task", "id")
                          .mapInPandas(count, "id long, links long, root long"), "vector-links")
    linked = counted.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(counted.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = (classes.join(linked, "id", "left").join(joined, "id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return (rows.where("usable").join(materialize(result, "class-links"), ["label", "embedding"])
            .select("vec_id", "n_links", "component_id").unionByName(alone))
