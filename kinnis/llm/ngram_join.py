"""Similarity join of texts on word shingles through a token-group matrix.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join runs in five steps:

1. Texts with equal sets are merged into classes; one text stands for each.
2. Near copies form groups: each text is compared with the text that leads most
   of its MinHash bands, and groups that met are compared through one pair.
3. Each set is sorted from rare to common shingles.  Two linked sets share at
   least ``k`` of their first ``n - ceil(t * n) + k``, so only those are indexed.
   A text that shares so many with a larger group asks that group, unless they
   come too late in either set for texts of these sizes.
4. The asked group's centre is compared first.  If it differs too much, the
   token-group matrix bounds what the text can share with any member; only
   groups whose bound reaches the threshold are opened, and only members of
   fitting sizes are compared.
5. Connected components over all links.

Steps 1 and 2 only save work, and a link between two groups is never lost.  A
group of near copies costs a comparison per text, not per pair, and passages
that many texts share are too common to be indexed.

Defined results: a text without words has an empty set and links with nothing.
A text of fewer words than a shingle holds is one shingle.  Repeated rows link
with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinnis.llm.common import materialize
from kinnis.llm.components import components
from kinnis.llm.shingles import MULTIPLIER, mixed, overlap, shingle_set

SETS = ("doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, "
        "block int, counts binary")
BANDS, BAND_ROWS = 8, 4
# Linked sets have this many of their rarest shingles in common, or all they share if that is less.
RARE_SHARED = 4
# Shingles are counted in this many slots by hash, which are stored in blocks.
SLOT_BITS, BLOCK_SLOTS = 22, 1 << 16
# Hashes that a task gathers before it counts them.
COUNTED_TOGETHER = 1 << 22


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band of MinHash values; similar sets agree on most keys."""
    if not len(found):
        return np.zeros(0, np.int64)
    # The smallest hash of each equal stretch of all hashes; an empty stretch takes the next one's.
    edges = np.arange(BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64((1 << 64) // (BANDS * BAND_ROWS))
    least = found[np.searchsorted(found, edges) % len(found)].reshape(BANDS, BAND_ROWS)
    odd = np.array([2 * row + 1 for row in range(BAND_ROWS)], np.uint64) * MULTIPLIER
    key = mixed((mixed(least) * odd).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    return key.view(np.int64)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of number lists."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *arrays]))


def slots_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_sets(documents: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Size, digests and band keys of every text's set, and how common each slot of hashes is.

    The second result has a fixed size.  It only orders shingles, so that slots
    shared by several of them cost time and no links.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(1 << SLOT_BITS, np.uint32), [], 0
        for batch in batches:
            digests, bands = np.zeros((3, len(batch)), np.uint64), []
            for i, text in enumerate(batch["text"].to_pylist()):
                found = shingle_set(text, words)
                digests[:, i] = len(found), found.sum(), mixed(found).sum()
                bands.append(band_keys(found))
                waiting.append(slots_of(found).astype(np.int32))
                size += len(found)
                if size >= COUNTED_TOGETHER:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                    waiting, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, digests.view(np.int64)), lists(bands),
                 pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], columns)
        if size:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
        if counts.any():
            blocks = np.minimum(counts, 65535).astype("<u2").reshape(-1, BLOCK_SLOTS)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.nulls(len(blocks), pa.list_(pa.int64())),
                 pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])], columns)

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        for block, counts in sums.items():
            # Steps of a thousandth of a doubling are fine enough to order by.
            rank = (np.log2(counts + 1.0) * 1000).astype("<u2")
            yield pd.DataFrame({"block": [block], "counts": [rank.tobytes()]})

    columns = [c.split()[0] for c in SETS.split(", ")]
    stored = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, SETS), "shingle-sets")
    common = np.zeros(1 << SLOT_BITS, "<u2").reshape(-1, BLOCK_SLOTS)
    for row in (stored.where("block is not null").select("block", "counts").repartition("block")
                .mapInPandas(total, "block int, counts binary").collect()):
        common[row["block"]] = np.frombuffer(row["counts"], "<u2")
    return stored.where("block is null").drop("block", "counts"), common.reshape(-1)


def shingle_classes(sets: DataFrame) -> DataFrame:
    """Per document the size of its set and ``first``, the smallest id with the same set."""
    key = ["n_shingles", "digest_a", "digest_b"]
    shared = (sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    return materialize(sets.join(shared, key, "left")
                       .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"),
                               F.when(F.coalesce("first", "doc_id") == F.col("doc_id"), F.col("bands")).alias("bands")),
                       "classes")


def band_leaders(classes: DataFrame) -> DataFrame:
    """Per text ``a`` the smallest ids under its bands, and as ``b`` the one that leads most of them."""
    bands = classes.where("bands is not null").select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("a").alias("leader"), F.max("a").alias("last")).where("leader < last")
    return materialize(bands.join(leaders, "band").where("a <> leader")
                       .groupBy("a").agg(F.mode("leader", True).alias("b"), F.collect_set("leader").alias("leaders")),
                       "band-leaders")


def rare_shingles(documents: DataFrame, common: np.ndarray, words: int, threshold: Fraction) -> DataFrame:
    """The rarest shingles of each set, rarest first, so many that linked sets have ``RARE_SHARED`` in common."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, tokens = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = shingle_set(text, words)
                n = len(found)
                # A smaller set links with equal ones only.
                if n and n >= threshold * (n + 1):
                    token = (common[slots_of(found)].astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16))
                    kept = min(n, n - -(-n * threshold.numerator // threshold.denominator) + RARE_SHARED)
                    ids.append(doc)
                    sizes.append(n)
                    tokens.append(np.sort(np.partition(token, kept - 1)[:kept]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists(tokens)], ["id", "n", "tokens"])

    return (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(read, "id long, n long, tokens array<long>"))


def asked_groups(rare: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Texts ``a`` with each other ``component`` that may hold a similar text.

    Of two groups that share a rare shingle, the texts of the smaller one ask.
    Similar sets have their first common shingles early in both, and the earlier
    the larger the other set is.  So the place of a shingle gives the size of the
    ``largest`` set that can be similar and have it among the first in common.
    """
    part, whole = threshold.numerator, threshold.denominator
    keys = (rare.join(groups, "id")
            .select(F.posexplode("tokens").alias("place", "token"), "id", "n", "component", "members"))
    # A window moves the many shingles once; counting them first and joining would move them twice.
    same = Window.partitionBy("token")
    shared = materialize(keys.withColumn("low", F.min("component").over(same))
                         .withColumn("high", F.max("component").over(same))
                         .where("low < high").drop("low", "high"), "shared-shingles")
    needed = F.least(F.lit(RARE_SHARED), F.ceil(F.col("n") * part / whole - 1e-6))
    late = F.greatest(F.lit(0), F.col("place") + 1 - RARE_SHARED)
    # A similar text has several shingles in common, so the last of these limits its size for all.
    of_text = (Window.partitionBy("id", "n").orderBy(F.desc("largest"))
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    usable = (shared.withColumn("largest", F.floor((F.col("n") * whole - late * (part + whole)) / part))
              .withColumn("several", F.nth_value("largest", RARE_SHARED).over(of_text))
              .withColumn("largest", F.when(needed < RARE_SHARED, F.col("largest"))
                          .when(F.col("several").isNotNull(), F.least("largest", "several")))
              .where(F.col("largest") * whole >= F.col("n") * part)
              .select("token", "id", "n", "component", "members", "largest"))
    usable = materialize(usable, "usable-shingles").repartition("token")
    asked = (usable.groupBy("token", "component", "members")
             .agg(F.min("n").alias("least"), F.max("largest").alias("other_largest"))
             .withColumnsRenamed({"component": "other", "members": "other_members"}))
    fits = (F.col("least") <= F.col("largest")) & (F.col("n") <= F.col("other_largest"))
    return materialize(usable.join(asked, "token")
                       .where((F.struct("members", "component") < F.struct("other_members", "other")) & fits)
                       .groupBy(F.col("id").alias("a"), F.col("other").alias("component"), "n").agg(F.count("*").alias("common"))
                       .where(F.col("common") >= needed).select("a", "component"),
                       "group-queries")


def compare(pairs: DataFrame, documents: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets reach the threshold."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, found = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for left, right in zip(batch["text_a"], batch["text_b"]):
                if right != last:  # the rows come sorted by b
                    last, found = right, shingle_set(right, words)
                own = shingle_set(left, words)
                common = overlap(own, found)
                keep.append(common * threshold.denominator
                            >= threshold.numerator * (len(own) + len(found) - common))
            yield batch.loc[keep, ["a", "b"]]

    def text(side: str) -> DataFrame:
        used = documents.join(pairs.select(F.col(side).alias("doc_id")).distinct(), "doc_id", "left_semi")
        return used.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))

    return materialize(pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b")
                       .mapInPandas(linked, "a long, b long"), "similar-pairs")


def qualifying_groups(queries: DataFrame, groups: DataFrame, texts: DataFrame, words: int,
                      threshold: Fraction) -> DataFrame:
    """Those of the pairs ``a``, ``component`` whose group may hold a member similar to ``a``.

    The token-group matrix has one row per group and shingle of any member.  The
    group's union bounds what the query can share with a member.  For a given
    similarity, sets that share so much have a limited size: a similar member
    has between ``least`` and ``most`` shingles.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, words).view(np.int64)
                yield pd.DataFrame({"doc_id": doc, "token": found, "size": len(found)})

    def shingled(ids: DataFrame) -> DataFrame:
        return (texts.select("doc_id", "text").join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")
                .mapInPandas(tokens, "doc_id long, token long, size long"))

    used = materialize(groups.join(queries.select("component").distinct(), "component", "left_semi"), "asked-groups")
    members = shingled(used.select("id"))
    matrix = members.join(used, members["doc_id"] == used["id"]).select("component", "token").distinct()
    askers = shingled(queries.select("a"))
    asked = askers.join(queries, askers["doc_id"] == queries["a"]).select("a", "component", "token", "size")
    return (asked.join(matrix, ["component", "token"]).groupBy("a", "component")
            .agg(F.count("*").alias("bound"), F.first("size").alias("size"))
            .withColumn("least", F.col("size") * threshold.numerator / threshold.denominator)
            .withColumn("most", F.col("bound") * (threshold.numerator + threshold.denominator) / threshold.numerator
                        - F.col("size"))
            .where("least <= most + 0.001").select("a", "component", "least", "most"))


def similarity_join(documents: DataFrame, words: int = 5, threshold: str = "0.8") -> DataFrame:
    """Per document of ``doc_id`` and ``text``: n_shingles and component_id.

    ``component_id`` is the smallest id that can be reached over links between
    texts whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``threshold``.
    """
    limit = Fraction(threshold)
    sets, common = shingle_sets(documents, words)
    classes = shingle_classes(sets)
    firsts = classes.where("doc_id = first and n_shingles > 0").select(F.col("doc_id").alias("id"), "n_shingles")

    met = band_leaders(classes)
    links = compare(met.select("a", "b"), documents, words, limit)
    groups = grouped(firsts, links)
    apart = across(met.select("a", F.explode("leaders").alias("b")), groups)
    pair = apart.groupBy("a_group", "b_group").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*")
    links = links.unionByName(compare(materialize(pair, "group-pairs"), documents, words, limit))

    groups = grouped(firsts, links)
    queries = asked_groups(rare_shingles(documents, common, words, limit), groups, limit)
    # The text that most others of a group are linked with is close to what the group has in common.
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    centres = (groups.join(degree, "id", "left").groupBy("component")
               .agg(F.max_by("id", F.struct(F.coalesce("degree", F.lit(0)), "id")).alias("b")))
    central = materialize(queries.join(centres, "component").select("a", "b", "component"), "central-pairs")
    links = links.unionByName(compare(central, documents, words, limit))

    # A group of one text needs no further query: the text itself was compared just now.
    merged = grouped(firsts, links)
    larger = groups.where("members > 1")
    still = across(central, merged).select("a", "component").join(
        larger.select("component").distinct(), "component", "left_semi")
    opened = materialize(qualifying_groups(materialize(still, "open-queries"), larger.select("id", "component"),
                                           documents, words, limit), "open-groups")
    inside = (opened.join(larger.join(firsts, "id"), "component")
              .where("a <> id and n_shingles between least - 0.001 and most + 0.001")
              .select("a", F.col("id").alias("b")))
    links = links.unionByName(compare(materialize(inside, "member-pairs"), documents, words, limit))

    final = components(links).select(F.col("id").alias("first"), "component")
    return (classes.join(final, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are in different groups."""
    group = lambda side: groups.select(F.col("id").alias(side), F.col("component").alias(f"{side}_group"))
    return pairs.join(group("a"), "a").join(group("b"), "b").where("a_group <> b_group")


def grouped(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every text ``id`` and how many members that has, also without a link."""
    found = materialize(components(links), "components")
    sizes = found.groupBy("component").agg(F.count("*").alias("members"))
    return materialize(texts.select("id").distinct().join(found.join(sizes, "component"), "id", "left")
                       .select("id", F.coalesce("component", "id").alias("component"),
                               F.coalesce("members", F.lit(1)).alias("members")), "groups")


def one_per_group(documents: DataFrame, **options) -> DataFrame:
    """The documents with all their columns, one of each group of similar texts.

    The document with the smallest id of a group stays.  Of rows that repeat
    that id, all stay.
    """
    stay = similarity_join(documents, **options).where("doc_id = component_id")
    return documents.join(stay.select("doc_id").distinct(), "doc_id", "left_semi").select(*documents.columns)
