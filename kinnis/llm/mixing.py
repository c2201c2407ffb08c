"""Mixing of sources to target weights with a low-discrepancy schedule.

The mix is a row of slots.  Slot ``i`` gets the fractional part of ``i`` times
the golden ratio, and that point, mapped through the cumulative targets, names
its source; so every stretch of the mix holds each source close to its share.
The slots of a source are ranked, and slot ``k`` takes the ``k``-th of equally
large blocks of the source's shuffled documents, which repeat from the start
when they are used up.

Defined results: a document without words is never taken.  A null source is a
source of its own, after all others.  Rows that share an id are mixed
separately.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnis.llm.common import materialize

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Per source: source_id, source_size, target, and its interval of the whole mix.

    The sources, in code-point order with null last, get ``weights`` in turn
    and share the total size.  No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight.  The windows here run over
    one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = total.select("source", "source_size", (F.row_number().over(
        Window.orderBy(F.asc_nulls_last("source"))) - 1).alias("source_id"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_id") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit per weight.  Going along
    # that order, ``level`` is what one unit of weight gets of what is left.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_id")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                          / F.sum("weight").over(onward))
              .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
              .withColumn("share", F.min(F.when(~F.col("full"), F.struct(
                  F.col("limit") / F.col("weight"), "source_id", "level"))).over(everything)["level"]))
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("share") * F.col("weight"))
    up_to = F.sum("target").over(Window.orderBy("source_id"))
    return (levels.withColumn("target", target)
            .select("source", "source_id", "source_size", "target", "total",
                    ((up_to - F.col("target")) / F.greatest("total", F.lit(1))).alias("low"),
                    (up_to / F.greatest("total", F.lit(1))).alias("high")))


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``, the sum of ``value`` over a group's earlier rows, and the group's ``sum``.

    Rows are ordered by ``chunk``, then ``order``.  Only chunks are summed in
    one task, so a group of any size is spread over the cluster.
    """
    rows = rows.withColumn("_value", value)
    whole, along = Window.partitionBy(group), Window.partitionBy(group).orderBy(chunk)
    chunks = (rows.groupBy(group, chunk).agg(F.sum("_value").alias("_chunk"))
              .select(group, chunk, F.sum("_chunk").over(whole).alias("sum"),
                      (F.sum("_chunk").over(along) - F.col("_chunk")).alias("_earlier")))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_inside", F.sum("_value").over(inside) - F.col("_value"))
            .join(chunks, [group, chunk])
            .withColumn("before", F.col("_earlier") + F.col("_inside"))
            .drop("_value", "_inside", "_earlier"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Slots of the mix: slot, source_id and the words [start, end) of the source's endless stream.

    ``targets`` is a stored result of ``source_targets``.  A source that no
    point meets gets one slot at the end.
    """
    spark = targets.sparkSession
    cells = 4 * max(targets.count(), 1)
    cell = lambda x: F.least(F.floor(x * cells), F.lit(cells - 1))
    wanted = targets.where("target >= 1")
    spans = wanted.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = F.col("id") * F.lit(GOLDEN) - F.floor(F.col("id") * F.lit(GOLDEN))
    met = (spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
           .withColumn("cell", cell(F.col("point"))).join(spans, "cell")
           .where("point >= low and point < high")
           .select("slot", "source_id", "source_size", "target"))
    unmet = (wanted.join(met.select("source_id").distinct(), "source_id", "left_anti")
             .select((F.lit(slots) + F.col("source_id")).alias("slot"), "source_id", "source_size", "target"))
    chunk = F.floor(F.col("slot") / max(1, math.isqrt(slots)))
    ranked = running_total(met.unionByName(unmet).withColumn("chunk", chunk), "source_id", "chunk",
                           ["slot"], F.lit(1))
    edge = lambda k: F.floor(k * F.floor("target") / F.col("sum"))
    return ranked.select("slot", "source_id", "source_size", edge(F.col("before")).alias("start"),
                         edge(F.col("before") + 1).alias("end"))


def shuffled_places(documents: DataFrame, weights: tuple[float, ...], most: int,
                    seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document with the words ``before`` it in its shuffled source, and the targets."""
    sized = materialize(documents.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, most).coalesce(1), "mix-targets")
    # About as many chunks as documents per chunk, so neither grows with all documents.
    chunks = math.isqrt(max(sized.count(), 1)) + 1
    known = (sized.join(targets.select(F.col("source").alias("_source"), "source_id", "source_size", "target"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("chunk", F.pmod(F.shiftright("order", 20), F.lit(chunks))))
    placed = materialize(
        running_total(known, "source_id", "chunk", ["order", "doc_id", "size"], F.col("size"))
        .withColumnRenamed("before", "begin").drop("sum", "order", "chunk"), "mix-places")
    return placed, targets


def dealt_words(documents: DataFrame, weights: tuple[float, ...], most: int, block_words: int,
                seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents in their shuffled sources, and the words that every slot of the mix takes from them."""
    placed, targets = shuffled_places(documents, weights, most, seed)
    total = targets.agg(F.max("total")).first()[0] or 0
    slots = schedule(targets, -(-int(total) // block_words))
    # A slot's words may run over the end of the source: one row per round.
    round_ = F.col("round") * F.col("source_size")
    pieces = (slots.where("end > start")
              .withColumn("round", F.explode(F.sequence(F.floor(F.col("start") / F.col("source_size")),
                                                        F.floor((F.col("end") - 1) / F.col("source_size")))))
              .select("slot", "source_id", "round", (F.greatest("start", round_) - round_).alias("left"),
                      (F.least("end", round_ + F.col("source_size")) - round_).alias("right")))
    grid = lambda a, b: F.sequence(F.floor(F.col(a) / block_words), F.floor((F.col(b) - 1) / block_words))
    spans = (placed.where("size > 0").select("doc_id", "source", "size", "source_id", "begin",
                                             (F.col("begin") + F.col("size")).alias("finish"))
             .withColumn("cell", F.explode(grid("begin", "finish"))))
    mixed = (pieces.withColumn("cell", F.explode(grid("left", "right"))).join(spans, ["source_id", "cell"])
             .withColumn("from", F.greatest("left", "begin")).withColumn("to", F.least("right", "finish"))
             # Both may share several cells; the one with the first common word counts.
             .where((F.col("from") < F.col("to")) & (F.col("cell") == F.floor(F.col("from") / block_words)))
             .select("slot", "source_id", "source", "begin", "doc_id", "size",
                     (F.col("round") * (1 << 40) + F.col("from")).alias("place"),
                     (F.col("from") - F.col("begin")).alias("first_word"), (F.col("to") - F.col("from")).alias("words")))
    return placed, mixed


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
        block_words: int = 1024, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix ``doc_id``, ``text`` and ``source``.

    Returns the documents and the mix.  Documents: doc_id, size, source_size,
    target, taken (words the mix takes, repeats counted) and copies (how often
    it takes the first word).  Mix: slot, doc_id, and the words from
    ``first_word`` on, ``words`` of them, in the order of ``slot`` and
    ``place``.
    """
    placed, mixed = dealt_words(documents, weights, most, block_words, seed)
    used = mixed.groupBy("source_id", "begin", "doc_id").agg(
        F.sum("words").alias("taken"), F.sum((F.col("first_word") == 0).cast("long")).alias("copies"))
    zero = lambda c: F.when(F.col("size") > 0, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("long").alias(c)
    result = (placed.join(used, ["source_id", "begin", "doc_id"], "left")
              .select("doc_id", "size", "source_size", "target", zero("taken"), zero("copies")))
    return result, mixed.select("slot", "place", "doc_id", "first_word", "words")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
                    seed: int = 1, block_words: int = 1024) -> DataFrame:
    """The documents with all their columns, once for each slot of the mix that takes their first word.

    The texts are shuffled once, to meet their slots.  Every partition then
    holds its documents in the order of the mix, so sources alternate in each
    file written from it.  Rows that repeat an id, a source and a size appear
    equally often.
    """
    _, mixed = dealt_words(documents, weights, most, block_words, seed)
    keys = ["doc_id", "source", "size"]
    slots = (mixed.where("first_word = 0").groupBy(*keys, "begin")
             .agg(F.collect_list(F.struct("slot", "place")).alias("slots"))
             .groupBy(*keys).agg(F.min_by("slots", "begin").alias("slots")))
    # The documents' own columns stay in one struct, away from those made here.
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                            word_count(documents["text"]).alias("words")).where("words > 0")
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
            & (F.col("words") == F.col("size")))
    # The side without texts is the one to be held in memory.
    return (rows.join(slots.hint("shuffle_hash"), same).select("row", F.explode("slots").alias("at"))
            .sortWithinPartitions("at").select("row.*"))
