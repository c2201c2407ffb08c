"""Connected components of links between ids, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_linked(links: DataFrame) -> DataFrame:
    """Per id that is linked with a lower one, however long the chain: ``id`` and the ``lowest`` id of its component.

    ``links`` has the columns ``a`` and ``b``.  Each round first ties the higher
    neighbours of every id to its lowest neighbour, then its lower ones (the star
    operations of Kiveris et al., SoCC 2014).  Links thus turn into stars around the
    lowest ids within a few rounds, and never become more.  An id with very
    many links costs one grouped minimum and a join that can be split.
    """
    ties = lambda rows: rows.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    edges, before = ties(links), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("lowest"))
        before = state
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("id"), F.col("high").alias("other")))
        lowest = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("m"))
        edges = ties(both.where("other > id").join(lowest, "id").select(F.col("other").alias("a"), F.col("m").alias("b")))
        lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
        edges = ties(edges.join(lowest, "high").select(F.explode(F.array(
            F.struct(F.col("low").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("high").alias("a"), F.col("m").alias("b")))).alias("tie")).select("tie.*"))
