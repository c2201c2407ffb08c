"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnis.llm.common import materialize


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id it is linked with) of all linked ids.

    ``links`` has the columns ``a`` and ``b``.  In each round every id hooks
    onto its smallest neighbour, the resulting trees are flattened, and the
    links are redrawn between their roots.  The number of rounds grows with
    the logarithm of the longest chain.  Links and trees stay in stored
    tables; only whether any are left reaches the driver.
    """
    redrawn = lambda rows: rows.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = materialize(redrawn(links), "links")
    labels = None
    while not edges.isEmpty():
        trees = flatten(edges.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "id"))
        ends = edges
        for end in ("high", "low"):
            ends = (ends.join(trees.withColumnRenamed("id", end), end, "left")
                    .withColumn(end, F.coalesce("root", end)).drop("root"))
        edges = materialize(redrawn(ends.toDF("a", "b")), "links")
        if labels is None:
            labels = trees
        else:  # earlier roots may have hooked onto others meanwhile
            moved = trees.toDF("root", "above")
            labels = materialize(
                labels.join(moved, "root", "left").select("id", F.coalesce("above", "root").alias("root"))
                .unionByName(trees.join(labels, "id", "left_anti")), "labels")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    roots = labels.select(F.col("root").alias("id")).distinct()
    return labels.unionByName(roots.withColumn("root", F.col("id"))).distinct().withColumnRenamed("root", "component")


def flatten(trees: DataFrame) -> DataFrame:
    """Point every ``id`` at the top of its tree; each ``root`` is smaller than its id."""
    trees = materialize(trees, "trees")
    while True:
        above = trees.select(F.col("id").alias("root"), F.col("root").alias("above"))
        if trees.join(above, "root", "left_semi").isEmpty():
            return trees
        trees = materialize(trees.join(above, "root", "left")
                            .select("id", F.coalesce("above", "root").alias("root")), "trees")
