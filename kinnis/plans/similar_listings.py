"""Listings that the same users saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Saved listings of one user that are paired with each other in one go.
BLOCK = 256


def similarities(favorites: DataFrame, properties: DataFrame) -> DataFrame:
    """Every two known listings with a common saver: ``a`` < ``b``, ``common_users`` and ``similarity``.

    The similarity is the number of users who saved both over that of users who
    saved either.  A user's listings are cut into blocks that meet two by two, so the
    pairs of a very active user are spread over many tasks.
    """
    saved = (favorites.join(properties.select("property_id"), "property_id", "left_semi")
             .where("user_id is not null").select("user_id", "property_id").distinct())
    savers = saved.groupBy("property_id").agg(F.count(F.lit(1)).alias("savers"))
    blocks = saved.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 0")
    met = (saved.join(blocks, "user_id").withColumn("own", F.pmod(F.xxhash64("property_id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("user_id", "property_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    a, b = (met.withColumnsRenamed({"property_id": side, "own": f"own_{side}"}) for side in "ab")
    pairs = (a.join(b, ["user_id", "low", "high"]).where("a < b and (low = high or own_a <> own_b)")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_users")))
    for side in "ab":
        pairs = pairs.join(savers.toDF(side, f"savers_{side}"), side)
    return pairs.select("a", "b", "common_users",
                        (F.col("common_users") / (F.col("savers_a") + F.col("savers_b") - F.col("common_users"))).alias("similarity"))


def also_saved_listings(t, k: int | None = 10) -> DataFrame:
    """Per listing, the ``k`` (or all) listings most similar to it by who saved them."""
    sides = [F.struct(F.col(x).alias("property_id"), F.col(y).alias("similar_id")) for x, y in ("ab", "ba")]
    both = similarities(t.favorites, t.properties).select(F.explode(F.array(*sides)).alias("p"), "common_users", "similarity")
    order = Window.partitionBy("property_id").orderBy(F.desc("similarity"), "similar_id")
    ranked = both.select("p.*", "common_users", "similarity").withColumn("position", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    return ranked.select("property_id", F.col("position").cast("bigint").alias("position"), "similar_id", "common_users", "similarity")
