"""What listings are worth: similar homes already sold, and estimates learned from all sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.text import fold, norm_enum, seconds_between, timestamp_literal


def latest_sales(sold_listings: DataFrame) -> DataFrame:
    """The latest sale of every listing that was sold."""
    return sold_listings.groupBy("property_id").agg(
        F.max(F.struct("sold_at", "sale_id", "sold_price")).alias("sale")).select("property_id", "sale.sold_price", "sale.sold_at")


def comparable_sales(t, k: int = 5) -> DataFrame:
    """Per active listing, the ``k`` sold homes of its city and type that are closest in floor area.

    Sold homes of one city, type and floor area keep only their newest ``k + 1``, and
    the floor areas that occur are numbered in order.  A listing then looks up the
    ``k + 1`` areas on either side of its own by number, whatever the number of homes.
    No task handles more of a city than its different floor areas.
    """
    place = ["city_key", "kind", "sqft"]
    homes = t.properties.select("property_id", fold("city").alias("city_key"), norm_enum("property_type").alias("kind"), "sqft",
                                norm_enum("status").alias("status")).dropna(subset=place)
    newest = Window.partitionBy(*place).orderBy(F.desc("sold_at"), "property_id")
    age = -seconds_between(timestamp_literal("2000-01-01 00:00:00"), "sold_at")
    sold = (homes.join(latest_sales(t.sold_listings), "property_id").withColumn("n", F.row_number().over(newest))
            .where(F.col("n") <= k + 1).groupBy(*place)
            .agg(F.collect_list(F.struct(age.alias("age"), "property_id", "sold_price", "sold_at")).alias("homes")))
    active = homes.where("status = 'active'").select("property_id", *place)
    # The number of each area counts the areas up to it at which homes were sold.
    in_order = Window.partitionBy("city_key", "kind").orderBy("sqft")
    areas = (active.select(*place).distinct().withColumn("wanted", F.lit(True)).join(sold, place, "full")
             .withColumn("number", F.count("homes").over(in_order)).checkpoint())
    near = (areas.where("wanted").withColumn("number", F.explode(F.sequence(F.col("number") - k, F.col("number") + k + 1)))
            .select(*place, "number")
            .join(areas.where("homes is not null").select("city_key", "kind", "number", F.col("sqft").alias("sold_sqft"), "homes"),
                  ["city_key", "kind", "number"]))
    measured = F.transform("homes", lambda h: F.struct(
        F.abs(F.col("sqft") - F.col("sold_sqft")).alias("sqft_difference"), h["age"].alias("age"),
        h["property_id"].alias("comparable_id"), h["sold_price"].alias("sold_price"), h["sold_at"].alias("sold_at")))
    closest = near.groupBy(*place).agg(F.slice(F.array_sort(F.flatten(F.collect_list(measured))), 1, k + 1).alias("closest"))
    others = F.slice(F.filter("closest", lambda h: h["comparable_id"] != F.col("property_id")), 1, k)
    return (active.join(closest, place).select("property_id", F.posexplode(others).alias("position", "home"))
            .select("property_id", (F.col("position") + 1).cast("bigint").alias("position"), "home.comparable_id",
                    "home.sqft_difference", "home.sold_price", "home.sold_at"))


def _features() -> list[Column]:
    """What a sale's distance from the asking price is explained by, in numbers of similar size."""
    price, number = F.col("price").cast("double"), lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    token = (price < 1000).cast("double")  # asking prices like 0 or 1 say nothing
    return [F.lit(1.0), price / 1e5, number("sqft") / 1e3, number("bedrooms"), number("bathrooms"), token,
            token * number("sqft") / 1e3, *[(norm_enum("property_type") == kind).cast("double") for kind in S.PROPERTY_TYPE_VALUES[1:]]]


def estimate_sale_prices(t, folds: int = 5, rounds: int = 4) -> DataFrame:
    """What every listing would sell for, by a regression on past sales that never sees the listing's own.

    Listings are dealt to folds, and each fold is estimated by a model of the
    others' sales.  The models correct the asking price and shrink to it where sales are
    few.  They minimize absolute errors by reweighted least squares, so odd sales hardly
    matter.  Each round is one aggregation to a few sums per model, of which only
    these reach the driver.
    """
    listings = t.properties.select("property_id", F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
                                   F.transform(F.array(*_features()), lambda x: F.coalesce(x, F.lit(0.0))).alias("x"),
                                   F.pmod(F.xxhash64("property_id"), F.lit(folds)).alias("fold"))
    sales = (listings.join(latest_sales(t.sold_listings), "property_id")
             .select("fold", "x", (F.col("sold_price").cast("double") - F.col("price")).alias("y")).checkpoint())
    size, models = len(_features()), np.zeros((folds, len(_features())))
    taught = sales.withColumn("model", F.explode(F.filter(
        F.sequence(F.lit(0).cast("long"), F.lit(folds - 1).cast("long")), lambda m: m != F.col("fold"))))
    cells = [(i, j) for i in range(size) for j in range(i, size)]

    def predicted(model: str) -> Column:
        weights = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in models])[F.col(model).cast("int")]
        return F.aggregate(F.zip_with("x", weights, lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)

    for _ in range(rounds):
        weighted = taught.withColumn("w", 1 / (F.abs(F.col("y") - predicted("model")) + 1000))
        sums = weighted.groupBy("model").agg(
            *[F.sum(F.col("w") * F.col("x")[i] * F.col("x")[j]) for i, j in cells],
            *[F.sum(F.col("w") * F.col("x")[i] * F.col("y")) for i in range(size)])
        for row in sums.collect():
            squares = np.zeros((size, size))
            for (i, j), value in zip(cells, row[1:]):
                squares[i, j] = squares[j, i] = value
            models[row["model"]] = np.linalg.solve(squares + np.eye(size) * 1e-3, np.array(row[1 + len(cells):]))
    return listings.select("property_id", F.greatest(F.col("price") + predicted("fold"), F.lit(0.0)).alias("estimated_price"))
