"""Ranking helpers: top-k with total tie-breaking and grouped counts.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge, so a top-k
never sorts the whole input.  ``k=None`` returns everything in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Order by ``order`` (which must be total) and keep the first ``k`` rows."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(int(k))


def attach_counts(parent: DataFrame, key: str, counts: DataFrame, count_key: str,
                  name: str) -> DataFrame:
    """Left-join pre-aggregated counts onto a parent; parents without children count 0.

    Aggregating the child before the join keeps the join one-to-one, so a
    parent with many children never multiplies rows.
    """
    joined = parent.join(counts.withColumnRenamed(count_key, "__k"),
                         parent[key] == F.col("__k"), "left")
    return joined.drop("__k").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
