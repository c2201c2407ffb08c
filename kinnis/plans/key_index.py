"""An index of all taken unique keys, so that loads find collisions without reading the stored tables.

Every key value is stored with a hash of it and the lowest primary key that holds
it.  The entries of each key are split and sorted by the hash, and each file has a
Bloom filter of its hashes.  A few incoming keys are thus
looked up by their hashes, which reads single pages of single files; many are
joined, which reads the index of their key once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis.plans.quality import UNIQUE_KEYS, unique_key_rows
from kinnis.sources.tables import read_log

KEY = ["constraint_name", "a", "b", "s"]
ENTRIES = "key_hash bigint, a bigint, b bigint, s string, holder_id bigint, constraint_name string, bucket int"
# Folders per key; on a large warehouse, take more.
BUCKETS = 16
# Up to so many incoming keys are looked up one by one.
FEW = 200


class TakenKeys:
    """The index below ``path``: build it once, add what loads append, look incoming rows up."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _hashed(self, keys: DataFrame) -> DataFrame:
        hashed = keys.withColumn("key_hash", F.xxhash64(*KEY))
        return hashed.withColumn("bucket", F.pmod(F.shiftright("key_hash", 40), F.lit(self.buckets)).cast("int"))

    def add(self, table: str, rows: DataFrame) -> None:
        """Index the unique keys of rows of a stored table: all of them at first, then only those a load appended."""
        entries = self._hashed(unique_key_rows(rows, table).groupBy(*KEY).agg(F.min("row_id").alias("holder_id")))
        (entries.repartition("constraint_name", "bucket").sortWithinPartitions("constraint_name", "bucket", "key_hash")
         .write.mode("append").option("parquet.bloom.filter.enabled#key_hash", "true")
         .partitionBy("constraint_name", "bucket").parquet(self.path))

    def entries(self, keys: DataFrame) -> DataFrame:
        """Index entries that may hold the given keys: only theirs if the keys are few."""
        index = read_log(self.spark, self.path, ENTRIES)
        few = keys.select("constraint_name", "bucket", "key_hash").distinct().limit(FEW + 1).collect()
        if len(few) > FEW:
            return index.join(F.broadcast(keys.select("constraint_name").distinct()), "constraint_name", "left_semi")
        wanted = [F.col("key_hash") == r["key_hash"] for r in few] or [F.lit(False)]
        return index.where(F.col("constraint_name").isin([r["constraint_name"] for r in few])
                           & F.col("bucket").isin([r["bucket"] for r in few]) & reduce(or_, wanted))

    def find(self, table: str, incoming: DataFrame) -> DataFrame:
        """``constraint_name``, ``seq`` and ``holder_id`` of each incoming key that a row of ``table`` holds.

        ``incoming`` has ``seq`` and the columns of the table's unique keys.  Copies
        of a row count once, and a key with a null part is never taken.
        """
        keys = self._hashed(unique_key_rows(incoming, table, "seq").distinct()).checkpoint()
        stored = self.entries(keys)
        same = [keys[c].eqNullSafe(stored[c]) for c in ("constraint_name", "key_hash", "a", "b", "s")]
        return (keys.join(stored, reduce(lambda x, y: x & y, same)).groupBy(keys["constraint_name"], F.col("row_id").alias("seq"))
                .agg(F.min("holder_id").alias("holder_id")))


# Which stored table each incoming one is loaded into.
TARGETS = {"user_signups": "users", "image_uploads": "property_images", "favorite_clicks": "favorites"}


def index_taken_keys(t, path: str) -> DataFrame:
    """Index the unique keys of all stored tables below ``path``, and look up all incoming rows."""
    index = TakenKeys(t.spark, path)
    for table in {table for table, _ in UNIQUE_KEYS.values()}:
        index.add(table, t[table])
    return reduce(DataFrame.unionByName, [index.find(target, t[batch]) for batch, target in TARGETS.items()])
