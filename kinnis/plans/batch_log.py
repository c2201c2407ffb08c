"""Appending each incoming batch to a stored table exactly once and whole, wherever a job stops.

A load first writes the rows that it accepts, with their final ids, to a folder of
their own and notes that folder as planned.  Then it appends them to the table and
notes the batch as loaded.  Every load begins by finishing what an earlier one may
have left: of a planned batch, the rows whose ids the table lacks are appended.  A
stop at any point thus neither loses nor doubles a row, and new ids are only ever
given on top of finished loads.  A refused batch leaves no trace here, so it may be
sent again once it is mended.  One load at a time may write below a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.sources.tables import Tables, read_log, write_table

LOADED = "table_name string, batch string"
PLANNED = "table_name string, batch string, target string, path string"


def batch_id(batch: DataFrame) -> str:
    """Fingerprint of a batch's contents: equal for the same rows in any order or number of copies."""
    row = batch.dropDuplicates(["seq"]).agg(F.bit_xor(F.xxhash64(*batch.columns)), F.count(F.lit(1))).first()
    return f"{(row[0] or 0) & (1 << 64) - 1:016x}-{row[1]}"


def _note(t: Tables, log: str, row: tuple, schema: str) -> None:
    t.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{t.root}/{log}")


def is_loaded(t: Tables, name: str, batch: str) -> bool:
    """Whether the table holds this batch of the incoming table ``name``.  Finishes interrupted loads first."""
    finish_loads(t)
    log = read_log(t.spark, f"{t.root}/_batches", LOADED)
    return not log.where((F.col("table_name") == name) & (F.col("batch") == batch)).isEmpty()


def finish_loads(t: Tables) -> None:
    """Append what planned batches still lack in their tables, and note them as loaded."""
    planned = read_log(t.spark, f"{t.root}/_planned", PLANNED)
    loaded = read_log(t.spark, f"{t.root}/_batches", LOADED)
    for plan in planned.join(loaded, ["table_name", "batch"], "left_anti").collect():  # one at most
        rows, key = t.spark.read.parquet(plan["path"]), S.STORED_TABLES[plan["target"]].key
        low, high = rows.agg(F.min(key), F.max(key)).first()
        if low is not None:
            # New ids lie above all others, so this reads little of the table.
            stored = t[plan["target"]].where(F.col(key).between(low, high)).select(key)
            write_table(rows.join(stored, key, "left_anti"), t.root, plan["target"])
        _note(t, "_batches", (plan["table_name"], plan["batch"]), LOADED)


def planned_batches(t: Tables, name: str) -> DataFrame:
    """Batches of ``name`` that are loaded or will be finished, as ``delivery``."""
    log = read_log(t.spark, f"{t.root}/_planned", PLANNED)
    return log.where(F.col("table_name") == name).select(F.col("batch").alias("delivery"))


def append_once(t: Tables, name: str, batch: str, target: str, rows: DataFrame) -> DataFrame:
    """Append the accepted rows of a batch to ``target``; returns them as stored for the load."""
    path = f"{t.root}/_loads/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    _note(t, "_planned", (name, batch, target, path), PLANNED)
    finish_loads(t)
    return t.spark.read.schema(rows.schema).parquet(path)


def rejections_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_rejected/{name}"


def write_rejections(t: Tables, name: str, batch: str, rows: DataFrame) -> None:
    """Append rows to a rejection table, each with the batch it came in, unless they are there already."""
    path = rejections_path(t.root, name)
    noted = read_log(t.spark, path, "batch string, row_hash bigint").where(F.col("batch") == batch).select("row_hash")
    hashed = rows.withColumn("row_hash", F.xxhash64(*rows.columns)).join(noted, "row_hash", "left_anti")
    hashed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(path)
