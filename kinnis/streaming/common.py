"""Shared pieces of the streaming jobs: sources, runs and idempotent appends.

Every job reads a landing folder as a file stream with the table's declared
schema and keeps its progress in a checkpoint folder.  Loads that append to a
stored table write in two steps per micro-batch -- first a load log holding
the accepted rows with their new ids and the batch id, then the table -- and
repair the table from the log when a previous attempt stopped in between.
Ids only grow, so the repair needs nothing but the table's maximum id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinnis import schema as S
from kinnis.sources.tables import Tables, read_log, write_table


def read_stream(spark: SparkSession, landing: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``landing`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(S.ALL_TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class LoggedAppend:
    """Append accepted rows to a stored table exactly once per micro-batch.

    ``log_path`` receives (batch_id + the accepted rows) before the table
    does.  On every micro-batch, ``repair`` first appends any logged rows
    whose ids the table does not reach yet, so a crash between the two
    writes heals itself, and a replayed batch id is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, id_col: str,
                 log_path: str, log_schema: str):
        self.spark, self.root, self.table, self.id_col = spark, root, table, id_col
        self.log_path, self.log_schema = log_path, log_schema

    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path, self.log_schema)

    def repair(self) -> None:
        """Append the last logged micro-batch if the table does not hold it yet.

        Only the newest logged batch can be missing (each micro-batch repairs
        before it writes), and a table append is one job, so checking the
        batch's highest id is enough; that lookup is a pushed-down filter.
        """
        log = self.log()
        last = log.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        rows = log.where(F.col("batch_id") == last)
        top = rows.agg(F.max(self.id_col)).first()[0]
        table = Tables(self.spark, self.root)[self.table]
        if top is None or not table.where(F.col(self.id_col) == top).isEmpty():
            return
        write_table(rows.checkpoint(eager=True), self.root, self.table, mode="append")

    def seen_batch(self, batch_id: int) -> bool:
        return not self.log().where(F.col("batch_id") == batch_id).isEmpty()

    def seen_seqs(self, batch: DataFrame, *more_logs: DataFrame) -> DataFrame:
        """The seqs of ``batch`` that a log already holds (late copies, replays)."""
        logs = self.log().select("seq")
        for other in more_logs:
            logs = logs.unionByName(other.select("seq"))
        return logs.join(batch.select("seq").distinct(), "seq", "left_semi").distinct()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).checkpoint(eager=True)
        log_cols = [c.split(" ")[0] for c in self.log_schema.split(", ")]
        rows.select(*log_cols).write.mode("append").parquet(self.log_path)
        write_table(rows, self.root, self.table, mode="append")


CATCH_UP = {"availableNow": True}


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``: the default
    ``{"availableNow": True}`` processes what has landed and stops (a
    scheduled catch-up run); ``{"processingTime": "1 minute"}`` keeps running.
    """
    return (stream.writeStream.queryName(name)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP))
            .start())


class Versions:
    """A result table that micro-batches replace part by part without a moment at which rows are missing.

    Each micro-batch writes the parts that it changes as a new version, and notes the
    version once it is complete.  Readers take the newest noted version of every
    part, so a stop during a write leaves the result as it was.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.columns = [c.strip().split(" ")[0] for c in schema.split(", ")]

    def current(self, before: int | None = None) -> DataFrame:
        """Rows of the newest versions, with their ``part``; ``before`` leaves out that version and later ones."""
        noted = read_log(self.spark, f"{self.path}/complete", "version bigint, part bigint")
        if before is not None:
            noted = noted.where(F.col("version") < before)
        newest = noted.groupBy("part").agg(F.max("version").alias("version"))
        rows = read_log(self.spark, f"{self.path}/rows", f"{self.schema}, version bigint, part bigint")
        return rows.join(newest, ["version", "part"], "left_semi").select(*self.columns, "part")

    def write(self, rows: DataFrame, version: int) -> None:
        """Replace the parts that ``rows`` (with its column ``part``) holds; a repeated version replaces itself."""
        rows = rows.withColumn("version", F.lit(version).cast("bigint")).checkpoint(eager=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version", "part").parquet(f"{self.path}/rows"))
        rows.select("version", "part").distinct().coalesce(1).write.mode("append").parquet(f"{self.path}/complete")
