"""Continuously maintained results over streams of inquiries and clicks."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinnis.functions.text import to_hours
from kinnis.plans import reports
from kinnis.plans.quality import inquiry_has_contact
from kinnis.sources.tables import Tables, read_log
from kinnis.streaming.common import CATCH_UP, Versions, read_stream, start_batches


RESULT_BUCKETS = 64
INQUIRY_COUNTS = "property_id bigint, inquiry_count bigint, last_inquiry_at timestamp_ntz"
RECENT_INQUIRIES = "inquiry_id bigint, username string, address string, message string, inquiry_at timestamp_ntz"


def inquiry_counts(spark: SparkSession, result: str) -> DataFrame:
    """The running counts as of the last complete micro-batch."""
    return Versions(spark, result, INQUIRY_COUNTS).current().drop("part")


def newest_inquiries(spark: SparkSession, result: str) -> DataFrame:
    """The newest inquiries as of the last complete micro-batch, newest first."""
    return (Versions(spark, result, RECENT_INQUIRIES).current().drop("part")
            .orderBy(F.col("inquiry_at").desc(), F.col("inquiry_id").asc()))


def inquiry_counts_stream(spark: SparkSession, landing: str, result: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1,
                          buckets: int = RESULT_BUCKETS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running inquiry count and latest inquiry time per listing.

    A stateful streaming aggregation: each micro-batch is partially
    aggregated before the state update, so a listing holding a tenth of all
    inquiries costs one state row.  In update mode only the listings a
    micro-batch touched come out, with their new totals; they replace the old
    rows in ``result``, which is split by a hash of the listing so that only
    touched parts get a new version.  A replayed micro-batch yields the same
    totals.  Read the result with :func:`inquiry_counts`.
    """
    counts = (read_stream(spark, landing, "inquiries", max_files_per_trigger)
              .groupBy("property_id")
              .agg(F.count(F.lit(1)).alias("inquiry_count"),
                   F.max("inquiry_at").alias("last_inquiry_at")))
    table = Versions(spark, result, INQUIRY_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("part", F.pmod(F.xxhash64("property_id"), F.lit(buckets))).checkpoint(eager=True)
        kept = (table.current(before=batch_id).join(updates.select("part").distinct(), "part", "left_semi")
                .join(updates.select(F.col("property_id").alias("updated")),
                      F.col("property_id").eqNullSafe(F.col("updated")), "left_anti"))
        table.write(kept.unionByName(updates), batch_id)

    return (counts.writeStream.queryName("inquiry_counts").outputMode("update")
            .foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP)).start())


CLICK_LOG = ("seq bigint, property_id bigint, user_id bigint, window_start timestamp_ntz, "
             "day date")


def hourly_click_counts_stream(spark: SparkSession, landing: str, state: str, result: str,
                               checkpoint: str, max_files_per_trigger: int | None = 1,
                               trigger: dict | None = None) -> StreamingQuery:
    """Save clicks per listing and hourly event-time window, late clicks included.

    A watermark would drop clicks that arrive days late, so windows are kept
    in a state table of distinct clicks partitioned by day instead.  Each
    micro-batch appends its new clicks (a ``seq`` seen before is a copy), then
    recomputes the days it touched from that table and replaces just those
    days of the result, so a replayed micro-batch changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = (batch.dropDuplicates(["seq"])
                  .select("seq", "property_id", "user_id",
                          to_hours("clicked_at").alias("window_start"))
                  .withColumn("day", F.to_date("window_start")))
        clicks = clicks.checkpoint(eager=True)
        days = [r["day"] for r in clicks.select("day").distinct().collect()]
        if not days:
            return
        seen = read_log(spark, state, CLICK_LOG).where(F.col("day").isin(days))
        new = clicks.join(seen.select("seq"), "seq", "left_anti")
        new.write.mode("append").partitionBy("day").parquet(state)
        touched = spark.read.parquet(state).where(F.col("day").isin(days))
        windows = (touched.groupBy("day", "property_id", "window_start")
                   .agg(F.count_distinct("seq").alias("clicks"),
                        F.count_distinct("user_id").alias("users"))
                   .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
        (windows.select("property_id", "window_start", "window_end", "clicks", "users", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(result))

    stream = read_stream(spark, landing, "favorite_clicks", max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, "hourly_click_counts", trigger)


def recent_inquiries_stream(spark: SparkSession, landing: str, root: str, result: str,
                            checkpoint: str, as_of=None, days: int = 30, k: int = 10,
                            max_files_per_trigger: int | None = 1,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``k`` inquiries on active or unknown-status listings current.

    Users and listings are fixed tables joined to each micro-batch; the
    state is just the current top ``k``, merged with each micro-batch's own
    top ``k`` into a new version, so a replay repeats nothing and a stop loses
    nothing.  Read the result with :func:`newest_inquiries`.
    """
    fixed = Tables(spark, root)
    table = Versions(spark, result, RECENT_INQUIRIES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = SimpleNamespace(users=fixed.users, properties=fixed.properties,
                                 inquiries=batch)
        fresh = reports.recent_inquiries(tables, as_of=as_of, days=days, k=k)
        current = table.current(before=batch_id).drop("part")
        merged = current.unionByName(fresh).dropDuplicates(["inquiry_id"])
        top = merged.orderBy(F.col("inquiry_at").desc(), F.col("inquiry_id").asc()).limit(k)
        table.write(top.withColumn("part", F.lit(0).cast("bigint")), batch_id)

    stream = read_stream(spark, landing, "inquiries", max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, "recent_inquiries", trigger)


def inquiry_contact_streams(spark: SparkSession, landing: str, quarantine: str, clean: str,
                            checkpoint: str, max_files_per_trigger: int | None = 1,
                            trigger: dict | None = None
                            ) -> tuple[StreamingQuery, StreamingQuery]:
    """Divert inquiries without usable contact to ``quarantine``; pass the rest to ``clean``.

    Two stateless queries with file sinks: each sink commits a micro-batch
    together with its progress, so a restart neither loses nor repeats rows.
    """
    stream = read_stream(spark, landing, "inquiries", max_files_per_trigger)
    usable = inquiry_has_contact()
    bad = (stream.where(~usable).select("inquiry_id", "message", "phone_number")
           .writeStream.queryName("inquiry_quarantine").format("parquet")
           .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
           .trigger(**(trigger or CATCH_UP)).start())
    good = (stream.where(usable).writeStream.queryName("inquiry_clean").format("parquet")
            .option("path", clean).option("checkpointLocation", f"{checkpoint}/clean")
            .trigger(**(trigger or CATCH_UP)).start())
    return bad, good
