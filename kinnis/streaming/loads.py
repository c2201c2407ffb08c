"""Continuous loads: raw batches arriving as files, loaded micro-batch by micro-batch.

Each micro-batch runs the same set-based rules as the batch loads
(:mod:`kinnis.plans.loads`) against the table as it stands, so collisions
spanning micro-batches are caught by the stored rows themselves.  The input
arrives in ``seq`` order apart from late exact copies, which the load logs
recognise by their ``seq``.  Results are final once the stream has caught up,
and a stop and restart at any point gives the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinnis.plans import loads as L
from kinnis.sources.tables import Tables, read_log
from kinnis.streaming.common import LoggedAppend, read_stream, start_batches

FAVORITE_LOG = ("batch_id bigint, favorite_id bigint, seq bigint, user_id bigint, "
                "property_id bigint, created_at timestamp_ntz")
USER_LOG = ("batch_id bigint, seq bigint, user_id bigint, username string, email string, "
            "password_hash string, phone_number string, created_at timestamp_ntz")
IMAGE_LOG = ("batch_id bigint, seq bigint, img_id bigint, property_id bigint, img_url string, "
             "img_order bigint, alt_text string")
REJECT_LOG = "batch_id bigint, seq bigint, reason string"


def _paths(root: str, name: str) -> tuple[str, str]:
    base = f"{root.rstrip('/')}/_stream/{name}"
    return f"{base}/accepted", f"{base}/rejected"


def favorite_clicks_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = 1,
                           trigger: dict | None = None) -> StreamingQuery:
    """Load save clicks into favorites as they arrive; first click per pair wins."""
    accepted_path, _ = _paths(root, "favorite_clicks")
    sink = LoggedAppend(spark, root, "favorites", "favorite_id", accepted_path, FAVORITE_LOG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.repair()
        if sink.seen_batch(batch_id):
            return
        fresh = batch.join(sink.seen_seqs(batch), "seq", "left_anti")
        rows = L.plan_favorite_clicks(fresh, Tables(spark, root).favorites)
        sink.append(rows, batch_id)

    stream = read_stream(spark, landing, "favorite_clicks", max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, "favorite_clicks_load", trigger)


def user_signups_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Load account requests into users as they arrive, first come first served."""
    accepted_path, rejected_path = _paths(root, "user_signups")
    sink = LoggedAppend(spark, root, "users", "user_id", accepted_path, USER_LOG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.repair()
        if sink.seen_batch(batch_id):
            return
        rejected_log = read_log(spark, rejected_path, REJECT_LOG)
        fresh = batch.join(sink.seen_seqs(batch, rejected_log), "seq", "left_anti")
        accepted, rejected = L.plan_user_signups(fresh, Tables(spark, root).users)
        (rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .select("batch_id", "seq", "reason").write.mode("append").parquet(rejected_path))
        sink.append(accepted, batch_id)

    stream = read_stream(spark, landing, "user_signups", max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, "user_signups_load", trigger)


def image_uploads_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1,
                         trigger: dict | None = None) -> StreamingQuery:
    """Add uploaded photos as they arrive, skipping repeated slots and URLs per listing."""
    accepted_path, rejected_path = _paths(root, "image_uploads")
    sink = LoggedAppend(spark, root, "property_images", "img_id", accepted_path, IMAGE_LOG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.repair()
        if sink.seen_batch(batch_id):
            return
        rejected_log = read_log(spark, rejected_path, REJECT_LOG)
        fresh = batch.join(sink.seen_seqs(batch, rejected_log), "seq", "left_anti")
        t = Tables(spark, root)
        accepted, rejected = L.plan_image_uploads(fresh, t.property_images, t.properties)
        (rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .select("batch_id", "seq", "reason").write.mode("append").parquet(rejected_path))
        sink.append(accepted, batch_id)

    stream = read_stream(spark, landing, "image_uploads", max_files_per_trigger)
    return start_batches(stream, handle, checkpoint, "image_uploads_load", trigger)


def accepted_rows(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """The rows a continuous load has appended so far (from its load log)."""
    accepted_path, _ = _paths(root, name)
    schema = {"favorite_clicks": FAVORITE_LOG, "user_signups": USER_LOG,
              "image_uploads": IMAGE_LOG}[name]
    return read_log(spark, accepted_path, schema).select(*columns)
