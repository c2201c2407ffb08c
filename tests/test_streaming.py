"""Streams landed in key order as several files, stopped and restarted halfway."""

import os

import pytest
from pyspark.sql import functions as F

from kinnis.plans import loads as L
from kinnis.plans import quality, reports
from kinnis.sources.tables import Tables, clone_tables
from kinnis.streaming import analytics
from kinnis.streaming import loads as SL
from kinnis.streaming.common import run_until_caught_up

from .conftest import sf_dir

CHUNKS = 4


def land(df, col, landing, part):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) // CHUNKS + 1
    todo = range(0, CHUNKS // 2) if part == 0 else range(CHUNKS // 2, CHUNKS)
    for j in todo:
        (df.where((F.col(col) >= lo + j * width) & (F.col(col) < lo + (j + 1) * width))
         .coalesce(1).write.mode("append").parquet(landing))


def two_phase(df, col, tmp, start):
    landing, ckpt = os.path.join(tmp, "landing"), os.path.join(tmp, "ckpt")
    for part in (0, 1):
        land(df, col, landing, part)
        for q in start(landing, ckpt):
            run_until_caught_up(q)


def same(a, b):
    cols = a.columns
    return sorted(map(tuple, a.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, b.select(*cols).collect()), key=repr)


@pytest.fixture()
def odd(spark):
    return Tables(spark, sf_dir("odd"))


def test_favorite_clicks_stream_equals_batch_load(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    clone_tables(spark, odd.root, root, ["favorites"])
    two_phase(odd.favorite_clicks, "seq", str(tmp_path),
              lambda landing, ckpt: [SL.favorite_clicks_stream(spark, landing, root, ckpt)])
    got = SL.accepted_rows(spark, root, "favorite_clicks",
                           ["favorite_id", "seq", "user_id", "property_id", "created_at"])
    assert same(got, L.plan_favorite_clicks(odd.favorite_clicks, odd.favorites))
    assert Tables(spark, root).favorites.count() == odd.favorites.count() + got.count()


def test_user_signups_stream_equals_batch_load(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    clone_tables(spark, odd.root, root, ["users"])
    two_phase(odd.user_signups, "seq", str(tmp_path),
              lambda landing, ckpt: [SL.user_signups_stream(spark, landing, root, ckpt)])
    got = SL.accepted_rows(spark, root, "user_signups",
                           ["seq", "user_id", "username", "email", "password_hash",
                            "phone_number", "created_at"])
    assert same(got, L.plan_user_signups(odd.user_signups, odd.users)[0])


def test_image_uploads_stream_equals_batch_load(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    clone_tables(spark, odd.root, root, ["properties", "property_images"])
    two_phase(odd.image_uploads, "seq", str(tmp_path),
              lambda landing, ckpt: [SL.image_uploads_stream(spark, landing, root, ckpt)])
    got = SL.accepted_rows(spark, root, "image_uploads",
                           ["seq", "img_id", "property_id", "img_url", "img_order", "alt_text"])
    want = L.plan_image_uploads(odd.image_uploads, odd.property_images, odd.properties)[0]
    assert same(got, want)


def test_inquiry_counts_and_recent_inquiries(spark, odd, tmp_path):
    counts, recent = str(tmp_path / "counts"), str(tmp_path / "recent")
    two_phase(odd.inquiries, "inquiry_id", str(tmp_path),
              lambda landing, ckpt: [
                  analytics.inquiry_counts_stream(spark, landing, counts, ckpt + "/c"),
                  analytics.recent_inquiries_stream(spark, landing, odd.root, recent,
                                                    ckpt + "/r")])
    want = odd.inquiries.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("inquiry_count"), F.max("inquiry_at").alias("last_inquiry_at"))
    assert same(analytics.inquiry_counts(spark, counts).select(*want.columns), want)
    got = [r.inquiry_id for r in analytics.newest_inquiries(spark, recent).collect()]
    assert got == [r.inquiry_id for r in reports.recent_inquiries(odd).collect()]


def test_hourly_click_counts_keep_late_clicks(spark, odd, tmp_path):
    state, result = str(tmp_path / "state"), str(tmp_path / "result")
    two_phase(odd.favorite_clicks, "seq", str(tmp_path),
              lambda landing, ckpt: [analytics.hourly_click_counts_stream(
                  spark, landing, state, result, ckpt)])
    clicks = odd.favorite_clicks.dropDuplicates(["seq"]).withColumn(
        "window_start", F.date_trunc("hour", "clicked_at").cast("timestamp_ntz"))
    want = clicks.groupBy("property_id", "window_start").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))
    got = spark.read.parquet(result).select("property_id", "window_start", "clicks", "users")
    assert same(got, want)


def test_contact_quarantine_stream(spark, odd, tmp_path):
    quarantine, clean = str(tmp_path / "q"), str(tmp_path / "c")
    two_phase(odd.inquiries, "inquiry_id", str(tmp_path),
              lambda landing, ckpt: list(analytics.inquiry_contact_streams(
                  spark, landing, quarantine, clean, ckpt)))
    got = spark.read.parquet(quarantine)
    assert same(got, quality.check_inquiry_contact(odd))
    assert got.count() + spark.read.parquet(clean).count() == odd.inquiries.count()


def test_logged_append_repairs_a_write_cut_short(spark, odd, tmp_path):
    from kinnis.streaming.common import LoggedAppend
    root = str(tmp_path / "wh")
    clone_tables(spark, odd.root, root, ["favorites"])
    before = Tables(spark, root).favorites.count()
    sink = LoggedAppend(spark, root, "favorites", "favorite_id", str(tmp_path / "log"),
                        SL.FAVORITE_LOG)
    rows = L.plan_favorite_clicks(odd.favorite_clicks.where("seq <= 50"), odd.favorites)
    # Log the batch but stop before the table append, as a crash would.
    rows.withColumn("batch_id", F.lit(0).cast("bigint")).select(
        *[c.split(" ")[0] for c in SL.FAVORITE_LOG.split(", ")]).write.parquet(
        str(tmp_path / "log"))
    assert sink.seen_batch(0)
    sink.repair()
    sink.repair()
    assert Tables(spark, root).favorites.count() == before + rows.count()


def test_continuous_trigger_keeps_up_and_stops_cleanly(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    clone_tables(spark, odd.root, root, ["favorites"])
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    land(odd.favorite_clicks, "seq", landing, 0)
    q = SL.favorite_clicks_stream(spark, landing, root, ckpt, max_files_per_trigger=None,
                                  trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        land(odd.favorite_clicks, "seq", landing, 1)
        q.processAllAvailable()
    finally:
        q.stop()
    got = SL.accepted_rows(spark, root, "favorite_clicks",
                           ["favorite_id", "seq", "user_id", "property_id", "created_at"])
    assert same(got, L.plan_favorite_clicks(odd.favorite_clicks, odd.favorites))
