import pytest

from kinnis import jobs

from . import models
from .conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_signups_follow_sequential_model(spark, folder):
    root = sf_dir(folder)
    acc, rej = models.signups(root)
    got = {r.seq: r.user_id for r in jobs.load_user_signups(spark, root).collect()}
    assert got == acc
    got_rej = {r.seq: r.reason for r in jobs.signup_rejections(spark, root).collect()}
    assert got_rej == rej


@pytest.mark.parametrize("folder", FOLDERS)
def test_image_uploads_follow_sequential_model(spark, folder):
    root = sf_dir(folder)
    acc, rej = models.uploads(root)
    got = {r.seq: r.img_id for r in jobs.load_image_uploads(spark, root).collect()}
    assert got == acc
    got_rej = {r.seq: r.reason for r in jobs.image_upload_rejections(spark, root).collect()}
    assert got_rej == rej


@pytest.mark.parametrize("folder", FOLDERS)
def test_favorite_clicks_follow_sequential_model(spark, folder):
    root = sf_dir(folder)
    got = {r.seq: r.favorite_id for r in jobs.load_favorite_clicks(spark, root).collect()}
    assert got == models.clicks(root)


@pytest.mark.parametrize("load, tables, target", [
    ("load_user_signups_into", ["users", "user_signups"], "users"),
    ("load_image_uploads_into", ["properties", "property_images", "image_uploads"],
     "property_images"),
    ("load_favorite_clicks_into", ["favorites", "favorite_clicks"], "favorites"),
    ("load_valid_listings_into", ["users", "properties", "listing_submissions"], "properties"),
])
def test_running_a_batch_again_adds_nothing(spark, tmp_path, load, tables, target):
    from kinnis.plans import loads
    from kinnis.sources.tables import Tables, clone_tables
    root = str(tmp_path)
    clone_tables(spark, sf_dir("odd"), root, tables)
    t = Tables(spark, root)
    before = t[target].count()
    first = getattr(loads, load)(t).count()
    assert first > 0 and t[target].count() == before + first
    assert getattr(loads, load)(t).count() == 0
    assert t[target].count() == before + first


def test_all_or_nothing_listing_load(spark, tmp_path):
    from pyspark.sql import functions as F

    from kinnis.plans import loads
    from kinnis.sources.tables import Tables, clone_tables, write_table
    root = str(tmp_path)
    clone_tables(spark, sf_dir("sf0.01"), root, ["users", "properties", "listing_submissions"])
    t = Tables(spark, root)
    before = t.properties.count()
    assert loads.load_listing_submissions_into(t).count() == 0
    assert t.properties.count() == before
    bad = loads.listing_submission_violations(t.listing_submissions, t.users).select("seq")
    clean = t.listing_submissions.join(bad, "seq", "left_anti").where(F.col("seq") < 100)
    clean = clean.checkpoint()
    write_table(clean, root, "listing_submissions", mode="overwrite")
    added = loads.load_listing_submissions_into(t).count()
    assert added == clean.dropDuplicates(["seq"]).count() > 0
    assert t.properties.count() == before + added
    assert loads.load_listing_submissions_into(t).count() == 0
    assert t.properties.count() == before + added
