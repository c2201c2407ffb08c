"""Loads that stop at any of their writes lose nothing and double nothing when they run again."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from kinnis.plans import loads
from kinnis.plans.batch_log import rejections_path
from kinnis.sources.tables import Tables, clone_tables, write_table

from .conftest import sf_dir


class Stopped(Exception):
    pass


def stop_at(monkeypatch, nth):
    """Let the ``nth`` write of a Parquet folder fail before it begins."""
    write, left = DataFrameWriter.parquet, [nth]

    def parquet(self, *args, **kwargs):
        left[0] -= 1
        if not left[0]:
            raise Stopped
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_a_load_stopped_at_each_write(spark, workdir, monkeypatch):
    root = f"{workdir}/tables"
    clone_tables(spark, sf_dir("odd"), root, ["users", "properties", "listing_submissions"])
    t = Tables(spark, root)
    before, last = t.properties.count(), t.properties.agg(F.max("property_id")).first()[0]
    stops = 0
    for nth in range(1, 9):
        with monkeypatch.context() as patch:
            stop_at(patch, nth)
            try:
                loads.load_valid_listings_into(t)
                break
            except Stopped:
                stops += 1
    assert stops >= 4
    added = t.properties.where(F.col("property_id") > last)
    seqs = t.listing_submissions.select("seq").distinct().count()
    rejected = spark.read.parquet(rejections_path(root, "listing_submissions"))
    assert added.count() == added.select("property_id").distinct().count() == seqs - rejected.count() > 0
    assert t.properties.count() == before + added.count()
    assert added.agg(F.max("property_id")).first()[0] == last + added.count()


def test_rows_missing_after_half_an_append_are_added(spark, workdir, monkeypatch):
    root = f"{workdir}/tables"
    clone_tables(spark, sf_dir("odd"), root, ["users", "user_signups"])
    t = Tables(spark, root)
    before = t.users.count()
    with monkeypatch.context() as patch:
        stop_at(patch, 4)  # rejections, accepted rows and the plan are written, the table is not
        with pytest.raises(Stopped):
            loads.load_user_signups_into(t)
    assert t.users.count() == before
    planned = spark.read.parquet(spark.read.parquet(f"{root}/_planned").first()["path"])
    half = planned.where(F.col("user_id") % 2 == 0).count()
    assert 0 < half < planned.count()
    write_table(planned.where(F.col("user_id") % 2 == 0), root, "users")
    assert loads.load_user_signups_into(t).count() == 0
    assert t.users.count() == before + planned.count() == t.users.select("user_id").distinct().count() + (
        before - spark.read.parquet(f"{sf_dir('odd')}/users.parquet").select("user_id").distinct().count())


@pytest.mark.parametrize("load", [loads.load_listing_submissions_into, loads.load_valid_listings_into])
def test_a_refused_batch_loads_once_it_is_mended(spark, workdir, load):
    root = f"{workdir}/tables"
    clone_tables(spark, sf_dir("sf0.001"), root, ["users", "properties", "listing_submissions"])
    t = Tables(spark, root)
    owner = 4_000_000_000  # made up: no account has it yet
    fresh = (t.properties.limit(3).withColumn("seq", F.monotonically_increasing_id())
             .withColumn("owner_id", F.lit(owner)).fillna({"status": "active"}).checkpoint())
    write_table(fresh, root, "listing_submissions", mode="overwrite")
    before = t.properties.count()
    for _ in range(2):
        assert loads.load_listing_submissions_into(t).count() == 0
    assert t.properties.count() == before
    assert spark.read.parquet(rejections_path(root, "listing_violations")).count() == 3
    write_table(t.users.limit(1).withColumn("user_id", F.lit(owner)).checkpoint(), root, "users")
    assert load(t).count() == 3 and load(t).count() == 0
    assert t.properties.count() == before + 3
