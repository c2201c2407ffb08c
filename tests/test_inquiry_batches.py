"""Batches of contact requests that load or are refused one by one."""

from collections import defaultdict

from pyspark.sql import functions as F

from kinnis.functions.text import to_hours
from kinnis.plans.batch_log import rejections_path
from kinnis.plans.loads import load_inquiry_batches_into
from kinnis.sources.tables import Tables, clone_tables, create_tables, write_table

from .conftest import sf_dir
from .test_interrupted_loads import Stopped, stop_at


def expected(t, requests, first=1):
    users, listings = ({r[0] for r in t[name].collect()} for name in ("users", "properties"))
    text = lambda s: s is not None and s.strip(" ") != ""
    fits = lambda r: len((r["message"] or "").encode()) <= 65535 and len(r["phone_number"] or "") <= 20
    batches = defaultdict(list)
    for r in requests.collect():
        good = (r["user_id"] in users and r["property_id"] in listings and (r["agent_id"] is None or r["agent_id"] in users)
                and (text(r["message"]) or text(r["phone_number"])) and fits(r))
        batches[r["batch_start"]].append((r["seq"], good))
    rows, ids = {}, {}
    for start, requests in sorted(batches.items()):
        bad = sum(not good for _, good in requests)
        rows[start] = ("refused", len(requests), bad, None, None) if bad else (
            "loaded", len(requests), 0, first, first + len(requests) - 1)
        if not bad:
            for i, (seq, _) in enumerate(sorted(requests)):
                ids[seq] = first + i
            first += len(requests)
    return rows, ids


def test_batches_follow_the_rules_and_load_once(spark, workdir, monkeypatch):
    clone_tables(spark, sf_dir("sf0.001"), workdir, ["users", "properties"])
    create_tables(spark, workdir, ["inquiries"])
    t = Tables(spark, workdir)
    requests = Tables(spark, sf_dir("sf0.001")).inquiries.withColumnRenamed("inquiry_id", "seq").withColumn(
        "batch_start", to_hours("inquiry_at")).checkpoint()
    rows, ids = expected(t, requests)
    # A stop while the table is written must not matter.
    with monkeypatch.context() as patch:
        stop_at(patch, 5)
        try:
            load_inquiry_batches_into(t, requests)
            raise AssertionError("the load was to stop")
        except Stopped:
            assert t.inquiries.isEmpty()
    # The stopped load is finished first, so its batches are no longer new.
    left = {r["batch_start"]: tuple(r)[1:] for r in load_inquiry_batches_into(t, requests).collect()}
    assert left == {start: row for start, row in rows.items() if row[0] == "refused"}
    assert {(r["inquiry_at"], r["inquiry_id"]) for r in t.inquiries.collect()} == {
        (r["inquiry_at"], ids[r["seq"]]) for r in requests.collect() if r["seq"] in ids}
    assert spark.read.parquet(rejections_path(workdir, "inquiry_batches")).count() == sum(row[2] for row in rows.values())


def test_a_refused_batch_loads_later_with_ids_that_run_on(spark, workdir):
    clone_tables(spark, sf_dir("sf0.001"), workdir, ["users", "properties"])
    create_tables(spark, workdir, ["inquiries"])
    t = Tables(spark, workdir)
    user, listing, new = t.users.first()["user_id"], t.properties.first()["property_id"], 4_000_000_000
    # Made-up requests in three hours; the account of the second one comes later.
    made_up = [(1, 1, user), (2, 1, user), (3, 2, new), (4, 2, user), (5, 3, user)]
    hour = lambda h: F.timestamp_add("HOUR", h, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    requests = spark.createDataFrame(made_up, "seq long, h int, user_id long").select(
        "seq", "user_id", F.lit(listing).alias("property_id"), F.lit(None).cast("long").alias("agent_id"),
        F.lit("hello").alias("message"), F.lit(None).cast("string").alias("phone_number"),
        hour(F.col("h")).alias("inquiry_at"), hour(F.col("h")).alias("batch_start")).checkpoint()
    found = load_inquiry_batches_into(t, requests).orderBy("batch_start").collect()
    assert [tuple(r)[1:] for r in found] == [("loaded", 2, 0, 1, 2), ("refused", 2, 1, None, None), ("loaded", 1, 0, 3, 3)]
    write_table(t.users.limit(1).withColumn("user_id", F.lit(new)).checkpoint(), workdir, "users")
    found = load_inquiry_batches_into(t, requests).collect()
    assert [tuple(r)[1:] for r in found] == [("loaded", 2, 0, 4, 5)]
    assert load_inquiry_batches_into(t, requests).isEmpty() and t.inquiries.count() == 5
