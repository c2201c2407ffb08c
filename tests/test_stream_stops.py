"""Streams that stop during a write and run again, against plain Python over the whole tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinnis.plans import reports
from kinnis.sources.tables import Tables, clone_tables, write_table
from kinnis.streaming.alerts import price_drop_alerts_stream, sent_alerts
from kinnis.streaming.analytics import inquiry_counts, inquiry_counts_stream, newest_inquiries, recent_inquiries_stream
from kinnis.streaming.common import run_until_caught_up

from .conftest import sf_dir
from .test_interrupted_loads import stop_at

PARTS = 3


def run_with_stops(df, order_col, landing, start, monkeypatch, stops):
    """Land the table in parts; ``stops`` has the write at which the first run over each part fails."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // PARTS + 1
    for i, stop in enumerate(stops):
        df.where(F.col(order_col).between(lo + i * width, lo + (i + 1) * width - 1)).write.mode("append").parquet(landing)
        if stop:
            with monkeypatch.context() as patch:
                stop_at(patch, stop)
                with pytest.raises(Exception):
                    run_until_caught_up(start())
        run_until_caught_up(start())


def expected_alerts(t):
    emails = {r["user_id"]: r["email"] for r in t.users.collect()}
    saved = defaultdict(dict)
    for f in t.favorites.collect():
        saved[f["property_id"]][f["user_id"]] = min(f["created_at"], saved[f["property_id"]].get(f["user_id"], f["created_at"]))
    last, alerts = {}, set()
    for c in t.asking_prices.orderBy("change_id").collect():
        old = last.get(c["property_id"])
        last[c["property_id"]] = c["price"]
        if old is not None and c["price"] < old:
            alerts |= {(c["change_id"], u, emails[u], c["property_id"], old, c["price"], c["changed_at"])
                       for u, at in saved[c["property_id"]].items() if at <= c["changed_at"] and u in emails}
    return alerts


def test_price_drop_alerts(spark, workdir, monkeypatch):
    root = f"{workdir}/tables"
    clone_tables(spark, sf_dir("sf0.001"), root, ["users", "favorites", "asking_prices"])
    t = Tables(spark, root)
    # Made up: someone saved every listing long ago, twice.
    user = t.users.first()["user_id"]
    early = t.asking_prices.select("property_id").distinct().select(
        (F.col("property_id") + 9_000_000).alias("favorite_id"), F.lit(user).alias("user_id"), "property_id",
        F.lit("2001-01-01 00:00:00").cast("timestamp_ntz").alias("created_at")).checkpoint()
    for _ in range(2):
        write_table(early, root, "favorites")
    start = lambda: price_drop_alerts_stream(spark, f"{workdir}/landing", root, f"{workdir}/alerts", f"{workdir}/ckpt", None)
    run_with_stops(t.asking_prices, "change_id", f"{workdir}/landing", start, monkeypatch, (None, 1, 1))
    found = sent_alerts(spark, f"{workdir}/alerts").collect()
    assert {tuple(r) for r in found} == expected_alerts(t) and len(found) == len(set(found)) > 50


def test_results_survive_a_stop_in_each_write(spark, workdir, monkeypatch):
    t = Tables(spark, sf_dir("odd"))
    counts = lambda: inquiry_counts_stream(spark, f"{workdir}/landing", f"{workdir}/counts", f"{workdir}/c", None, 4)
    run_with_stops(t.inquiries, "inquiry_id", f"{workdir}/landing", counts, monkeypatch, (None, 1, 2))
    want = t.inquiries.groupBy("property_id").agg(F.count(F.lit(1)), F.max("inquiry_at")).collect()
    found = inquiry_counts(spark, f"{workdir}/counts").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, want)))

    newest = lambda: recent_inquiries_stream(spark, f"{workdir}/again", t.root, f"{workdir}/recent", f"{workdir}/r",
                                             max_files_per_trigger=None)
    run_with_stops(t.inquiries, "inquiry_id", f"{workdir}/again", newest, monkeypatch, (2, None, 1))
    assert newest_inquiries(spark, f"{workdir}/recent").collect() == reports.recent_inquiries(t).collect()


def test_last_prices_survive_a_stop_in_each_write(spark, workdir, monkeypatch):
    # Made up: three listings whose prices fall, rise or stay over six changes each, saved by two known users and an unknown one.
    at = lambda day: dt.datetime(2025, 1, day)
    prices = {1: [9, 8, 8, 7, 9, 5], 2: [5, 6, 7, 8, 9, 9], 3: [6, 5, 4, 3, 2, 1]}
    changes = [(3 * i + p, p, series[i], at(i + 1)) for p, series in prices.items() for i in range(6)]
    write_table(spark.createDataFrame(changes, "change_id long, property_id long, price int, changed_at timestamp_ntz"),
                workdir, "asking_prices")
    saved = [(1, 1, 1, at(1)), (2, 1, 1, at(3)), (3, 2, 3, at(4)), (4, 99, 3, at(1)), (5, 2, 2, at(1))]
    write_table(spark.createDataFrame(saved, "favorite_id long, user_id long, property_id long, created_at timestamp_ntz"),
                workdir, "favorites")
    clone_tables(spark, sf_dir("sf0.001"), f"{workdir}/given", ["users"])
    write_table(Tables(spark, f"{workdir}/given").users.where("user_id <= 2"), workdir, "users")
    t = Tables(spark, workdir)
    start = lambda: price_drop_alerts_stream(spark, f"{workdir}/landing", workdir, f"{workdir}/alerts", f"{workdir}/ckpt", None)
    run_with_stops(t.asking_prices, "change_id", f"{workdir}/landing", start, monkeypatch, (1, 2, 3))
    found = [tuple(r) for r in sent_alerts(spark, f"{workdir}/alerts").collect()]
    assert sorted(found) == sorted(expected_alerts(t)) and len(found) == 6
