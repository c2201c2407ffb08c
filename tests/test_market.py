"""Prices, recommendations and estimates on small made-up tables with known answers."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.plans import similar_listings
from kinnis.plans.market import listing_price_changes, monthly_market_index
from kinnis.plans.valuation import estimate_sale_prices, latest_sales
from kinnis.sources.tables import Tables

from .conftest import sf_dir


def listing(i, city="Tallinn", price=100, listed=dt.datetime(2025, 1, 1), **other):
    row = dict(property_id=i, owner_id=1, address="a", city=city, state="s", zipcode=None, price=Decimal(price), description=None,
               bedrooms=2, bathrooms=1, sqft=900, listing_at=listed, status="active", property_type="condo") | other
    return tuple(row[f.name] for f in S.PROPERTIES.schema)


def tables(spark, **rows):
    return SimpleNamespace(**{name: spark.createDataFrame(rows.get(name, []), S.ALL_TABLES[name].schema)
                              for name in ("properties", "favorites", "asking_prices", "sold_listings")})


def test_price_history_with_known_answers(spark):
    day = lambda n: dt.datetime(2025, 2, n)
    t = tables(spark, properties=[listing(1), listing(2), listing(3)], sold_listings=[(1, 1, Decimal(80), day(20)), (2, 1, Decimal(70), day(25))],
               asking_prices=[(i, p, Decimal(price), at) for i, p, price, at in (
                   (1, 1, 100, day(1)), (2, 1, 100, day(2)), (5, 1, 90, day(5)), (4, 1, 95, day(5)), (6, 1, 60, day(21)), (7, 2, 50, day(1)))])
    found = {r["property_id"]: r for r in listing_price_changes(t).collect()}
    assert [tuple(c) for c in found[1]["changes"]] == [(day(5), Decimal(100), Decimal(95)), (day(5), Decimal(95), Decimal(90))]
    assert (found[1]["first_price"], found[1]["last_price"], found[1]["change_count"], found[1]["days_on_market"]) == (100, 90, 2, 50)
    assert (found[2]["first_price"], found[2]["change_count"], found[2]["changes"], found[2]["sold_at"]) == (50, 0, [], None)
    assert (found[3]["first_price"], found[3]["change_count"], found[3]["changes"]) == (None, 0, [])


def test_market_index_at_month_starts(spark):
    first = lambda m, **more: dt.datetime(2025, m, 1, **more)
    t = tables(spark, properties=[listing(1, "Pärnu", listed=first(2)), listing(2, "PARNU ", 300, listed=first(2, second=1))],
               asking_prices=[(1, 1, Decimal(200), first(4)), (2, 1, Decimal(210), first(4)), (3, 2, Decimal(500), first(3, hour=1))],
               sold_listings=[(1, 1, Decimal(1), first(1)), (2, 1, Decimal(1), first(5)), (3, 2, Decimal(1), first(5, second=1))])
    found = {(r["month_start"].month, r["listing_count"], r["median_price"]) for r in monthly_market_index(t).collect()}
    assert found == {(2, 1, 100.0), (3, 2, 200.0), (4, 2, 355.0), (5, 1, 500.0)}


def test_pairs_of_active_users_are_the_same_in_small_blocks(spark, monkeypatch):
    saved = [(i, u, p, None) for i, (u, p) in enumerate((u, p) for u in range(6) for p in range(40) if (u * p + p) % (u + 1) < 2)]
    t = tables(spark, properties=[listing(p) for p in range(39)], favorites=saved + [(900 + i, *r[1:]) for i, r in enumerate(saved[:20])])
    savers = {p: {u for _, u, q, _ in saved if q == p} for p in range(39)}
    expected = {(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in savers.items() for b, y in savers.items() if a != b and x & y}
    for block in (256, 4):
        monkeypatch.setattr(similar_listings, "BLOCK", block)
        found = similar_listings.also_saved_listings(t, k=None).drop("position").collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_estimates_beat_the_asking_price_and_ignore_own_sales(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    estimates = estimate_sale_prices(t).checkpoint()
    assert estimates.count() == t.properties.count() and estimates.where("estimated_price is null or estimated_price < 0").isEmpty()
    sold = estimates.join(t.properties, "property_id").join(latest_sales(t.sold_listings), "property_id")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("sold_price")))
    ours, asking = sold.agg(error("estimated_price"), error("price")).first()
    assert ours < 0.9 * float(asking)
    # Ten times the price for one sale changes other listings' estimates, never its own.
    one = sold.first()["property_id"]
    changed = t.sold_listings.withColumn("sold_price", F.when(F.col("property_id") == one, F.col("sold_price") * 10)
                                         .otherwise(F.col("sold_price")).cast("decimal(12,0)"))
    again = estimate_sale_prices(SimpleNamespace(properties=t.properties, sold_listings=changed)).checkpoint()
    price = lambda rows: rows.where(F.col("property_id") == one).first()["estimated_price"]
    assert abs(price(again) - price(estimates)) < 1e-3
    no_sales = estimate_sale_prices(SimpleNamespace(properties=t.properties.limit(5), sold_listings=changed.limit(0)))
    assert no_sales.join(t.properties, "property_id").where("abs(estimated_price - price) > 1e-6").isEmpty()
