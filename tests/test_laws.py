"""Relations that must hold between queries, and the quantile error bound."""

import pytest
from pyspark.sql import functions as F

from kinnis.functions.text import fold
from kinnis.plans import reports
from kinnis.sources.tables import Tables

from .conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark):
    return Tables(spark, sf_dir(request.param))


def test_quantiles_within_rank_error(t):
    got = {r.city: r for r in reports.city_price_quantiles(t).collect()}
    names = {r.city_key: r.city for r in reports._city_groups(
        t.properties.select("city", "property_id")).collect()}
    prices = {}
    for r in t.properties.select(fold("city").alias("k"), "price").collect():
        prices.setdefault(names[r.k], []).append(r.price)
    for city, row in got.items():
        values = sorted(prices[city])
        n = len(values)
        assert row.listing_count == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, q, v)
            assert any(abs(r - q * n) <= 0.001 * n + 1 for r in ranks), (city, q, v, ranks[:3])


def test_owned_rows_match_listing_counts(t):
    owned = (reports.owners_with_listings(t).where("property_id is not null")
             .groupBy("user_id").count())
    counts = reports.listings_per_owner(t, k=None).where("listing_count > 0")
    a = {r.user_id: r["count"] for r in owned.collect()}
    b = {}
    for r in counts.collect():
        b[r.user_id] = b.get(r.user_id, 0) + r.listing_count
    dup = {r.user_id: r["count"] for r in t.users.groupBy("user_id").count().collect()}
    assert a == {k: v for k, v in b.items()}, "per user"
    assert all(a[k] % dup[k] == 0 for k in a)


def test_listings_without_images_are_the_zero_counts(t):
    none = {r.property_id for r in reports.listings_without_images(t).collect()}
    zero = {r.property_id for r in reports.most_photographed(t, k=None)
            .where("image_count = 0").collect()}
    assert none == zero


def test_city_spellings_sum_to_city_groups(t):
    per_key = {r.city_key: r.n for r in reports.city_spellings(t).groupBy("city_key")
               .agg(F.sum("listing_count").alias("n")).collect()}
    groups = {r.city_key: r.listing_count for r in reports._city_groups(
        t.properties.select("city", "property_id")).collect()}
    assert per_key == groups


def test_listing_search_criteria_only_narrow(t):
    everything = reports.listing_search(t, city=None, min_price=None, max_price=None,
                                        min_bedrooms=None, status=None).count()
    assert everything == t.properties.count()
    narrow = reports.listing_search(t, city="TALLINN ", min_price=1, max_price=10**9,
                                    min_bedrooms=1, property_type="HOUSE")
    rows = narrow.collect()
    assert all(r.property_type.rstrip(" ").lower() == "house" for r in rows)
    assert all(r.city.rstrip(" ").upper().replace("Ä", "A") == "TALLINN" for r in rows)
    prices = [r.price for r in rows]
    assert prices == sorted(prices)
