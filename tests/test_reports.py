import pytest

from kinnis import jobs
from kinnis.plans import reference_sql

from .compare import duck, duck_rows, same, spark_rows
from .conftest import sf_dir

ORDERED = {"cheapest_listings", "listings_per_owner", "popular_cities", "favorite_listings",
           "most_photographed", "recent_inquiries", "top_favorited_listings", "listing_search"}

REPORTS = ["cheapest_listings", "listings_per_owner", "popular_cities", "favorite_listings",
           "most_photographed", "recent_inquiries", "listings_by_status", "inquiries_since",
           "listings_active_or_unknown", "owners_with_listings", "inquiry_details",
           "city_spellings", "listings_without_images", "listing_engagement", "user_activity",
           "inquiries_per_agent", "daily_inquiry_counts", "monthly_listings_per_city",
           "top_favorited_listings", "city_price_summary", "owner_status_breakdown",
           "users_in_name_order", "table_key_bounds", "scan_properties",
           "price_per_sqft_by_city", "stale_active_listings", "agent_weekly_load",
           "favorite_to_inquiry_conversion", "listing_search", "agent_response_times",
           "monthly_market_index", "also_saved_listings", "comparable_sales"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, folder):
    root = sf_dir(folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), reference_sql(name))
    assert same(got, want, ordered=name in ORDERED), (name, got[:5], want[:5])
