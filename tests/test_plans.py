"""Physical plan properties: top-k nodes, pushed filters, pruned scans, no Python in the plan."""

import contextlib
import io

import pytest

from kinnis import jobs

from .conftest import sf_dir

REPORTS = ["cheapest_listings", "listings_per_owner", "popular_cities", "favorite_listings",
           "most_photographed", "recent_inquiries", "inquiry_details", "listing_engagement",
           "user_activity", "inquiries_per_agent", "daily_inquiry_counts",
           "monthly_listings_per_city", "top_favorited_listings", "city_price_summary",
           "city_price_quantiles", "owner_status_breakdown", "owners_with_listings",
           "check_primary_keys", "check_unique_keys", "check_foreign_keys",
           "check_favorite_links", "check_not_null", "check_enums", "check_domains",
           "check_user_identity", "check_image_order", "check_inquiry_contact"]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_global_window(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["cheapest_listings", "listings_per_owner", "popular_cities",
                                  "favorite_listings", "most_photographed", "recent_inquiries",
                                  "top_favorited_listings"])
def test_top_k_never_sorts_everything(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    # A global sort would need a range-partitioned exchange.
    assert "rangepartitioning" not in plan


def test_time_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.recent_inquiries(spark, sf_dir("sf0.01")))
    assert "GreaterThanOrEqual(inquiry_at" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.cheapest_listings(spark, sf_dir("sf0.01")))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "description" not in read[0] and "sqft" not in read[0]


def test_children_are_aggregated_before_the_join(spark):
    plan = plan_of(jobs.listing_engagement(spark, sf_dir("sf0.01")), mode="simple")
    # Every child table is reduced by a partial aggregate before its exchange.
    assert "partial_count(1)" in plan and "partial_max" in plan


def test_engagement_shuffles_each_input_once_without_broadcasts(spark):
    # As on large tables, where nothing is small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.listing_engagement(spark, sf_dir("sf0.01")), mode="simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Listings, photos and inquiries once each, favorites twice (distinct savers);
    # the joins reuse the aggregates' partitioning.
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("SortMergeJoin") == 3
