"""Entry points of every job as ``f(spark, root) -> DataFrame``.

``root`` is the folder holding the tables as ``<name>.parquet``.  Read-only
jobs read it directly.  Jobs that change tables never touch ``root``: they
copy the tables they change into a fresh folder below the shared checkpoint
folder (``spark.checkpoint.dir``), run there, and return what they wrote, read
back.  The ``*_into`` functions of the plan modules are the ones to call
against a real warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kinnis import schema as S
from kinnis.plans import (
    accounts, generate, key_index, loads, market, quality, repair, reports, seeding, similar_listings, valuation,
)
from kinnis.session import checkpoint_root, scratch_dir
from kinnis.sources import jdbc
from kinnis.sources.tables import Tables, clone_tables, write_table


def _t(spark: SparkSession, root: str) -> Tables:
    # Several jobs checkpoint to cut lineage; make sure the folder is known.
    checkpoint_root(spark)
    return Tables(spark, root)


# Reports ------------------------------------------------------------------

def cheapest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The ten cheapest active listings, cheapest first."""
    return reports.cheapest_listings(_t(spark, root))


def listings_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """The ten users owning the most listings (owners of none count zero)."""
    return reports.listings_per_owner(_t(spark, root))


def popular_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities with more than 1000 listings, spellings merged, largest first."""
    return reports.popular_cities(_t(spark, root))


def favorite_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first ten saved listings in case-insensitive username order."""
    return reports.favorite_listings(_t(spark, root))


def most_photographed(spark: SparkSession, root: str) -> DataFrame:
    """The ten listings with the most photos (none counts zero)."""
    return reports.most_photographed(_t(spark, root))


def recent_inquiries(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest inquiries of the last 30 days on active or unknown-status listings."""
    return reports.recent_inquiries(_t(spark, root))


def listings_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Every active listing."""
    return reports.listings_by_status(_t(spark, root))


def inquiries_since(spark: SparkSession, root: str) -> DataFrame:
    """Every inquiry sent on or after 2025-06-01, future ones included."""
    return reports.inquiries_since(_t(spark, root))


def listings_active_or_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose status is active or missing."""
    return reports.listings_active_or_unknown(_t(spark, root))


def owners_with_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every user with each listing they own; owners of nothing get one empty row."""
    return reports.owners_with_listings(_t(spark, root))


def inquiry_details(spark: SparkSession, root: str) -> DataFrame:
    """Every inquiry with its asker and listing, whatever the status or time."""
    return reports.inquiry_details(_t(spark, root))


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each city spelling with its collation key and listing count."""
    return reports.city_spellings(_t(spark, root))


def listings_without_images(spark: SparkSession, root: str) -> DataFrame:
    """Listings without any photo."""
    return reports.listings_without_images(_t(spark, root))


def listing_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: photos, distinct savers, inquiries and the latest inquiry time."""
    return reports.listing_engagement(_t(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: listings owned, favorites saved, inquiries sent and handled as agent."""
    return reports.user_activity(_t(spark, root))


def inquiries_per_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: inquiries naming them and the distinct listings involved."""
    return reports.inquiries_per_agent(_t(spark, root))


def daily_inquiry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inquiries and distinct listings asked about, per calendar day."""
    return reports.daily_inquiry_counts(_t(spark, root))


def monthly_listings_per_city(spark: SparkSession, root: str) -> DataFrame:
    """New listings per city (spellings merged) and month."""
    return reports.monthly_listings_per_city(_t(spark, root))


def top_favorited_listings(spark: SparkSession, root: str) -> DataFrame:
    """The ten listings saved by the most distinct users."""
    return reports.top_favorited_listings(_t(spark, root))


def city_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city: listings, active listings and the price range and mean."""
    return reports.city_price_summary(_t(spark, root))


def city_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per city: approximate price quartiles and median."""
    return reports.city_price_quantiles(_t(spark, root))


def owner_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Listings per known owner and stored status value."""
    return reports.owner_status_breakdown(_t(spark, root))


def users_in_name_order(spark: SparkSession, root: str) -> DataFrame:
    """Every user ranked in the collation's username order."""
    return reports.users_in_name_order(_t(spark, root))


def table_key_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest id and row count of each stored table."""
    return reports.table_key_bounds(_t(spark, root))


def scan_properties(spark: SparkSession, root: str) -> DataFrame:
    """The stored listings read with their declared schema."""
    return reports.scan_properties(_t(spark, root))


# Integrity checks -----------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary key values that are null or repeated."""
    return quality.check_primary_keys(_t(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating a unique key held by a lower id."""
    return quality.check_unique_keys(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose declared link names no parent."""
    return quality.check_foreign_keys(_t(spark, root))


def check_favorite_links(spark: SparkSession, root: str) -> DataFrame:
    """Favorites naming unknown users or listings (warnings)."""
    return quality.check_favorite_links(_t(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null cells in required columns."""
    return quality.check_not_null(_t(spark, root))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    """Status and type values outside their lists, stored and incoming."""
    return quality.check_enums(_t(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond column limits, in stored tables and incoming batches."""
    return quality.check_domains(_t(spark, root))


def check_user_identity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and requests with neither username nor email."""
    return quality.check_user_identity(_t(spark, root))


def check_image_order(spark: SparkSession, root: str) -> DataFrame:
    """Photos and uploads with a slot number below one."""
    return quality.check_image_order(_t(spark, root))


def check_inquiry_contact(spark: SparkSession, root: str) -> DataFrame:
    """Inquiries with neither a usable message nor phone number."""
    return quality.check_inquiry_contact(_t(spark, root))


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """All checks over the stored tables; violation tables go to a fresh scratch folder."""
    return quality.quality_audit(_t(spark, root), scratch_dir(spark, "quality-audit"))


# Loads ----------------------------------------------------------------------

def _sandbox(spark: SparkSession, root: str, names: list[str]) -> Tables:
    """Copy the named tables into a fresh scratch folder a load may change."""
    dst = scratch_dir(spark, "sandbox")
    clone_tables(spark, root, dst, names)
    return Tables(spark, dst)


def load_user_signups(spark: SparkSession, root: str) -> DataFrame:
    """Load account requests into a copy of users; returns the accepted rows."""
    t = _sandbox(spark, root, ["users", "user_signups"])
    return loads.load_user_signups_into(t)


def signup_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Account requests the signup load skips, with the reason."""
    t = _t(spark, root)
    return loads.plan_user_signups(t.user_signups, t.users)[1]


def listing_submission_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each incoming listing breaks, written to a quarantine table and read back."""
    t = _t(spark, root)
    path = scratch_dir(spark, "listing-quarantine")
    loads.listing_submission_violations(t.listing_submissions, t.users).write.parquet(path)
    return spark.read.parquet(path)


def apply_listing_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Incoming listings with the omitted columns defaulted."""
    return loads.apply_listing_defaults(_t(spark, root).listing_submissions)


def load_listing_submissions(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing listing load into a copy of properties."""
    t = _sandbox(spark, root, ["users", "properties", "listing_submissions"])
    return loads.load_listing_submissions_into(t)


def load_valid_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing load that quarantines bad rows, into a copy of properties."""
    t = _sandbox(spark, root, ["users", "properties", "listing_submissions"])
    return loads.load_valid_listings_into(t)


def load_image_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load photo uploads into a copy of property_images; returns the accepted rows."""
    t = _sandbox(spark, root, ["properties", "property_images", "image_uploads"])
    return loads.load_image_uploads_into(t)


def image_upload_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Photo uploads the upload load skips, with the reason."""
    t = _t(spark, root)
    return loads.plan_image_uploads(t.image_uploads, t.property_images, t.properties)[1]


def load_favorite_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Turn save clicks into favorites in a copy of the table; returns new rows."""
    t = _sandbox(spark, root, ["favorites", "favorite_clicks"])
    return loads.load_favorite_clicks_into(t)


def first_click_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per user-listing pair: first click by arrival and distinct clicks."""
    return loads.first_click_per_pair(_t(spark, root).favorite_clicks)


def dedupe_favorites(spark: SparkSession, root: str) -> DataFrame:
    """A copy of favorites keeping only the earliest row of each pair."""
    t = _sandbox(spark, root, ["favorites"])
    return loads.dedupe_favorites_into(t)


def index_taken_keys(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows whose unique keys stored rows hold, looked up in an index built in a fresh folder."""
    return key_index.index_taken_keys(_t(spark, root), scratch_dir(spark, "key-index"))


def repair_database(spark: SparkSession, root: str) -> DataFrame:
    """Repaired copies of the five tables go to a fresh folder; returns every removed row's id and reason."""
    return repair.repair_database_into(_t(spark, root), scratch_dir(spark, "repaired"))


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the tables with one account per person go to a fresh folder; returns the merged accounts."""
    return accounts.merge_duplicate_accounts_into(_t(spark, root), scratch_dir(spark, "merged-accounts"))


# Generation and table lifecycle ------------------------------------------------
#
# Seeding takes its sizes from the given tables (one candidate per stored row);
# the single generators use the library's default of two million rows.

def _sizes(t: Tables) -> dict[str, int]:
    return {name: t[name].count() for name in S.LOAD_ORDER}


def gen_users(spark: SparkSession, root: str) -> DataFrame:
    """Add accounts from two million generated requests to a copy of users; returns the new ones."""
    t = _sandbox(spark, root, ["users"])
    rows = generate.gen_users(spark, t.users).checkpoint(eager=True)
    write_table(rows, t.root, "users")
    return rows


def gen_properties(spark: SparkSession, root: str) -> DataFrame:
    """Generate two million listings, owned by the stored users."""
    t = _sandbox(spark, root, ["users"])
    rows = generate.gen_properties(spark, t.users)
    write_table(rows, t.root, "properties", mode="overwrite")
    return t.properties


def gen_property_images(spark: SparkSession, root: str) -> DataFrame:
    """Generate photos of the stored listings from two million candidates."""
    t = _sandbox(spark, root, ["properties"])
    rows = generate.gen_property_images(spark, t.properties)
    write_table(rows, t.root, "property_images", mode="overwrite")
    return t.property_images


def gen_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Generate two million distinct saved pairs; fails when fewer are possible."""
    t = _sandbox(spark, root, ["users", "properties"])
    rows = generate.gen_favorites(spark, t.users, t.properties)
    write_table(rows, t.root, "favorites", mode="overwrite")
    return t.favorites


def gen_inquiries(spark: SparkSession, root: str) -> DataFrame:
    """Generate two million inquiries between stored users and listings."""
    t = _sandbox(spark, root, ["users", "properties"])
    rows = generate.gen_inquiries(spark, t.users, t.properties)
    write_table(rows, t.root, "inquiries", mode="overwrite")
    return t.inquiries


def truncate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty a copy of the five tables, children first."""
    t = _sandbox(spark, root, S.LOAD_ORDER)
    return seeding.truncate_tables(spark, t.root)


def seed_database(spark: SparkSession, root: str) -> DataFrame:
    """Seed a copy of the five tables with generated rows, parents first."""
    t = _sandbox(spark, root, S.LOAD_ORDER)
    return seeding.seed_database(spark, t.root, _sizes(t))


def reseed_database(spark: SparkSession, root: str) -> DataFrame:
    """Empty a copy of the five tables, then seed it again."""
    t = _sandbox(spark, root, S.LOAD_ORDER)
    return seeding.reseed_database(spark, t.root, _sizes(t))


# Relational database connector --------------------------------------------------

def embedded_database_url(label: str) -> str:
    """A fresh in-memory Derby database, visible only inside this Spark process."""
    return f"jdbc:derby:memory:kinnis_{label}_{uuid.uuid4().hex[:10]};create=true"


def export_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Write the listings to an embedded database and read them back."""
    url = embedded_database_url("export")
    return jdbc.round_trip(_t(spark, root).properties, url, "PROPERTIES_EXPORT", "properties")


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the six reports in order and record each outcome."""
    return reports.run_reports(_t(spark, root), scratch_dir(spark, "reports"))


def labelled_reports(spark: SparkSession, root: str) -> DataFrame:
    """The six reports under their display labels, cell by cell."""
    return reports.labelled_reports(_t(spark, root), scratch_dir(spark, "labelled-reports"))


def agent_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: inquiries, answered ones and the median time to the first answer."""
    return market.agent_response_times(_t(spark, root))


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: asking-price changes and days on the market."""
    return market.listing_price_changes(_t(spark, root))


def monthly_market_index(spark: SparkSession, root: str) -> DataFrame:
    """Per city and month: listings on the market and their median asking price."""
    return market.monthly_market_index(_t(spark, root))


def also_saved_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: the ten others most often saved by the same users."""
    return similar_listings.also_saved_listings(_t(spark, root))


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per active listing: the five most similar homes already sold."""
    return valuation.comparable_sales(_t(spark, root))


def estimate_sale_prices(spark: SparkSession, root: str) -> DataFrame:
    """What every listing would sell for, learned from other listings' sales."""
    return valuation.estimate_sale_prices(_t(spark, root))


def price_per_sqft_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city: asking price per square foot."""
    return reports.price_per_sqft_by_city(_t(spark, root))


def stale_active_listings(spark: SparkSession, root: str) -> DataFrame:
    """Active listings 90+ days old without an inquiry in 30 days."""
    return reports.stale_active_listings(_t(spark, root))


def agent_weekly_load(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and week: inquiries naming them and distinct askers."""
    return reports.agent_weekly_load(_t(spark, root))


def favorite_to_inquiry_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per city: saved user-listing pairs and the share that led to an inquiry."""
    return reports.favorite_to_inquiry_conversion(_t(spark, root))


def listing_search(spark: SparkSession, root: str) -> DataFrame:
    """Active Tallinn listings of 100,000 to 400,000 with two or more bedrooms."""
    return reports.listing_search(_t(spark, root))
