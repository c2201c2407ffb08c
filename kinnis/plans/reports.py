"""Reports over the stored marketplace tables.

Each function takes a table bundle ``t`` (``kinnis.sources.tables.Tables`` or
any object with the five stored tables as DataFrame attributes) and returns a
lazy DataFrame.  Ranked reports take ``k`` (``None`` returns every row) and
always order totally, so results are reproducible.

Plan shape, for scale: children are aggregated *before* they are joined to
their parents (one row per parent key on the build side, partial aggregation
before every shuffle), so a listing or owner holding a large share of the rows
never becomes a hot reducer; spellings of a city are merged on the small
per-spelling result; top-k plans as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinnis.functions.text import as_of_literal, fold, minus_days, norm_enum, timestamp_literal
from kinnis.operators.keys import assign_ids
from kinnis.operators.topk import attach_counts, top_k

# Approximate-percentile accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def _status_is(col: str, status: str):
    """``status`` compared ignoring case and trailing spaces; null never matches."""
    return norm_enum(col) == F.lit(status.rstrip(" ").lower())


def _active_or_unknown(col: str = "status"):
    return F.col(col).isNull() | _status_is(col, "active")


# --------------------------------------------------------------------------
# The six ranked listing reports
# --------------------------------------------------------------------------

def cheapest_listings(t, status: str = "active", k: int | None = 10) -> DataFrame:
    """Cheapest listings with the given status, cheapest first (ties by id)."""
    rows = (t.properties.where(_status_is("status", status))
            .select("property_id", "address", "city", "price", "property_type"))
    return top_k(rows, [F.col("price").asc(), F.col("property_id").asc()], k)


def listings_per_owner(t, k: int | None = 10) -> DataFrame:
    """Users ranked by listings owned, any status; owners of nothing count 0."""
    counts = t.properties.groupBy("owner_id").agg(F.count(F.lit(1)).alias("listing_count"))
    rows = attach_counts(t.users.select("user_id", "username"), "user_id", counts, "owner_id",
                         "listing_count")
    return top_k(rows.select("user_id", "username", "listing_count"),
                 [F.col("listing_count").desc(), F.col("user_id").asc()], k)


def _city_groups(properties: DataFrame, extra_aggs: dict | None = None) -> DataFrame:
    """Per-spelling aggregates first, then spellings merged by fold(city).

    The first level shrinks the table to one row per distinct spelling with
    cheap fixed-width aggregates; the second level runs on that small result
    and picks the spelling on the lowest property_id as the group's name.
    """
    extra_aggs = extra_aggs or {}
    per_spelling = properties.groupBy("city").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.min("property_id").alias("first_id"),
        *[expr.alias(name) for name, (expr, _) in extra_aggs.items()])
    merged = per_spelling.groupBy(fold("city").alias("city_key")).agg(
        F.min_by("city", "first_id").alias("city"),
        F.sum("listing_count").cast("bigint").alias("listing_count"),
        *[merge(F.col(name)).alias(name) for name, (_, merge) in extra_aggs.items()])
    return merged


def popular_cities(t, min_count: int = 1000, k: int | None = 10) -> DataFrame:
    """Cities (spellings merged) with more than ``min_count`` listings, largest first."""
    groups = _city_groups(t.properties.select("city", "property_id"))
    rows = groups.where(F.col("listing_count") > F.lit(min_count))
    return top_k(rows, [F.col("listing_count").desc(), F.col("city_key").asc()], k) \
        .select("city", "listing_count")


def favorite_listings(t, k: int | None = 10) -> DataFrame:
    """Favorites with saver and listing, in the collation's username order."""
    fav = t.favorites.select("favorite_id", "user_id", "property_id")
    users = t.users.select("user_id", "username")
    props = t.properties.select("property_id", "address", "price")
    rows = fav.join(users, "user_id").join(props, "property_id")
    return top_k(rows, [fold("username").asc(), F.col("favorite_id").asc()], k) \
        .select("favorite_id", "username", "address", "price")


def most_photographed(t, k: int | None = 10) -> DataFrame:
    """Listings ranked by photo count; listings without photos count 0."""
    counts = t.property_images.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("image_count"))
    rows = attach_counts(t.properties.select("property_id", "address", "city", "price"),
                         "property_id", counts, "property_id", "image_count")
    return top_k(rows, [F.col("image_count").desc(), F.col("property_id").asc()], k)


def recent_inquiries(t, as_of: dt.datetime | str | None = None, days: int = 30,
                     k: int | None = 10) -> DataFrame:
    """Newest inquiries since ``as_of - days`` on active or unknown-status listings."""
    cutoff = minus_days(as_of_literal(as_of), days)
    inq = (t.inquiries.where(F.col("inquiry_at") >= cutoff)
           .select("inquiry_id", "user_id", "property_id", "message", "inquiry_at"))
    props = t.properties.where(_active_or_unknown()).select("property_id", "address")
    users = t.users.select("user_id", "username")
    rows = inq.join(props, "property_id").join(users, "user_id")
    return top_k(rows, [F.col("inquiry_at").desc(), F.col("inquiry_id").asc()], k) \
        .select("inquiry_id", "username", "address", "message", "inquiry_at")


# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------

def listings_by_status(t, status: str = "active") -> DataFrame:
    """Every listing whose status equals ``status`` ignoring case and trailing spaces."""
    return (t.properties.where(_status_is("status", status))
            .select("property_id", "owner_id", "city", "price", "status"))


def inquiries_since(t, cutoff: dt.datetime | str = "2025-06-01 00:00:00") -> DataFrame:
    """Every inquiry at or after ``cutoff`` (inclusive), future rows included."""
    return (t.inquiries.where(F.col("inquiry_at") >= timestamp_literal(cutoff))
            .select("inquiry_id", "user_id", "property_id", "inquiry_at"))


def listings_active_or_unknown(t) -> DataFrame:
    """Listings whose status is null or active (three-valued logic made explicit)."""
    return t.properties.where(_active_or_unknown()).select("property_id", "status")


# --------------------------------------------------------------------------
# Joins and per-entity summaries
# --------------------------------------------------------------------------

def owners_with_listings(t) -> DataFrame:
    """Every user with each listing they own; users owning nothing get one null row.

    Written as an inner join plus the users without listings rather than a
    left outer join: an inner join lets adaptive execution split a hot owner
    on the listings side, and the owner-less users come from an anti join
    against the distinct owner ids, which is tiny after partial aggregation.
    """
    users = t.users.select("user_id", "username")
    props = t.properties.select(F.col("owner_id").alias("user_id"), "property_id", "status")
    owned = users.join(props, "user_id")
    owners = props.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    none = (users.join(owners, "user_id", "left_anti")
            .select("user_id", "username", F.lit(None).cast("bigint").alias("property_id"),
                    F.lit(None).cast("string").alias("status")))
    return owned.select("user_id", "username", "property_id", "status").unionByName(none)


def inquiry_details(t) -> DataFrame:
    """Every inquiry with its asker and listing, whatever the status or time."""
    inq = t.inquiries.select("inquiry_id", "user_id", "property_id", "agent_id", "message",
                             "inquiry_at")
    props = t.properties.select("property_id", "address", "city", "status")
    users = t.users.select("user_id", "username")
    rows = inq.join(props, "property_id").join(users, "user_id")
    return rows.select("inquiry_id", "username", "address", "city", "status", "agent_id",
                       "message", "inquiry_at")


def city_spellings(t) -> DataFrame:
    """Each distinct city spelling, its collation key and its listing count."""
    return (t.properties.groupBy("city").agg(F.count(F.lit(1)).alias("listing_count"))
            .select("city", fold("city").alias("city_key"), "listing_count"))


def listings_without_images(t) -> DataFrame:
    """Listings that have no photo at all."""
    photographed = t.property_images.select("property_id").distinct()
    return (t.properties.select("property_id", "city", "status")
            .join(photographed, "property_id", "left_anti"))


def listing_engagement(t) -> DataFrame:
    """Per listing: photos, distinct savers, inquiries and the latest inquiry time.

    Each child table is aggregated by listing on its own (partially, before
    its shuffle), so the viral listing holding a tenth of all inquiries is
    combined map-side; the distinct savers are first grouped by (listing,
    user), which spreads a popular listing's savers over many tasks.  The
    three aggregates come out hash-partitioned by listing, so the joins that
    attach them need no further shuffle.
    """
    images = t.property_images.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("image_count"))
    savers = t.favorites.groupBy("property_id").agg(
        F.count_distinct("user_id").alias("favorite_users"))
    asked = t.inquiries.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("inquiry_count"), F.max("inquiry_at").alias("last_inquiry_at"))
    rows = (t.properties.select("property_id")
            .join(images, "property_id", "left")
            .join(savers, "property_id", "left")
            .join(asked, "property_id", "left"))
    return rows.select(
        "property_id",
        F.coalesce("image_count", F.lit(0)).cast("bigint").alias("image_count"),
        F.coalesce("favorite_users", F.lit(0)).cast("bigint").alias("favorite_users"),
        F.coalesce("inquiry_count", F.lit(0)).cast("bigint").alias("inquiry_count"),
        "last_inquiry_at")


def user_activity(t) -> DataFrame:
    """Per user: listings owned, favorites saved, inquiries sent and handled as agent.

    The four child streams are tagged and unioned, so one partially
    aggregated shuffle counts all of them, and inquiries are scanned once
    for both of their roles.
    """
    names = ["listings_owned", "favorites_saved", "inquiries_sent", "inquiries_as_agent"]

    def tagged(df: DataFrame, key: str, role: str) -> DataFrame:
        return df.select(F.col(key).alias("user_id"),
                         *[F.lit(1 if n == role else 0).alias(n) for n in names])

    inquiry_roles = t.inquiries.select(F.explode(F.array(
        F.struct(F.col("user_id").alias("user_id"),
                 *[F.lit(1 if n == "inquiries_sent" else 0).alias(n) for n in names]),
        F.struct(F.col("agent_id").alias("user_id"),
                 *[F.lit(1 if n == "inquiries_as_agent" else 0).alias(n) for n in names]),
    )).alias("r")).select("r.*")
    activity = (tagged(t.properties, "owner_id", "listings_owned")
                .unionByName(tagged(t.favorites, "user_id", "favorites_saved"))
                .unionByName(inquiry_roles)
                .where(F.col("user_id").isNotNull()))
    counts = activity.groupBy("user_id").agg(*[F.sum(n).alias(n) for n in names])
    rows = t.users.select("user_id").join(counts, "user_id", "left")
    return rows.select("user_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                    for n in names])


def inquiries_per_agent(t) -> DataFrame:
    """Per agent named by an inquiry: inquiries naming them and distinct listings."""
    per_agent = (t.inquiries.where(F.col("agent_id").isNotNull())
                 .groupBy("agent_id")
                 .agg(F.count(F.lit(1)).alias("inquiry_count"),
                      F.count_distinct("property_id").alias("listing_count")))
    users = t.users.select(F.col("user_id").alias("agent_id"), "username")
    return (users.join(per_agent, "agent_id")
            .select("agent_id", "username", "inquiry_count", "listing_count"))


def daily_inquiry_counts(t) -> DataFrame:
    """Inquiries per calendar day with the distinct listings asked about."""
    return (t.inquiries.groupBy(F.to_date("inquiry_at").alias("inquiry_day"))
            .agg(F.count(F.lit(1)).alias("inquiry_count"),
                 F.count_distinct("property_id").alias("listing_count")))


def monthly_listings_per_city(t) -> DataFrame:
    """New listings per city (spellings merged) and calendar month."""
    per_spelling = t.properties.groupBy(
        "city", F.trunc(F.col("listing_at"), "month").alias("listing_month")).agg(
        F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy(fold("city").alias("city_key"), "listing_month")
            .agg(F.sum("n").cast("bigint").alias("listing_count")))


def top_favorited_listings(t, k: int | None = 10) -> DataFrame:
    """Listings saved by the most distinct users (never saved count 0)."""
    savers = t.favorites.groupBy("property_id").agg(
        F.count_distinct("user_id").alias("favorite_users"))
    rows = attach_counts(t.properties.select("property_id", "address", "city", "price"),
                         "property_id", savers, "property_id", "favorite_users")
    return top_k(rows, [F.col("favorite_users").desc(), F.col("property_id").asc()], k)


def city_price_summary(t) -> DataFrame:
    """Per city (spellings merged): listings, active listings and price range and mean."""
    props = t.properties.select("city", "property_id", "price", "status")
    extra = {
        "active_count": (F.count_if(_status_is("status", "active")), F.sum),
        "min_price": (F.min("price"), F.min),
        "max_price": (F.max("price"), F.max),
        "sum_price": (F.sum("price"), F.sum),
    }
    groups = _city_groups(props, extra)
    return groups.select(
        "city", "listing_count", F.col("active_count").cast("bigint").alias("active_count"),
        F.col("min_price").cast("decimal(12,0)").alias("min_price"),
        F.col("max_price").cast("decimal(12,0)").alias("max_price"),
        (F.col("sum_price").cast("double") / F.col("listing_count")).alias("avg_price"))


def city_price_quantiles(t, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price quartiles and median per city (spellings merged).

    ``percentile_approx`` keeps a mergeable sketch per group, partially
    aggregated before the shuffle, so a city holding most listings costs no
    more than a small one.  Its rank error is at most N / ``accuracy``.
    """
    props = t.properties.select("city", "property_id", "price")
    names = _city_groups(props).select("city_key", "city", "listing_count")
    q = (props.groupBy(fold("city").alias("city_key"))
         .agg(F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return names.join(q, "city_key").select(
        "city", "listing_count",
        *[F.col("q")[i].cast("decimal(12,0)").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def owner_status_breakdown(t) -> DataFrame:
    """Per known owner and stored status value, the number of listings.

    Counted first, then restricted to known owners, so the semi join sees one
    row per (owner, status) rather than every listing of a large agency.
    """
    counts = t.properties.groupBy("owner_id", "status").agg(
        F.count(F.lit(1)).alias("listing_count"))
    known = t.users.select(F.col("user_id").alias("owner_id"))
    return counts.join(known, "owner_id", "left_semi").select("owner_id", "status",
                                                               "listing_count")


def users_in_name_order(t) -> DataFrame:
    """Every user ranked 1..N by the collation's username order, ties by user_id.
    """
    users = t.users.select("user_id", "username", "email").withColumn("__key", fold("username"))
    return assign_ids(users, ["__key", "user_id"], "name_rank").select(
        "name_rank", "user_id", "username", "email")


# --------------------------------------------------------------------------
# Scans and bounds
# --------------------------------------------------------------------------

KEY_COLUMNS = {"users": "user_id", "properties": "property_id", "property_images": "img_id",
               "favorites": "favorite_id", "inquiries": "inquiry_id"}


def table_key_bounds(t) -> DataFrame:
    """Smallest and largest id and row count of each stored table (five rows)."""
    parts = []
    for name, key in KEY_COLUMNS.items():
        parts.append(t[name].agg(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.min(key).cast("bigint").alias("min_id"), F.max(key).cast("bigint").alias("max_id"),
            F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_properties(t) -> DataFrame:
    """The stored listings, read with their declared schema, unchanged."""
    return t.properties


# Display labels of the six reports' columns, in Estonian as the marketplace shows them.
REPORT_LABELS = {
    "cheapest_listings": {"property_id": "ID", "address": "Aadress", "city": "Linn",
                          "price": "Hind", "property_type": "Tüüp"},
    "listings_per_owner": {"username": "Kasutaja", "listing_count": "Lisatud kuulutused"},
    "popular_cities": {"city": "Linn", "listing_count": "Kuulutuste arv"},
    "favorite_listings": {"username": "Kasutaja", "address": "Aadress", "price": "Hind"},
    "most_photographed": {"property_id": "Kinnisvara_ID", "address": "Aadress", "city": "Linn",
                          "price": "Hind", "image_count": "Piltide arv"},
    "recent_inquiries": {"inquiry_id": "Päringu_ID", "username": "Küsimuse_esitaja",
                         "address": "Kinnisvara_aadress", "message": "Sõnum",
                         "inquiry_at": "Kuupäev"},
}


def labelled(report: str, df: DataFrame) -> DataFrame:
    """A report's rows under its display labels (keeps only the labelled columns)."""
    return df.select(*[F.col(c).alias(label) for c, label in REPORT_LABELS[report].items()])


# The six reports in the order they are run, with their defaults.
REPORTS = [
    ("cheapest_listings", cheapest_listings),
    ("listings_per_owner", listings_per_owner),
    ("popular_cities", popular_cities),
    ("favorite_listings", favorite_listings),
    ("most_photographed", most_photographed),
    ("recent_inquiries", recent_inquiries),
]


def run_reports(t, out_root: str | None = None) -> DataFrame:
    """Run the six reports in order with their defaults, recording each outcome.

    Each report's rows are collected (at most ten) and, when ``out_root`` is
    given, stored under ``out_root/<report>``.  A failing report is recorded
    as 'failed' with 0 rows and the others still run.  Returns (step, report,
    status, row_count, seconds).
    """
    import time

    outcomes = []
    for step, (name, report) in enumerate(REPORTS, start=1):
        started = time.perf_counter()
        try:
            df = report(t)
            if out_root:
                df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
                rows = t.spark.read.parquet(f"{out_root.rstrip('/')}/{name}").count()
            else:
                rows = len(df.collect())
            status = "ok"
        except Exception:
            rows, status = 0, "failed"
        outcomes.append((step, name, status, rows, round(time.perf_counter() - started, 3)))
    return t.spark.createDataFrame(
        outcomes, "step int, report string, status string, row_count bigint, seconds double")


def labelled_reports(t, out_root: str) -> DataFrame:
    """Publish the six reports under their display labels, one table each below ``out_root``.

    Returns their cells: (report, position, label, value), the value as text.
    """
    cells = None
    for name, report in REPORTS:
        df = labelled(name, report(t))
        path = f"{out_root.rstrip('/')}/{name}"
        # A report is short and already sorted, so one task can number its rows.
        (df.withColumn("position", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("bigint"))
         .write.parquet(path))
        rows = t.spark.read.parquet(path)
        shown = lambda c, kind: (F.date_format(rows[f"`{c}`"], "yyyy-MM-dd HH:mm:ss") if kind == "timestamp_ntz"
                                 else rows[f"`{c}`"].cast("string"))
        text = [F.struct(F.lit(c).alias("label"), shown(c, kind).alias("value")) for c, kind in df.dtypes]
        part = rows.select(F.lit(name).alias("report"), "position", F.inline(F.array(*text)))
        cells = part if cells is None else cells.unionByName(part)
    return cells


# --------------------------------------------------------------------------
# Market and workload reports
# --------------------------------------------------------------------------

def price_per_sqft_by_city(t) -> DataFrame:
    """Per city (spellings merged): listings and asking price per square foot.

    ``price_per_sqft`` is the city's total asking price over its total floor
    area (a floor-area weighted mean), computed from exact sums; the lowest
    and highest single-listing ratios come with it.  Listings without a
    positive floor area are counted but do not enter the per-sqft figures.
    """
    sized = F.col("sqft") > 0
    props = (t.properties.select("city", "property_id", "price", "sqft")
             .withColumn("__ppsf", F.when(sized, F.col("price").cast("double") / F.col("sqft")))
             .withColumn("__price", F.when(sized, F.col("price")))
             .withColumn("__area", F.when(sized, F.col("sqft"))))
    extra = {
        "price_sum": (F.sum("__price"), F.sum),
        "area_sum": (F.sum("__area"), F.sum),
        "min_ppsf": (F.min("__ppsf"), F.min),
        "max_ppsf": (F.max("__ppsf"), F.max),
    }
    groups = _city_groups(props, extra)
    return groups.select(
        "city", "listing_count",
        (F.col("price_sum").cast("double") / F.col("area_sum").cast("double"))
        .alias("price_per_sqft"),
        F.col("min_ppsf").alias("min_price_per_sqft"),
        F.col("max_ppsf").alias("max_price_per_sqft"))


def stale_active_listings(t, as_of: dt.datetime | str | None = None, listed_days: int = 90,
                          quiet_days: int = 30) -> DataFrame:
    """Active listings on the market for ``listed_days`` with no inquiry in ``quiet_days``.

    For owners to follow up on.  The latest inquiry ever (null if none) is
    shown; inquiries dated after ``as_of`` count as recent.
    """
    now_ = as_of_literal(as_of)
    active = (t.properties.where(_status_is("status", "active"))
              .where(F.col("listing_at") <= minus_days(now_, listed_days))
              .select("property_id", "owner_id", "city", "listing_at"))
    last = t.inquiries.groupBy("property_id").agg(F.max("inquiry_at").alias("last_inquiry_at"))
    rows = active.join(last, "property_id", "left")
    return rows.where(F.col("last_inquiry_at").isNull()
                      | (F.col("last_inquiry_at") < minus_days(now_, quiet_days))) \
        .select("property_id", "owner_id", "city", "listing_at", "last_inquiry_at")


def agent_weekly_load(t) -> DataFrame:
    """Per known agent and week (starting Monday): inquiries naming them and distinct askers."""
    per_week = (t.inquiries.where(F.col("agent_id").isNotNull())
                .groupBy("agent_id",
                         F.date_sub(F.to_date("inquiry_at"), F.weekday("inquiry_at")).alias("week_start"))
                .agg(F.count(F.lit(1)).alias("inquiry_count"),
                     F.count_distinct("user_id").alias("askers")))
    known = t.users.select(F.col("user_id").alias("agent_id")).distinct()
    return per_week.join(known, "agent_id", "left_semi") \
        .select("agent_id", "week_start", "inquiry_count", "askers")


def favorite_to_inquiry_conversion(t) -> DataFrame:
    """Per city (spellings merged): saved user-listing pairs and how many led to an inquiry.

    A saved pair converts when the same user sent an inquiry about the same
    listing after first saving it.  Both sides are reduced to one row per pair
    first, so a listing popular on both sides spreads over many (user, listing)
    keys instead of one.
    """
    pair = ["user_id", "property_id"]
    saved = (t.favorites.where("user_id is not null and property_id is not null")
             .groupBy(*pair).agg(F.min("created_at").alias("__saved")))
    asked = t.inquiries.groupBy(*pair).agg(F.max("inquiry_at").alias("__asked"))
    per_listing = saved.join(asked, pair, "left").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("saved_pairs"),
        F.count_if(F.col("__asked") > F.col("__saved")).alias("converted_pairs"))
    cities = t.properties.select("property_id", "city")
    props = cities.join(per_listing, "property_id")
    extra = {"saved_pairs": (F.sum("saved_pairs"), F.sum),
             "converted_pairs": (F.sum("converted_pairs"), F.sum)}
    groups = _city_groups(props, extra)
    return groups.select(
        "city", F.col("saved_pairs").cast("bigint").alias("saved_pairs"),
        F.col("converted_pairs").cast("bigint").alias("converted_pairs"),
        (F.col("converted_pairs") / F.col("saved_pairs")).cast("double").alias("conversion_rate"))


def listing_search(t, city: str | None = "Tallinn", min_price: int | None = 100_000,
                   max_price: int | None = 400_000, min_bedrooms: int | None = 2,
                   property_type: str | None = None, status: str | None = "active"
                   ) -> DataFrame:
    """Listings matching a buyer's search, cheapest first (ties by id).

    ``city`` matches under the collation (case, trailing spaces and the
    Estonian accents ignored); price bounds are inclusive; ``None`` drops a
    criterion.  Price and bedroom bounds are plain column comparisons, so
    they reach the Parquet scan as pushed filters.
    """
    rows = t.properties
    if city is not None:
        rows = rows.where(fold("city") == fold(F.lit(city)))
    if min_price is not None:
        rows = rows.where(F.col("price") >= F.lit(min_price))
    if max_price is not None:
        rows = rows.where(F.col("price") <= F.lit(max_price))
    if min_bedrooms is not None:
        rows = rows.where(F.col("bedrooms") >= F.lit(min_bedrooms))
    if property_type is not None:
        rows = rows.where(_status_is("property_type", property_type))
    if status is not None:
        rows = rows.where(_status_is("status", status))
    return (rows.select("property_id", "address", "city", "price", "bedrooms", "bathrooms",
                        "sqft", "property_type")
            .orderBy(F.col("price").asc(), F.col("property_id").asc()))
