"""Reproducible synthetic marketplace data, generated by the cluster.

Rows come from ``spark.range(n)``; every column is a hash-based draw of the
row index (see :mod:`kinnis.functions.random`), so the same seed and as-of
time give identical rows at any partition count, and a generator scales with
the cluster instead of a single loop.  Parent keys are drawn uniformly among
keys that *exist*: parents are numbered 0..P-1 in key order and a drawn
position is joined back to its key, so gaps in the parent ids never produce
orphans.  Only row indexes and positions go through these joins; the other
columns are drawn afterwards, so no generated text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.random import (
    draw_choice, draw_digits, draw_int, draw_optional, draw_past, draw_sentences,
)
from kinnis.functions.text import as_of_literal, to_seconds
from kinnis.operators.keys import assign_ids

DEFAULT_SEED = 12345
DEFAULT_ROWS = 2_000_000

YEAR_SECONDS = 365 * 24 * 3600

# Value lists a listing draws from: the six towns, the six counties, the
# listing types and statuses.
CITIES = ["Tallinn", "Tartu", "Pärnu", "Narva", "Viljandi", "Rakvere"]
STATES = ["Harju", "Tartu", "Pärnu", "Ida-Viru", "Viljandi", "Lääne-Viru"]

# Our own filler vocabulary for names, streets and descriptions.
SYLLABLES = [c + v for c in "bdghjklmnprstv" for v in "aeiou"]
MAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.ee"]
STREETS = ["Kuuse", "Männi", "Aia", "Pargi", "Kooli", "Jõe", "Mere", "Sadama", "Vabriku",
           "Raudtee", "Metsa", "Tiigi", "Lille", "Kase", "Pikk", "Lai", "Uus", "Vana"]
STREET_KINDS = ["tn", "tee", "pst", "põik"]
WORDS = ["bright", "quiet", "spacious", "renovated", "sauna", "balcony", "garden", "view",
         "kitchen", "parking", "central", "cozy", "modern", "floor", "heating", "storage",
         "forest", "seaside", "terrace", "window", "light", "family", "near", "school",
         "shops", "park", "new", "roof", "wooden", "stone", "large", "small", "home", "room"]


class KeyIndex:
    """Existing parent keys numbered 0..P-1 in key order (materialized once).

    Generators draw a position and join it back to its key, so drawn parents
    always exist.  One index can serve several generators of a seed run.
    """

    def __init__(self, parents: DataFrame, key: str):
        distinct = parents.select(key).where(F.col(key).isNotNull()).distinct()
        self.key = key
        self.frame = assign_ids(distinct, key, "__pos", start=0)
        self.size = self.frame.count()


def _dense_index(parents: DataFrame | KeyIndex, key: str) -> tuple[DataFrame, int]:
    index = parents if isinstance(parents, KeyIndex) else KeyIndex(parents, key)
    return index.frame, index.size


def _pick(df: DataFrame, pos_col: str, index: DataFrame, key: str, out: str) -> DataFrame:
    """Replace the drawn position ``pos_col`` by the key at that position."""
    lookup = index.select(F.col("__pos").alias(pos_col), F.col(key).alias(out))
    return df.join(lookup, pos_col).drop(pos_col)


def gen_user_requests(spark: SparkSession, n: int, seed: int = DEFAULT_SEED, as_of=None,
                      start_seq: int = 1, salt: int = 0) -> DataFrame:
    """``n`` synthetic account requests (user_signups shape).

    Username: a made-up name of six syllables and a number from 0 to 9999, so
    there are over 10**14 of them and few repeat however many are drawn; the
    email is drawn the same way on its own.  Further a SHA-256 password hash of a
    synthetic token, an Estonian phone number, and a time in the past five
    years.  Repeats are skipped by the signup load, as a real loader would.
    """
    i = F.col("id") + F.lit(salt)

    def handle(purpose: str) -> Column:
        """A made-up name and number."""
        parts = [draw_choice(SYLLABLES, seed, f"{purpose}.{k}", i) for k in range(6)]
        return F.concat(*parts, draw_int(0, 9999, seed, f"{purpose}.number", i).cast("string"))

    return spark.range(n).select(
        (F.col("id") + F.lit(start_seq)).alias("seq"),
        handle("users.name").alias("username"),
        F.concat(handle("users.mail"), F.lit("@"), draw_choice(MAIL_DOMAINS, seed, "users.domain", i))
        .alias("email"),
        F.sha2(F.concat_ws(":", F.lit("token"), F.lit(seed), i.cast("string")), 256)
        .alias("password_hash"),
        F.concat(F.lit("+372"), draw_digits(8, seed, "users.phone", i)).alias("phone_number"),
        draw_past(5 * YEAR_SECONDS, as_of_literal(as_of), seed, "users.created", i)
        .alias("created_at"))


def gen_properties(spark: SparkSession, users: DataFrame | KeyIndex, n: int = DEFAULT_ROWS,
                   seed: int = DEFAULT_SEED, as_of=None, start: int = 1, salt: int = 0
                   ) -> DataFrame:
    """``n`` listings with ids start..start+n-1, each owned by an existing user."""
    index, count = _dense_index(users, "user_id")
    if count == 0:
        raise ValueError("cannot generate listings: users is empty")
    i = F.col("id") + F.lit(salt)
    rows = spark.range(n).select("id", draw_int(0, count - 1, seed, "properties.owner", i).alias("__owner_pos"))
    rows = _pick(rows, "__owner_pos", index, "user_id", "owner_id")
    return rows.select(
        (F.col("id") + F.lit(start)).alias("property_id"), "owner_id",
        F.concat(draw_choice(STREETS, seed, "properties.street", i), F.lit(" "),
                 draw_choice(STREET_KINDS, seed, "properties.kind", i), F.lit(" "),
                 draw_int(1, 200, seed, "properties.number", i).cast("string")).alias("address"),
        draw_choice(CITIES, seed, "properties.city", i).alias("city"),
        draw_choice(STATES, seed, "properties.state", i).alias("state"),
        draw_digits(5, seed, "properties.zip", i).alias("zipcode"),
        draw_int(30_000, 1_000_000, seed, "properties.price", i).cast("decimal(12,0)")
        .alias("price"),
        draw_sentences(3, WORDS, seed, "properties.description", i).alias("description"),
        draw_int(1, 7, seed, "properties.bedrooms", i).cast("smallint").alias("bedrooms"),
        draw_int(1, 5, seed, "properties.bathrooms", i).cast("smallint").alias("bathrooms"),
        draw_int(400, 10_000, seed, "properties.sqft", i).alias("sqft"),
        draw_past(2 * YEAR_SECONDS, as_of_literal(as_of), seed, "properties.listed", i)
        .alias("listing_at"),
        draw_choice(S.STATUS_VALUES, seed, "properties.status", i).alias("status"),
        draw_choice(S.PROPERTY_TYPE_VALUES, seed, "properties.type", i).alias("property_type")
    ).select(*S.PROPERTIES.columns)


def gen_property_images(spark: SparkSession, properties: DataFrame | KeyIndex,
                        n: int = DEFAULT_ROWS,
                        seed: int = DEFAULT_SEED, start: int = 1, salt: int = 0,
                        stored: DataFrame | None = None) -> DataFrame:
    """Photos from ``n`` candidates; a candidate whose slot is taken is skipped.

    Candidate i draws a listing and a slot 1..10; the first candidate of each
    (listing, slot) is kept (grouped minimum, partially aggregated) and kept
    rows are numbered in candidate order.  Slots and URLs already ``stored``
    are skipped as well, as an ``INSERT IGNORE`` into a filled table would.
    """
    index, count = _dense_index(properties, "property_id")
    if count == 0:
        raise ValueError("cannot generate photos: properties is empty")
    i = F.col("id") + F.lit(salt)
    cands = spark.range(n).select(
        i.alias("cand"),
        draw_int(0, count - 1, seed, "images.property", i).alias("__prop_pos"),
        draw_int(1, 10, seed, "images.order", i).alias("img_order"))
    kept = cands.groupBy("__prop_pos", "img_order").agg(F.min("cand").alias("cand"))
    kept = _pick(kept, "__prop_pos", index, "property_id", "property_id")
    if stored is not None:
        kept = kept.join(stored.select("property_id", "img_order").distinct(),
                         ["property_id", "img_order"], "left_anti")
    numbered = assign_ids(kept, "cand", "img_id", start)
    pid, order = F.col("property_id").cast("string"), F.col("img_order").cast("string")
    return numbered.select(
        "img_id", "property_id",
        F.concat(F.lit("https://img.example.com/800x600/"), pid, F.lit("-"), order, F.lit("-"),
                 F.col("cand").cast("string"), F.lit(".jpg")).alias("img_url"),
        "img_order",
        F.concat(F.lit("Property "), pid, F.lit(" image "), order).alias("alt_text"))


def gen_favorites(spark: SparkSession, users: DataFrame | KeyIndex,
                  properties: DataFrame | KeyIndex,
                  n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED, as_of=None,
                  start: int = 1, salt: int = 0, stored: DataFrame | None = None
                  ) -> DataFrame:
    """Exactly ``n`` distinct (user, listing) pairs, uniform over existing ones.

    Candidates are drawn by index; the first candidate of each pair is kept and
    the first ``n`` kept pairs in candidate order are the result.  Enough
    candidates for ``n`` distinct pairs are estimated up front and the range is
    extended if it fell short, so the result is the same whatever the
    estimate.  Fails when ``n`` exceeds the number of possible pairs.  Pairs
    already ``stored`` are skipped, so appending to a filled table adds fewer.
    """
    u_index, u_count = _dense_index(users, "user_id")
    p_index, p_count = _dense_index(properties, "property_id")
    pairs = u_count * p_count
    if n > pairs:
        raise ValueError(f"cannot draw {n} distinct favorites from {pairs} possible pairs")
    if n == 0:
        return spark.createDataFrame([], S.FAVORITES.schema)
    fill = n / pairs
    m = n + 1000 if fill >= 1 else int(-pairs * math.log1p(-fill) * 1.02) + 1000
    while True:
        i = F.col("id") + F.lit(salt)
        cands = spark.range(m).select(
            i.alias("cand"),
            draw_int(0, u_count - 1, seed, "favorites.user", i).alias("__user_pos"),
            draw_int(0, p_count - 1, seed, "favorites.property", i).alias("__prop_pos"))
        kept = cands.groupBy("__user_pos", "__prop_pos").agg(F.min("cand").alias("cand"))
        numbered = assign_ids(kept, "cand", "favorite_id", start).where(
            F.col("favorite_id") < F.lit(start + n))
        if numbered.count() >= n:
            break
        m *= 2
    rows = _pick(_pick(numbered, "__user_pos", u_index, "user_id", "user_id"),
                 "__prop_pos", p_index, "property_id", "property_id")
    if stored is not None:
        rows = rows.join(stored.select("user_id", "property_id").distinct(),
                         ["user_id", "property_id"], "left_anti").drop("favorite_id")
        rows = assign_ids(rows, "cand", "favorite_id", start)
    return rows.select("favorite_id", "user_id", "property_id",
                       to_seconds(as_of_literal(as_of)).alias("created_at"))


def gen_inquiries(spark: SparkSession, users: DataFrame | KeyIndex,
                  properties: DataFrame | KeyIndex,
                  n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED, as_of=None,
                  start: int = 1, salt: int = 0) -> DataFrame:
    """``n`` inquiries: uniform asker and listing, an agent one time in five."""
    u_index, u_count = _dense_index(users, "user_id")
    p_index, p_count = _dense_index(properties, "property_id")
    if u_count == 0 or p_count == 0:
        raise ValueError("cannot generate inquiries without users and listings")
    i = F.col("id") + F.lit(salt)
    agent = draw_optional(0.2, draw_int(0, u_count - 1, seed, "inquiries.agent", i),
                          seed, "inquiries.has_agent", i)
    rows = spark.range(n).select(
        "id",
        draw_int(0, u_count - 1, seed, "inquiries.user", i).alias("__user_pos"),
        draw_int(0, p_count - 1, seed, "inquiries.property", i).alias("__prop_pos"),
        # Rows without an agent get positions that nobody holds, each its own, so they don't meet in one task.
        F.coalesce(agent, -1 - F.col("id")).alias("__agent_pos"))
    rows = _pick(rows, "__user_pos", u_index, "user_id", "user_id")
    rows = _pick(rows, "__prop_pos", p_index, "property_id", "property_id")
    agents = u_index.select(F.col("__pos").alias("__agent_pos"), F.col("user_id").alias("agent_id"))
    rows = rows.join(agents, "__agent_pos", "left").drop("__agent_pos")
    return rows.select(
        (F.col("id") + F.lit(start)).alias("inquiry_id"), "user_id", "property_id", "agent_id",
        draw_sentences(2, WORDS, seed, "inquiries.message", i).alias("message"),
        F.lit(None).cast("string").alias("phone_number"),
        draw_past(YEAR_SECONDS, as_of_literal(as_of), seed, "inquiries.sent", i)
        .alias("inquiry_at")).select(*S.INQUIRIES.columns)


def gen_users(spark: SparkSession, existing: DataFrame, n: int = DEFAULT_ROWS,
              seed: int = DEFAULT_SEED, as_of=None, salt: int = 0) -> DataFrame:
    """Accounts from ``n`` generated requests, loaded like real sign-ups.

    Requests whose username or email collides (ignoring case and trailing
    spaces) with an existing account or an earlier request are skipped, not
    replaced, so at most ``n`` rows come back, with ids after the stored
    maximum.
    """
    from kinnis.plans.loads import plan_user_signups

    requests = gen_user_requests(spark, n, seed, as_of, salt=salt)
    accepted, _ = plan_user_signups(requests, existing)
    return accepted.select(*S.USERS.columns)
