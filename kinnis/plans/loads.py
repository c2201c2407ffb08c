"""Bulk loads: raw incoming batches turned into stored rows.

The relational loader's behaviour is rebuilt set-wise:

* exact copies of a request (equal ``seq``) count once;
* invalid requests are skipped (or, for an all-or-nothing batch, refuse the
  whole batch);
* ``INSERT IGNORE`` becomes :func:`kinnis.operators.keys.first_wins`: a
  request is accepted unless a stored row or an earlier accepted request
  holds one of its unique keys, and a skipped request blocks nothing;
* ``AUTO_INCREMENT`` becomes :func:`kinnis.operators.keys.assign_ids`:
  consecutive ids from the stored maximum plus one, in arrival order.

``plan_*`` functions only compute (accepted rows and rejected rows with a
reason).  ``*_into`` functions also write: they append the accepted rows to the
table (see :mod:`kinnis.plans.batch_log`) and write the rejections next to it.
A finished batch is remembered by its contents, so running it again adds nothing
to any table or log, while a new file may number its rows from 1 again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.text import as_of_literal, char_length, fold, norm_enum, \
    to_seconds
from kinnis.operators.keys import assign_ids, drop_taken, first_per_key, first_wins, next_id, \
    stored_hits, taken_reason
from kinnis.plans.batch_log import append_once, batch_id, finish_loads, is_loaded, planned_batches, write_rejections
from kinnis.plans.quality import check_domains, check_foreign_keys, check_not_null, domain_rules, inquiry_has_contact
from kinnis.sources.tables import Tables, read_log, write_table


def _dedupe(df: DataFrame) -> DataFrame:
    """Exact copies share their ``seq``: keep one row per ``seq``."""
    return df.dropDuplicates(["seq"])


def _all(preds: list[Column]) -> Column:
    out = F.lit(True)
    for p in preds:
        out = out & F.coalesce(p, F.lit(False))
    return out


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _taken_by_batch(taken: dict[str, DataFrame], batch: DataFrame,
                    keys: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The stored key values the batch actually hits, per key, materialized once.

    The stored table is scanned once per key and probed with the batch's
    keys; the (small) result then serves both the skipping and the
    reasons, so the stored table is not scanned again.
    """
    return {name: _materialize(stored_hits(taken[name], batch, keys[name]))
            for name in keys if name in taken}


# --------------------------------------------------------------------------
# Account requests -> users
# --------------------------------------------------------------------------

USER_KEYS = {"username": ["__kuser"], "email": ["__kemail"]}
USER_REASONS = {"username": "username_taken", "email": "email_taken"}


def signup_is_valid() -> Column:
    """Required values present, lengths within limits, and some identity given."""
    lim = S.USERS.char_limits
    return _all([
        F.col("username").isNotNull(), F.col("email").isNotNull(),
        F.col("password_hash").isNotNull(), F.col("created_at").isNotNull(),
        char_length("username") <= lim["username"], char_length("email") <= lim["email"],
        char_length("password_hash") <= lim["password_hash"],
        F.col("phone_number").isNull() | (char_length("phone_number") <= lim["phone_number"]),
        ~((fold("username") == "") & (fold("email") == "")),
    ])


def _user_taken(users: DataFrame) -> dict[str, DataFrame]:
    return {"username": users.select(fold("username").alias("__kuser")),
            "email": users.select(fold("email").alias("__kemail"))}


def plan_user_signups(signups: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted account requests (with new user ids) and skipped ones (with reason)."""
    reqs = (_dedupe(signups)
            .withColumn("__valid", signup_is_valid())
            .withColumn("__kuser", fold("username"))
            .withColumn("__kemail", fold("email")))
    reqs = _materialize(reqs)
    # Only the keys go through the rounds; the accepted requests get their other columns back at the end.
    valid = reqs.where("__valid").select("seq", "__kuser", "__kemail")
    taken = _taken_by_batch(_user_taken(users), valid, USER_KEYS)
    free = drop_taken(valid, USER_KEYS, taken)
    winners = first_wins(free, "seq", USER_KEYS)
    accepted = assign_ids(winners, "seq", "user_id", next_id(users, "user_id"))
    losers = valid.join(accepted.select("seq"), "seq", "left_anti")
    reasons = taken_reason(losers, "seq", USER_KEYS, taken, accepted, USER_REASONS)
    rejected = (reqs.where(~F.col("__valid")).select("seq", F.lit("invalid").alias("reason"))
                .unionByName(reasons.select("seq", "reason")))
    out = (accepted.select("seq", "user_id").join(reqs, "seq")
           .select("seq", "user_id", "username", "email", "password_hash",
                   "phone_number", to_seconds("created_at").alias("created_at")))
    return out, rejected


def load_user_signups_into(t: Tables) -> DataFrame:
    """Append accepted account requests to users; write skipped ones with reasons."""
    batch = batch_id(t.user_signups)
    if is_loaded(t, "user_signups", batch):
        return plan_user_signups(t.user_signups.limit(0), t.users)[0]
    accepted, rejected = plan_user_signups(t.user_signups, t.users)
    # Reasons are worked out against the stored accounts, so they are written
    # before the accepted rows (already materialized) join them.
    write_rejections(t, "user_signups", batch, rejected)
    return append_once(t, "user_signups", batch, "users", accepted)


# --------------------------------------------------------------------------
# Listing submissions -> properties
# --------------------------------------------------------------------------

SUBMISSION_REQUIRED = ["owner_id", "address", "city", "state", "price", "bedrooms",
                       "bathrooms", "sqft", "status", "property_type"]


def listing_submission_violations(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """Every rule each submission breaks: (seq, rule, column_name), one row per break.

    A null breaks only ``not_null``; enum and domain rules skip nulls.  Copies
    of a submission break the same rules, so the final ``distinct`` counts
    them once without deduplicating the whole batch first.
    """
    subs = submissions
    rules: dict[str, Column] = {}
    for c in SUBMISSION_REQUIRED:
        rules[f"not_null:{c}"] = F.col(c).isNull()
    rules["enum:status"] = F.col("status").isNotNull() & ~norm_enum("status").isin(
        S.STATUS_VALUES)
    rules["enum:property_type"] = F.col("property_type").isNotNull() & ~norm_enum(
        "property_type").isin(S.PROPERTY_TYPE_VALUES)
    for c, pred in domain_rules(["address", "city", "state", "zipcode", "description", "price",
                                 "bedrooms", "bathrooms", "sqft", "owner_id"]).items():
        rules[f"domain:{c}"] = pred
    flags = [F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules.items()]
    per_row = subs.select("seq", F.explode(
        F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("__rule"))
    per_row = per_row.select("seq", F.split("__rule", ":")[0].alias("rule"),
                             F.split("__rule", ":")[1].alias("column_name"))
    known = stored_hits(users.select(F.col("user_id").alias("owner_id")), subs, ["owner_id"])
    unknown = (subs.where(F.col("owner_id").isNotNull())
               .join(known, "owner_id", "left_anti")
               .select("seq", F.lit("owner_unknown").alias("rule"),
                       F.lit("owner_id").alias("column_name")))
    return per_row.unionByName(unknown).distinct()


def apply_defaults(batch: DataFrame, table: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Add the declared defaults of ``table`` for columns the batch omits altogether.

    Present columns keep their values; an explicit null stays null (and so
    still breaks the not-null rule).  The load time stands for "now".
    """
    out = batch
    for col, default in S.DEFAULTS[table].items():
        if col not in out.columns:
            value = as_of_literal(as_of) if default == "now" else F.lit(default)
            out = out.withColumn(col, value.cast(S.STORED_TABLES[table].schema[col].dataType))
    return out


def apply_listing_defaults(submissions: DataFrame, as_of: dt.datetime | str | None = None
                           ) -> DataFrame:
    """Incoming listings with their omitted columns defaulted."""
    return apply_defaults(submissions, "properties", as_of)


def _listing_rows(subs: DataFrame, start: int, as_of) -> DataFrame:
    """Submissions shaped as stored listings, numbered from ``start`` in seq order."""
    numbered = assign_ids(apply_listing_defaults(subs, as_of), "seq", "property_id", start)
    return numbered.select(
        "property_id", "seq", "owner_id", "address", "city", "state", "zipcode",
        F.col("price").cast("decimal(12,0)").alias("price"), "description",
        F.col("bedrooms").cast("smallint").alias("bedrooms"),
        F.col("bathrooms").cast("smallint").alias("bathrooms"), "sqft",
        F.col("listing_at").cast("timestamp_ntz").alias("listing_at"),
        norm_enum("status").alias("status"), norm_enum("property_type").alias("property_type"))


def load_listing_submissions_into(t: Tables, as_of=None) -> DataFrame:
    """All or nothing: refuse the batch on any violation, else append every row.

    The violations of a refused batch are written to
    ``_rejected/listing_violations``; the returned frame is then empty.  The
    same batch may be sent again, for example once a missing owner has an
    account.  A batch that was loaded before adds nothing.
    """
    batch = batch_id(t.listing_submissions)
    subs = _dedupe(t.listing_submissions)
    if is_loaded(t, "listing_submissions", batch):
        return _listing_rows(subs.limit(0), 1, as_of)
    violations = _materialize(listing_submission_violations(subs, t.users))
    if violations.isEmpty():
        return _append_listings(t, subs, batch, as_of)
    write_rejections(t, "listing_violations", batch, violations)
    return _listing_rows(subs.limit(0), 1, as_of)


def load_valid_listings_into(t: Tables, as_of=None) -> DataFrame:
    """Quarantine submissions that break a rule; append the rest with new ids.

    Quarantined rows go to ``_rejected/listing_submissions`` with the rules
    they break.  A batch that was loaded before adds nothing.
    """
    batch = batch_id(t.listing_submissions)
    subs = _dedupe(t.listing_submissions)
    if is_loaded(t, "listing_submissions", batch):
        return _listing_rows(subs.limit(0), 1, as_of)
    violations = _materialize(listing_submission_violations(subs, t.users))
    broken = violations.groupBy("seq").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules"))
    write_rejections(t, "listing_submissions", batch, subs.join(broken, "seq"))
    return _append_listings(t, subs.join(broken.select("seq"), "seq", "left_anti"), batch, as_of)


def load_inquiries_into(t: Tables, requests: DataFrame, as_of=None) -> DataFrame:
    """All or nothing: append contact requests, unless any of them breaks a rule.

    ``requests`` has ``seq`` and the columns of ``inquiries`` except its key;
    omitted columns get their defaults.  Returns ``seq`` and ``rule`` of every
    violation, so no rows if the batch was appended.  A batch that was appended
    before adds nothing.
    """
    batch = batch_id(requests)
    rows = _materialize(apply_defaults(_dedupe(requests), "inquiries", as_of))
    named = {"users": t.users, "properties": t.properties,
             "inquiries": rows.withColumn("inquiry_id", F.col("seq"))}
    own = ["inquiries"]
    column_rule = lambda df, kind: df.select(F.col("row_id").alias("seq"),
                                             F.concat(F.lit(f"{kind}:"), "column_name").alias("rule"))
    violations = _materialize(
        check_foreign_keys(named, own).select(F.col("row_id").alias("seq"), F.col("constraint_name").alias("rule"))
        .unionByName(column_rule(check_not_null(named, own), "not_null"))
        .unionByName(column_rule(check_domains(named, own), "domain")))
    if violations.isEmpty() and not is_loaded(t, "inquiries", batch):
        numbered = assign_ids(rows, "seq", "inquiry_id", next_id(t.inquiries, "inquiry_id"))
        append_once(t, "inquiries", batch, "inquiries", numbered.select(*S.INQUIRIES.columns))
    return violations


INQUIRY_BATCHES = "delivery string, batch_start timestamp_ntz, batch string"


def load_inquiry_batches_into(t: Tables, requests: DataFrame) -> DataFrame:
    """Load many batches of contact requests, each all or nothing, in the order of ``batch_start``.

    ``requests`` has ``seq`` (the order within a batch), ``batch_start`` and the columns
    of ``inquiries`` except its key.  A request with an unknown user, listing or
    agent, a value beyond its column's limit or no usable contact makes its batch
    refused; the others are appended by one write, with ids that run on from batch
    to batch.  Returns batch_start, status, row_count, bad_rows, first_id and last_id.
    Batches that were loaded before are left out and add nothing; a refused one may
    be sent again.  Its bad rows go to ``_rejected/inquiry_batches`` with their rules.
    """
    finish_loads(t)
    spark, log = t.spark, f"{t.root}/_inquiry_batches"
    content = F.bit_xor(F.xxhash64(*requests.columns)).cast("string")
    arrived = requests.groupBy("batch_start").agg(F.count(F.lit(1)).alias("row_count"),
                                                  F.concat_ws("-", content, F.count(F.lit(1))).alias("batch"))
    # A delivery counts from the moment its append is planned, see kinnis.plans.batch_log.
    done = read_log(spark, log, INQUIRY_BATCHES).join(planned_batches(t, "inquiry_batches"), "delivery", "left_semi")
    batches = _materialize(arrived.join(done, ["batch_start", "batch"], "left_anti"))
    rows = _materialize(requests.join(batches.select("batch_start"), "batch_start", "left_semi"))

    named = {"users": t.users, "properties": t.properties, "inquiries": rows.withColumn("inquiry_id", F.col("seq"))}
    broken = _materialize(
        check_foreign_keys(named, ["inquiries"]).select("row_id", F.col("constraint_name").alias("rule"))
        .unionByName(check_domains(named, ["inquiries"]).select("row_id", F.concat(F.lit("domain:"), "column_name").alias("rule")))
        .unionByName(rows.where(~inquiry_has_contact()).select(F.col("seq").alias("row_id"), F.lit("no_contact").alias("rule")))
        .groupBy(F.col("row_id").alias("seq")).agg(F.sort_array(F.collect_set("rule")).alias("rules")))
    bad = _materialize(rows.join(broken, "seq"))
    write_rejections(t, "inquiry_batches", "refused", bad)
    refused = bad.groupBy("batch_start").agg(F.count(F.lit(1)).alias("bad_rows"))
    batches = batches.join(refused, "batch_start", "left")
    accepted = batches.where("bad_rows is null")

    delivery = uuid.uuid4().hex
    numbered = assign_ids(rows.join(accepted.select("batch_start"), "batch_start", "left_semi"),
                          ["batch_start", "seq"], "inquiry_id", next_id(t.inquiries, "inquiry_id"))
    accepted.select(F.lit(delivery).alias("delivery"), "batch_start", "batch").write.mode("append").parquet(log)
    loaded = append_once(t, "inquiry_batches", delivery, "inquiries", numbered.select("batch_start", *S.INQUIRIES.columns))
    ids = loaded.groupBy("batch_start").agg(F.min("inquiry_id").alias("first_id"), F.max("inquiry_id").alias("last_id"))
    return batches.join(ids, "batch_start", "left").select(
        "batch_start", F.when(F.col("bad_rows").isNull(), "loaded").otherwise("refused").alias("status"), "row_count",
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"), "first_id", "last_id")


def _append_listings(t: Tables, subs: DataFrame, batch: str, as_of) -> DataFrame:
    """Append submissions to properties; returns them with their new ids."""
    rows = _listing_rows(subs, next_id(t.properties, "property_id"), as_of)
    return append_once(t, "listing_submissions", batch, "properties", rows)


# --------------------------------------------------------------------------
# Photo uploads -> property_images
# --------------------------------------------------------------------------

def same_url(c: str) -> Column:
    """Comparison key of photo addresses: trailing spaces and case are ignored, accents count."""
    return F.upper(F.rtrim(F.col(c)))


IMAGE_KEYS = {"slot": ["property_id", "img_order"], "url": ["property_id", "__kurl"]}
IMAGE_REASONS = {"slot": "slot_taken", "url": "url_taken"}


def plan_image_uploads(uploads: DataFrame, images: DataFrame, properties: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Accepted uploads (with new img ids) and skipped ones (with reason)."""
    lim = S.PROPERTY_IMAGES.char_limits
    batch = _dedupe(uploads)
    known = stored_hits(properties, batch, ["property_id"]).withColumn("__known", F.lit(True))
    reqs = (batch.join(known, "property_id", "left")
            .withColumn("__valid", _all([
                F.col("property_id").isNotNull(), F.col("img_url").isNotNull(),
                F.col("img_order").isNotNull(), F.col("img_order") > 0,
                char_length("img_url") <= lim["img_url"],
                F.col("alt_text").isNull() | (char_length("alt_text") <= lim["alt_text"]),
                F.col("__known").isNotNull()]))
            .drop("__known")
            .withColumn("__kurl", same_url("img_url")))
    reqs = _materialize(reqs)
    valid = reqs.where("__valid").drop("__valid")
    taken = _taken_by_batch({"slot": images.select("property_id", "img_order"),
                             "url": images.select("property_id", same_url("img_url").alias("__kurl"))},
                            valid, IMAGE_KEYS)
    free = drop_taken(valid, IMAGE_KEYS, taken)
    winners = first_wins(free, "seq", IMAGE_KEYS)
    accepted = assign_ids(winners, "seq", "img_id", next_id(images, "img_id"))
    losers = valid.join(accepted.select("seq"), "seq", "left_anti")
    reasons = taken_reason(losers, "seq", IMAGE_KEYS, taken, accepted, IMAGE_REASONS)
    rejected = (reqs.where(~F.col("__valid")).select("seq", F.lit("invalid").alias("reason"))
                .unionByName(reasons.select("seq", "reason")))
    out = accepted.select("seq", "img_id", "property_id", "img_url", "img_order", "alt_text")
    return out, rejected


def load_image_uploads_into(t: Tables) -> DataFrame:
    """Append accepted uploads to property_images; write skipped ones with reasons."""
    batch = batch_id(t.image_uploads)
    if is_loaded(t, "image_uploads", batch):
        return plan_image_uploads(t.image_uploads.limit(0), t.property_images, t.properties)[0]
    accepted, rejected = plan_image_uploads(t.image_uploads, t.property_images, t.properties)
    # Reasons are worked out against the stored photos, so they are written
    # before the accepted rows join them.
    write_rejections(t, "image_uploads", batch, rejected)
    return append_once(t, "image_uploads", batch, "property_images", accepted)


# --------------------------------------------------------------------------
# Save clicks -> favorites
# --------------------------------------------------------------------------

PAIR = ["user_id", "property_id"]


def plan_favorite_clicks(clicks: DataFrame, favorites: DataFrame) -> DataFrame:
    """First click of every user-listing pair not already saved, with new favorite ids."""
    firsts = first_per_key(_dedupe(clicks), PAIR, "seq")
    saved = stored_hits(favorites, firsts, PAIR)
    fresh = _materialize(firsts.join(saved, PAIR, "left_anti"))
    numbered = assign_ids(fresh, "seq", "favorite_id", next_id(favorites, "favorite_id"))
    return numbered.select("favorite_id", "seq", "user_id", "property_id",
                           to_seconds("clicked_at").alias("created_at"))


def load_favorite_clicks_into(t: Tables) -> DataFrame:
    """Append the first click of every new pair to favorites."""
    accepted = _materialize(plan_favorite_clicks(t.favorite_clicks, t.favorites))
    write_table(accepted, t.root, "favorites", mode="append")
    return accepted


def first_click_per_pair(clicks: DataFrame) -> DataFrame:
    """Per user-listing pair: first arrival (by seq), its time and distinct clicks."""
    return (_dedupe(clicks).groupBy(*PAIR)
            .agg(F.min("seq").alias("first_seq"),
                 F.min_by("clicked_at", "seq").alias("first_clicked_at"),
                 F.count(F.lit(1)).alias("click_count")))


def dedupe_favorites(favorites: DataFrame) -> DataFrame:
    """The earliest stored row (lowest favorite_id) of every user-listing pair."""
    first = favorites.groupBy(*PAIR).agg(
        F.min(F.struct("favorite_id", "created_at")).alias("__r"))
    return first.select("__r.favorite_id", "user_id", "property_id", "__r.created_at")


def dedupe_favorites_into(t: Tables) -> DataFrame:
    """Replace favorites with its deduplicated rows."""
    kept = _materialize(dedupe_favorites(t.favorites))
    write_table(kept, t.root, "favorites", mode="overwrite")
    return kept
