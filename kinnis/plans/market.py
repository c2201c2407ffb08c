"""Reports on how the market moves: answers to inquiries and price histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnis.functions.text import as_of_literal, fold, seconds_between


def agent_response_times(t) -> DataFrame:
    """Per agent with an account: inquiries naming them, those answered, and the median time it took.

    An inquiry is answered by its first reply at or after it.  Equal times are
    counted before the median is taken, so a busy agent costs no more memory
    than there are different times.
    """
    asked = (t.inquiries.where("agent_id is not null").select("inquiry_id", "agent_id", "inquiry_at")
             .join(t.users.select(F.col("user_id").alias("agent_id")), "agent_id", "left_semi"))
    answers = (asked.join(t.inquiry_replies, "inquiry_id").where("replied_at >= inquiry_at")
               .groupBy("inquiry_id").agg(F.min(seconds_between("inquiry_at", "replied_at")).alias("seconds")))
    times = (asked.join(answers, "inquiry_id", "left").groupBy("agent_id", "seconds")
             .agg(F.count(F.lit(1)).alias("n")))
    return times.groupBy("agent_id").agg(
        F.sum("n").alias("inquiry_count"),
        F.coalesce(F.sum(F.when(F.col("seconds").isNotNull(), F.col("n"))), F.lit(0)).alias("answered_count"),
        F.percentile("seconds", F.lit(0.5), F.col("n")).alias("median_seconds"))


def listing_price_changes(t) -> DataFrame:
    """Per listing: its asking-price changes until it sold, and its days on the market.

    Repeated prices are no changes, and neither is the first price.
    """
    listings = t.properties.select("property_id", "listing_at")
    sales = (t.sold_listings.join(listings, "property_id").where("sold_at >= listing_at")
             .groupBy("property_id").agg(F.min("sold_at").alias("sold_at")))
    known = listings.join(sales, "property_id", "left")
    in_order = Window.partitionBy("property_id").orderBy("changed_at", "change_id")
    log = (t.asking_prices.join(known, "property_id")
           .where(F.col("sold_at").isNull() | (F.col("changed_at") <= F.col("sold_at")))
           .withColumn("old_price", F.lag("price").over(in_order)))
    place = F.struct("changed_at", "change_id")
    change = F.struct("changed_at", "change_id", "old_price", F.col("price").alias("new_price"))
    history = log.groupBy("property_id").agg(
        F.min_by("price", place).alias("first_price"), F.max_by("price", place).alias("last_price"),
        F.array_sort(F.collect_list(F.when(F.col("price") != F.col("old_price"), change))).alias("changes"))
    shown = F.transform("changes", lambda c: F.struct(c["changed_at"].alias("changed_at"), c["old_price"].alias("old_price"),
                                                      c["new_price"].alias("new_price")))
    none = F.from_json(F.lit("[]"), "array<struct<changed_at:timestamp_ntz,old_price:decimal(12,0),new_price:decimal(12,0)>>")
    return known.join(history, "property_id", "left").select(
        "property_id", "first_price", "last_price",
        F.greatest(F.size("changes"), F.lit(0)).cast("bigint").alias("change_count"),
        F.coalesce(shown, none).alias("changes"),
        "sold_at", F.date_part(F.lit("day"), F.col("sold_at") - F.col("listing_at")).cast("bigint").alias("days_on_market"))


def _next_month(ts: Column) -> Column:
    """The date of the first month start at or after a time."""
    month = F.trunc(F.to_date(ts), "month")
    return F.when(ts == month.cast("timestamp_ntz"), month).otherwise(F.add_months(month, 1))


def monthly_market_index(t, as_of=None) -> DataFrame:
    """Per city and month start up to ``as_of``: listings on the market and their exact median asking price.

    A listing is on the market from its listing until its first sale after that.
    Its prices hold from one change to the next, so every listing yields one row per
    month start within each of those spans.  Equal prices are counted before the
    median is taken: a large city costs no more memory than it has different prices.
    """
    sales = (t.sold_listings.join(t.properties.select("property_id", "listing_at"), "property_id")
             .where("sold_at >= listing_at").groupBy("property_id").agg(F.min("sold_at").alias("sold_at")))
    by_time = Window.partitionBy("property_id").orderBy("changed_at", "change_id")
    changes = t.asking_prices.select("property_id", "price", F.col("changed_at").alias("from"),
                                     F.lead("changed_at").over(by_time).alias("until"))
    first = t.asking_prices.groupBy("property_id").agg(F.min("changed_at").alias("until"))
    listings = t.properties.select("property_id", fold("city").alias("city_key"), "listing_at", F.col("price").alias("stored_price"))
    # Before its first logged change, a listing has its stored price.
    spans = changes.unionByName(listings.join(first, "property_id", "left").select(
        "property_id", F.col("stored_price").alias("price"), F.lit(None).cast("timestamp_ntz").alias("from"), "until"))
    held = spans.join(listings, "property_id").join(sales, "property_id", "left")
    begin = _next_month(F.greatest("listing_at", "from"))
    end = F.least(F.add_months(_next_month(F.least("until", "sold_at")), -1),  # the last month start before both
                  F.trunc(F.to_date(as_of_literal(as_of)), "month"))
    months = F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month")))
    counted = (held.select("city_key", "price", F.explode(months).alias("month_start"))
               .groupBy("city_key", "month_start", "price").agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy("city_key", "month_start").agg(
        F.sum("n").alias("listing_count"),
        F.percentile(F.col("price").cast("double"), F.lit(0.5), F.col("n")).alias("median_price"))
