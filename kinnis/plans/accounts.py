"""One account per person: merging accounts that share a username or an email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnis.functions.text import fold
from kinnis.operators.components import lowest_linked
from kinnis.plans.loads import dedupe_favorites
from kinnis.sources.tables import Tables, write_table


def same_accounts(users: DataFrame) -> DataFrame:
    """``user_id`` of each account to merge, and ``kept_id``, the lowest account it is linked with.

    Two accounts are linked if they share a username or an email as the tables
    compare text; empty values link nothing.
    """
    names = F.explode(F.array(F.struct(F.lit("username").alias("kind"), fold("username").alias("name")),
                              F.struct(F.lit("email").alias("kind"), fold("email").alias("name"))))
    named = users.select("user_id", names.alias("k")).select("user_id", "k.*").where("name <> ''")
    shared = named.groupBy("kind", "name").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    links = named.join(shared.where("first < last"), ["kind", "name"]).select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    return lowest_linked(links).toDF("user_id", "kept_id")


def merge_duplicate_accounts_into(t: Tables, target: str) -> DataFrame:
    """Write users, properties, favorites and inquiries below ``target`` with one account per person.

    Returns each merged account with the account that stays and the numbers of
    listings, favorites and inquiries that it hands over.  An inquiry that names it
    as asker and as agent counts once.  Of a pair saved through several accounts,
    the lowest favorite stays.  The tables of ``t`` are left as they are.
    """
    merged = same_accounts(t.users).checkpoint()

    def handed_over(rows: DataFrame, label: str) -> DataFrame:
        return rows.join(merged, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(label))

    def renamed(rows: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            rows = (rows.join(merged.select(F.col("user_id").alias(column), "kept_id"), column, "left")
                    .withColumn(column, F.coalesce("kept_id", column)).drop("kept_id"))
        return rows

    named = F.explode(F.array_distinct(F.array("user_id", "agent_id")))
    counts = [handed_over(t.properties.select(F.col("owner_id").alias("user_id")), "listings_moved"),
              handed_over(t.favorites.select("user_id"), "favorites_moved"),
              handed_over(t.inquiries.select(named.alias("user_id")), "inquiries_moved")]
    write_table(t.users.join(merged, "user_id", "left_anti"), target, "users", mode="overwrite")
    write_table(renamed(t.properties, "owner_id"), target, "properties", mode="overwrite")
    write_table(dedupe_favorites(renamed(t.favorites, "user_id")), target, "favorites", mode="overwrite")
    write_table(renamed(t.inquiries, "user_id", "agent_id"), target, "inquiries", mode="overwrite")
    for count in counts:
        merged = merged.join(count, "user_id", "left")
    return merged.fillna(0)
