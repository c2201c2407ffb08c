"""Bringing the stored tables back in line with every declared rule.

Tables are repaired parents first.  A row goes if it breaks a rule by itself
('invalid'), if a link of it leads to a parent that does not exist or went
('orphan'), or if a kept row with a lower primary key holds one of its unique keys
('duplicate').  A row that goes never makes another one an orphan's parent or a
duplicate.  Only ids and keys are compared; each table is then written by one pass
that leaves out the few ids found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.text import norm_enum
from kinnis.operators.keys import first_wins
from kinnis.plans.quality import ENUMS, FOREIGN_KEYS, UNIQUE_KEYS, domain_rules, identity_fails, inquiry_has_contact
from kinnis.sources.tables import Tables, write_table

REMOVED = "table_name string, row_id bigint, reason string"


def breaks_a_rule(name: str) -> Column:
    """True for rows of a stored table that one of the column checks would list."""
    spec = S.STORED_TABLES[name]
    rules = [F.col(c).isNull() for c in spec.required] + list(domain_rules(spec.columns).values())
    if name == "users":
        rules.append(identity_fails())
    elif name == "properties":
        rules += [~norm_enum(c).isin(values) for c, values in ENUMS.items()]
    elif name == "property_images":
        rules.append(F.col("img_order") <= 0)
    elif name == "inquiries":
        rules.append(~inquiry_has_contact())
    broken = F.lit(False)
    for rule in rules:
        broken |= F.coalesce(rule, F.lit(False))
    return broken


def one_row_per_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with the first of those that share a primary key, and the others.  Which is first follows from their contents."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return rows, rows.limit(0)
    place = Window.partitionBy(key).orderBy(F.xxhash64(*rows.columns))
    numbered = rows.join(repeated, key, "left_semi").withColumn("place", F.row_number().over(place)).checkpoint()
    first, others = (numbered.where(which).select(*rows.columns) for which in ("place = 1", "place > 1"))
    return rows.join(repeated, key, "left_anti").unionByName(first), others


def repeats(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Ids of rows whose unique keys are taken by kept rows with lower ids."""
    keys, columns = {}, [F.col(key)]
    for constraint, (table, parts) in UNIQUE_KEYS.items():
        if table == name:
            parts = [p for p in parts() if p is not None]
            keys[constraint] = [f"{constraint}_{i}" for i in range(len(parts))]
            columns += [p.alias(c) for p, c in zip(parts, keys[constraint])]
    if not keys:
        return rows.select(key).limit(0)
    keyed = rows.select(*columns)
    # Rows that share no key value with any other stay anyway.
    contested = None
    for cols in keys.values():
        shared = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*cols)
        hits = keyed.join(shared, cols, "left_semi").select(*keyed.columns)
        contested = hits if contested is None else contested.unionByName(hits)
    contested = contested.distinct().checkpoint()
    return contested.join(first_wins(contested, key, keys).select(key), key, "left_anti").select(key)


def rows_to_remove(rows: DataFrame, name: str, kept: Tables) -> DataFrame:
    """``row_id`` and ``reason`` of the rows of a table that must go; ``kept`` holds the repaired parents."""
    key = S.STORED_TABLES[name].key
    as_removed = lambda df, reason: df.select(F.col(key).alias("row_id"), F.lit(reason).alias("reason"))
    invalid, valid = rows.where(breaks_a_rule(name)), rows.where(~breaks_a_rule(name))
    orphans = rows.select(key).limit(0)
    for child, column, parent, parent_key in FOREIGN_KEYS.values():
        if child == name:
            orphans = orphans.unionByName(
                valid.where(F.col(column).isNotNull())
                .join(kept[parent].select(F.col(parent_key).alias(column)), column, "left_anti").select(key))
    orphans = orphans.distinct().checkpoint()
    rest = valid.join(orphans, key, "left_anti")
    return (as_removed(invalid, "invalid").unionByName(as_removed(orphans, "orphan"))
            .unionByName(as_removed(repeats(rest, key, name), "duplicate")))


def repair_database_into(t: Tables, target: str) -> DataFrame:
    """Write the repaired tables below ``target``; returns table_name, row_id and reason of the removed rows.

    The removed rows themselves go to ``_quarantine/<table>`` with their reason.
    Of different rows that share a primary key, one stays.  The tables of ``t`` are
    left as they are.
    """
    kept, removed = Tables(t.spark, target), t.spark.createDataFrame([], REMOVED)
    for name in S.LOAD_ORDER:
        key = S.STORED_TABLES[name].key
        rows, others = one_row_per_key(t[name], key)
        ids = rows_to_remove(rows, name, kept).checkpoint()
        write_table(rows.where(F.col(key).isNotNull()).join(ids.select(F.col("row_id").alias(key)), key, "left_anti"),
                    target, name, mode="overwrite")
        gone = (rows.join(ids, F.col(key).eqNullSafe(F.col("row_id"))).drop("row_id")
                .unionByName(others.withColumn("reason", F.lit("duplicate"))))
        path = f"{target}/_quarantine/{name}"
        gone.write.parquet(path)
        removed = removed.unionByName(t.spark.read.schema(gone.schema).parquet(path).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reason").distinct())
    return removed
