"""Integrity checks: the declared keys, links and value rules as validation jobs.

Parquet enforces none of the relational constraints, so each one becomes a
job that returns its violations as a DataFrame (empty when the data is
clean).  Every check scans a table once: per-column rules are folded into one
array of failing column names that is exploded, and key checks aggregate
before they join back, so a key value shared by a large share of the rows is
combined map-side instead of landing on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.text import byte_length, char_length, fold, has_text, norm_enum

STORED = S.LOAD_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _row_id(name: str) -> str:
    return S.ALL_TABLES[name].key


def _failing_columns(df: DataFrame, rules: dict[str, Column], id_col: str) -> DataFrame:
    """One row per (row, failing rule): ``row_id`` and ``column_name``.

    ``rules`` maps a column name to a predicate that is true when it fails;
    an unknown (null) predicate passes.  All predicates are evaluated in one
    pass over the table and only the failing names are exploded.
    """
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.select(F.col(id_col).alias("row_id"), F.explode(bad).alias("column_name"))


# --------------------------------------------------------------------------
# Keys
# --------------------------------------------------------------------------

def check_primary_keys(t, tables: Iterable[str] = STORED) -> DataFrame:
    """Primary key values that are null or held by more than one row.

    The key columns of all tables are tagged with their table and counted
    by one partially aggregated shuffle.
    """
    keys = _union([t[name].select(F.lit(name).alias("table_name"),
                                  F.col(_row_id(name)).cast("bigint").alias("key_value"))
                   for name in tables])
    counts = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


# Unique keys: constraint -> (table, key parts).  Each key is written as up to two
# numbers and one text; text compares through fold().
UNIQUE_KEYS = {
    "unique_username": ("users", lambda: (None, None, fold("username"))),
    "unique_email": ("users", lambda: (None, None, fold("email"))),
    "unique_favorite": ("favorites", lambda: (F.col("user_id"), F.col("property_id"), None)),
    "unique_property_image": ("property_images",
                              lambda: (F.col("property_id"), None, fold("img_url"))),
    "unique_img_order_per_property": ("property_images",
                                      lambda: (F.col("property_id"), F.col("img_order"), None)),
}


def unique_key_rows(rows: DataFrame, name: str, id_col: str | None = None) -> DataFrame:
    """(constraint_name, row_id, a, b, s) for every row and unique key of table ``name`` with no null part.

    The rows are scanned once for all keys: one struct per key is exploded.
    """
    structs = []
    for constraint, (table, parts) in UNIQUE_KEYS.items():
        if table != name:
            continue
        a, b, text = parts()
        complete = F.lit(True)
        for p in (a, b, text):
            if p is not None:
                complete = complete & p.isNotNull()
        structs.append(F.struct(
            F.lit(constraint).alias("constraint_name"),
            (a if a is not None else F.lit(None)).cast("bigint").alias("a"),
            (b if b is not None else F.lit(None)).cast("bigint").alias("b"),
            (text if text is not None else F.lit(None)).cast("string").alias("s"),
            complete.alias("complete")))
    return (rows.select(F.col(id_col or _row_id(name)).alias("row_id"), F.explode(F.array(*structs)).alias("k"))
            .where("k.complete")
            .select(F.col("k.constraint_name").alias("constraint_name"), "row_id", "k.a", "k.b", "k.s"))


def check_unique_keys(t) -> DataFrame:
    """Rows repeating a unique key that a row with a lower primary key already holds.

    All five keys are counted by one grouped aggregation (partial before the
    shuffle); only key values held by more than one row are joined back to
    their rows, with null-safe equality on the unused key parts.
    """
    keyed = _union([unique_key_rows(t[name], name) for name in dict.fromkeys(table for table, _ in UNIQUE_KEYS.values())])
    cols = ["constraint_name", "a", "b", "s"]
    groups = (keyed.groupBy(*cols)
              .agg(F.min("row_id").alias("kept_id"), F.count(F.lit(1)).alias("__n"))
              .where("__n > 1")
              .select(*[F.col(c).alias(f"__g_{c}") for c in cols], "kept_id"))
    cond = [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in cols]
    hits = keyed.join(groups, cond).where(F.col("row_id") > F.col("kept_id"))
    return hits.select("constraint_name", "row_id", "kept_id")


def _missing_links(t, links: dict[str, tuple[str, str, str, str]], label: str,
                   id_label: str) -> DataFrame:
    parts = []
    parents: dict[str, DataFrame] = {}
    for link, (child, col, parent, pk) in links.items():
        # The parent keys come straight from the scan: with an aggregate in
        # between, adaptive execution could not split a child key that very
        # many rows share.
        if parent not in parents:
            parents[parent] = (t[parent].select(F.col(pk).alias("__pk"))
                               .where("__pk is not null"))
        known = parents[parent]
        rows = (t[child].where(F.col(col).isNotNull())
                .select(F.col(_row_id(child)).alias(id_label), F.col(col).alias("missing_id")))
        orphans = rows.join(known, F.col("missing_id") == F.col("__pk"), "left_anti")
        parts.append(orphans.select(F.lit(link).alias(label), id_label, "missing_id"))
    return _union(parts)


FOREIGN_KEYS = {
    "fk_prop_owner": ("properties", "owner_id", "users", "user_id"),
    "fk_img_property": ("property_images", "property_id", "properties", "property_id"),
    "fk_inq_user": ("inquiries", "user_id", "users", "user_id"),
    "fk_inq_property": ("inquiries", "property_id", "properties", "property_id"),
    "fk_inq_agent": ("inquiries", "agent_id", "users", "user_id"),
}

FAVORITE_LINKS = {
    "favorite_user": ("favorites", "user_id", "users", "user_id"),
    "favorite_property": ("favorites", "property_id", "properties", "property_id"),
}


def check_foreign_keys(t, tables: Iterable[str] = STORED) -> DataFrame:
    """Child rows of ``tables`` whose non-null link names no parent row."""
    links = {name: link for name, link in FOREIGN_KEYS.items() if link[0] in tables}
    return _missing_links(t, links, "constraint_name", "row_id")


def check_favorite_links(t) -> DataFrame:
    """Favorites naming an unknown user or listing (warnings: no link is declared)."""
    return _missing_links(t, FAVORITE_LINKS, "link", "favorite_id")


# --------------------------------------------------------------------------
# Column rules
# --------------------------------------------------------------------------

def check_not_null(t, tables: Iterable[str] = STORED) -> DataFrame:
    """One row per null cell in a required column."""
    parts = []
    for name in tables:
        spec = S.ALL_TABLES[name]
        rules = {c: F.col(c).isNull() for c in spec.required}
        bad = _failing_columns(t[name], rules, spec.key)
        parts.append(bad.select(F.lit(name).alias("table_name"),
                                F.col("row_id").cast("bigint").alias("row_id"), "column_name"))
    return _union(parts)


ENUMS = {"status": S.STATUS_VALUES, "property_type": S.PROPERTY_TYPE_VALUES}


def check_enums(t, include_batches: bool = True) -> DataFrame:
    """Status and type values outside their lists (case and trailing spaces ignored)."""
    sources = [("properties", t.properties)]
    if include_batches:
        # Copies share their seq and values; the grouping below counts them once.
        sources.append(("listing_submissions", t.listing_submissions))
    parts = []
    for name, df in sources:
        key = _row_id(name)
        for col, values in ENUMS.items():
            bad = df.where(F.col(col).isNotNull() & ~norm_enum(col).isin(values))
            parts.append(bad.groupBy(F.col(key).alias("row_id")).agg(
                F.min(col).alias("bad_value")).select(
                F.lit(name).alias("source"), "row_id", F.lit(col).alias("column_name"),
                "bad_value"))
    return _union(parts)


def domain_rules(columns: Iterable[str]) -> dict[str, Column]:
    """Predicates that are true when a value lies beyond its declared limit."""
    char_limits = {**S.USERS.char_limits, **S.PROPERTIES.char_limits,
                   **S.PROPERTY_IMAGES.char_limits, **S.INQUIRIES.char_limits}
    byte_limits = {**S.PROPERTIES.byte_limits, **S.INQUIRIES.byte_limits}
    uint_cols = {"user_id", "owner_id", "property_id", "img_id", "favorite_id", "inquiry_id",
                 "agent_id", "sqft", "img_order"}
    tiny_cols = {"bedrooms", "bathrooms"}
    rules: dict[str, Column] = {}
    for c in columns:
        col = F.col(c)
        if c in char_limits:
            rules[c] = char_length(col) > char_limits[c]
        elif c in byte_limits:
            rules[c] = byte_length(col) > byte_limits[c]
        elif c in uint_cols:
            rules[c] = (col < 0) | (col > S.UINT_MAX)
        elif c in tiny_cols:
            rules[c] = (col < 0) | (col > S.TINY_MAX)
        elif c == "price":
            rules[c] = F.abs(col) >= F.lit(S.PRICE_LIMIT)
    return rules


DOMAIN_SOURCES = STORED + ["user_signups", "listing_submissions", "image_uploads"]


def check_domains(t, tables: Iterable[str] = DOMAIN_SOURCES) -> DataFrame:
    """Values beyond text length, unsigned range or decimal precision limits."""
    parts = []
    for name in tables:
        spec = S.ALL_TABLES[name]
        rules = domain_rules(spec.columns)
        bad = _failing_columns(t[name], rules, spec.key)
        parts.append(bad.select(F.lit(name).alias("source"),
                                F.col("row_id").cast("bigint").alias("row_id"),
                                "column_name"))
    # One distinct over all tables: a single shuffle of the (few) failing cells.
    return _union(parts).distinct()


def identity_fails() -> Column:
    return (fold("username") == F.lit("")) & (fold("email") == F.lit(""))


def check_user_identity(t, include_batches: bool = True) -> DataFrame:
    """Accounts (and account requests) whose username and email are both empty."""
    sources = [("users", t.users)]
    if include_batches:
        sources.append(("user_signups", t.user_signups))
    parts = [df.where(identity_fails())
             .select(F.lit(name).alias("source"), F.col(_row_id(name)).alias("row_id"))
             .distinct() for name, df in sources]
    return _union(parts)


def check_image_order(t, include_batches: bool = True) -> DataFrame:
    """Photos (and uploads) whose slot number is zero or negative."""
    sources = [("property_images", t.property_images)]
    if include_batches:
        sources.append(("image_uploads", t.image_uploads))
    parts = [df.where(F.col("img_order") <= 0)
             .select(F.lit(name).alias("source"), F.col(_row_id(name)).alias("row_id"),
                     "img_order").distinct() for name, df in sources]
    return _union(parts)


def inquiry_has_contact() -> Column:
    """A non-blank message or a non-blank phone number (never null)."""
    return has_text("message") | has_text("phone_number")


def check_inquiry_contact(t) -> DataFrame:
    """Inquiries with neither a non-blank message nor a non-blank phone number."""
    return (t.inquiries.where(~inquiry_has_contact())
            .select("inquiry_id", "message", "phone_number"))


# --------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------

def _tables_of(check: str, df: DataFrame) -> DataFrame:
    """The table each violation row belongs to (the child, for links)."""
    if check in ("check_primary_keys", "check_not_null"):
        return df.select("table_name")
    if check == "check_unique_keys":
        mapping = F.create_map(*[x for c, (tab, _) in UNIQUE_KEYS.items()
                                 for x in (F.lit(c), F.lit(tab))])
        return df.select(mapping[F.col("constraint_name")].alias("table_name"))
    if check == "check_foreign_keys":
        mapping = F.create_map(*[x for c, (child, *_rest) in FOREIGN_KEYS.items()
                                 for x in (F.lit(c), F.lit(child))])
        return df.select(mapping[F.col("constraint_name")].alias("table_name"))
    if check == "check_favorite_links":
        return df.select(F.lit("favorites").alias("table_name"))
    if check == "check_inquiry_contact":
        return df.select(F.lit("inquiries").alias("table_name"))
    return df.select(F.col("source").alias("table_name"))


def stored_checks(t) -> dict[str, DataFrame]:
    """Every check restricted to the five stored tables, by check name."""
    return {
        "check_primary_keys": check_primary_keys(t),
        "check_unique_keys": check_unique_keys(t),
        "check_foreign_keys": check_foreign_keys(t),
        "check_favorite_links": check_favorite_links(t),
        "check_not_null": check_not_null(t),
        "check_enums": check_enums(t, include_batches=False),
        "check_domains": check_domains(t, tables=STORED),
        "check_user_identity": check_user_identity(t, include_batches=False),
        "check_image_order": check_image_order(t, include_batches=False),
        "check_inquiry_contact": check_inquiry_contact(t),
    }


def quality_audit(t, out_root: str, parallel_jobs: int = 4) -> DataFrame:
    """Run every check, write each one's violations to ``out_root/<check>``, summarize.

    The checks are independent, so up to ``parallel_jobs`` of them are
    submitted at once and share the cluster.  The summary is computed from
    the written violation tables, so its counts are exactly those of the
    checks; it is returned even when errors exist.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = t.spark
    checks = stored_checks(t)

    def write(item):
        check, df = item
        path = f"{out_root.rstrip('/')}/{check}"
        df.write.mode("overwrite").parquet(path)
        return check, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, checks.items()))
    parts = []
    for check, path in written:
        severity = "warning" if check == "check_favorite_links" else "error"
        parts.append(_tables_of(check, spark.read.parquet(path)).groupBy("table_name")
                     .agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(check).alias("check_name"), "table_name",
                             F.lit(severity).alias("severity"), "violations"))
    return _union(parts)
