"""Values of labelled reports, of defaults and of generated accounts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.plans.generate import gen_users
from kinnis.plans.loads import apply_defaults
from kinnis.plans.quality import check_domains, check_unique_keys
from kinnis.plans.reports import labelled_reports
from kinnis.sources.tables import Tables, create_tables, write_table

NOW = dt.datetime(2025, 7, 1)


def test_labelled_cells_of_a_small_marketplace(spark, workdir):
    """Made-up rows, two listings of one owner."""
    create_tables(spark, workdir)
    add = lambda name, *rows: write_table(spark.createDataFrame(rows, S.ALL_TABLES[name].schema), workdir, name)
    add("users", (1, "mari", "m@x", "h", None, NOW), (2, "Jaan", "j@x", "h", None, NOW))
    home = lambda i, price, status: (i, 1, f"Tee {i}", "Tartu", "T", None, Decimal(price), None, 1, 1, 500, NOW, status, "house")
    add("properties", home(1, 900, "active"), home(2, 100, "sold"))
    add("favorites", (1, 1, 2, NOW), (2, 2, 1, NOW))
    add("property_images", (1, 2, "u", 1, None))
    add("inquiries", (1, 2, 1, None, None, "5", dt.datetime(2025, 6, 30, 8, 5, 9, 250_000)))
    rows = labelled_reports(Tables(spark, workdir), f"{workdir}/reports").collect()
    found = {}
    for r in rows:
        found.setdefault(r["report"], {}).setdefault(r["position"], {})[r["label"]] = r["value"]
    assert found == {
        "cheapest_listings": {1: {"ID": "1", "Aadress": "Tee 1", "Linn": "Tartu", "Hind": "900", "Tüüp": "house"}},
        "listings_per_owner": {1: {"Kasutaja": "mari", "Lisatud kuulutused": "2"}, 2: {"Kasutaja": "Jaan", "Lisatud kuulutused": "0"}},
        "favorite_listings": {1: {"Kasutaja": "Jaan", "Aadress": "Tee 1", "Hind": "900"}, 2: {"Kasutaja": "mari", "Aadress": "Tee 2", "Hind": "100"}},
        "most_photographed": {1: {"Kinnisvara_ID": "2", "Aadress": "Tee 2", "Linn": "Tartu", "Hind": "100", "Piltide arv": "1"},
                              2: {"Kinnisvara_ID": "1", "Aadress": "Tee 1", "Linn": "Tartu", "Hind": "900", "Piltide arv": "0"}},
        "recent_inquiries": {1: {"Päringu_ID": "1", "Küsimuse_esitaja": "Jaan", "Kinnisvara_aadress": "Tee 1", "Sõnum": None,
                                 "Kuupäev": "2025-06-30 08:05:09"}}}
    assert "Lisatud kuulutused" in spark.read.parquet(f"{workdir}/reports/listings_per_owner").columns


@pytest.mark.parametrize("table, filled", [
    ("users", {"phone_number": None, "created_at": NOW}), ("favorites", {"created_at": NOW}),
    ("properties", {"listing_at": NOW, "status": "active", "zipcode": None, "description": None}),
    ("property_images", {"img_order": 1, "alt_text": None}),
    ("inquiries", {"agent_id": None, "message": None, "phone_number": None, "inquiry_at": NOW})])
def test_only_omitted_columns_are_filled(spark, table, filled):
    bare = spark.range(1).withColumnRenamed("id", S.ALL_TABLES[table].key)
    row = apply_defaults(bare, table, NOW)
    assert {c: row.first()[c] for c in row.columns[1:]} == filled
    assert all(row.schema[c].dataType == S.ALL_TABLES[table].schema[c].dataType for c in filled)
    given = bare.select("*", *[F.lit(None).cast(S.ALL_TABLES[table].schema[c].dataType).alias(c) for c in filled])
    assert set(apply_defaults(given, table, NOW).first()[1:]) == {None}


def test_nearly_all_generated_accounts_are_kept(spark, workdir):
    create_tables(spark, workdir)
    t = Tables(spark, workdir)
    write_table(gen_users(spark, t.users, 40_000), workdir, "users")
    assert 39_600 <= t.users.count() == t.users.agg(F.max("user_id")).first()[0]
    assert check_unique_keys(t).isEmpty() and check_domains(t, ["users"]).isEmpty()
