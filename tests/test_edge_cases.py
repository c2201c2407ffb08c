"""Small hand-built tables exercising ties, zero counts, collation, orphans and first-wins."""

import datetime as dt
import decimal

import pytest

from kinnis import schema as S
from kinnis.plans import loads, quality, reports
from kinnis.sources.tables import Tables, write_table


def _frame(spark, name, rows, cols):
    spec = S.ALL_TABLES[name]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in spec.schema.fields))
    return spark.createDataFrame(full, spec.schema)


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    # Accounts, listings and messages below are made up for the test.
    users = [(1, "anna", "a@x"), (2, "Bert", "b@x"), (3, "a_z", "c@x"), (4, "Ülle", "d@x")]
    props = [(1, 1, "Pärnu", 50000, "active"), (2, 1, "parnu", 50000, "active"),
             (3, 2, "Tartu", 30000, "sold"), (4, 3, "Tartu", 90000, "pending"),
             (5, 1, "PARNU ", 40000, "active")]
    tables = {
        "users": (users, ["user_id", "username", "email"]),
        "properties": ([(a, b, c, decimal.Decimal(d), e, f"{a} Main St") for a, b, c, d, e in props],
                       ["property_id", "owner_id", "city", "price", "status", "address"]),
        "property_images": ([(1, 1, "u1", 1), (2, 1, "u2", 2), (3, 3, "u3", 1)],
                            ["img_id", "property_id", "img_url", "img_order"]),
        "favorites": ([(1, 2, 1), (2, 3, 2), (3, 1, 3), (4, 99, 1), (5, 4, 5)],
                      ["favorite_id", "user_id", "property_id"]),
        "inquiries": ([(1, 1, 1, _ts("2024-01-16 12:00:00")), (2, 1, 1, _ts("2024-01-16 11:59:59")),
                       (3, 2, 3, _ts("2024-02-01 00:00:00")), (4, 3, 2, _ts("2024-03-01 00:00:00"))],
                      ["inquiry_id", "user_id", "property_id", "inquiry_at"]),
    }
    for name, (rows, cols) in tables.items():
        write_table(_frame(spark, name, rows, cols), root, name, mode="overwrite")
    return Tables(spark, root)


def test_cheapest_breaks_price_ties_by_id(small):
    assert [r.property_id for r in reports.cheapest_listings(small).collect()] == [5, 1, 2]


def test_listings_per_owner_keeps_zero(small):
    got = [(r.username, r.listing_count) for r in reports.listings_per_owner(small).collect()]
    assert got == [("anna", 3), ("Bert", 1), ("a_z", 1), ("Ülle", 0)]


def test_popular_cities_merges_spellings_and_threshold_is_strict(small):
    got = [(r.city, r.listing_count) for r in reports.popular_cities(small, min_count=2).collect()]
    assert got == [("Pärnu", 3)]


def test_favorite_listings_collated_order_drops_orphans(small):
    got = [r.username for r in reports.favorite_listings(small).collect()]
    assert got == ["anna", "a_z", "Bert", "Ülle"]


def test_most_photographed_keeps_listings_without_photos(small):
    got = [(r.property_id, r.image_count) for r in reports.most_photographed(small).collect()]
    assert got == [(1, 2), (3, 1), (2, 0), (4, 0), (5, 0)]


def test_recent_inquiries_cutoff_inclusive_future_kept(small):
    got = [r.inquiry_id for r in
           reports.recent_inquiries(small, as_of="2024-02-15 12:00:00").collect()]
    assert got == [4, 1]


def test_users_in_name_order_ranks_everyone(small):
    got = [(r.name_rank, r.username) for r in reports.users_in_name_order(small).collect()]
    assert sorted(got) == [(1, "anna"), (2, "a_z"), (3, "Bert"), (4, "Ülle")]


def test_first_wins_over_two_keys(spark, small):
    # Made-up account requests: two keys where deduplicating one key after the other fails.
    reqs = [(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "c", "z"), (5, "d", "z"),
            (6, "d", "w")]
    signups = _frame(spark, "user_signups",
                     [(s, u, e, "h", _ts("2024-01-01 00:00:00.5")) for s, u, e in reqs],
                     ["seq", "username", "email", "password_hash", "created_at"])
    empty = spark.createDataFrame([], S.USERS.schema)
    accepted, rejected = loads.plan_user_signups(signups, empty)
    got = sorted((r.seq, r.user_id) for r in accepted.collect())
    assert got == [(1, 1), (3, 2), (4, 3), (6, 4)]
    assert {r.seq: r.reason for r in rejected.collect()} == {2: "username_taken",
                                                            5: "email_taken"}
    assert all(r.created_at == _ts("2024-01-01 00:00:00") for r in accepted.collect())


def test_constraint_cases(spark, tmp_path):
    root = str(tmp_path)
    # Made-up accounts (the password hashes are placeholders) and inquiries.
    users = [(1, "anna", "a@x", "h", _ts("2024-01-01 00:00:00")),
             (1, "ANNA ", "b@x", "h", _ts("2024-01-01 00:00:00")),
             (3, "", "", "h", _ts("2024-01-01 00:00:00")),
             (4, "", "e@x", "h", _ts("2024-01-01 00:00:00")),
             (5, "ä" * 50, "f@x", "h", _ts("2024-01-01 00:00:00")),
             (6, "b" * 51, "g@x", "h", _ts("2024-01-01 00:00:00"))]
    write_table(_frame(spark, "users", users,
                       ["user_id", "username", "email", "password_hash", "created_at"]),
                root, "users", mode="overwrite")
    inq = [(1, 1, 1, "hello", None), (2, 1, 1, None, None), (3, 1, 1, "   ", None),
           (4, 1, 1, None, "555"), (5, 1, 1, "\t", None), (6, 1, 1, None, "  ")]
    write_table(_frame(spark, "inquiries", [r + (_ts("2024-01-01 00:00:00"),) for r in inq],
                       ["inquiry_id", "user_id", "property_id", "message", "phone_number",
                        "inquiry_at"]), root, "inquiries", mode="overwrite")
    t = Tables(spark, root)
    pk = {(r.table_name, r.key_value): r.row_count
          for r in quality.check_primary_keys(t, tables=["users"]).collect()}
    assert pk == {("users", 1): 2}
    ident = {r.row_id for r in quality.check_user_identity(t, include_batches=False).collect()}
    assert ident == {3}
    domains = {(r.row_id, r.column_name)
               for r in quality.check_domains(t, tables=["users"]).collect()}
    assert domains == {(6, "username")}
    contact = {r.inquiry_id for r in quality.check_inquiry_contact(t).collect()}
    assert contact == {2, 3, 6}


def test_views_serve_sql_users(spark):
    from kinnis.sources.tables import register_views

    from .conftest import sf_dir
    names = register_views(spark, sf_dir("sf0.001"), list(S.ALL_TABLES))
    assert set(names) == set(S.ALL_TABLES)
    got = spark.sql("SELECT count(*) AS n FROM properties WHERE lower(rtrim(status)) = 'active'")
    assert got.first().n == reports.listings_by_status(Tables(spark, sf_dir("sf0.001"))).count()
