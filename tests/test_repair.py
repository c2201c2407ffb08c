"""Repairs of whole databases, against row-by-row models."""

import pandas as pd
import pytest

from kinnis import schema as S
from kinnis.plans import quality
from kinnis.plans.accounts import merge_duplicate_accounts_into
from kinnis.plans.repair import repair_database_into
from kinnis.sources.tables import Tables, clone_tables, write_table

from .conftest import sf_dir
from .models import fold

UNIQUE = {"users": [lambda r: fold(r["username"]), lambda r: fold(r["email"])],
          "favorites": [lambda r: (r["user_id"], r["property_id"])],
          "property_images": [lambda r: (r["property_id"], fold(r["img_url"])), lambda r: (r["property_id"], r["img_order"])]}
PARENTS = {"properties": [("owner_id", "users")], "property_images": [("property_id", "properties")],
           "inquiries": [("user_id", "users"), ("property_id", "properties"), ("agent_id", "users")]}


def removed_row_by_row(t):
    """The rules one row after the other; which rows are invalid comes from the checks."""
    invalid = {(name, r["row_id"]) for name in S.LOAD_ORDER for check in (quality.check_not_null, quality.check_domains)
               for r in check(t, [name]).collect()}
    invalid |= {("properties", r["row_id"]) for r in quality.check_enums(t, include_batches=False).collect()}
    invalid |= {("users", r["row_id"]) for r in quality.check_user_identity(t, include_batches=False).collect()}
    invalid |= {("property_images", r["row_id"]) for r in quality.check_image_order(t, include_batches=False).collect()}
    invalid |= {("inquiries", r["inquiry_id"]) for r in quality.check_inquiry_contact(t).collect()}
    kept, gone = {}, {}
    for name in S.LOAD_ORDER:
        key, taken = S.STORED_TABLES[name].key, set()
        kept[name] = set()
        for r in sorted((r.asDict() for r in t[name].collect()), key=lambda r: r[key]):
            own = {(i, of(r)) for i, of in enumerate(UNIQUE.get(name, []))} if (name, r[key]) not in invalid else set()
            if (name, r[key]) in invalid:
                gone[name, r[key]] = "invalid"
            elif any(r[c] is not None and r[c] not in kept[parent] for c, parent in PARENTS.get(name, [])):
                gone[name, r[key]] = "orphan"
            elif own & taken:
                gone[name, r[key]] = "duplicate"
            else:
                taken |= own
                kept[name].add(r[key])
    return gone, kept


def test_repair_follows_the_rules_row_by_row(spark, workdir):
    source, target = f"{workdir}/source", f"{workdir}/repaired"
    clone_tables(spark, sf_dir("sf0.001"), source, S.LOAD_ORDER)
    t = Tables(spark, source)
    # Made-up rows: b would repeat a's name, but goes for c's email, so d may keep b's address.
    chain = [(8_000_001, "chain a", "a@x", "h", None), (8_000_002, "CHAIN A ", "b@x", "h", None),
             (8_000_003, "chain d", "B@X", "h", None), (8_000_004, "chain d", "e@x", "h", None)]
    at = t.users.where("created_at is not null").first()["created_at"]
    write_table(spark.createDataFrame([(*r, at) for r in chain], S.USERS.schema), source, "users")
    expected, kept = removed_row_by_row(t)
    found = repair_database_into(t, target).collect()
    assert {(r["table_name"], r["row_id"]): r["reason"] for r in found} == expected and len(found) == len(expected)
    assert [expected.get(("users", r[0])) for r in chain] == [None, "duplicate", None, "duplicate"]
    repaired = Tables(spark, target)
    for name in S.LOAD_ORDER:
        rows = repaired[name].collect()
        assert {r[0] for r in rows} == kept[name] and len(rows) == len(kept[name])
        assert set(rows) <= set(t[name].collect())
    assert repair_database_into(repaired, f"{workdir}/again").isEmpty()


def test_a_repaired_database_passes_every_check(spark, workdir):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    repair_database_into(Tables(spark, sf_dir("odd")), workdir)
    checks = quality.stored_checks(Tables(spark, workdir))
    assert [name for name, found in checks.items() if name != "check_favorite_links" and not found.isEmpty()] == []


@pytest.mark.parametrize("folder", ["sf0.01", "chain"])
def test_merged_accounts(spark, workdir, folder):
    root = sf_dir("sf0.01")
    if folder == "chain":  # made-up accounts, each of which shares a name with the next
        root = f"{workdir}/source"
        clone_tables(spark, sf_dir("sf0.001"), root, ["properties", "favorites", "inquiries"])
        ids = [(i * 7919) % 211 + 1 for i in range(211)]
        rows = [(u, f"user {i // 2}", f"mail {(i + 1) // 2}", "h", None, None) for i, u in enumerate(ids)]
        write_table(spark.createDataFrame([*rows, (900, "", " ", "h", None, None), (901, "", "", "h", None, None)],
                                          S.USERS.schema), root, "users")
    t = Tables(spark, root)
    users, listings, favorites, inquiries = (
        pd.DataFrame([r.asDict() for r in t[n].collect()]) for n in ("users", "properties", "favorites", "inquiries"))
    parent = {u: u for u in users.user_id}

    def top(u):
        while parent[u] != u:
            u = parent[u]
        return u

    for column in ("username", "email"):
        seen = {}
        for u, name in zip(users.user_id, users[column]):
            if name and (name := fold(name)):
                a, b = top(u), top(seen.setdefault(name, u))
                parent[max(a, b)] = min(a, b)
    expected = {}
    for u in users.user_id:
        if top(u) != u:
            expected[u] = (top(u), int((listings.owner_id == u).sum()), int((favorites.user_id == u).sum()),
                           int(((inquiries.user_id == u) | (inquiries.agent_id == u)).sum()))
    found = merge_duplicate_accounts_into(t, f"{workdir}/merged").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected) > 0
    if folder == "chain":
        assert {r["kept_id"] for r in found} == {1} and len(found) == 210
    after = Tables(spark, f"{workdir}/merged")
    assert after.users.count() == len(users) - len(expected)
    renamed = lambda u: top(u) if u in parent else u
    assert {(r["property_id"], r["owner_id"]) for r in after.properties.collect()} == {
        (p, renamed(o)) for p, o in zip(listings.property_id, listings.owner_id)}
    saved = {}
    for f, u, p in sorted(zip(favorites.favorite_id, favorites.user_id, favorites.property_id)):
        saved.setdefault((renamed(u), p), f)
    assert {((r["user_id"], r["property_id"]), r["favorite_id"]) for r in after.favorites.collect()} == set(saved.items())
    assert not set(expected) & {x for r in after.inquiries.collect() for x in (r["user_id"], r["agent_id"])}
    assert after.inquiries.count() == len(inquiries)
