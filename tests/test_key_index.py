"""The index of taken keys, against plain Python over the same rows."""

import pytest

from kinnis.plans import key_index
from kinnis.plans.key_index import TARGETS, TakenKeys, index_taken_keys
from kinnis.sources.tables import Tables

from .conftest import sf_dir
from .models import fold

KEYS = {"users": {"unique_username": lambda r: (fold(r["username"]),), "unique_email": lambda r: (fold(r["email"]),)},
        "property_images": {"unique_property_image": lambda r: (r["property_id"], fold(r["img_url"])),
                            "unique_img_order_per_property": lambda r: (r["property_id"], r["img_order"])},
        "favorites": {"unique_favorite": lambda r: (r["user_id"], r["property_id"])}}


def expected(stored, incoming, table):
    found = set()
    for name, key in KEYS[table].items():
        holders = {}
        for r in stored:
            if r[0] is not None:
                holders[key(r)] = min(r[0], holders.get(key(r), r[0]))
        found |= {(name, r["seq"], holders[key(r)]) for r in incoming if None not in key(r) and key(r) in holders}
    return found


def test_all_incoming_rows(spark, workdir):
    t = Tables(spark, sf_dir("odd"))
    found = [tuple(r) for r in index_taken_keys(t, workdir).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == set().union(*(expected(t[table].collect(), t[batch].collect(), table) for batch, table in TARGETS.items()))


@pytest.mark.parametrize("few", [0, 200])
def test_a_small_batch_after_a_load(spark, workdir, monkeypatch, few):
    """The same rows come out whether keys are looked up one by one or joined."""
    monkeypatch.setattr(key_index, "FEW", few)
    t, index = Tables(spark, sf_dir("sf0.001")), TakenKeys(spark, workdir)
    index.add("favorites", t.favorites.where("favorite_id % 2 = 0"))
    index.add("favorites", t.favorites.where("favorite_id % 2 = 1"))
    batch = t.favorites.limit(40).withColumnRenamed("favorite_id", "seq")
    found = {tuple(r) for r in index.find("favorites", batch).collect()}
    assert found == expected(t.favorites.collect(), batch.collect(), "favorites") and len(found) == 40
    plan = index.entries(index._hashed(key_index.unique_key_rows(batch, "favorites", "seq")))._jdf.queryExecution().toString()
    assert ("PushedFilters: [Or(" in plan) == (few > 0)
    assert index.find("favorites", batch.limit(0)).isEmpty()
