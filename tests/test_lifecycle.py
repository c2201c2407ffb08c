import pytest

from kinnis import schema as S
from kinnis.plans import seeding
from kinnis.sources.tables import Tables, clone_tables

from .conftest import sf_dir

SIZES = {"users": 200, "properties": 300, "property_images": 400, "favorites": 300,
         "inquiries": 500}


def test_truncate_empties_children_first_and_keeps_schema(spark, tmp_path):
    root = str(tmp_path)
    clone_tables(spark, sf_dir("sf0.001"), root, S.LOAD_ORDER)
    steps = seeding.truncate_tables(spark, root).orderBy("step").collect()
    assert [r.table_name for r in steps] == S.TRUNCATE_ORDER
    assert all(r.rows_after == 0 and r.rows_before > 0 for r in steps)
    t = Tables(spark, root)
    assert t.users.schema == S.USERS.schema


def test_seed_then_resume_finishes_without_duplicates(spark, tmp_path):
    root = str(tmp_path)
    seeding.seed_database(spark, root, SIZES, run_id="r1", tables=["users", "properties"])
    t = Tables(spark, root)
    users_after_stop = t.users.count()
    summary = {r.table_name: r for r in seeding.resume_seed(spark, root, "r1", SIZES).collect()}
    assert set(summary) == set(S.LOAD_ORDER)
    assert t.users.count() == users_after_stop
    assert t.properties.count() == 300 and t.inquiries.count() == 500
    assert t.favorites.count() == 300
    again = seeding.resume_seed(spark, root, "r1", SIZES)
    assert again.count() == 5 and t.inquiries.count() == 500


def test_reseed_restarts_ids(spark, tmp_path):
    root = str(tmp_path)
    clone_tables(spark, sf_dir("sf0.001"), root, S.LOAD_ORDER)
    seeding.reseed_database(spark, root, SIZES)
    t = Tables(spark, root)
    assert t.properties.agg({"property_id": "min"}).first()[0] == 1
    assert t.properties.count() == 300
