import math

import pytest
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.plans import generate as G
from kinnis.plans import loads, quality
from kinnis.plans.loads import plan_user_signups
from kinnis.sources.tables import Tables, write_table

from .test_plans import plan_of

AS_OF = "2025-07-01 00:00:00"


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("gen"))
    requests = G.gen_user_requests(spark, 3000, seed=7, as_of=AS_OF)
    users, _ = plan_user_signups(requests, spark.createDataFrame([], S.USERS.schema))
    write_table(users, root, "users", mode="overwrite")
    t = Tables(spark, root)
    write_table(G.gen_properties(spark, t.users, 5000, seed=7, as_of=AS_OF), root, "properties",
                mode="overwrite")
    write_table(G.gen_property_images(spark, t.properties, 8000, seed=7), root,
                "property_images", mode="overwrite")
    write_table(G.gen_favorites(spark, t.users, t.properties, 6000, seed=7, as_of=AS_OF), root,
                "favorites", mode="overwrite")
    write_table(G.gen_inquiries(spark, t.users, t.properties, 7000, seed=7, as_of=AS_OF), root,
                "inquiries", mode="overwrite")
    return t


def test_exact_counts_and_ids(generated):
    t = generated
    assert t.properties.count() == 5000
    assert t.favorites.count() == 6000
    assert t.inquiries.count() == 7000
    for name, key in [("properties", "property_id"), ("favorites", "favorite_id"),
                      ("inquiries", "inquiry_id"), ("property_images", "img_id")]:
        n = t[name].count()
        lo, hi = t[name].agg(F.min(key), F.max(key)).first()
        assert (lo, hi) == (1, n), name


def test_generated_tables_pass_every_check(generated):
    for check, df in quality.stored_checks(generated).items():
        assert df.count() == 0, check


def test_image_count_and_empty_share_follow_the_occupancy_law(generated):
    t = generated
    listings, n = 5000, 8000
    slots = 10 * listings
    expected = slots * (1 - math.exp(-n / slots))
    assert abs(t.property_images.count() - expected) <= 0.01 * expected + 50
    with_photo = t.property_images.select("property_id").distinct().count()
    assert abs((listings - with_photo) / listings - math.exp(-n / listings)) < 0.03


def test_shares_are_near_uniform(generated):
    t = generated
    share = t.properties.groupBy("city").count().collect()
    assert len(share) == 6 and all(abs(r["count"] / 5000 - 1 / 6) < 0.03 for r in share)
    agents = t.inquiries.where("agent_id is not null").count() / 7000
    assert abs(agents - 0.2) < 0.02
    assert t.favorites.select("user_id", "property_id").distinct().count() == 6000


def test_same_rows_at_any_partition_count(spark, generated):
    t = generated
    rows = []
    for parts in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        rows.append(G.gen_favorites(spark, t.users, t.properties, 500, seed=3, as_of=AS_OF)
                    .union(G.gen_favorites(spark, t.users, t.properties, 1, seed=4, as_of=AS_OF))
                    .collect())
        rows.append(G.gen_properties(spark, t.users, 300, seed=3, as_of=AS_OF).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(rows[0]) == sorted(rows[2])
    assert sorted(rows[1]) == sorted(rows[3])


def test_favorites_fail_beyond_possible_pairs(spark, generated):
    t = generated
    users = t.users.limit(2)
    props = t.properties.limit(3)
    with pytest.raises(ValueError):
        G.gen_favorites(spark, users, props, 7)
    assert G.gen_favorites(spark, users, props, 6).count() == 6


@pytest.mark.parametrize("table, text", [("properties", "description"), ("inquiries", "message")])
def test_generated_texts_are_not_shuffled(spark, table, text):
    users, listings = spark.range(50).toDF("user_id"), spark.range(50).toDF("property_id")
    rows = (G.gen_properties(spark, users, 100) if table == "properties"
            else G.gen_inquiries(spark, users, listings, 100))
    above, joins = plan_of(rows, "extended").split("== Optimized Logical Plan ==")[1].split("\n+- Join", 1)
    assert f"AS {text}#" in above and f"{text}#" not in joins.split("== Physical Plan ==")[0]


def test_only_keys_go_through_the_sign_up_rounds(spark, monkeypatch):
    seen, first_wins = [], loads.first_wins
    monkeypatch.setattr(loads, "first_wins", lambda rows, *more: seen.append(set(rows.columns)) or first_wins(rows, *more))
    users = G.gen_users(spark, spark.createDataFrame([], S.USERS.schema), 100)
    assert seen == [{"seq", "__kuser", "__kemail"}]
    assert users.columns == S.USERS.columns and users.where("password_hash is null").isEmpty()
