"""The all-or-nothing load of contact requests."""

from kinnis.plans.loads import load_inquiries_into
from kinnis.sources.tables import Tables, clone_tables

from .conftest import sf_dir

COLUMNS = "seq long, user_id long, property_id long, message string"


def test_inquiries_load_all_or_nothing(spark, workdir):
    clone_tables(spark, sf_dir("sf0.001"), workdir, ["users", "properties", "inquiries"])
    t = Tables(spark, workdir)
    before, last = t.inquiries.count(), t.inquiries.agg({"inquiry_id": "max"}).first()[0]
    user, listing = t.users.first()["user_id"], t.properties.first()["property_id"]
    # Made-up requests: one without a listing, one from an unknown account.
    good = [(5, user, listing, "first"), (9, user, listing, None), (5, user, listing, "first")]
    bad = [(10, user, None, "x"), (11, 4_000_000_000, listing, "y")]

    refused = load_inquiries_into(t, spark.createDataFrame(good + bad, COLUMNS))
    assert {tuple(r) for r in refused.collect()} == {(10, "not_null:property_id"), (11, "fk_inq_user")}
    assert Tables(spark, workdir).inquiries.count() == before

    for _ in range(2):  # the second run adds nothing
        assert load_inquiries_into(Tables(spark, workdir), spark.createDataFrame(good, COLUMNS)).isEmpty()
        added = Tables(spark, workdir).inquiries.where(f"inquiry_id > {last}").orderBy("inquiry_id").collect()
        assert [(r["inquiry_id"], r["message"], r["agent_id"]) for r in added] == [
            (last + 1, "first", None), (last + 2, None, None)]
        assert all(r["inquiry_at"] is not None for r in added)
