from kinnis.__main__ import job_names


def test_every_job_is_offered_on_the_command_line():
    names = job_names()
    assert {"cheapest_listings", "quality_audit", "load_user_signups", "seed_database",
            "export_to_database", "listing_search"} <= set(names)
    assert not [n for n in names if n.startswith("_")]
