import pytest

from kinnis import jobs
from kinnis.plans import reference_sql

from .compare import duck, duck_rows, same, spark_rows
from .conftest import sf_dir

CHECKS = ["check_primary_keys", "check_unique_keys", "check_foreign_keys",
          "check_favorite_links", "check_not_null", "check_enums", "check_domains",
          "check_user_identity", "check_image_order", "check_inquiry_contact"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, name, folder):
    root = sf_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), reference_sql(name))
    assert same(got, want, ordered=False), (name, len(got), len(want), got[:5], want[:5])


def test_audit_counts_equal_checks(spark):
    root = sf_dir("odd")
    audit = {(r.check_name, r.table_name): (r.severity, r.violations)
             for r in jobs.quality_audit(spark, root).collect()}
    assert audit, "odd data has violations"
    from kinnis.plans import quality
    from kinnis.sources.tables import Tables
    for check, df in quality.stored_checks(Tables(spark, root)).items():
        total = sum(v for (c, _), (_, v) in audit.items() if c == check)
        assert total == df.count(), check
    assert all(sev == ("warning" if c == "check_favorite_links" else "error")
               for (c, _), (sev, _) in audit.items())
