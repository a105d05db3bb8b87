"""The SQL views, the estimated user counts and the ingest with cleanup."""

from __future__ import annotations

import pytest

from envpulse.plans import jobs
from tests.conftest import rows_of


def test_views_answer_sql(spark, sf001):
    counts = {r.view_name: r.n_rows for r in jobs.register_views(spark, sf001).collect()}
    assert len(counts) == 13 and counts["usage_monthly"] == jobs.usage_monthly(spark, sf001).count()
    found = spark.sql("SELECT sum(package_uses) FROM package_usage_by_env WHERE package_name = 'numpy'").first()[0]
    assert found == jobs.package_usage_by_env(spark, sf001).where("package_name = 'numpy'").agg({"package_uses": "sum"}).first()[0]


@pytest.mark.parametrize("estimate, exact, keys", [("approx_usage_monthly", "usage_monthly", 2), ("approx_total_users", "usage_weekly_total", 1)])
def test_estimates_are_close(spark, sf001, estimate, exact, keys):
    found = {tuple(r)[:keys]: tuple(r)[-1] for r in rows_of(getattr(jobs, estimate)(spark, sf001))}
    users = {tuple(r)[:keys]: tuple(r)[-1] for r in rows_of(getattr(jobs, exact)(spark, sf001))}
    assert found.keys() == users.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in users.items())


def test_cleanup_comes_before_the_ingest(spark, odd):
    summary = jobs.ingest_with_cleanup(spark, odd).first()
    plain = jobs.ingest_log_tree(spark, odd).first()
    assert summary.packages_deleted_existing == jobs.cleanup_packages(spark, odd).count() > 0
    assert plain.packages_deleted_existing == 0 and summary.rows_parsed == plain.rows_parsed
