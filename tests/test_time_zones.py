"""Load days, lateness and batch cut-offs do not depend on the session time zone."""

import pytest

from tidemark import jobs
from tidemark.operators import reference_sql

from conftest import data_dir
from helpers import assert_matches_sql, duck


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["quarantine_summary", "late_arrivals", "incremental_changes", "reconcile_row_counts"])
def test_results_are_the_same_in_another_time_zone(pacific, name):
    folder = data_dir("sf0.001")
    assert_matches_sql(getattr(jobs, name)(pacific, folder), duck(folder), reference_sql.statement(name))
