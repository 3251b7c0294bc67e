"""Every job that plain SQL can state is compared with its DuckDB statement."""

import os

import pytest

from cinerank.plans import catalog_jobs
from cinerank.plans.reference_sql import STATEMENTS
from sqlcompare import compare


@pytest.mark.parametrize("m", [25, 1000])
def test_popularity_chart_thresholds(spark, data_dir, m):
    from cinerank.plans.reference_sql import _popular
    root = os.path.join(data_dir, "sf0.01")
    sql = f"WITH {_popular(m)} SELECT * FROM popular"
    assert compare(catalog_jobs.popular_items(spark, root, m=m), root, sql) == []


def test_large_sample_cut_on_the_biggest_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    assert compare(catalog_jobs.sample_ratings(spark, root), root, STATEMENTS["sample_ratings"]) == []
