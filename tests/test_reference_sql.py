"""Every job with reference SQL returns the rows the SQL returns."""

import pytest

from mkopo.plans import jobs
from mkopo.plans.reference_sql import reference_queries
from mkopo.streaming import streams
from tests.compare import assert_same_rows

QUERIES = reference_queries()

# Jobs too slow to repeat on every data folder run on the smallest one only.
HEAVY = {
    "assemble_features",
    "fraud_feature_table",
    "proxy_feature_table",
    "score_feature_table",
    "balanced_class_weights",
    "preprocess",
    "standard_scale",
}


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small_tables(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir), small_dir, QUERIES[name])


@pytest.mark.parametrize("name", sorted(set(QUERIES) - HEAVY))
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, QUERIES[name])
