"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from liftledger.catalog import BATCH_JOBS
from liftledger.reference_sql import load_reference_sql
from tests.support.ahead import running_ahead
from tests.support.compare import assert_matches_sql
from tests.support.large import LARGE_SCALE_CONF

REFERENCE_SQL = load_reference_sql()


@pytest.fixture(scope="module")
def assert_job_matches(spark, data_dir, messy_dir):
    # The messy dataset is skewed on every key, so run it with the large-scale configuration.
    session = spark.newSession()
    for key, value in (LARGE_SCALE_CONF if data_dir == messy_dir else {}).items():
        session.conf.set(key, value)

    def check_job(name):
        assert_matches_sql(
            BATCH_JOBS[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    with running_ahead(check_job, list(REFERENCE_SQL)) as get_result:
        yield get_result


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(assert_job_matches, name):
    assert_job_matches(name)
