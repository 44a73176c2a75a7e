"""Test scoped Spark config overrides, including overlapping scopes from concurrent jobs."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from prodrome.session import setting

CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_override_persists_until_last_overlapping_job_exits(spark):
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(setting(spark, CONF_KEY, 8))
        second_job.enter_context(setting(spark, CONF_KEY, 8))
        first_job.close()
        assert spark.conf.get(CONF_KEY) == "8"
    assert spark.conf.get(CONF_KEY, None) is None


def test_nested_override_restores_outer_value_on_exception(spark):
    with setting(spark, CONF_KEY, 2):
        with pytest.raises(TimeoutError), setting(spark, CONF_KEY, 3):
            assert spark.conf.get(CONF_KEY) == "3"
            raise TimeoutError
        assert spark.conf.get(CONF_KEY) == "2"
    assert spark.conf.get(CONF_KEY, None) is None
