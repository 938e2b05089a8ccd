"""Tests for event-time jobs whose input fits in one task and is processed without a shuffle."""

from __future__ import annotations

import pytest

from emberline.plans.slicing import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from tests.catalogue import QUERIES, checked_ahead
from tests.comparing import assert_tables_equal, run_sql
from tests.samples import setting
from tests.test_streaming_jobs import EVENT_TIME_JOBS


@pytest.fixture(scope="module")
def as_one_small_batch(request, spark, given_tables):
    def check(name):
        query, sql = QUERIES[name]
        assert_tables_equal(query(spark, given_tables), run_sql(sql, given_tables))

    with (
        setting(spark, TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)),
        checked_ahead(request, check) as checks,
    ):
        yield checks


@pytest.mark.parametrize("name", EVENT_TIME_JOBS)
def test_small_first_batch_matches_reference_sql(as_one_small_batch, name):
    as_one_small_batch[name].result()
