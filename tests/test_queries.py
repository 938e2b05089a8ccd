"""Compare each built-in query with its reference SQL on provided, edge-case and empty tables."""

from __future__ import annotations

import pytest

from emberline.plans.joins import BROADCAST_BYTES_SETTING
from tests.catalogue import QUERIES, checked_ahead
from tests.comparing import assert_tables_equal, run_sql
from tests.samples import feeds_with_extreme_timestamps, setting, write_feed


def comparison(spark, data_dir):
    def check(name):
        query, sql = QUERIES[name]
        assert_tables_equal(query(spark, data_dir), run_sql(sql, data_dir))

    return check


class TestOnGivenTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def on_given_tables(request, spark, given_tables):
        with checked_ahead(request, comparison(spark, given_tables)) as checks:
            yield checks

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql(self, on_given_tables, name):
        on_given_tables[name].result()


class TestOnEdgeCasesWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def on_odd_rows(request, spark, odd_tables):
        with (
            setting(spark, BROADCAST_BYTES_SETTING, "0"),
            checked_ahead(request, comparison(spark, odd_tables)) as checks,
        ):
            yield checks

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql(self, on_odd_rows, name):
        on_odd_rows[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def on_empty_tables(request, spark, empty_tables):
        with checked_ahead(request, comparison(spark, empty_tables)) as checks:
            yield checks

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql(self, on_empty_tables, name):
        on_empty_tables[name].result()


class TestWithExtremeTimestamps:
    """Run queries on timestamps at the 64-bit limits, where the reference SQL would overflow."""

    @pytest.fixture(scope="class")
    @staticmethod
    def with_broken_clocks(request, spark, tmp_path_factory):
        data_dir = str(tmp_path_factory.mktemp("clocks"))
        for feed, rows in feeds_with_extreme_timestamps().items():
            write_feed(feed, rows, feed.path_in(data_dir))

        def check(name):
            assert len(QUERIES[name][0](spark, data_dir).toArrow()) > 0

        with checked_ahead(request, check) as checks:
            yield checks

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_rows(self, with_broken_clocks, name):
        with_broken_clocks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_reference_sql_returns_rows_on_edge_case_tables(odd_tables, name):
    assert len(run_sql(QUERIES[name][1], odd_tables)) > 0
