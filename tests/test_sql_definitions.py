"""Check that every job with a reference SQL query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfcast.cli import JOBS
from shelfcast.statements import PACKAGE_FOLDER, load_sql_query
from tests.compare import assert_matches_sql

SQL_QUERY_NAMES = {file.stem for file in PACKAGE_FOLDER.rglob("*.sql")}
JOBS_WITH_SQL = {job.__name__: job for job in JOBS if job.__name__ in SQL_QUERY_NAMES}

# Jobs that join a growing lookup table on a potentially skewed key.
JOBS_WITH_LARGE_LOOKUPS = [
    "enriched_sales",
    "mean_cascade_forecast",
    "horizon_cold_start",
    "lagged_demand_features",
    "repeated_client_ids",
    "sales_csv_load",
    "sales_feed_merge",
]


@pytest.fixture(scope="class")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since jobs on tiny tables mostly wait."""

    def compare_job_to_sql(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS_WITH_SQL[job_name](spark, data_dir), data_dir, load_sql_query(job_name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_job_to_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    @pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
    def test_matches_reference_sql(self, comparisons, tables, name):
        comparisons[name, tables].result()


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_LOOKUPS)
@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_sql_without_broadcast_joins(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, awkward_dir), awkward_dir, load_sql_query(name)
    )
