"""Compare every exact query with its DuckDB reference SQL on the sample fleet and a generated edge-case fleet."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.build import write_tables
from tests.compare import assert_matches_sql
from tests.expected import EXPECTED_SQL
from tests.random_fleet import generate_fleet


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dir = str(data_root / "sf0.01")
    if request.param == "awkward":
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_fleet(seed=1)
        ).root

    def compare(query):
        assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
