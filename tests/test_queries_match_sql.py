"""Tests that each query with reference SQL returns the same results as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from claimbook.catalog import discover_queries
from tests.compare import assert_matches_sql


def get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def test_queries_match_reference_sql(spark, data_dir, subtests):
    """Run the comparisons concurrently, since Spark planning dominates the runtime of small queries."""

    def check_query(query):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(check_query, query)
            for name, query in discover_queries().items()
            if get_reference_sql(query)
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def test_every_sql_constant_has_matching_query():
    modules = {inspect.getmodule(query) for query in discover_queries().values()}
    sql_names = {
        name.removesuffix("_SQL").lower()
        for module in modules
        for name in vars(module)
        if name.endswith("_SQL")
    }
    assert sql_names and sql_names <= set(discover_queries())
