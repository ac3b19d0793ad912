"""Check that every query with a reference SQL statement of the same name returns exactly the same result.

Each query runs on typical and edge-case data, and batch queries also run on empty tables. Edge-case streams
arrive in three batches, with a restart from the checkpoint before each. Typical streams arrive in one batch.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from corkboard.audience import sql as audience_sql
from corkboard.catalog import all_queries
from corkboard.feed import sql as feed_sql
from corkboard.jobs import sql as jobs_sql
from corkboard.plans import sql as plans_sql
from corkboard.streaming import sql as streaming_sql
from tests.support import assert_matches_sql


def collect_sql_statements(*modules):
    constants = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in all_queries()
        if name.upper() in constants
    }


BATCH_STATEMENTS = collect_sql_statements(plans_sql, jobs_sql, audience_sql, feed_sql)
STATEMENTS = collect_sql_statements(streaming_sql) | BATCH_STATEMENTS
CASES = [(name, data) for data in ("odd", "typical") for name in STATEMENTS] + [
    (name, "empty") for name in BATCH_STATEMENTS
]


def compare(spark, name, data_dir, in_parts):
    query = all_queries()[name]
    options = (
        {"deliveries": 3 if in_parts else 1}
        if "deliveries" in inspect.signature(query).parameters
        else {}
    )
    assert_matches_sql(
        query(spark.newSession(), data_dir, **options), data_dir, STATEMENTS[name]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, data): pool.submit(
            compare, spark, name, request.getfixturevalue(f"{data}_dir"), data == "odd"
        )
        for name, data in CASES
        if {"name": name, "data": data} in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
