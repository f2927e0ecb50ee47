"""Compare the result of every exact query with its equivalent DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardlake.operators import ordering
from tests.compare import assert_matches_sql
from tests.sql_twins import SQL_EQUIVALENTS

# The edge-case dataset exercises the large-data code paths: multiple partitions, sliced ordering and no broadcast joins.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {"spark.sql.session.timeZone": "America/St_Johns"},
    "awkward_dir": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def runs(request, spark):
    """Yield the data directory and a future for each selected query. Queries run concurrently to keep all cores busy."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SPARK_CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    patch = pytest.MonkeyPatch()
    pool = ThreadPoolExecutor(4)
    if request.param == "awkward_dir":
        patch.setattr(ordering, "MAX_UNSLICED_ROWS", 3)
    futures = {
        q: pool.submit(lambda query: query(session, data_dir).toArrow(), q)
        for q in SQL_EQUIVALENTS
        if q in selected_queries
    }
    yield data_dir, futures
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(runs, query):
    data_dir, futures = runs
    assert_matches_sql(futures[query].result(), SQL_EQUIVALENTS[query], data_dir)
