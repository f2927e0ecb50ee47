"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import skew_join
from cardlake.plans import normalise
from cardlake.plans.holdings import CURRENT_HOLDINGS
from cardlake.queries import collections, feed, upkeep
from cardlake.queries.dataset import Dataset
from cardlake.tables import HOLDINGS
from tests.builders import make_df
from tests.compare import rows, track_shuffled_rows


@pytest.fixture
def plan(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "flatten",
    [
        normalise.project_cards,
        normalise.flatten_faces,
        normalise.flatten_links,
        normalise.type_tokens,
    ],
)
def test_flattening_does_not_shuffle(spark, tiny_dir, plan, flatten):
    assert "Exchange" not in plan(flatten(Dataset(spark, tiny_dir).feed))


@pytest.mark.parametrize(
    "query", [feed.project_cards, collections.top_cards_per_set, upkeep.stale_sets]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, plan, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan(query(spark, tiny_dir)).splitlines()
    )


def test_scan_prunes_columns_and_pushes_down_filters(spark, tiny_dir, plan):
    plan_text = plan(collections.collection_value(spark, tiny_dir))
    assert (
        "ReadSchema: struct<feed_pos:bigint,id:string,prices:struct<usd:string>>"
        in plan_text
    )
    assert "GreaterThan(quantity,0)" in plan_text


def test_skew_join_splits_skewed_partition_when_joining_an_aggregate(
    spark, plan, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key", "id"
    )
    joined = skew_join(
        facts, facts.groupBy("key").agg(*named_exprs(n="count(*)")), "key"
    )
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan(joined)


def test_small_incremental_update_does_not_shuffle_existing_holdings(spark, store):
    store.append(
        HOLDINGS,
        spark.range(50_000).selectExpr(
            "id % 3 AS user_id", "id AS card_id", "1L AS quantity"
        ),
    )
    store.write(
        *CURRENT_HOLDINGS.upsert(store, make_df(HOLDINGS, [(0, 3, 4), (7, 7, 1)]))
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        assert rows(CURRENT_HOLDINGS.read(store), "count(*)", "sum(quantity)") == [
            (50_001, 50_005)
        ]
        store.write(*CURRENT_HOLDINGS.settle(store, make_df(HOLDINGS, [(0, 3, -2)])))
    assert sum(shuffle_counts) < 50
    assert rows(store.read(HOLDINGS).filter("quantity <> 1")) == [(0, 3, 3)]
