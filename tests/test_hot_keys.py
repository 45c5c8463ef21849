"""The operators that stand between a hot key and a single task."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit

from reelwright.operators.graphs import find_terminal_nodes, connected_components
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.ordering import (
    row_number_by_ranges,
    row_number_in_groups,
    running_agg_in_groups,
)
from reelwright.operators.skew import (
    MAX_BROADCAST_BYTES_SETTING,
    skew_join,
    materialize_with_size,
    filter_new_rows,
)
from reelwright.session import create_small_df
from tests.comparison import values
from tests.plans import count_shuffled_rows


@pytest.fixture
def groups() -> list[list[dict]]:
    """One large group, a null one and two tiny ones, each in the order of ``id``."""
    chance = random.Random(1)
    keys = ["hot"] * 60 + [None] * 20 + ["pair"] * 2 + ["single"]
    rows = [
        {"key": key, "id": index, "value": chance.choice([None, *range(50)])}
        for index, key in enumerate(keys)
    ]
    return [list(group) for _, group in groupby(rows, lambda row: row["key"])]


@pytest.fixture
def rows(spark, groups):
    flat = [row for group in groups for row in group]
    return create_small_df(
        spark,
        random.Random(2).sample(flat, len(flat)),
        "key STRING, id INT, value BIGINT",
    )


def test_numbering_in_two_orders(rows, groups, any_group_size):
    numbered = row_number_in_groups(
        rows, ["key"], {"up": ["id"], "down": [desc("id")]}, total="size"
    )
    expected = [
        (row["id"], place, len(group) + 1 - place, len(group))
        for group in groups
        for place, row in enumerate(group, 1)
    ]
    assert values(numbered, "id", "up", "down", "size") == expected


def test_numbering_all_rows(rows, any_group_size):
    assert values(row_number_by_ranges(rows, [], [desc("id")]), "id", "place") == [
        (n, 83 - n) for n in range(83)
    ]


@pytest.mark.parametrize("combine", [sum, max, min])
def test_running_aggregates_skip_nulls(rows, groups, any_group_size, combine):
    def step(*pair):
        known = [value for value in pair if value is not None]
        return combine(known) if known else None

    expected = [
        total
        for group in groups
        for total in accumulate((row["value"] for row in group), step)
    ]
    running = running_agg_in_groups(
        rows, ["key"], ["id"], combine.__name__, "value", "so_far"
    )
    assert values(running, "id", "so_far") == list(enumerate(expected))


def test_top_rows_are_cut_down_before_the_shuffle(rows, capsys):
    get_top_n_rows(rows, ["key"], ["id"], 3).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle


def test_a_join_to_a_summary_splits_the_hot_key(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined = skew_join(facts, facts.groupBy("key").count(), "key").agg(
        F.max("noise"), F.max("count")
    )
    assert joined.collect()[0][1] == 20_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_a_side_is_broadcast_only_while_its_bytes_are_few(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1b",
            MAX_BROADCAST_BYTES_SETTING: "10000",
        }
    )
    for width, strategy in [(1, "BroadcastHashJoin"), (5000, "SortMergeJoin")]:
        side = materialize_with_size(
            spark.range(10).withColumn("texts", array(lit("x" * width)))
        )
        spark.range(100).join(side.join_side, "id").explain()
        assert strategy in capsys.readouterr().out
    assert materialize_with_size(spark.range(10).filter("id < 0")).is_empty


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    chain = random.Random(3).sample(range(100, 200), 100)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *[(50, leaf) for leaf in range(10, 50)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    edges = create_small_df(
        spark,
        [{"node": a, "neighbour": b} for a, b in pairs],
        "node INT, neighbour INT",
    )
    expected = [
        (2, 1),
        *[(node, 10) for node in range(11, 51)],
        *[(node, 100) for node in range(101, 200)],
    ]
    assert values(connected_components(edges), "node", "root") == expected


def test_chains_are_followed_to_their_ends(spark):
    links = spark.range(40).selectExpr(
        "id AS node", "if(id < 38, id + 2, NULL) AS successor"
    )
    assert values(find_terminal_nodes(links), "node", "last") == [
        (node, 38 + node % 2) for node in range(40)
    ]


def test_no_pass_over_a_graph_broadcasts_its_nodes(spark, written_plans):
    roots = connected_components(
        spark.range(4).selectExpr("id AS node", "id + 1 AS neighbour")
    )
    assert values(roots, "node", "root") == [(node, 0) for node in range(1, 5)]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


@pytest.mark.parametrize("known", [0, 3])
def test_a_large_batch_loses_its_known_keys_without_a_shuffle(spark, settings, known):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1b",
            MAX_BROADCAST_BYTES_SETTING: "1000",
        }
    )
    fresh = filter_new_rows(spark.range(1000 - known, 1100), spark.range(1000), "id")
    assert values(fresh, "id") == list(range(1000, 1100))
    assert count_shuffled_rows(fresh) == 0
