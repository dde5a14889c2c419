"""Test the DataFrame operators against brute-force results on skewed data, where one key has a third of the rows."""

import random
from collections import Counter
from itertools import accumulate, combinations
from math import prod

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows, measured_work, collect_rows
from tillscope.operators import timeline
from tillscope.operators.frequent import frequent_values
from tillscope.operators.itemsets import frequent_itemsets
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.ranking import label_order, mode_by
from tillscope.operators.totals import running_totals, share_of_total
from tillscope.sources.scratch import Scratch

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 10 + [f"k{i}" for i in range(20)]
    return sorted(
        {
            (rng.choice(keys), rng.randrange(-150, 150), rng.randrange(4))
            for _ in range(500)
        }
    )


@pytest.fixture
def event_table(spark, events):
    return spark.createDataFrame(events, "key string, second bigint, value bigint")


def test_sessionize(events, event_table):
    expected = []
    for key, second, value in events:
        if expected and expected[-1][0] == key and second - expected[-1][2] <= 5:
            expected[-1][2:] = second, expected[-1][3] + value
        else:
            expected.append([key, second, second, value])
    assert_rows(
        timeline.sessionize(event_table, ["key"], 5, {"total": col("value")}), expected
    )


def test_previous_values_carry_across_empty_time_frames(events, event_table):
    lagged_events = [(None, None, None), *events]
    expected = [
        (*event, prev[2] if prev[0] == event[0] else None)
        for event, prev in zip(events, lagged_events)
    ]
    assert_rows(
        timeline.with_previous(
            timeline.assign_time_frames(event_table, 7), ["key"], "value"
        ).drop("frame"),
        expected,
    )


def test_trailing_sums(events, event_table):
    per_second_df = event_table.groupBy("key", "second").agg(
        F.sum("value").alias("value")
    )
    expected = {
        (key, ts, sum(v for k, s, v in events if k == key and 1 <= ts - s <= 9))
        for key, ts, _ in events
    }
    assert_rows(
        timeline.trailing_sums(per_second_df, ["key"], 9, ["value"]).select(
            "key", "second", "trailing_value"
        ),
        expected,
    )


@pytest.mark.parametrize("frame", [6, 25])
def test_trailing_distinct_count(events, event_table, frame):
    expected = {
        (key, ts, len({v for k, s, v in events if k == key and 0 <= ts - s <= 6}))
        for key, ts, _ in events
    }
    assert_rows(
        timeline.trailing_distinct_count(
            timeline.assign_time_frames(event_table, frame, 6), ["key"], 6, "value"
        ),
        expected,
    )


def test_running_totals_carry_across_range_partitions(events, event_table):
    sums = list(accumulate(value for *_, value in events))
    result = running_totals(
        event_table, [col(name) for name in event_table.columns], ["value"]
    )
    assert_rows(
        result,
        [(*event, running_sum, sums[-1]) for event, running_sum in zip(events, sums)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id > 1100 THEN id END AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS double")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], find_hot_keys(skewed_df, ["key"]), how
    )
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    counts = Counter(
        part_id
        for key, part_id in collect_rows(joined_df.select("key", spark_partition_id()))
        if key == 0
    )
    assert max(counts.values()) < 250


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    value_expr = "if(id < 500, 'first', if(id >= 99500, 'last', if(id % 256 = 0, 'rare', string(id))))"
    df = spark.range(100_000, numPartitions=3).selectExpr(f"{value_expr} AS text")
    result = collect_rows(
        frequent_values(df, {"text": col("text")}, share=0.005, error=0.001)
    )
    assert {text for _, text, _, _ in result} == {"first", "last"}
    assert all(
        500 <= estimate <= 600 and total == 100_000 for _, _, estimate, total in result
    )


def test_mode_can_be_null_but_prefers_non_null_on_ties(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (1, "a"), (2, None), (2, "b"), (2, "a")],
        "key int, value string",
    )
    assert_rows(mode_by(df, ["key"], "value"), [(1, None, 2), (2, "a", 1)])


def test_unlisted_labels_sort_last(spark):
    df = spark.createDataFrame([("other",), ("low",), ("high",)], "label string")
    assert collect_rows(df.orderBy(label_order("label", ["low", "high"]))) == [
        ("low",),
        ("high",),
        ("other",),
    ]


def test_share_of_total_is_null_when_total_is_zero(spark):
    df = spark.createDataFrame([(2,), (-2,)], "units int")
    assert collect_rows(df.select(share_of_total(df, "units"))) == [(None,), (None,)]


def itemsets_by_brute_force(baskets, min_count):
    def count(items):
        return sum(basket.issuperset(items) for basket in baskets)

    itemsets, level = [], [
        (item,) for item in sorted(set().union(*baskets)) if count([item]) >= min_count
    ]
    while level:
        level = [
            (*a, b[-1])
            for a, b in combinations(level, 2)
            if a[:-1] == b[:-1] and count((*a, b[-1])) >= min_count
        ]
        itemsets += level
    support = {items: count(items) / len(baskets) for items in itemsets}
    expected_support = {
        items: prod(count([item]) / len(baskets) for item in items)
        for items in itemsets
    }
    return [
        (
            list(items),
            count(items),
            support[items],
            support[items] / expected_support[items],
        )
        for items in itemsets
    ]


@pytest.mark.parametrize(
    "wide_baskets, one_in, needed", [(0, 5000, 2), (1, 5000, 2), (2, 30, 4), (5, 40, 3)]
)
def test_frequent_itemsets_with_wide_baskets(spark, wide_baskets, one_in, needed):
    rng = random.Random(2)
    common_items = [f"item {i}" for i in range(25)]
    baskets = [set(rng.choices(common_items, k=rng.randint(1, 5))) for _ in range(100)]
    baskets += [
        {*rng.sample(common_items, 9), *(f"rare {i} {n}" for n in range(3000))}
        for i in range(wide_baskets)
    ]
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    basket_items_df = spark.createDataFrame(
        rows + rows[:50], "basket string, item string"
    )
    with Scratch(spark) as scratch:
        assert_rows(
            frequent_itemsets(basket_items_df, scratch, one_in),
            itemsets_by_brute_force(baskets, needed),
        )


def test_frequent_itemsets_with_many_wide_baskets_of_frequent_items(spark):
    rng = random.Random(5)
    baskets = [set(rng.sample(range(400), 35)) for _ in range(70)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    with Scratch(spark) as scratch:
        result = frequent_itemsets(
            spark.createDataFrame(rows, "basket int, item int"),
            scratch,
            5000,
            least_baskets=4,
        )
        assert_rows(result, itemsets_by_brute_force(baskets, 4))


def test_disjoint_wide_baskets_generate_only_candidate_pairs(spark):
    rows = [
        (basket, item) for item in range(400) for basket in (item, -1 - item // 200)
    ]
    with Scratch(spark) as scratch, measured_work(spark) as metrics:
        assert frequent_itemsets(
            spark.createDataFrame(rows, "basket int, item int"), scratch, 5000
        ).isEmpty()
    assert metrics["shuffled"] < 1.2 * 200 * 199
