"""Test that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from tests.support import query_duckdb, assert_rows, make_raw_df, collect_rows
from tillscope.payments.customers import mask_collisions
from tillscope.queries import QUERIES
from tillscope.shoppers import audience
from tillscope.sources.exports import ACTIONS, PAYMENTS
from tillscope.sources.typed import typed_actions, typed_payments
from tillscope.specification import get_sql_statement


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_near(estimate, exact, base=None):
    assert abs(estimate - exact) <= max(2, 0.05 * (exact if base is None else base))


def assert_quantile(estimate, values, q):
    min_rank = max(math.floor((q - 0.001) * len(values)), 1)
    max_rank = math.ceil((q + 0.001) * len(values))
    assert estimate in sorted(values)[min_rank - 1 : max_rank]


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None:
            groups[tuple(key)].append(value)
    return groups


def test_active_users(spark, data_dir):
    actions = query_duckdb(
        data_dir, "SELECT event_day, user_id, is_purchase FROM typed_actions"
    )
    actions = [action for action in actions if None not in action]
    estimates = collect_rows(QUERIES["approx_active_users"](spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == Counter(
        day for day, *_ in actions
    )
    for day, _, users, buyers, week_users in estimates:
        assert_near(users, len({user for d, user, _ in actions if d == day}))
        assert_near(
            buyers,
            len({user for d, user, is_purchase in actions if d == day and is_purchase}),
        )
        assert_near(
            week_users, len({user for d, user, _ in actions if 0 <= (day - d).days < 7})
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    actions_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS user_id",
        "if(id < 300000, DATE '2019-11-11', DATE '2019-11-12') AS event_day",
        "if(id < 300000, 'acme', 'bolt') AS brand",
        "id % 4 = 0 AS is_purchase",
    )
    sketches_df = audience.daily_user_sketches(actions_df)
    assert all(
        len(row.users) < 2**audience.SKETCH_BITS + 100 for row in sketches_df.collect()
    )
    users, buyers = audience.active_users_between(
        sketches_df, date(2019, 11, 1), date(2019, 11, 30)
    ).first()
    assert_near(users, 400_000)
    assert_near(buyers, 100_000)
    overlap = audience.brand_audience_overlap(actions_df).first()
    assert_near(overlap.either_users, 400_000)
    assert_near(overlap.both_users, 200_000)


def test_audience_overlap(spark, data_dir):
    actions = query_duckdb(
        data_dir,
        "SELECT brand, user_id, is_purchase FROM typed_actions WHERE brand IS NOT NULL",
    )
    purchase_counts = Counter(brand for brand, _, is_purchase in actions if is_purchase)
    top_brands = sorted(
        purchase_counts, key=lambda brand: (-purchase_counts[brand], brand)
    )[:20]
    users = {
        brand: set(ids)
        for (brand,), ids in group_by_key(action[:2] for action in actions).items()
    }
    estimates = collect_rows(QUERIES["approx_brand_audience_overlap"](spark, data_dir))
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(top_brands), 2)
    )
    for a, b, union_size, intersection_size in estimates:
        assert_near(union_size, len(users[a] | users[b]))
        assert_near(
            intersection_size, len(users[a] & users[b]), base=len(users[a] | users[b])
        )


def test_audience_overlap_includes_brand_with_only_null_user_ids(spark):
    actions_df = make_raw_df(
        spark,
        ACTIONS,
        "event_type brand user_id",
        ("purchase", "a", None),
        ("purchase", "b", "u1"),
    )
    assert_rows(
        audience.brand_audience_overlap(typed_actions(actions_df)), [("a", "b", 1, 0)]
    )


def test_heavy_hitters(spark, data_dir):
    actual = collect_rows(QUERIES["approx_heavy_hitters"](spark, data_dir))
    for column in ("user_id", "product_id", "brand"):
        exact = Counter(
            value
            for (value,) in query_duckdb(
                data_dir, f"SELECT {column} FROM typed_actions"
            )
            if value
        )
        total = exact.total()
        estimates = {
            value: estimate
            for name, value, estimate, row_count in actual
            if name == column and row_count == total
        }
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                exact[value] >= 0.004 * total
                and abs(estimate - exact[value]) <= 0.001 * total
            )


def test_amount_quantiles(spark, data_dir):
    amounts = group_by_key(
        query_duckdb(
            data_dir,
            "SELECT product_category, is_fraud, transaction_amount FROM typed_payments",
        )
    )
    estimates = collect_rows(QUERIES["approx_amount_quantiles"](spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in amounts.items()
    }
    for row in estimates:
        for estimate, q in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, amounts[row[:2]], q)


def test_median_prices(spark, data_dir):
    prices = group_by_key(
        query_duckdb(
            data_dir,
            "SELECT brandname, unit_price FROM typed_order_lines WHERE unit_price <> 0",
        )
    )
    estimates = collect_rows(QUERIES["brand_median_price"](spark, data_dir))
    assert {(brand,): count for brand, count, _ in estimates} == {
        key: len(values) for key, values in prices.items()
    }
    for brand, _, median in estimates:
        assert_quantile(median, prices[(brand,)], 0.5)


def test_median_amounts(spark, data_dir):
    amounts = group_by_key(
        query_duckdb(
            data_dir, "SELECT payment_method, transaction_amount FROM typed_payments"
        )
    )
    medians = dict(collect_rows(QUERIES["median_amount_by_method"](spark, data_dir)))
    for (method,), values in amounts.items():
        assert_quantile(medians[method], values, 0.5)


def test_frequent_brand_sets(spark, data_dir):
    purchases = query_duckdb(
        data_dir,
        "SELECT DISTINCT user_session, brand FROM typed_actions WHERE is_purchase AND user_session IS NOT NULL",
    )
    baskets = [sorted(basket) for basket in group_by_key(purchases).values()]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(len(basket))
        for itemset in combinations(basket, size + 1)
    )
    support = {brands: count / len(baskets) for brands, count in counts.items()}
    expected = [
        (
            list(brands),
            len(brands),
            count,
            support[brands],
            support[brands] / math.prod(support[(b,)] for b in brands),
        )
        for brands, count in counts.items()
        if len(brands) > 1 and count >= max(2, math.ceil(len(baskets) / 5000))
    ]
    assert_rows(QUERIES["frequent_brand_sets"](spark, data_dir), expected)


def test_mask_collisions_require_distinct_ids(spark):
    # The MD5 hashes of "1" and "2" both start with "c"; the hash of "3" does not.
    payments_df = make_raw_df(
        spark,
        PAYMENTS,
        "transaction_id customer_id",
        ("1", "1"),
        ("2", "1"),
        ("2", "3"),
        (None, ""),
    )
    assert_rows(
        mask_collisions(typed_payments(payments_df), length=1),
        [("transaction_id", "c", 2, 3)],
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_sql_statement(query)]
)
def test_empty_input_returns_empty_result(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []
