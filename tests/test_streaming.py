"""Test each streaming job with late-arriving data after a restart that replays its last, uncommitted micro-batch."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows, make_raw_df
from tillscope.sources.exports import ACTIONS, CITIES, ORDER_LINES, PAYMENTS
from tillscope.sources.typed import typed_cities
from tillscope.streaming import events, totals
from tillscope.streaming.live import StreamingJobStore, read_export_stream


@pytest.fixture
def stream(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "2")

    def run_with_restart(start_query, export, columns, early, late):
        input_dir = f"{tmp_path}/inbox"
        store = StreamingJobStore(spark, f"{tmp_path}/live")
        make_raw_df(spark, export, columns, *early).coalesce(1).write.parquet(input_dir)
        start_query(
            read_export_stream(spark, input_dir, export), store
        ).awaitTermination()
        # Delete the checkpoint's commit log so the next run replays a batch whose output is already written.
        for commit_file in (tmp_path / "live" / "progress" / "commits").iterdir():
            commit_file.unlink()
        make_raw_df(spark, export, columns, *late).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        resumed_query = start_query(read_export_stream(spark, input_dir, export), store)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]
        (run_with_restart.last_state,) = resumed_query.lastProgress.stateOperators
        assert "rocksdbGetCount" in run_with_restart.last_state.customMetrics
        return store

    return run_with_restart


def test_hourly_revenue(stream):
    early = [
        ("2024-03-10 02:59:59", "purchase", "1.004"),
        ("2024-03-20", "purchase", "n/a"),
        ("junk", "purchase", "1"),
    ]
    late = [
        ("2024-03-10 02:00:00", "repurchase", "1.004"),
        ("2024-03-10 02:00:00", "view", "9"),
    ]
    store = stream(
        totals.track_hourly_revenue, ACTIONS, "event_time event_type price", early, late
    )
    assert_rows(
        store.read(),
        [(datetime(2024, 3, 10, 2), 2, 2.01), (datetime(2024, 3, 20), 1, None)],
    )


def test_brand_enters_top_k_with_cumulative_count(stream):
    early, late = (
        [("2019-11-12", "purchase", brand) for brand in brands]
        for brands in ("aaaabbbcc", "cc")
    )
    store = stream(
        lambda df, store: totals.track_top_brands(df, store, k=2),
        ACTIONS,
        "event_time event_type brand",
        early,
        late,
    )
    assert_rows(
        store.read(), [(date(2019, 11, 12), 1, "a", 4), (date(2019, 11, 12), 2, "c", 4)]
    )


def test_recency_includes_actions_received_before_first_purchase(stream):
    early = [
        ("u1", "2019-11-30", "view", "9"),
        ("u2", "2019-11-21", "purchase", "5"),
        ("u3", "2019-11-21", "view", "5"),
    ]
    late = [
        ("u1", "2019-11-01", "purchase", "20"),
        ("u2", "2019-11-11", "purchase", "-1"),
    ]
    store = stream(
        totals.track_rfm_scores,
        ACTIONS,
        "user_id event_time event_type price",
        early,
        late,
    )
    assert_rows(store.read(), [("u1", 1, 1, 20.0, 120.0), ("u2", 10, 2, 4.0, 96.0)])


def test_each_payment_falls_in_four_sliding_windows(stream):
    early = [("2024-03-10 06:00:00", "1")]
    late = [("2024-03-10 05:59:59", "true"), ("pending", "1")]
    store = stream(
        totals.track_fraud_rate, PAYMENTS, "transaction_date is_fraudulent", early, late
    )
    shared_windows = [
        (start, None, 2, 1, 0.5)
        for start in (
            datetime(2024, 3, 9, 12),
            datetime(2024, 3, 9, 18),
            datetime(2024, 3, 10),
        )
    ]
    assert_rows(
        store.read(),
        [
            (datetime(2024, 3, 9, 6), None, 1, 0, 0.0),
            *shared_windows,
            (datetime(2024, 3, 10, 6), None, 1, 1, 1.0),
        ],
    )


def test_province_sales(spark, stream):
    cities = make_raw_df(
        spark,
        CITIES,
        "dim_province_id dim_province_name",
        ("1", None),
        ("1", "山东"),
        ("1", "山东省"),
    )
    early = [("2024-01-01", "1", "2.7", "10"), ("junk", "01", None, "1")]
    late = [("2024-01-01 10:00:00", "1", "1", None), (None, None, "x", "1")]
    columns = "sale_ord_tm user_site_province_id sale_qtty after_prefr_unit_price"
    store = stream(
        lambda df, store: totals.track_province_sales(df, store, typed_cities(cities)),
        ORDER_LINES,
        columns,
        early,
        late,
    )
    assert_rows(
        store.read(), [(date(2024, 1, 1), "山东", 2, 3, 20.0), (None, None, 2, 0, 0.0)]
    )


def test_deduplicates_redelivered_events(stream):
    first_load_date = date(2019, 11, 12)
    second_load_date = date(2019, 12, 24)
    rows = [
        ("2019-11-12", "view", "1.0"),
        ("junk", "view", None),
        ("2019-11-12", "remove_from_cart", "1.0"),
    ]
    early = [(*event, first_load_date) for event in rows + rows]
    late = [
        (*event, second_load_date)
        for event in [*rows, ("junk", "view", ""), ("2019-11-12", "view", "1.00")]
    ]
    store = stream(
        events.store_distinct_actions,
        ACTIONS,
        "event_time event_type price load_date",
        early,
        late,
    )
    assert_rows(events.distinct_conversion_counts(store), [("view", 3)])
    assert_rows(
        store.read_log("load_date date"),
        [(first_load_date,)] * 3 + [(second_load_date,)],
    )


def test_carts_and_purchases_match_regardless_of_arrival_order(stream):
    early = [
        ("u", "bought first", "purchase", "2019-11-13 10:00:00"),
        ("u", "bought sooner", "cart", "2019-11-12 23:00:00"),
        ("u", "bought sooner", "purchase", "2019-11-13 01:00:00"),
        ("u", "at once", "cart", "2019-11-12 08:00:00"),
    ]
    late = [
        ("u", "bought first", "cart", "2019-11-12 10:00:00"),
        ("u", "bought first", "cart", "2019-11-12 09:59:59"),
        ("u", "bought first", "cart", "2019-11-13 10:00:01"),
        ("u", "bought sooner", "purchase", "2019-11-13 00:00:00"),
        ("u", "at once", "repurchase", "2019-11-12 08:00:00"),
        ("other", "at once", "cart", "2019-11-12 08:00:00"),
    ]
    store = stream(
        events.track_cart_conversions,
        ACTIONS,
        "user_id product_id event_type event_time",
        early,
        late,
    )
    assert_rows(
        store.read(),
        [
            (
                "u",
                "bought first",
                datetime(2019, 11, 12, 10),
                datetime(2019, 11, 13, 10),
                86_400,
            ),
            (
                "u",
                "bought sooner",
                datetime(2019, 11, 12, 23),
                datetime(2019, 11, 13),
                3600,
            ),
            ("u", "at once", datetime(2019, 11, 12, 8), datetime(2019, 11, 12, 8), 0),
        ],
    )


def test_late_payment_creates_and_updates_alerts_across_midnight(stream):
    early = [
        ("c", f"t{minute}", f"2024-01-02 00:0{minute}:00") for minute in (1, 2, 5, 6)
    ]
    late = [
        ("c", "t0", "2024-01-01 23:55:00"),
        ("c", "t0", "2024-01-01 23:54:00"),
        ("c", None, "2024-01-02 00:03:00"),
    ]
    store = stream(
        events.track_payment_bursts,
        PAYMENTS,
        "customer_id transaction_id transaction_date",
        early,
        late,
    )
    assert_rows(
        store.read(),
        [
            ("c", datetime(2024, 1, 2, 0, minute), count)
            for minute, count in [(2, 3), (5, 4), (6, 4)]
        ],
    )


def test_small_batch_does_not_read_unrelated_state(spark, stream):
    early = [(f"user {i}", "p", "cart", "2019-11-12 08:00:00") for i in range(500)]
    late = [("user 7", "p", "purchase", "2019-11-12 09:00:00")]
    store = stream(
        events.track_cart_conversions,
        ACTIONS,
        "user_id product_id event_type event_time",
        early,
        late,
    )
    assert_rows(store.read().select("user_id", "seconds_to_buy"), [("user 7", 3600)])
    assert (
        stream.last_state.numRowsTotal > 500
        and stream.last_state.customMetrics["rocksdbGetCount"] < 10
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
