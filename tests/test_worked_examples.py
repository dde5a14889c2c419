"""Test each query on small hand-computed examples: ties, null groups, boundary values and division by zero."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import assert_rows, make_raw_df, collect_rows
from tillscope.queries import QUERIES
from tillscope.sales.views import run_sql
from tillscope.sources.exports import CITIES, EXPORTS, ORDER_LINES

PROVINCES = (
    "dim_province_id dim_province_name",
    ("1", None),
    ("1", "East"),
    ("1", "Other"),
    ("2", "West"),
    ("3", "M"),
)


def november_date(day):
    return date(2019, 11, day)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes each input table as a tuple of column names followed by rows."""

    def run_query(name, **tables):
        for export in EXPORTS:
            columns, *rows = tables.get(export.name, [""])
            records = [
                {"line_no": n, **dict(zip(columns.split(), row, strict=True))}
                for n, row in enumerate(rows, 1)
            ]
            table = pa.Table.from_pylist(records, to_arrow_schema(export.schema))
            pq.write_table(table, tmp_path / f"{export.name}.parquet")
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_revenue_per_buyer_is_null_on_days_without_buyers(run):
    actions = (
        "user_id event_time event_type price",
        ("a", "2019-11-01", "view", "7"),
        ("a", "2019-11-02", "purchase", "7"),
        ("a", "2019-11-02", "purchase", "-1"),
        ("b", "2019-11-02", None, "7"),
        (None, "2019-11-02", "purchase", "7"),
    )
    expected = [
        (november_date(1), 1, 1, 0, 0.0, 0.0, None),
        (november_date(2), 2, 1, 1, 6.0, 3.0, 6.0),
    ]
    assert_rows(run("daily_revenue_per_user", actions=actions), expected)


def test_retention_weeks_start_on_monday(run):
    actions = (
        "user_id event_time event_type price",
        ("a", "2019-11-10", "purchase", "1"),
        ("a", "2019-11-11", "purchase", "2"),
        ("a", "2019-11-11", "purchase", "2"),
        ("b", "2019-11-04", "purchase", "3"),
        ("b", "2019-11-25", "purchase", None),
    )
    expected = [
        (november_date(4), 0, 2, 2, 1.0, 4.0),
        (november_date(4), 1, 1, 2, 0.5, 4.0),
        (november_date(4), 3, 1, 2, 0.5, None),
    ]
    assert_rows(run("weekly_buyer_retention", actions=actions), expected)


def test_week_comparison_always_returns_seven_days(run):
    events = [
        (11, "purchase"),
        (11, None),
        (18, "repurchase"),
        (12, "view"),
        (19, "purchase"),
        (20, "view"),
    ]
    actions = (
        "event_time event_type",
        *((f"2019-11-{day}", event_type) for day, event_type in events),
    )
    expected = [
        (november_date(11), 0.5, 1.0, 2.0),
        (november_date(12), 0.0, 1.0, None),
        (november_date(13), None, 0.0, None),
    ]
    expected += [(november_date(day), None, None, None) for day in (14, 15, 16, 17)]
    assert_rows(run("arpu_week_comparison", actions=actions), expected)


def test_hourly_lift_resets_running_total_each_day(run):
    sales = [
        ("03 09", "500"),
        ("04 09", "7"),
        ("10 09", "7"),
        ("11 09", "5"),
        ("11 10", "1"),
        ("12 10", "3"),
    ]
    actions = (
        "event_time event_type price",
        *((f"2019-11-{ts}:30:00", "purchase", price) for ts, price in sales),
    )
    hourly_rows = collect_rows(run("sale_day_hourly_lift", actions=actions))
    assert len(hourly_rows) == 48
    assert_rows(
        [row for row in hourly_rows if row[1] in (9, 10)],
        [
            (november_date(11), 9, 5.0, 5.0, 2.0, 2.5),
            (november_date(11), 10, 1.0, 6.0, 0.0, None),
            (november_date(12), 9, 0.0, 0.0, 2.0, 0.0),
            (november_date(12), 10, 3.0, 3.0, 0.0, None),
        ],
    )


def test_category_totals_include_subcategories(run):
    actions = (
        "category_code event_type price",
        ("home.kitchen", "purchase", "4"),
        ("home", "view", "9"),
        ("homeware", "cart", "9"),
        (None, "purchase", "1"),
    )
    assert_rows(
        run("category_tree_sales", actions=actions),
        [
            ("home", 1, 1, 0, 1, 4.0),
            ("home.kitchen", 2, 0, 0, 1, 4.0),
            ("homeware", 1, 0, 1, 0, 0.0),
            (None, 1, 0, 0, 1, 1.0),
        ],
    )


def test_latest_action_is_selected_by_timestamp_and_preserves_nulls(run):
    actions = (
        "user_id event_time event_type brand price",
        ("a", "2019-11-9 23:00:00", "view", "acme", "1"),
        ("a", "2019-11-10", "cart", None, "n/a"),
        ("b", "junk", "view", "acme", "1"),
    )
    expected = [("a", datetime(2019, 11, 10), "cart", None, None, None)]
    assert_rows(run("latest_action_per_user", actions=actions), expected)


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(run):
    user_steps = {
        "at once": [("x", "view", 1), ("x", "cart", 1), ("x", "purchase", 1)],
        "cart first": [("x", "cart", 1), ("x", "view", 2), ("x", "purchase", 3)],
        "switches": [("x", "view", 1), ("y", "cart", 2), (None, "purchase", 3)],
        "buys first": [("x", "view", 1), ("x", "purchase", 2), ("x", "cart", 3)],
    }
    rows = [
        (user, brand, event, f"2019-11-0{day}")
        for user, steps in user_steps.items()
        for brand, event, day in steps
    ]
    funnel = run(
        "conversion_funnel", actions=("user_id brand event_type event_time", *rows)
    )
    assert_rows(funnel, [("x", 4, 2, 1, 0.25), (None, 4, 3, 2, 0.5)])


def test_purchase_takes_precedence_over_cart_removal(run):
    actions = (
        "user_session product_id event_type brand price",
        *(
            ("s", "bought", event_type, "a", "1")
            for event_type in ("cart", "remove_from_cart", "purchase")
        ),
        *(
            ("s", "removed", event_type, None, "1")
            for event_type in ("cart", "auto_remove_from_cart")
        ),
        ("s", "left", "cart", "b", "10"),
        ("s", "left", "cart", "a", "9"),
        ("other", "left", "purchase", "a", "99"),
    )
    assert_rows(
        run("brand_cart_abandonment", actions=actions),
        [("a", 2, 1, 0, 1, 10.0), (None, 1, 0, 1, 0, 0.0)],
    )


def test_delivery_lateness_counts_days_with_late_arriving_events(run):
    event_times = ["2019-11-10", "2019-11-07", "2019-11-07", "2019-11-09", "junk"]
    actions = (
        "load_date event_time",
        *((november_date(10), time) for time in event_times),
        (november_date(11), "2019-11-12"),
    )
    expected = [(november_date(10), 5, 1, 3, 2, 3), (november_date(11), 1, 0, 0, 0, 0)]
    assert_rows(run("delivery_lateness", actions=actions), expected)


def test_age_band_percentages_round_the_floating_point_quotient(run):
    payments = ("customer_age", *[("18",)] * 23, *[("19",)] * 5, *[("101",)] * 132)
    assert_rows(
        run("transactions_by_age_band", payments=payments),
        [("0-18", 23, "14.37"), ("19-35", 5, "3.13")],
    )


def test_cube_distinguishes_subtotals_from_null_values(run):
    payments = (
        "product_category payment_method account_age_days is_fraudulent transaction_amount",
        (None, "card", "100", "1", "5"),
        (None, "card", None, "true", "7"),
    )
    expected = []
    for grouping_id, method in [(0, "card"), (2, None), (4, "card"), (6, None)]:
        expected += [
            (grouping_id, None, method, "0-100", 1, 1, 1.0, 5.0),
            (grouping_id, None, method, "301+", 1, 0, 0.0, 0.0),
            (grouping_id + 1, None, method, None, 2, 1, 0.5, 5.0),
        ]
    assert_rows(run("fraud_rate_cube", payments=payments), expected)


def test_fraud_trend_window_spans_seven_calendar_days(run):
    labels = [
        ("2024-01-01", "1"),
        ("2024-01-07", "0"),
        ("2024-01-07", None),
        ("2024-01-08", "0"),
        ("junk", "1"),
    ]
    assert_rows(
        run("daily_fraud_trend", payments=("transaction_date is_fraudulent", *labels)),
        [
            (None, date(2024, 1, 1), 1, 1, 1, 1, 1.0),
            (None, date(2024, 1, 7), 2, 0, 3, 1, 1 / 3),
            (None, date(2024, 1, 8), 1, 0, 3, 0, 0.0),
        ],
    )


def test_amount_thresholds_are_numeric_and_inclusive(run):
    columns = "transaction_amount is_fraudulent"
    payments = (
        columns,
        ("500", "1"),
        ("500.00", "0"),
        ("90", "1"),
        ("1000", "0"),
        ("7", "-1"),
        ("n/a", "1"),
    )
    expected = [
        (1000.0, 1, 0, 0.0, 0.0),
        (500.0, 3, 1, 1 / 3, 0.5),
        (90.0, 4, 2, 0.5, 1.0),
    ]
    assert_rows(run("fraud_amount_threshold_curve", payments=payments), expected)
    assert_rows(
        run("fraud_amount_threshold_curve", payments=(columns, ("5", "0"))),
        [(5.0, 1, 0, 0.0, None)],
    )


def test_restated_payment_can_move_to_another_group(run):
    columns = "transaction_id transaction_date account_age_days is_fraudulent"
    payments = (
        columns,
        ("t", "2024-01-05", "5", "1"),
        ("t", "2024-01-05", "5", "0"),
        (None, "2024-01-05", "5", "1"),
    )
    updates = (columns, ("t", "2024-02-29", "300", "1"), ("new", "junk", None, "0"))
    assert_rows(
        run("fraud_rate_restatement", payments=payments, payment_updates=updates),
        [
            (date(2024, 1, 1), "0-100", 1, 0, 0.0, 0, 0, None),
            (date(2024, 2, 1), "101-300", 0, 0, None, 1, 1, 1.0),
            (None, "301+", 0, 0, None, 1, 0, 0.0),
        ],
    )


def test_null_payment_method_can_be_most_frequent_but_ranks_last_in_ties(run):
    payments = (
        "customer_id payment_method transaction_amount transaction_date is_fraudulent",
        ("a", None, "1.0004", "2024-01-03", "1"),
        ("b", None, None, "junk", "0"),
        ("a", "wallet", "1.0004", "2024-01-02", "1"),
    )
    assert_rows(
        run("customer_risk_profile", payments=payments),
        [
            (
                1,
                "0cc175b9",
                2,
                2,
                2.001,
                datetime(2024, 1, 3),
                datetime(2024, 1, 2),
                "wallet",
            ),
            (2, "92eb5ffe", 1, 0, None, None, None, None),
        ],
    )


def test_price_range_compares_numerically_and_excludes_zero_prices(run):
    lines = (
        "brandname after_prefr_unit_price",
        ("a", "9"),
        ("a", "10"),
        ("a", "0"),
        (None, "-1"),
        ("gift", "0.00"),
    )
    assert_rows(
        run("brand_price_range", order_lines=lines),
        [("a", 9.0, 10.0, 2), (None, -1.0, -1.0, 1)],
    )


def test_previous_price_uses_previous_calendar_month(run):
    lines = (
        "sale_ord_tm sale_qtty before_prefr_unit_price after_prefr_unit_price",
        ("2023-12-31", "3", "10", "10"),
        ("2023-12-01", "1", "10", "2"),
        ("2023-12-01", "-1", "10", "2"),
        ("2024-01-01", "1", "10", "5"),
        ("2024-02-01", "1", "10", "0"),
        ("2024-03-01", "2", "4", "4"),
    )
    assert_rows(
        run("brand_weighted_price", order_lines=lines),
        [
            (None, date(2023, 12, 1), 4, 8.0, 0.8, None),
            (None, date(2024, 1, 1), 1, 5.0, 0.5, 8.0),
            (None, date(2024, 3, 1), 2, 4.0, 1.0, None),
        ],
    )


def test_pareto_ranking_breaks_ties_lexicographically_and_drops_fully_returned_skus(
    run,
):
    sales = [
        ("9", "1", "25"),
        ("10", "5", "5"),
        ("3", "2.9", "25"),
        ("4", "1", "8"),
        ("4", "-1", "8"),
    ]
    ranking = run(
        "sku_revenue_pareto",
        order_lines=("item_sku_id sale_qtty after_prefr_unit_price", *sales),
    )
    assert_rows(
        ranking,
        [
            ("3", 50.0, 1, 0.5, 0.5),
            ("10", 25.0, 2, 0.25, 0.75),
            ("9", 25.0, 3, 0.25, 1.0),
        ],
    )


def test_order_is_attributed_to_its_earliest_date(run):
    lines = (
        "sale_ord_id sale_ord_tm sale_qtty after_prefr_unit_price",
        ("a", "2024-01-02", "2", "3"),
        ("a", "2024-01-01", "1", "1"),
        ("b", "2024-01-01", "1", "2"),
        ("c", "junk", "1", None),
        (None, "2024-01-01", "1", "99"),
    )
    expected = [(date(2024, 1, 1), 2, 1.5, 9.0, 4.5), (None, 1, 1.0, 0.0, 0.0)]
    assert_rows(run("daily_order_value", order_lines=lines), expected)


def test_return_rate_is_null_for_brand_without_sales(run):
    lines = (
        "brandname sale_qtty after_prefr_unit_price",
        ("a", "4", "5"),
        ("a", "-1", "2.5"),
        (None, "-2", None),
    )
    assert_rows(
        run("brand_return_rates", order_lines=lines),
        [("a", 4, 1, 2.5, 0.25), (None, 0, 2, 0.0, None)],
    )


def test_tied_provinces_share_rank_and_unmatched_lines_are_unranked(run):
    sales = [
        ("1", "2", "3"),
        ("2", "2", None),
        ("3", "1", "1"),
        ("01", "5", "1"),
        (None, None, "1"),
    ]
    lines = ("user_site_province_id sale_qtty after_prefr_unit_price", *sales)
    assert_rows(
        run("province_sales_corrected", order_lines=lines, cities=PROVINCES),
        [
            ("East", 1, 2, 6.0, 0.2, 1),
            ("West", 1, 2, 0.0, 0.2, 1),
            ("M", 1, 1, 1.0, 0.1, 3),
            (None, 2, 5, 5.0, 0.5, None),
        ],
    )


def test_local_shares_are_null_for_province_with_zero_net_units(run):
    sales = [
        ("1", "b", "2"),
        ("1", "a", "2"),
        ("2", "a", "1"),
        ("2", "b", "-1"),
        ("1", None, "9"),
        ("7", "a", "9"),
    ]
    lines = ("user_site_province_id brandname sale_qtty", *sales)
    assert_rows(
        run("top_brands_every_province", order_lines=lines, cities=PROVINCES),
        [
            ("East", 1, "a", 2, 0.5, 0.75),
            ("East", 2, "b", 2, 0.5, 0.25),
            ("West", 1, "a", 1, None, 0.75),
            ("West", 2, "b", -1, None, 0.25),
        ],
    )


def test_top_cities_are_grouped_by_id(run):
    cities = (
        "dim_city_id dim_city_name",
        *((city, "Twin") for city in ("1", "2", "3", "4", "9", "10")),
        ("1", "Late"),
    )
    sales = [
        ("1", "9"),
        ("2", "8"),
        ("3", "7"),
        ("4", "7"),
        ("4", "-1"),
        ("9", "1"),
        ("10", "1"),
        ("77", "99"),
    ]
    top_cities = run(
        "top_cities_by_sales",
        order_lines=("user_site_city_id sale_qtty", *sales),
        cities=cities,
    )
    expected = [
        (city, "Twin", None, units)
        for city, units in [("1", 9), ("2", 8), ("3", 7), ("4", 6), ("10", 1)]
    ]
    assert_rows(top_cities, expected, ordered=True)


def test_reconciliation_reports_dropped_fanned_out_and_unmatched_units(run):
    lines = (
        "user_site_province_id sale_qtty",
        ("1", "5"),
        ("1", "5"),
        ("1", "5.0"),
        ("7", "2"),
        (None, "x"),
    )
    assert_rows(
        run("province_units_reconciliation", order_lines=lines, cities=PROVINCES),
        [("1", 15, 10, 2, 0, 10), ("7", 2, 0, 0, 2, 0), (None, 0, 0, 0, 0, 0)],
    )


def test_lines_with_null_city_or_level_are_grouped_together(run):
    cities = (
        "dim_city_id city_level",
        ("1", "2"),
        ("1", "6"),
        ("2", None),
        (None, "3"),
    )
    sales = [
        ("1", "a", "2.7", "1.5"),
        ("1", "a", "-1", "1"),
        ("2", None, None, "1"),
        (None, "b", None, "1"),
    ]
    lines = ("user_site_city_id sale_ord_id sale_qtty after_prefr_unit_price", *sales)
    expected = [("2", 2, 1, 1, 2.0), (None, 2, 1, None, None)]
    assert_rows(run("city_level_sales_sql", order_lines=lines, cities=cities), expected)


def test_run_sql_replaces_existing_views(spark):
    statement = " UNION ALL ".join(
        f"SELECT count(*) FROM {view}" for view in ("sales", "city", "province")
    )
    for row_count in (2, 1):
        lines, cities = (
            make_raw_df(spark, export, "", *[()] * row_count)
            for export in (ORDER_LINES, CITIES)
        )
        assert collect_rows(run_sql(lines, cities, statement)) == [(row_count,)] * 3


def test_quality_profile_distinguishes_missing_from_unparseable_values(run):
    actions = (
        "event_time price",
        ("2019-11-31", " 1e2 "),
        ("", "12,50"),
        ("2019-1-1 junk", None),
    )
    profile = collect_rows(
        run(
            "input_quality_profile",
            actions=actions,
            order_lines=("sale_qtty", ("2.7",), ("1e1",)),
        )
    )
    assert [row[2:] for row in profile if row[0] == "payments"] == [(0, 0, 0, 0)] * 7
    assert_rows(
        [row for row in profile if row[0] != "payments"],
        [
            ("actions", "event_time", 3, 1, 1, 1),
            ("actions", "price", 3, 1, 1, 1),
            ("order_lines", "sale_qtty", 2, 0, 1, 1),
            ("order_lines", "after_prefr_unit_price", 2, 2, 0, 0),
        ],
    )
