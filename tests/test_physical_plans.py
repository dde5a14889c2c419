"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import contextlib
import io
import re

import pytest
from tillscope.queries import QUERIES
from tillscope.shoppers import reports
from tillscope.sources.tables import read_actions

SINGLE_SCAN_QUERIES = [
    "daily_revenue_per_user",
    "weekly_buyer_retention",
    "arpu_week_comparison",
    "sale_day_hourly_lift",
    "user_visits",
    "conversion_funnel",
    "brand_cart_abandonment",
    "approx_heavy_hitters",
    "fraud_rate_cube",
    "customer_risk_profile",
    "mask_collision_audit",
    "brand_weighted_price",
]


@pytest.fixture
def data_dir(data_dirs, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    return data_dirs["sf0.001"]


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_once_without_joins_python_udfs_or_single_partition(
    spark, data_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize("report", [reports.daily_arpu])
def test_reports_scan_once(spark, data_dir, report):
    assert (
        get_physical_plan(report(read_actions(spark, data_dir))).count("FileScan") == 1
    )


def test_payment_velocity_does_not_rescan_raw_payments(spark, data_dir):
    assert "payments.parquet" not in get_physical_plan(
        QUERIES["payment_velocity"](spark, data_dir)
    )


def test_top_brands_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(
        reports.top_brands_by_purchases(read_actions(spark, data_dir))
    )
    assert "StringContains(event_type,purchase)" in plan
    assert "ReadSchema: struct<event_type:string,brand:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_hourly_revenue_pushes_down_date_filter(spark, data_dir):
    assert "StringContains(event_time,2019-11-12)" in get_physical_plan(
        reports.hourly_revenue(read_actions(spark, data_dir))
    )


def test_timestamps_are_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(QUERIES["user_visits"](spark, data_dir)).count(
            "regexp_extract"
        )
        == 1
    )
