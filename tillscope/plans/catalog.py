"""Catalog of published reports.

Result table names must match what the dashboards query, including typos.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, regexp_extract

from tillscope.operators.ranking import descending_order
from tillscope.payments import reports as payments
from tillscope.sales import reports as sales
from tillscope.shoppers import reports as shoppers
from tillscope.shoppers import rfm
from tillscope.sources.exports import ACTIONS, CITIES, ORDER_LINES, PAYMENTS, Export
from tillscope.sources.sinks import Sink


class WriteMode(StrEnum):
    """How publishing handles an existing result table."""

    REPLACE = "replace"
    CREATE = "create"


@dataclass(frozen=True)
class Report:
    """A report definition and its result table.

    ``needs`` maps each input export to its required header columns, in the argument order of
    ``build``. ``drops_first_row`` excludes each input's first data row and its duplicates.
    ``order`` returns the sort order, if the report has one.
    """

    name: str
    table: str
    mode: WriteMode
    build: Callable[..., DataFrame]
    needs: Mapping[Export, tuple[str, ...]]
    drops_first_row: bool = False
    order: Callable[[], list[Column]] = list

    def with_options(self, **options) -> Self:
        """Return a copy of the report with keyword arguments bound to ``build``, such as ``k=10``."""
        return replace(self, build=partial(self.build, **options))

    def read(self, sink: Sink) -> DataFrame:
        """Read the result table and reapply the sort order, since tables do not preserve row order."""
        df, order = sink.read(self.table), self.order()
        return df.orderBy(*order) if order else df


def _lowest_band_first(label_col: str) -> list[Column]:
    return [regexp_extract(label_col, r"^\d+", 0).try_cast("int")]


TOP_BRANDS = Report(
    "top_brands_by_purchases",
    "topbrtand5",
    WriteMode.REPLACE,
    shoppers.top_brands_by_purchases,
    {ACTIONS: ("event_type", "brand")},
    order=lambda: descending_order("count", "brand"),
)
RFM_SEGMENTS = Report(
    "rfm_segments",
    "user_value",
    WriteMode.REPLACE,
    rfm.rfm_segments,
    {ACTIONS: ("event_time", "event_type", "price", "user_id")},
    order=lambda: [asc("RFM")],
)
HOURLY_REVENUE = Report(
    "hourly_revenue",
    "trans",
    WriteMode.REPLACE,
    shoppers.hourly_revenue,
    {ACTIONS: ("event_time", "event_type", "price")},
    order=lambda: [asc("event_hour")],
)
DAILY_ARPU = Report(
    "daily_arpu",
    "weekarpu",
    WriteMode.REPLACE,
    shoppers.daily_arpu,
    {ACTIONS: ("event_time", "event_type")},
)
CONVERSION_COUNTS = Report(
    "conversion_counts",
    "userconv",
    WriteMode.REPLACE,
    shoppers.conversion_counts,
    {ACTIONS: ("event_type",)},
)

AGE_BANDS = Report(
    "transactions_by_age_band",
    "transaction_count_by_age_range",
    WriteMode.CREATE,
    payments.transactions_by_age_band,
    {PAYMENTS: PAYMENTS.required},
    order=lambda: _lowest_band_first("ageRange"),
)
ACCOUNT_AGE_FRAUD = Report(
    "fraud_rate_by_account_age",
    "AccountTime_Frand",
    WriteMode.CREATE,
    payments.fraud_rate_by_account_age,
    {PAYMENTS: PAYMENTS.required},
    order=lambda: [asc("Account_Age_Bucket")],
)
TOP_FRAUD_AMOUNTS = Report(
    "top_fraud_amounts_by_category",
    "categories_Frad",
    WriteMode.CREATE,
    payments.top_fraud_amounts_by_category,
    {PAYMENTS: PAYMENTS.required},
)
TOP_PAYMENT_METHODS = Report(
    "top_payment_method_by_amount",
    "paymethodPrefer",
    WriteMode.CREATE,
    payments.top_payment_method_by_amount,
    {PAYMENTS: PAYMENTS.required},
    order=lambda: _lowest_band_first("Amount_Range"),
)
FRAUD_TIME_SLOTS = Report(
    "fraud_by_time_slot",
    "Time_Range_Frad",
    WriteMode.CREATE,
    payments.fraud_by_time_slot,
    {PAYMENTS: (*PAYMENTS.required, "transaction_hour")},
)

BRAND_AVERAGE_PRICE = Report(
    "brand_average_price",
    "BrandData",
    WriteMode.CREATE,
    sales.brand_average_price,
    {ORDER_LINES: ("brandname", "after_prefr_unit_price")},
    drops_first_row=True,
)
BRAND_SALES_SHARE = Report(
    "brand_sales_share",
    "BrandPercentage",
    WriteMode.CREATE,
    sales.brand_sales_share,
    {ORDER_LINES: ("brandname", "sale_qtty")},
    order=lambda: descending_order("percentage", "brandname"),
)
TOP_BRANDS_IN_PROVINCE = Report(
    "top_brands_in_province",
    "TopBrandInShandong",
    WriteMode.CREATE,
    sales.top_brands_in_province,
    {
        ORDER_LINES: ("brandname", "sale_qtty", "user_site_province_id"),
        CITIES: CITIES.required,
    },
    drops_first_row=True,
    order=lambda: descending_order("total_sales", "brandname"),
)
PROVINCE_RANKING = Report(
    "province_sales_ranking",
    "TopProvince",
    WriteMode.CREATE,
    sales.province_sales_ranking,
    {ORDER_LINES: ("sale_qtty", "user_site_province_id"), CITIES: CITIES.required},
    drops_first_row=True,
    order=lambda: descending_order("total_sales", "dim_province_name"),
)

SHOPPER_REPORTS = (
    TOP_BRANDS,
    RFM_SEGMENTS,
    HOURLY_REVENUE,
    DAILY_ARPU,
    CONVERSION_COUNTS,
)
FRAUD_REPORTS = (AGE_BANDS, ACCOUNT_AGE_FRAUD, TOP_FRAUD_AMOUNTS, TOP_PAYMENT_METHODS)
SALES_REPORTS = (
    BRAND_AVERAGE_PRICE,
    BRAND_SALES_SHARE,
    TOP_BRANDS_IN_PROVINCE,
    PROVINCE_RANKING,
)
STANDARD_REPORTS = SHOPPER_REPORTS + FRAUD_REPORTS + SALES_REPORTS
ALL_REPORTS = (*STANDARD_REPORTS, FRAUD_TIME_SLOTS)
