"""Typed views of the raw exports. All analyses use these views, so string parsing is centralised here.

The views are plain projections, so Spark prunes unused columns instead of reading and parsing them.
Empty strings and unparseable values become null, and no rows are dropped.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillscope.functions.masking import MASK_LENGTH, mask
from tillscope.functions.parsing import (
    blank_to_null,
    parse_day,
    parse_integer,
    parse_number,
    parse_time,
)

PAYMENT_IDS = ("transaction_id", "customer_id")
PAYMENT_INTEGERS = (
    "quantity",
    "customer_age",
    "is_fraudulent",
    "account_age_days",
    "transaction_hour",
)


def typed_actions(raw_df: DataFrame) -> DataFrame:
    """Return shopper events with a numeric ``price``, ``event_ts``, ``event_day`` and a flag per event type.

    Purchases and cart removals are matched by substring, so ``repurchase`` is a purchase; views and
    carts must match exactly. ``paid`` is the price for purchases and null for other actions, which
    avoids parsing their prices. ``bad_price`` flags a price that is present but unparseable.
    ``event_time`` keeps its raw value.
    """
    return raw_df.withColumns(_action_columns())


def typed_payments(raw_df: DataFrame) -> DataFrame:
    """Parse numeric and timestamp payment columns, and add ``payment_day`` and a non-null ``is_fraud`` flag."""
    return raw_df.withColumns(_payment_columns())


def masked_payments(payments: DataFrame, length: int = MASK_LENGTH) -> DataFrame:
    """Return payments with their transaction and customer IDs masked."""
    return payments.withColumns({name: mask(col(name), length) for name in PAYMENT_IDS})


def typed_order_lines(raw_df: DataFrame) -> DataFrame:
    """Return order lines with ``order_ts``, ``order_day``, ``list_price`` and the discounted ``unit_price``.

    ``quantity`` is ``sale_qtty`` parsed as a number and ``units`` is its integer part; reports use both.
    """
    return raw_df.withColumns(_order_line_columns())


def typed_cities(raw_df: DataFrame) -> DataFrame:
    """Convert blank city fields to null. IDs stay strings, as order lines join on them: ``013`` is not ``13``."""
    return raw_df.withColumns(
        _text_columns(
            "dim_city_id",
            "dim_city_name",
            "dim_province_id",
            "dim_province_name",
            "city_level",
        )
    )


# Building these expressions takes hundreds of JVM calls, so each set is cached.
@functools.cache
def _action_columns() -> dict[str, Column]:
    event_type = col("event_type")
    price = parse_number(col("price"))
    is_purchase = event_type.contains("purchase")
    return {
        **_text_columns(
            "event_type",
            "product_id",
            "category_code",
            "brand",
            "user_id",
            "user_session",
        ),
        "price": price,
        "bad_price": blank_to_null(col("price")).isNotNull() & price.isNull(),
        "is_view": event_type == "view",
        "is_cart": event_type == "cart",
        "is_removal": event_type.contains("remove_from_cart"),
        "is_purchase": is_purchase,
        "paid": when(is_purchase, price),
        "event_ts": parse_time(col("event_time")),
        "event_day": parse_day(col("event_time")),
    }


@functools.cache
def _payment_columns() -> dict[str, Column]:
    integer_columns = {name: parse_integer(col(name)) for name in PAYMENT_INTEGERS}
    return {
        **_text_columns(
            *PAYMENT_IDS,
            "payment_method",
            "product_category",
            "ip_address",
            "shipping_address"
        ),
        **integer_columns,
        "transaction_amount": parse_number(col("transaction_amount")),
        "transaction_date": parse_time(col("transaction_date")),
        "payment_day": parse_day(col("transaction_date")),
        "is_fraud": integer_columns["is_fraudulent"].eqNullSafe(1),
    }


@functools.cache
def _order_line_columns() -> dict[str, Column]:
    return {
        **_text_columns("sale_ord_id", "item_sku_id", "item_name", "brandname"),
        **_text_columns("user_site_city_id", "user_site_province_id"),
        "order_ts": parse_time(col("sale_ord_tm")),
        "order_day": parse_day(col("sale_ord_tm")),
        "quantity": parse_number(col("sale_qtty")),
        "units": parse_integer(col("sale_qtty")),
        "list_price": parse_number(col("before_prefr_unit_price")),
        "unit_price": parse_number(col("after_prefr_unit_price")),
    }


def _text_columns(*names: str) -> dict[str, Column]:
    return {name: blank_to_null(col(name)) for name in names}
