"""Column definitions and file formats for the shop's raw exports."""

from dataclasses import dataclass, replace

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

# Metadata columns added by the source system. All other columns are strings.
METADATA_COLUMN_TYPES = {"line_no": LongType(), "load_date": DateType()}


@dataclass(frozen=True)
class TextFormat:
    """A delimited text format with a header row. By default, quotes inside quoted fields are escaped by doubling."""

    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False
    escape: str = '"'


CSV = TextFormat()
TSV = TextFormat(separator="\t")
MULTILINE_CSV = TextFormat(multiline=True)
GBK_CSV = TextFormat(encoding="GBK")


@dataclass(frozen=True)
class Export:
    """The definition of a raw table. Older exports omit the ``optional`` columns."""

    name: str
    text_format: TextFormat
    columns: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def required(self) -> tuple[str, ...]:
        """The columns present in every file of this export."""
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def schema(self) -> StructType:
        """The raw table's schema. All columns are strings except the metadata columns."""
        return StructType(
            [
                StructField(c, METADATA_COLUMN_TYPES.get(c, StringType()))
                for c in self.columns
            ]
        )


ACTIONS = Export(
    "actions",
    CSV,
    columns=(
        "event_time",
        "event_type",
        "product_id",
        "category_code",
        "brand",
        "price",
        "user_id",
        "user_session",
        "load_date",
    ),
    optional=("product_id", "category_code", "user_session", "load_date"),
)

PAYMENTS = Export(
    "payments",
    MULTILINE_CSV,
    columns=(
        "line_no",
        "transaction_id",
        "customer_id",
        "transaction_amount",
        "transaction_date",
        "payment_method",
        "product_category",
        "quantity",
        "customer_age",
        "is_fraudulent",
        "account_age_days",
        "transaction_hour",
        "ip_address",
        "shipping_address",
    ),
    optional=("line_no", "transaction_hour", "ip_address", "shipping_address"),
)

PAYMENT_UPDATES = replace(PAYMENTS, name="payment_updates")

ORDER_LINES = Export(
    "order_lines",
    TSV,
    columns=(
        "line_no",
        "sale_ord_id",
        "sale_ord_tm",
        "item_sku_id",
        "item_name",
        "brandname",
        "sale_qtty",
        "before_prefr_unit_price",
        "after_prefr_unit_price",
        "user_site_city_id",
        "user_site_province_id",
    ),
    optional=(
        "line_no",
        "sale_ord_id",
        "sale_ord_tm",
        "item_sku_id",
        "item_name",
        "before_prefr_unit_price",
        "user_site_city_id",
    ),
)

CITIES = Export(
    "cities",
    GBK_CSV,
    columns=(
        "line_no",
        "dim_city_id",
        "dim_city_name",
        "dim_province_id",
        "dim_province_name",
        "city_level",
    ),
    optional=("line_no", "dim_city_id", "dim_city_name", "city_level"),
)

EXPORTS = (ACTIONS, PAYMENTS, PAYMENT_UPDATES, ORDER_LINES, CITIES)
