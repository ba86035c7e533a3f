"""Schemas, constraints, file layouts and status values for the supply-chain sources."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from starwright.spec import (
    Field,
    FileLayout,
    ForeignKey,
    TableSpec,
    TextFormat,
    WorkbookFormat,
)

# Values of delivery_status and order_status that job logic depends on.
LATE_DELIVERY = "Late delivery"
CANCELED_DELIVERY = "Shipping canceled"
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"


def bigint(name: str, required: bool = False) -> Field:
    return Field(name, LongType(), required=required)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def unsigned_byte(name: str) -> Field:
    return Field(name, ShortType(), bounds=(0, 255))


def double(name: str) -> Field:
    return Field(name, DoubleType())


def decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, DecimalType(precision, scale))


def text(name: str, width: int | None = None, required: bool = False) -> Field:
    return Field(name, StringType(), width=width, required=required)


def timestamp(name: str) -> Field:
    return Field(name, TimestampNTZType())


# The 53 columns of the sales extract, in file order. Zip codes and dates are kept as strings.
EXTRACT = TableSpec(
    "extract",
    (
        text("transaction_type"),
        integer("actual_shipping_days"),
        integer("scheduled_shipping_days"),
        double("order_profit"),
        double("customer_total_sales"),
        text("delivery_status"),
        unsigned_byte("late_delivery_risk"),
        bigint("category_id", required=True),
        text("category_name", required=True),
        text("customer_city"),
        text("customer_country"),
        text("customer_email"),
        text("customer_first_name"),
        bigint("customer_id", required=True),
        text("customer_last_name"),
        text("customer_password"),
        text("customer_segment"),
        text("customer_state"),
        text("customer_street"),
        text("customer_zipcode"),
        bigint("department_id", required=True),
        text("department_name", required=True),
        double("store_latitude"),
        double("store_longitude"),
        text("market"),
        text("order_city"),
        text("order_country"),
        bigint("order_customer_id", required=True),
        text("order_date"),
        bigint("order_id", required=True),
        bigint("product_id_rfid"),
        double("order_item_discount"),
        double("order_item_discount_rate"),
        bigint("order_item_id"),
        double("product_price_before_discount"),
        double("order_item_profit_ratio"),
        integer("order_item_quantity"),
        double("sales_amount"),
        double("order_item_total"),
        double("order_profit_per_order"),
        text("order_region"),
        text("order_state"),
        text("order_status"),
        text("order_zipcode"),
        bigint("product_card_id", required=True),
        bigint("product_category_id"),
        text("product_description"),
        text("product_image_url"),
        text("product_name", required=True),
        double("product_price"),
        unsigned_byte("product_status"),
        text("shipping_date"),
        text("shipping_mode"),
    ),
)

# The nine entities, with the types, widths and constraints of their target tables.
DEPARTMENTS = TableSpec(
    "departments",
    (
        bigint("department_id", required=True),
        text("department_name", 100, required=True),
        double("store_latitude"),
        double("store_longitude"),
    ),
)

CATEGORIES = TableSpec(
    "categories",
    (
        bigint("category_id", required=True),
        text("category_name", 100, required=True),
        bigint("department_id", required=True),
    ),
    (ForeignKey("department_id", "departments", "department_id"),),
)

PRODUCTS = TableSpec(
    "products",
    (
        bigint("product_card_id", required=True),
        bigint("category_id", required=True),
        text("product_name", 200, required=True),
        decimal("product_price", 10, 2),
        unsigned_byte("product_status"),
        text("product_image_url", 500),
        text("product_description"),
    ),
    (ForeignKey("category_id", "categories", "category_id"),),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        bigint("customer_id", required=True),
        text("customer_first_name", 100),
        text("customer_last_name", 100),
        text("customer_email", 200),
        text("customer_segment", 50),
        text("customer_password", 200),
    ),
)

CUSTOMER_ADDRESSES = TableSpec(
    "customer_addresses",
    (
        bigint("customer_id", required=True),
        text("customer_street_name", 60),
        text("customer_house_number", 20),
        text("customer_city", 30),
        text("customer_zipcode", 15),
        text("customer_state", 50),
        text("customer_country", 50),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        bigint("order_id", required=True),
        bigint("order_customer_id", required=True),
        text("order_date", 20),
        text("order_status", 50),
        text("transaction_type", 50),
        decimal("order_profit", 12, 4),
        decimal("sales_amount", 12, 4),
        decimal("customer_total_sales", 12, 4),
    ),
    (ForeignKey("order_customer_id", "customers", "customer_id"),),
)

ORDER_ADDRESSES = TableSpec(
    "order_addresses",
    (
        bigint("order_id", required=True),
        text("order_city", 500),
        text("order_country", 500),
        text("order_region", 500),
        text("order_state", 500),
        text("order_zipcode", 30),
        text("market", 50),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        bigint("order_item_id", required=True),
        bigint("order_id"),
        bigint("product_id_rfid"),
        integer("order_item_quantity"),
        double("order_item_discount"),
        double("order_item_discount_rate"),
        double("product_price_before_discount"),
        double("order_item_profit_ratio"),
        double("order_item_total"),
        double("order_profit_per_order"),
    ),
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        bigint("order_id", required=True),
        text("shipping_mode", 50),
        integer("actual_shipping_days"),
        integer("scheduled_shipping_days"),
        text("delivery_status", 50),
        unsigned_byte("late_delivery_risk"),
        timestamp("shipping_date"),
    ),
    (ForeignKey("order_id", "orders", "order_id"),),
)

ENTITIES = {
    table.name: table
    for table in (
        DEPARTMENTS,
        CATEGORIES,
        PRODUCTS,
        CUSTOMERS,
        CUSTOMER_ADDRESSES,
        ORDERS,
        ORDER_ADDRESSES,
        ORDER_ITEMS,
        SHIPMENTS,
    )
}

MEASURES = ORDER_ITEMS.columns[3:]
ADDRESS_COLUMNS = CUSTOMER_ADDRESSES.columns[1:]

CSV = TextFormat()
PIPE_DELIMITED = TextFormat("|")

# Input file layout for each entity.
FILE_LAYOUTS = {
    layout.table.name: layout
    for layout in (
        FileLayout(EXTRACT, TextFormat(encoding="ISO-8859-1")),
        FileLayout(DEPARTMENTS, CSV),
        FileLayout(CATEGORIES, CSV),
        FileLayout(PRODUCTS, CSV),
        FileLayout(CUSTOMERS, CSV),
        FileLayout(CUSTOMER_ADDRESSES, TextFormat("|", "windows-1252", quoted=False)),
        FileLayout(ORDERS, CSV),
        FileLayout(ORDER_ADDRESSES, TextFormat("|", quoted=False)),
        FileLayout(ORDER_ITEMS, WorkbookFormat("OrderItems")),
        FileLayout(SHIPMENTS, CSV),
    )
}

# Output file layout for each entity written by source preparation.
PREPARED_LAYOUTS = {
    name: FileLayout(table, PIPE_DELIMITED if name.endswith("_addresses") else CSV)
    for name, table in ENTITIES.items()
}
