"""Fixed schemas of the landing feeds, base tables and the run log.

Schemas are always explicit: no reader in this package infers types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 4)

ORDER_FIELDS = [
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_date", DateType()),
    StructField("shipping_address", StringType()),
    StructField("order_status", StringType()),
    StructField("payment_method", StringType()),
    StructField("total_amount", MONEY),
]
ORDER_ITEM_FIELDS = [
    StructField("order_item_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", LongType()),
    StructField("unit_price", MONEY),
    StructField("discount", RATE),
]
CUSTOMER_FIELDS = [
    StructField("customer_id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("gender", StringType()),
    StructField("date_of_birth", DateType()),
    StructField("registration_date", DateType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
]
PRODUCT_FIELDS = [
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("brand", StringType()),
    StructField("price", MONEY),
    StructField("currency", StringType()),
    StructField("is_active", BooleanType()),
]

LOADED_AT = StructField("loaded_at", TimestampType())
BATCH_ID = StructField("batch_id", StringType())

RUN_RESULT_ENTRY = StructType(
    [
        StructField("unique_id", StringType()),
        StructField("status", StringType()),
        StructField("execution_time", DoubleType()),
    ]
)
RUN_RESULTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("generated_at", TimestampType()),
        StructField("results", ArrayType(RUN_RESULT_ENTRY)),
    ]
)
RUN_LOG = StructType(
    [
        StructField("run_id", LongType()),
        StructField("entry_no", IntegerType()),
        StructField("unique_id", StringType()),
        StructField("model_name", StringType()),
        StructField("status", StringType()),
        StructField("execution_time", DoubleType()),
        StructField("execution_date", TimestampType()),
        StructField("batch_id", StringType()),
    ]
)
CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


@dataclass(frozen=True)
class Entity:
    """One keyed entity: its landing feed, key and value columns."""

    name: str
    feed: str
    key: str
    fields: tuple[StructField, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def record_schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def feed_schema(self) -> StructType:
        return StructType([*self.fields, LOADED_AT])

    @property
    def base_schema(self) -> StructType:
        return StructType([*self.fields, BATCH_ID])


ORDERS = Entity("orders", "order_feed", "order_id", tuple(ORDER_FIELDS))
ORDER_ITEMS = Entity("order_items", "order_item_feed", "order_item_id", tuple(ORDER_ITEM_FIELDS))
CUSTOMERS = Entity("customers", "customer_feed", "customer_id", tuple(CUSTOMER_FIELDS))
PRODUCTS = Entity("products", "product_feed", "product_id", tuple(PRODUCT_FIELDS))

ENTITIES = {e.name: e for e in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)}
