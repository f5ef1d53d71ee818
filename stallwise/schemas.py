"""Schemas for the marketplace tables.

Exports contain strings. A *raw* table keeps them as is; a *typed* table has the types defined here.
"""

from collections.abc import Sequence

from pyspark.sql.types import LongType, StringType, StructField, StructType

TEXT = "string"
TIME = "timestamp_ntz"
NUMBER = "double"
MONEY = "decimal(12,2)"
INTEGER = "bigint"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
)
ORDER_DETAIL_COLUMNS = ("customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)

CATEGORY = "product_category_name_english"
ZIP_PREFIX = "customer_zip_code_prefix"
REVIEW_MESSAGE = "review_comment_message"

# The "lenght" misspelling matches the source exports.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Schemas for the nine tables exported by the marketplace.
EXPORT_SCHEMAS: dict[str, dict[str, str]] = {
    "market_orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIME),
        "file_row": INTEGER,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": TEXT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "payments": {
        "order_id": TEXT,
        "payment_sequential": TEXT,
        "payment_type": TEXT,
        "payment_value": MONEY,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": NUMBER,
        "review_comment_title": TEXT,
        REVIEW_MESSAGE: TEXT,
        "review_creation_date": TIME,
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        ZIP_PREFIX: TEXT,
        "customer_state": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, NUMBER),
    },
    "sellers": {"seller_id": TEXT, "seller_state": TEXT},
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": NUMBER,
        "geolocation_lng": NUMBER,
        "geolocation_city": TEXT,
    },
    "product_translation": {"product_category_name": TEXT, CATEGORY: TEXT},
}

# The exported tables plus two external lookup tables.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    **EXPORT_SCHEMAS,
    "boundaries": {"sigla": TEXT, "geometry": TEXT},
    "stop_words": {"word": TEXT},
}


def raw_schema(table: str) -> StructType:
    """Return a table's schema before parsing: all strings, except the orders' ``file_row``."""
    return StructType(
        [
            StructField(name, LongType() if data_type == INTEGER else StringType())
            for name, data_type in TABLE_SCHEMAS[table].items()
        ]
    )


def typed_schema(table: str, columns: Sequence[str] = ()) -> str:
    """Return a table's typed schema as a DDL string, optionally limited to ``columns``."""
    return ", ".join(
        f"{name} {TABLE_SCHEMAS[table][name]}"
        for name in columns or TABLE_SCHEMAS[table]
    )
