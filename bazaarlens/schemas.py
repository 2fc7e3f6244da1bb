"""Schemas of the marketplace tables. Timestamps and review scores are exported as strings."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

BATCH_TABLES: Mapping[str, Columns] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "string",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    # The "lenght" misspelling matches the source exports.
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
}

TIME_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

CSV_FILES: Columns = {
    "file_id": "bigint",
    "table_name": "string",
    "landed_at": "timestamp_ntz",
    "csv_text": "string",
}

CART_LINES: Columns = {
    "cart_id": "bigint",
    "line_no": "int",
    "product_id": "string",
    "product_category_name": "string",
    "price": "double",
    "qty": "int",
    "customer_id": "string",
    "customer_city": "string",
    "payment_type": "string",
    "freight_value": "double",
    "checked_out_at": "timestamp_ntz",
}

ORDER_MESSAGES: Columns = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "binary",
}

# Order event fields, in serialization order.
ORDER_EVENT: Columns = {
    "order_id": "string",
    "customer_id": "string",
    "order_purchase_timestamp": "string",
    "product_id": "string",
    "product_category_name": "string",
    "price": "double",
    "freight_value": "double",
    "payment_type": "string",
    "payment_value": "double",
    "customer_city": "string",
}

# Delimiter for the product and category lists in an order event.
LIST_SEPARATOR = ", "


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())
