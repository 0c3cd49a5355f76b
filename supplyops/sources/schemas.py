"""Fixed schemas of the eleven raw ERP tables and of the product-to-supplier list.

Reading with these schemas (never inferring) keeps phones as text, keeps money
exact as ``decimal(18,2)`` and makes a malformed value fail the read instead of
silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "categories": _schema(("category_id", LongType()), ("category_name", StringType())),
    "warehouses": _schema(
        ("warehouse_id", LongType()), ("warehouse_name", StringType()), ("region", StringType()),
        ("city", StringType()), ("capacity_units", LongType()), ("manager", StringType()),
        ("is_active", IntegerType()),
    ),
    "products": _schema(
        ("product_id", LongType()), ("product_name", StringType()), ("category_id", LongType()),
        ("unit", StringType()), ("unit_price", MONEY), ("reorder_point", LongType()),
        ("velocity", StringType()), ("is_active", IntegerType()),
    ),
    "suppliers": _schema(
        ("supplier_id", LongType()), ("supplier_name", StringType()), ("contact_email", StringType()),
        ("phone", StringType()), ("city", StringType()), ("region", StringType()),
        ("profile", StringType()), ("avg_lead_time_days", DoubleType()), ("delay_rate", DoubleType()),
        ("return_rate", DoubleType()), ("is_active", IntegerType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()), ("customer_name", StringType()), ("contact_person", StringType()),
        ("email", StringType()), ("phone", StringType()), ("city", StringType()),
        ("region", StringType()), ("customer_type", StringType()),
    ),
    "purchase_orders": _schema(
        ("po_id", LongType()), ("supplier_id", LongType()), ("warehouse_id", LongType()),
        ("order_date", DateType()), ("expected_delivery_date", DateType()),
        ("actual_delivery_date", DateType()), ("status", StringType()), ("is_delayed", IntegerType()),
        ("total_amount", MONEY), ("payment_terms", StringType()),
    ),
    "purchase_order_items": _schema(
        ("poi_id", LongType()), ("po_id", LongType()), ("product_id", LongType()),
        ("quantity_ordered", LongType()), ("unit_cost", MONEY), ("line_total", MONEY),
    ),
    "inventory": _schema(
        ("inventory_id", LongType()), ("product_id", LongType()), ("warehouse_id", LongType()),
        ("quantity_on_hand", LongType()), ("reorder_point", LongType()), ("last_updated", DateType()),
        ("inventory_age_days", IntegerType()),
    ),
    "sales_orders": _schema(
        ("order_id", LongType()), ("customer_id", LongType()), ("product_id", LongType()),
        ("warehouse_id", LongType()), ("order_date", DateType()), ("quantity", LongType()),
        ("unit_price", MONEY), ("total_amount", MONEY), ("status", StringType()), ("region", StringType()),
    ),
    "shipments": _schema(
        ("shipment_id", LongType()), ("order_id", LongType()), ("warehouse_id", LongType()),
        ("shipment_partner", StringType()), ("ship_date", DateType()),
        ("expected_delivery_date", DateType()), ("actual_delivery_date", DateType()),
        ("is_delayed", IntegerType()), ("transit_days", IntegerType()),
        ("destination_region", StringType()), ("shipment_status", StringType()),
        ("vehicle_type", StringType()),
    ),
    "sales_returns": _schema(
        ("return_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("return_date", DateType()), ("quantity_returned", LongType()), ("return_reason", StringType()),
        ("refund_amount", MONEY), ("status", StringType()),
    ),
    "product_suppliers": _schema(("product_id", LongType()), ("supplier_id", LongType())),
}

# Parents before the tables that reference them (the publishing order).
TABLE_ORDER: tuple[str, ...] = (
    "categories", "warehouses", "products", "suppliers", "customers", "purchase_orders",
    "purchase_order_items", "inventory", "sales_orders", "shipments", "sales_returns",
)

# The dedupe key of every table; categories are deduplicated on the whole row.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "categories": (),
    "warehouses": ("warehouse_id",),
    "products": ("product_id",),
    "suppliers": ("supplier_id",),
    "customers": ("customer_id",),
    "purchase_orders": ("po_id",),
    "purchase_order_items": ("poi_id",),
    "inventory": ("product_id", "warehouse_id"),
    "sales_orders": ("order_id",),
    "shipments": ("shipment_id",),
    "sales_returns": ("return_id",),
    "product_suppliers": ("product_id",),
}

# Foreign keys between the tables: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_order_items", "po_id", "purchase_orders", "po_id"),
    ("purchase_order_items", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "product_id", "products", "product_id"),
    ("sales_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "order_id", "sales_orders", "order_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("sales_returns", "order_id", "sales_orders", "order_id"),
    ("sales_returns", "product_id", "products", "product_id"),
)
