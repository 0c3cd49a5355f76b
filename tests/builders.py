"""Small raw tables built in the tests. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from supplyops.sources.schemas import RAW_SCHEMAS

D = dt.date


def raw(spark, table: str, rows: list[dict]):
    """A raw table from partial rows; missing columns are NULL."""
    names = RAW_SCHEMAS[table].fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS[table])


def po(i, supplier=1, delayed=0, amount="100.00", warehouse=1, order=D(2024, 1, 1), expected=D(2024, 1, 11),
       actual=D(2024, 1, 11), status="Delivered", terms="Net30"):
    return dict(po_id=i, supplier_id=supplier, warehouse_id=warehouse, order_date=order,
                expected_delivery_date=expected, actual_delivery_date=actual, status=status, is_delayed=delayed,
                total_amount=None if amount is None else Decimal(amount), payment_terms=terms)


def supplier(i, name=None, profile="reliable", region="North", return_rate=0.05, delay_rate=0.1, lead=7.0):
    return dict(supplier_id=i, supplier_name=name or f"Supplier {i}", contact_email="a@example.com",
                phone="+0123", city="Test City", region=region, profile=profile, avg_lead_time_days=lead,
                delay_rate=delay_rate, return_rate=return_rate, is_active=1)


def so(i, customer=1, amount="100.00", status="Delivered", warehouse=1, product=1, order=D(2024, 1, 5)):
    return dict(order_id=i, customer_id=customer, product_id=product, warehouse_id=warehouse, order_date=order,
                quantity=1, unit_price=Decimal("1.00"), total_amount=None if amount is None else Decimal(amount),
                status=status, region="North")


def warehouse(i, capacity=1000, name=None):
    return dict(warehouse_id=i, warehouse_name=name or f"WH-{i}", region="North", city="Test City",
                capacity_units=capacity, manager="Test Manager", is_active=1)


def inventory(i, product, wh, qty, point=100):
    return dict(inventory_id=i, product_id=product, warehouse_id=wh, quantity_on_hand=qty, reorder_point=point,
                last_updated=D(2024, 6, 1), inventory_age_days=213)


def product(i, price="10.00", category=1, point=100, name=None):
    return dict(product_id=i, product_name=name or f"Part {i}", category_id=category, unit="pc",
                unit_price=Decimal(price), reorder_point=point, velocity="fast", is_active=1)


def customer(i, name=None):
    return dict(customer_id=i, customer_name=name or f"Customer {i}", contact_person="Test Person",
                email="c@example.com", city="Test City", region="North", customer_type="Retailer")
