"""Derived columns appended by the cleaners.

Every function returns a Column. Bins are right-closed, ``(a, b]``, and a value
at or below the lowest edge (or NULL) gets NULL. Labels and thresholds are the
business vocabulary of the reports and are listed here together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band of a product's unit price: (0,100], (100,500], (500,2000], (2000,10000], above 10000.
PRICE_BAND_EDGES = (0, 100, 500, 2000, 10000)
PRICE_BAND_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")

# Revenue band of a sales order amount: (0,5000], (5000,25000], (25000,100000], above 100000.
REVENUE_BAND_EDGES = (0, 5000, 25000, 100000)
REVENUE_BAND_LABELS = ("Small", "Medium", "Large", "Enterprise")

# Supplier tier by cleaned profile.
SUPPLIER_TIERS = {"reliable": "Tier 1", "average": "Tier 2", "poor": "Tier 3"}

# Purchase order delay bands (en dash U+2013 in the labels).
DELAY_BANDS = ((0, "No Delay"), (3, "1–3 Days"), (7, "4–7 Days"), (15, "8–15 Days"))
DELAY_BAND_OVER = "15+ Days"

# Shipment delay severity.
SEVERITY_ON_TIME = "On Time"
SEVERITY_MINOR = "Minor Delay"
SEVERITY_MODERATE = "Moderate Delay"
SEVERITY_SEVERE = "Severe Delay"

# Stock status of an inventory row.
STOCK_OUT = "Stock-Out"
LOW_STOCK = "Low Stock"
OVERSTOCK = "Overstock"
HEALTHY = "Healthy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``(edges[i], edges[i+1]]`` with ``labels[i]``; above the last edge gets the last label."""
    x = _col(c)
    expr = None
    for i, label in enumerate(labels):
        low = edges[i]
        cond = x > F.lit(low)
        if i + 1 < len(edges):
            cond = cond & (x <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_band(unit_price: str | Column) -> Column:
    return right_closed_band(unit_price, PRICE_BAND_EDGES, PRICE_BAND_LABELS)


def revenue_band(total_amount: str | Column) -> Column:
    return right_closed_band(total_amount, REVENUE_BAND_EDGES, REVENUE_BAND_LABELS)


def map_values(col: str | Column, mapping: Mapping[object, object]) -> Column:
    """Dictionary lookup as an expression; a value outside the mapping (or NULL) gives NULL."""
    c, expr = _col(col), F
    for key, value in mapping.items():
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr


def supplier_tier(profile: str | Column) -> Column:
    return map_values(profile, SUPPLIER_TIERS)


def high_risk_flag(delay_rate: str | Column, return_rate: str | Column,
                   delay_above: float = 0.30, return_above: float = 0.10) -> Column:
    hit = (_col(delay_rate) > delay_above) | (_col(return_rate) > return_above)
    return F.when(hit, 1).otherwise(0).cast("int")


def lead_days(order_date: str | Column, expected: str | Column, actual: str | Column) -> Column:
    """Days from order to delivery, or to the expected date while undelivered."""
    return F.coalesce(F.datediff(_col(actual), _col(order_date)),
                      F.datediff(_col(expected), _col(order_date))).cast("int")


def po_delay_days(expected: str | Column, actual: str | Column) -> Column:
    """Days late, floored at 0; an undelivered order counts 0."""
    d = F.datediff(_col(actual), _col(expected))
    return F.when(d > 0, d).otherwise(F.lit(0)).cast("int")


def delay_band(delay_days: str | Column) -> Column:
    d = _col(delay_days)
    expr = F.when(d <= DELAY_BANDS[0][0], DELAY_BANDS[0][1])
    for upper, label in DELAY_BANDS[1:]:
        expr = expr.when(d <= upper, label)
    return expr.when(d.isNotNull(), DELAY_BAND_OVER)


def shipment_delay_days(expected: str | Column, actual: str | Column) -> Column:
    """Days late, floored at 0; NULL while the delivery date is unknown."""
    d = F.datediff(_col(actual), _col(expected))
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("int")


def delay_severity(delay_days: str | Column) -> Column:
    d = _col(delay_days)
    return (F.when(d == 0, SEVERITY_ON_TIME)
            .when(d <= 3, SEVERITY_MINOR)
            .when(d <= 7, SEVERITY_MODERATE)
            .otherwise(SEVERITY_SEVERE))


def stock_status(qty: str | Column, reorder_point: str | Column, over_factor: int = 5) -> Column:
    q, p = _col(qty), _col(reorder_point)
    return (F.when(q == 0, STOCK_OUT)
            .when(q < p, LOW_STOCK)
            .when(q > p * over_factor, OVERSTOCK)
            .otherwise(HEALTHY))


def avg_daily_usage(reorder_point: str | Column, days: int = 30) -> Column:
    """Assumed daily usage: reorder point spread over ``days``, at least 1."""
    u = _col(reorder_point).cast("double") / F.lit(float(days))
    return F.when(u < 1.0, F.lit(1.0)).otherwise(u)


def days_of_stock_left(qty: str | Column, usage: str | Column) -> Column:
    """Stock divided by daily usage, rounded half to even."""
    return F.rint(_col(qty).cast("double") / _col(usage)).cast("int")


def reorder_flag(qty: str | Column, reorder_point: str | Column) -> Column:
    return F.when(_col(qty) <= _col(reorder_point), 1).otherwise(0).cast("int")


def month_label(d: str | Column) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def quarter_label(d: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))
