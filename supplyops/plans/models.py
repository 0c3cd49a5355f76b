"""Learned models that complement the rule-based scores.

* ``po_delay_classifier`` and ``shipment_delay_classifier`` learn the
  probability that a purchase order or a shipment is late from the recorded
  ``is_delayed`` flag, with Spark ML logistic regression (distributed L-BFGS).
  The latest fifth of the days is held out, as a model is used on orders to come;
  every row is scored and marked with its set.
* ``sku_demand_forecast`` replaces the assumed daily usage (reorder point / 30)
  by a recency-weighted daily demand measured from sales history per product
  and warehouse, and ``demand_backtest`` measures both against a held-out
  period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions import features as ft
from supplyops.sources.storage import cut_lineage


def latest(df: DataFrame, day: str, fraction: float) -> F.Column:
    """True for rows on the latest days, which hold about ``fraction`` of the rows; rows without a day are not among them."""
    number = F.datediff(F.col(day), F.lit(dt.date(1970, 1, 1)))
    last = df.agg(F.percentile_approx(number, 1 - fraction, 10_000)).scalar()
    return F.coalesce(number > last, F.lit(False))


def _fit_and_score(data: DataFrame, categorical: list[str], numeric: list[str], reg: float = 0.01,
                   max_iter: int = 100) -> DataFrame:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ]
    data = cut_lineage(data, "features")
    train = data.where(~F.col("in_holdout"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.withColumn("delay_probability", vector_to_array("probability")[1])


def heldout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out rows of a scored model output."""
    held = scored.where(F.col("in_holdout")).select(F.col("is_delayed").cast("double").alias("label"),
                                                     F.col("delay_probability").alias("p"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(held)


def supplier_history(po: DataFrame) -> DataFrame:
    """``(supplier_id, order_date, earlier_orders, earlier_delays)``: what was known of a supplier before each of its order days.

    Orders are summed per supplier and day first, so a supplier with very many orders is a short list of days.
    """
    days = (po.where(F.col("is_delayed").isNotNull() & F.col("order_date").isNotNull()).groupBy("supplier_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_delayed").alias("_d")))
    before = Window.partitionBy("supplier_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("supplier_id", "order_date", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("earlier_orders"),
                       F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("earlier_delays"))


def po_delay_classifier(po: DataFrame, sup: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Probability that a purchase order arrives late.

    Features: supplier profile, the supplier's delay rate over its earlier orders
    (smoothed towards the overall rate of the training orders), the master-data
    delay rate, warehouse, order quarter and month, and the planned lead time
    (expected minus order date). No order's own outcome, nor a later one, is
    among its features.
    """
    known = po.where(F.col("is_delayed").isNotNull())
    base = known.withColumn("in_holdout", latest(known, "order_date", holdout))
    prior = base.where(~F.col("in_holdout")).agg(F.avg("is_delayed")).scalar()
    k = 10.0
    data = (base.join(sup.select("supplier_id", "profile", F.col("delay_rate").alias("master_delay_rate")), "supplier_id", "left")
            .join(supplier_history(po), ["supplier_id", "order_date"], "left").withColumn("_prior", prior)
            .withColumns({
                "label": F.col("is_delayed").cast("double"),
                "profile_key": F.coalesce("profile", F.lit("unknown")),
                "warehouse_key": F.col("warehouse_id").cast("string"),
                "quarter_key": F.col("order_quarter"),
                "month_key": F.month("order_date").cast("string"),
                "planned_lead_days": F.datediff("expected_delivery_date", "order_date").cast("double"),
                "supplier_history_rate": F.coalesce((F.col("earlier_delays") + F.col("_prior") * k) / (F.col("earlier_orders") + k), "_prior"),
                "master_delay_rate": F.coalesce("master_delay_rate", "_prior"),
            }))
    scored = _fit_and_score(data, ["profile_key", "warehouse_key", "quarter_key", "month_key"],
                            ["planned_lead_days", "supplier_history_rate", "master_delay_rate"])
    return scored.select("po_id", "supplier_id", "warehouse_id", "order_date", "planned_lead_days", "is_delayed",
                         "delay_probability", "in_holdout")


def shipment_delay_classifier(ship: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Probability that a shipment is late from carrier, vehicle, destination region and season."""
    known = ship.where(F.col("is_delayed").isNotNull())
    data = (known.withColumns({
                "in_holdout": latest(known, "ship_date", holdout),
                "label": F.col("is_delayed").cast("double"),
                "carrier_key": F.coalesce("shipment_partner", F.lit("unknown")),
                "vehicle_key": F.coalesce("vehicle_type", F.lit("unknown")),
                "region_key": F.coalesce("destination_region", F.lit("unknown")),
                "month_key": F.month("ship_date").cast("string"),
                "planned_days": F.datediff("expected_delivery_date", "ship_date").cast("double"),
            }))
    scored = _fit_and_score(data, ["carrier_key", "vehicle_key", "region_key", "month_key"], ["planned_days"])
    return scored.select("shipment_id", "order_id", "shipment_partner", "vehicle_type", "destination_region",
                         "ship_date", "is_delayed", "delay_probability", "in_holdout")


def _demand_rate(so: DataFrame, end: F.Column, months: int, half_life_months: float) -> DataFrame:
    """Recency-weighted daily demand per product and warehouse over ``months`` months before ``end``.

    Months are counted back from ``end``; each month's weight halves every
    ``half_life_months``, and months without sales count as zero demand.
    """
    demand = so.where(F.col("status") != "Cancelled").withColumn("_end", end)
    age = F.floor(F.datediff("_end", "order_date") / F.lit(30.4375)).cast("int")
    recent = demand.where((F.col("order_date") <= F.col("_end")) & (age < months)).withColumn("_age", age)
    per_month = recent.groupBy("product_id", "warehouse_id", "_age").agg(F.sum("quantity").alias("_q"))
    weight = F.pow(F.lit(0.5), F.col("_age") / F.lit(half_life_months))
    total_weight_days = sum(0.5 ** (m / half_life_months) * 30.4375 for m in range(months))
    return per_month.groupBy("product_id", "warehouse_id").agg(
        (F.sum(F.col("_q") * weight) / F.lit(total_weight_days)).alias("forecast_daily_demand"))


def sku_demand_forecast(so: DataFrame, inv: DataFrame, months: int = 6, half_life_months: float = 2.0,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Forecast daily demand per stock row from sales history, beside the assumed usage.

    ``as_of`` defaults to the last order date in the history. Every stock row
    is kept; a row without recent sales forecasts 0.
    """
    end = F.lit(as_of).cast("date") if as_of else so.agg(F.max("order_date")).scalar()
    rate = _demand_rate(so, end, months, half_life_months)
    j = inv.join(rate, ["product_id", "warehouse_id"], "left")
    forecast = F.coalesce("forecast_daily_demand", F.lit(0.0))
    return j.select(
        "inventory_id", "product_id", "warehouse_id", "quantity_on_hand", "reorder_point",
        forecast.alias("forecast_daily_demand"),
        F.col("avg_daily_usage").alias("assumed_daily_usage"),
        F.when(forecast > 0, F.col("quantity_on_hand") / forecast).alias("days_of_stock_forecast"),
        F.col("days_of_stock_left").alias("days_of_stock_assumed"),
    )


def demand_backtest(so: DataFrame, inv: DataFrame, holdout_days: int = 90, months: int = 6,
                    half_life_months: float = 2.0) -> DataFrame:
    """Mean absolute error of the forecast and of the assumed usage on the last ``holdout_days``.

    The forecast is fitted on history up to the cutoff only; actual daily
    demand is the non-cancelled quantity in the held-out days divided by
    ``holdout_days``. One row: ``forecast_mae, assumed_mae, stock_rows``.
    """
    with_end = so.withColumn("_last", so.agg(F.max("order_date")).scalar())
    cutoff = F.date_sub(F.col("_last"), holdout_days)
    rate = _demand_rate(with_end, cutoff, months, half_life_months)
    actual = (with_end.where((F.col("status") != "Cancelled") & (F.col("order_date") > cutoff))
              .groupBy("product_id", "warehouse_id")
              .agg((F.sum("quantity") / F.lit(float(holdout_days))).alias("_actual")))
    rows = (inv.select("product_id", "warehouse_id", ft.avg_daily_usage("reorder_point").alias("_assumed"))
            .join(rate, ["product_id", "warehouse_id"], "left").join(actual, ["product_id", "warehouse_id"], "left"))
    a = F.coalesce("_actual", F.lit(0.0))
    return rows.agg(F.avg(F.abs(F.coalesce("forecast_daily_demand", F.lit(0.0)) - a)).alias("forecast_mae"),
                    F.avg(F.abs(F.col("_assumed") - a)).alias("assumed_mae"),
                    F.count(F.lit(1)).alias("stock_rows"))


def stock_cover_vs_demand(so: DataFrame, inv: DataFrame, po: DataFrame, months: int = 6,
                          half_life_months: float = 2.0) -> DataFrame:
    """Stock rows whose stock at forecast demand runs out before a new order could arrive.

    A row is listed when ``quantity / forecast daily demand`` is below the mean
    lead time of all purchase orders; ``shortfall_units`` is the demand over
    that lead time not covered by stock, rounded up. Rows without forecast
    demand are never listed. Fewest days of cover first.
    """
    cover = sku_demand_forecast(so, inv, months, half_life_months)
    mean = po.agg(F.sum("lead_days").cast("double") / F.count("lead_days")).scalar()
    listed = cover.withColumn("mean_lead_days", mean).where(
        F.col("days_of_stock_forecast").isNotNull() & (F.col("days_of_stock_forecast") < F.col("mean_lead_days")))
    shortfall = F.ceil(F.col("forecast_daily_demand") * F.col("mean_lead_days") - F.col("quantity_on_hand"))
    return (listed.select("inventory_id", "product_id", "warehouse_id", "quantity_on_hand", "forecast_daily_demand",
                          "days_of_stock_forecast", "mean_lead_days", shortfall.cast("long").alias("shortfall_units"))
            .orderBy("days_of_stock_forecast", "inventory_id"))
