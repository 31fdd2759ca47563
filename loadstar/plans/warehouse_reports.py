"""Reports over the loaded warehouse tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.plans.logistics import typed_export
from loadstar.plans.warehouse_load import judge_export, merge_order_updates, merge_shipment_updates
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.sources.tables import stage


def order_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per accepted order line, for teams that reported from the
    flat export. Quantity and price are the line's own; a customer, product or
    warehouse reads the same on all its lines."""
    specs = {name: WAREHOUSE_SPECS[name] for name in ("warehouses", "products", "customers", "orders", "order_items")}
    judged = judge_export(spark, stage(typed_export(spark, data_dir), "typed-export"), specs)
    accepted = {name: rows.filter(F.size("reasons") == 0) for name, rows in judged.items()}
    # An accepted line has accepted parents, so inner joins keep every line.
    return (accepted["order_items"]
            .join(accepted["orders"].drop("reasons"), ["order_id", "order_date"])
            .join(accepted["customers"].drop("reasons"), "customer_id")
            .join(accepted["warehouses"].drop("reasons"), "warehouse_id")
            .join(accepted["products"].select("product_id", "product_name", "category"), "product_id")
            .select("order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_name",
                    "customer_city", "customer_region", "warehouse_id", "warehouse_name", "warehouse_region",
                    "product_id", "product_name", "category", "quantity", "unit_price", "line_total"))


def open_order_backlog(spark: SparkSession, data_dir: str,
                       today: datetime.date = datetime.date(2026, 6, 30)) -> DataFrame:
    """Orders still in processing after the later export, with their age in days
    and how many of their shipments are overdue on ``today``."""
    overdue = F.col("actual_delivery_date").isNull() & (F.col("expected_delivery_date") < F.lit(today))
    shipped = merge_shipment_updates(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(overdue).alias("overdue_shipments"))
    still_open = merge_order_updates(spark, data_dir).filter(F.col("order_status") == "Processing")
    return still_open.join(shipped, "order_id", "left").select(
        "order_id", "customer_id", "warehouse_id", "order_date",
        F.datediff(F.lit(today), F.col("order_date")).alias("days_open"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shipments", "overdue_shipments")])
