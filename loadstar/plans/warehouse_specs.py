"""The seven logistics warehouse tables, their keys and rules.

Parents come first: warehouses, carriers, products and customers have no
parents; orders reference customers and warehouses; order lines reference
orders (on id and date) and products; shipments reference carriers, and
their order reference is only a warning.
"""

from __future__ import annotations

from loadstar.sources.export import COLUMN_DEFAULTS, MAX_LENGTHS
from loadstar.specs import Check, ForeignKey, TableSpec

# Allowed values of the enumerated status columns, matched exactly.
ORDER_STATUSES = ("Completed", "Processing", "Cancelled")
SERVICE_LEVELS = ("Standard", "Express", "Overnight", "Freight")
DELIVERY_STATUSES = ("Delivered", "In Transit", "Delayed", "Cancelled")


def _limits(*columns: str) -> dict[str, int]:
    return {c: MAX_LENGTHS[c] for c in columns}


WAREHOUSES = TableSpec(
    name="warehouses",
    columns=("warehouse_id", "warehouse_name", "warehouse_city", "warehouse_region"),
    key=("warehouse_id",),
    max_lengths=_limits("warehouse_name", "warehouse_city", "warehouse_region"))

CARRIERS = TableSpec(
    name="carriers",
    columns=("carrier_id", "carrier_name"),
    key=("carrier_id",),
    unique=(("carrier_name",),),
    max_lengths=_limits("carrier_name"))

PRODUCTS = TableSpec(
    name="products",
    columns=("product_id", "product_name", "category", "unit_price"),
    key=("product_id",),
    checks=(Check("unit_price_non_negative", "unit_price", minimum=0),),
    max_lengths=_limits("product_name", "category"))

CUSTOMERS = TableSpec(
    name="customers",
    columns=("customer_id", "customer_name", "email", "customer_city", "customer_region",
             "customer_country"),
    key=("customer_id",),
    nullable=("email", "customer_region"),
    max_lengths=_limits("customer_name", "email", "customer_city", "customer_region",
                        "customer_country"),
    defaults=COLUMN_DEFAULTS)

ORDERS = TableSpec(
    name="orders",
    columns=("order_id", "customer_id", "warehouse_id", "order_date", "order_status"),
    key=("order_id", "order_date"),
    split_key=("order_id",),
    checks=(Check("order_status_allowed", "order_status", allowed=ORDER_STATUSES),),
    foreign_keys=(ForeignKey(("customer_id",), "customers", ("customer_id",)),
                  ForeignKey(("warehouse_id",), "warehouses", ("warehouse_id",))),
    max_lengths=_limits("order_status"),
    partition_date="order_date")

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=("order_item_id", "order_id", "order_date", "product_id", "quantity", "unit_price",
             "line_total"),
    key=("order_item_id",),
    checks=(Check("quantity_positive", "quantity", minimum=0, strict=True),),
    foreign_keys=(ForeignKey(("order_id", "order_date"), "orders", ("order_id", "order_date")),
                  ForeignKey(("product_id",), "products", ("product_id",))))

SHIPMENTS = TableSpec(
    name="shipments",
    columns=("shipment_id", "order_id", "carrier_id", "service_level", "ship_date",
             "expected_delivery_date", "actual_delivery_date", "delivery_status", "shipping_cost"),
    key=("shipment_id", "ship_date"),
    split_key=("shipment_id",),
    nullable=("actual_delivery_date",),
    checks=(Check("service_level_allowed", "service_level", allowed=SERVICE_LEVELS),
            Check("delivery_status_allowed", "delivery_status", allowed=DELIVERY_STATUSES),
            Check("shipping_cost_non_negative", "shipping_cost", minimum=0)),
    foreign_keys=(ForeignKey(("carrier_id",), "carriers", ("carrier_id",)),
                  ForeignKey(("order_id",), "orders", ("order_id",), severity="warning")),
    max_lengths=_limits("service_level", "delivery_status"),
    partition_date="ship_date")

# In load order, parents before children.
WAREHOUSE_SPECS: dict[str, TableSpec] = {
    spec.name: spec for spec in (WAREHOUSES, CARRIERS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS,
                                 SHIPMENTS)}
