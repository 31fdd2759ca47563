"""Small made-up inputs for edge-case tests."""

from __future__ import annotations

import datetime

from loadstar.sources.export import EXPORT_NAMES, RAW_SCHEMA

# A plain, valid order line; tests override the cells they care about.
BASE_LINE = {
    "order_item_id": "1", "order_id": "10", "order_date": "2025-01-05", "order_status": "Completed",
    "customer_id": "7", "customer_name": "Ama Mensah", "email": "ama@example.com",
    "customer_city": "Accra", "customer_region": "Greater Accra", "customer_country": "Ghana",
    "warehouse_id": "1", "warehouse_name": "Hub One", "warehouse_city": "Tema",
    "warehouse_region": "Greater Accra", "product_id": "5", "product_name": "Rice Cooker",
    "category": "Kitchen", "unit_price": "10.00", "quantity": "1", "line_total": "10.00",
    "shipment_id": "100", "carrier_id": "3", "carrier_name": "Swift Haulage",
    "service_level": "Standard", "ship_date": "2025-01-06", "expected_delivery_date": "2025-01-08",
    "actual_delivery_date": "2025-01-08", "delivery_status": "Delivered", "shipping_cost": "5.00",
}


def export_frame(spark, lines: list[dict]):
    """Raw export rows (text cells) with positions 1, 2, ... in list order."""
    rows = []
    for position, overrides in enumerate(lines, start=1):
        cells = dict(BASE_LINE, **overrides)
        rows.append(tuple([position] + [cells[name] for name in EXPORT_NAMES]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


EVENT_SCHEMA = "event_id bigint, customer_id bigint, offer_id bigint, event_type string, time int, logged_at timestamp_ntz"
OFFER_SCHEMA = "offer_id bigint, offer_type string, difficulty int, reward int, duration int"
MEMBER_SCHEMA = "customer_id bigint, age int, income int"

START = datetime.datetime(2025, 3, 3)


def event_frame(spark, events: list[tuple]):
    """(event_type, customer_id, offer_id, time) tuples numbered 1, 2, ..."""
    rows = [(i, c, o, kind, t, START + datetime.timedelta(hours=t, minutes=5))
            for i, (kind, c, o, t) in enumerate(events, start=1)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
