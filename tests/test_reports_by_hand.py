"""Reports over a few made-up rows, with results worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from loadstar.plans import campaign, logistics, warehouse_reports
from loadstar.plans.warehouse_load import load_warehouse
from tests.builders import MEMBER_SCHEMA, OFFER_SCHEMA, event_frame, export_frame

D = Decimal
LINES = [
    {},
    {"order_item_id": "2", "order_id": "11", "order_date": "2025-02-01", "customer_id": "8",
     "customer_name": "Kofi Boateng", "shipment_id": "101", "ship_date": "2025-02-02",
     "expected_delivery_date": "2025-02-04", "actual_delivery_date": "2025-02-07", "shipping_cost": "2.50"},
    # A total that is not quantity times price; not arrived, cost unknown.
    {"order_item_id": "3", "order_id": "12", "order_date": "2025-01-20", "quantity": "2", "line_total": "25.00",
     "shipment_id": "102", "service_level": "Express", "actual_delivery_date": None, "shipping_cost": None},
    # A date other than the order's; no carrier, no ship date, a refunded cost.
    {"order_item_id": "4", "order_id": "12", "order_date": "2025-01-21", "shipment_id": "103", "carrier_id": None,
     "carrier_name": None, "ship_date": None, "shipping_cost": "-1.00"},
    # Spends as much as customer 8.
    {"order_item_id": "5", "order_id": "13", "order_date": "2025-02-03", "customer_id": "6",
     "customer_name": "Esi Owusu", "shipment_id": "101"},
]
JANUARY, FEBRUARY = datetime.date(2025, 1, 1), datetime.date(2025, 2, 1)
EXPECTED = {
    logistics.delivery_performance: {
        (2025, 3, "Swift Haulage", 3, 2, 1, D("50.00"), D("7.50")),
        (None, None, None, 1, 1, 1, D("100.00"), D("-1.00"))},
    logistics.carrier_service_costs: {
        (3, "Standard", 2, D("7.50"), D("3.75"), 3.5), (3, "Express", 1, None, None, None),
        (None, "Standard", 1, D("-1.00"), D("-1.00"), None)},
    logistics.monthly_warehouse_revenue: {(1, JANUARY, 2, 2, D("35.00")), (1, FEBRUARY, 2, 2, D("20.00"))},
    logistics.top_customers_by_spend: {
        (1, 7, "Ama Mensah", 2, D("45.00")), (2, 6, "Esi Owusu", 1, D("10.00")),
        (3, 8, "Kofi Boateng", 1, D("10.00"))},
    logistics.order_line_consistency: {
        (4, "date_mismatch", "2025-01-21", "2025-01-20"), (3, "total_mismatch", "25.00", "20.00")},
}


def rows(frame):
    found = [tuple(row) for row in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_logistics_report(spark, out_dir, report):
    export_frame(spark, LINES).write.parquet(f"{out_dir}/export_lines.parquet")
    assert rows(report(spark, out_dir)) == EXPECTED[report]


def test_stored_keys_of_a_later_export(spark, out_dir):
    export_frame(spark, [{}]).write.parquet(f"{out_dir}/export_lines.parquet")
    export_frame(spark, [{"quantity": "9"}, {"order_item_id": None, "order_id": "11", "shipment_id": "101"}]) \
        .write.parquet(f"{out_dir}/export_updates.parquet")
    assert rows(logistics.reload_key_conflicts(spark, out_dir)) == {
        ("warehouses", "1", True), ("carriers", "3", True), ("products", "5", True), ("customers", "7", True),
        ("orders", "10|2025-01-05", True), ("order_items", "1", False), ("shipments", "100|2025-01-06", True)}


def test_offer_reports_per_member(spark, out_dir):
    # Customer 3 is no member and offer 9 is in no catalog.
    events = event_frame(spark, [
        ("offer received", 1, 5, 0), ("offer received", 2, 5, 4), ("offer received", 2, 5, 1),
        ("offer completed", 2, 5, 2), ("offer viewed", 2, 5, 3), ("offer received", 3, 5, 0),
        ("offer viewed", 1, 9, 6), ("transaction", 1, None, 7)])
    events.union(events.limit(2)).write.parquet(f"{out_dir}/offer_events.parquet")
    spark.createDataFrame([(5, "bogo", 1, 1, 24)], OFFER_SCHEMA).write.parquet(f"{out_dir}/offers.parquet")
    spark.createDataFrame([(1, 118, None), (2, 30, 70000)], MEMBER_SCHEMA).write.parquet(f"{out_dir}/members.parquet")
    assert rows(campaign.offer_funnel_by_demographic(spark, out_dir)) == {
        (5, None, None, 1, 0, 0, D("0.00")), (5, "25–34", "Upper-Mid Income", 2, 1, 1, D("50.00"))}
    assert rows(campaign.customer_offer_journey(spark, out_dir)) == {
        (1, 5, 1, 0, 0, 0, None, None), (2, 5, 2, 1, 1, 1, 3, 2), (3, 5, 1, 0, 0, 0, None, None),
        (1, 9, 0, 1, 0, None, 6, None)}


def test_purchases_are_credited_to_the_latest_valid_view(spark, out_dir):
    event_frame(spark, [
        ("offer viewed", 1, 1, 0), ("offer viewed", 1, 2, 0), ("transaction", 1, None, 3),
        ("offer viewed", 1, 1, 10), ("transaction", 1, None, 15), ("transaction", 1, None, 16),
        ("transaction", 1, None, 100), ("offer viewed", 2, 9, 0), ("transaction", 2, None, 1)]) \
        .write.parquet(f"{out_dir}/offer_events.parquet")
    spark.createDataFrame([(1, "bogo", 1, 1, 5), (2, "informational", 0, 0, 48)], OFFER_SCHEMA) \
        .write.parquet(f"{out_dir}/offers.parquet")
    assert rows(campaign.attribute_purchases_to_offers(spark, out_dir)) == {
        (3, 1, 3, 2, 2), (5, 1, 15, 4, 1), (6, 1, 16, 2, 2), (7, 1, 100, None, None), (9, 2, 1, None, None)}


def test_backlog_counts_overdue_shipments(spark, out_dir):
    waiting = {"order_status": "Processing", "actual_delivery_date": None}
    export_frame(spark, [waiting, waiting | {"order_id": "11", "shipment_id": "101"}]) \
        .write.parquet(f"{out_dir}/export_lines.parquet")
    export_frame(spark, [{"order_id": "11", "shipment_id": "101"}]).write.parquet(f"{out_dir}/export_updates.parquet")
    got = rows(warehouse_reports.open_order_backlog(spark, out_dir, datetime.date(2025, 1, 9)))
    assert got == {(10, 7, 1, datetime.date(2025, 1, 5), 4, 1, 1)}


def test_an_absent_column_takes_its_default_and_a_null_is_rejected(spark, out_dir):
    export_frame(spark, [{}]).drop("customer_country").write.parquet(f"{out_dir}/short.parquet")
    export_frame(spark, [{"customer_country": None}]).write.parquet(f"{out_dir}/null.parquet")
    for name, loaded in (("short", 1), ("null", 0)):
        report = load_warehouse(spark, f"{out_dir}/{name}.parquet", f"{out_dir}/{name}").collect()
        assert {r["table_name"]: r["loaded_rows"] for r in report}["customers"] == loaded
    assert spark.read.parquet(f"{out_dir}/short/customers").first()["customer_country"] == "Ghana"
